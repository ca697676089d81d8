"""Column expressions for words and character spans. All run in subquadratic time in the text length."""

from __future__ import annotations

import codecs
import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    arrays_zip,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

_ASCII_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_NORMALIZATION_MAP = (
    string.ascii_uppercase + _ASCII_SEPARATORS,
    string.ascii_lowercase + " " * len(_ASCII_SEPARATORS),
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if lambdas in ``func`` reference it repeatedly."""
    return get(transform(array(value), lambda x: func(x)), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty strings."""
    return _split_at_spaces(regexp_replace(text, r"[\x09-\x0D]", " "))


def normalized_words(text: Column) -> Column:
    """Lowercase A-Z and split the text into words on non-alphanumeric ASCII characters."""
    return _split_at_spaces(translate(text, *_NORMALIZATION_MAP))


def split_plain_words(text: str) -> list[str]:
    """Split a Python string using the same rules as ``normalized_words``."""
    return [
        word
        for word in text.translate(str.maketrans(*_NORMALIZATION_MAP)).split(" ")
        if word
    ]


def _split_at_spaces(text: Column) -> Column:
    return array_remove(split(text, " "), "")


def lookahead_words(words: Column, length: int) -> Column:
    """Return a struct of each word and the following words (``w0``, ``w1``, ...), padded with nulls at the end."""
    return arrays_zip(
        *(
            F.slice(words, offset + 1, size(words)).alias(f"w{offset}")
            for offset in range(length)
        )
    )


def _join_by_space(first: Column, second: Column) -> Column:
    return concat(first, lit(" "), second)


def word_windows(
    words: Column,
    length: int,
    join: Callable[[Column, Column], Column] = _join_by_space,
) -> Column:
    """Build all n-grams of ``length`` words by joining shorter n-grams. Too few words give an empty array."""

    def join_ngrams(prefixes: Column, suffixes: Column, offset: int) -> Column:
        n_complete = greatest(size(suffixes) - offset, lit(0))
        return zip_with(
            F.slice(prefixes, 1, n_complete),
            F.slice(suffixes, offset + 1, n_complete),
            join,
        )

    if length == 1:
        return words
    if length % 2:
        return join_ngrams(word_windows(words, length - 1, join), words, length - 1)
    return bind(
        word_windows(words, length // 2, join),
        lambda halves: join_ngrams(halves, halves, length // 2),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum, in log2(n) passes that each double the stride."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda value, i: coalesce(combine(value, get(acc, i - stride)), value)
        )

    def get_levels(items: Column) -> Column:
        return sequence(lit(0), log2(size(items) + 1).cast("int"))

    return bind(values, lambda items: aggregate(get_levels(items), items, scan_step))


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Offsets are zero-based code point indexes, and ``end`` is exclusive. The pattern must not match an empty string.
    """

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: F.length(gap) + F.length(value)),
            operator.add,
        )
        return when(size(matches) > 0, zip_with(matches, ends, build_span)).otherwise(
            array()
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def gaps_between(text: Column, spans: Column) -> Column:
    """Return the text before each span and after the last one, as structs of ``start`` and ``text``.

    The spans must be sorted by ``start`` and may overlap.
    """
    starts = array_prepend(prefix_scan(spans["end"], greatest), 0)
    ends = array_append(spans["start"], F.length(text))

    # UTF-32 allows constant-time access by offset, whereas a UTF-8 substring scans from the start.
    def extract_gap(utf32: Column, start: Column, end: Column) -> Column:
        gap_bytes = substring(utf32, 4 * start + 1, 4 * greatest(end - start, lit(0)))
        with_bom = concat(lit(codecs.BOM_UTF32_BE), gap_bytes)
        return struct(start.alias("start"), decode(with_bom, "UTF-32").alias("text"))

    return bind(
        encode(text, "UTF-32"),
        lambda utf32: zip_with(starts, ends, lambda a, b: extract_gap(utf32, a, b)),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``. The spans must be sorted by ``start``."""
    segments = zip_with(
        gaps_between(text, spans)["text"],
        spans["replacement"],
        lambda a, b: concat_ws("", a, b),
    )
    return when(size(spans) > 0, array_join(segments, "")).otherwise(text)

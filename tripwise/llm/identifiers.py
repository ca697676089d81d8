"""PII detection for email addresses, IPv4 addresses, payment card numbers and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tripwise.llm.text import find_all

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic
# runtime and stack overflows on very long runs of letters or digits.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"\d(?<!\d\d)\d*+\.\d++\.\d++\.\d++",
    "card": r"\d(?:[ -]?\d)++",
    "phone": r"\+\d[ ().0-9-]+\d",
}


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0


_VALIDATORS = {
    "email": lambda value: lit(True),
    "ip": lambda value: forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    ),
    "card": lambda value: length(_extract_digits(value)).between(13, 19)
    & _passes_luhn(_extract_digits(value)),
    "phone": lambda value: length(_extract_digits(value)).between(9, 15),
}
_NORMALIZERS = {
    "email": lower,
    "ip": lower,
    "card": _extract_digits,
    "phone": _extract_digits,
}


def find_identifiers(text: Column) -> Column:
    """Return the identifier spans (``start``, ``end``, ``kind``, ``entity``) in the text, sorted by ``start``.

    Each kind is searched independently for leftmost, non-overlapping matches, so spans of different
    kinds may overlap. A match that fails validation is dropped, and its substrings are not retried.
    ``entity`` is the normalized identifier, which is the same regardless of formatting.
    """

    def find_spans(kind: str) -> Column:
        def to_span(match: Column) -> Column:
            entity = concat(lit(f"{kind}:"), _NORMALIZERS[kind](match["value"]))
            bounds = match["start"].alias("start"), match["end"].alias("end")
            return struct(*bounds, lit(kind).alias("kind"), entity.alias("entity"))

        valid_matches = F.filter(
            find_all(text, _PATTERNS[kind]),
            lambda match: _VALIDATORS[kind](match["value"]),
        )
        return transform(valid_matches, to_span)

    email_spans = when(text.contains("@"), find_spans("email")).otherwise(array())
    numeric_spans = when(
        text.rlike(r"\d"), concat(*map(find_spans, IDENTIFIER_KINDS[1:]))
    ).otherwise(array())
    return sort_array(concat(email_spans, numeric_spans))

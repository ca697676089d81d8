"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. All filters use the same size and hash
functions, and a cell holds one bit per language, so ANDing an n-gram's cells gives the bitmask of
all languages that contain it. A text's hits are counted per language and corrected for each filter's
false-positive rate, and the highest-scoring language is predicted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    col,
    concat,
    desc,
    explode,
    lit,
    lower,
    regexp_replace,
    shiftright,
    when,
)

from tripwise.exceptions import InputError
from tripwise.llm.documents import as_documents
from tripwise.llm.files import iter_rows
from tripwise.sources.storage import materialize
from tripwise.sources.tables import create_local_table

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_CELL_BITS = 20
# One odd multiplier per Bloom filter hash function.
_MULTIPLIERS = (0x2545F491, 0x61C88647)
_FNV_OFFSET = np.uint32(2166136261)
_FNV_PRIME = np.uint32(16777619)
_CHARS_PER_CHUNK = 1 << 16
_NGRAMS_PER_FLUSH = 1 << 23
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """A trained language identification model with one Bloom filter per language.

    Attributes:
        languages: Language labels in descending order of training text size. This order also breaks ties.
        cells: One row of cells for every eight languages. Bit ``b`` in row ``r`` belongs to language ``8r + b``.
        orders: The n-gram lengths.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    orders: tuple[int, ...]

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false-positive rate of each language's filter from its fill ratio."""
        fill_ratios = (
            _popcounts(self.cells)[: len(self.languages)] / self.cells.shape[1]
        )
        return fill_ratios ** len(_MULTIPLIERS)


def _normalize_text(text: Column) -> Column:
    """Return the lowercase words, separated and padded by single spaces, or null if the text has no letters."""
    padded = concat(lit(" "), lower(text), lit(" "))
    return when(text.rlike(r"\p{L}"), regexp_replace(padded, r"[^\p{L}\p{M}]+", " "))


def ngram_hashes(text: str, orders: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield the 32-bit FNV-1a hashes of all n-grams in a text, in chunks of bounded size."""
    max_order = max(orders)
    for start in range(0, len(text), _CHARS_PER_CHUNK):
        chunk = text[start : start + _CHARS_PER_CHUNK + max_order - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes_by_order = [(code_points ^ _FNV_OFFSET) * _FNV_PRIME]
        for shift in range(1, max_order):
            hashes_by_order.append(
                (hashes_by_order[-1][:-1] ^ code_points[shift:]) * _FNV_PRIME
            )
        yield np.concatenate(
            [hashes_by_order[order - 1][:_CHARS_PER_CHUNK] for order in orders]
        )


def _popcounts(masks: np.ndarray) -> np.ndarray:
    """Count the set bits per language, given one row of masks for every eight languages."""
    return np.array(
        [np.bincount(row, minlength=256) @ _BITS_OF_BYTE for row in masks]
    ).ravel()


def learn_language_filters(
    docs: DataFrame, orders: Sequence[int] = (2, 3, 5), min_frequency: float = 1e-5
) -> LanguageFilters:
    """Count n-grams by ``lang`` and build a Bloom filter of each language's frequent n-grams.

    Documents with a null ``lang`` or no letters are ignored. Duplicates are counted each time.
    Empty input produces a model with no languages.

    Args:
        docs: Training documents with a ``lang`` column.
        orders: The n-gram lengths.
        min_frequency: The minimum relative frequency of an n-gram within a language. This excludes
            quotations from other languages and limits a filter to ``1 / min_frequency`` entries.
    """
    labelled = as_documents(docs, "lang").filter(col("lang").isNotNull())
    counts = materialize(
        labelled.select(
            col("lang").cast("string"), _normalize_text(col("text")).alias("letters")
        )
        .mapInArrow(
            partial(_count_ngrams, tuple(orders)), "lang string, ngram bigint, n bigint"
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .orderBy(desc("total"), "lang")
    )
    languages = totals.take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise InputError(f"The column lang has more than {MAX_LANGUAGES} values.")

    bits = [
        (lang, total, i // 8, 1 << i % 8) for i, (lang, total) in enumerate(languages)
    ]
    frequent_ngrams = counts.join(
        broadcast(
            create_local_table(
                docs.sparkSession, bits, "lang string, total bigint, slice int, bit int"
            )
        ),
        "lang",
    ).filter(col("n") >= min_frequency * col("total"))
    cell_indices = [
        shiftright(col("ngram") * multiplier % 2**32, 32 - _CELL_BITS)
        for multiplier in _MULTIPLIERS
    ]
    cell_masks = (
        frequent_ngrams.withColumn("cell", explode(array(*cell_indices)))
        .groupBy("slice", col("cell").cast("int"))
        .agg(bit_or("bit").alias("mask"))
        .toArrow()
    )
    cells = np.zeros((-(-len(languages) // 8), 1 << _CELL_BITS), np.uint8)
    cells[cell_masks["slice"].to_numpy(), cell_masks["cell"].to_numpy()] = cell_masks[
        "mask"
    ].to_numpy()
    return LanguageFilters(tuple(lang for lang, _ in languages), cells, tuple(orders))


def _count_ngrams(
    orders: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffers: dict[str, list[np.ndarray]] = defaultdict(list)

    def flush() -> Iterator[pa.RecordBatch]:
        while buffers:
            lang, chunks = buffers.popitem()
            ngrams, counts = np.unique(np.concatenate(chunks), return_counts=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "ngram": ngrams.astype(np.int64),
                    "n": counts,
                }
            )

    n_buffered = 0
    for row in iter_rows(batches):
        for hashes in ngram_hashes(row["letters"] or "", orders):
            buffers[row["lang"]].append(hashes)
            n_buffered += len(hashes)
            if n_buffered >= _NGRAMS_PER_FLUSH:
                n_buffered = 0
                yield from flush()
    yield from flush()


def estimate_containment(
    text: str, cells: np.ndarray, orders: Sequence[int], fp_rates: np.ndarray
) -> np.ndarray:
    """Estimate the fraction of the text's n-grams in each language's filter, corrected for false positives.

    A true fraction ``t`` is observed as ``t + (1 - t) * f`` in a filter with false-positive rate ``f``.
    """
    hits, n_ngrams = np.zeros(8 * len(cells)), 0
    for hashes in ngram_hashes(text, orders):
        probes = [
            cells.take(hashes * np.uint32(factor) >> (32 - _CELL_BITS), axis=1)
            for factor in _MULTIPLIERS
        ]
        hits += _popcounts(np.bitwise_and.reduce(probes))
        n_ngrams += len(hashes)
    return (
        (hits[: len(fp_rates)] / max(n_ngrams, 1) - fp_rates) / (1 - fp_rates)
    ).clip(0, 1)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each document's language, using its full text as the only input.

    Returns:
        One row per input row with ``doc_id``, ``document``, ``lang_pred``, ``score`` (the fraction of the
        text's n-grams in that language's filter) and ``margin`` (the difference from the second-best score).
        The result is ``und`` with scores of 0 if the text is null or has no letters, or the model has no languages.
    """
    languages = filters.languages
    orders = filters.orders
    fp_rates = filters.false_positive_rates()
    broadcast_cells = docs.sparkSession.sparkContext.broadcast(filters.cells)
    prediction_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "margin": pa.float64()}
    )

    def classify_text(text: str | None) -> tuple[str, float, float]:
        if text is None or not languages:
            return UNDETERMINED, 0.0, 0.0
        scores = estimate_containment(text, broadcast_cells.value, orders, fp_rates)
        *_, second_score, best_score = sorted([0.0, *scores.tolist()])
        return languages[scores.argmax()], best_score, best_score - second_score

    @arrow_udf("lang_pred string, score double, margin double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [classify_text(text.as_py()) for text in texts], prediction_type
        )

    predictions = as_documents(docs).withColumn(
        "prediction", predict(_normalize_text(col("text")))
    )
    return predictions.select("doc_id", "document", "prediction.*")

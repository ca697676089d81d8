"""Benchmark contamination detection using a broadcast hash set of test n-grams.

Every word n-gram (window) in the benchmark goes into a hash set that is broadcast to the executors.
Document n-grams are probed map-side, each match is verified against the actual words to rule out
hash collisions, and only verified matches are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tripwise.llm.broadcasts import broadcast_if_small
from tripwise.llm.documents import as_documents, evaluate_once
from tripwise.llm.text import bind, lookahead_words, normalized_words, word_windows
from tripwise.operators.reshape import union_all
from tripwise.sources.storage import materialize, materialize_with_metrics
from tripwise.sources.tables import require_columns

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BYTES_PER_ENTRY = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Flag every word in a document that is part of a matching benchmark n-gram.

    Matching ignores ASCII punctuation and case. An item shorter than ``window_words`` forms a single
    n-gram; an item with null text or no words has none. An item with a null id matches but is not listed.
    A null or empty document has no words. Duplicate documents get identical results, and duplicate items
    count once. If the benchmark is empty, every document is clean.

    Args:
        docs: The training documents.
        benchmark: The test items, with ``item_id`` and ``text`` columns.
        window_words: The n-gram length in words.
        broadcast_bytes: The size budget for the broadcast hash set. A larger benchmark is split into
            chunks of about this size, and the documents are scanned once per chunk.

    Returns:
        One row per document with ``doc_id``, ``document``, ``n_words``, ``n_hit``, the sorted ``item_ids``
        as strings, ``contaminated``, the ``spans`` of matched words (0-based word offsets ``start`` and
        exclusive ``end``) and ``clean_text``, the text with those words removed.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    require_columns(benchmark, ["item_id", "text"], "The benchmark")
    entry_bytes = octet_length("window") + _item_bytes() + _BYTES_PER_ENTRY
    windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, window_words), n_bytes=F.sum(entry_bytes)
    )
    n_chunks = math.ceil((metrics["n_bytes"] or 1) / broadcast_bytes)

    documents = as_documents(docs)
    chunks = (
        windows.filter(pmod("hash", lit(n_chunks)) == chunk_id)
        for chunk_id in range(n_chunks)
    )
    chunk_hits = union_all(
        materialize(_match_windows(documents, chunk, window_words)) for chunk in chunks
    )
    hits = chunk_hits.groupBy("key").agg(
        *(_sorted_union(name).alias(name) for name in ("hit_words", "item_ids"))
    )
    hits = broadcast_if_small(hits, 4 * size("hit_words") + _item_bytes())

    # Count words before the join, so no text is shuffled unless the caller selects it.
    docs_with_counts = documents.withColumn(
        "n_words", size(normalized_words(col("text"))).cast("bigint")
    )
    hit_words = coalesce("hit_words", array())
    return docs_with_counts.join(hits, "key", "left").select(
        "doc_id",
        "document",
        "n_words",
        size(hit_words).cast("bigint").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("hit_words").isNotNull().alias("contaminated"),
        bind(hit_words, _consecutive_runs).alias("spans"),
        when(col("hit_words").isNull(), col("document.text"))
        .otherwise(_remove_words(col("text"), col("hit_words")))
        .alias("clean_text"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark n-gram."""
    return (
        find_contamination(docs, benchmark, window_words)
        .filter("NOT contaminated")
        .select("document.*")
    )


def _item_bytes() -> Column:
    return octet_length(array_join("item_ids", "")) + 16 * size("item_ids")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct benchmark n-grams, each with its hash and the ids of the items containing it."""
    items = evaluate_once(
        benchmark.select("item_id", "text"),
        words=normalized_words(col("text").cast("string")),
    )
    words = col("words")
    windows = when(size(words) < window_words, array(array_join(words, " ")))
    return (
        items.filter(size(words) > 0)
        .select(
            "item_id",
            explode(windows.otherwise(word_windows(words, window_words))).alias(
                "window"
            ),
        )
        .groupBy("window")
        .agg(collect_set(col("item_id").cast("string")).alias("item_ids"))
        .withColumn("hash", xxhash64("window"))
    )


def _match_windows(
    documents: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return the matched word positions and item ids for each document containing any of the n-grams."""
    hash_set = windows.groupBy("hash").agg(
        collect_list(struct("window", "item_ids")).alias("entries")
    )
    # At each word, probe only the lengths of the n-grams that start with it (usually one or none).
    prefix_index = windows.select(
        substring_index("window", " ", 1).alias("w0"),
        size(split("window", " ")).alias("length"),
    ).distinct()
    lookahead_text = concat_ws(" ", *(f"w{offset}" for offset in range(window_words)))
    verified_hits = (
        documents.select("key", normalized_words(col("text")).alias("words"))
        .select(
            "key",
            posexplode(lookahead_words(col("words"), window_words)).alias(
                "start", "following"
            ),
        )
        .select("key", "start", "following.*")
        .join(broadcast(prefix_index), "w0")
        .withColumn(
            "probe",
            call_function("substring_index", lookahead_text, lit(" "), col("length")),
        )
        .join(broadcast(hash_set), xxhash64("probe") == col("hash"))
        .select("key", "start", "length", "probe", inline("entries"))
        .filter(col("probe") == col("window"))
    )
    hit_positions = sequence("start", col("start") + col("length") - 1)
    return verified_hits.groupBy("key").agg(
        _sorted_union(hit_positions).alias("hit_words"),
        _sorted_union("item_ids").alias("item_ids"),
    )


def _sorted_union(arrays: Column | str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _consecutive_runs(positions: Column) -> Column:
    """Merge sorted positions into contiguous ``[start, end)`` spans."""
    run_starts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    run_ends = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def _remove_words(text: Column, positions: Column) -> Column:
    """Remove the words at the given positions, along with their trailing separators."""

    def concat_remaining(tokens: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(tokens) - 1), positions
        )
        return array_join(
            transform(remaining_positions, lambda position: get(tokens, position)), ""
        )

    tokens = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    return concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), bind(tokens, concat_remaining)
    )

"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

When split into ``b`` blocks, two fingerprints that differ in at most ``d`` bits match on at least
``b - d`` blocks. Distinct fingerprints are therefore bucketed on every such combination of blocks, and
the Hamming distance is verified within each bucket. Oversized buckets are split recursively in the same
way on their varying bits. Connectivity is preserved, and each bucket emits fewer edges than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    bit_and,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    getbit,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from tripwise.llm.components import connected_components
from tripwise.llm.documents import as_documents, select_documents
from tripwise.llm.text import bind, lower_ascii, split_on_whitespace, word_windows
from tripwise.operators.joins import salted_join
from tripwise.operators.reshape import union_all
from tripwise.sources.storage import (
    materialize,
    materialize_and_clean_up,
    materialize_with_metrics,
)

_BITS = 64
_HASHES_PER_CHUNK = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0.
    """

    def to_shingles(words: Column) -> Column:
        fallback = when(size(words) > 0, array(array_join(words, " "))).otherwise(
            array()
        )
        return when(
            size(words) >= shingle_words, word_windows(words, shingle_words)
        ).otherwise(fallback)

    hashes = transform(
        bind(split_on_whitespace(lower_ascii(text)), to_shingles),
        lambda shingle: xxhash64(shingle),
    )
    return arrow_udf(_majority_bits, LongType())(hashes)


def _majority_bits(lists: pa.Array) -> pa.Array:
    hash_bytes = lists.values.to_numpy().view(np.uint8).reshape(-1, 8)
    offsets = lists.offsets.to_pylist()
    bit_counts = np.zeros((len(lists), _BITS), np.int64)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        for chunk_start in range(start, end, _HASHES_PER_CHUNK):
            bits = np.unpackbits(
                hash_bytes[chunk_start : min(end, chunk_start + _HASHES_PER_CHUNK)]
            ).reshape(-1, _BITS)
            bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    n_blocks: int = 6,
    bucket_limit: int = 512,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows get
    identical results. Null ids sort last.

    Args:
        docs: The input documents.
        shingle_words: The number of words per shingle.
        max_distance: The maximum Hamming distance between linked fingerprints.
        n_blocks: The number of blocks. More blocks give longer join keys and fewer false positives, but
            more keys. The default produces 20 keys of about 32 bits. Does not affect the result.
        bucket_limit: The maximum bucket size for pairwise comparison. Larger buckets are split
            further, so this does not affect the result either.

    Returns:
        One row per input row, with ``doc_id``, ``key``, ``fingerprint`` (a signed long), ``component_id``
        (the group's smallest id) and ``is_first``, which marks the group's representative document.
    """
    if (
        shingle_words < 1
        or not 0 <= max_distance < n_blocks <= _BITS
        or bucket_limit < 2**max_distance
    ):
        raise ValueError(
            "Shingles need a word, n_blocks must exceed max_distance, and bucket_limit 2 to that power."
        )
    fingerprints = materialize(
        as_documents(docs).select(
            "key", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_documents")
        )
    )
    roots = materialize_and_clean_up(
        lambda: connected_components(
            find_near_duplicate_edges(distinct, max_distance, n_blocks, bucket_limit)
        )
    )

    members = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(
        F.min("first")["key"].alias("leader"), count("*").alias("n_prints")
    )
    representatives = salted_join(
        members.drop("first"),
        groups,
        ["root"],
        size="n_prints",
        spread_by="fingerprint",
    )
    return salted_join(
        fingerprints,
        representatives,
        ["fingerprint"],
        size="n_documents",
        spread_by="key",
    ).select(
        "key.doc_id",
        "key",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("key") == col("leader")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``: the one with the smallest id."""
    representatives = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    return select_documents(
        docs, representatives.select("key").distinct().withColumn("copies", lit(1))
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, n_blocks: int, bucket_limit: int
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all near-duplicate pairs would."""
    block_masks = [
        sum(1 << bit for bit in range(first_bit, _BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    key_masks = np.array(
        [sum(masks) for masks in combinations(block_masks, n_blocks - max_distance)],
        np.uint64,
    )
    entries = _assign_buckets(
        fingerprints.withColumn("bucket", lit(0)), lit(key_masks.view(np.int64))
    )
    small_buckets = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        stats = (
            entries.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter("size > 1")
        )
        members, metrics = materialize_with_metrics(
            salted_join(
                entries, stats, ["bucket"], size="size", spread_by="fingerprint"
            ),
            largest=F.max("size"),
        )
        small_buckets.append(members.filter(col("size") <= bucket_limit))
        if (metrics["largest"] or 0) <= bucket_limit:
            break
        entries = _assign_buckets(
            members.filter(col("size") > bucket_limit),
            _build_block_masks(col("varying"), max_distance + 1),
        )

    buckets = (
        union_all(small_buckets)
        .groupBy("bucket")
        .agg(collect_list("fingerprint").alias("prints"))
    )
    return buckets.select("prints").mapInArrow(
        partial(_find_spanning_edges, max_distance), "a bigint, b bigint"
    )


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Emit one row per fingerprint and mask, bucketed by the previous bucket, the mask and the masked bits."""
    exploded = fingerprints.select(
        "bucket", "fingerprint", explode(masks).alias("mask")
    )
    bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return exploded.select(bucket.alias("bucket"), "fingerprint")


def _build_block_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of a long round-robin across ``n_blocks`` masks."""

    def build_mask(positions: Column, block: int) -> Column:
        block_bits = F.filter(positions, lambda _, i: i % n_blocks == block)
        one = lit(1).cast("bigint")
        return aggregate(
            block_bits,
            0 * one,
            lambda acc, bit: acc.bitwiseOR(call_function("shiftleft", one, bit)),
        )

    set_bits = F.filter(
        sequence(lit(0), lit(_BITS - 1)), lambda bit: getbit(bits, bit) == 1
    )
    return bind(
        set_bits,
        lambda positions: array(
            *(build_mask(positions, block) for block in range(n_blocks))
        ),
    )


def _find_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify Hamming distances within each bucket and link each fingerprint to its component's root in that bucket."""
    for batch in batches:
        hashes = batch["prints"].flatten().to_numpy()
        sizes = batch["prints"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        roots = np.arange(len(hashes))
        left = np.arange(len(hashes))
        for step in range(1, sizes.max(initial=0)):
            left = left[left + step < bucket_ends[left]]
            matches = left[
                np.bitwise_count((hashes[left] ^ hashes[left + step]).view(np.uint64))
                <= max_distance
            ]
            roots = _union_sets(roots, matches, matches + step)
        is_non_root = roots != np.arange(len(hashes))
        yield pa.record_batch(
            {"a": hashes[is_non_root], "b": hashes[roots[is_non_root]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair using union-find. ``roots`` maps each element to the smallest index in its set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots

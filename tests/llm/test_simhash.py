from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    to_multiset,
    documents,
    create_df,
    lower_ascii,
    random_text,
    spaced_words,
)
from tripwise.llm import jobs
from tripwise.llm.components import connected_components
from tripwise.llm.simhash import find_near_duplicate_edges, drop_near_duplicates
from tripwise.sources.tables import create_local_table


def reference_fingerprint(text):
    words = spaced_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_groups_match_brute_force_pairwise_comparison(spark, tables, corpus_dir):
    docs = [
        (doc["doc_id"], reference_fingerprint(doc["text"]))
        for doc in tables["documents"]
    ]
    fingerprints = [fingerprint for _, fingerprint in docs]
    components = reference_components(fingerprints, find_close_pairs(fingerprints))
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (k for k, v in docs if v in components[fingerprint] and k is not None),
                default=None,
            ),
        )
        for doc_id, fingerprint in docs
    ]
    assert find_close_pairs(fingerprints)
    assert to_multiset(
        jobs.group_near_duplicates(spark, corpus_dir).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("max_distance", "n_blocks", "bucket_limit"), [(3, 6, 512), (3, 4, 40), (1, 2, 30)]
)
def test_skewed_buckets_preserve_connected_components(
    spark, max_distance, n_blocks, bucket_limit
):
    rng = Random(3)
    centres = [rng.getrandbits(64)] * 300 + [rng.getrandbits(64) for _ in range(50)] * 6
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for centre in centres
    }
    fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = create_local_table(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, max_distance, n_blocks, bucket_limit
    ).collect()
    assert edges and reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


def test_connected_components_handles_chains_stars_and_redundant_or_null_edges(spark):
    chain = Random(4).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (100, 999),
        (7000, 7000),
        (8000, None),
    ]
    roots = dict(
        connected_components(
            create_local_table(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = random_text("original", 3000)
    rows = documents(
        long_text + " more",
        long_text.upper(),
        random_text("other"),
        None,
        " ",
        first_id=1,
    )
    rows += [
        rows[0],
        {"doc_id": None, "text": long_text},
        *[{"doc_id": None, "text": random_text("no id")}] * 2,
    ]
    deduplicated_df = drop_near_duplicates(create_df(spark, rows, clashing=True))
    assert to_multiset(deduplicated_df.select("doc_id").collect()) == to_multiset(
        [(1,), (3,), (4,), (None,)]
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert jobs.group_near_duplicates(spark, empty_dir).collect() == []

import zlib
from bisect import bisect_right
from collections import Counter
from itertools import count

import pytest
import xxhash

from tests.llm.corpus import to_multiset
from tripwise.llm import jobs
from tripwise.llm.sharding import assign_shards, build_hash_ring


def get_shard_assignments(spark, n_rows, n_shards, **options):
    assigned_df = assign_shards(spark.range(n_rows), n_shards, key="id", **options)
    return {
        row.document.id: (row.shard, row.slot, row.hops)
        for row in assigned_df.collect()
    }


def assert_balanced_and_contiguous(rows, n_shards):
    loads = Counter(row.shard for row in rows)
    assert set(loads) == set(range(n_shards))
    assert max(loads.values()) - min(loads.values()) <= 1
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in loads for slot in range(loads[shard])
    }


def test_assignments_match_sequential_ring_probing(spark, many_partitions):
    arcs = build_hash_ring(7, 4)
    hashed_keys = sorted(
        (xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42) >> 2, key)
        for key in range(700)
    )
    loads, expected = Counter(), {}
    for hops in count():
        for key_hash, key in hashed_keys:
            shard = arcs[
                (bisect_right([arc.high for arc in arcs], key_hash) + hops) % len(arcs)
            ].shard
            if key not in expected and loads[shard] < 100:
                expected[key] = shard, loads[shard], hops
                loads[shard] += 1
        if len(expected) == 700:
            break
    assert get_shard_assignments(spark, 700, 7, virtual_nodes=4) == expected


def test_adding_shard_reassigns_few_rows(spark):
    before, after = (
        get_shard_assignments(spark, 20_000, n_shards) for n_shards in (40, 41)
    )
    assert sum(before[key][0] != after[key][0] for key in before) < 0.07 * len(before)


def test_slack_bounds_shard_load_and_reduces_hops(spark):
    assignments = get_shard_assignments(
        spark, 4000, 8, virtual_nodes=64, slack=0.1
    ).values()
    assert 500 < max(Counter(shard for shard, _, _ in assignments).values()) <= 550
    assert sum(hops > 0 for _, _, hops in assignments) < 200


def test_single_hot_key_overflows_into_every_shard(spark, many_partitions):
    df = spark.range(203).selectExpr("CAST(NULL AS BIGINT) AS doc_id")
    assert_balanced_and_contiguous(assign_shards(df, 10).collect(), 10)


def test_assigns_shards_to_all_edge_case_documents(spark, tables, corpus_dir):
    rows = jobs.shard_documents(spark, corpus_dir).collect()
    payloads = [
        (doc["doc_id"], (doc["text"] or "").encode()) for doc in tables["documents"]
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (key, len(x) + 16, zlib.crc32(x), "rows") for key, x in payloads
    )
    assert_balanced_and_contiguous(rows, 40)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark, empty_dir):
    assert jobs.shard_documents(spark, empty_dir).collect() == []
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), 0, key="id")

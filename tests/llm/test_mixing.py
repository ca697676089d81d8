import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    to_multiset,
    documents,
    create_df,
    random_text,
    spaced_words,
)
from tests.support import scattered
from tripwise.llm import jobs
from tripwise.llm.mixing import round_robin_weights, plan_mix, apportion_sainte_lague
from tripwise.sources.tables import read_table, create_local_table


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[x] for x in sources if x not in capped
        )
        newly_capped = {
            x: 3 * sizes[x]
            for x in sources
            if x not in capped and scale * weights[x] > 3 * sizes[x]
        }
        if not newly_capped:
            return {source: scale * weights[source] for source in sources} | capped
        capped |= newly_capped


def reference_apportionment(target_blocks, n_shards):
    n_blocks = math.floor(sum(target_blocks) + 0.5)
    allocated = Counter()
    assignments = []
    for _ in range(n_blocks):
        candidates = [
            i for i, target in enumerate(target_blocks) if allocated[i] < target
        ]
        assignments.append(
            max(candidates, key=lambda i: target_blocks[i] / (2 * allocated[i] + 1))
        )
        allocated[assignments[-1]] += 1
    bounds = [n_blocks * shard // n_shards for shard in range(n_shards + 1)]
    return Counter(
        (shard, i)
        for shard in range(n_shards)
        for i in assignments[bounds[shard] : bounds[shard + 1]]
    )


@pytest.mark.parametrize(
    ("claims", "n_shards"),
    [
        ([3.71, 1.68, 1.61], 1),
        ([1.5, 1.5, 0.0, 1.5, 1.5], 9),
        ([500.2, *[0.4] * 30], 3),
        ([500.2, *[0.6] * 30], 3),
        ([Random(seed).lognormvariate(2, 2) for seed in range(25)], 7),
    ],
)
def test_quotas_match_sequential_apportionment(spark, claims, n_shards):
    quotas = apportion_sainte_lague(
        create_local_table(spark, enumerate(claims), "source_no int, claim double"),
        n_shards,
    ).collect()
    assert Counter(
        {(row.shard, row.source_no): row.n_blocks for row in quotas}
    ) == reference_apportionment(claims, n_shards)


def test_edge_case_sources_meet_targets_regardless_of_partitioning(
    spark, tables, corpus_dir
):
    sizes, sampled_words = Counter(), Counter()
    for doc in tables["documents"]:
        sizes[doc["source"]] += len(spaced_words(doc["text"]))
    targets = reference_targets(sizes)
    rows = plan_mix(
        read_table(spark, corpus_dir, "documents"), round_robin_weights([5, 2, 1])
    ).documents.collect()
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert any(0 < 3 * sizes[source] == target for source, target in targets.items())
    assert dict(sampled_words) == pytest.approx(targets, rel=0.002, abs=1)
    with scattered(spark):
        rerun_rows = jobs.mix_sources(spark, corpus_dir).collect()
    assert len(rerun_rows) == len(tables["documents"])
    assert to_multiset(rerun_rows) == to_multiset(
        (row.doc_id, row.size, row.source_size, row.target, row.taken) for row in rows
    )


@pytest.fixture(scope="module")
def three_sources(spark):
    sources = ["a"] * 20 + ["b"] * 160 + ["unwanted"] * 20
    return create_df(
        spark,
        [
            {"doc_id": n, "text": random_text(n, 100), "source": source}
            for n, source in enumerate(sources)
        ],
    )


def test_shard_word_counts_match_quotas(three_sources):
    mix = plan_mix(
        three_sources, expr("map('a', 1, 'b', 3)[source]"), total_share=0.81, n_shards=6
    )
    words_by_shard = Counter()
    words_by_doc = Counter()
    for segment in mix.pieces().collect():
        assert 0 <= segment.first_word < segment.first_word + segment.n_words <= 100
        words_by_shard[
            segment.shard, "a" if segment.doc_id < 20 else "b"
        ] += segment.n_words
        words_by_doc[segment.doc_id] += segment.n_words
    assert words_by_shard == {
        (row.shard, row.source): row.n_blocks * 4 for row in mix.quotas.collect()
    }
    assert {
        words_by_shard[shard, "a"] + words_by_shard[shard, "b"] for shard in range(6)
    } == {2700}
    assert words_by_doc == Counter(
        dict(mix.documents.select("doc_id", "taken").collect())
    )


def test_seed_determines_which_documents_are_upsampled_or_dropped(three_sources):
    first, second = (
        plan_mix(three_sources, round_robin_weights([1, 3, 0]), seed=seed)
        .whole_documents(three_sources)
        .collect()
        for seed in (1, 2)
    )
    assert (
        Counter(row.source for row in first)
        == Counter(row.source for row in second)
        == {"a": 50, "b": 150}
    )
    assert {(row[-1], n) for row, n in to_multiset(first).items()} == {
        ("a", 2),
        ("a", 3),
        ("b", 1),
    }
    assert to_multiset(first) != to_multiset(second)


def test_handles_empty_corpus_and_blank_texts(spark, empty_dir):
    assert jobs.mix_sources(spark, empty_dir).collect() == []
    result_df = plan_mix(create_df(spark, documents(None, " ")), lit(1)).documents
    assert to_multiset(result_df.select("size", "target", "taken").collect()) == {
        (0, 0, 0): 2
    }

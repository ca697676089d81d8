import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpus import to_multiset, documents, create_df, plain_words
from tripwise.llm import broadcasts, jobs
from tripwise.llm.decontamination import drop_contaminated, find_contamination

ITEMS = [
    {"item_id": 9, "text": "one two three four"},
    {"item_id": 10, "text": "Two, three; FOUR five"},
    {"item_id": None, "text": "Élan"},
]
TEXTS = (
    "(Keep) ONE two-three four five! Keep one two three.",
    "one two",
    "élan or Élan",
    None,
)


def test_overlap_matches_brute_force_scan(
    spark, tables, corpus_dir, many_partitions, monkeypatch
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    item_ids_by_ngram = defaultdict(set)
    for item in tables["benchmark"]:
        words = plain_words(item["text"])
        for i in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[i : i + 10])].add(str(item["item_id"]))

    def build_expected_row(doc):
        words = plain_words(doc["text"])
        matched_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for i in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(tuple(words[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    item_ids |= matched_ids
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        return (
            doc["doc_id"],
            len(words),
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matched_positions),
        )

    rows = jobs.find_benchmark_overlap(spark, corpus_dir).collect()
    assert to_multiset(rows) == to_multiset(
        map(build_expected_row, tables["documents"])
    )
    assert 2 < sum(row.contaminated for row in rows) < 30


@pytest.mark.parametrize("broadcast_bytes", [10**6, 250])
def test_merges_and_removes_spans_regardless_of_broadcast_limit(spark, broadcast_bytes):
    result_df = find_contamination(
        create_df(spark, documents(*TEXTS)),
        create_df(spark, ITEMS, "benchmark"),
        3,
        broadcast_bytes,
    )
    assert [
        (row.item_ids, row.spans, row.clean_text)
        for row in result_df.orderBy("doc_id").collect()
    ] == [
        (["10", "9"], [(1, 6), (7, 10)], "(Keep) Keep "),
        ([], [], "one two"),
        ([], [(2, 3)], "élan or "),
        ([], [], None),
    ]


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(7).cast("bigint"))
    clean_df = drop_contaminated(
        create_df(spark, documents(*TEXTS)),
        create_df(spark, ITEMS, "benchmark"),
        window_words=3,
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 3]


def test_handles_empty_tables(spark, empty_dir):
    assert jobs.find_benchmark_overlap(spark, empty_dir).collect() == []
    assert drop_contaminated(
        create_df(spark, documents(*TEXTS)), create_df(spark, [], "benchmark")
    ).count() == len(TEXTS)

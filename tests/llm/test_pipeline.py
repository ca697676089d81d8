from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    to_multiset,
    documents,
    create_df,
    random_text,
    write_corpus,
)
from tripwise.llm import jobs
from tripwise.sources.storage import materialize
from tripwise.sources.tables import read_table


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    """Return the input documents followed by the output of each stage."""
    dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], corpus_dir)))
    return dfs


def test_stages_preserve_schema_and_row_values(spark, results, corpus_dir):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    raw, filtered, deduplicated, decontaminated, mixed, sharded = (
        to_multiset(df.selectExpr("doc_id", "text", "to_json(key)").collect())
        for df in results
    )
    assert raw > filtered > deduplicated > decontaminated
    assert (
        filtered.total()
        == jobs.judge_documents(spark, corpus_dir).filter("kept").count()
    )
    assert len({text for _, text, _ in deduplicated}) == deduplicated.total()
    assert set(mixed) < set(decontaminated) and max(mixed.values()) == 3
    assert sharded == mixed
    assert results[-1].select("shard", "slot").distinct().count() == mixed.total()


def test_drops_injected_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    # The low-quality texts, duplicates and leaked benchmark passage are synthetic.
    clean = [random_text(seed, 2000 if seed == 0 else 80) for seed in range(45)]
    low_quality = [random_text(seed).replace(" ", " ### ") for seed in range(100, 115)]
    defective = [
        "too short",
        clean[1],
        clean[0] + " appended",
        f"{random_text('leak')} {random_text('item', 12).upper()}",
    ]
    docs = documents(*clean, *low_quality, *defective, source="web")
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 45)} for doc_id in range(20, 55)
    ]
    benchmark_items = [{"item_id": 1, "text": random_text("item", 30)}]
    data_dir = write_corpus(
        tmp_path, documents=docs, labels=labels, benchmark=benchmark_items
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(range(45))
    assert set(Counter(row.shard for row in rows).values()) == {1, 2}


@pytest.mark.parametrize(("number", "n_rows"), [(0, 2), (1, 2), (2, 4), (3, 2), (4, 4)])
def test_each_stage_handles_nulls_duplicates_and_empty_tables(
    spark, empty_dir, number, n_rows
):
    _, stage = corpus_pipeline.STAGES[number]
    docs = create_df(spark, [{}, {}, *documents(random_text(1)) * 2], clashing=True)
    assert len(stage(spark, docs, empty_dir).collect()) == n_rows
    assert (
        stage(spark, read_table(spark, empty_dir, "documents"), empty_dir).collect()
        == []
    )

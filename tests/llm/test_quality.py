from collections import Counter
from random import Random
from statistics import fmean

from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    to_multiset,
    documents,
    create_df,
    random_text,
    spaced_words,
)
from tests.support import collect_by_key, read_rows
from tripwise.llm import jobs
from tripwise.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tripwise.llm.quality import apply_quality_rules, learn_quality_rules
from tripwise.sources.tables import read_table, create_local_table


def plain_counts(doc):
    words = spaced_words(doc["text"])
    lines = [line for line in (doc["text"] or "").split("\n") if spaced_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for word in words for character in word)
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc["doc_id"],
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_edge_case_document_metrics_match_reference(spark, tables, corpus_dir):
    rows = jobs.judge_documents(spark, corpus_dir).collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        map(plain_counts, tables["documents"])
    )
    assert all(
        row.kept == (not row.base_failed and row.rule_no is None) for row in rows
    )


def test_fixed_rules_at_threshold_boundaries(spark):
    passage = random_text("twice", 15)
    texts = (
        random_text(1, 19),
        random_text(1, 20),
        f"{passage} {random_text(2, 70)} {passage}",
        f"{passage} {random_text(2, 69)} {passage}",
    )
    result_df = apply_quality_rules(create_df(spark, documents(*texts)), DecisionList())
    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == [
        False,
        True,
        True,
        False,
    ]


def test_learned_rules_generalize_to_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    results_by_id = collect_by_key(
        "doc_id", apply_quality_rules(docs, rules).drop("document")
    )
    held_out = [
        x
        for x in read_rows(medium_dir, "labels")
        if x["doc_id"] % 2 and not results_by_id[x["doc_id"]].base_failed
    ]
    assert (
        fmean(results_by_id[x["doc_id"]].kept for x in held_out if x["quality"] == 1)
        >= 0.99
    )
    assert (
        fmean(results_by_id[x["doc_id"]].kept for x in held_out if x["quality"] == 0)
        <= 0.15
    )


def test_max_examples_limits_training_sample(spark):
    # The low-quality texts are synthetic.
    docs = create_df(
        spark,
        documents(
            *(random_text(n).replace(" ", " # " if n % 2 else " ") for n in range(400))
        ),
    )
    labels = create_df(
        spark, [{"doc_id": n, "quality": 1 - n % 2} for n in range(4000)], "labels"
    )
    (rule,) = learn_quality_rules(docs, labels, max_examples=40).rules
    assert 10 <= rule.n_bad <= 30 and rule.n_good == 0


def test_learns_conjunctions_from_noisy_labels_regardless_of_partitioning(spark):
    rng = Random(5)
    points = [(rng.random(), rng.uniform(-1, 1), rng.random()) for _ in range(4000)]
    true_labels = [x > 0.5 and y <= -0.2 or z > 0.9 for x, y, z in points]
    rows = [
        (*point, label, label != (rng.random() < 0.03))
        for point, label in zip(points, true_labels)
    ]
    examples = create_local_table(
        spark, rows, "x double, y double, z double, truth boolean, bad boolean"
    )
    model = learn_decision_list(examples, ["x", "y", "z"], col("bad"), min_support=20)
    rule_conditions = [
        {(c.feature, c.comparison) for c in rule.conditions} for rule in model.rules
    ]
    assert (
        rule_conditions[0] >= {("x", ">"), ("y", "<=")}
        and ("z", ">") in rule_conditions[1]
    )
    assert sum(len(rule.conditions) for rule in model.rules) <= 12
    assert examples.filter(model.first_match().isNotNull() != col("truth")).count() < 80
    assert (
        learn_decision_list(
            examples.repartition(5), ["x", "y", "z"], col("bad"), min_support=20
        )
        == model
    )


def test_breaks_ties_by_widest_margin_and_learns_no_rules_from_single_class(spark):
    rows = [(n / 100, 10.0 + n, False) for n in range(20)] + [
        (10 + n / 100, 40.0 + n, True) for n in range(20)
    ]
    rows += [(None, 1.0, True), (1.0, 1.0, None)]
    examples = create_local_table(
        spark, rows, "wide double, narrow double, bad boolean"
    )
    assert (
        learn_decision_list(examples, ["narrow", "wide"], col("bad")).sql()
        == "CASE WHEN wide > 5.0 THEN 1 END"
    )
    assert learn_decision_list(examples, ["wide"], lit(True)) == DecisionList()


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        tuple(
            Rule((Condition("id", ">", threshold),), 1, 0) for threshold in (1.5, 0.5)
        )
    )
    assert [
        rule_no for (rule_no,) in spark.range(3).select(rules.first_match()).collect()
    ] == [None, 2, 1]


def test_handles_empty_corpus(spark, empty_dir):
    assert jobs.judge_documents(spark, empty_dir).collect() == []

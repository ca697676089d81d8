import operator
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.llm import corpus
from tripwise.llm import text
from tripwise.llm.documents import as_documents, select_documents
from tripwise.sources.storage import materialize
from tripwise.sources.tables import read_table

TEXTS = [value or "" for value in corpus.EDGE_CASE_TEXTS]


def evaluate(spark, expression, texts=TEXTS):
    df = corpus.create_df(spark, corpus.documents(*texts)).select("doc_id", expression)
    return [value for _, value in sorted(df.collect())]


def test_tokenizers_match_reference_patterns(spark):
    assert evaluate(spark, text.split_on_whitespace(col("text"))) == list(
        map(corpus.spaced_words, TEXTS)
    )
    assert evaluate(spark, text.normalized_words(col("text"))) == list(
        map(corpus.plain_words, TEXTS)
    )
    assert list(map(text.split_plain_words, TEXTS)) == list(
        map(corpus.plain_words, TEXTS)
    )


@pytest.mark.parametrize("length", [1, 2, 3, 7, 8])
def test_word_windows_returns_only_complete_ngrams(spark, length):
    texts = [" ".join("abcdefghij"[:n_words]) for n_words in range(11)]
    ngrams = text.bind(
        text.split_on_whitespace(col("text")),
        lambda words: text.word_windows(words, length),
    )
    expected = [
        [" ".join("abcdefghij"[i : i + length]) for i in range(n_words - length + 1)]
        for n_words in range(11)
    ]
    assert evaluate(spark, ngrams, texts) == expected


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(35)]
    df = spark.createDataFrame([(values,) for values in arrays], "v array<int>")
    sums_df = df.select(text.prefix_scan("v", operator.add))
    assert [actual for (actual,) in sums_df.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_matches_have_code_point_offsets(spark):
    actual = evaluate(spark, text.find_all(col("text"), "[a-z]+"))
    expected = [
        [(*match.span(), match[0]) for match in re.finditer("[a-z]+", value)]
        for value in TEXTS
    ]
    assert [list(map(tuple, matches)) for matches in actual] == expected


def test_overlapping_spans_are_fully_replaced(spark):
    spans = expr("""array(named_struct('start', 1, 'end', 6, 'replacement', 'X'),
        named_struct('start', 2, 'end', 3, 'replacement', 'Y'),
        named_struct('start', 8, 'end', 9, 'replacement', ''))""")
    assert evaluate(
        spark, text.replace_spans(col("text"), spans), ["😀bcdef\ufeffhij"]
    ) == ["😀XY\ufeffhj"]


def test_select_documents_returns_requested_number_of_copies(spark):
    rows = [{"doc_id": None, "text": "a"}] * 3 + [
        {"doc_id": None, "text": "b"},
        {"doc_id": 1, "text": None},
    ]
    docs_df = corpus.create_df(spark, rows, clashing=True)
    copies_df = (
        as_documents(docs_df)
        .select("key", when(col("text") == "b", 0).otherwise(2).alias("copies"))
        .distinct()
    )
    selected_df = select_documents(docs_df, copies_df)
    assert selected_df.dtypes == docs_df.dtypes
    assert corpus.to_multiset(selected_df.select("doc_id", "text").collect()) == {
        (None, "a"): 2,
        (1, None): 2,
    }


def test_select_documents_shuffles_each_join_side_once(
    spark, corpus_dir, many_partitions
):
    docs_df = read_table(spark, corpus_dir, "documents")
    selected_df = select_documents(
        docs_df,
        materialize(as_documents(docs_df).select("key", lit(1).alias("copies"))),
    )
    assert (
        selected_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )

import zlib
from statistics import fmean

import numpy as np
import pytest

from tests.llm.corpus import documents, create_df, random_text
from tests.support import collect_by_key, read_rows
from tripwise.llm import jobs, language


@pytest.fixture(scope="module")
def alphabets(spark):
    """Return filters for ten synthetic languages with disjoint alphabets, and one unseen text per language."""

    def generate_text(lang_index, seed):
        return random_text(seed, 300).translate(
            {ord("a") + i: 0x4E00 + 10 * lang_index + i % 6 for i in range(26)}
        )

    train = [
        {"doc_id": n, "text": generate_text(n, "train"), "lang": f"l{n}"}
        for n in range(10)
    ]
    return language.learn_language_filters(create_df(spark, train)), [
        generate_text(n, "new") for n in range(10)
    ]


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    predictions = collect_by_key("doc_id", jobs.predict_languages(spark, medium_dir))
    docs = read_rows(medium_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert (
        fmean(predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out)
        >= 0.98
    )


def test_edge_case_rows_get_known_language_unless_text_has_no_letters(
    spark, tables, corpus_dir
):
    rows = jobs.predict_languages(spark, corpus_dir).collect()
    ids_without_letters = {
        doc["doc_id"]
        for doc in tables["documents"]
        if not any(map(str.isalpha, doc["text"] or ""))
    }
    assert len(rows) == len(tables["documents"])
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == ids_without_letters
    assert {row.lang_pred for row in rows} == {"en", "de", "fr", "es", "und"}
    assert all(0 <= row.margin <= row.score <= 1 for row in rows)


def test_supports_more_than_eight_languages(spark, alphabets):
    filters, texts = alphabets
    predictions_df = language.identify_languages(
        create_df(spark, documents(*texts, lang="misleading")), filters
    )
    assert [row.lang_pred for row in predictions_df.orderBy("doc_id").collect()] == [
        f"l{n}" for n in range(10)
    ]


def test_scores_full_text_and_breaks_ties_by_language_order(spark, alphabets):
    filters, texts = alphabets
    docs = create_df(spark, documents(texts[3] * 40 + texts[7] * 60, "ж"))
    predictions = collect_by_key("doc_id", language.identify_languages(docs, filters))
    assert (
        predictions[0].lang_pred,
        predictions[1].lang_pred,
        predictions[1].score,
    ) == ("l7", "l0", 0)


def test_chunked_hashing_yields_each_ngram_once():
    text = random_text("long", 30_000)
    hashes = np.concatenate(list(language.ngram_hashes(text, (2, 5))))
    assert len(hashes) == (len(text) - 1) + (len(text) - 4)
    assert np.isin(
        next(language.ngram_hashes(text[65_530:65_545], (2, 5))), hashes
    ).all()


def test_containment_corrects_for_bloom_filter_false_positives():
    filter_bits = (np.random.default_rng(0).random((1, 2**20)) < 0.7).astype(np.uint8)
    rates = language.LanguageFilters(
        ("noise",), filter_bits, (5,)
    ).false_positive_rates()
    assert rates == pytest.approx([0.49], abs=0.01)
    assert language.estimate_containment(
        random_text(0, 5000), filter_bits, (5,), rates
    ) == pytest.approx([0], abs=0.02)


def test_language_is_undetermined_without_training_data(spark, empty_dir):
    assert jobs.predict_languages(spark, empty_dir).count() == 0
    docs = create_df(spark, documents("some words"))
    assert language.identify_languages(
        docs, language.learn_language_filters(docs)
    ).first()[2:] == ("und", 0, 0)

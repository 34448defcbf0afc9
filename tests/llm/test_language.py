"""Tests for language identification: held-out accuracy, score calibration and rejection."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from marketlake.llm import jobs, language
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_pandas

LANGS = [*SYLLABLES] * 30
TEXTS = [generate_text(80, seed, lang) for seed, lang in enumerate(LANGS)]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(make_documents_df(spark, TEXTS, langs=LANGS))


def test_predicts_expected_languages_for_edge_case_texts(spark, model):
    expected = {
        None: ("und", True),
        "": ("und", True),
        "12 + 34 = 46 😀": ("und", True),
        generate_text(20, 900, "de").upper().replace("SS", "ß"): ("de", False),
        generate_text(20, 901, "ru"): ("ru", False),
        generate_text(200, 902, "ru")
        + " "
        + generate_text(150_000, 903): ("en", False),
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*expected] * 2), "score", "lang_pred", "rejected"
    )
    actual = collect_by_id(
        language.with_languages(docs_df, model), "lang_pred", "rejected", "score"
    )
    assert [row[:2] for row in actual] == [*expected.values()] * 2
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1 for lang, _, score in actual
    )


def test_unknown_languages_are_rejected_but_still_get_a_prediction(model):
    unknown_language_texts = [
        "καλημέρα κόσμε τι κάνεις σήμερα",
        "hyvää huomenta mitä kuuluu juuri nyt",
    ]
    for prediction in model.predict(
        pa.array(unknown_language_texts), language.MIN_SCORE
    ).to_pylist():
        assert prediction["rejected"]
        assert prediction["lang_pred"] in SYLLABLES


def test_fit_ignores_duplicates_row_order_and_unusable_rows(spark, model):
    texts = [*TEXTS[::-1], *TEXTS, "unlabelled", None, "123"]
    langs = [*LANGS[::-1], *LANGS]
    docs_df = make_documents_df(
        spark, texts, langs=[*langs, None, "fi", "fi"], partitions=5
    )
    refitted_model = language.fit_language_model(
        with_conflicting_columns(docs_df, "count", "excerpt", "place")
    )
    assert refitted_model.languages == ["de", "en", "ru"]
    assert np.array_equal(refitted_model.embeddings, model.embeddings)


def test_sample_is_bounded_and_includes_rare_language(spark):
    texts = [
        *(generate_text(200, seed) for seed in range(300)),
        generate_text(200, 0, "ru"),
    ]
    sample = language._sample_excerpts(
        make_documents_df(spark, texts, langs=["en"] * 300 + ["ru"]), 20, 100
    )
    assert [row.lang for row in sample] == ["en"] * 10 + ["ru"]
    assert {len(row.excerpt) for row in sample} == {100}


def test_heavily_duplicated_text_does_not_skew_sample(spark):
    texts = [generate_text(20, seed) for seed in range(200)]
    baseline_sample, sample_from_duplicates = (
        language._sample_excerpts(
            make_documents_df(spark, input_texts, langs=["en"] * len(input_texts)),
            50,
            100,
        )
        for input_texts in (texts, texts + texts[:1] * 10_000)
    )
    assert len(sample_from_duplicates) == 50
    assert sample_from_duplicates == baseline_sample


def test_empty_model_predicts_undetermined_and_rejects_only_text_without_letters(spark):
    empty_model = language.fit_language_model(make_documents_df(spark, []))
    assert (
        language.with_languages(make_documents_df(spark, []), empty_model).collect()
        == []
    )
    predictions = empty_model.predict(
        pa.array(["words", "1"]), language.MIN_SCORE
    ).to_pylist()
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]


def test_model_fitted_on_few_documents_accepts_its_training_data(spark, corpus):
    docs_df = jobs.read_documents(spark, corpus).where("doc_id < 20 AND n_chars > 300")
    predictions_df = language.with_languages(
        docs_df, language.fit_language_model(docs_df)
    )
    assert not any(collect_by_id(predictions_df, "rejected"))


def test_identifies_language_of_held_out_documents(spark, corpus):
    labels_df = jobs.read_documents(spark, corpus).select("doc_id", "lang")
    held_out_pdf = to_pandas(
        jobs.identify_languages(spark, corpus)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert 200 < len(held_out_pdf) < 300
    assert (held_out_pdf["lang_pred"] == held_out_pdf["lang"]).mean() > 0.97
    assert held_out_pdf["rejected"].mean() < 0.04


def test_scores_of_held_out_single_words_are_calibrated(spark, corpus):
    docs_df = jobs.read_documents(spark, corpus)
    fitted_model = language.fit_language_model(docs_df.where("doc_id % 4 != 0"))
    held_out_pdf = to_pandas(docs_df.where("doc_id % 4 = 0")).assign(
        word=lambda pdf: pdf["text"].str.split()
    )
    words_pdf = (
        held_out_pdf.explode("word").groupby("lang").sample(1500, random_state=0)
    )
    predictions_pdf = pd.DataFrame(
        fitted_model.predict(pa.array(words_pdf["word"]), 0.7).to_pylist()
    )
    predictions_pdf = predictions_pdf.assign(
        right=predictions_pdf["lang_pred"] == words_pdf["lang"].values
    ).query("score > 0")
    assert abs(predictions_pdf["score"].mean() - predictions_pdf["right"].mean()) < 0.06
    assert (
        predictions_pdf.query("not rejected")["right"].mean()
        > predictions_pdf["right"].mean() + 0.03
    )

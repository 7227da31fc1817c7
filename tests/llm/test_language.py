"""Tests for language identification: spectrum kernel, ridge regression and held-out accuracy."""

import math

import numpy as np
import pytest

from fleettally.llm.language import (
    fit_language_model,
    filter_by_language,
    predict_language,
    spectrum_features,
)
from fleettally.llm.queries import document_languages
from tests.compare import rows, fetch_sql_rows
from tests.llm.corpus import documents, table

EXAMPLES = [
    ("the cat sat on the mat with the other cats", "en"),
    ("there is nothing that we should think of", "en"),
    ("die Katze sitzt mit den anderen auf der Matte", "de"),
    ("es gibt nichts, woran wir denken sollten", "de"),
    ("猫はマットの上に座っています", "ja"),
]


def fit(spark, data, **kwargs):
    return fit_language_model(table(spark, "text string, lang string", data), **kwargs)


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        EXAMPLES + EXAMPLES[:1] * 50 + [(None, "xx"), ("123", "yy"), ("text", None)],
    )


def test_kernel_counts_shared_ngrams():
    strings = ["banana", "b", "ananas é"]
    ngrams = [
        {s[i : i + n] for n in range(1, 5) for i in range(len(s) - n + 1)}
        for s in strings
    ]
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngrams] for a in ngrams
    ]
    assert np.allclose(
        spectrum_features(strings) @ spectrum_features(strings).T, expected
    )


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    assert model.languages == ("de", "en", "ja")
    features = spectrum_features([f" {text.lower()} " for text, _ in EXAMPLES])
    targets = [
        [lang == model_lang for model_lang in model.languages] for _, lang in EXAMPLES
    ]
    dual_coefs = np.linalg.solve(
        features @ features.T + 0.1 * np.eye(len(EXAMPLES)), targets
    )
    assert np.allclose(model.weights, features.T @ dual_coefs, atol=1e-4)


def test_handles_edge_case_texts_and_does_not_truncate_long_text(spark, model):
    long_text = "the other cats " * 2000 + "wir denken an die anderen " * 60_000
    docs_df = documents(spark, list(enumerate([None, "", "12 + 3!", "猫", long_text])))
    predictions = rows(
        docs_df.select(predict_language(docs_df.text, model).alias("it")).select("it.*")
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [lang for lang, _ in predictions[3:]] == ["ja", "de"]
    assert all(0.5 < score <= 1 for _, score in predictions[3:])


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs_df = documents(
        spark, [(1, "the cat"), (1, "the cat"), (None, "der Katze"), (3, "42")]
    )
    assert rows(filter_by_language(docs_df, model)) == rows(docs_df)[:3]
    assert rows(filter_by_language(docs_df, model, languages=["de"]), "doc_id") == [
        (None,)
    ]
    assert filter_by_language(docs_df.limit(0), model).isEmpty()
    assert filter_by_language(docs_df, fit(spark, [])).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    true_langs = dict(fetch_sql_rows(sample_dir, "SELECT doc_id, lang FROM documents"))
    predictions = rows(document_languages(spark, sample_dir))
    is_correct = [
        true_langs[doc_id] == lang
        for doc_id, held_out, lang, _ in predictions
        if held_out
    ]
    assert len(predictions) == len(true_langs) and len(is_correct) > 200
    assert sum(is_correct) / len(is_correct) >= 0.98

"""Tests for language identification: the n-gram kernel, ridge regression and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from countercheck.llm import language, queries
from tests.llm.support import (
    read_column_by_id,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

# Synthetic languages. The first two use the same letters in different orders.
SYLLABLES = {
    "ab": ["ka", "lo", "mi"],
    "ba": ["ak", "ol", "im"],
    "rare": ["жу", "до", "ры"],
}


def random_language_text(lang, seed, count=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(count))


def vectors(texts):
    presence = np.vstack(list(language.iter_ngram_presence(pa.array(texts))))
    return language.unit_vectors(presence, np.arange(presence.shape[1])).astype(float)


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    def extract_ngrams(text):
        padded = f" {text}    ".encode()
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        }

    left = extract_ngrams("banana né")
    right = extract_ngrams("bandana")
    left_vector, right_vector = vectors(["BANana,né", "bandana"])
    assert left_vector @ right_vector == pytest.approx(
        len(left & right) / (len(left) * len(right)) ** 0.5
    )


def test_matches_full_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    rows = [
        (i, random_language_text(lang, i, 2), lang)
        for lang in SYLLABLES
        for i in range(5)
    ]
    model = language.fit(make_documents_df(spark, rows), ridge=0.1)
    x_train = vectors([text for _, text, _ in rows])
    x_test = vectors([random_language_text("ba", 99)])
    targets = [[lang == name for name in model.languages] for *_, lang in rows]
    dual_coef = np.linalg.solve(x_train @ x_train.T + 0.1 * np.eye(len(rows)), targets)
    assert x_test @ model.weights == pytest.approx(
        x_test @ x_train.T @ dual_coef, abs=0.01
    )


def test_handles_edge_cases_and_rare_language(spark):
    counts = {"ab": 300, "ba": 100, "rare": 3}
    train_rows = [
        (i, random_language_text(lang, i), lang)
        for lang, count in counts.items()
        for i in range(count)
    ]
    uninformative_rows = [
        (1, None, "xx"),
        (2, "123", "xx"),
        (None, "kalo", None),
        train_rows[0],
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, train_rows + uninformative_rows)
    )
    model = language.fit(docs, max_examples=40, n_landmarks=12)
    assert model.languages == ["ab", "ba", "rare"]

    test_rows = [
        (None, random_language_text(lang, 999), lang) for lang in (*SYLLABLES, "ab")
    ]
    test_rows += [(1, text, "und") for text in (None, "", "12 – 3 €")]
    test_rows += [(2, "1 " * 400_000 + random_language_text("ba", 999), "ba")]
    predictions = language.detect_language(
        add_conflicting_columns(make_documents_df(spark, test_rows)), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        row.lang for row in predictions
    ] and len(predictions) == 8
    assert all(
        row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1
        for row in predictions
    )


def test_empty_tables(spark):
    empty_model = language.fit(make_documents_df(spark, []))
    predictions = language.detect_language(
        make_documents_df(spark, [(1, "kalo")]), empty_model
    )
    assert_rows_equal(predictions.select("lang_pred", "score"), [("und", 0.0)])
    assert (
        language.detect_language(make_documents_df(spark, []), empty_model).collect()
        == []
    )


def test_held_out_accuracy_on_sample_corpus(spark, corpus):
    labels = read_column_by_id(corpus, "documents", "lang")
    predictions = queries.document_languages(spark, corpus).filter("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) > 0.98

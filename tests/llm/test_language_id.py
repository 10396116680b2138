"""Tests for language identification on held-out texts, the FTRL optimizer and temperature scaling."""

import random

import numpy as np
import pytest

from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tillwatch.llm import language_id, queries
from tillwatch.llm.ftrl import Ftrl, fit_temperature, softmax
from tillwatch.llm.language_id import ngram_counts, train_language_model

WITHOUT_LETTERS = [(1, None), (2, ""), (3, "12 + 3 = 15 🙂 …"), (None, " ")]


def generate_labelled_texts(seed, n_per_language):
    rng = random.Random(seed)
    languages = list(SYLLABLES) * n_per_language
    return [
        (n, generate_text(rng, rng.randint(3, 60), language), language)
        for n, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = generate_labelled_texts(12, 60)
    edge_cases = [
        *((n, text, "north") for n, text in EDGE_CASE_DOCUMENTS),
        (0, texts[1][1], None),
        *[texts[0]] * 100,
    ]
    return train_language_model(
        create_documents_df(spark, texts + edge_cases, ", lang string"),
        examples_per_language=55,
    )


def test_identifies_unseen_texts_ignoring_other_columns(spark, model):
    texts = generate_labelled_texts(13, 30)
    predictions = model.identify(
        create_documents_df(
            spark, [(n, text, "south") for n, text, _ in texts], ", lang string"
        )
    ).collect()
    assert_rows(
        [row[:2] for row in predictions], [(n, language) for n, _, language in texts]
    )
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_classifies_long_text_without_truncation_and_drops_texts_without_letters(
    spark, model
):
    rng = random.Random(14)
    long_document = (
        4,
        f"{generate_text(rng, 20, 'north')} {generate_text(rng, 250_000, 'south')}",
    )
    documents = create_documents_df(
        spark, [*WITHOUT_LETTERS, long_document, long_document]
    )
    predictions = model.identify(documents).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    assert_rows(
        predictions,
        [*((n, "und", False) for n, _ in WITHOUT_LETTERS), *[(4, "south", True)] * 2],
    )
    assert_rows(model.keep_identified(documents), documents.filter("doc_id = 4"))


def test_no_labels_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    documents = create_documents_df(
        spark,
        [(n, text, None) for n, text in [*WITHOUT_LETTERS, (4, "ß")]],
        ", lang string",
    )
    empty_model = train_language_model(documents)
    assert {row[1:] for row in empty_model.identify(documents).collect()} == {
        ("und", 0.0)
    }
    assert_rows(empty_model.keep_identified(documents).select("doc_id"), [(4,)])
    assert empty_model.identify(documents.limit(0)).collect() == []


def test_trains_with_one_example_per_language(spark):
    texts = generate_labelled_texts(15, 1)
    documents = create_documents_df(spark, texts, ", lang string")
    assert_rows(
        train_language_model(documents).identify(documents).drop("score"),
        [row[::2] for row in texts],
    )


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(random.Random(16), 200, "east")
    expected = ngram_counts(text)
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 17)
    assert np.array_equal(ngram_counts(text), expected)


def test_ftrl_matches_published_update_rule_and_zeroes_weak_features(spark):
    optimizer = Ftrl(alpha=0.5, beta=1.0, l1=0.3, l2=0.2, epochs=1)
    rng = np.random.default_rng(17)
    labels = rng.integers(0, 3, 40)
    features = np.hstack([np.eye(3)[labels], rng.random((40, 2)) / 50])
    linear, grad_sq_sum, weights = np.zeros((3, 5, 3))
    for label, values in zip(labels, features, strict=True):
        gradient = np.outer(values, softmax(values @ weights) - np.eye(3)[label])
        linear += (
            gradient
            - (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum))
            / 0.5
            * weights
        )
        grad_sq_sum += gradient**2
        weights = (
            -np.sign(linear)
            * np.maximum(np.abs(linear) - 0.3, 0)
            / ((1 + np.sqrt(grad_sq_sum)) / 0.5 + 0.2)
        )

    rows = [
        (0, n, int(labels[n]), list(range(5)), features[n].tolist()) for n in range(40)
    ]
    examples = create_dataframe(
        spark,
        "shard int, lot long, label int, features array<int>, values array<float>",
        rows,
    )
    fitted_weights = optimizer.fit(examples, 1, 5, 3)
    assert np.allclose(fitted_weights, weights, atol=1e-5)
    assert fitted_weights[:3].all() and not fitted_weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(18)
    logits = rng.normal(0, 1.5, (5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_held_out_accuracy_and_calibration_on_sample(
    spark, sample_dir, sample_documents
):
    true_labels = {
        document["doc_id"]: document["lang"] for document in sample_documents
    }
    predictions = queries.document_languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert (
        len(predictions) == len(true_labels)
        and 0.3 < len(held_out) / len(predictions) < 0.37
    )
    assert (
        accuracy > 0.97
        and abs(np.mean([row.score for row in held_out]) - accuracy) < 0.05
    )

"""Test the quality classifier's word vectors, held-out accuracy and calibration."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gaugeflow.llm.classifier import fit_classifier, fit_temperature
from gaugeflow.llm.quality import fit_quality_model, filter_by_quality
from gaugeflow.llm.random_indexing import fit_word_vectors
from gaugeflow.sources.workspace import create_literal_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    collect_document_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed):
    """Generate deliberately low-quality test text using one of three corruption patterns."""
    words = generate_text(seed).split()
    corrupted_variants = [
        [f"{word.upper()}?!" for word in words],
        [f"{word} >> {seed % 97}" for word in words],
        [word for word in words[:8] for _ in range(9)],
    ]
    return " ".join(corrupted_variants[seed % 3])


ROWS = [
    (n, generate_text(n, 10 + n % 140) if n % 4 else make_low_quality_text(n), "a")
    for n in range(400)
]


@pytest.fixture(scope="module")
def model(spark):
    valid_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(240)]
    edge_case_labels = [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (5000, 0),
        (906, 1),
        (907, 1),
        (907, 1),
    ]
    labels_df = create_literal_df(
        spark,
        [{"doc_id": a, "quality": b} for a, b in valid_labels + edge_case_labels],
        LABELS_SCHEMA,
    )
    return fit_quality_model(
        documents(spark, ROWS + make_edge_case_rows()), labels_df, sample_rows=200
    )


def test_filter_drops_only_low_quality_held_out_rows(spark, model):
    held_out = ROWS[240:] + ROWS[-1:]
    filtered_rows = collect_document_rows(
        filter_by_quality(documents(spark, held_out), model, 0.3)
    )
    assert Counter(filtered_rows) == Counter(row for row in held_out if row[0] % 4)


def test_score_depends_only_on_full_text(spark, model):
    text_with_noisy_suffix = f"{generate_text(1, 3000)} {' '.join(make_low_quality_text(3 * i) for i in range(900))}"
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(906), "z"),
        (2, text_with_noisy_suffix, "z"),
    ]
    scored_rows = documents(spark, rows).select("doc_id", model.score()).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert scores[900] == pytest.approx(scores[901]) == pytest.approx(scores[902])
    assert scores[1] == pytest.approx(scores[906]) and scores[2] < 0.3


def test_words_in_same_context_have_similar_vectors(spark):
    rng = random.Random(0)
    synonyms = [rng.choice(["river", "stream"]) for _ in range(40)]
    texts = [f"the {word} flows while a gauge stands" for word in synonyms]
    docs_df = documents(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )
    vectors = fit_word_vectors(docs_df, dimensions=256, word_rows=1024)
    river, stream, gauge = vectors.of(pa.array(["river", "stream", "gauge"]))
    assert river @ stream > 0.7 > 0.3 > river @ gauge
    assert np.array_equal(
        fit_word_vectors(docs_df.coalesce(1), 256, 1024).table, vectors.table
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_classifier_learns_true_probabilities_of_nonlinear_target():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    labels = (rng.random(6000) < true_probs).astype(float)
    predicted_probs = fit_classifier(
        features[:4000], labels[:4000], [1, 1]
    ).probabilities(features[4000:])
    assert np.mean((predicted_probs > 0.5) == (true_probs[4000:] > 0.5)) > 0.93
    assert np.abs(predicted_probs - true_probs[4000:]).mean() < 0.04


def test_model_fitted_on_empty_input_returns_neutral_scores(spark):
    empty_df = documents(spark, [])
    fitted_model = fit_quality_model(
        empty_df, create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert filter_by_quality(empty_df, fitted_model, 0.3).collect() == []
    assert documents(spark, ROWS[:2]).select(fitted_model.score()).collect() == [
        (0.5,),
        (0.5,),
    ]

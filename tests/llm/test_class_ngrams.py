"""Test the class bigram model and exchange clustering against reference computations."""

import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from gaugeflow.llm.class_ngrams import END_TOKEN, fit_class_model, score_documents
from gaugeflow.llm.exchange import count_class_bigrams, cluster_items
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_typical_rows,
    split_words,
)

TRAINING_ROWS = (
    make_typical_rows(60) + make_edge_case_rows() + [(1000, "Opening", "a")] * 9
)
UNSEEN_ROWS = [(2000, "Never seen ÜBER words ba ke", "a")]


def tokenize(text):
    return [*split_words(text), END_TOKEN]


def get_item_classes(model, tokens):
    return model.item_classes[model.items.of(pa.array(tokens))].tolist()


def get_word_classes(model):
    return dict(model.vocabulary.select("word", "word_class").collect())


def get_class_transitions(model, word_classes, tokens):
    """Return a (previous class, current class) pair for each token."""
    item_classes = get_item_classes(model, tokens)
    return list(zip([0, *item_classes], map(word_classes.get, tokens, item_classes)))


@pytest.fixture(scope="module")
def model(spark):
    return fit_class_model(
        documents(spark, TRAINING_ROWS), classes=6, frequent_words=40, endings=30
    )


def test_scores_match_reference_with_partial_vocabulary_broadcast(spark, model):
    counts = Counter(token for _, text, _ in TRAINING_ROWS for token in tokenize(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert not model.vocabulary.filter("word_class != item_class").isEmpty()
    word_classes = get_word_classes(model)
    expected = []
    for doc_id, text, _ in TRAINING_ROWS + UNSEEN_ROWS:
        tokens = tokenize(text)
        log_count_sum = sum(log10(counts[token] + 0.1) for token in tokens)
        transitions = get_class_transitions(model, word_classes, tokens)
        class_factors = [
            model.transitions[a, b] / model.emission_totals[b] for a, b in transitions
        ]
        score = log_count_sum + sum(map(log10, class_factors))
        base_score = log_count_sum - len(tokens) * log10(
            counts.total() + 0.1 * (len(counts) + 1)
        )
        n_known = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                n_known,
                base_score,
                score,
                10 ** (-score / len(tokens)),
            )
        )

    scored_df = score_documents(
        documents(spark, TRAINING_ROWS + UNSEEN_ROWS), model, broadcast_words=25
    )
    actual = scored_df.collect()
    for rows in (actual, expected):
        rows.sort(key=lambda row: (str(row[0]), row[3]))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], 1e-9
    )


def test_transitions_match_smoothed_class_bigram_counts(model):
    word_classes = get_word_classes(model)
    bigram_counts = np.zeros_like(model.transitions)
    for _, text, _ in TRAINING_ROWS:
        for transition in get_class_transitions(model, word_classes, tokenize(text)):
            bigram_counts[transition] += 1
    n_successors = (bigram_counts > 0).sum(axis=1, keepdims=True)
    unigram_probs = (bigram_counts.sum(axis=0) + 0.1) / (
        bigram_counts.sum() + 0.1 * len(bigram_counts)
    )
    expected = (bigram_counts + n_successors * unigram_probs) / (
        bigram_counts.sum(axis=1, keepdims=True) + n_successors
    )
    np.testing.assert_allclose(model.transitions, expected)
    np.testing.assert_allclose(model.transitions.sum(axis=1), 1)


def test_emission_totals_cover_class_words_and_at_most_one_unseen_word(model):
    classes, counts = zip(*model.vocabulary.select("word_class", "count").collect())
    vocabulary_totals = np.bincount(
        classes, np.array(counts) + 0.1, len(model.emission_totals)
    )
    assert set(np.round(model.emission_totals - vocabulary_totals, 6)) == {0, 0.1}


def test_model_learns_parts_of_speech_and_beats_unigrams_on_held_out_text(spark):
    word_groups = [
        ["the", "a", "this"],
        ["river", "gauge", "flood", "dam"],
        ["meets", "feeds", "hides"],
    ]
    rng = random.Random(1)
    texts = [
        " ".join(rng.choice(group) for group in word_groups * 6) for _ in range(120)
    ]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    fitted_model = fit_class_model(documents(spark, rows[:100]), classes=3)
    word_classes = get_word_classes(fitted_model)
    assert sorted(
        sorted({word_classes[word] for word in group}) for group in word_groups
    ) == [[1], [2], [3]]

    reversed_row = (-1, " ".join(reversed(texts[100].split())), "a")
    scored_df = score_documents(
        documents(spark, [reversed_row, *rows[100:]]), fitted_model
    )
    reversed_result, *held_out = sorted(scored_df.collect())
    assert all(row.score > row.base_score for row in held_out)
    assert reversed_result.perplexity > 10 * max(row.perplexity for row in held_out)


def test_word_sweeps_reclassify_words_that_share_an_item(spark):
    nouns, verbs = ([f"{prefix}{i}ing" for i in range(30)] for prefix in "nv")
    word_groups = [["the"], ["dam"] * 30 + nouns, ["is"], ["dry"] * 30 + verbs]
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.choice(group) for group in word_groups * 10), "a")
        for n in range(220)
    ]
    train_df = documents(spark, rows[:200])
    held_out_df = documents(spark, rows[200:])
    params = {"classes": 5, "frequent_words": 4, "endings": 1}
    baseline_model = fit_class_model(train_df, word_sweeps=0, **params)
    refined_model = fit_class_model(train_df, **params)

    word_classes = get_word_classes(refined_model)
    assert len(set(map(get_word_classes(baseline_model).get, nouns + verbs))) == 1
    assert (
        {word_classes[word] for word in nouns}
        == {word_classes["dam"]}
        != {word_classes["dry"]}
    )
    assert {word_classes[word] for word in verbs} == {word_classes["dry"]}
    assert (
        get_word_classes(fit_class_model(train_df.repartition(3), **params))
        == word_classes
    )
    scored_rows = (
        sorted(score_documents(held_out_df, m, 10).collect())
        for m in (baseline_model, refined_model)
    )
    assert all(
        after.perplexity < before.perplexity for before, after in zip(*scored_rows)
    )


def test_exchange_clustering_converges_to_local_optimum():
    items = np.random.default_rng(3).zipf(1.3, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (np.roll(items, 1), items), 1)

    def log_likelihood(item_classes):
        class_bigrams = count_class_bigrams(bigrams, item_classes, 5)
        pair_counts, class_counts = (
            counts[counts > 0] for counts in (class_bigrams, class_bigrams.sum(axis=0))
        )
        return pair_counts @ np.log(pair_counts) - 2 * class_counts @ np.log(
            class_counts
        )

    assignments = cluster_items(bigrams, 4, sweeps=50)
    assert assignments[0] == 0 and log_likelihood(assignments) > log_likelihood(
        cluster_items(bigrams, 4, sweeps=0)
    )
    for item, target_class in np.ndindex(13, 4):
        candidate = np.where(np.arange(14) == item + 1, target_class + 1, assignments)
        assert log_likelihood(candidate) <= log_likelihood(assignments) + 1e-6


def test_model_fitted_on_empty_corpus_treats_all_words_as_unknown(spark):
    empty_df = documents(spark, [])
    fitted_model = fit_class_model(empty_df)
    assert score_documents(empty_df, fitted_model).isEmpty()
    (row,) = score_documents(documents(spark, UNSEEN_ROWS), fitted_model).collect()
    assert (row.n_tokens, row.n_known) == (7, 0)
    assert row.base_score == pytest.approx(0) and -10 < row.score < 0

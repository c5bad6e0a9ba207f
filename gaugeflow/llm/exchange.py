"""Exchange clustering (Kneser and Ney, 1993) for a count matrix and for a full vocabulary.

Matrix items are reassigned sequentially. Vocabulary words are reassigned in parallel on the
executors, using the class counts from the previous sweep (Uszkoreit and Brants, 2008).
"""

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate item bigram counts into a class bigram count matrix."""
    one_hot = np.eye(n_classes)[assignments]
    return one_hot.T @ bigrams @ one_hot


def _log_likelihood_gains(
    class_bigrams: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Compute the log-likelihood gain from adding an unassigned item to each class.

    ``next_counts`` and ``prev_counts`` count its successors and predecessors by class, and
    ``self_count`` is how often it follows itself. The caller accounts for the class size term.
    """
    baseline = _x_log_x(class_bigrams)
    diagonal = class_bigrams.diagonal()
    row_gains = _x_log_x(class_bigrams + next_counts) - baseline
    col_gains = _x_log_x(class_bigrams + prev_counts[:, None]) - baseline
    diag_gains = (
        _x_log_x(diagonal + next_counts + prev_counts + self_count)
        - baseline.diagonal()
    )
    summed_gains = row_gains.sum(axis=1) + col_gains.sum(axis=0)
    return summed_gains - row_gains.diagonal() - col_gains.diagonal() + diag_gains


def cluster_items(bigrams: np.ndarray, n_classes: int, sweeps: int) -> np.ndarray:
    """Assign each item a class from 1 to ``n_classes``; item 0, the text boundary, keeps class 0.

    Items are initialized round-robin in frequency order. Each is then moved in turn to the class
    that maximizes the class bigram likelihood, until convergence or for at most ``sweeps``
    iterations. Ties keep the current assignment, so the likelihood never decreases.
    """
    counts = bigrams.sum(axis=0)
    by_frequency = 1 + np.argsort(-counts[1:], kind="stable")
    assignments = np.zeros(len(counts), np.int64)
    assignments[by_frequency] = 1 + np.arange(len(by_frequency)) % n_classes
    class_bigrams = count_class_bigrams(bigrams, assignments, n_classes + 1)
    class_counts = class_bigrams.sum(axis=0)

    def reassign(item: int) -> bool:
        current = assignments[item]
        self_count = bigrams[item, item]
        next_counts = np.bincount(assignments, bigrams[item], n_classes + 1)
        prev_counts = np.bincount(assignments, bigrams[:, item], n_classes + 1)
        next_counts[current] -= self_count
        prev_counts[current] -= self_count

        def update_counts(class_id: int, sign: int) -> None:
            class_bigrams[class_id] += sign * next_counts
            class_bigrams[:, class_id] += sign * prev_counts
            class_bigrams[class_id, class_id] += sign * self_count
            class_counts[class_id] += sign * counts[item]

        update_counts(current, -1)
        gains = _log_likelihood_gains(
            class_bigrams, next_counts, prev_counts, self_count
        )
        gains -= 2 * (_x_log_x(class_counts + counts[item]) - _x_log_x(class_counts))
        best = 1 + gains[1:].argmax()
        assignments[item] = best if gains[best] > gains[current] + 1e-6 else current
        update_counts(assignments[item], 1)
        return assignments[item] != current

    for _ in range(sweeps):
        if not sum(reassign(item) for item in by_frequency if counts[item]):
            break
    return assignments


def _most_likely_class(class_bigrams: np.ndarray, smoothing: float) -> Column:
    """Return the class that maximizes the likelihood of a word's ``histories``."""
    n_classes = len(class_bigrams)
    log_probs = np.log(
        (class_bigrams + smoothing) / (class_bigrams + smoothing).sum(axis=0)
    )

    @F.arrow_udf("int")
    def predict_class(item_classes: pa.Array, histories: pa.Array) -> pa.Array:
        initial = item_classes.to_numpy()
        flat = histories.flatten()
        word_idx = np.repeat(
            np.arange(len(initial)), histories.value_lengths().to_numpy()
        )
        counts = np.zeros((len(initial), n_classes))
        counts[word_idx, flat.field("previous").to_numpy()] = flat.field(
            "count"
        ).to_numpy()
        # Unlike matmul, einsum rounds each word's sums identically regardless of batch size.
        scores = np.einsum("wp,pc->wc", counts, log_probs)
        scores[np.arange(len(initial)), initial] += log(n_classes)
        return pa.array(
            np.where(initial > 0, 1 + scores[:, 1:].argmax(axis=1), 0), pa.int32()
        )

    return predict_class("item_class", "histories")


def count_class_transitions(words: DataFrame, n_classes: int) -> np.ndarray:
    """Count transitions from each previous class (row) to each ``word_class`` (column)."""
    grouped = words.select("word_class", F.inline("histories")).groupBy(
        "previous", "word_class"
    )
    totals = grouped.agg(F.sum("count").alias("count")).toArrow()
    class_bigrams = np.zeros((n_classes, n_classes))
    prev_classes, word_classes, counts = (
        column.to_numpy() for column in totals.columns
    )
    class_bigrams[prev_classes, word_classes] = counts
    return class_bigrams


def assign_word_classes(
    words: DataFrame, class_bigrams: np.ndarray, sweeps: int, smoothing: float
) -> DataFrame:
    """Add a ``word_class`` column, starting from ``item_class`` and its class transition counts.

    ``class_bigrams`` has the layout returned by ``count_class_transitions``. ``histories`` lists
    the word's ``count`` after each ``previous`` class. A word is reassigned from its item's class
    only if the gain exceeds log(number of classes), the cost of encoding another class, so rare
    words are not moved by noise. No word moves into or out of class 0. Each sweep scans the table
    once and collects only the class count matrix to the driver.
    """
    assigned_df = words.withColumn("word_class", F.col("item_class"))
    for sweep in range(sweeps):
        if sweep:
            prev_bigrams = class_bigrams
            class_bigrams = count_class_transitions(assigned_df, len(class_bigrams))
            if np.array_equal(prev_bigrams, class_bigrams):
                break
        assigned_df = words.withColumn(
            "word_class", _most_likely_class(class_bigrams, smoothing)
        )
    return assigned_df

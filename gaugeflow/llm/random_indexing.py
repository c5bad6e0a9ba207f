"""Word vectors by random indexing (Kanerva et al., 2000), pooled into document features.

Every word has a sparse random *index vector*, and its *context vector* is the sum of the index
vectors of its neighbours over the whole corpus. Words are hashed into a fixed number of rows, so
the table size is constant and out-of-vocabulary words have a vector. Word *shapes* (leading and
trailing case, digits and punctuation) are embedded the same way, to generalise across rare words.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeflow.llm.batches import (
    lengths_to_offsets,
    chunk_slices,
    dictionary_encode_words,
    aggregate_counters,
    to_bytes_and_offsets,
)
from gaugeflow.llm.columns import select_id_and_text

SHAPE_ROWS = 4093
SIGNS = (1, 1, -1, -1)
# Scalar features after the mean vectors: consecutive repeat rate, overall repeat rate, log length.
POOLED_STATISTICS = 3


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return a 32-bit multilinear hash of each word."""
    coefficients = np.random.default_rng(0).integers(1 << 64, size=64, dtype=np.uint64)
    data, offsets = to_bytes_and_offsets(words)
    position = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return (
        np.add.reduceat(coefficients[position & 63] * data, offsets[:-1]) >> 32
    ).astype(np.int64)


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's length bucket and the character classes of its first and last two bytes."""
    char_class = np.arange(256)
    char_class[ord("a") : ord("z") + 1] = char_class[128:] = ord("a")
    char_class[ord("A") : ord("Z") + 1] = ord("A")
    char_class[ord("0") : ord("9") + 1] = ord("0")
    data, offsets = to_bytes_and_offsets(words)
    first, last = offsets[:-1], offsets[1:] - 1
    shape = np.digitize(np.diff(offsets), [4, 24])
    for position in (first, np.maximum(last - 1, first), last):
        shape = shape * 131 + char_class[data[position]]
    return shape % SHAPE_ROWS


def _compute_table_indices(
    texts: pa.Array, word_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the table indices of every word and of its shape, and each text's word offsets."""
    unique_words, codes, lengths = dictionary_encode_words(texts)
    word_ids = _hash_words(unique_words) % word_rows
    shape_ids = word_rows + _encode_word_shapes(unique_words)
    return (
        word_ids.astype(np.int32)[codes],
        shape_ids.astype(np.int32)[codes],
        lengths_to_offsets(lengths),
    )


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one row per word hash bucket, followed by one per shape."""

    table: np.ndarray

    @property
    def feature_blocks(self) -> tuple[int, ...]:
        """The width of each feature block: word vector, shape vector and scalar statistics."""
        return self.table.shape[1], self.table.shape[1], *[1] * POOLED_STATISTICS

    def of(self, words: pa.Array) -> np.ndarray:
        """Look up the vector of each word."""
        return self.table[_hash_words(words) % (len(self.table) - SHAPE_ROWS)]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's words into one feature row; a text without words gets zeros."""
        features = []
        for chunk in chunk_slices(texts):
            word_ids, shape_ids, offsets = _compute_table_indices(
                texts[chunk], len(self.table) - SHAPE_ROWS
            )
            features += [
                self._pool(word_ids[start:end], shape_ids[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
        return np.array(features, np.float32).reshape(
            len(texts), sum(self.feature_blocks)
        )

    def _pool(self, word_ids: np.ndarray, shape_ids: np.ndarray) -> np.ndarray:
        value_counts = [
            np.unique(ids, return_counts=True) for ids in (word_ids, shape_ids)
        ]
        sums = [
            counts.astype(np.float32) @ self.table[ids] for ids, counts in value_counts
        ]
        repeats = np.count_nonzero(word_ids[1:] == word_ids[:-1]), len(word_ids) - len(
            value_counts[0][0]
        )
        # Smooth with a pseudocount to avoid extreme means for very short texts.
        means = np.concatenate([*sums, repeats]) / (len(word_ids) + 4)
        return np.append(means, np.log1p(len(word_ids)))


def fit_word_vectors(
    docs: DataFrame, dimensions: int = 64, word_rows: int = 1 << 15, seed: int = 0
) -> WordVectors:
    """Fit word vectors by summing contexts over the corpus. Integer sums keep it deterministic.

    A word's vector is its index vector plus its context vector, both L2-normalised. Left and
    right neighbours contribute differently rotated index vectors, so word order matters.
    """
    num_rows = word_rows + SHAPE_ROWS
    random_keys = np.random.default_rng(seed).random((num_rows, dimensions))
    nonzero_dims = random_keys.argsort(axis=1)[:, : len(SIGNS)].T.astype(np.int16)
    left_dims = (nonzero_dims - 1) % dimensions
    right_dims = (nonzero_dims + 1) % dimensions

    def accumulate_contexts(sums: np.ndarray, texts: pa.Array) -> None:
        word_ids, shape_ids, offsets = _compute_table_indices(texts, word_rows)
        has_next = np.ones(len(word_ids), bool)
        has_next[offsets[offsets > 0] - 1] = False
        bigram_starts = np.flatnonzero(has_next)
        for ids in (word_ids, shape_ids):
            left = ids[bigram_starts]
            right = ids[bigram_starts + 1]
            for target, neighbour, rotated_dims in (
                (right, left, left_dims),
                (left, right, right_dims),
            ):
                row_offset = target * dimensions
                for sign, dims in zip(SIGNS, rotated_dims):
                    np.add.at(sums, row_offset + dims[neighbour], sign)

    contexts = aggregate_counters(
        select_id_and_text(docs), num_rows * dimensions, accumulate_contexts
    ).reshape(num_rows, dimensions)
    table = contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    table[np.arange(num_rows), nonzero_dims] += np.array(SIGNS)[:, None] / np.sqrt(
        len(SIGNS)
    )
    return WordVectors(table.astype(np.float32))

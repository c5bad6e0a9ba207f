"""Language-model scoring with class-based bigrams (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended per text.
The vocabulary is a table of unbounded size that stores the count and class of every word.

Classes are learned by exchange clustering in two phases. The first clusters *items*: either a
single frequent word, or all rarer words that share a suffix. The second starts from that result and
reassigns each vocabulary word individually, based on the classes that precede it. A word is
predicted from its own class but uses its item's class as context for the next word, so scoring
never has to look up word pairs. An out-of-vocabulary (OOV) word uses its item's class for both.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    chunks,
    dictionary_encode_words,
    aggregate_counters,
    map_batches,
    lookup_indices,
)
from gaugeflow.llm.columns import select_id_and_text
from gaugeflow.llm.exchange import (
    count_class_bigrams,
    count_class_transitions,
    cluster_items,
    assign_word_classes,
)
from gaugeflow.sources.workspace import materialize, staged

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""
SUFFIX_LENGTH = 3


@dataclass(frozen=True)
class ClusterItems:
    """Items to cluster, in order: the end token, frequent words, suffixes, and one catch-all."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the item index of each word."""
        word_idx = lookup_indices(words, self.words)
        suffix_idx = lookup_indices(
            pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH), self.endings
        )
        return np.select(
            [word_idx >= 0, suffix_idx >= 0],
            [word_idx, len(self.words) + suffix_idx],
            len(self) - 1,
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` holds the ``count`` and ``word_class`` per distinct ``word``.

    P(class | previous) is ``transitions[previous, class]``, and P(word | class) is
    ``(count + smoothing) / emission_totals[class]``.
    """

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    smoothing: float
    items: ClusterItems
    item_classes: np.ndarray
    transitions: np.ndarray
    emission_totals: np.ndarray

    @property
    def log_steps(self) -> np.ndarray:
        """Token log10 probabilities without the word count term, by ``[previous, class]``."""
        return np.log10(self.transitions / self.emission_totals)


def _tokenize(texts: pa.Array) -> EncodedWords:
    dictionary, codes, lengths = dictionary_encode_words(pc.ascii_lower(texts))
    token_ids = np.insert(codes, np.cumsum(lengths), len(dictionary))
    return EncodedWords(
        pa.concat_arrays([dictionary, pa.array([END_TOKEN])]), token_ids, lengths + 1
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_counts = [
            pa.table({"word": tokens.distinct, "count": np.bincount(tokens.codes)})
            for tokens in (_tokenize(chunk["text"]) for chunk in chunks([batch]))
        ]
        grouped = pa.concat_tables(chunk_counts).group_by("word", use_threads=False)
        totals = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        yield from totals.to_batches()


def _get_top_words(word_counts: DataFrame, limit: int) -> pa.Table:
    return word_counts.orderBy(F.desc("count"), "word").limit(limit).toArrow()


def _select_cluster_items(
    texts: DataFrame, max_words: int, max_suffixes: int
) -> ClusterItems:
    """Select the most frequent words, and the most frequent suffixes among the remaining words."""
    total = F.sum("count").alias("count")
    partial_counts = map_batches(texts, _count_tokens, "word string, count long")
    with staged(partial_counts.groupBy("word").agg(total)) as vocabulary:
        top_words = _get_top_words(
            vocabulary.filter(F.col("word") != END_TOKEN), max_words
        )
        word_items = [END_TOKEN, *top_words["word"].to_pylist()]
        rare_df = vocabulary.filter(~F.col("word").isin(word_items))
        by_suffix = rare_df.groupBy(
            F.right("word", F.lit(SUFFIX_LENGTH)).alias("word")
        ).agg(total)
        suffixes = _get_top_words(by_suffix, max_suffixes)
    return ClusterItems(
        pa.array(word_items), pa.array(suffixes["word"].to_pylist(), pa.string())
    )


def _count_bigrams(texts: DataFrame, items: ClusterItems) -> np.ndarray:
    size = len(items)

    def update_counts(counts: np.ndarray, text_chunk: pa.Array) -> None:
        tokens = _tokenize(text_chunk)
        item_ids = items.of(tokens.distinct)[tokens.codes]
        # np.roll wraps around, so the first word of every text is preceded by an end token.
        np.add.at(counts, np.roll(item_ids, 1) * size + item_ids, 1)

    return (
        aggregate_counters(texts, size * size, update_counts)
        .reshape(size, size)
        .astype(float)
    )


def _count_histories(
    texts: DataFrame, items: ClusterItems, item_classes: np.ndarray
) -> DataFrame:
    """Return each word's ``item_class``, ``count`` and ``histories`` (counts by previous class)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            dictionary, codes, _ = _tokenize(chunk["text"])
            classes = item_classes[items.of(dictionary)]
            keys = np.roll(classes[codes], 1) * len(dictionary) + codes
            keys, counts = np.unique(keys, return_counts=True)
            prev_classes, word_codes = np.divmod(keys, len(dictionary))
            yield pa.record_batch(
                {
                    "word": dictionary.take(word_codes),
                    "item_class": classes[word_codes].astype(np.int32),
                    "previous": prev_classes.astype(np.int32),
                    "count": counts,
                }
            )

    partial_counts = map_batches(
        texts, count_partition, "word string, item_class int, previous int, count long"
    )
    total = F.sum("count").alias("count")
    histories = F.collect_list(F.struct("previous", "count"))
    history_counts = partial_counts.groupBy("word", "item_class", "previous").agg(total)
    return history_counts.groupBy("word", "item_class").agg(
        total, histories.alias("histories")
    )


def fit_class_model(
    docs: DataFrame,
    classes: int = 32,
    frequent_words: int = 1200,
    endings: int = 800,
    sweeps: int = 8,
    word_sweeps: int = 3,
    smoothing: float = 0.1,
) -> ClassModel:
    """Count all tokens and bigrams in the documents, and cluster the words into classes.

    ``frequent_words`` and ``endings`` bound the size of the item bigram matrix, the largest
    statistic held on the driver. Clustering runs for up to ``sweeps`` iterations over items and
    ``word_sweeps`` iterations over individual words. Transitions use Witten-Bell smoothing.
    Emissions add ``smoothing`` to every count, and to one OOV word in each class that is empty or
    can receive OOV words.

    Duplicate rows are counted every time they occur. If the input is empty, every word is OOV.
    """
    texts = select_id_and_text(docs).select("text")
    items = _select_cluster_items(texts, frequent_words, endings)
    bigrams = _count_bigrams(texts, items)
    class_ids, item_classes = np.unique(
        cluster_items(bigrams, classes, sweeps), return_inverse=True
    )
    with staged(_count_histories(texts, items, item_classes)) as words:
        initial_counts = count_class_bigrams(bigrams, item_classes, len(class_ids))
        vocabulary = materialize(
            assign_word_classes(words, initial_counts, word_sweeps, smoothing)
        )

    class_bigrams = count_class_transitions(vocabulary, len(class_ids))
    class_counts = class_bigrams.sum(axis=0)
    vocab_sizes = np.zeros(len(class_ids), np.int64)
    by_class = vocabulary.groupBy("word_class").count().toArrow()
    vocab_sizes[by_class["word_class"].to_numpy()] = by_class["count"].to_numpy()

    priors = (class_counts + smoothing) / (class_counts + smoothing).sum()
    n_successors = np.maximum(np.count_nonzero(class_bigrams, axis=1), 1)[:, None]
    transitions = (class_bigrams + n_successors * priors) / (
        class_bigrams.sum(axis=1)[:, None] + n_successors
    )
    accepts_oov = np.isin(np.arange(len(class_ids)), item_classes[len(items.words) :])
    totals = class_counts + smoothing * np.maximum(vocab_sizes + accepts_oov, 1)
    n_tokens = int(class_counts.sum())
    n_distinct = int(vocab_sizes.sum())
    return ClassModel(
        vocabulary,
        n_tokens,
        n_distinct,
        smoothing,
        items,
        item_classes,
        transitions,
        totals,
    )


def _compute_partial_scores(
    docs: DataFrame, model: ClassModel, broadcast_words: int
) -> DataFrame:
    """Return each document's partial scores and its rare words, scored with their item's class."""
    common_vocab = _get_top_words(model.vocabulary, broadcast_words)
    common_words = common_vocab["word"].combine_chunks()
    # Rare words have index -1, so they contribute the appended 0 until the vocabulary join.
    log_counts = np.append(
        np.log10(common_vocab["count"].to_numpy() + model.smoothing), 0
    )
    word_classes = np.append(common_vocab["word_class"].to_numpy(), 0)
    items = model.items
    item_classes = model.item_classes
    log_steps = model.log_steps

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            dictionary, codes, lengths = _tokenize(chunk["text"])
            row_idx = np.repeat(np.arange(len(chunk)), lengths)
            classes = item_classes[items.of(dictionary)][codes]
            rank = lookup_indices(dictionary, common_words)[codes]
            prev_classes = np.roll(classes, 1)
            classes = np.where(rank < 0, classes, word_classes[rank])
            shape = len(chunk), len(dictionary), len(log_steps)
            keys = np.ravel_multi_index((row_idx, codes, prev_classes), shape)[rank < 0]
            keys, counts = np.unique(keys, return_counts=True)
            rare_rows, rare_codes, rare_prev = np.unravel_index(keys, shape)
            rare_words = pa.StructArray.from_arrays(
                [
                    dictionary.take(rare_codes),
                    rare_prev.astype(np.int32),
                    counts.astype(np.int32),
                ],
                ["word", "previous", "times"],
            )
            rare_offsets = lengths_to_offsets(
                np.bincount(rare_rows, minlength=len(chunk))
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": lengths.astype(np.int64),
                    "known": np.bincount(row_idx[rank >= 0], minlength=len(chunk)),
                    "log_counts": np.bincount(row_idx, log_counts[rank]),
                    "log_steps": np.bincount(row_idx, log_steps[prev_classes, classes]),
                    "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
                }
            )

    schema = (
        "doc_id long, n_tokens long, known long, log_counts double, log_steps double, "
        "rare array<struct<word: string, previous: int, times: int>>"
    )
    return select_id_and_text(docs).mapInArrow(score_partition, schema)


def score_documents(
    docs: DataFrame, model: ClassModel, broadcast_words: int = 200_000
) -> DataFrame:
    """Compute each row's log10 probability (``score``) and per-token ``perplexity``.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``base_score``, the log10 probability under a smoothed unigram model of the same counts.

    The ``broadcast_words`` most frequent vocabulary entries are broadcast to the tasks. The rest
    are joined, which gives the same result and keeps hot keys out of the shuffle. A null or empty
    text consists of just the end token. Duplicate rows and rows with a null id are scored
    independently.
    """
    indexed_scores = _compute_partial_scores(docs, model, broadcast_words).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_scores = materialize(indexed_scores)
    log_steps = F.lit(model.log_steps.ravel())
    offset = F.col("previous") * len(model.transitions)
    correction = (
        log_steps[offset + F.col("word_class")]
        - log_steps[offset + F.col("item_class")]
    )
    rare_scores = (
        partial_scores.select("row", F.inline("rare"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            F.sum("times").alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.col("count") + model.smoothing)).alias(
                "rare_logs"
            ),
            F.sum(F.col("times") * correction).alias("rare_gains"),
        )
    )
    n_known = F.col("known") + F.zeroifnull("rare_known")
    oov_log_counts = (F.col("n_tokens") - n_known) * log10(model.smoothing)
    log_counts = F.col("log_counts") + F.zeroifnull("rare_logs") + oov_log_counts
    log_total = log10(model.tokens + model.smoothing * (model.distinct_tokens + 1))
    score = log_counts + F.col("log_steps") + F.zeroifnull("rare_gains")
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )

"""Quality classification with a calibrated network on pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import release_memory
from gaugeflow.llm.classifier import Classifier, fit_classifier
from gaugeflow.llm.columns import doc_id, select_id_and_text, text_or_empty
from gaugeflow.llm.random_indexing import WordVectors, fit_word_vectors


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier. Both have a fixed size and are shipped to the executors."""

    vectors: WordVectors
    classifier: Classifier

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality, based only on the full text.

        Null text is scored as an empty string, and the result is never null.
        """
        vectors = self.vectors
        classifier = self.classifier

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            scores = classifier.probabilities(vectors.pool(texts))
            release_memory()
            return pa.array(scores)

        return predict_probability(text_or_empty())


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, sample_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels for up to ``sample_rows`` documents, sampled by id hash."""
    texts = select_id_and_text(docs)
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
    )

    @F.arrow_udf("binary")
    def embed(text_batch: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in vectors.pool(text_batch)], pa.binary()
        )

    pooled = texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "features", embed("text")
    )
    deduplicated = pooled.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    sample = deduplicated.toArrow().sort_by("doc_id")
    matrix = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
    return (
        matrix.reshape(-1, sum(vectors.feature_blocks)).astype(float),
        sample["label"].to_numpy(),
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, seed: int = 0
) -> QualityModel:
    """Fit word vectors on all documents and the classifier on up to ``sample_rows`` labelled ones.

    ``labels`` has columns ``doc_id`` and ``quality``. Labels other than 0 and 1, and labels with no
    matching document, are ignored. Examples are deduplicated by id, and conflicting labels are
    averaged. With no training examples, every text scores 0.5.
    """
    vectors = fit_word_vectors(docs, seed=seed)
    features, targets = _sample_labelled_documents(docs, labels, vectors, sample_rows)
    classifier = fit_classifier(features, targets, vectors.feature_blocks, seed=seed)
    return QualityModel(vectors, classifier)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, keeping duplicates and all columns."""
    return docs.filter(model.score() >= threshold)

"""Batch jobs that run the corpus operators on a data directory with production settings.

Each job takes ``(spark, data_dir)``, processes a full table and returns a report with one row per
input row, piece or neighbour. Large outputs are reported as checksums; call the operators
directly to get the token ids, spans and texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import (
    class_ngrams,
    mixing,
    multi_index,
    packing,
    quality,
    records,
    secret_scan,
    simhash,
    url_filter,
)
from gaugeflow.llm.columns import is_held_out
from gaugeflow.llm.tokenizing import read_vocabulary
from gaugeflow.llm.url_filter import ALLOW, BLOCK, Rule
from gaugeflow.sources.workspace import ScratchFolder

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}

LANGUAGE_MODEL_FOLDS = 10
QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def fit_quality(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Fit the quality model on ``docs`` using the labels in ``data_dir`` that are not held out."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.filter(~is_held_out(QUALITY_FOLDS)))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and add a CRC-32 of each piece's ``ids``."""
    vocabulary = read_vocabulary("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.pack_documents(docs, vocabulary, end_id=1, capacity=2048)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class bigram model trained on 90% of them."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = class_ngrams.fit_class_model(docs.filter(~held_out))
    return class_ngrams.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and report the position of each piece."""
    return pack_for_training(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Find the k nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return multi_index.search(multi_index.build_index(vectors), queries, k)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and the smallest id among its near-duplicates."""
    docs = read_corpus_table(spark, data_dir)
    return simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    score = fit_quality(docs, data_dir).score().alias("score")
    scored = docs.select("doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a corpus-sized mix."""
    plan = mixing.plan_mix(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the host link graph."""
    return url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as byte-level token id records, then read them back for the report.

    Without ``output_dir``, records go to a scratch folder that is removed on application exit.
    """
    records_dir = output_dir or str(ScratchFolder(spark))
    vocabulary = read_vocabulary("byte_bpe_50k.json", tokenizer_dir)
    records.write_records(
        read_corpus_table(spark, data_dir), records_dir, vocabulary, end_id=0
    )
    stored = records.read_records(spark, records_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, treating its source as the owner.

    Spans cover the full match, so an assignment's span starts at the name rather than the value.
    ``base_sha256`` hashes only the high-confidence spans, which do not depend on other documents.
    """
    scan = secret_scan.scan_secrets(read_corpus_table(spark, data_dir))

    def count_spans(field: str, value: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span[field] == value)
        return F.size(matching_spans).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.spans_by_document(scan, whole_matches=True).select(
        "doc_id",
        *(count_spans("kind", pattern.name) for pattern in secret_scan.STRICT_PATTERNS),
        F.sha2(format_spans(F.filter("spans", lambda s: s["sure"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("status", secret_scan.LIVE),
        count_spans("status", secret_scan.EXAMPLE),
    )

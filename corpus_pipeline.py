"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All
but the last preserve the input columns. Null texts are treated as empty, repeated rows are treated
as duplicates, and empty input produces empty output.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.llm import jobs, mixing, quality, secret_scan, simhash
from gaugeflow.sources.workspace import ScratchFolder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` in ``sf_dir``."""
    model = jobs.fit_quality(docs, sf_dir)
    return quality.filter_by_quality(docs, model, jobs.QUALITY_THRESHOLD)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every detected secret with a placeholder. No documents are dropped."""
    return secret_scan.redact_secrets(docs, secret_scan.scan_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Duplicates keep their id."""
    return mixing.mix_documents(docs, mixing.plan_mix(docs, jobs.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the token ids into training sequences, one row per segment."""
    return jobs.pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet and reading it back.

    Once an output is written, the stage's scratch tables and the previous output are deleted, so
    the shared directory never holds more than two copies of the corpus.
    """
    docs = jobs.read_corpus_table(spark, sf_dir)
    previous_output = nullcontext()
    for _, stage in STAGES:
        output = ScratchFolder(spark)
        with previous_output, scratch_scope():
            docs = output.keep(stage(spark, docs, sf_dir))
        previous_output = output
    return docs

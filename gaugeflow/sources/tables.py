"""Batch and streaming readers for the input tables, always using their declared schemas."""

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.sources.files import SharedPath
from gaugeflow.sources.outputs import ORIGINAL_PARTS_GLOB, StoredTable
from gaugeflow.sources.schemas import TABLE_SCHEMAS
from gaugeflow.sources.sizing import bounded_scan


def get_stored_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    """Return the ``StoredTable`` for the named input table, which may not have been written yet."""
    path = SharedPath(spark, f"{data_dir}/{name}")
    return StoredTable(path, TABLE_SCHEMAS[name], by_year=name == "water_daily")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists, either as plain Parquet or as a ``StoredTable``."""
    parquet_path = SharedPath(spark, f"{data_dir}/{name}.parquet")
    return parquet_path.exists() or get_stored_table(spark, data_dir, name).exists()


def read_table(
    spark: SparkSession, data_dir: str, name: str, years: Collection[int] | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a file or a directory.

    A ``StoredTable`` with the same name in ``data_dir`` takes precedence, so one job's output can
    be the next job's input. ``years`` prunes that table's year partitions.
    """
    stored_table = get_stored_table(spark, data_dir, name)
    if stored_table.exists():
        return stored_table.read(years)
    location = f"{data_dir}/{name}.parquet"
    return bounded_scan(
        spark, lambda reader: reader.schema(TABLE_SCHEMAS[name]).parquet(location)
    )


def table_signature(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Hash the tables' file names, sizes and modification times to detect stale results."""
    digest = hashlib.sha256()
    for name in filter(lambda name: has_table(spark, data_dir, name), names):
        locations = get_stored_table(spark, data_dir, name).locations()
        for location in locations or [f"{data_dir}/{name}.parquet"]:
            digest.update(repr(SharedPath(spark, location).stamp()).encode())
        digest.update(
            repr(sorted(read_table(spark, data_dir, name).inputFiles())).encode()
        )
    return digest.hexdigest()


def read_daily(
    spark: SparkSession, data_dir: str, years: Collection[int] | None = None
) -> DataFrame:
    """Read the raw daily records. ``years`` only prunes partitions, so other years may be included."""
    return read_table(spark, data_dir, "water_daily", years)


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the site locations table."""
    return read_table(spark, data_dir, "site_locations")


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON documents, repartitioned if needed for parallel parsing."""
    return repartition_for_parsing(read_table(spark, data_dir, name))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition by the first column if the scan would leave at least half the cores idle.

    JSON compresses so well that a single file split can take seconds to parse. Inputs with enough
    splits are returned unchanged, so large inputs are never shuffled here.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores, df.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Open a file stream over the table that ``read_table`` currently resolves to.

    A ``StoredTable`` emits each write once: compacted, replaced and aborted parts are skipped.
    """
    rate_options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )

    def read_stream(location: str, **options) -> DataFrame:
        return bounded_scan(
            spark,
            lambda reader: reader.schema(TABLE_SCHEMAS[name])
            .options(**rate_options, **options)
            .parquet(location),
            streaming=True,
        )

    stored_table = get_stored_table(spark, data_dir, name)
    if stored_table.exists():
        df = read_stream(
            f"{stored_table.path}/{ORIGINAL_PARTS_GLOB}", recursiveFileLookup=True
        )
        _, excluded_parts = stored_table.edition()
        return (
            df.filter(~F.col("_metadata.file_path").rlike("|".join(excluded_parts)))
            if excluded_parts
            else df
        )
    location = f"{data_dir}/{name}.parquet"
    if SharedPath(spark, location).is_file():
        # The streaming file source requires a directory or a glob, so wrap a single file in a glob.
        location = f"{data_dir}/{{{name}.parquet}}"
    return read_stream(location)

"""Partition sizing, so that larger inputs produce more tasks rather than larger ones.

Daily records expand to about 20x their on-disk size in an aggregation or sort, and their features
to about 100x. Spark's default partition sizes are based on stored bytes, so a single task would
otherwise need gigabytes of memory.
"""

from collections.abc import Callable, Mapping
from math import ceil

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

# On-disk bytes per scan task.
SCAN_BYTES = 8 << 20
# On-disk bytes of daily records per feature-building task: about 100,000 to 300,000 rows.
SERIES_BYTES = 2 << 20
# On-disk input bytes per shuffle partition.
PARTITION_BYTES = 4 << 20
# Target size, in shuffle bytes, when adaptive query execution coalesces small partitions.
MERGED_BYTES = 8 << 20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def parquet_options() -> dict[str, object]:
    """Return Parquet write options: zstd compression and row groups sized for ``bounded_scan``."""
    return {"compression": "zstd", "parquet.block.size": SCAN_BYTES}


def _get_max_partition_bytes(spark: SparkSession) -> str:
    """Return the session's file split size, capped at ``SCAN_BYTES``."""
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return str(min(configured_bytes, SCAN_BYTES))


def bounded_scan(
    spark: SparkSession,
    read: Callable[[DataFrameReader | DataStreamReader], DataFrame],
    streaming: bool = False,
) -> DataFrame:
    """Call ``read`` with a reader that limits each scan task to ``SCAN_BYTES`` or one row group.

    A scan takes its split size from the session that opened the files. They are opened in a cloned
    session, so the caller's configuration is unchanged.
    """
    scan_session = spark._jsparkSession.cloneSession()
    scan_session.conf().set(_MAX_PARTITION_BYTES_KEY, _get_max_partition_bytes(spark))
    reader = spark.readStream if streaming else spark.read
    reader._jreader = scan_session.readStream() if streaming else scan_session.read()
    return _bind_to_session(read(reader), spark)


def clone_session(spark: SparkSession, settings: Mapping[str, int]) -> SparkSession:
    """Clone the session and apply ``settings``, leaving the original session unchanged."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def _bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, rows._jdf.logicalPlan()), spark
    )


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables from plan statistics, ignoring unknown sizes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return sum(size for size in sizes if size != unknown_size)


def size_shuffle_partitions(rows: DataFrame) -> DataFrame:
    """Return ``rows`` configured with one shuffle partition per ``PARTITION_BYTES`` of source data.

    ``repartition`` would shuffle before partial aggregation and send all rows of a hot key to one
    task. Instead, large inputs are bound to a cloned session, whose settings also apply to all
    downstream transformations. The caller's configuration is unchanged.
    """
    spark = rows.sparkSession
    num_partitions = ceil(_estimate_source_bytes(rows) / PARTITION_BYTES)
    if num_partitions <= 1 or rows.isStreaming:
        return rows
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = {
        _SHUFFLE_PARTITIONS_KEY: max(
            num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        ),
        _ADVISORY_PARTITION_SIZE_KEY: min(
            MERGED_BYTES, parse_bytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY))
        ),
    }
    return _bind_to_session(rows, clone_session(spark, settings))


def repartition_by_site(daily_df: DataFrame) -> DataFrame:
    """Repartition stored, cleaned records by site, sized so feature computation does not spill."""
    spark = daily_df.sparkSession
    num_partitions = ceil(_estimate_source_bytes(daily_df) / SERIES_BYTES)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return daily_df.repartition("site_code")
    # With fewer partitions than the other side of a join, the wide rows would be shuffled again.
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    return daily_df.repartition(max(num_partitions, shuffle_partitions), "site_code")

"""Scratch storage for intermediate results that are reused across the steps of a job."""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow.sources.files import SharedPath
from gaugeflow.sources.sizing import bounded_scan, parquet_options

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="gaugeflow-")


def shared_folder(spark: SparkSession) -> SharedPath:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if location:
        return SharedPath(spark, location)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return SharedPath(spark, _local_scratch_dir())


class ScratchFolder(SharedPath):
    """A uniquely named temporary directory, created under the shared directory.

    It is deleted when its ``with`` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{shared_folder(spark)}/gaugeflow-scratch-{uuid4().hex}"
        )
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *_) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def write(self, rows: DataFrame, *partition_by: str, **options) -> str:
        """Write ``rows`` as Parquet to a new subdirectory and return its path."""
        location = f"{self}/{uuid4().hex}"
        # Dictionary encoding saves little space on measurements and slows writes of wide tables.
        options = {**parquet_options(), "parquet.enable.dictionary": False, **options}
        rows.write.options(**options).partitionBy(*partition_by).parquet(location)
        return location

    def keep(self, rows: DataFrame, *partition_by: str, **options) -> DataFrame:
        """Write ``rows`` as Parquet to a new subdirectory and read them back."""
        location = self.write(rows, *partition_by, **options)
        return bounded_scan(
            self.spark, lambda reader: reader.schema(rows.schema).parquet(location)
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table in the shared directory and read them back.

    Downstream steps benefit from column pruning and accurate size statistics, and the written data
    survives executor loss. The table is deleted when the current ``scratch_scope`` exits, or
    otherwise when the application ends.
    """
    scratch = ScratchFolder(rows.sparkSession)
    scope = _scope.get()
    return (scratch if scope is None else scope.enter_context(scratch)).keep(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up tables materialized in a block or decorated job. Its result must be saved elsewhere."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a scratch table that is deleted when the ``with`` block exits."""
    with ScratchFolder(rows.sparkSession) as scratch:
        yield scratch.keep(rows)


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so evaluating it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

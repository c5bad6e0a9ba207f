"""Generic DataFrame helpers shared by the operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.sources.workspace import materialize


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it. It does not
    inline through a generator, so the columns are generated from a one-element array.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(columns)))))


def prevent_pruning(df: DataFrame, *exclude: str) -> DataFrame:
    """Add an optimizer barrier so that several consumers can reuse the upstream shuffle.

    The data is unchanged. Spark reuses an exchange only if its consumers read the same columns and
    rows, and it does not push projections or filters below a generator. Columns in ``exclude``
    bypass the generator, so they can still be pruned and any partitioning on them is preserved.
    """
    passthrough_columns = [name for name in df.columns if name in exclude]
    barrier_struct = F.struct(*(name for name in df.columns if name not in exclude))
    return df.select(*passthrough_columns, F.inline(F.array(barrier_struct))).select(
        df.columns
    )


def with_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    totals_struct = totals_df.select(F.struct(*totals_df.columns)).scalar()
    return df.withColumn("_totals", totals_struct).select(*df.columns, "_totals.*")


def stack_records(
    key_column: str, records: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per record, with its key in ``key_column``."""
    structs = [
        F.struct(*alias_columns({key_column: F.lit(name), **record}))
        for name, record in records.items()
    ]
    return F.inline(F.array(*structs))


def get_top_n(
    df: DataFrame, n: int, rank_column: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked from 1.

    Each task sends only its local top ``n`` rows.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def with_running_offset(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str],
    weight: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative ``weight`` of all preceding rows, avoiding a single-partition window.

    The sum restarts for each group of the ``within`` columns, which must be non-null. Rows are
    range-partitioned and summed in parallel, so only per-partition totals are combined in one task.
    The partitions are materialized first because Spark resamples range boundaries on each run.
    """
    ranged_df = df.repartitionByRange(*within, *order_by)
    ranged_df = materialize(
        ranged_df.withColumns({"_range": F.spark_partition_id(), "_weight": weight})
    )

    def sum_preceding(window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_weight").over(preceding_window), F.lit(0))

    keys = [*within, "_range"]
    totals_df = ranged_df.groupBy(*keys).agg(F.sum("_weight").alias("_weight"))
    start_offset = sum_preceding(Window.partitionBy(*within).orderBy("_range")).alias(
        "_start"
    )
    offset = F.col("_start") + sum_preceding(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return ranged_df.join(totals_df.select(*keys, start_offset), keys).select(
        *df.columns, offset.alias(output_column)
    )

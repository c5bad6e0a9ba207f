"""Key operations: deduplication, lookups of existing keys, and surrogate id generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the Bloom filter, which bounds the broadcast size.
BLOOM_FILTER_WORDS = 1 << 20


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], agg_func: str
) -> DataFrame:
    order_expr = (
        order_cols[0] if len(order_cols) == 1 else f"struct({', '.join(order_cols)})"
    )
    value_cols = [name for name in df.columns if name not in key_cols]
    agg_exprs = [
        F.expr(f"{agg_func}(`{name}`, {order_expr}) AS `{name}`") for name in value_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs).select(df.columns)


def keep_first(df: DataFrame, key_cols: Sequence[str], *order_cols: str) -> DataFrame:
    """Keep the first row per key, ordered by ``order_cols``. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so each task partially aggregates before the shuffle
    and a skewed key does not overload one task.
    """
    return _deduplicate_by_key(df, key_cols, order_cols, "min_by")


def keep_last(df: DataFrame, key_cols: Sequence[str], *order_cols: str) -> DataFrame:
    """Keep the last row per key, ordered by ``order_cols``. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, key_cols, order_cols, "max_by")


def in_range_of(df: DataFrame, col_name: str) -> Column:
    """Build a pushdown-friendly predicate for the column's min-max range in ``df``."""
    # Collect the bounds as strings, since PySpark cannot create date literals before the year 1000.
    bounds = df.agg(
        F.min(col_name).cast("string"), F.max(col_name).cast("string")
    ).first()
    return F.col(col_name).between(
        *(F.lit(bound).cast(df.schema[col_name].dataType) for bound in bounds)
    )


def get_distinct_years(df: DataFrame) -> list[int]:
    """Return the distinct calendar years of ``obs_date``."""
    return [year for (year,) in df.select(F.year("obs_date")).distinct().collect()]


def apply_bloom_filter(
    existing_df: DataFrame, incoming_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Prefilter ``existing_df`` to the keys in ``incoming_df`` without shuffling the existing rows.

    Uses a Bloom filter in which each key sets two bits of one word. The false positive rate grows
    with the number of keys, so an exact join must follow. Key types must match on both sides.
    """
    hash_expr = f"xxhash64({', '.join(key_cols)})"
    word_index = F.expr(f"pmod({hash_expr}, {BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_expr} >> {shift}) & 63))" for shift in (32, 40)
        )
    )
    bloom_df = incoming_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return existing_df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def find_existing_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return incoming keys that already exist. ``incoming_df`` is reread, so materialize it first.

    The scan of ``existing_df`` is pruned to the incoming range of the last key column, then
    semi-joined on the key. If Spark can broadcast the incoming keys, the existing table is never
    shuffled; otherwise only its distinct keys are.
    """
    candidate_keys_df = (
        existing_df.filter(in_range_of(incoming_df, key_cols[-1]))
        .select(*key_cols)
        .distinct()
    )
    return candidate_keys_df.join(
        incoming_df.select(*key_cols), list(key_cols), "left_semi"
    )


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``."""
    return incoming_df.join(
        find_existing_keys(incoming_df, existing_df, key_cols),
        list(key_cols),
        "left_anti",
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum value of an id column, or 0 if there are no rows."""
    return df.agg(F.max(id_col)).first()[0] or 0


def with_new_ids(
    df: DataFrame, id_col: str, key_cols: Sequence[str], max_id: int
) -> DataFrame:
    """Assign unique surrogate ids greater than ``max_id``. Rows must have distinct keys.

    Rows are numbered within hash buckets and the buckets are interleaved, so the ids are nearly
    contiguous, need no global sort, and are deterministic across task retries.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = df.withColumn("_lane", F.pmod(F.hash(*key_cols), F.lit(num_buckets)))
    bucket = F.col("_lane")
    row_no = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key_cols)).cast("long")
    )
    new_id = (row_no - 1) * num_buckets + bucket + (max_id + 1)
    return (
        bucketed_df.repartitionById(num_buckets, bucket)
        .withColumn(id_col, new_id)
        .drop("_lane")
    )

"""Assign train, validation and test sets in a ``split`` column. Unassigned rows get null."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import percent
from gaugeflow.measures import DAY_KEY, TARGET
from gaugeflow.operators.frames import stack_records
from gaugeflow.sources.workspace import materialize

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

TEST_YEAR = 2024
VALIDATION_PCT = 15
SEED = 42

# A row's hash (``draw``) is the leading bits of its digest. The search for a year's cutoff resolves
# _RADIX_BITS of the hash per pass, until the remaining rows are few enough to sort in one task.
_HASH_BITS = 32
_RADIX_BITS = 8
MAX_SORTED_ROWS = 1_000_000


def in_split(*splits: str) -> Column:
    """Return a predicate matching rows in any of the given splits."""
    return F.col("split").isin(*splits)


@dataclass(frozen=True)
class SplitStrategy:
    """Split configuration. Chronological validates on whole years, balanced on a random sample."""

    scheme: str = "balanced"
    test_year: int = TEST_YEAR
    validation_years: int = 1
    validation_pct: int = VALIDATION_PCT
    seed: int = SEED

    def __post_init__(self):
        if self.scheme not in ("balanced", "chronological"):
            raise ValueError(
                f"a split is balanced or chronological, not {self.scheme!r}"
            )

    def label(self, df: DataFrame, stored: bool = False) -> DataFrame:
        """Add the ``split`` column, materializing the input unless it is already ``stored``."""
        if self.scheme == "balanced":
            validation_pct = self.validation_pct
            return assign_balanced_splits(
                df, self.test_year, validation_pct, self.seed, stored=stored
            )
        df = df if stored else materialize(df)
        return assign_chronological_splits(df, self.test_year, self.validation_years)


def assign_chronological_splits(
    df: DataFrame, test_year: int = TEST_YEAR, validation_years: int = 1
) -> DataFrame:
    """Test on one year, validate on the years just before it, and train on all earlier ones."""
    year = F.year("obs_date")
    split = (
        F.when(year == test_year, TEST)
        .when(year.between(test_year - validation_years, test_year), VALIDATION)
        .when(year < test_year, TRAIN)
    )
    return df.withColumn("split", split)


def assign_balanced_splits(
    df: DataFrame,
    test_year: int = TEST_YEAR,
    validation_pct: int = VALIDATION_PCT,
    seed: int = SEED,
    max_sorted_rows: int = MAX_SORTED_ROWS,
    stored: bool = False,
) -> DataFrame:
    """Test on one year, and validate on an exact-size sample of earlier rows, stratified by year.

    The validation rows are those with the lowest digest of seed, site and date, so membership does
    not depend on row order or partitioning. Rows with a null discharge are left unassigned. The
    input is materialized to a scratch table, which makes the result cheap to read repeatedly.
    If the input is already ``stored``, only its keys are materialized.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *DAY_KEY))
    row_hash = F.conv(F.substring(digest, 1, _HASH_BITS // 4), 16, 10).cast("long")
    year = F.when(F.isnotnull(TARGET), F.year("obs_date"))
    hashed_df = df.withColumns({"draw": row_hash, "stratum": year})
    if stored:
        population_df = materialize(hashed_df.select(*DAY_KEY, "draw", "stratum"))
    else:
        population_df = hashed_df = materialize(hashed_df)

    stratum = F.col("stratum")
    sort_key = F.struct(digest.alias("digest"), *DAY_KEY)
    cutoffs_df = _find_validation_cutoffs(
        population_df.filter(stratum < test_year),
        sort_key,
        validation_pct,
        max_sorted_rows,
    )
    # The hash decides nearly every row; the full digest is recomputed only to break ties.
    is_tie = F.expr("draw = last_draw")
    is_validation = F.when(is_tie, sort_key <= F.col("last_ticket")).otherwise(
        F.expr("draw < last_draw")
    )
    split = (
        F.when(stratum == test_year, TEST)
        .when(is_validation, VALIDATION)
        .when(stratum < test_year, TRAIN)
    )
    joined_df = hashed_df.join(F.broadcast(cutoffs_df), "stratum", "left")
    return joined_df.select(*df.columns, split.alias("split"))


def _find_validation_cutoffs(
    population_df: DataFrame, sort_key: Column, share_pct: int, max_sorted_rows: int
) -> DataFrame:
    """Find the hash and sort key of each year's last validation row.

    Sorting a whole year would run in a single task. Instead, radix selection counts rows per hash
    prefix, keeps the bucket containing the target rank, and sorts only that bucket. Only one row
    per calendar year is collected between passes.
    """
    prefix_window_sql = "OVER (PARTITION BY stratum ORDER BY prefix)"
    counts_df = population_df.groupBy("stratum", _hash_prefix(_RADIX_BITS)).count()
    counts_df = counts_df.selectExpr(
        "*", f"sum(count) OVER (PARTITION BY stratum) * {share_pct:d} DIV 100 AS rank"
    )
    for bits in range(_RADIX_BITS, _HASH_BITS + 1, _RADIX_BITS):
        cutoff_buckets = (
            counts_df.selectExpr(
                "stratum",
                "prefix",
                "count",
                f"rank - sum(count) {prefix_window_sql} + count AS rank",
            )
            .filter("rank BETWEEN 1 AND count")
            .toArrow()
        )
        candidates_df = population_df.select("*", _hash_prefix(bits)).join(
            F.broadcast(population_df.sparkSession.createDataFrame(cutoff_buckets)),
            ["stratum", "prefix"],
        )
        if max(cutoff_buckets["count"].to_pylist(), default=0) <= max_sorted_rows:
            break
        counts_df = candidates_df.groupBy(
            "stratum", "rank", _hash_prefix(bits + _RADIX_BITS)
        ).count()

    row_no = F.row_number().over(Window.partitionBy("stratum").orderBy("last_ticket"))
    cutoffs_df = (
        candidates_df.withColumn("last_ticket", sort_key)
        .withColumn("place", row_no)
        .filter("place = rank")
        .selectExpr("stratum", "draw AS last_draw", "last_ticket")
    )
    return population_df.sparkSession.createDataFrame(cutoffs_df.toArrow())


def _hash_prefix(bits: int) -> Column:
    return F.shiftright("draw", _HASH_BITS - bits).alias("prefix")


def summarize_splits(split_df: DataFrame) -> DataFrame:
    """Return each split's record count, percentage of all rows, and discharge mean and stddev."""
    stats_by_split = {}
    for split in SPLITS:
        discharge = F.when(in_split(split), F.col(TARGET))
        stats_by_split[split] = {
            "records": F.count(discharge),
            "share_pct": percent(F.count(discharge), F.count("*")),
            "discharge_mean": F.avg(discharge),
            "discharge_std": F.stddev_samp(discharge),
        }
    return split_df.select(stack_records("split", stats_by_split))

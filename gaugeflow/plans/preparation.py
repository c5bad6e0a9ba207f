"""Jobs that split the model rows and build, scale and audit the full feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.measures import DAY_KEY, TARGET
from gaugeflow.operators import audit, features, scaling, splits
from gaugeflow.operators.cleaning import get_model_rows
from gaugeflow.operators.features import INPUT_COLUMNS
from gaugeflow.operators.splits import TRAIN, SplitStrategy, in_split
from gaugeflow.sources.feature_sets import FeatureSet, feature_origin
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.tables import read_daily, read_sites
from gaugeflow.sources.workspace import materialize, scratch_scope

SPLIT_FEATURES_TABLE = "training_table"
UNSPLIT_FEATURES_TABLE = "engineered_features"


def chronological_split(
    spark: SparkSession, data_dir: str, *, test_year: int = splits.TEST_YEAR
) -> DataFrame:
    """Split the model rows by time: ``test_year`` for testing, the prior year for validation."""
    split_df = splits.assign_chronological_splits(
        get_model_rows(read_daily(spark, data_dir)), test_year
    )
    return split_df.dropna(subset="split").select(
        *DAY_KEY, TARGET, "gage_height", "split"
    )


def balanced_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_year: int = splits.TEST_YEAR,
    validation_pct: int = splits.VALIDATION_PCT,
    seed: int = splits.SEED,
) -> DataFrame:
    """Hold out ``test_year`` for testing and a seeded sample of each earlier year for validation.

    This gives the validation and training sets the same mix of wet and dry years.
    """
    df = get_model_rows(read_daily(spark, data_dir)).select(*DAY_KEY, TARGET)
    split_df = splits.assign_balanced_splits(
        df, test_year, validation_pct, seed
    ).dropna(subset="split")
    return split_df.select(*DAY_KEY, F.year("obs_date").alias("year"), "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the chronological and balanced splits by size and discharge distribution."""
    df = get_model_rows(read_daily(spark, data_dir)).select(*DAY_KEY, TARGET)
    balanced_df = splits.assign_balanced_splits(df)
    chronological_summary_df = splits.summarize_splits(
        splits.assign_chronological_splits(balanced_df)
    )
    return chronological_summary_df.selectExpr(
        "'chronological' AS scheme", "*"
    ).unionByName(
        splits.summarize_splits(balanced_df).selectExpr("'balanced' AS scheme", "*")
    )


@scratch_scope()
def training_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    split: SplitStrategy = SplitStrategy(),
    file_format: str = "parquet",
) -> DataFrame:
    """Write the training, validation and test sets with all 58 features, plus the feature list.

    Rows are split first and all statistics are fitted on the training set to prevent leakage from
    the held-out sets. The first seven rows of each series are dropped; remaining null features are
    filled with 0.
    """
    sites_df = read_sites(spark, data_dir)
    features_df = features.build_training_rows(
        get_model_rows(read_daily(spark, data_dir)), sites_df, split
    )
    feature_set = FeatureSet(OutputFolder(spark, output_dir), SPLIT_FEATURES_TABLE)
    lineage = feature_origin(spark, data_dir, split)
    return feature_set.save(
        features.as_feature_table(features_df, sites_df),
        INPUT_COLUMNS,
        lineage,
        file_format,
    )


@scratch_scope()
def engineered_feature_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the features of all model rows as one unsplit table, plus the feature list.

    Series are not split and statistics are fitted on all years. This suits exploration, but causes
    data leakage if part of the table is used as a test set.
    """
    sites_df = read_sites(spark, data_dir)
    df = materialize(get_model_rows(read_daily(spark, data_dir)))
    df = features.handle_missing(features.create_unsplit_features(df, sites_df))
    feature_set = FeatureSet(OutputFolder(spark, output_dir), UNSPLIT_FEATURES_TABLE)
    lineage = feature_origin(spark, data_dir)
    return feature_set.save(
        features.as_feature_table(df, sites_df), INPUT_COLUMNS, lineage, file_format
    )


def _build_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = get_model_rows(read_daily(spark, data_dir))
    return features.build_split_features(df, read_sites(spark, data_dir))


def _build_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.handle_missing(_build_split_features(spark, data_dir))


def feature_null_profile(
    spark: SparkSession, data_dir: str, *, limit: int = 15
) -> DataFrame:
    """List the features with the most nulls in each split, before imputation."""
    return features.profile_nulls(_build_split_features(spark, data_dir), limit)


def feature_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows dropped for insufficient history and the nulls filled with 0, per split."""
    return features.summarize_row_loss(_build_split_features(spark, data_dir))


def scaler_fit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit a standard scaler for the features and target on the training set, and save it."""
    train_df = _build_training_rows(spark, data_dir).filter(in_split(TRAIN))
    return OutputFolder(spark, output_dir).save("scaler", scaling.fit_scaler(train_df))


def scaled_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's standardised, clipped features and standardised target.

    The features are not materialized. They are computed from the narrow daily records twice: once
    to fit the scaler on the training set and once to apply it.
    """
    features_df = _build_training_rows(spark, data_dir)
    scaler = scaling.Scaler.fit(features_df.filter(in_split(TRAIN)))
    scaled_target = scaler.scaled_target().alias("scaled_discharge")
    return features_df.select(
        *DAY_KEY, "split", scaler.features().alias("features"), scaled_target
    )


def scaled_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the scaled training matrix: range before and after clipping, mean and spread."""
    train_df = _build_training_rows(spark, data_dir).filter(in_split(TRAIN))
    return scaling.compute_matrix_stats(train_df, scaling.Scaler.fit(train_df))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both feature pipelines for split overlap, target leakage and climatology leakage.

    The unsplit pipeline fits climatology on held-out rows and is expected to fail the last check,
    which is why the final model does not use it.
    """
    sites_df = read_sites(spark, data_dir)
    split_df = splits.assign_balanced_splits(
        get_model_rows(read_daily(spark, data_dir))
    )
    # Both pipelines receive these columns, but the audit compares only the features.
    passthrough_columns = (TARGET, "dissolved_oxygen")

    def build_split_first(df: DataFrame) -> DataFrame:
        return features.build_complete_features(df, sites_df, passthrough_columns)

    def build_unsplit(df: DataFrame) -> DataFrame:
        unsplit_df = df.withColumnRenamed("split", "label")
        features_df = features.create_unsplit_features(
            unsplit_df, sites_df, passthrough_columns
        )
        with_split_df = features_df.withColumnRenamed("label", "split").dropna(
            subset="split"
        )
        return features.handle_missing(with_split_df)

    reports = [
        audit.audit_build(split_df, build_fn).select(
            F.lit(name).alias("feature_set"), "*"
        )
        for name, build_fn in (
            ("split_first", build_split_first),
            ("unsplit", build_unsplit),
        )
    ]
    return reports[0].unionByName(reports[1])

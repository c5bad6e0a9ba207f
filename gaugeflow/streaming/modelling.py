"""Streaming jobs that incrementally update features, predictions and accuracy metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.dates import year_end
from gaugeflow.measures import DAY_KEY, SITE_KEY
from gaugeflow.models.bundle import ModelBundle
from gaugeflow.operators import cleaning, evaluation, features, refresh, series
from gaugeflow.operators.features import TrainingStatistics
from gaugeflow.operators.splits import TEST_YEAR, assign_balanced_splits
from gaugeflow.plans.scoring import FINAL_MODEL
from gaugeflow.sources.history import SeriesHistory
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.schemas import TABLE_SCHEMAS, build_daily_schema
from gaugeflow.sources.stores import UpsertTable
from gaugeflow.sources.tables import read_daily, read_sites
from gaugeflow.sources.workspace import scratch_scope
from gaugeflow.streaming.runner import MicroBatchConfig, StreamingJob


def stream_rolling_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Update each site's lag and rolling features as its daily records arrive.

    Rows are recomputed if their lookback window gets a late record or a duplicate with a lower id.
    """
    job = StreamingJob("rolling_features", OutputFolder(spark, output_dir), pacing)
    feature_cols = (*series.LAG_COLUMNS, *series.ROLLING_COLUMNS)
    table = UpsertTable(
        job.output, job.name, build_daily_schema(*feature_cols), DAY_KEY
    )
    history = SeriesHistory(job.output, job.name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with history.absorb(
            cleaning.clean_daily_records(batch_df), batch_id
        ) as daily_df:
            affected_df = refresh.compute_affected_features(daily_df)
            table.upsert(
                affected_df.selectExpr(
                    *DAY_KEY, *feature_cols, "NOT modelled AS withdrawn"
                )
            )

    job.run(job.read(data_dir, "water_daily"), process_batch)
    return table.read()


@scratch_scope()
def _fit_history(
    output: OutputFolder, history: DataFrame, sites: DataFrame
) -> tuple[TrainingStatistics, DataFrame]:
    """Return the training statistics and each site's latest rows, saved on the job's first run."""
    *stats_tables, recent_table = [
        output.table(f"history_{name}")
        for name in (*TrainingStatistics._fields, "recent_days")
    ]
    if recent_table.exists():
        return (
            TrainingStatistics(*[table.read() for table in stats_tables]),
            recent_table.read(),
        )
    split_df = assign_balanced_splits(cleaning.get_model_rows(history))
    tables_with_stats = zip(
        stats_tables, TrainingStatistics.fit(split_df, sites), strict=True
    )
    training_stats = TrainingStatistics(
        *[table.replace(df) for table, df in tables_with_stats]
    )
    return training_stats, recent_table.replace(
        refresh.get_latest_rows_per_site(split_df.drop("split"))
    )


def stream_discharge_estimates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: MicroBatchConfig = MicroBatchConfig(),
    model_dir: str | None = None,
    model_name: str = FINAL_MODEL,
) -> DataFrame:
    """Score incoming daily records dated after the test year with a saved model.

    Earlier records are static history, used for training statistics and initial lookback rows.
    Late records and duplicates with a lower id cause the affected predictions to be recomputed.
    """
    job = StreamingJob("discharge_estimates", OutputFolder(spark, output_dir), pacing)
    table = UpsertTable(job.output, job.name, TABLE_SCHEMAS["flow_estimates"], DAY_KEY)
    bundle = ModelBundle.load(spark, model_dir or data_dir, model_name)
    is_history = F.col("obs_date") <= year_end(F.lit(TEST_YEAR))
    training_stats, recent_df = _fit_history(
        job.output,
        read_daily(spark, data_dir).filter(is_history),
        read_sites(spark, data_dir),
    )
    is_withdrawn = ~(F.col("modelled") & features.has_history())
    prediction = F.when(~F.col("withdrawn"), bundle.estimate())
    history = SeriesHistory(job.output, job.name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with history.absorb(
            cleaning.clean_daily_records(batch_df), batch_id
        ) as daily_df:
            lookback_df = recent_df.join(
                daily_df.select("site_code").distinct(), "site_code", "left_semi"
            )
            daily_df = daily_df.unionByName(
                lookback_df, allowMissingColumns=True
            ).fillna(False, "changed")
            affected_df = refresh.compute_affected_features(daily_df)
            features_df = training_stats.attach(affected_df).withColumn(
                "withdrawn", is_withdrawn
            )
            table.upsert(
                evaluation.as_results(
                    features.fill_missing_inputs(features_df), prediction, "withdrawn"
                )
            )

    job.run(job.read(data_dir, "water_daily").filter(~is_history), process_batch)
    return table.read()


def stream_site_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Update each site's running accuracy metrics as scored rows arrive.

    The state is a few values per site and does not grow over time, so it uses Spark's state store.
    """
    job = StreamingJob("site_metrics", OutputFolder(spark, output_dir), pacing)
    metrics_df = evaluation.evaluate_by_site(
        evaluation.filter_scored(job.read(data_dir, "flow_estimates"))
    )
    table = UpsertTable(job.output, job.name, metrics_df.schema.toDDL(), SITE_KEY)
    job.run(metrics_df, lambda batch_df, _: table.upsert(batch_df), "update")
    return table.read()

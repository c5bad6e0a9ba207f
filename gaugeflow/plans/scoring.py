"""Batch inference jobs for saved models.

Bundles are loaded from ``model_dir``, which defaults to ``data_dir``. Set ``features_dir`` to score
a saved ``training_table`` instead of building one. ``clip`` bounds the standardised features and
``floor`` applies a lower bound to the predictions; the plain network is trained with neither
(``clip=None`` or ``inf``).
"""

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.accuracy import PREDICTED
from gaugeflow.measures import DAY_KEY, TARGET
from gaugeflow.models.bundle import ModelBundle
from gaugeflow.models.importance import compute_masking_effects
from gaugeflow.operators import cleaning, evaluation, features
from gaugeflow.operators.scaling import CLIP_LIMIT
from gaugeflow.operators.site_profile import ENCODING_COLUMN
from gaugeflow.operators.splits import (
    SPLITS,
    TEST,
    TEST_YEAR,
    VALIDATION,
    in_split,
    assign_balanced_splits,
)
from gaugeflow.plans.preparation import SPLIT_FEATURES_TABLE
from gaugeflow.sources.feature_sets import FeatureSet
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.tables import read_daily, read_sites
from gaugeflow.sources.workspace import materialize, scratch_scope, create_literal_df

log = logging.getLogger(__name__)

FINAL_MODEL = "regularized"

_MODEL_CARD_FIELDS = {
    "model_name": "string",
    "hidden_layers": "string",
    "input_count": "int",
    **{f"{split}_rows": "bigint" for split in SPLITS},
    **{
        f"{split}_{metric}": "double"
        for split in (VALIDATION, TEST)
        for metric in ("r2", "mae", "rmse")
    },
}


def _load_training_rows(
    spark: SparkSession, data_dir: str, features_dir: str | None
) -> DataFrame:
    if features_dir is not None:
        return FeatureSet(
            OutputFolder(spark, features_dir), SPLIT_FEATURES_TABLE
        ).load()[0]
    df = cleaning.get_model_rows(read_daily(spark, data_dir))
    return features.build_training_rows(df, read_sites(spark, data_dir))


@scratch_scope()
def batch_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = FINAL_MODEL,
    clip: float | None = CLIP_LIMIT,
    floor: bool = True,
    features_dir: str | None = None,
) -> DataFrame:
    """Score the validation and test sets with a saved model, and write the predictions."""
    bundle = ModelBundle.load(spark, model_dir or data_dir, model_name)
    holdout_df = _load_training_rows(spark, data_dir, features_dir).filter(
        in_split(VALIDATION, TEST)
    )
    predictions_df = evaluation.as_results(
        holdout_df, bundle.estimate(clip=clip, floor=floor), "split"
    )
    return OutputFolder(spark, output_dir).save("predictions", predictions_df)


@scratch_scope()
def model_card(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    features_dir: str | None = None,
    models_per_pass: int = 8,
) -> DataFrame:
    """Write a model card for each saved model: layers, split sizes and held-out metrics.

    Bundles are loaded and scored in batches of ``models_per_pass``. Each card is also written as a
    timestamped JSON file.
    """
    output, model_dir = OutputFolder(spark, output_dir), model_dir or data_dir
    model_names = ModelBundle.saved_names(spark, model_dir)
    features_df = _load_training_rows(spark, data_dir, features_dir)
    cards = []
    if len(model_names) > models_per_pass and features_dir is None:
        features_df = materialize(features_df)
    for offset in range(0, len(model_names), models_per_pass):
        batch_names = model_names[offset : offset + models_per_pass]
        cards += _build_model_cards(
            features_df,
            [ModelBundle.load(spark, model_dir, name) for name in batch_names],
        )
    for card in cards:
        output.report("model_card", card)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _MODEL_CARD_FIELDS.items()
    )
    return output.save("model_cards", create_literal_df(spark, cards, schema))


def _build_model_cards(
    features_df: DataFrame, bundles: Sequence[ModelBundle]
) -> Iterator[dict]:
    """Yield a model card per bundle, evaluating all models in a single pass over the data."""
    metrics_df = evaluation.compare_models(
        features_df, {bundle.name: bundle.estimate() for bundle in bundles}
    )
    metrics_by_model = {row.model_name: row.asDict() for row in metrics_df.collect()}
    for bundle in bundles:
        card = metrics_by_model[bundle.name] | {
            "hidden_layers": ",".join(map(str, bundle.hidden_layers)),
            "input_count": len(bundle.scaler.inputs),
        }
        yield {name: card[name] for name in _MODEL_CARD_FIELDS}


def input_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = FINAL_MODEL,
    clip: float | None = CLIP_LIMIT,
    floor: bool = True,
    features_dir: str | None = None,
) -> DataFrame:
    """Measure feature importance as the change in test predictions when each is set to its mean.

    The model is not retrained, so correlated features can appear unimportant.
    """
    bundle = ModelBundle.load(spark, model_dir or data_dir, model_name)
    test_df = _load_training_rows(spark, data_dir, features_dir).filter(in_split(TEST))
    return compute_masking_effects(test_df, bundle, clip, floor)


def saved_model_spot_check(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = FINAL_MODEL,
    clip: float | None = CLIP_LIMIT,
    floor: bool = True,
    features_dir: str | None = None,
    year: int = TEST_YEAR,
    month: int = 7,
    dates: int = 3,
) -> DataFrame:
    """Load a saved model and score the test rows for the first few dates of a month.

    Each row includes the metrics for the whole slice, and the best-fitting site is flagged.
    """
    bundle = ModelBundle.load(spark, model_dir or data_dir, model_name)
    test_df = _load_training_rows(spark, data_dir, features_dir).filter(in_split(TEST))
    month_df = materialize(evaluation.filter_by_month(test_df, year, month))
    if month_df.isEmpty():
        log.warning(
            "there are no test rows in %d-%02d, so there is nothing to score",
            year,
            month,
        )
    prediction_col = bundle.estimate(clip=clip, floor=floor)
    predictions_df = evaluation.as_results(
        evaluation.filter_earliest_dates(month_df, dates), prediction_col
    )
    return evaluation.build_spot_check(materialize(predictions_df), dates)


@scratch_scope()
def estimate_missing_discharge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = FINAL_MODEL,
    clip: float | None = CLIP_LIMIT,
    floor: bool = True,
) -> DataFrame:
    """Predict discharge for daily records that have a gage height but no valid discharge.

    Predictions are written to a separate table, ``estimated_discharge``, and are never mixed with
    measurements. They are less reliable for sites that are not in the training set.
    """
    bundle = ModelBundle.load(spark, model_dir or data_dir, model_name)
    gage_height_df = (
        cleaning.clean_daily_records(read_daily(spark, data_dir))
        .dropna(subset="gage_height")
        .drop("id")
    )
    features_df = features.create_features(
        assign_balanced_splits(gage_height_df),
        read_sites(spark, data_dir),
        per_split=False,
    )
    features_df = features_df.withColumn(
        "site_in_training", F.isnotnull(ENCODING_COLUMN)
    )
    prediction_col = bundle.estimate(clip=clip, floor=floor).alias(PREDICTED)
    predictions_df = features.handle_missing(
        features_df.filter(F.isnull(TARGET))
    ).select(*DAY_KEY, "gage_height", prediction_col, "site_in_training")
    return OutputFolder(spark, output_dir).save("estimated_discharge", predictions_df)

"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re

import pytest
from pyspark.sql import functions as F

from gaugeflow.catalog import JOBS
from gaugeflow.measures import DAY_KEY
from gaugeflow.operators import cleaning, features, keys, splits
from gaugeflow.sources.tables import read_daily, read_sites, read_table
from gaugeflow.sources.workspace import materialize


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    [
        "site_discovery",
        "parameter_catalog",
        "combined_readings",
        "response_outcomes",
    ],
)
def test_each_document_is_parsed_once(spark, sample_dir, name):
    assert get_executed_plan(JOBS[name](spark, sample_dir)).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "named_site_records",
        "dataset_overview_report",
        "availability_by_state_year",
        "site_features",
        "error_by_state_season",
    ],
)
def test_large_tables_are_not_broadcast_or_cross_joined(
    spark, sample_dir, as_if_large, name
):
    assert not re.search(
        "Broadcast|Cartesian", get_executed_plan(JOBS[name](spark, sample_dir))
    )


def test_feature_rows_are_shuffled_once_and_stay_in_the_jvm(
    spark, sample_dir, as_if_large
):
    model_df = cleaning.get_model_rows(read_daily(spark, sample_dir))
    sites_df = read_sites(spark, sample_dir)
    features_df = features.create_features(
        materialize(splits.assign_chronological_splits(model_df)), sites_df
    )
    table_df = features.as_feature_table(features.handle_missing(features_df), sites_df)
    assert not re.search("Python|InArrow|InPandas", get_executed_plan(table_df))

    # The feature rows are the left input of every join, so follow each node's first child.
    node = table_df._jdf.queryExecution().executedPlan().initialPlan()
    node_names = []
    while node.children().nonEmpty():
        node = node.children().head()
        node_names.append(node.nodeName())
    assert node_names.count("Exchange") == 1 and "SortMergeJoin" in node_names


def test_site_profile_and_centroids_share_one_aggregate(spark, sample_dir, as_if_large):
    features_df = JOBS["site_features"](spark, sample_dir)
    features_df.collect()
    assert re.search(
        r"ReusedExchange \[site_code#\d+, train#", get_executed_plan(features_df)
    )


@pytest.mark.parametrize("scheme", ["balanced", "chronological"])
def test_materialized_rows_are_labelled_without_copying(spark, sample_dir, scheme):
    model_df = materialize(cleaning.get_model_rows(read_daily(spark, sample_dir)))
    in_place_df, copied_df = (
        splits.SplitStrategy(scheme).label(model_df, is_stored)
        for is_stored in (True, False)
    )
    assert set(in_place_df.inputFiles()) == set(model_df.inputFiles())
    assert set(in_place_df.collect()) == set(copied_df.collect())


@pytest.mark.parametrize(
    "name", ["daily_standardize", "duplicate_keys", "chronological_split"]
)
def test_duplicates_are_partially_aggregated_before_single_shuffle(
    spark, sample_dir, name
):
    node_names = re.findall(
        r"\w+Aggregate|Exchange|Window",
        get_executed_plan(JOBS[name](spark, sample_dir)),
    )
    assert node_names == ["HashAggregate", "Exchange", "HashAggregate"]


def test_filters_and_projections_are_pushed_down(spark, sample_dir, capsys):
    JOBS["named_site_records"](spark, sample_dir).explain("formatted")
    JOBS["duplicate_keys"](spark, sample_dir).explain("formatted")
    plans = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(obs_date,2024-01-01)" in plans
        and "EqualTo(state_code,WI)" in plans
    )
    assert "ReadSchema: struct<id:bigint,site_code:string,obs_date:date>" in plans


def test_outliers_are_limited_before_the_shuffle(spark, sample_dir):
    plan = get_executed_plan(JOBS["zscore_outliers"](spark, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_large_outlier_limit_uses_two_stage_ranking(spark, sample_dir):
    small_limit_df, large_limit_df = (
        JOBS["zscore_outliers"](spark, sample_dir, threshold=0, limit=limit)
        for limit in (50, 1200)
    )
    assert get_executed_plan(large_limit_df).count("Window [") == 2
    assert set(large_limit_df.where("rank_no <= 50").collect()) == set(
        small_limit_df.collect()
    )
    assert large_limit_df.where("measure = 'discharge'").count() == 1200


def test_small_batch_filters_existing_rows_with_semi_join_before_shuffle(
    spark, sample_dir
):
    existing_df = read_daily(spark, sample_dir)
    batch_df = materialize(
        existing_df.where(F.year("obs_date") == 2025).select(*DAY_KEY)
    )
    node_names = re.findall(
        r"LeftSemi|HashAggregate",
        get_executed_plan(keys.filter_new_rows(batch_df, existing_df, DAY_KEY)),
    )
    assert node_names == ["HashAggregate", "HashAggregate", "LeftSemi"]

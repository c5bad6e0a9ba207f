"""Tests that AQE splits skewed join partitions when one site or site-day has a third of the rows."""

import pytest

from gaugeflow.catalog import JOBS

# Low thresholds make Spark treat these small test tables as large ones.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hot")
    daily_df = spark.range(0, 24_000, 1, 8).selectExpr(
        "id",
        "string(if(id % 3 = 0, 0, id % 997)) AS site_code",
        "DATE '2024-07-01' AS obs_date",
        "double(id) AS discharge",
    )
    daily_df.write.parquet(f"{data_dir}/water_daily.parquet")
    sites_df = daily_df.selectExpr("site_code", "'WI' AS state_code").distinct()
    sites_df.write.parquet(f"{data_dir}/site_locations.parquet")
    record_json_expr = (
        "to_json(struct(site_code, obs_date AS date, discharge, 1 AS gage_height,"
        " 1 AS stream_elevation, 1 AS temperature, 1 AS dissolved_oxygen)) AS record_json"
    )
    offers_df = daily_df.selectExpr(
        "id AS offer_id", "id AS batch_id", record_json_expr
    )
    offers_df.write.parquet(f"{data_dir}/daily_offers.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", ["named_site_records"])
def test_skewed_join_partition_is_split(spark, hot_dir, name):
    session = spark.newSession()
    for conf_key, value in LARGE_DATA_CONFIG.items():
        session.conf.set(conf_key, value)
    result_df = JOBS[name](session, hot_dir)
    assert result_df.toArrow().num_rows >= 24_000
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()

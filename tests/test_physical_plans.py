"""Tests for the physical plan properties that queries rely on to scale."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.series_builders import table
from tideloom.operators.grid import grid_bounds, filter_to_grid
from tideloom.plans import meters, overview, planners, requests, retail
from tideloom.sources.tables import SCHEMAS

NATIVE_ONLY_QUERIES = [
    *(
        requests.request_features,
        requests.request_grid_audit,
        requests.request_daily_profile_approx,
    ),
    *(
        retail.product_direct_training_set,
        retail.product_feature_screening,
        retail.product_country_baseline_backtest,
    ),
    *(
        meters.meter_direct_training_set,
        meters.meter_lag_correlations,
        meters.rolling_origin_backtest,
    ),
    *(
        planners.plan_alignment_check,
        planners.plan_leaderboard,
        planners.forecast_comparison_table,
    ),
    *(overview.feed_extents, overview.holdout_split_summary),
]


@pytest.fixture
def plan_of(spark, small_dir, configure, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(query):
        query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", NATIVE_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_preparation_and_scoring_stay_distributed_and_in_the_jvm(plan_of, query):
    assert not re.search(
        "Python|Arrow|SinglePartition|Broadcast|Cartesian", plan_of(query)
    )


def test_filters_are_pushed_down_and_unused_columns_are_pruned(plan_of):
    plan = plan_of(retail.product_features)
    assert (
        "GreaterThan(quantity,0)" in plan and "Not(StringStartsWith(invoice,C))" in plan
    )
    assert "description" not in plan and "voltage" not in plan_of(meters.meter_features)


@pytest.mark.parametrize(
    "query",
    [
        retail.product_direct_training_set,
        meters.meter_lag_correlations,
        meters.meter_sarima_fixed,
    ],
)
def test_shuffles_once_for_aggregation_and_once_for_downstream_steps(plan_of, query):
    plan = plan_of(query)
    assert plan.count("Exchange") == 2 and "Join" not in plan
    assert "partial_sum" in plan.rpartition("Exchange")[2]


def test_single_long_series_does_not_skew_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    timestamps = [
        datetime(2024, 1, 1) + timedelta(minutes=5 * step) for step in range(288 * 80)
    ]
    samples_df = table(
        spark,
        "balancer_id bigint, ts timestamp_ntz, y double",
        [(1, ts, 1.0) for ts in timestamps],
    )
    on_grid_df = filter_to_grid(
        samples_df, grid_bounds(samples_df, requests.SAMPLE_SPEC), requests.SAMPLE_SPEC
    )
    partition_sizes = [
        row["count"]
        for row in on_grid_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == len(timestamps)
        and max(partition_sizes) < len(timestamps) / 4
    )


def test_samples_are_joined_to_grid_once(plan_of):
    assert plan_of(requests.request_features).count("Join") == 1


def test_multi_decade_gap_does_not_skew_partitions(spark):
    first_ts = datetime(1970, 1, 1)
    last_ts = datetime(2024, 3, 1)
    counts_df = table(
        spark,
        SCHEMAS["request_counts"],
        [(1, first_ts, 0.0, last_ts), (1, last_ts, 2.0, last_ts)],
    )
    partition_stats = (
        requests.build_interpolated_grid(counts_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("y"))
        .collect()
    )
    _, partition_sizes, totals = zip(*partition_stats)
    num_steps = (last_ts - first_ts) // timedelta(minutes=5) + 1
    assert (
        sum(partition_sizes) == num_steps
        and max(partition_sizes) < num_steps / 4
        and sum(totals) == pytest.approx(num_steps)
    )


def test_meter_clock_reset_does_not_skew_partitions(spark, tmp_path):
    readings = [
        (1, date, "00:00:00", power, *["0"] * 6)
        for date, power in (("1/1/1970", "0.0"), ("1/3/2024", "2.0"))
    ]
    table(spark, SCHEMAS["meter_readings"], readings).write.parquet(
        str(tmp_path / "meter_readings.parquet")
    )
    by_partition = meters.meter_recent_series(spark, str(tmp_path)).groupBy(
        F.spark_partition_id()
    )
    _, partition_sizes, totals, holdout_counts = zip(
        *by_partition.agg(F.count("*"), F.sum("y"), F.count_if("is_test")).collect()
    )
    num_hours = (datetime(2024, 3, 1) - datetime(1970, 1, 1)) // timedelta(hours=1) + 1
    assert sum(partition_sizes) == num_hours and max(partition_sizes) < num_hours / 4
    assert sum(totals) == pytest.approx(num_hours) and sum(holdout_counts) == 48

"""Tests for per-period totals with additional aggregates."""

from datetime import timedelta

from pyspark.sql import functions as F

from tests.series_builders import MONDAY, hourly_spec, make_points_df
from tideloom.operators.series import sum_by_period


def test_sum_by_period_collects_samples_without_sort_aggregate(spark, capsys):
    samples = {0: 0.1, 5: 0.2, 10: None, 60: None}
    df = make_points_df(
        spark,
        [("a", MONDAY + timedelta(minutes=minute), y) for minute, y in samples.items()],
    )
    totals_df = sum_by_period(
        df, hourly_spec(), samples=F.sort_array(F.collect_list("y"))
    )
    totals_df.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    assert [row[2:] for row in totals_df.orderBy("ts").collect()] == [
        (2, 0.3, [0.1, 0.2]),
        (0, 0.0, []),
    ]

"""Tests for the exact timestamps of each hour's first and last meter reading."""

from datetime import datetime

from tests.awkward_tables import write_tables
from tideloom.plans import meters
from tideloom.sources.tables import read_table


def test_span_timestamps_are_built_after_hourly_aggregation(spark, tmp_path, capsys):
    raw_timestamps = [
        ("1/2/2024", "7:10:05"),
        ("01/02/2024", "07:09:59"),
        ("1/2/2024", "7:59:59"),
        ("1/2/2024", "7:xx:00"),
    ]
    data_dir = write_tables(
        tmp_path,
        meter_readings=[(1, *raw_ts, "1.5", *["0"] * 6) for raw_ts in raw_timestamps],
    )
    hourly_df = meters.hourly_means_with_span(
        read_table(spark, data_dir, "meter_readings")
    )
    hourly_df.explain()
    assert "make_dt_interval" not in capsys.readouterr().out.rpartition("Exchange")[2]
    (row,) = hourly_df.select("n_rows", "first_ts", "last_ts").collect()
    assert tuple(row) == (
        3,
        datetime(2024, 2, 1, 7, 9, 59),
        datetime(2024, 2, 1, 7, 59, 59),
    )

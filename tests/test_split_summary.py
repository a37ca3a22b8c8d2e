"""Tests for the holdout split summary, using synthetic samples."""

from datetime import datetime

import pytest

from tests.awkward_tables import DAY, HOUR, INF, MINUTE, NAN, write_tables
from tideloom.plans import overview

START = datetime(2024, 3, 1)

# Maps each balancer ID to the (value, delay in days) deliveries for the last step of its forecast origin hour.
AT_ORIGIN = {
    1: [(-7.5, 0), (-7.5, 0)],
    2: [(4.0, 0), (None, 1)],
    3: [(None, 0), (4.0, 1)],
    4: [(NAN, 0), (-4.0, 0), (None, 0)],
    5: [(4.0, 0), (INF, 1)],
    6: [],
}


@pytest.fixture
def data_dir(spark, tmp_path):
    rows = [(None, START, 1.0, START), (1, None, 1.0, START), (7, START, None, START)]
    for balancer_id, deliveries in AT_ORIGIN.items():
        rows += [
            (balancer_id, START, 1.5, START),
            (balancer_id, START + 48 * HOUR, 2.5, START),
        ]
        rows += [
            (balancer_id, START + 55 * MINUTE, value, START + delay * DAY)
            for value, delay in deliveries
        ]
    return write_tables(
        tmp_path, request_counts=rows, invoice_lines=[], meter_readings=[]
    )


def test_gap_at_origin_uses_latest_delivery(spark, data_dir):
    rows = overview.holdout_split_summary(spark, data_dir).collect()
    expected = {
        str(balancer_id): (1, 48, balancer_id in (2, 5, 6)) for balancer_id in AT_ORIGIN
    } | {"7": (0, 1, False)}
    assert {
        row.series_id: (row.n_train, row.n_test, row.gap_at_origin) for row in rows
    } == expected


def test_request_values_are_zeroed_in_scan_stage(spark, data_dir, capsys):
    overview.holdout_split_summary(spark, data_dir).explain()
    scan_stage = (
        capsys.readouterr().out.partition("FileScan")[0].rpartition("Exchange")[2]
    )
    assert "THEN 0.0 END AS requests" in scan_stage

"""Tests for the request grid's shuffle behaviour, using synthetic samples."""

import re
from datetime import datetime

from pyspark.sql import functions as F

from tests.awkward_tables import DAY, MINUTE, NAN
from tests.series_builders import table
from tideloom.plans import requests
from tideloom.session import parallelism
from tideloom.sources.tables import SCHEMAS

START = datetime(2024, 3, 1, 23, 54)


def make_request_counts_df(spark, rows):
    return table(spark, SCHEMAS["request_counts"], rows)


def collect_grid(counts_df):
    rows = (
        requests.build_interpolated_grid(counts_df)
        .orderBy("balancer_id", "ts")
        .collect()
    )
    return [
        (
            row.balancer_id,
            (row.ts - START) // MINUTE,
            row.observed,
            row.y,
            row.is_filled,
        )
        for row in rows
    ]


def test_deduplication_and_grid_share_one_shuffle(spark, capsys):
    requests.build_interpolated_grid(
        make_request_counts_df(spark, [(1, START, 1.0, START)] * 2)
    ).explain()
    plan = capsys.readouterr().out
    samples_side = plan.partition("Join")[2]
    assert not re.search(r"hashpartitioning\([^)]*\bts#", plan)
    assert samples_side.index("partial_max(struct") < samples_side.index("Exchange")


def test_daily_arrays_are_shuffled_without_per_sample_timestamps(spark, capsys):
    requests.build_interpolated_grid(
        make_request_counts_df(spark, [(1, START, 1.0, START)])
    ).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert not any("knots#" in columns for columns in shuffle_inputs)
    assert (
        sum("places#" in columns and "values#" in columns for columns in shuffle_inputs)
        == 2
    )


def test_hot_keys_are_deduplicated_before_shuffle(spark):
    num_deliveries = requests.FLOOD_DELIVERIES + 1
    hot_key_rows = [
        (1, START, float(-delay), START + delay * MINUTE)
        for delay in range(num_deliveries)
    ]
    counts_df = make_request_counts_df(
        spark, [*hot_key_rows, *[(2, START, 5.0, START)] * 2, (None, START, 6.0, START)]
    )
    deduplicated_df = requests.deduplicate_hot_keys(
        counts_df, requests.daily_delivery_stats(counts_df)
    )
    assert dict(deduplicated_df.groupBy("balancer_id").count().collect()) == {
        1: 1,
        2: 2,
        None: 1,
    }
    assert collect_grid(counts_df) == [
        (1, 0, 1 - num_deliveries, 1 - num_deliveries, False),
        (2, 0, 5, 5, False),
    ]


def test_hot_key_deduplication_is_limited_to_most_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(requests, "FLOOD_DELIVERIES", 1)
    num_balancers = 20 * parallelism(spark)
    counts_df = make_request_counts_df(
        spark,
        [
            (balancer_id, START, 1.0, START)
            for balancer_id in [*range(num_balancers)] * 2 + [7] * 9
        ],
    )
    row_counts_df = (
        requests.deduplicate_hot_keys(
            counts_df, requests.daily_delivery_stats(counts_df)
        )
        .groupBy("balancer_id")
        .count()
    )
    assert tuple(
        row_counts_df.agg(F.count("*"), F.min("count"), F.max("count")).first()
    ) == (num_balancers, 1, 2)


def test_grid_handles_null_duplicate_and_off_grid_samples(spark):
    next_day = START + DAY
    rows = [
        *((None, START, 1.0, START), (1, None, 1.0, START), (2, None, 1.0, START)),
        *((1, START - 5 * MINUTE, NAN, START), (1, START + MINUTE, 99.0, next_day)),
        *(
            (1, START, 3.0, START),
            (1, START, 3.0, START),
            (1, START, None, START),
            (1, START, 99.0, None),
        ),
        *(
            (1, START + 5 * MINUTE, 99.0, START),
            (1, START + 5 * MINUTE, None, next_day),
        ),
        *(
            (1, START + 15 * MINUTE, 6.0, None),
            (1, START + 22 * MINUTE, 99.0, next_day),
        ),
    ]
    assert collect_grid(make_request_counts_df(spark, rows)) == [
        (1, -5, None, None, False),
        (1, 0, 3, 3, False),
        (1, 5, None, 4, True),
        (1, 10, None, 5, True),
        (1, 15, 6, 6, False),
        (1, 20, None, 6, False),
    ]
    assert collect_grid(make_request_counts_df(spark, [])) == []

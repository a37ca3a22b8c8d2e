from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_tables import HOUR, MINUTE, NAN
from tests.series_builders import (
    MONDAY,
    collect_column,
    make_hourly_df,
    hourly_spec,
    make_points_df,
    table,
)
from tideloom.operators import cleaning, series
from tideloom.operators.grid import regularize
from tideloom.operators.profiles import describe
from tideloom.sources.tables import union_tables
from tideloom.spec import DAILY, FIVE_MINUTES, SeriesSpec

SPEC = hourly_spec()
IRREGULAR_ROWS = [
    ("a", MONDAY + minutes * MINUTE, y) for minutes, y in ((10, 2), (50, 4), (120, 5))
]


def test_cleaning_is_case_sensitive_and_drops_null_and_nan(spark):
    rows = [
        ("100", 2, 1),
        ("C101", 2, 1),
        ("c102", 3, 1),
        ("103", 0, 1),
        ("104", 1, 0),
        (None, 1, 1),
        ("105", 1, NAN),
    ]
    lines_df = table(spark, "invoice string, quantity bigint, price double", rows)
    valid_df = cleaning.keep_positive(
        cleaning.drop_cancellations(lines_df, "invoice", "C"), ["quantity", "price"]
    )
    assert collect_column(valid_df, "invoice", ("invoice",)) == ["100", "c102"]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    union_df = union_tables(
        [
            table(spark, "a int, b int", [(1, 2)]),
            table(spark, "b int, a int, c int", [(2, 1)]),
        ]
    )
    assert [tuple(row) for row in union_df.collect()] == [(1, 2, None)] * 2


def test_empty_period_sums_to_zero_but_has_no_mean(spark):
    assert collect_column(
        series.resample_sum(make_points_df(spark, IRREGULAR_ROWS), SPEC)
    ) == [6, 0, 5]
    assert collect_column(
        series.resample_mean(make_points_df(spark, IRREGULAR_ROWS), SPEC)
    ) == [3, 5]


def test_date_range_filter_applies_after_gap_filling(spark):
    spec = replace(SPEC, period=DAILY)
    sales_df = make_points_df(
        spark,
        [("a", datetime(2024, 1, day, 23), day) for day in (1, 3, 9)]
        + [("b", MONDAY, 1)],
    )
    start, end = date(2024, 1, 2), date(2024, 1, 4)
    assert collect_column(series.resample_sum(sales_df, spec, start, end)) == [0, 3, 0]
    assert collect_column(
        series.trim_range(series.resample_sum(sales_df, spec), spec, start, end)
    ) == [0, 3, 0]


def test_tail_limits_by_row_count_not_time_range(spark):
    means_df = series.resample_mean(
        make_points_df(spark, [*IRREGULAR_ROWS, ("a", MONDAY - HOUR, 9)]), SPEC
    )
    assert collect_column(
        series.interpolate_gaps(series.tail(means_df, SPEC, 2), SPEC)
    ) == [3, 4, 5]


def test_interpolation_keeps_leading_nulls_and_forward_fills_trailing_nulls(spark):
    filled_df = regularize(
        make_hourly_df(
            spark, {"a": [None, 10, None, None, 40, None], "b": [None, None]}
        ),
        SPEC,
    )
    assert collect_column(filled_df) == [None, 10, 20, 30, 40, 40, None, None]
    assert collect_column(filled_df, "is_filled") == [
        False,
        False,
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_grid_starts_at_first_sample_and_drops_off_grid_samples(spark):
    samples_df = make_points_df(
        spark,
        [
            ("a", MONDAY + minutes * MINUTE, y)
            for minutes, y in ((4, 1), (10, 9), (14, 3))
        ],
    )
    grid_df = regularize(samples_df, replace(SPEC, period=FIVE_MINUTES))
    assert [
        (row.ts.minute, row.observed, row.y) for row in grid_df.orderBy("ts").collect()
    ] == [
        (4, 1, 1),
        (9, None, 2),
        (14, 3, 3),
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 300), st.none() | st.integers(-50, 50), min_size=1
        ),
        min_size=20,
        max_size=30,
    )
)
def test_grid_matches_pandas_across_day_boundaries(spark, samples):
    rows = [
        (f"{n:02}", MONDAY + 30 * MINUTE * slot, y)
        for n, ys in enumerate(samples)
        for slot, y in ys.items()
    ]
    pandas_df = (
        pd.DataFrame(rows, columns=["name", "ts", "y"])
        .astype({"y": float})
        .set_index("ts")
        .sort_index()
    )
    expected = pd.concat(
        [group.asfreq("h").interpolate() for _, group in pandas_df.groupby("name").y]
    )
    actual = np.array(
        collect_column(regularize(make_points_df(spark, rows), SPEC)), dtype=float
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_short_series_is_assigned_entirely_to_holdout(spark):
    split_df = series.holdout_split(
        make_hourly_df(spark, {"a": range(6), "b": range(2)}), SPEC
    )
    assert collect_column(split_df, "is_test") == [False] * 2 + [True] * 6


def test_extend_into_future_appends_horizon_after_last_row(spark):
    extended_rows = (
        series.extend_into_future(make_hourly_df(spark, {"a": [1, 2]}), SPEC)
        .orderBy("ts")
        .collect()
    )
    assert [(row.ts.hour, row.y, row.is_test) for row in extended_rows] == [
        (0, 1, False),
        (1, 2, False),
        *((hour, None, True) for hour in range(2, 6)),
    ]


def test_quartiles_are_interpolated(spark):
    profile = make_hourly_df(spark, {"a": [1, 2, 4, 8, None]}).agg(*describe()).first()
    assert tuple(profile) == pytest.approx((4, 3.75, 3.095696, 1, 1.75, 3, 5, 8))


@pytest.mark.parametrize(
    ("keys", "season", "horizon"), [((), 7, 1), (("a",), 1, 1), (("a",), 7, 0)]
)
def test_invalid_series_spec_raises(keys, season, horizon):
    with pytest.raises(ValueError):
        SeriesSpec(keys, "ts", DAILY, season, horizon)

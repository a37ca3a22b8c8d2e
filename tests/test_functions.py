import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import INF, NAN
from tests.series_builders import table
from tideloom.functions import metrics, numbers, times


def evaluate(spark, schema, rows, expression):
    return [
        value for (value,) in table(spark, schema, rows).select(expression).collect()
    ]


def test_finite_or_null_and_clip_lower_distinguish_null_from_zero(spark):
    rows = [(-2.0,), (3.0,), (None,), (NAN,), (-INF,)]
    clipped = numbers.clip_lower(numbers.finite_or_null(F.col("x")))
    assert evaluate(spark, "x double", rows, clipped) == [0, 3, None, None, None]


def test_parse_plain_decimal_returns_null_for_other_formats(spark):
    raw_values = [
        "-1.50",
        "007",
        "1.",
        ".5",
        "1e3",
        " 1",
        "1\n",
        "1,250",
        "?",
        "",
        None,
    ]
    parsed = evaluate(
        spark,
        "x string",
        [(text,) for text in raw_values],
        numbers.parse_plain_decimal(F.col("x")),
    )
    assert parsed == [-1.5, 7] + [None] * 9


def test_parses_day_first_timestamps_ignoring_dst(spark):
    rows = [
        ("1/2/2007", "0:01:00"),
        ("10/03/2024", "02:30:00"),
        ("31/4/2024", "0:00:00"),
        ("1/2/2007", "24:00:00"),
    ]
    parsed = evaluate(
        spark, "d string, t string", rows, times.parse_day_first(F.col("d"), F.col("t"))
    )
    assert parsed == [
        datetime(2007, 2, 1, 0, 1),
        datetime(2024, 3, 10, 2, 30),
        None,
        None,
    ]


def test_calendar_week_starts_on_monday(spark):
    fields = F.array(*(field(F.col("ts")) for field in times.CALENDAR_FIELDS.values()))
    rows = [(datetime(2024, 1, 1, 5),), (datetime(2024, 2, 3, 23),)]
    assert evaluate(spark, "ts timestamp_ntz", rows, fields) == [
        [5, 0, 0, 1, 1],
        [23, 5, 1, 2, 3],
    ]


def test_sums_do_not_depend_on_row_order(spark):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-4, 5) for _ in range(3000)]
    results = set()
    for num_partitions in (1, 3, 7):
        df = table(
            spark, "x double", [(x,) for x in rng.sample(values, len(values))]
        ).repartition(num_partitions)
        partial_sums_df = df.groupBy(F.spark_partition_id()).agg(
            *numbers.partial_sums(F.col("x"))
        )
        results.add(
            tuple(
                partial_sums_df.agg(numbers.merged_sum(), numbers.merged_mean()).first()
            )
        )
    ((total, mean),) = results
    assert (total, mean) == pytest.approx(
        (math.fsum(values), math.fsum(values) / 3000), rel=1e-13
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(10, 12), (0, 1), (20, 17), (10, 10)], (1.5, math.sqrt(3.5), 25008.75, 15)),
        ([(0, 1), (0, 1)], (1, 1, 100_000, None)),
        ([(10, 10), (10, None)], (None, None, None, None)),
    ],
    ids=["known values", "no demand", "missing forecast"],
)
def test_metrics(spark, pairs, expected):
    scores_df = table(spark, "y double, yhat double", pairs).agg(
        *metrics.get_metric_columns("mae", "rmse", "mape", "wape")
    )
    assert tuple(scores_df.first()) == pytest.approx(expected)

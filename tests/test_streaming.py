"""Live tables end in the same state however their input is ordered, batched and interrupted."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import MINUTE, make_meter_reading, make_invoice_line
from tests.comparison import assert_same_rows, run_sql
from tests.partition_use import shards_used
from tests.series_builders import table
from tideloom.plans.meters_sql import METER_HOURLY_MEANS
from tideloom.sources.journal import FoldingJournal
from tideloom.sources.tables import SCHEMAS, empty_table, read_table
from tideloom.streaming import final_state_sql, meters, requests, sales

STREAMING_TABLES = {
    requests.HourlyTotals: ("request_counts", final_state_sql.REQUEST_HOURLY_TOTALS),
    requests.OpenGaps: ("request_counts", final_state_sql.REQUEST_GAPS),
    requests.SmoothedOutlook: (
        "request_counts",
        final_state_sql.REQUEST_HOLT_WINTERS_FORECAST,
    ),
    meters.HourlyMeans: ("meter_readings", METER_HOURLY_MEANS),
    meters.SeasonalOutlook: (
        "meter_readings",
        final_state_sql.METER_SEASONAL_NAIVE_FORECAST,
    ),
    meters.DailyCoverage: ("meter_files", final_state_sql.METER_DAILY_COVERAGE),
    sales.DailyUnits: ("invoice_lines", final_state_sql.DAILY_UNITS),
    sales.PlanErrors: ("invoice_lines", final_state_sql.PLAN_ERRORS),
}


@pytest.mark.parametrize(
    "table_type", STREAMING_TABLES, ids=lambda table_type: table_type.__name__
)
def test_a_batch_repeated_after_a_stop_counts_once(
    spark, awkward_dir, tmp_path, monkeypatch, table_type
):
    source, sql = STREAMING_TABLES[table_type]
    landing = str(tmp_path / "landing")
    read_table(spark, awkward_dir, source).repartition(3).write.parquet(landing)
    plans = (
        [read_table(spark, awkward_dir, "demand_plans")]
        if table_type is sales.PlanErrors
        else []
    )
    absorbed, absorb = [], table_type.absorb

    def stop_before_the_second_commit(self, rows, batch_id):
        absorb(self, rows, batch_id)
        absorbed.append(batch_id)
        if absorbed == [0, 1]:
            raise InterruptedError

    def follow():
        live = table_type(spark, str(tmp_path / "table"), *plans)
        live.follow(landing, files_per_batch=1).awaitTermination()
        return live.read()

    monkeypatch.setattr(FoldingJournal, "max_folders", 1)
    monkeypatch.setattr(table_type, "absorb", stop_before_the_second_commit)
    with pytest.raises(StreamingQueryException):
        follow()
    assert_same_rows(follow(), run_sql(sql, awkward_dir))
    assert absorbed == [0, 1, 1, 2]


@pytest.mark.parametrize(
    ("table_type", "row"),
    [
        (
            requests.SmoothedOutlook,
            lambda key: (key, datetime(2024, 3, 1), 1.0, datetime(2024, 3, 2)),
        ),
        (
            meters.HourlyMeans,
            lambda key: make_meter_reading(key, datetime(2024, 2, 1), "1"),
        ),
        (
            sales.PlanErrors,
            lambda key: make_invoice_line(str(key), datetime(2011, 1, 5), 1),
        ),
    ],
    ids=["forecast", "rollup", "plans"],
)
def test_a_batch_of_one_row_reads_and_rewrites_only_its_own_shard(
    spark, tmp_path, table_type, row
):
    planned = [
        (str(key), "ops", date(2011, 1, 4), date(2011, 1, 5), 2.0) for key in range(40)
    ]
    plans = (
        [table(spark, SCHEMAS["demand_plans"], planned)]
        if table_type is sales.PlanErrors
        else []
    )
    live = table_type(spark, str(tmp_path), *plans, shards=4)
    schema = SCHEMAS[STREAMING_TABLES[table_type][0]]
    live.before_following()
    live.absorb(table(spark, schema, [row(key) for key in range(40)]), 0)
    # A planner's error spans all products, so the few daily totals of every shard are added up again.
    with shards_used(tmp_path, but_for=live.current if plans else None) as (
        read,
        rewritten,
    ):
        live.absorb(table(spark, schema, [row(7)]), 1)
    assert len(live.current.partitions()) == 4 and len(read) == 1 and rewritten == read
    with pytest.raises(ValueError, match="4 shards"):
        table_type(spark, str(tmp_path), *plans, shards=5)


def test_changed_plans_replace_the_stored_ones(spark, tmp_path):
    for day in (date(2011, 1, 5), date(2011, 7, 5)):
        plans = table(spark, SCHEMAS["demand_plans"], [("a", "ops", day, day, 2.0)])
        live = sales.PlanErrors(spark, str(tmp_path), plans)
        live.before_following()
        assert [(row.target_date, row.abs_error) for row in live.read().collect()] == [
            (day, 2.0)
        ]


def test_a_long_journal_is_read_from_few_folders_and_survives_a_torn_note(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(FoldingJournal, "max_folders", 2)
    live = sales.DailyUnits(spark, str(tmp_path))
    for batch_id in range(8):
        live.absorb(
            table(
                spark,
                SCHEMAS["invoice_lines"],
                [make_invoice_line("a", datetime(2011, 1, 5), 2**batch_id)],
            ),
            batch_id,
        )
    assert live.journal.read().count() == 2
    assert [(row.n_lines, row.units) for row in live.read().collect()] == [(8, 255)]

    (partition,) = live.journal.partitions()
    live.journal.folder_of(partition).write_note("_FOLDED", "6 fol")
    live.rebuild([partition])
    assert [(row.n_lines, row.units) for row in live.read().collect()] == [(8, 255)]


@pytest.mark.parametrize("n_files", [1, 5])
def test_a_replay_takes_every_row_in_more_than_one_batch(
    spark, small_dir, tmp_path, n_files
):
    read_table(spark, small_dir, "invoice_lines").repartition(n_files).write.parquet(
        str(tmp_path / "history")
    )
    units = sales.DailyUnits(spark, str(tmp_path / "table")).replay(
        str(tmp_path / "history")
    )
    assert_same_rows(units, run_sql(final_state_sql.DAILY_UNITS, small_dir))
    assert sorted(
        commit.name for commit in tmp_path.glob("table/checkpoint/commits/[0-9]")
    ) == ["0", "1"]


def test_late_samples_split_and_close_a_gap(spark, tmp_path):
    gaps = requests.OpenGaps(spark, str(tmp_path / "table"))
    evening = datetime(2024, 3, 1, 23, 50)

    def deliver(*minutes):
        samples = [(1, evening + minute * MINUTE, 1.0, evening) for minute in minutes]
        table(spark, SCHEMAS["request_counts"], samples).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
        gaps.follow(str(tmp_path / "landing")).awaitTermination()
        return [gap.missing_steps for gap in gaps.read().orderBy("gap_start").collect()]

    assert deliver(0, 25) == [4]
    assert deliver(10) == [1, 2]
    assert deliver(5, 15, 20) == []


def test_untouched_series_are_carried_over_and_survive_a_torn_update(
    spark, tmp_path, monkeypatch
):
    live = meters.SeasonalOutlook(spark, str(tmp_path), shards=1)
    derived = []

    def deliver(meter):
        live.absorb(
            table(
                spark,
                live.input_schema,
                [make_meter_reading(meter, datetime(2024, 2, 1), "1")],
            ),
            batch_id=meter,
        )
        return sorted(
            row.meter_id for row in live.read().filter("h = 24 AND yhat = 1").collect()
        )

    def derive_and_lose_the_shard_once(summaries):
        derived.append(sorted(row.meter_id for row in summaries.collect()))
        if len(derived) == 3:
            live.result.replace(empty_table(spark, live.result_schema), ["0"])
            raise InterruptedError
        return meters.SeasonalOutlook.derive(live, summaries)

    monkeypatch.setattr(live, "derive", derive_and_lose_the_shard_once)
    assert (deliver(0), deliver(1)) == ([0], [0, 1])
    with pytest.raises(InterruptedError):
        deliver(2)
    assert deliver(2) == [0, 1, 2]
    assert derived == [[0], [1], [2], [0, 1, 2]]


def test_a_watched_folder_of_exports_is_parsed_and_quarantined(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    coverage = meters.DailyCoverage(spark, str(tmp_path / "table"))
    # Made up for the test; the second file is cut off, and dated long before the first.
    files = {
        "meter_7_a.txt": "1/2/2024;0:00:00;1\n1/2/2024;0:01:00;?",
        "meter_7_b.txt": "1/2/2024;9:00:00;3\n1/2",
    }
    stream = coverage.follow(str(landing), "exports", every="1 second")
    try:
        for name, lines in files.items():
            (tmp_path / name).write_text(f"Date;Time;Global_active_power\n{lines}")
            if name.endswith("b.txt"):
                os.utime(tmp_path / name, (0, datetime(2024, 2, 2).timestamp()))
            (landing / name).hardlink_to(tmp_path / name)
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert [
        tuple(row)[2:] for row in coverage.read().filter("meter_id = 7").collect()
    ] == [(2, 3, 1, 2.0, 3.0)]
    assert [tuple(row)[1:] for row in coverage.quarantine.read().collect()] == [
        ("meter_7_b.txt", "bad_shape", "1/2")
    ]

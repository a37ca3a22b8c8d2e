"""Tests for SampleStore's shuffle and merge behaviour, using synthetic samples and exports."""

from datetime import datetime

from tests.awkward_tables import DAY, MINUTE, NAN, to_arrow_table
from tests.comparison import assert_same_rows
from tests.series_builders import table
from tideloom.jobs.incremental import SampleStore
from tideloom.plans import requests
from tideloom.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 1, 12)


def make_store(spark, store_dir, rows):
    store = SampleStore(spark, str(store_dir))
    store.load(table(spark, SCHEMAS["request_counts"], rows))
    return store


def test_rebuild_shuffles_once(spark, tmp_path, monkeypatch, capsys):
    store = make_store(spark, tmp_path, [(1, NOON, 1.0, NOON)])
    dataframe_cls = type(store.read())
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or original_write(df))
    )
    store.rebuild(store.journal.partitions())
    assert capsys.readouterr().out.count("Exchange") == 1


def test_hot_keys_are_deduplicated_before_journal_write(spark, tmp_path):
    threshold = requests.FLOOD_DELIVERIES
    store = make_store(
        spark,
        tmp_path,
        [
            (1, NOON, float(-delay), NOON + delay * MINUTE)
            for delay in range(threshold + 1)
        ],
    )
    assert store.journal.read().count() == 1
    assert [tuple(row) for row in store.read().collect()] == [
        (1, NOON, -threshold, NOON + threshold * MINUTE, "kept")
    ]


def test_load_and_merge_handle_null_nan_and_duplicate_samples(spark, tmp_path):
    next_ts, next_day = NOON + 5 * MINUTE, NOON + DAY
    assert make_store(spark, tmp_path, []).read().count() == 0
    rows = [
        (1, NOON, 1.0, NOON),
        (1, NOON, 2.0, NOON),
        (2, NOON, 9.0, NOON),
        (2, NOON, NAN, next_day),
    ]
    rows += [(None, NOON, 3.0, NOON), (1, None, 4.0, NOON), (3, NOON, None, None)] * 2
    store = make_store(spark, tmp_path, rows)
    file_row = (1, 1, "lb_1.csv", next_day, f"timestamp,value\n{NOON},\n{next_ts},5")
    store.merge(table(spark, SCHEMAS["request_files"], [file_row]))
    expected = [
        *(
            (1, NOON, None, next_day, "updated"),
            (1, next_ts, 5.0, next_day, "inserted"),
            (2, NOON, None, next_day, "kept"),
        ),
        *(
            (None, NOON, 3.0, NOON, "kept"),
            (1, None, 4.0, NOON, "kept"),
            (3, NOON, None, None, "kept"),
        ),
    ]
    assert_same_rows(store.read(), to_arrow_table(store.schema, expected))

from datetime import date, datetime

import pandas as pd
import pytest

from tests.awkward_tables import DAY
from tests.comparison import assert_same_rows, run_sql
from tests.partition_use import shards_used
from tests.series_builders import table
from tideloom.jobs import consolidation, incremental, incremental_sql
from tideloom.sources.journal import FoldingJournal
from tideloom.sources.store import PartitionedTable
from tideloom.sources.tables import SCHEMAS, read_table


def merge_out_of_order_with_failure(store, files_df, id_col, monkeypatch):
    """Merge the later files first, simulate a failure mid-merge, then merge overlapping batches."""

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", raise_interrupted)
        store.merge(files_df.where(f"{id_col} > 3"))
    for batch_filter in (f"{id_col} > 3", f"{id_col} < 0", f"{id_col} < 6"):
        store.merge(files_df.where(batch_filter))


@pytest.mark.parametrize(
    ("store_type", "history", "files", "sql"),
    [
        (
            incremental.SampleStore,
            "request_counts",
            "request_files",
            incremental_sql.REQUEST_SAMPLES_UPSERT,
        ),
        (
            incremental.HourlyPowerStore,
            "meter_readings",
            "meter_files",
            incremental_sql.METER_HOURLY_REFRESH,
        ),
    ],
    ids=["samples", "hourly power"],
)
def test_merge_is_idempotent_and_order_independent_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch, store_type, history, files, sql
):
    store = store_type(spark, str(tmp_path))
    store.load(read_table(spark, awkward_dir, history))
    merge_out_of_order_with_failure(
        store, read_table(spark, awkward_dir, files), "file_id", monkeypatch
    )
    store.load(read_table(spark, awkward_dir, history))
    assert_same_rows(store.read(), run_sql(sql, awkward_dir))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "current")).drop("part"), store.read()
    )


def test_merge_rewrites_only_affected_partitions(spark, awkward_dir, tmp_path):
    store = incremental.SampleStore(spark, str(tmp_path))
    store.load(read_table(spark, awkward_dir, "request_counts"))
    files_before = set(tmp_path.glob("current/*/*.parquet"))
    store.merge(read_table(spark, awkward_dir, "request_files"))
    replaced_files = files_before - set(tmp_path.glob("current/*/*.parquet"))
    assert {file.parent.name.partition("_")[0] for file in replaced_files} == {
        "part=2024-03-07",
        "part=2024-03-10",
    }


def test_corrections_affect_one_shard_and_compact_to_latest_delivery(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(FoldingJournal, "max_folders", 2)
    store = incremental.SampleStore(spark, str(tmp_path))
    noon = datetime(2024, 3, 1, 12)
    store.load(
        table(
            spark,
            SCHEMAS["request_counts"],
            [(balancer_id, noon, 0.0, noon) for balancer_id in range(40)],
        )
    )
    with shards_used(tmp_path) as (read_shards, rewritten_shards):
        for delay in (3, 1, 2):
            file_row = (
                delay,
                7,
                "lb_7.csv",
                noon + delay * DAY,
                f"timestamp,value\n{noon},{delay}",
            )
            store.merge(table(spark, SCHEMAS["request_files"], [file_row]))
    assert len(read_shards) == 1 and rewritten_shards == read_shards
    assert store.journal.read().count() == 41
    assert store.read().where("outcome = 'updated'").first().requests == 3


def test_merge_uses_only_latest_readable_workbook_version(
    spark, awkward_dir, tmp_path, monkeypatch
):
    in_order_df = incremental.daily_units_incremental_load(spark, awkward_dir)
    daily_units = in_order_df.toPandas().set_index(["stock_code", "sale_date"])
    assert daily_units.loc[("steady", date(2011, 8, 25))].tolist() == [4, 4604, 4600]
    assert not {"withdrawn", "emptied"} & set(
        daily_units.index.get_level_values("stock_code")
    )

    store = incremental.DailyUnitsStore(spark, str(tmp_path))
    store.load(read_table(spark, awkward_dir, "invoice_lines"))
    merge_out_of_order_with_failure(
        store,
        read_table(spark, awkward_dir, "invoice_workbooks"),
        "workbook_id",
        monkeypatch,
    )
    assert_same_rows(store.read(), in_order_df)
    assert {
        row.workbook_id for row in store.versions.read(["unreadable"]).collect()
    } == {5}


def test_incremental_daily_units_match_full_recompute(spark, sample_dir):
    readable_ids = (
        consolidation.workbook_sheet_inventory(spark, sample_dir)
        .where("readable")
        .toPandas()
        .workbook_id
    )
    files = pd.read_parquet(f"{sample_dir}/invoice_workbooks.parquet").sort_values(
        ["received_at", "workbook_id"]
    )
    latest_ids = (
        files[files.workbook_id.isin(readable_ids)]
        .groupby("file_name")
        .workbook_id.last()
    )
    workbook_lines = consolidation.consolidate_workbooks(spark, sample_dir).toPandas()
    lines = pd.concat(
        [
            pd.read_parquet(f"{sample_dir}/invoice_lines.parquet"),
            workbook_lines[workbook_lines.workbook_id.isin(latest_ids)],
        ]
    )
    sales = lines[
        ~lines.invoice.fillna("C").str.startswith("C")
        & (lines.quantity > 0)
        & (lines.price > 0)
    ]
    sales = sales.assign(
        sale_date=sales.invoice_date.dt.date,
        added=sales.quantity * sales.workbook_id.notna(),
    )
    expected = sales.groupby(["stock_code", "sale_date"]).agg(
        n_lines=("quantity", "size"),
        units=("quantity", "sum"),
        workbook_units=("added", "sum"),
    )
    actual = incremental.daily_units_incremental_load(spark, sample_dir).toPandas()
    pd.testing.assert_frame_equal(
        actual.set_index(["stock_code", "sale_date"]).sort_index(), expected.astype(int)
    )

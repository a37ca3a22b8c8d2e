"""Consolidate branch workbooks into one CSV table of invoice lines and run the retail backtest on it."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.jobs.presets import RETAIL_TOTAL
from tideloom.sources import workbooks
from tideloom.sources.csv import read_csv, write_csv
from tideloom.sources.tables import SCHEMAS, read_table, table_path
from tideloom.workspace import Workspace, run_once, create_scratch_dir


def consolidate(
    spark: SparkSession, path: str, output: str, source_format: str = "xlsx"
) -> None:
    """Union all sheets of all workbooks, overwriting the output of a previous run.

    Writes CSV files to ``<output>/lines``, an ``unreadable`` table of failed workbooks with the reason, and a
    ``summary`` table with the line count and the first and last invoice dates.
    """
    files = workbooks.read_workbooks(spark, path, source_format)
    workspace = Workspace.claim(spark, output)
    unpacked = workbooks.unpack_workbooks(files)
    lines = workbooks.invoice_rows(unpacked)
    write_csv(lines, (workspace / "lines").path, mode="overwrite")
    summary = lines.agg(
        F.count("*").alias("n_lines"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
    )
    unreadable_files = workbooks.unreadable(unpacked).join(
        files.select("workbook_id", "file_name"), "workbook_id"
    )
    workspace.stage_together(summary=summary, unreadable=unreadable_files)


def consolidate_and_backtest(
    spark: SparkSession, path: str, output: str, source_format: str = "xlsx"
) -> DataFrame:
    """Consolidate into ``<output>/consolidated``, then backtest total demand from that CSV in ``<output>/backtest``.

    Completed CSV output from the same workbooks is reused; partial output is never reused.
    """
    workspace = Workspace.claim(spark, output)
    consolidated_dir = (workspace / "consolidated").path
    backtest_dir = (workspace / "backtest").path
    run_once(
        spark, path, consolidated_dir, partial(consolidate, source_format=source_format)
    )
    scores = RETAIL_TOTAL.run(spark, f"{consolidated_dir}/lines", backtest_dir, "csv")

    def sum_column(parquet_path: str, column: str) -> Column:
        (total,) = (
            spark.read.schema(f"{column} bigint")
            .parquet(parquet_path)
            .agg(F.sum(column))
            .first()
        )
        return F.lit(total).cast("bigint")

    lines_read = sum_column(f"{consolidated_dir}/summary", "n_lines")
    lines_kept = sum_column(f"{backtest_dir}/profile", "n_rows")
    return scores.drop("scope").withColumns(
        {"lines_read": lines_read, "lines_kept": lines_kept}
    )


def consolidate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all sheets of all invoice workbooks into one typed table, saved as CSV."""
    output = create_scratch_dir(spark, "consolidated")
    consolidate(spark, table_path(data_dir, "invoice_workbooks"), output, "parquet")
    return read_csv(spark, f"{output}/lines", workbooks.WORKBOOK_LINES_SCHEMA)


def workbooks_to_retail_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the workbooks to CSV, then backtest total daily units from that CSV."""
    path = table_path(data_dir, "invoice_workbooks")
    return consolidate_and_backtest(
        spark, path, create_scratch_dir(spark, "workbook-backtest"), "parquet"
    )


def workbook_sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workbook's sheets with row count, date range and missing columns, and flag unreadable files."""
    return workbooks.sheet_inventory(
        workbooks.unpack_workbooks(read_table(spark, data_dir, "invoice_workbooks"))
    )


def invoice_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all invoice lines to CSV and read them back as the downstream job would."""
    path = f"{create_scratch_dir(spark, 'hand-over')}/lines"
    write_csv(read_table(spark, data_dir, "invoice_lines"), path)
    return read_csv(spark, path, SCHEMAS["invoice_lines"])

"""Load text exports into typed tables and quarantine malformed lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.sources import exports
from tideloom.sources.exports import METER_EXPORT, REQUEST_EXPORT, ExportLayout
from tideloom.sources.tables import read_table, union_tables
from tideloom.workspace import Workspace, create_scratch_dir

EXPORT_SOURCES = {
    "requests": ("request_files", REQUEST_EXPORT),
    "meters": ("meter_files", METER_EXPORT),
}


def load_lines(lines: DataFrame, layout: ExportLayout, output: str) -> DataFrame:
    """Parse each line once, write to ``<output>/lines`` partitioned by outcome, and return the accepted rows.

    The ``outcome=accepted`` partition holds the typed rows. The other partitions hold the quarantined raw lines.
    """
    parsed = exports.parse_lines(lines, layout)
    is_accepted = F.col("outcome") == exports.ACCEPTED
    typed_cols = (
        F.when(is_accepted, F.col(name)).alias(name)
        for name in ("ts", *layout.measures)
    )
    result = parsed.filter(F.col("line").isNotNull()).select(
        "file_id",
        "file_name",
        layout.series_key,
        *typed_cols,
        F.when(~is_accepted, F.col("line")).alias("line"),
        "outcome"
    )
    return exports.accepted_rows(
        Workspace.claim(lines.sparkSession, output).stage("lines", result, "outcome"),
        layout,
    )


def load_folder(
    spark: SparkSession, path: str, layout: ExportLayout, output: str
) -> DataFrame:
    return load_lines(
        exports.read_export_lines(spark, path, layout.for_input(spark, path)),
        layout,
        output,
    )


def _read_feed_lines(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    table_name, layout = EXPORT_SOURCES[feed]
    return exports.split_files(read_table(spark, data_dir, table_name), layout)


def request_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load comma-separated balancer exports. Empty values become null; lines with malformed values are rejected."""
    return load_lines(
        _read_feed_lines(spark, data_dir, "requests"),
        REQUEST_EXPORT,
        create_scratch_dir(spark, "request-files"),
    )


def meter_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load semicolon-separated meter exports with day-first dates. ``?`` and malformed values become null."""
    return load_lines(
        _read_feed_lines(spark, data_dir, "meters"),
        METER_EXPORT,
        create_scratch_dir(spark, "meter-files"),
    )


def _union_feed_reports(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[DataFrame, ExportLayout], DataFrame],
) -> DataFrame:
    reports = []
    for feed, (_, layout) in EXPORT_SOURCES.items():
        parsed = exports.parse_lines(_read_feed_lines(spark, data_dir, feed), layout)
        reports.append(
            build_report(parsed, layout).select(F.lit(feed).alias("feed"), "*")
        )
    return union_tables(reports)


def text_files_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pre-load validation report covering every line of the request and meter exports."""
    return _union_feed_reports(spark, data_dir, exports.account_for_lines)


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the request and meter export lines that a load would quarantine, with source file and rejection reason."""
    return _union_feed_reports(
        spark, data_dir, lambda parsed, _: exports.rejected_lines(parsed)
    )

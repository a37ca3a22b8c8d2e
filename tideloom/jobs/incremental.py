"""Incremental merges of late-arriving files into stored tables.

Journal entries identify their source content, and each table deduplicates on it. Merges are therefore idempotent
and independent of file order and batching, and an interrupted merge can safely be rerun.
"""

import time
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.functions.numbers import (
    PARTIAL_SUM_SCHEMA,
    merged_partial_sums,
    partial_sums,
)
from tideloom.operators.cleaning import delivery_sort_key, drop_missing
from tideloom.operators.series import merge_means
from tideloom.plans import meters, requests, retail
from tideloom.session import cached, parallelism
from tideloom.sources import exports, workbooks
from tideloom.sources.journal import INITIAL, FoldingJournal
from tideloom.sources.store import (
    PrepartitionedTable,
    JournaledTable,
    PartitionedTable,
    partition_by_period,
)
from tideloom.sources.tables import SCHEMAS, read_table, union_tables
from tideloom.workspace import create_scratch_dir

_LAST_BATCH = "_LAST_BATCH"


class MergedTable(JournaledTable, ABC):
    """A journaled table with timestamp-based batch IDs. Partitions that accumulate many batches are compacted."""

    journal_type = FoldingJournal

    def fold(self, entries: DataFrame) -> DataFrame:
        """Compact journal entries without changing the result of ``combine``."""
        return entries.distinct()

    def new_batch(self) -> int:
        batch_id = max(time.time_ns(), int(self.folder.read_note(_LAST_BATCH) or 0) + 1)
        self.folder.write_note(_LAST_BATCH, str(batch_id))
        return batch_id


class ExportStore(MergedTable, ABC):
    """A merge target for text exports. Rejected lines are written to ``<path>/quarantine`` by reason and batch."""

    layout: exports.ExportLayout

    @abstractmethod
    def entries(self, parsed: DataFrame, digests: DataFrame) -> DataFrame:
        """Build journal entries from parsed lines, given the content ``digest`` of each ``file_id``."""

    def merge(self, files: DataFrame) -> None:
        """Merge exports from a DataFrame with one row per file."""
        digests = files.select("file_id", F.sha2("file_text", 256).alias("digest"))
        self._merge_lines(exports.split_files(files, self.layout), digests)

    def merge_folder(self, path: str, device: int | str | None = None) -> None:
        """Merge a directory of exports of any size. The same content gets a different digest here than in ``merge``."""
        spark = self.folder.spark
        lines = exports.read_export_lines(spark, path, self.layout.with_device(device))
        self._merge_lines(lines, exports.text_digests(spark, path))

    def _merge_lines(self, lines: DataFrame, digests: DataFrame) -> None:
        batch_id = self.new_batch()
        quarantine = PartitionedTable(
            self.folder / "quarantine", exports.REJECTED_SCHEMA, "reason"
        )
        with cached(exports.parse_lines(lines, self.layout)) as parsed:
            affected_partitions = self.apply(
                self.entries(parsed, digests), str(batch_id)
            )
            quarantine.add_batch(exports.rejected_lines(parsed), str(batch_id))
        self.journal.fold_crowded(affected_partitions, batch_id, self.fold)


class SampleStore(ExportStore):
    """Request samples deduplicated by balancer and timestamp, keeping the latest delivery.

    ``outcome`` records whether exports ``inserted`` or ``updated`` a sample, or ``kept`` the one from the initial load.
    """

    entry_schema = f"{SCHEMAS['request_counts']}, is_export boolean"
    schema = f"{SCHEMAS['request_counts']}, outcome string"
    key, period = "balancer_id", partition_by_period("ts", "day")
    layout = exports.REQUEST_EXPORT

    def __init__(self, spark: SparkSession, path: str, shards: int | None = None):
        super().__init__(spark, path, shards)
        self.current = PrepartitionedTable(
            self.current.folder, self.schema, self.partitioning
        )

    def combine(self, entries: DataFrame) -> DataFrame:
        """Select the latest delivery of each sample, sharing one shuffle and one sort with the write.

        Range partitioning spreads a large table partition across tasks. The task count is capped at the number of
        journal files, so a small merge writes few files. There is no map-side aggregation before this shuffle;
        ``load`` and ``entries`` have already deduplicated hot keys.
        """
        sort_key = delivery_sort_key("requests")
        latest = F.col("winner")
        initial = F.col("loaded")
        key_cols = ["part", "balancer_id", "ts"]
        n_tasks = min(parallelism(entries.sparkSession), len(entries.inputFiles()) or 1)
        repartitioned = entries.withColumn(
            "part", F.expr(self.partitioning)
        ).repartitionByRange(n_tasks, *key_cols)
        samples = repartitioned.groupBy(*key_cols).agg(
            F.max(sort_key).alias("winner"),
            F.max(F.when(~F.col("is_export"), sort_key)).alias("loaded"),
        )
        outcome = (
            F.when(initial.isNull(), "inserted")
            .when(latest.eqNullSafe(initial), "kept")
            .otherwise("updated")
        )
        return samples.select(
            *key_cols, "winner.requests", "winner.received_at", outcome.alias("outcome")
        )

    def load(self, counts: DataFrame) -> None:
        """Initialise the table from collected samples."""
        counts = requests.deduplicate_hot_keys(
            counts, requests.daily_delivery_stats(counts)
        )
        self.apply(counts.withColumn("is_export", F.lit(False)), INITIAL)

    def fold(self, entries: DataFrame) -> DataFrame:
        return requests.deduplicate_deliveries(entries, "is_export")

    def entries(self, parsed: DataFrame, digests: DataFrame) -> DataFrame:
        samples = exports.accepted_rows(parsed, self.layout, "received_at")
        return self.fold(samples.withColumn("is_export", F.lit(True)))


class HourlyPowerStore(ExportStore):
    """Hourly mean power per meter. Files are deduplicated by content digest, so a resent file is counted once."""

    entry_schema = (
        f"meter_id bigint, ts timestamp_ntz, source string, {PARTIAL_SUM_SCHEMA}"
    )
    schema = (
        "meter_id bigint, ts timestamp_ntz, n_readings bigint, n_added bigint, y double"
    )
    key, period = "meter_id", partition_by_period("ts", "month")
    layout = exports.METER_EXPORT

    def combine(self, entries: DataFrame) -> DataFrame:
        n_added = F.sum(
            F.when(F.col("source") == INITIAL, 0).otherwise(F.col("n_rows"))
        ).alias("n_added")
        deduplicated = entries.dropDuplicates(["meter_id", "ts", "source"])
        return merge_means(deduplicated, meters.HOURLY_SPEC, n_added).withColumnRenamed(
            "n_rows", "n_readings"
        )

    def load(self, readings: DataFrame) -> None:
        """Initialise the table from raw text readings."""
        hourly_sums = (
            meters.hourly_partial_sums(readings)
            .groupBy("meter_id", "ts")
            .agg(*merged_partial_sums())
        )
        self.apply(hourly_sums.withColumn("source", F.lit(INITIAL)), INITIAL)

    def entries(self, parsed: DataFrame, digests: DataFrame) -> DataFrame:
        """Compute hourly partial sums per file and meter, including readings whose timestamp is already stored."""
        power_col = self.layout.main_measure
        readings = drop_missing(exports.accepted_rows(parsed, self.layout), [power_col])
        hour = meters.HOURLY_SPEC.period.floor(F.col("ts")).alias("ts")
        hourly_sums = readings.groupBy("file_id", "meter_id", hour).agg(
            *partial_sums(F.col(power_col))
        )
        return hourly_sums.join(
            digests.withColumnRenamed("digest", "source"), "file_id"
        ).drop("file_id")


class DailyUnitsStore(MergedTable):
    """Daily units per product. A revised workbook supersedes all earlier versions with the same file name.

    ``<path>/workbooks`` records every processed workbook with its affected partitions or its rejection reason.
    """

    entry_schema = f"{retail.DAILY_UNITS_SCHEMA}, workbook_id bigint"
    schema = f"{retail.DAILY_UNITS_SCHEMA}, workbook_units bigint"
    key, period = "stock_code", partition_by_period("sale_date", "quarter")

    def __init__(self, spark: SparkSession, path: str, shards: int | None = None):
        super().__init__(spark, path, shards)
        self.versions = PartitionedTable(
            self.folder / "workbooks",
            "workbook_id bigint, file_name string, received_at timestamp_ntz, parts array<string>, reason string",
            partitioning="if(reason IS NULL, 'merged', 'unreadable')",
        )

    def combine(self, entries: DataFrame) -> DataFrame:
        latest_id = F.max(F.struct("received_at", "workbook_id"))["workbook_id"].alias(
            "workbook_id"
        )
        active_versions = (
            self.versions.read(["merged"]).groupBy("file_name").agg(latest_id)
        )
        is_from_workbook = F.col("workbook_id").isNotNull()
        active_entries = (
            entries.filter(is_from_workbook)
            .join(active_versions, "workbook_id", "left_semi")
            .distinct()
        )
        grouped = (
            entries.filter(~is_from_workbook)
            .unionByName(active_entries)
            .groupBy("stock_code", "sale_date")
        )
        return grouped.agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("units").alias("units"),
            F.sum(F.when(is_from_workbook, F.col("units")).otherwise(0)).alias(
                "workbook_units"
            ),
        )

    def load(self, lines: DataFrame) -> None:
        """Initialise the table from invoice lines."""
        self.apply(
            retail.daily_units(lines).withColumn(
                "workbook_id", F.lit(None).cast("bigint")
            ),
            INITIAL,
        )

    def merge(self, files: DataFrame) -> None:
        """Merge a DataFrame of workbooks and rebuild the partitions affected by any version of those files."""
        batch_id = self.new_batch()
        file_metadata = files.drop("file_bytes")
        unpacked = workbooks.unpack_workbooks(files)
        daily_units = retail.daily_units(
            workbooks.invoice_rows(unpacked), "workbook_id"
        )
        affected_partitions = self.journal.add_batch(daily_units, str(batch_id))
        # Recording a version makes it active, so do this only after all its lines are in the journal.
        partitions = daily_units.groupBy("workbook_id").agg(
            F.collect_set(F.expr(self.partitioning)).alias("parts")
        )
        parse_results = union_tables([partitions, workbooks.unreadable(unpacked)])
        self.versions.add_batch(
            file_metadata.join(parse_results, "workbook_id", "left"), str(batch_id)
        )

        file_versions = self.versions.read(["merged"]).join(
            file_metadata, "file_name", "left_semi"
        )
        self.rebuild(
            [
                partition
                for (partition,) in file_versions.select(F.explode("parts"))
                .distinct()
                .collect()
            ]
        )
        self.journal.fold_crowded(affected_partitions, batch_id, self.fold)


def request_samples_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the request samples, then upsert backfills and corrections from the exports."""
    store = SampleStore(spark, create_scratch_dir(spark, "samples"))
    store.load(read_table(spark, data_dir, "request_counts"))
    store.merge(read_table(spark, data_dir, "request_files"))
    return store.read()


def meter_hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly mean power, then merge late-arriving meter exports into the affected hours."""
    store = HourlyPowerStore(spark, create_scratch_dir(spark, "hourly-power"))
    store.load(read_table(spark, data_dir, "meter_readings"))
    store.merge(read_table(spark, data_dir, "meter_files"))
    return store.read()


def daily_units_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily units per product, then merge the workbooks in two batches split at the median ``received_at``."""
    store = DailyUnitsStore(spark, create_scratch_dir(spark, "daily-units"))
    store.load(read_table(spark, data_dir, "invoice_lines"))
    files = read_table(spark, data_dir, "invoice_workbooks")
    (median_received_at,) = files.agg(
        F.percentile_approx("received_at", 0.5).cast("string")
    ).first()
    is_first_batch = F.col("received_at") <= F.lit(median_received_at).cast(
        "timestamp_ntz"
    )
    store.merge(files.filter(is_first_batch))
    store.merge(files.filter(~is_first_batch))
    return store.read()

"""Streaming views over invoice lines, some of which arrive more than a month late."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.functions.numbers import PARTIAL_SUM_SCHEMA, merged_sum, partial_sums
from tideloom.plans.planners import deduplicate_plans
from tideloom.plans.retail import DAILY_UNITS_SCHEMA, daily_units
from tideloom.sources.store import PartitionedTable, labels_to_glob, partition_by_period
from tideloom.sources.tables import read_table, table_path
from tideloom.streaming.live import LiveTable
from tideloom.workspace import create_scratch_dir

_INVOICE_LINES_SCHEMA = "invoice string, stock_code string, quantity bigint, invoice_date timestamp_ntz, price double"

# Marker file holding a digest of the stored plans, written once all error metrics have been rebuilt from them.
_STORED_MARKER_FILE = "_STORED"


class DailyUnits(LiveTable):
    """Line count and units sold per product and day. Cancellations are filtered out and never reduce a total."""

    input_schema = _INVOICE_LINES_SCHEMA
    entry_schema = schema = DAILY_UNITS_SCHEMA
    additive = ("n_lines", "units")
    key, period = "stock_code", partition_by_period("sale_date", "quarter")

    def reduce(self, df: DataFrame) -> DataFrame:
        return daily_units(df)

    def combine(self, entries: DataFrame) -> DataFrame:
        return self.fold(entries)


class PlanErrors(LiveTable):
    """Forecast error per planner and target date against sales so far, over all rows with finite planned units.

    Plans are stored once, with the same partitioning as sales. The ``current`` table holds the errors per
    product shard, and ``<path>/result`` aggregates them across shards.
    """

    input_schema = _INVOICE_LINES_SCHEMA
    entry_schema = "stock_code string, target_date date, units bigint"
    additive = ("units",)
    _counts = "planner string, target_date date, n bigint, actual_units bigint"
    schema = f"{_counts}, shard string, {PARTIAL_SUM_SCHEMA}"
    result_schema = f"{_counts}, abs_error double, wape double"
    plan_schema = "stock_code string, planner string, target_date date, yhat double, copies bigint"
    key, period = "stock_code", partition_by_period("target_date", "quarter")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        plans: DataFrame,
        shards: int | None = None,
    ):
        super().__init__(spark, path, shards)
        self.submitted = deduplicate_plans(plans).filter(F.col("yhat").isNotNull())
        self.current = replace(
            self.current, partitioning=f"concat({self.period}, '_', shard)"
        )
        self.plans = PartitionedTable(
            self.folder / "plans", self.plan_schema, self.partitioning
        )
        self.result = PartitionedTable(
            self.folder / "result", self.result_schema, self.period
        )

    def before_following(self) -> None:
        """Store the plans if they have changed and score them immediately, treating missing sales as 0."""
        digest = str(
            tuple(self.submitted.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first())
        )
        if self.plans.folder.read_note(_STORED_MARKER_FILE) != digest:
            self.plans.folder.write_note(_STORED_MARKER_FILE, "")
            self.plans.replace(self.submitted, self.plans.partitions())
            self.rebuild(self.plans.partitions())
            self.plans.folder.write_note(_STORED_MARKER_FILE, digest)

    def reduce(self, df: DataFrame) -> DataFrame:
        return daily_units(df).select(
            "stock_code", F.col("sale_date").alias("target_date"), "units"
        )

    def combine(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy("stock_code", "target_date").agg(
            F.sum("units").alias("actual")
        )

    def rebuild(self, partitions: Collection[str]) -> None:
        if not (plan_partitions := self.plans.partitions(labels_to_glob(partitions))):
            return
        actuals = self.combine(self.journal.read(plan_partitions))
        joined = (
            self.plans.read(plan_partitions)
            .join(actuals, ["stock_code", "target_date"], "left")
            .fillna({"actual": 0})
        )
        copies, actual = F.col("copies"), F.col("actual")
        shard_errors = joined.groupBy(
            "planner", "target_date", F.expr(self.shard).alias("shard")
        ).agg(
            F.sum(copies).alias("n"),
            F.sum(copies * actual).alias("actual_units"),
            *partial_sums(copies * F.abs(actual - F.col("yhat"))),
        )
        self.current.replace(shard_errors, plan_partitions)

        periods = {label.partition("_")[0] for label in plan_partitions}
        grouped = self.current.read(
            self.current.partitions(f"{labels_to_glob(periods)}_*")
        ).groupBy("planner", "target_date")
        totals = grouped.agg(
            *(F.sum(name).alias(name) for name in ("n", "actual_units")),
            merged_sum().alias("abs_error"),
        )
        self.result.replace(
            totals.withColumn(
                "wape", F.try_divide(100 * F.col("abs_error"), "actual_units")
            ),
            periods,
        )

    def read(self) -> DataFrame:
        return self.result.read()


def stream_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the invoice lines and maintain daily units sold per product."""
    table = DailyUnits(spark, create_scratch_dir(spark, "live-daily-units"))
    return table.replay(table_path(data_dir, "invoice_lines"))


def stream_plan_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each planner's daily forecast error while the actual sales stream in."""
    table = PlanErrors(
        spark,
        create_scratch_dir(spark, "live-plan-errors"),
        read_table(spark, data_dir, "demand_plans"),
    )
    return table.replay(table_path(data_dir, "invoice_lines"))

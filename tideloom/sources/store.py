"""Plain partitioned Parquet tables that are updated incrementally.

Each batch is first reduced and written to a *journal* under its batch ID. The affected partitions are then rebuilt
from the journal. Both writes overwrite the output of any earlier attempt at the same batch, so retries are
idempotent wherever the failure occurred. A partition covers one period of one *shard* of the series, so the cost
of a batch scales with the periods and series it affects, and late-arriving rows are always accepted.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.sources.folders import Folder
from tideloom.sources.tables import empty_table
from tideloom.workspace import Workspace

logger = logging.getLogger(__name__)

_SHARDS, _OUTDATED = "_SHARDS", "_OUTDATED"


def partition_by_period(time_col: str, period: str) -> str:
    """Return a SQL partition expression that truncates a column to its ``day``, ``month`` or ``quarter``.

    A period about as long as the feed's usual delay keeps a batch to one or two partitions.
    """
    date_expr = f"CAST({time_col} AS date)"
    period_start = date_expr if period == "day" else f"trunc({date_expr}, '{period}')"
    return f"CAST({period_start} AS string)"


def partition_by_shard(key_col: str, shards: int) -> str:
    """Return a SQL partition expression that hashes the series key to a shard."""
    return f"CAST(pmod(xxhash64({key_col}), {shards}) AS string)"


def labels_to_glob(labels: Iterable[str]) -> str:
    """Return a glob pattern that matches any of the given labels."""
    return "{" + ",".join(labels) + "}"


def _parse_partition_label(folder_name: str) -> str:
    return folder_name.partition("=")[2]


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table stored in ``part=<label>`` folders; ``partitioning`` is the SQL expression for a row's label."""

    folder: Folder
    schema: str
    partitioning: str

    def partitions(self, pattern: str = "*") -> set[str]:
        return {
            _parse_partition_label(name)
            for (name,) in self.folder.glob(f"part={pattern}")
        }

    def batches(self, partition: str) -> list[str]:
        return [
            _parse_partition_label(name)
            for (name,) in self.folder_of(partition).glob("batch=*")
        ]

    def folder_of(self, partition: str) -> Folder:
        return self.folder / f"part={partition}"

    def folders_to_read(self, partition: str) -> Iterable[Folder]:
        return [self.folder_of(partition)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing the files of any others."""
        existing = self.partitions(
            "*" if partitions is None else labels_to_glob(partitions)
        )
        return self.read_folders(
            [
                folder
                for label in sorted(existing)
                for folder in self.folders_to_read(label)
            ]
        )

    def read_folders(self, folders: Collection[Folder]) -> DataFrame:
        if not folders:
            return empty_table(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(folder.path for folder in folders))

    def write(self, df: DataFrame, **subpartitions: Column) -> None:
        """Write with dynamic partition overwrite. Small partitions get one file; large ones are split across tasks."""
        labelled_df = df.withColumns(
            {"part": F.expr(self.partitioning), **subpartitions}
        ).hint("rebalance", "part")
        writer = labelled_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("part", *subpartitions).parquet(self.folder.path)

    def add_batch(self, df: DataFrame, batch_id: str) -> set[str]:
        """Write ``df`` under the given batch ID and return the affected partitions."""
        self.write(df, batch=F.lit(batch_id))
        return {
            _parse_partition_label(name)
            for name, _ in self.folder.glob(f"part=*/batch={batch_id}")
        }

    def replace(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the given partitions with ``df``.

        Dynamic overwrite skips partitions that receive no rows, so any still marked outdated afterwards are emptied.
        """
        for label in self.partitions(labels_to_glob(partitions)):
            self.folder_of(label).write_note(_OUTDATED, "")
        self.write(df)
        for name, _ in self.folder.glob(
            f"part={labels_to_glob(partitions)}/{_OUTDATED}"
        ):
            empty_table(self.folder.spark, self.schema).write.mode("overwrite").parquet(
                (self.folder / name).path
            )


class PrepartitionedTable(PartitionedTable):
    """A table whose input is already range-partitioned by a ``part`` column, so writes need no shuffle."""

    def write(self, df: DataFrame, **subpartitions: Column) -> None:
        writer = (
            df.withColumns(subpartitions)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy("part", *subpartitions).parquet(self.folder.path)


class JournaledTable(ABC):
    """A table at ``<path>/current`` and the journal at ``<path>/journal`` from which it is rebuilt.

    Partitions are labelled ``<period>_<shard>``, where the shard is a hash of the series ``key``. The number of
    ``shards`` is fixed at table creation and defaults to one per eight cores, with a minimum of four.

    Concurrent writers are not supported. Any Parquet reader can read the current table.
    """

    entry_schema: str
    schema: str
    key: str
    period: str
    journal_type = PartitionedTable

    def __init__(self, spark: SparkSession, path: str, shards: int | None = None):
        self.folder = Workspace.claim(spark, path)
        if not self.folder.read_note(_SHARDS):
            if self.folder.glob("journal"):
                raise ValueError(
                    f"the table in {path} does not say how it is sharded; build it anew elsewhere"
                )
            self.folder.write_note(
                _SHARDS,
                str(shards or max(4, spark.sparkContext.defaultParallelism // 8)),
            )
        stored_shards = int(self.folder.read_note(_SHARDS))
        if shards not in (None, stored_shards):
            raise ValueError(
                f"the table in {path} was made with {stored_shards} shards"
            )
        self.shard = partition_by_shard(self.key, stored_shards)
        self.partitioning = f"concat({self.period}, '_', {self.shard})"
        self.journal = self.journal_type(
            self.folder / "journal", self.entry_schema, self.partitioning
        )
        self.current = PartitionedTable(
            self.folder / "current", self.schema, self.partitioning
        )

    @abstractmethod
    def combine(self, entries_df: DataFrame) -> DataFrame:
        """Merge all journal entries of a set of partitions into their current rows."""

    def apply(self, entries_df: DataFrame, batch_id: str) -> set[str]:
        """Write a batch to the journal, then rebuild and return the affected partitions."""
        affected_partitions = self.journal.add_batch(entries_df, batch_id)
        if affected_partitions:
            self.rebuild(affected_partitions)
        logger.info(
            "Batch %s touched %d partitions of %s",
            batch_id,
            len(affected_partitions),
            self.folder.path,
        )
        return affected_partitions

    def rebuild(self, partitions: Collection[str]) -> None:
        self.current.replace(self.combine(self.journal.read(partitions)), partitions)

    def read(self) -> DataFrame:
        return self.current.read()

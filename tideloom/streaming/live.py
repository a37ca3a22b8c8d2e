"""Base classes for live tables: streaming from a landing folder, checkpoint recovery, and replaying a stored table.

Readings arrive weeks late and none may be dropped, so no watermark could ever evict streaming state. The state is
therefore stored in the partitioned tables of ``sources.store``. Each micro-batch is journalled under its Spark
batch ID, and Spark retries an unfinished batch with the same ID, which gives exactly-once semantics.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tideloom.session import cached, parallelism
from tideloom.sources.journal import FoldingJournal
from tideloom.sources.store import JournaledTable, PartitionedTable, labels_to_glob
from tideloom.workspace import create_scratch_dir

_MIN_ROWS_PER_TASK = 100_000

# By default the file source skips files more than a week older than the newest, which could drop late uploads.
_UNLIMITED_FILE_AGE = "36500d"

# Marker file in the result folder that records whether the last update completed.
_STATE, _INTACT = "_STATE", "intact"


class LiveTable(JournaledTable, ABC):
    """A journalled table updated from a stream of rows in ``input_schema``.

    ``additive`` lists the journal columns that can be summed when grouping by all other columns.
    """

    input_schema: str
    additive: tuple[str, ...] = ()
    journal_type = FoldingJournal

    @abstractmethod
    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Reduce one micro-batch to journal entries."""

    def fold(self, entries_df: DataFrame) -> DataFrame:
        """Compact journal entries without changing the result of ``combine``."""
        if not self.additive:
            return entries_df
        grouped = entries_df.groupBy(entries_df.drop(*self.additive).columns)
        return grouped.agg(*(F.sum(name).alias(name) for name in self.additive))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = self.apply(self.reduce(batch_df), str(batch_id))
        self.journal.fold_crowded(affected_partitions, batch_id, self.fold)

    def before_following(self) -> None:
        """Write any initial rows before the stream starts; most tables have none."""

    def open(
        self, reader: DataStreamReader, landing_dir: str, source_format: str
    ) -> DataFrame:
        if source_format != "parquet":
            raise ValueError(f"this stream does not read {source_format}")
        return reader.schema(self.input_schema).parquet(landing_dir)

    def follow(
        self,
        landing_dir: str,
        source_format: str = "parquet",
        files_per_batch: int = 1000,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a query that ingests new files and stops, or keeps polling if ``every`` is set (e.g. ``5 minutes``)."""
        self.before_following()
        reader = self.folder.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        writer = self.open(reader, landing_dir, source_format).writeStream.foreachBatch(
            self.absorb
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).start()

    def replay(self, source_path: str, n_batches: int = 2) -> DataFrame:
        """Backfill a new table by streaming a stored Parquet table in batches, and return the result.

        The files are streamed in place. A table with fewer than ``n_batches`` files is first split into a scratch copy.
        """
        spark = self.folder.spark
        reader = spark.read.schema(self.input_schema)
        source_df = reader.parquet(source_path)
        if len(source_df.inputFiles()) < n_batches:
            source_path = f"{create_scratch_dir(spark, 'replay')}/landing"
            n_rows = source_df.count()
            n_tasks = min(
                parallelism(spark), n_rows // (n_batches * _MIN_ROWS_PER_TASK) + 1
            )
            source_df.write.option(
                "maxRecordsPerFile", math.ceil(n_rows / (n_batches * n_tasks))
            ).parquet(source_path)
        n_files = len(reader.parquet(source_path).inputFiles())
        self.follow(
            source_path, files_per_batch=math.ceil(n_files / n_batches)
        ).awaitTermination()
        return self.read()


class LiveSeriesTable(LiveTable):
    """A live table whose rows depend on a series' whole history, such as a forecast.

    The current table holds a small summary per series and period. After each batch, the result at
    ``<path>/result`` is recomputed from those summaries for the affected series. Rows of other series
    in the same shards are carried over, and unaffected shards are not read.
    """

    result_schema: str

    def __init__(self, spark: SparkSession, path: str, shards: int | None = None):
        super().__init__(spark, path, shards)
        self.result = PartitionedTable(
            self.folder / "result", self.result_schema, self.shard
        )

    @abstractmethod
    def derive(self, summaries_df: DataFrame) -> DataFrame:
        """Compute the result rows for the series in ``summaries_df``."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        super().absorb(batch_df, batch_id)
        with cached(batch_df.select(self.key).distinct()) as keys_df:
            self._update_result(keys_df)

    def _update_result(self, keys_df: DataFrame) -> None:
        """Recompute the result for the given series, or for their entire shards if the last update was interrupted."""
        result_folder = self.result.folder
        affected_shards = [
            label for (label,) in keys_df.selectExpr(self.shard).distinct().collect()
        ]
        summaries_df = self.current.read(
            self.current.partitions(f"*_{labels_to_glob(affected_shards)}")
        )
        is_intact = result_folder.read_note(_STATE) == _INTACT
        result_folder.write_note(_STATE, "updating")
        if is_intact:
            unchanged_df = self.result.read(affected_shards).join(
                keys_df, self.key, "left_anti"
            )
            result_df = self.derive(
                summaries_df.join(keys_df, self.key, "left_semi")
            ).unionByName(unchanged_df)
        else:
            result_df = self.derive(summaries_df)
        self.result.replace(result_df, affected_shards)
        result_folder.write_note(_STATE, _INTACT)

    def read(self) -> DataFrame:
        return self.result.read()

"""Manage job output directories and scratch space shared by all executors."""

import logging
import tempfile
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.session import run_concurrently
from tideloom.sources.folders import Folder

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

# Marks a directory as managed by this library. Its contents identify the inputs of the completed run, if any.
_COMPLETION_MARKER_FILE = "_TIDELOOM"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate tables, accessible from every executor."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tideloom-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory in shared storage that lasts for the lifetime of the application."""
    return (
        Folder(spark, get_shared_dir(spark))
        .temporary_child(f"{prefix}-{uuid.uuid4().hex}")
        .path
    )


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files under ``path`` without reading their contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"


class Workspace(Folder):
    """A directory written only by this library, so jobs can safely overwrite its tables."""

    @classmethod
    def claim(cls, spark: SparkSession, path: str) -> "Workspace":
        """Start a run in a new or empty directory or an existing workspace, and mark it as incomplete."""
        workspace = cls(spark, path)
        if workspace.read_note(_COMPLETION_MARKER_FILE) is None and workspace.glob("*"):
            raise FileExistsError(
                f"{path} holds files that this library did not write; choose another folder"
            )
        workspace.write_note(_COMPLETION_MARKER_FILE, "")
        return workspace

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Workspace":
        return cls(spark, create_scratch_dir(spark, prefix))

    def finish(self, fingerprint: str = "finished") -> None:
        self.write_note(_COMPLETION_MARKER_FILE, fingerprint)

    def is_finished(self) -> bool:
        return bool(self.read_note(_COMPLETION_MARKER_FILE))

    def stage(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, so it survives executor loss and is never recomputed."""
        path = (self / name).path
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        logger.info("Wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_together(self, **tables: DataFrame) -> dict[str, DataFrame]:
        staged_dfs = run_concurrently(
            self.spark, [partial(self.stage, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, staged_dfs))


def run_once(
    spark: SparkSession,
    source: str,
    output: str,
    job: Callable[[SparkSession, str, str], object],
    options: str = "",
) -> None:
    """Run ``job`` unless ``output`` already holds a completed run for the same ``source`` files and ``options``.

    The completion marker is cleared before the job starts and written after it succeeds, so partial or stale
    output is never reused.
    """
    fingerprint = f"{compute_fingerprint(spark, source)} {options}"
    if Folder(spark, output).read_note(_COMPLETION_MARKER_FILE) == fingerprint:
        logger.info("Reusing %s, which was finished from the same files", output)
        return
    workspace = Workspace.claim(spark, output)
    job(spark, source, output)
    workspace.finish(fingerprint)

"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideloom.session import parallelism
from tideloom.workspace import Workspace

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitised_text_col(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name).cast("string")), F.lit(""))


def other_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    excluded_names = {name.lower() for name in names}
    return [
        quoted_col(name) for name in df.columns if name.lower() not in excluded_names
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless already configured. Tasks need many times their input size in memory."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")


def broadcast_per_worker(spark: SparkSession, obj: object) -> Callable[[], object]:
    """Broadcast a size-bounded object. Each Python worker deserialises it once, so its caches persist across tasks."""
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(obj)})

    def get_object() -> object:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = cloudpickle.loads(broadcast.value["packed"])
        return broadcast.value["tool"]

    return get_object


def with_arrow_columns(
    df: DataFrame, schema_ddl: str, compute: Callable[..., dict], *input_cols: Column
) -> DataFrame:
    """Add the columns in ``schema_ddl``, which ``compute`` returns as a dict for each Arrow batch of ``input_cols``.

    Only the input columns are serialised to Python. Expanding the result with a generator prevents the optimiser
    from duplicating the UDF call in downstream filters.
    """
    use_small_batches(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def compute_fields(*arrays: pa.Array) -> pa.Array:
        return pa.RecordBatch.from_pydict(compute(*arrays), schema).to_struct_array()

    result_struct = F.arrow_udf(compute_fields, schema_ddl)(*input_cols)
    return df.select(*other_columns(df, schema.names), F.inline(F.array(result_struct)))


def stage(df: DataFrame, label: str, workspace: Workspace | None = None) -> DataFrame:
    """Materialise ``df`` in a workspace (shared scratch by default), clean up its shuffle files and read it back."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return (workspace or Workspace.scratch(spark, label)).stage(label, df)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def salt_column(df: DataFrame, *columns: Column | str) -> Column:
    """Return a hash-based salt in ``[0, parallelism)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(parallelism(df.sparkSession))).cast("int")


def salted_aggregates(
    salted_df: DataFrame,
    key: str,
    **aggregations: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Aggregate by ``key``, repeating the result for each ``salt`` value present for that key.

    Each aggregation pairs a re-aggregable function (sum, min or max) with its input column. Joining the result
    back on key and salt spreads hot keys across all tasks without replicating rare keys.
    """
    partial_df = salted_df.groupBy(key, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    key_window = Window.partitionBy(key)
    return partial_df.withColumns(
        {
            name: agg_fn(F.col(name)).over(key_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )


def with_group_aggregates(
    input_df: DataFrame, key: str, salt_by: str, **aggregations: tuple[Callable, Column]
) -> DataFrame:
    """Add aggregates like a window partitioned by ``key``, salted so no task has to hold all rows for a key."""
    salted_df = input_df.withColumn("salt", salt_column(input_df, salt_by))
    return salted_df.join(
        salted_aggregates(salted_df, key, **aggregations), [key, "salt"]
    ).drop("salt")


def bounded_sample(df: DataFrame, limit: int, *hash_cols: Column | str) -> DataFrame:
    """Sample at most ``limit`` rows by hash, so the result is independent of partitioning and retries."""
    hash_range = 1 << 62
    row_hash = F.pmod(F.xxhash64(*hash_cols), F.lit(hash_range))
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.where(row_hash <= int(fraction * hash_range)).orderBy(row_hash).limit(limit)
    )

"""Schemas and Parquet readers for the input tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# Meter measurement columns, in export file order.
METER_MEASURES = (
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
)

INVOICE_FIELDS = (
    "invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
    "price double, customer_id bigint, country string"
)
_FILE_FIELDS = "file_name string, received_at timestamp_ntz"
_MEASURE_FIELDS = ", ".join(f"{measure} string" for measure in METER_MEASURES)

SCHEMAS = {
    "invoice_lines": f"{INVOICE_FIELDS}, sheet string",
    "invoice_workbooks": f"workbook_id bigint, {_FILE_FIELDS}, file_bytes binary",
    "demand_plans": "stock_code string, planner string, origin_date date, target_date date, planned_units double",
    "request_counts": "balancer_id bigint, ts timestamp_ntz, requests double, received_at timestamp_ntz",
    "request_files": f"file_id bigint, balancer_id bigint, {_FILE_FIELDS}, file_text string",
    "meter_readings": f"meter_id bigint, reading_date string, reading_time string, {_MEASURE_FIELDS}",
    "meter_files": f"file_id bigint, meter_id bigint, {_FILE_FIELDS}, file_text string",
    "lineitem": "l_quantity double, l_extendedprice double, l_returnflag string, l_linestatus string, "
    "l_shipdate timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder with the declared schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), name)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser recognises as empty."""
    return (
        spark.range(1)
        .selectExpr(f"CAST(NULL AS struct<{schema}>) AS row")
        .select("row.*")
        .limit(0)
    )


def union_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

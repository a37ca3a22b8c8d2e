"""Read invoice lines from .xlsx workbooks.

Python tasks only unzip the files and extract the raw cells under the expected headers; Spark does the type casting.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tideloom.functions.numbers import finite_or_null
from tideloom.session import parallelism
from tideloom.sources import xlsx
from tideloom.sources.folders import file_identity
from tideloom.sources.tables import INVOICE_FIELDS, read_parquet, union_tables
from tideloom.workspace import Workspace

# Maps each invoice column to its sheet header.
INVOICE_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}

WORKBOOK_LINES_SCHEMA = (
    f"workbook_id bigint, sheet string, row_no int, {INVOICE_FIELDS}"
)

# Excel serial dates count days from this epoch; the bounds span the years 1 to 9999.
_DAY_ZERO = "1899-12-30 00:00:00"
_FIRST_DAY = -693_593
_LAST_DAY = 2_958_465.99999

_CHUNK_KEY = "workbook_id bigint, piece_no int"
_CHUNK_SCHEMA = f"{_CHUNK_KEY}, only_sheet int, file_bytes binary"
_RAW_SCHEMA = f"{_CHUNK_KEY}, sheet_no int, sheet string, row_no int, cells array<string>, note string"
_CHUNK_BYTES = 4 * 2**20
_ROWS_PER_BATCH = 10_000


def read_workbooks(
    spark: SparkSession, path: str, source_format: str = "xlsx"
) -> DataFrame:
    """Read one row per workbook from a ``parquet`` table of files or a folder of ``xlsx`` files.

    In a folder, an overwritten file is treated as a new version with the same file name.
    """
    if source_format == "parquet":
        return read_parquet(spark, path, "invoice_workbooks")
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.xlsx", recursiveFileLookup=True)
        .load(path)
    )
    return files_df.select(
        *file_identity("workbook_id"), F.col("content").alias("file_bytes")
    )


def unpack_workbooks(
    workbooks_df: DataFrame, piece_bytes: int = _CHUNK_BYTES
) -> DataFrame:
    """Parse workbooks into the input for ``invoice_rows``, ``sheet_inventory`` and ``unreadable``.

    Besides its data rows, each sheet has at least one row with a null ``row_no`` whose ``note`` lists the missing
    headers. Each unreadable file has one row with ``sheet_no`` 0 and the error. Parsing costs far more than shuffling
    the compressed bytes, so large workbooks are split into chunks of about ``piece_bytes`` of XML and all chunks are
    repartitioned evenly. One corrupt chunk makes the whole workbook unreadable, so the result does not depend on
    ``piece_bytes``.
    """
    chunk_schema, raw_schema = (
        to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (_CHUNK_SCHEMA, _RAW_SCHEMA)
    )
    raw_df = (
        workbooks_df.select("workbook_id", "file_bytes")
        .mapInArrow(
            partial(_split_workbooks, piece_bytes=piece_bytes, schema=chunk_schema),
            _CHUNK_SCHEMA,
        )
        .repartition(parallelism(workbooks_df.sparkSession), "workbook_id", "piece_no")
        .mapInArrow(partial(_parse_chunks, schema=raw_schema), _RAW_SCHEMA)
    )
    typed_cols = {
        field.name: _cast_cell(F.col("cells")[index], field.dataType)
        for index, field in enumerate(StructType.fromDDL(INVOICE_FIELDS))
    }
    scratch = Workspace.scratch(workbooks_df.sparkSession, "workbooks")
    parsed_df = scratch.stage("rows", raw_df.withColumns(typed_cols).drop("cells"))
    grouped_errors = parsed_df.where(F.col("sheet_no") == 0).groupBy(
        "workbook_id", "sheet_no"
    )
    failures_df = scratch.stage(
        "failures", grouped_errors.agg(F.min_by("note", "piece_no").alias("note"))
    )
    return union_tables(
        [
            parsed_df.drop("piece_no").join(failures_df, "workbook_id", "left_anti"),
            failures_df,
        ]
    )


def invoice_rows(unpacked: DataFrame) -> DataFrame:
    """Return every data row of every readable sheet, unfiltered."""
    return unpacked.where(F.col("row_no").isNotNull()).select(
        "workbook_id", "sheet", "row_no", *INVOICE_HEADERS
    )


def unreadable(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("sheet_no") == 0).select(
        "workbook_id", F.col("note").alias("reason")
    )


def sheet_inventory(unpacked: DataFrame) -> DataFrame:
    """Return each sheet's row count, date range and missing headers, plus one row per unreadable file."""
    is_readable = F.col("sheet_no") > 0
    return unpacked.groupBy(
        "workbook_id", "sheet_no", "sheet", is_readable.alias("readable")
    ).agg(
        F.count("row_no").alias("data_rows"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.max(F.when(is_readable, F.col("note"))).alias("missing_columns"),
    )


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a raw cell to ``data_type``, or to null on a type mismatch. String columns also accept integers."""
    content = F.substr(cell, F.lit(2))
    numeric_text = F.when(cell.startswith(xlsx.NUMBER), content)
    number = finite_or_null(numeric_text.try_cast("double"))
    if isinstance(data_type, DoubleType):
        return number
    if isinstance(data_type, TimestampNTZType):
        seconds = F.when(
            number.between(_FIRST_DAY, _LAST_DAY), F.floor(number * 86_400 + 0.5)
        )
        serial_ts = (
            F.lit(_DAY_ZERO).cast(data_type) + F.expr("INTERVAL 1 SECOND") * seconds
        )
        return F.when(
            cell.startswith(xlsx.ISO_DATE), content.try_cast(data_type)
        ).otherwise(serial_ts)
    integer = F.when(
        number == F.rint(number), numeric_text.try_cast("decimal(38, 0)")
    ).try_cast(data_type)
    if isinstance(data_type, StringType):
        return F.when(cell.startswith(xlsx.TEXT), content).otherwise(integer)
    return integer


def _iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _split_workbooks(
    batches: Iterator[pa.RecordBatch], piece_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for workbook in _iter_batch_rows(batches):
        for chunk_no, (sheet_no, content) in enumerate(
            xlsx.cut(workbook["file_bytes"], piece_bytes)
        ):
            chunk = {
                "piece_no": chunk_no,
                "only_sheet": sheet_no,
                "file_bytes": content,
            }
            yield pa.RecordBatch.from_pylist([workbook | chunk], schema)


def _parse_chunks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's rows in batches of bounded size. A corrupt chunk ends with an error row."""
    for chunk in _iter_batch_rows(batches):
        chunk_key = {name: chunk[name] for name in ("workbook_id", "piece_no")}
        try:
            rows = xlsx.read_rows(
                chunk["file_bytes"], list(INVOICE_HEADERS.values()), chunk["only_sheet"]
            )
            while batch_rows := [
                chunk_key | row for row in islice(rows, _ROWS_PER_BATCH)
            ]:
                yield pa.RecordBatch.from_pylist(batch_rows, schema)
        except xlsx.CORRUPT_FILE_ERRORS as exc:
            error_row = {"sheet_no": 0, "note": f"{type(exc).__name__}: {exc}"}
            yield pa.RecordBatch.from_pylist([chunk_key | error_row], schema)

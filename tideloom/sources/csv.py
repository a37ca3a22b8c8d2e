"""CSV as a lossless interchange format between jobs.

Strings preserve whitespace, quotes, backslashes and line breaks, and timestamps preserve microsecond precision.
Nulls, empty strings and NaN are all written as an empty field and read back as null.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

logger = logging.getLogger(__name__)

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size, because files that may contain quoted line breaks are not splittable.
_ROWS_PER_FILE = 1_000_000

_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of UTF-8 CSV files, each with a header and no index column."""
    normalized_cols = {}
    for field in rows.schema:
        column = rows[field.name]
        if isinstance(field.dataType, StringType):
            normalized_cols[field.name] = F.when(column != "", column)
        elif isinstance(field.dataType, DoubleType):
            normalized_cols[field.name] = F.when(~F.isnan(column), column)
    writer = (
        rows.withColumns(normalized_cols)
        .write.mode(mode)
        .option("maxRecordsPerFile", _ROWS_PER_FILE)
    )
    writer.options(
        **_DIALECT, lineSep="\n", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an unclosed quote. The scan is distributed and stops at the first match."""
    line = F.col("value")
    return (
        not spark.read.text(path)
        .filter(line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns in ``schema`` from CSV files, matching each by name or by its entry in ``aliases``.

    Types are never inferred. Missing columns, mismatched headers across files and malformed values raise errors.
    Large files are split across tasks unless a field contains a line break. The result is the same either way.
    """
    if multiline := _has_quoted_line_breaks(spark, path):
        logger.info(
            "Some fields in %s hold line breaks, so each file is read by one task", path
        )
    target_schema = StructType.fromDDL(schema)
    options = {
        **_DIALECT,
        "multiLine": multiline,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    headers = spark.read.options(**options, lineSep="\n").csv(path).columns
    # If it auto-detects the line separator, the reader also rewrites line breaks inside quoted fields.
    if not any(header.endswith("\r") for header in headers):
        options["lineSep"] = "\n"
    headers = [header.removesuffix("\r") for header in headers]

    field_map = {
        f.name if f.name in headers else (aliases or {}).get(f.name, f.name): f
        for f in target_schema
    }
    if missing_cols := [header for header in field_map if header not in headers]:
        raise ValueError(f"the files in {path} lack the columns {missing_cols}")
    csv_schema = StructType(
        [
            StructField(h, field_map[h].dataType if h in field_map else StringType())
            for h in headers
        ]
    )
    df = spark.read.schema(csv_schema).options(**options).csv(path)
    return df.select(
        *(df[header].alias(field.name) for header, field in field_map.items())
    )

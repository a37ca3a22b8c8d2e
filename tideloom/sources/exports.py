"""Delimited text exports from load balancers and meters.

Each file has its own header and column order, and fields are unquoted. Spark's CSV reader maps columns by position
and parses values leniently, so lines are split and validated with built-in expressions instead.
Every line is either accepted or rejected with a reason; none is silently dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideloom.functions.numbers import is_plain_decimal, parse_plain_decimal
from tideloom.functions.times import parse_day_first, parse_year_first
from tideloom.operators.cleaning import with_columns_once
from tideloom.sources.folders import Folder, file_identity, file_metadata
from tideloom.sources.tables import METER_MEASURES
from tideloom.workspace import Workspace

ACCEPTED = "accepted"
UNKNOWN_DEVICE = "unknown_device"
LINE_REJECTION_REASONS = ("bad_shape", "bad_time", "bad_value")
REJECTED_SCHEMA = "file_id bigint, file_name string, reason string, line string"

_BYTE_ORDER_MARK = "\\A\ufeff"
_LARGE_FILE_BYTES = 8 * 2**20
_LINES_PER_CHUNK = 10_000
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|snappy|zstd?)\z"


def _path_id_pattern(words: str) -> str:
    """Build a regex capturing the last number in a path that follows one of ``words`` and does not start a date."""
    return rf"(?i).*(?<![a-z])(?:{words})(?:_id)?[ _=-]?(?![0-9]{{4}}-[0-9])([0-9]+)"


@dataclass(frozen=True)
class ExportLayout:
    """File format of a device type. ``measures`` maps output columns to header names, with the main measure first.

    When reading a directory, ``device`` is either a fixed device ID for all files, or a regex whose first group
    captures the ID from each file's full path. Files that do not match are rejected unless ``fallback_device``
    is set.
    """

    series_key: str
    separator: str
    time_headers: tuple[str, ...]
    parse_time: Callable[..., Column]
    measures: dict[str, str]
    rejects_junk: bool
    device: int | str
    fallback_device: int | None = None

    @property
    def main_measure(self) -> str:
        return next(iter(self.measures))

    @property
    def headers(self) -> list[str]:
        return [*self.time_headers, *self.measures.values()]

    def with_device(self, device: int | str | None) -> "ExportLayout":
        return self if device is None else replace(self, device=device)

    def for_input(self, spark: SparkSession, path: str) -> "ExportLayout":
        """Fall back to device ID 0 for a single-file input, where it cannot collide with another file's ID."""
        return (
            replace(self, fallback_device=0) if Folder(spark, path).is_file() else self
        )


REQUEST_EXPORT = ExportLayout(
    series_key="balancer_id",
    separator=",",
    time_headers=("timestamp",),
    parse_time=parse_year_first,
    measures={"requests": "value"},
    rejects_junk=True,
    device=_path_id_pattern("balancer|lb|requests"),
)

METER_EXPORT = ExportLayout(
    series_key="meter_id",
    separator=";",
    time_headers=("Date", "Time"),
    parse_time=parse_day_first,
    measures={measure: measure.capitalize() for measure in METER_MEASURES},
    rejects_junk=False,
    device=_path_id_pattern("meter"),
)


def _file_identity(layout: ExportLayout) -> list[Column]:
    file_id, file_name, received_at = file_identity("file_id")
    if isinstance(layout.device, int):
        device = F.lit(layout.device).cast("bigint")
    else:
        id_from_path = F.regexp_extract(
            file_metadata("file_path"), layout.device, 1
        ).try_cast("bigint")
        device = F.coalesce(id_from_path, F.lit(layout.fallback_device))
    return [file_id, device.alias(layout.series_key), file_name, received_at]


def _parse_header(text: Column, layout: ExportLayout) -> Column:
    """Parse a header line into its field count and the 1-based position of each expected column (0 if absent)."""
    col_names = F.split(text, layout.separator)
    positions = F.array(
        *(F.array_position(col_names, name).cast("int") for name in layout.headers)
    )
    return F.when(
        text.isNotNull(),
        F.struct(F.size(col_names).alias("width"), positions.alias("positions")),
    )


def _with_body(files: DataFrame, layout: ExportLayout) -> DataFrame:
    lines = F.array_remove(
        F.split(F.regexp_replace("file_text", _BYTE_ORDER_MARK, ""), "\r?\n"), ""
    )
    header_and_body = {
        "header": _parse_header(F.get("lines", 0), layout),
        "body": F.slice("lines", 2, F.size("lines")),
    }
    return (
        with_columns_once(files, lines=lines)
        .withColumns(header_and_body)
        .drop("file_text", "lines")
    )


def _explode_lines(files: DataFrame, lines: str = "body") -> DataFrame:
    return files.withColumn("line", F.explode_outer(lines)).drop(lines)


def split_files(files: DataFrame, layout: ExportLayout) -> DataFrame:
    """Explode a table of whole files into one row per data ``line``, with the file's ``header``.

    A file without data yields one row with a null line. Parsing a line costs far more than shuffling it, so
    files are split into chunks and rebalanced to avoid skew from large files.
    """
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("body"), F.lit(1)), F.lit(_LINES_PER_CHUNK)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("body", start, _LINES_PER_CHUNK)
    )
    chunks_df = (
        _with_body(files, layout)
        .select("*", F.posexplode(chunks).alias("piece_no", "piece"))
        .drop("body")
    )
    return _explode_lines(
        chunks_df.hint("rebalance", "file_id", "piece_no").drop("piece_no"), "piece"
    )


def _read_raw_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read raw lines block by block. The reader strips each LF and a file's leading byte-order mark."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def read_export_lines(
    spark: SparkSession,
    path: str | list[str],
    layout: ExportLayout,
    large_file_bytes: int = _LARGE_FILE_BYTES,
) -> DataFrame:
    """Read a directory into the same rows as ``split_files``. ``large_file_bytes`` does not affect the result.

    Large or compressed files are never loaded whole: they are read in blocks and the header is joined to each line.
    """
    is_large = (F.col("_metadata.file_size") > large_file_bytes) | F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)
    small_files = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True
    ).filter(~is_large)
    split_df = _with_body(
        small_files.select(*_file_identity(layout), F.col("value").alias("file_text")),
        layout,
    )
    return _explode_lines(split_df).unionByName(
        _parse_block_lines(_read_raw_lines(spark, path).filter(is_large), layout)
    )


def _parse_block_lines(raw_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Join each file's header to its data lines. A first pass locates the header and any last line without an LF."""
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
    ).alias("position")
    meta_fields = ("file_path", "file_name", "file_size", "file_modification_time")
    lines = raw_df.select(
        F.struct(*(f"_metadata.{name}" for name in meta_fields)).alias("_metadata"),
        position,
        "value",
    )
    raw_line = F.struct("position", "value")
    is_nonempty = ~F.col("value").isin("", "\r")

    def strip_cr(line: Column) -> Column:
        """Strip a trailing CR only if it is part of a CRLF line ending."""
        ends_in_crlf = line["value"].endswith("\r") & ~line["position"].eqNullSafe(
            F.col("open_end.position")
        )
        return F.when(
            ends_in_crlf, F.left(line["value"], F.length(line["value"]) - 1)
        ).otherwise(line["value"])

    # If the final LF is missing, counting one LF per line gives the file size + 1, or - 2 with a 3-byte BOM stripped.
    missing_final_lf = (
        F.sum(F.octet_length("value") + 1) - F.col("_metadata.file_size")
    ).isin(1, -2)
    file_stats = lines.groupBy("_metadata").agg(
        F.min(F.when(is_nonempty, raw_line)).alias("first"),
        F.max(raw_line).alias("last"),
        F.when(missing_final_lf, F.max(raw_line)).alias("open_end"),
        F.count_if(is_nonempty).alias("n_filled"),
    )
    file_summaries = file_stats.select(
        *_file_identity(layout),
        "open_end",
        _parse_header(strip_cr(F.coalesce("first", "open_end")), layout).alias(
            "header"
        ),
        F.coalesce("first", "last")["position"].alias("header_position"),
        (
            F.col("n_filled") + F.col("open_end.value").eqNullSafe("\r").cast("int") > 1
        ).alias("has_data"),
    )
    # Materialize the summaries so that Spark knows their size and can broadcast them if they are small enough.
    file_summaries = Workspace.scratch(raw_df.sparkSession, "exports").stage(
        "outlines", file_summaries
    )
    joined_df = lines.select(file_identity("file_id")[0], "position", "value").join(
        file_summaries, "file_id"
    )
    is_header = F.col("position") == F.col("header_position")
    has_data = F.col("has_data")
    return joined_df.filter(
        F.when(is_header, ~has_data).otherwise(strip_cr(raw_line) != "")
    ).select(
        "file_id",
        layout.series_key,
        "file_name",
        "received_at",
        "header",
        F.when(has_data, strip_cr(raw_line)).alias("line"),
    )


def text_digests(spark: SparkSession, path: str) -> DataFrame:
    """Compute a content ``digest`` per file, block by block, from line hashes weighted by line number."""
    line_hash = (
        F.shiftright(F.xxhash64("value"), 24).cast("decimal(13, 0)").alias("hash")
    )
    block_cols = [
        file_identity("file_id")[0],
        "_metadata.file_size",
        "_metadata.file_block_start",
    ]
    lines = _read_raw_lines(spark, path).select(
        *block_cols, line_hash, F.monotonically_increasing_id().alias("row")
    )
    block_stats = lines.groupBy("file_id", "file_size", "file_block_start").agg(
        F.count("*").alias("n_lines"),
        F.min("row").alias("first_row"),
        F.sum("hash").alias("plain"),
        F.sum(F.col("hash") * F.col("row")).alias("weighted"),
    )
    line_offset = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("file_block_start")
    ) - F.col("n_lines")
    reweighted_df = block_stats.withColumn(
        "weighted",
        F.col("weighted") + F.col("plain") * (line_offset - F.col("first_row")),
    )
    digest = F.concat_ws(" ", "file_size", F.sum("plain"), F.sum("weighted")).alias(
        "digest"
    )
    return reweighted_df.groupBy("file_id", "file_size").agg(digest).drop("file_size")


def parse_lines(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Add each file's ``status`` and each line's ``ts``, measures and ``outcome`` (the first failed check, if any)."""
    header, fields = F.col("header"), F.col("fields")
    positions = {
        name: header["positions"][index] for index, name in enumerate(layout.headers)
    }
    text = {name: F.get(fields, positions[name] - 1) for name in layout.headers}
    main_header = layout.measures[layout.main_measure]

    missing_required_col = (
        F.least(*(positions[name] for name in (*layout.time_headers, main_header))) == 0
    )
    is_invalid_value = (
        F.lit(layout.rejects_junk)
        & (text[main_header] != "")
        & ~is_plain_decimal(text[main_header])
    )
    status = (
        F.when(header.isNull(), "empty")
        .when(missing_required_col, "bad_header")
        .otherwise("ok")
    )
    outcome = (
        F.when(F.col("line").isNull(), None)
        .when(F.col(layout.series_key).isNull(), UNKNOWN_DEVICE)
        .when(missing_required_col, "bad_header")
        .when(F.size(fields) != header["width"], "bad_shape")
        .when(F.col("ts").isNull(), "bad_time")
        .when(is_invalid_value, "bad_value")
        .otherwise(ACCEPTED)
    )
    split_df = lines.withColumn("fields", F.split("line", layout.separator))
    timestamped_df = with_columns_once(
        split_df, ts=layout.parse_time(*(text[name] for name in layout.time_headers))
    )
    measures = {
        measure: parse_plain_decimal(text[name])
        for measure, name in layout.measures.items()
    }
    return timestamped_df.withColumns(
        {"status": status, "outcome": outcome, **measures}
    ).drop("header", "fields")


def accepted_rows(
    parsed: DataFrame, layout: ExportLayout, *extra_cols: str
) -> DataFrame:
    """Return the accepted lines as typed rows. Repeated lines and redelivered files are not deduplicated."""
    accepted_df = parsed.filter(F.col("outcome") == ACCEPTED)
    return accepted_df.select(
        "file_id", layout.series_key, "ts", *layout.measures, *extra_cols
    )


def read_exports(spark: SparkSession, path: str, layout: ExportLayout) -> DataFrame:
    """Read the accepted rows from a directory of exports, with each file's arrival time.

    This reader has no quarantine, so a file whose device ID cannot be resolved raises an error.
    """
    lines = read_export_lines(spark, path, layout.for_input(spark, path))
    device_error = F.raise_error(
        F.format_string(
            "the path of %s names no device; give an id or a pattern", "file_name"
        )
    )
    validated_df = lines.withColumn(
        layout.series_key, F.coalesce(layout.series_key, device_error)
    )
    return accepted_rows(parse_lines(validated_df, layout), layout, "received_at")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their source file and rejection reason."""
    rejected_df = parsed.filter(F.col("outcome") != ACCEPTED)
    return rejected_df.select(
        "file_id", "file_name", F.col("outcome").alias("reason"), "line"
    )


def account_for_lines(parsed: DataFrame, layout: ExportLayout) -> DataFrame:
    """Count each file's lines by outcome, and its accepted lines with a null main measure."""
    outcome = F.col("outcome")
    return parsed.groupBy("file_id", "status").agg(
        F.count("line").alias("data_lines"),
        *(
            F.count_if(outcome == name).alias(name)
            for name in (*LINE_REJECTION_REASONS, ACCEPTED)
        ),
        F.count_if((outcome == ACCEPTED) & F.col(layout.main_measure).isNull()).alias(
            "missing_values"
        ),
    )

"""Write web pages to WARC archives and read archives with recovery from corruption."""

import base64
import logging
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.llm import warc_format
from tideloom.llm.frames import (
    arrow_schema,
    salt_column,
    salted_aggregates,
    stage,
    use_small_batches,
    sanitised_text_col,
)
from tideloom.session import parallelism
from tideloom.sources.folders import Folder

logger = logging.getLogger(__name__)

# WARC extension fields that link a record, and the original that a revisit refers to, to rows of the page table.
PAGE_FIELD = "Page-ID"
REFERS_FIELD = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_FIELDS = "file string, start long, end long, fault string, headers map<string,string>, http_head string, payload binary"
_BATCH_BYTES = 4 << 20


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    digest = "sha1:" + base64.b32encode(page["digest"]).decode()
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page["page_id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["refers_to"], digest)
        headers[REFERS_FIELD] = page["refers_to"]
    return warc_format.format_record(
        headers,
        _HTTP_HEAD % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
    )


def _strip_line_separator(record: bytes, compress: bool) -> bytes:
    """Optionally gzip a record, then strip the trailing bytes that Spark's text writer restores as the line separator.

    A gzip member ends with its uncompressed size, whose last byte is zero below 16 MiB. Larger members get an empty
    member appended so that the output still ends in a zero byte.
    """
    if not compress:
        return record.removesuffix(warc_format.RECORD_END)
    member = zlib.compress(record, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _format_batches(
    batches: Iterator[pa.RecordBatch], date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [
            _strip_line_separator(_format_page_record(page, date), compress)
            for page in batch.to_pylist()
        ]
        yield pa.record_batch({"line": pa.array(lines, pa.binary())})


def write_archives(
    pages: DataFrame,
    path: str,
    revisit_from_bytes: int = 0,
    compress: bool = True,
    archive_bytes: int = 64 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory at ``path``.

    Each file is a complete archive with up to roughly ``archive_bytes`` of payload: ``.warc.gz`` with one gzip member
    per record if ``compress`` is set, otherwise ``.warc``. Spark commits the files, so retries leave no partial output.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the smallest id is written as a
    response record and the others as revisit records. Null html becomes an empty payload and a null url becomes
    ``about:blank``. Rows tied for the smallest id are all responses. Rows with a null id are also responses and
    are never the target of a revisit.
    """
    spark = pages.sparkSession
    use_small_batches(spark)
    payload = sanitised_text_col("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
        salt_column(pages, "page_id", "url").alias("salt"),
    )
    size = F.octet_length("payload")
    digests = stage(
        hashed_pages.select("page_id", "digest", "salt", size.alias("size")),
        "payload-digests",
    )
    originals = salted_aggregates(
        digests, "digest", original=(F.min, F.col("page_id")), copies=(F.sum, F.lit(1))
    )
    num_archives = max(
        parallelism(spark),
        (digests.agg(F.sum("size")).first()[0] or 0) // archive_bytes + 1,
    )

    duplicates = originals.filter("copies > 1").hint("shuffle_hash")
    joined = hashed_pages.repartition(num_archives, "digest", "salt").join(
        duplicates, ["digest", "salt"], "left"
    )
    refers_to = F.when(
        (size >= revisit_from_bytes) & (F.col("original") < F.col("page_id")),
        F.col("original"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = joined.select(
        "page_id", "url", "payload", "digest", refers_to.alias("refers_to")
    )
    lines = records.mapInArrow(
        partial(_format_batches, date=date, compress=compress), "line binary"
    )
    separator = "\0" if compress else warc_format.RECORD_END.decode()
    lines.select(F.col("line").cast("string")).write.text(
        path, compression="none", lineSep=separator
    )
    folder = Folder(spark, path)
    for (name,) in folder.glob("part-*.txt"):
        folder.rename(
            name, name.removesuffix(".txt") + (".warc.gz" if compress else ".warc")
        )


def open_with_arrow(path: str) -> BinaryIO:
    """Open a local, HDFS, S3, GCS or Azure file through PyArrow, using the executor host's credentials."""
    file_system, fs_path = FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    )
    return file_system.open_input_stream(fs_path, compression=None)


def _archive_rows(
    file: str, archive: BinaryIO, max_record_bytes: int
) -> Iterator[dict]:
    for item in warc_format.salvage(archive, max_record_bytes):
        row = {"file": file, "start": item.start, "end": item.end}
        if isinstance(item, warc_format.CorruptRange):
            logger.warning(
                "Quarantined bytes %d to %d of %s: %s",
                item.start,
                item.end,
                file,
                item.fault,
            )
            yield row | {"fault": item.fault}
        else:
            head, payload = warc_format.split_block(item.headers, item.block)
            http_head = None if head is None else head.decode("latin-1")
            yield row | {
                "headers": item.headers,
                "http_head": http_head,
                "payload": payload,
            }


def read_archives(
    spark: SparkSession,
    path: str,
    open_file: Callable[[str], BinaryIO] | None = None,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the archives under ``path``, returning one row per valid record or quarantined corrupt range.

    Each row has its source ``file`` and its ``start`` and ``end`` byte offsets. Records have ``headers`` (lowercase
    names), ``http_head`` and ``payload``; corrupt ranges have only ``fault`` and are also logged. Records that overlap
    corruption are lost, as are those from roughly that point to the end of a multi-record gzip member. A record or
    gzip member larger than ``max_record_bytes`` is reported as a corrupt range.

    By default Spark loads each archive into memory in full, which works on any file system but is limited to 2 GB.
    With ``open_file``, such as ``open_with_arrow``, tasks stream archives of any size using a few dozen MB of memory.
    """
    use_small_batches(spark)
    schema = arrow_schema(_FIELDS)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i, file in enumerate(batch["path"].to_pylist()):
                with (
                    open_file(file)
                    if open_file
                    else pa.BufferReader(batch["content"][i].as_buffer())
                ) as archive:
                    yield from _archive_rows(file, archive, max_record_bytes)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in iter_rows(batches):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b"")) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(["path"] if open_file else ["path", "content"]).mapInArrow(
        read_partition, _FIELDS
    )

import base64
import gzip
import hashlib
from io import BytesIO
from random import Random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import generate_text, table
from tideloom.llm import queries, warc, warc_format
from tideloom.llm.warc_format import CorruptRange, Record, format_record

PAGES_SCHEMA = "page_id long, url string, html string"


def make_record(record_id, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return format_record(headers, block or generate_text(30, record_id).encode())


def recover_records(content, max_record_bytes):
    return warc_format.salvage(BytesIO(content), max_record_bytes)


def assert_full_byte_coverage(items, size):
    assert [0, *(item.end for item in items)] == [*(item.start for item in items), size]


@settings(max_examples=300, deadline=None)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.floats(0, 0.99),
    st.integers(0, 400),
    st.binary(max_size=30),
)
def test_corruption_is_isolated_to_affected_record(
    compress, corrupt_index, offset_fraction, n_deleted, replacement
):
    # Simulate corruption by replacing a byte range in one record.
    parts = [
        gzip.compress(make_record(i)) if compress else make_record(i) for i in range(5)
    ]
    offset = int(offset_fraction * len(parts[corrupt_index]))
    parts[corrupt_index] = (
        parts[corrupt_index][:offset]
        + replacement
        + parts[corrupt_index][offset + n_deleted :]
    )
    items = list(recover_records(b"".join(parts), 1 << 20))
    assert_full_byte_coverage(items, sum(map(len, parts)))
    blocks = [generate_text(30, i).encode() for i in range(5)]
    recovered = [item.block for item in items if isinstance(item, Record)]
    assert recovered in (blocks, blocks[:corrupt_index] + blocks[corrupt_index + 1 :])


def test_recovery_is_independent_of_read_window_size():
    rng = Random(0)
    records = [
        rng.choice([gzip.compress, bytes])(make_record(n, rng.randbytes(40 * n + 1)))
        for n in range(200)
    ]
    content = b"".join(
        record + rng.randbytes(rng.choice([0, rng.randrange(3000)]))
        for record in records
    )
    items = list(recover_records(content, 1 << 20))
    assert sum(isinstance(item, Record) for item in items) == 200
    with patch.object(warc_format, "_HEAD_BYTES", 200):
        assert list(recover_records(content, 1 << 20)) == items


def test_reads_multi_record_gzip_member_without_parsing_nested_records():
    items = list(
        recover_records(
            gzip.compress(make_record(0, block=make_record(1)) + make_record(2)),
            1 << 20,
        )
    )
    assert [item.headers["warc-record-id"] for item in items] == [
        "<urn:x:0>",
        "<urn:x:2>",
    ]


@pytest.mark.parametrize("level", [0, 9])
@pytest.mark.parametrize("followed", [False, True])
def test_recovers_records_before_truncation_in_single_member_archive(level, followed):
    # Deliberately truncate the archive to half its length.
    archive = gzip.compress(b"".join(make_record(i) for i in range(2000)), level)
    content = archive[: len(archive) // 2] + gzip.compress(make_record(2000)) * followed
    items = list(recover_records(content, 1 << 20))
    assert_full_byte_coverage(items, len(content))
    blocks = [item.block for item in items if isinstance(item, Record)]
    expected_ids = [*range(len(blocks) - followed), *[2000] * followed]
    assert len(blocks) > 900 and blocks == [
        generate_text(30, i).encode() for i in expected_ids
    ]


@pytest.mark.parametrize("count", [1, 300])
def test_recovers_records_with_valid_digests_despite_bad_gzip_checksum(count):
    # Deliberately overwrite the gzip checksum.
    member = gzip.compress(b"".join(make_record(i) for i in range(count)))
    *records, corrupt_range = recover_records(
        member[:-8] + bytes(4) + member[-4:], 1 << 20
    )
    assert [item.block for item in records] == [
        generate_text(30, i).encode() for i in range(count)
    ]
    assert corrupt_range == CorruptRange(0, len(member), "corrupt gzip member")


def test_drops_record_without_digest_from_corrupt_gzip_member():
    # Deliberately strip the gzip trailer, which holds the checksum.
    member = gzip.compress(
        make_record(0).replace(b"WARC-Block-Digest", b"Some-Other-Field")
    )[:-8]
    assert list(recover_records(member, 1 << 20)) == [
        CorruptRange(0, len(member), "gzip member cut off")
    ]


def test_quarantines_gzip_member_exceeding_decompressed_size_limit():
    gzip_bomb = gzip.compress(bytes(100_000))
    corrupt_range, next_record = recover_records(
        gzip_bomb + gzip.compress(make_record(1)), 10_000
    )
    assert corrupt_range == CorruptRange(
        0, len(gzip_bomb), "gzip member too large"
    ) and isinstance(next_record, Record)


@pytest.mark.parametrize("open_file", [None, warc.open_with_arrow])
def test_returns_corrupt_ranges_as_rows(spark, tmp_path, open_file):
    # Deliberately corrupt the second record.
    parts = [
        make_record(0),
        make_record(1, b"payload").replace(b"payload", b"paylord"),
        make_record(2),
    ]
    (tmp_path / "damaged 100%.warc").write_bytes(b"".join(parts))
    rows = (
        warc.read_archives(spark, str(tmp_path), open_file).orderBy("start").collect()
    )
    assert [row.fault for row in rows] == [None, "wrong block digest", None]
    assert_full_byte_coverage(rows, sum(map(len, parts)))


@pytest.mark.parametrize("compress", [True, False])
def test_writes_standard_archives_and_preserves_payloads(spark, tmp_path, compress):
    htmls = [
        "é\r\n\r\nWARC/1.1\r\n\0",
        "x" * (17 << 20),
        "short",
        "short",
        "long enough",
        "long enough",
    ]
    pages = table(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, "http://example.com/a b\r\nX: y", html)
            for page_id, html in enumerate(htmls)
        ],
    )
    warc.write_archives(
        pages, str(tmp_path / "out"), revisit_from_bytes=6, compress=compress
    )
    content = b"".join(
        path.read_bytes()
        for path in (tmp_path / "out").glob("*.warc.gz" if compress else "*.warc")
    )
    uncompressed = gzip.decompress(content) if compress else content
    assert [
        type(item) for item in recover_records(uncompressed, len(uncompressed))
    ] == [Record] * 6
    rows = sorted(
        warc.read_archives(spark, str(tmp_path / "out")).collect(),
        key=lambda row: row.headers["page-id"],
    )
    assert [row.payload.decode() for row in rows] == [*htmls[:5], ""]
    assert rows[5].headers["warc-refers-to"] == rows[4].headers["warc-record-id"]
    assert rows[0].headers["warc-target-uri"] == "http://example.com/a%20b%0D%0AX:%20y"


def test_round_trip_query_handles_edge_case_pages(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "u", "é"),
        (3, "u", "é"),
        (None, "u", "é"),
    ]
    rows += [(i, "u", "é") for i in range(4, 300)]
    pages = table(spark, PAGES_SCHEMA, Random(0).sample(rows, len(rows))).withColumn(
        "digest", F.lit("mine")
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for (page_id, _, html), original_id in zip(
        rows, [None, 1, None, None, None, *[3] * 296], strict=True
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
            )
        )
    actual = queries.warc_round_trip(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)

"""Tests for workbook ingestion. All workbooks here, including the corrupt ones, are synthetic."""

import io
import zipfile
from datetime import datetime, timedelta

import pandas as pd
import pytest

from tests.awkward_tables import invoice_workbooks, write_tables
from tests.comparison import assert_same_rows
from tests.spreadsheets import HEADERS, RawCell, read_workbook_reference, build_workbook
from tideloom.jobs import consolidation, presets
from tideloom.sources import workbooks, xlsx
from tideloom.sources.tables import read_table
from tideloom.sources.workbooks import INVOICE_HEADERS


def write_workbooks_table(tmp_path, *contents):
    rows = [
        (i, "branch.xlsx", datetime(2012, 1, 1), content)
        for i, content in enumerate(contents, start=1)
    ]
    return write_tables(tmp_path, invoice_workbooks=rows)


def truncate_workbook_part(content, part):
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for name in source.namelist():
            target.writestr(name, source.read(name)[: -9 if name == part else None])
    return buffer.getvalue()


def test_invoice_lines_round_trip_through_workbooks(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "invoice_lines").where(
        "description <> '' AND NOT isnan(price)"
    )
    sheets = {}
    for *cells, sheet in lines.collect():
        cells[4] = cells[4] and (cells[4] - datetime(1899, 12, 30)) / timedelta(days=1)
        sheets.setdefault(sheet, [HEADERS]).append(cells)
    consolidated = consolidation.consolidate_workbooks(
        spark, write_workbooks_table(tmp_path, build_workbook(sheets))
    )
    assert_same_rows(consolidated.select(lines.columns), lines, tolerance=0)


def test_sample_workbooks_match_reference_reader(spark, sample_dir):
    def to_text(cell):
        return f"{cell:.0f}" if isinstance(cell, float) else cell or None

    def make_cast(convert):
        return lambda cell: convert(cell) if isinstance(cell, float) else None

    to_ts = make_cast(
        lambda days: datetime(1899, 12, 30) + timedelta(seconds=round(days * 86400))
    )
    casts = dict(
        zip(
            HEADERS,
            (
                to_text,
                to_text,
                to_text,
                make_cast(int),
                to_ts,
                make_cast(float),
                make_cast(int),
                to_text,
            ),
        )
    )
    expected = {
        (
            file.workbook_id,
            sheet,
            row_no,
            *(convert(cells.get(header)) for header, convert in casts.items()),
        )
        for file in read_table(spark, sample_dir, "invoice_workbooks").collect()
        if zipfile.is_zipfile(io.BytesIO(file.file_bytes))
        for sheet, row_no, cells in read_workbook_reference(file.file_bytes)
    }
    lines = consolidation.consolidate_workbooks(spark, sample_dir).collect()
    assert len(lines) == len(expected) > 1000 and set(map(tuple, lines)) == expected


def test_cells_are_cast_to_column_type_or_null(spark, tmp_path):
    rich_text = RawCell(
        't="inlineStr"><is><r><t>GRÜN</t></r><r><t> _x000D_</t></r><rPh><t>hint</t></rPh></is>'
    )
    error, boolean, formula = (
        RawCell('t="e"><v>#N/A</v>'),
        RawCell('t="b"><v>1</v>'),
        RawCell('t="str"><f>A1</f><v>made</v>'),
    )
    rows = [
        HEADERS,
        [
            489434.0,
            RawCell("><v>1.5E3</v>"),
            rich_text,
            3.0,
            40000 + 59.6 / 86400,
            2,
            2**62 + 1,
            formula,
        ],
        ["C7", 1.5, ' a,"b"\r\n', 2.5, "soon", "3", 10**30, boolean],
        [],
        [RawCell(">"), ""],
        [error] * 8,
        [None] * 8 + ["a note beside the table"],
        [None, None, None, -2, 1e9, -0.25],
        [None] * 4 + [RawCell('t="d"><v>2010-03-14T02:30:00</v>')] * 2,
    ]
    lines = consolidation.consolidate_workbooks(
        spark, write_workbooks_table(tmp_path, build_workbook({"A & B": rows}))
    ).orderBy("row_no")
    assert [tuple(row)[2:] for row in lines.collect()] == [
        (
            2,
            "489434",
            "1500",
            "GRÜN \r",
            3,
            datetime(2009, 7, 6, 0, 1),
            2.0,
            2**62 + 1,
            "made",
        ),
        (3, "C7", None, ' a,"b"\r\n', *[None] * 5),
        (6, *[None] * 8),
        (7, *[None] * 8),
        (8, None, None, None, -2, None, -0.25, None, None),
        (9, *[None] * 4, datetime(2010, 3, 14, 2, 30), *[None] * 3),
    ]


def test_inventory_lists_every_sheet_and_flags_corrupt_files(spark, tmp_path):
    sheets = {
        "moved": [
            ["InvoiceDate", "price", "Invoice", "InvoiceDate"],
            [40001, 1, 5, 1],
            [40000, 1, 6, 2],
            ["?"],
        ],
        "empty": [],
        "headless": [[], HEADERS],
        "whole": [HEADERS[::-1]],
    }
    valid = build_workbook(sheets)
    data_dir = write_workbooks_table(
        tmp_path,
        valid,
        valid[:-30],
        truncate_workbook_part(valid, "xl/worksheets/sheet1.xml"),
        b"",
    )
    inventory = consolidation.workbook_sheet_inventory(spark, data_dir).orderBy(
        "workbook_id", "sheet_no"
    )
    missing_headers = "StockCode,Description,Quantity,Price,Customer ID,Country"
    assert [tuple(row) for row in inventory.collect()] == [
        (
            1,
            1,
            "moved",
            True,
            3,
            datetime(2009, 7, 6),
            datetime(2009, 7, 7),
            missing_headers,
        ),
        (1, 2, "empty", True, 0, None, None, ",".join(HEADERS)),
        (1, 3, "headless", True, 1, None, None, ",".join(HEADERS)),
        (1, 4, "whole", True, 0, None, None, ""),
        *(
            (workbook_id, 0, None, False, 0, None, None, None)
            for workbook_id in (2, 3, 4)
        ),
    ]


def test_chunked_read_matches_unchunked_read(spark, tmp_path):
    lines = [[i, f"code </row> {i % 3}", None, i] for i in range(300)]
    valid = build_workbook(
        {
            "long": [HEADERS, *lines],
            "empty": [],
            "bare": [HEADERS[1:]],
            "headless": [[], *lines],
        }
    )
    assert [sheet_no for sheet_no, _ in xlsx.cut(valid, 500)].count(1) > 5
    bad_row_x, bad_row_y, second_header = (
        [RawCell(f'/></row><row r="{row_no}"><c>')] for row_no in ("x", "y", 1)
    )
    misnumbered = build_workbook(
        {
            "sound": [HEADERS, *lines],
            "bad": [HEADERS, bad_row_x],
            "worse": [HEADERS, bad_row_y],
        }
    )
    duplicate_header = build_workbook(
        {"long": [HEADERS, *lines, second_header, *lines]}
    )
    truncated = truncate_workbook_part(valid, "xl/worksheets/sheet1.xml")
    data_dir = write_workbooks_table(
        tmp_path, valid, truncated, valid[:-30], misnumbered, duplicate_header
    )
    files = read_table(spark, data_dir, "invoice_workbooks")
    chunked_df = workbooks.unpack_workbooks(files, 500)
    unchunked_df = workbooks.unpack_workbooks(files)
    for view in (
        workbooks.invoice_rows,
        workbooks.sheet_inventory,
        workbooks.unreadable,
    ):
        assert_same_rows(view(chunked_df), view(unchunked_df))
    ids, reasons = zip(*sorted(workbooks.unreadable(chunked_df).collect()))
    assert ids == (2, 3, 4) and reasons[2].endswith("'x'")


@pytest.mark.parametrize("piece_bytes", [1, 3000, 7000])
def test_implicit_row_numbers_continue_across_chunks(piece_bytes):
    lines = [[i, "code"] if i % 97 else [] for i in range(1, 500)]
    cdata_row = [RawCell('t="inlineStr"><is><t><![CDATA[</row><row>]]></t></is>')]
    content = build_workbook(
        {"plain": [HEADERS, *lines], "hiding": [HEADERS, *[cdata_row] * 200]},
        number_all_rows=False,
    )
    chunks = xlsx.cut(content, piece_bytes)
    assert [sheet_no for sheet_no, _ in chunks].count(1) > 3
    chunked_rows = [
        row
        for sheet_no, chunk in chunks
        for row in xlsx.read_rows(chunk, HEADERS, sheet_no)
    ]
    unchunked_rows = xlsx.read_rows(content, HEADERS, None)
    assert [row for row in chunked_rows if "cells" in row] == [
        row for row in unchunked_rows if "cells" in row
    ]


def test_workbook_backtest_matches_invoice_line_backtest(spark, sample_dir, tmp_path):
    lines = consolidation.consolidate_workbooks(spark, sample_dir)
    lines.select(*INVOICE_HEADERS, "sheet").write.parquet(
        str(tmp_path / "invoice_lines.parquet")
    )
    scores = consolidation.workbooks_to_retail_backtest(spark, sample_dir)
    assert_same_rows(
        scores.drop("lines_read", "lines_kept"),
        presets.retail_total_backtest(spark, str(tmp_path)),
        0,
    )
    assert scores.first().lines_read == lines.count()


def test_csv_is_reused_unless_incomplete_or_stale(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    workbook_bytes = invoice_workbooks()[0][3]
    (input_dir / "north.xlsx").write_bytes(workbook_bytes)
    (input_dir / "cut off.xlsx").write_bytes(workbook_bytes[:99])
    writes = []
    original_write_csv = consolidation.write_csv

    def interrupt_first_write(df, path, mode):
        writes.append(path)
        original_write_csv(df.limit(40) if len(writes) == 1 else df, path, mode)
        if len(writes) == 1:
            raise InterruptedError

    def run_job():
        row = consolidation.consolidate_and_backtest(
            spark, str(input_dir), str(output_dir)
        ).first()
        return len(writes), row.lines_read, row.lines_kept

    monkeypatch.setattr(consolidation, "write_csv", interrupt_first_write)
    with pytest.raises(InterruptedError):
        run_job()
    assert run_job() == run_job() == (2, 82, 81)
    (input_dir / "south.xlsx").write_bytes(workbook_bytes)
    assert run_job() == (3, 164, 162)
    assert pd.read_parquet(
        output_dir / "consolidated/unreadable"
    ).file_name.tolist() == ["cut off.xlsx"]
    assert pd.read_parquet(output_dir / "consolidated/summary").first_invoice_date[
        0
    ] == datetime(2011, 8, 25, 12)

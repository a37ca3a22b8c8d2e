"""Executor-side helpers that split a large .xlsx file into chunks and extract its raw cells."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain
from xml.etree import ElementTree
from xml.parsers import expat

# A raw cell is encoded as one of these type prefixes followed by its content.
TEXT, NUMBER, ISO_DATE, OTHER = "t", "n", "d", "?"
_TYPE_PREFIX_BY_CELL_TYPE = {
    "n": NUMBER,
    "d": ISO_DATE,
    "s": TEXT,
    "str": TEXT,
    "inlineStr": TEXT,
}

# Exceptions raised when reading a truncated, encrypted or otherwise corrupt file.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    expat.ExpatError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    OverflowError,
    RuntimeError,
)

_WORKBOOK = "xl/workbook.xml"
_LINKS = "xl/_rels/workbook.xml.rels"
_ROW_END_TAG = b"</row>"
_ROW_NUMBER_PATTERN = re.compile(
    rb"""<row(?=[\s/>])(?:[^>]*?\sr\s*=\s*["']([^"']*))?"""
)
_ESCAPED_CHARACTER_PATTERN = re.compile("_x(00[01][0-9A-F]|005F)_", re.IGNORECASE)


def cut(content: bytes, piece_bytes: int) -> list[tuple[int | None, bytes]]:
    """Split a workbook into ``(sheet_no, workbook_bytes)`` chunks, each with one sheet's header and some of its rows.

    A file that is small, or corrupt in any part, is returned unsplit with ``None`` as the sheet number.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if sum(part.file_size for part in archive.infolist()) > piece_bytes:
                return list(_iter_workbook_chunks(archive, piece_bytes))
    except CORRUPT_FILE_ERRORS:
        pass
    return [(None, content)]


def _iter_workbook_chunks(
    archive: zipfile.ZipFile, piece_bytes: int
) -> Iterator[tuple[int, bytes]]:
    sheets, shared_string_parts = _find_workbook_parts(archive)
    common_parts = {
        part: archive.read(part) for part in (_WORKBOOK, _LINKS, *shared_string_parts)
    }
    for xml in common_parts.values():
        expat.ParserCreate(namespace_separator=" ").Parse(xml, True)
    # Every chunk re-parses the shared strings, so keep chunks large enough that this overhead does not dominate.
    chunk_size = max(piece_bytes, 2 * sum(map(len, common_parts.values())))
    for sheet_no, (_, part) in enumerate(sheets, start=1):
        for sheet_xml in _split_sheet(archive, part, chunk_size):
            buffer = io.BytesIO()
            with zipfile.ZipFile(
                buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1
            ) as chunk_archive:
                for name, xml in (common_parts | {part: sheet_xml}).items():
                    chunk_archive.writestr(name, xml)
            yield sheet_no, buffer.getvalue()


def _iter_row_blocks(
    archive: zipfile.ZipFile, part: str, block_size: int
) -> Iterator[bytes]:
    """Yield blocks of about ``block_size`` bytes that end on a row boundary, then the XML after the last row."""
    remainder = b""
    with archive.open(part) as xml:
        while data := xml.read(block_size):
            rows_xml, end_tag, remainder = (remainder + data).rpartition(_ROW_END_TAG)
            if end_tag:
                yield rows_xml + end_tag
    yield remainder


def _split_sheet(
    archive: zipfile.ZipFile, part: str, chunk_size: int
) -> Iterator[bytes]:
    """Split a sheet on row boundaries if it starts with row 1 and has no comment or CDATA that could contain a tag.

    Each chunk starts with the header and an empty row that sets the offset for rows without an explicit number.
    """
    parser = expat.ParserCreate(namespace_separator=" ")
    is_splittable = True
    for tail in _iter_row_blocks(archive, part, chunk_size):
        parser.Parse(tail)
        is_splittable &= b"<!" not in tail
    parser.Parse(b"", True)

    blocks = _iter_row_blocks(archive, part, chunk_size)
    head, end_tag, first_block = next(blocks).partition(_ROW_END_TAG)
    if not (
        end_tag
        and is_splittable
        and _ROW_NUMBER_PATTERN.findall(head) in ([b""], [b"1"])
    ):
        yield archive.read(part)
        return
    row_no = 1
    for rows_xml in chain(
        [first_block], (block for block in blocks if block.endswith(_ROW_END_TAG))
    ):
        yield head + end_tag + b'<row r="%d"/>' % row_no + rows_xml + tail
        for explicit_row_no in _ROW_NUMBER_PATTERN.findall(rows_xml):
            row_no = int(explicit_row_no or row_no + 1)


def read_rows(
    content: bytes, headers: Sequence[str], only_sheet: int | None
) -> Iterator[dict]:
    """Yield each non-empty data row's raw ``cells`` in header order, and each sheet's ``note`` of missing headers."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheets, shared_string_parts = _find_workbook_parts(archive)
        texts = (
            _extract_text(item)
            for part in shared_string_parts
            for item in _iter_elements(archive, part, "si")
        )
        shared_strings = {str(index): text for index, text in enumerate(texts)}
        for sheet_no, (name, part) in enumerate(sheets, start=1):
            if only_sheet not in (None, sheet_no):
                continue
            sheet, columns, header_index = (
                {"sheet_no": sheet_no, "sheet": name},
                dict.fromkeys(headers),
                None,
            )
            for row_no, cells in _iter_sheet_rows(archive, part, shared_strings):
                if row_no == 1 and header_index is None:
                    header_index = {
                        cell: column
                        for column, cell in sorted(cells.items(), reverse=True)
                    }
                    columns = {
                        header: header_index.get(TEXT + header) for header in headers
                    }
                elif cells and row_no != 1:
                    yield sheet | {
                        "row_no": row_no,
                        "cells": [cells.get(column) for column in columns.values()],
                    }
            yield sheet | {
                "note": ",".join(
                    header for header, column in columns.items() if column is None
                )
            }


def _find_workbook_parts(
    archive: zipfile.ZipFile,
) -> tuple[list[tuple[str, str]], list[str]]:
    """Return each sheet's name and part path in tab order, and the shared strings part if there is one."""
    parts, shared_string_parts, sheets = {}, [], []
    for rel in _iter_elements(archive, _LINKS, "Relationship"):
        parts[rel.attrib["Id"]] = part = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_string_parts.append(part)
    for sheet in _iter_elements(archive, _WORKBOOK, "sheet"):
        attributes = {
            name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
        }
        sheets.append((attributes["name"], parts[attributes["id"]]))
    if not sheets:
        raise ValueError("the workbook has no sheet")
    return sheets, shared_string_parts


def _iter_sheet_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: dict[str, str]
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and non-empty raw cells by column. An omitted position is the previous one plus 1."""
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        column = 0
        cells = {}
        value_tag = row.tag.removesuffix("row") + "v"
        for cell in row:
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cell_type = cell.get("t", "n")
            content = cell.findtext(value_tag)
            if cell_type == "inlineStr":
                content = _extract_text(cell)
            elif cell_type == "s":
                cell_type, content = (
                    ("s", shared_strings[content])
                    if content in shared_strings
                    else ("e", content)
                )
            if content:
                cells[column] = (
                    _TYPE_PREFIX_BY_CELL_TYPE.get(cell_type, OTHER) + content
                )
        yield row_no, cells


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - 64
    return number


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given tag, clearing each after use to free memory."""
    suffix = "}" + tag
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _extract_text(element: ElementTree.Element) -> str:
    """Return an element's plain text or concatenated rich text runs, excluding phonetic hints."""
    namespace = element.tag.rpartition("}")[0]
    for phonetic_run in element.iter(namespace + "}rPh"):
        phonetic_run.clear()
    text = "".join([node.text or "" for node in element.iter(namespace + "}t")])
    return (
        _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )

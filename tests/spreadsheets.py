"""Helpers for building small .xlsx files and reading them independently of the library."""

import io
import zipfile
from collections.abc import Iterator
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

HEADERS = [
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
]


class RawCell(str):
    """Raw cell XML, inserted verbatim after the cell reference (``r``) attribute."""


def build_workbook(
    sheets: dict[str, list[list]], number_all_rows: bool = True
) -> bytes:
    """Build an .xlsx file with text in the shared strings table and worksheet parts numbered in reverse tab order."""
    shared_strings: dict[str, int] = {}

    def render_cell(cell_ref: str, value: object) -> str:
        if value is None:
            return ""
        if isinstance(value, RawCell):
            return f'<c r="{cell_ref}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return f'<c r="{cell_ref}"><v>{value!r}</v></c>'

    parts = {}
    sheets_xml = ""
    rels_xml = f'<Relationship Id="text" Type="{_DOCUMENT_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    for index, (name, rows) in enumerate(sheets.items()):
        sheet_id, body = len(sheets) - index, ""
        for row_no, row in enumerate(rows, start=1):
            cells = "".join(
                render_cell(f"{chr(65 + column)}{row_no}", value)
                for column, value in enumerate(row)
            )
            follows_empty_row = row_no > 1 and not rows[row_no - 2]
            start_tag = (
                f'<row r="{row_no}">'
                if number_all_rows or follows_empty_row
                else "<row>"
            )
            body += f"{start_tag}{cells}</row>" if row else ""
        part = f"xl/worksheets/sheet{sheet_id}.xml"
        parts[part] = (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="tab{sheet_id}"/>'
        )
        rels_xml += f'<Relationship Id="tab{sheet_id}" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="/{part}"/>'
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text, {chr(13): "&#13;"})}</t></si>'
        for text in shared_strings
    )
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{_MAIN_NS}">{strings_xml}</sst>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{rels_xml}</Relationships>'
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def read_workbook_reference(
    content: bytes,
) -> Iterator[tuple[str, int, dict[str, str | float | None]]]:
    """Yield (sheet name, row number, values by header) for each data row, using a slow but simple reference parser."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(cell: minidom.Element) -> str | float | None:
        match cell.getAttribute("t"):
            case "s":
                return shared_strings[int(get_text(cell, "v"))]
            case "inlineStr":
                return get_text(cell, "t")
            case "":
                return float(get_text(cell, "v"))
        return None

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = {
            int(row.getAttribute("r")): {
                cell.getAttribute("r")[0]: parse_cell(cell) for cell in row.childNodes
            }
            for row in find_elements(f"xl/{targets[sheet.getAttribute('r:id')]}", "row")
        }
        for row_no, cells in rows.items():
            if row_no > 1 and cells:
                yield sheet.getAttribute("name"), row_no, {
                    rows[1].get(column): cells[column] for column in cells
                }

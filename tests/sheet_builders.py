"""Helpers to build XLSX and CSV test files and parse them independently of permitloom."""

import csv
import html
import io
import re
import zipfile
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def csv_file(rows: list[list], **dialect) -> bytes:
    """Serialize the rows as UTF-8 CSV."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def workbook(**sheets: list[list]) -> bytes:
    """Build a workbook with the named sheets. Text cells use shared strings; None omits a cell."""
    shared_strings: dict[str, int] = {}

    def render_cell(row_no: int, column: int, value) -> str:
        letters = (chr(64 + column // 26) if column > 25 else "") + chr(
            65 + column % 26
        )
        if isinstance(value, str):
            string_index = shared_strings.setdefault(value, len(shared_strings))
            return f'<c r="{letters}{row_no}" t="s"><v>{string_index}</v></c>'
        return "" if value is None else f'<c r="{letters}{row_no}"><v>{value}</v></c>'

    def render_rows(rows: list[list]) -> str:
        return "".join(
            f'<row r="{row_no}">{"".join(render_cell(row_no, *item) for item in enumerate(row))}</row>'
            for row_no, row in enumerate(rows, start=1)
            if row
        )

    rows_by_sheet = {name: render_rows(rows) for name, rows in sheets.items()}
    items = "".join(
        f"<si><t>{escape(text, {chr(13): '&#13;'})}</t></si>" for text in shared_strings
    )
    return workbook_from_xml(
        rows_by_sheet, sharedStrings=f'<sst xmlns="{_SPREADSHEET_NS}">{items}</sst>'
    )


def workbook_from_xml(rows_by_sheet: dict[str, str], **other_parts: str) -> bytes:
    """Build a workbook from each sheet's row XML. Parts are numbered in reverse sheet order."""
    parts = {f"xl/{part_type}.xml": xml for part_type, xml in other_parts.items()}
    relationships = [
        (part_type, part_type, f"{part_type}.xml") for part_type in other_parts
    ]
    sheets_xml = ""
    for i, (name, rows) in enumerate(rows_by_sheet.items()):
        target = f"worksheets/sheet{len(rows_by_sheet) - i}.xml"
        sheet_data = f"<sheetData>{rows}</sheetData>"
        parts[f"xl/{target}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}">{sheet_data}</worksheet>'
        )
        relationships.append((f"rId{i}", "worksheet", target))
        sheets_xml += f'<sheet name={quoteattr(name)} r:id="rId{i}"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{target}"/>'
        for rel_id, part_type, target in relationships
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for path, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(path), xml, zipfile.ZIP_DEFLATED)
    return content.getvalue()


def csv_cells(content: bytes) -> list[list[str]]:
    """Parse CSV content with Python's csv module, skipping empty lines."""
    reader = csv.reader(
        io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
    )
    return [row for row in reader if row]


def workbook_cells(content: bytes) -> list[list[str]]:
    """Parse the first sheet with regexes. A reference reader for simple workbooks (<= 52 columns)."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search('r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        f'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall("<si><t[^>]*>([^<]*)<", parts["xl/sharedStrings.xml"])
    cells = {
        (int(row), 26 * (len(letters) - 1) + ord(letters[-1]) - 65): text
        for letters, row, is_shared, value in re.findall(
            r'<c r="([A-Z]+)(\d+)"( t="s")?><v>(.*?)<', parts[f"xl/{target}"]
        )
        if (text := html.unescape(shared_strings[int(value)]) if is_shared else value)
    }
    last_row = max((row for row, _ in cells), default=0)
    return [
        [cells.get((row + 1, column), "") for column in range(52)]
        for row in range(last_row)
    ]

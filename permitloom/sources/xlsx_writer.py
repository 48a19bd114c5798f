"""Write a minimal Office Open XML workbook with one sheet of text cells. Runs on executors."""

import io
import re
from collections.abc import Iterable
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

# Namespaces and content types that ECMA-376 defines for workbook parts.
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_PART_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Characters that XML rejects or normalizes, and underscores that could be misread as an escape.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")


def write_sheet(rows: Iterable[Iterable[str | None]]) -> bytes:
    """Serialize rows to XLSX bytes. All cells are text, so none is read as a number or formula."""
    rows_xml = "".join(
        f"<row>{''.join(map(_build_cell_xml, cells))}</row>" for cells in rows
    )
    parts = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE}/content-types">'
            f'<Default Extension="rels" ContentType="{_LINKS_TYPE}"/>'
            f'<Default Extension="xml" ContentType="{_PART_TYPE}.worksheet+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_PART_TYPE}.sheet.main+xml"/>'
            "</Types>"
        ),
        "_rels/.rels": _build_relationships_xml("officeDocument", "xl/workbook.xml"),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">'
            '<sheets><sheet name="Permits" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            "worksheet", "worksheets/sheet1.xml"
        ),
        "xl/worksheets/sheet1.xml": (
            f'<worksheet xmlns="{_MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>'
        ),
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path, xml in parts.items():
            archive.writestr(ZipInfo(path), xml, ZIP_DEFLATED, compresslevel=1)
    return buffer.getvalue()


def _build_cell_xml(text: str | None) -> str:
    if text is None:
        return "<c/>"
    if "_x" in text or not text.isprintable():
        text = _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
    return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def _build_relationships_xml(kind: str, target: str) -> str:
    return (
        f'<Relationships xmlns="{_PACKAGE}/relationships">'
        f'<Relationship Id="rId1" Type="{_LINKS}/{kind}" Target="{target}"/></Relationships>'
    )

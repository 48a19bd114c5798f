"""Read cell values from one sheet of an Office Open XML workbook. Runs on executors.

A workbook is a zip archive of XML parts, for which Spark has no reader. This module only extracts
cell text; headers, null tokens and validation are handled by ``sheet_files``.
"""

import io
import lzma
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

# XLSX format limits, which bound how much of a sheet a task holds in memory.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
# Exceptions raised when an archive is corrupt or is not a workbook.
READ_ERRORS = (
    BadZipFile,
    ParseError,
    lzma.LZMAError,
    zlib.error,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_BUILT_IN_DATE_FORMATS = {str(format_id) for format_id in (*range(14, 23), 45, 46, 47)}
_LITERALS_IN_FORMAT = re.compile(r'"[^"]*"|\[[^]]*]|\\.')
_ESCAPED_CHARACTER = re.compile("_x((?i:00[01][0-9A-F]|005F|FFF[EF]))_")


def read_sheet(content: bytes, sheet_name: str | None = None) -> list[list[str | None]]:
    """Return the rows of the named or first sheet, omitting trailing empty cells and rows."""
    with ZipFile(io.BytesIO(content)) as archive:
        workbook = fromstring(archive.read("xl/workbook.xml"))
        part_paths = _read_part_paths(archive)
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive, part_paths.get("sharedStrings"), "si")
        ]
        epoch_by_style = dict.fromkeys(
            _read_date_styles(archive, part_paths.get("styles")),
            _get_date_epoch(workbook),
        )

        rows, row_no = [], 0
        for row in _iter_elements(
            archive, part_paths[_find_sheet_id(workbook, sheet_name)], "row"
        ):
            row_no, column_no, cells = int(row.get("r", row_no + 1)), 0, []
            for cell in row:
                column_no = (
                    _parse_column_number(cell.attrib["r"])
                    if "r" in cell.attrib
                    else column_no + 1
                )
                if text := _get_cell_text(
                    cell, shared_strings, epoch_by_style.get(cell.get("s"))
                ):
                    _set_with_padding(
                        cells, column_no, text, gap=None, limit=MAX_COLUMNS
                    )
            if cells:
                _set_with_padding(rows, row_no, cells, gap=[], limit=MAX_ROWS)
        return rows


def _set_with_padding(items: list, position: int, item, gap, limit: int) -> None:
    """Set the item at a 1-based position, padding skipped positions with ``gap``."""
    if not 1 <= position <= limit:
        raise ValueError("a cell lies outside the sheet")
    items += [gap] * (position - len(items))
    items[position - 1] = item


def _read_part_paths(archive: ZipFile) -> dict[str, str]:
    """Return the workbook's part paths, keyed by both relationship ID and relationship type."""
    paths = {}
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _find_sheet_id(workbook: Element, name: str | None) -> str:
    for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
        if name in (None, sheet.get("name")):
            return {_strip_namespace(key): value for key, value in sheet.items()}["id"]
    raise LookupError(
        f"there is no sheet named '{name}'" if name else "there is no sheet"
    )


def _get_date_epoch(workbook: Element) -> datetime:
    """Return the epoch of the workbook's serial dates."""
    uses_1904_epoch = any(node.get("date1904") in ("1", "true") for node in workbook)
    return datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)


def _read_date_styles(archive: ZipFile, path: str | None) -> set[str]:
    """Return the IDs of styles with a date format. Only the style marks a number as a date."""
    date_format_ids = _BUILT_IN_DATE_FORMATS | {
        custom_format.get("numFmtId")
        for custom_format in _iter_elements(archive, path, "numFmt")
        if re.search(
            "[dyDY]", _LITERALS_IN_FORMAT.sub("", custom_format.get("formatCode", ""))
        )
    }
    return {
        str(style_id)
        for styles in _iter_elements(archive, path, "cellXfs")
        for style_id, style in enumerate(styles)
        if style.get("numFmtId") in date_format_ids
    }


def _get_cell_text(
    cell: Element, shared_strings: list[str], epoch: datetime | None
) -> str:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    value = cell.findtext(cell.tag.removesuffix("c") + "v")
    if not value:
        return ""
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return str(value == "1")
    return _format_number(value, epoch) if cell_type == "n" else value


def _format_number(value: str, epoch: datetime | None) -> str:
    number = float(value)
    if epoch and 0 <= number <= (datetime.max - epoch).days:
        return str(epoch + timedelta(seconds=round(number * 86400)))
    if value.removeprefix("-").isdigit():
        return value
    return str(int(number)) if number.is_integer() else str(number)


def _extract_text(item: Element) -> str:
    """Return a string item's unescaped text, joining rich text runs and skipping phonetic hints."""
    runs = [item, *(child for child in item if _strip_namespace(child.tag) == "r")]
    text = "".join(
        node.text or ""
        for run in runs
        for node in run
        if _strip_namespace(node.tag) == "t"
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _iter_elements(archive: ZipFile, path: str | None, name: str) -> Iterator[Element]:
    """Yield a part's elements with the given tag name without holding the full tree in memory."""
    if path is None:
        return
    with archive.open(path) as part:
        for _, element in iterparse(part):
            if _strip_namespace(element.tag) == name:
                yield element
                element.clear()

"""Tests for workbook and CSV ingestion. All files, including the corrupt ones, are synthetic."""

import csv
import io
import itertools
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from permitloom.plans.imports import review_workbooks
from permitloom.plans.intake import csv_sheet_ingest, workbook_ingest
from permitloom.sources import xlsx, xlsx_writer
from permitloom.sources.outputs import Outputs
from permitloom.sources.schemas import REQUIRED_HEADERS, SHEET_HEADERS
from permitloom.sources.sheet_files import NULL_TOKENS, parse_csv_grid
from permitloom.streaming.permits_sql import STREAM_PERMIT_IMPORT
from tests.helpers import (
    add_rows,
    make_df,
    records,
    run_sql,
    stored,
    collect_sorted_rows,
)
from tests.sheet_builders import (
    csv_cells,
    csv_file,
    workbook,
    workbook_cells,
    workbook_from_xml,
)

REQUIRED = list(REQUIRED_HEADERS)
FILE_ORDER = ("upload_id", "disposition", "part", "row_no")


def make_sheet_file_rows(contents: dict[str, bytes]) -> list[dict]:
    return [
        {"file_id": file_id, "file_name": name, "content": content}
        for file_id, (name, content) in enumerate(contents.items())
    ]


def get_expected_rows(input_dir: str, extension: str, read_cells) -> list[tuple]:
    rows = []
    for file in records(
        run_sql(input_dir, f"FROM sheet_files WHERE file_name ILIKE '%{extension}'")
    ):
        try:
            header, *data_rows = read_cells(file["content"])
        except (ValueError, csv.Error, zipfile.BadZipFile):
            continue
        for row_no, row in enumerate(
            data_rows if set(REQUIRED) <= set(header) else [], start=2
        ):
            first_cell_by_header = dict(
                reversed(list(itertools.zip_longest(header, row)))
            )
            cells = (first_cell_by_header.get(name) for name in SHEET_HEADERS.values())
            normalized_cells = (
                None if cell in ("", *NULL_TOKENS) else cell for cell in cells
            )
            rows.append((file["file_id"], row_no, *normalized_cells))
    return sorted(rows)


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("job", "extension", "read_cells"),
    [(workbook_ingest, ".xlsx", workbook_cells), (csv_sheet_ingest, ".csv", csv_cells)],
)
def test_ingest_matches_reference_reader(
    spark, request, tables, job, extension, read_cells
):
    input_dir = request.getfixturevalue(tables)
    expected = get_expected_rows(input_dir, extension, read_cells)
    assert len(expected) > 100
    assert collect_sorted_rows(job(spark, input_dir)) == expected


@pytest.mark.parametrize(
    ("job", "kind", "extension", "write"),
    [
        (
            workbook_ingest,
            "workbook",
            "XlsX",
            lambda rows: workbook(First=rows, Second=[["x"]]),
        ),
        (csv_sheet_ingest, "csv", "CSV", csv_file),
    ],
)
def test_headers_null_tokens_and_quarantine(
    spark, tmp_path, job, kind, extension, write
):
    header = ["Area Name", "Unknown", *REQUIRED, "Mobile No."]
    contents = {
        f"good.{extension}": write(
            [header, [" Elm ", "x", 12, "nan", "y", "-", "more"], ["Oak"]]
        ),
        f"header only.{extension}": write([REQUIRED]),
        f"misspelt.{extension}": write(
            [[*REQUIRED[:2], "area name"], ["1", "mall", "Elm"]]
        ),
        f"damaged.{extension}": b"\xff" + write([REQUIRED, ["1"]])[:-9],
        "other.txt": write([REQUIRED, ["1"]]),
    }
    data_dir = add_rows(tmp_path, sheet_files=make_sheet_file_rows(contents))
    result_df = job(spark, data_dir, data_dir, null_tokens=["-"])
    assert collect_sorted_rows(
        result_df, "file_id", "row_no", "area_name", "dwelling_info", "nature", "mobile"
    ) == [
        (0, 2, " Elm ", "12", "nan", None),
        (0, 3, "Oak", None, None, None),
    ]
    quarantine_df = Outputs(spark, data_dir).table(f"{kind}_quarantine").read()
    bad_header_file, corrupt_file = collect_sorted_rows(
        quarantine_df, "file_id", "outcome", "message"
    )
    assert (
        bad_header_file[:2] == (2, "missing_column")
        and "'Area Name'" in bad_header_file[2]
    )
    assert corrupt_file[:2] == (3, "unreadable") and corrupt_file[2]


def test_named_sheet_drops_only_trailing_empty_rows(spark, tmp_path):
    drafts = [REQUIRED, [], ["", None, "Elm"], [None, None, None, "NA"], [""], []]
    contents = {
        "a.xlsx": workbook(Cover=[["x"]], Drafts=drafts),
        "b.xlsx": workbook(Cover=drafts),
    }
    input_dir = add_rows(tmp_path, sheet_files=make_sheet_file_rows(contents))
    result_df = workbook_ingest(spark, input_dir, sheet_name="Drafts")
    areas = collect_sorted_rows(result_df, "file_id", "row_no", "area_name")
    assert areas == [(0, 2, None), (0, 3, "Elm"), (0, 4, None)]


def test_parses_xlsx_cell_types():
    styles = """<styleSheet><numFmts><numFmt numFmtId="164" formatCode="dd-mm-yyyy"/>
        <numFmt numFmtId="165" formatCode="[Red]0 &quot;yd&quot;"/></numFmts>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
        </cellXfs></styleSheet>"""
    expected_by_xml = {
        "<c><v>9.87654321E9</v></c>": "9876543210",
        "<c><v>-12345678901234567891</v></c>": "-12345678901234567891",
        '<c s="3"><v>1.5</v></c>': "1.5",
        '<c s="1"><v>45296</v></c>': "2024-01-05 00:00:00",
        '<c s="2"><v>45296.5</v></c>': "2024-01-05 12:00:00",
        '<c s="1"><v>9876543210</v></c>': "9876543210",
        '<c t="b"><v>1</v></c>': "True",
        '<c t="e"><v>#N/A</v></c>': "#N/A",
        '<c t="str"><f>A1</f><v>sum</v></c>': "sum",
        '<c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r><rPh><t>z</t></rPh></is></c>': "ab",
        '<c t="inlineStr"><is><t>a_x000D_</t></is></c>': "a\r",
    }
    content = workbook_from_xml(
        {"Only": f"<row>{''.join(expected_by_xml)}</row>"}, styles=styles
    )
    assert xlsx.read_sheet(content) == [list(expected_by_xml.values())]


CELL_STRATEGY = (
    st.none() | st.integers(0) | st.text(st.characters(categories=["L", "P", "S", "Z"]))
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(CELL_STRATEGY, max_size=30), max_size=5))
def test_arbitrary_grid_round_trips_through_workbook(grid):
    def trim_trailing_empty(items: list) -> list:
        return items[
            : max(
                (position for position, item in enumerate(items, 1) if item), default=0
            )
        ]

    text_rows = [
        [None if cell in (None, "") else str(cell) for cell in row] for row in grid
    ]
    assert xlsx.read_sheet(workbook(Only=grid)) == trim_trailing_empty(
        list(map(trim_trailing_empty, text_rows))
    )


def test_corrupt_bytes_raise_only_expected_errors():
    content = workbook(Only=[REQUIRED, [1, "mall", "Elm"]])
    error_count = 0
    for offset, bitmask in itertools.product(range(len(content)), (1, 6, 0xFF)):
        try:
            corrupted = bytearray(content)
            corrupted[offset] ^= bitmask
            xlsx.read_sheet(bytes(corrupted))
        except xlsx.READ_ERRORS:
            error_count += 1
    assert error_count > len(content)


def test_csv_parser_matches_stdlib_on_short_inputs(spark):
    tokens = ["\\", ",", '"', "\n", "\r\n"]
    texts = [
        "".join(text)
        for size in range(6)
        for text in itertools.product(tokens, repeat=size)
    ]
    files_df = make_df(
        spark,
        "sheet_files",
        make_sheet_file_rows({text: text.encode() for text in texts}),
    )
    parsed = {text: [] for text in texts}
    for text, _, cells, error in collect_sorted_rows(
        parse_csv_grid(files_df), "file_name", "row_no", "cells", "fault"
    ):
        parsed[text] = None if error else parsed[text] + ([cells] if cells else [])
    for text in texts:
        *rows, last_row = (
            row for row in csv.reader(io.StringIO(f"{text}\nend", newline="")) if row
        )
        assert parsed[text] == (rows if last_row == ["end"] else None), repr(text)


def test_large_csv_files_and_cells_are_not_truncated(spark, tmp_path):
    long_cell = 'a "quoted",\r\nline ' * 20_000
    rows = [REQUIRED, ["0", long_cell, "a\rb"], *([str(i)] for i in range(1, 5000))]
    content = "\N{BYTE ORDER MARK}".encode() + csv_file(rows)
    result_df = csv_sheet_ingest(
        spark,
        add_rows(tmp_path, sheet_files=make_sheet_file_rows({"long.csv": content})),
    )
    first_row, *remaining_rows = collect_sorted_rows(
        result_df, "row_no", "dwelling_info", "nature", "area_name"
    )
    assert first_row == (2, "0", long_cell, "a\rb")
    assert remaining_rows == [(i + 2, str(i), None, None) for i in range(1, 5000)]


TEXT_STRATEGY = st.lists(
    st.characters(codec="utf-8") | st.sampled_from(["_x000D", "_", "\r", "&"])
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.none() | TEXT_STRATEGY.map("".join), max_size=5), max_size=5)
)
def test_arbitrary_text_round_trips_through_xlsx_writer(grid):
    rows = [[*cells, "\uffff end"] for cells in grid]
    expected = [[cell or None for cell in cells] for cells in rows]
    assert xlsx.read_sheet(xlsx_writer.write_sheet(rows)) == expected


def test_large_workbook_is_not_truncated(spark, tmp_path):
    content = workbook(Only=[REQUIRED, *([row_no] for row_no in range(2, 2002))])
    result_df = workbook_ingest(
        spark,
        add_rows(tmp_path, sheet_files=make_sheet_file_rows({"long.xlsx": content})),
    )
    assert collect_sorted_rows(result_df, "row_no", "dwelling_info") == [
        (row_no, str(row_no)) for row_no in range(2, 2002)
    ]


def test_review_workbooks_can_be_reimported(spark, awkward_dir, tmp_path, as_if_large):
    file_summary_df = review_workbooks(spark, awkward_dir, tmp_path, rows_per_file=150)
    assert max(collect_sorted_rows(file_summary_df, "permits")) == (150,)
    files_df = stored(spark, tmp_path, "review_workbooks")
    reimported_df = workbook_ingest(
        spark, add_rows(tmp_path, sheet_files=records(files_df)), null_tokens=[]
    )
    actual = collect_sorted_rows(
        reimported_df.join(files_df, "file_id"), *FILE_ORDER, *SHEET_HEADERS
    )

    select_list = ", ".join(
        f"nullif({column}, '')" for column in list(SHEET_HEADERS)[:-1]
    )
    expected_sql = f"""
        SELECT {select_list}, nullif(coalesce(owner, sales_person), '')
        FROM permits NATURAL JOIN ({STREAM_PERMIT_IMPORT}) WHERE disposition <> 'rejected'
        ORDER BY upload_id, disposition, batch_no, pos, record_id"""
    expected = [
        tuple(row.values()) for row in records(run_sql(awkward_dir, expected_sql))
    ]
    assert [row[len(FILE_ORDER) :] for row in actual] == expected

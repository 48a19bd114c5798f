"""Integration tests from ingestion to CRM reporting, with each job reading upstream output."""

import pytest

from permitloom.plans.answers import owner_mismatch, push_summary
from permitloom.plans.corrected_sheets import corrected_sheet_import
from permitloom.plans.delivery import crm_delivery
from permitloom.plans.imports import import_notices, review_workbooks, sheet_file_import
from permitloom.plans.intake import csv_sheet_ingest, load_sheet_files, workbook_ingest
from permitloom.sources import xlsx
from permitloom.sources.inputs import Inputs
from permitloom.sources.landed_files import LandedFiles
from permitloom.sources.outputs import Table
from permitloom.sources.schemas import REQUIRED_HEADERS, SHEET_COLUMNS
from tests.helpers import add_rows, stored, make_territory_rows, collect_sorted_rows
from tests.sheet_builders import csv_file, workbook
from tests.stand_in_crm import make_fake_crm

HEADER = [*REQUIRED_HEADERS, "Applicant Name"]


def sheet(*applicants: str) -> list[list]:
    return [HEADER, *([2, "", "Oakfield", name] for name in applicants)]


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes landing files and loads them into ``tmp_path / 'work'``."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_load(contents: dict[str, bytes]) -> list[tuple]:
        for name, content in contents.items():
            (landing_dir / name).write_bytes(content)
        new_uploads_df = load_sheet_files(
            spark, tmp_path, tmp_path / "work", landing_dir=str(landing_dir)
        )
        return collect_sorted_rows(new_uploads_df, "upload_id", "outcome", "permits")

    return write_and_load


def test_every_row_is_loaded_in_sheet_order(
    spark, awkward_dir, tmp_path, at_either_size
):
    new_uploads_df = load_sheet_files(spark, awkward_dir, tmp_path)
    assert collect_sorted_rows(
        new_uploads_df, "upload_id", "file_path", "outcome", "permits"
    ) == [
        (0, "whole.xlsx", "valid", 150),
        (1, "cut.XLSX", "unreadable", 0),
        (2, "whole.CSV", "valid", 150),
        (3, "unclosed.csv", "unreadable", 0),
        (4, "empty.csv", "missing_column", 0),
    ]
    ingested_df = workbook_ingest(spark, awkward_dir).union(
        csv_sheet_ingest(spark, awkward_dir)
    )
    permits = collect_sorted_rows(
        Inputs(spark, tmp_path).read("permits"), "record_id", *SHEET_COLUMNS
    )
    assert [row[1:] for row in permits] == [
        row[2:] for row in collect_sorted_rows(ingested_df)
    ]


def test_file_is_loaded_exactly_once_across_crashes_and_reruns(
    spark, tmp_path, land, monkeypatch
):
    original_append = Table.append

    def fail_on_uploads_append(table, *args):
        if table.path.endswith("uploads"):
            raise InterruptedError
        return original_append(table, *args)

    assert land({"a.csv": csv_file(sheet("Ada", "Ben")), "notes.txt": b"x"}) == [
        (0, "valid", 2)
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_uploads_append)
        land({"b.xlsx": workbook(Permits=sheet("Cal"))})
    assert land({}) == [(1, "valid", 1)]
    assert land({}) == []
    permits = collect_sorted_rows(
        stored(spark, tmp_path / "work", "permits"), "record_id", "applicant_name"
    )
    assert (
        list(dict(permits).values())
        == [name for _, name in permits]
        == ["Ada", "Ben", "Cal"]
    )


def test_landed_workbook_is_delivered_and_crm_responses_are_reported(
    spark, tmp_path, land
):
    lookup_dir = add_rows(
        tmp_path, territories=make_territory_rows(("Oakfield", "Ann/Bo")), owner_ids=[]
    )
    work_dir = tmp_path / "work"
    land({"a.xlsx": workbook(Permits=sheet("Ada", "Ben", "Cal"))})
    crm_delivery(spark, f"{work_dir},{lookup_dir}", work_dir, crm=make_fake_crm())
    assert collect_sorted_rows(
        push_summary(spark, f"{work_dir},{lookup_dir}"), "succeeded", "all_ok"
    ) == [(3, True)]
    assert collect_sorted_rows(owner_mismatch(spark, f"{work_dir},{lookup_dir}")) == [
        ("Ann", "ann", "same", 2),
        ("Bo", "ann", "different", 1),
    ]
    uploads_df = stored(spark, work_dir, "uploads")
    assert collect_sorted_rows(uploads_df, "probe_status", "probe_deferred") == [
        (None, True)
    ]


def test_file_is_reloaded_only_when_content_changes(spark, tmp_path, land):
    content = workbook(Permits=sheet("Ada"))
    assert land({"a.xlsx": content[:200]}) == [(0, "unreadable", 0)]
    assert land({"a.xlsx": content}) == [(1, "valid", 1)]
    assert land({"a.xlsx": content}) == []
    assert collect_sorted_rows(
        stored(spark, tmp_path / "work", "uploads"), "version"
    ) == [(1,), (2,)]


def test_listing_skips_content_and_only_selected_files_are_read(
    spark, tmp_path, capsys
):
    for name in ("old.csv", "new.csv"):
        (tmp_path / name).write_text(name)
    landed_files = LandedFiles.of_folder(spark, str(tmp_path))
    landed_files.sheet_ids().explain("formatted")
    assert "content" not in capsys.readouterr().out
    selected_ids = (
        landed_files.rows.filter("file_name LIKE '%new.csv'")
        .select("file_id")
        .toArrow()
    )
    # Delete the file after it has been listed, so that any attempt to open it fails.
    (tmp_path / "old.csv").unlink()
    assert collect_sorted_rows(
        landed_files.read(spark.createDataFrame(selected_ids)), "content"
    ) == [(b"new.csv",)]


def test_review_workbooks_preserve_extra_columns_and_match_notice_attachments(
    spark, tmp_path, land
):
    lookup_dir = add_rows(
        tmp_path, territories=make_territory_rows(("Oakfield", "Ann"))
    )
    areas = ["Oakfield"] * 3 + ["Elm"] * 2
    rows = [
        [f"note {number}", 2, "", area, "again"] for number, area in enumerate(areas)
    ]
    land({"a.csv": csv_file([["Remark", *REQUIRED_HEADERS, "Area Name"], *rows])})
    input_dirs = f"{tmp_path}/work,{lookup_dir}"
    review_workbooks(spark, input_dirs, tmp_path, rows_per_file=2)
    files = dict(
        collect_sorted_rows(
            stored(spark, tmp_path, "review_workbooks"), "file_name", "content"
        )
    )
    assert [
        row[-2:] for row in xlsx.read_sheet(files["upload-0-unmatched-0.xlsx"])
    ] == [
        ["Remark", "Area Name"],
        ["note 3", "again"],
        ["note 4", "again"],
    ]
    assert collect_sorted_rows(
        import_notices(spark, input_dirs, rows_per_file=2), "kind", "attachments"
    ) == [
        ("segment_report", ",".join(files)),
        ("unmatched_alert", "upload-0-unmatched-0.xlsx"),
    ]


def test_areas_use_configured_column_with_fallback_to_default(spark, tmp_path):
    base_headers = ["Dwelling Unit Info", "Nature of Development"]
    files = {
        "chosen.xlsx": workbook(
            Permits=[[*base_headers, None, "Ward"], [2, "", "x", "Oakfield"]]
        ),
        "both.csv": csv_file(
            [[*base_headers, "Area Name", "Ward"], [2, "", "Elm", "Oakfield"]]
        ),
        "usual.csv": csv_file([[*base_headers, "Area Name"], [2, "", "Oakfield"]]),
        "neither.csv": csv_file([base_headers, [2, ""]]),
    }
    rows = [
        dict(file_id=n, file_name=name, content=files[name])
        for n, name in enumerate(files)
    ]
    territories = make_territory_rows(("Oakfield", "Ann"))
    folder = add_rows(tmp_path, sheet_files=rows, territories=territories, owner_ids=[])
    expected_outcomes = list(enumerate(["valid", "valid", "valid", "missing_column"]))
    for job, table in [
        (load_sheet_files, "permits"),
        (sheet_file_import, "routed_permits"),
    ]:
        loaded_df = job(spark, folder, tmp_path / "work", area_header="Ward")
        assert collect_sorted_rows(loaded_df, "file_id", "outcome") == expected_outcomes
        assert (
            collect_sorted_rows(stored(spark, tmp_path / "work", table), "area_name")
            == [("Oakfield",)] * 3
        )
    both_headers_df = stored(spark, tmp_path / "work", "permits").filter(
        "upload_id = 1"
    )
    assert collect_sorted_rows(both_headers_df, "extra_cells") == [
        ([{"header": "Area Name", "value": "Elm"}],)
    ]
    for job, count in [(workbook_ingest, 1), (csv_sheet_ingest, 2)]:
        ingested_df = job(spark, folder, area_header="Ward")
        assert collect_sorted_rows(ingested_df, "area_name") == [("Oakfield",)] * count


def test_versions_are_read_from_configured_sheet_and_area_column(spark, tmp_path):
    rows = [
        ["Dwelling Unit Info", "Nature of Development", "Ward"],
        [2, "", "Oakfield"],
    ]
    (tmp_path / "a.xlsx").write_bytes(workbook(Cover=[["Title"]], Permits=rows))
    lookup_dir = add_rows(
        tmp_path, territories=make_territory_rows(("Oakfield", "Ann")), owner_ids=[]
    )
    imported_df = corrected_sheet_import(
        spark,
        lookup_dir,
        landing_dir=f"{tmp_path}/a.xlsx",
        sheet_name="Permits",
        area_header="Ward",
    )
    assert collect_sorted_rows(imported_df, "disposition", "owner") == [
        ("exported", "Ann")
    ]


def test_empty_input_produces_empty_tables(spark, empty_dir, tmp_path):
    assert load_sheet_files(spark, empty_dir, tmp_path).isEmpty()
    assert Inputs(spark, tmp_path).read("permits").isEmpty()

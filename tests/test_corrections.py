"""Territory, permit and sheet corrections are delivered to the CRM exactly once."""

import csv
import json
import zipfile
from collections import Counter

import pytest

from permitloom.plans.corrected_sheets import corrected_sheet_import
from permitloom.plans.corrections import (
    CorrectionTables,
    correction_export,
    lead_update_export,
)
from permitloom.plans.delivery import crm_delivery
from permitloom.plans.exports import PayloadTables
from permitloom.sources.outputs import Outputs, Table
from permitloom.sources.schemas import REQUIRED_HEADERS, SHEET_COLUMNS
from permitloom.sources.sheet_files import NULL_TOKENS
from permitloom.streaming.permits_sql import STREAM_PERMIT_IMPORT
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    add_rows,
    answer,
    at,
    created,
    permit,
    run_sql,
    stored,
    make_territory_rows,
    collect_sorted_rows,
    upload,
)
from tests.sheet_builders import csv_cells, csv_file, workbook_cells
from tests.stand_in_crm import accepted, make_fake_crm

OWNER_TABLES = {
    "territories": make_territory_rows(("Oakfield", "Ann/Bo")),
    "owner_ids": [{"owner": "Dee", "owner_id": "44"}],
}


def run_with_crash_before_append(monkeypatch, table_name: str, run_job) -> None:
    original_append = Table.append

    def failing_append(table, *args):
        if table.name == table_name:
            raise InterruptedError
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", failing_append)
        run_job()


def decision(record_id: int, owner: str) -> dict:
    ids = {"decision_id": record_id, "record_id": record_id}
    return ids | {"decided_at": at("2024-04-01"), "owner": owner}


def test_unmatched_permit_is_delivered_once_after_correction(
    spark, tmp_path, monkeypatch
):
    areas = {
        "Ada": "Oakfield",
        "Ben": "Newtown",
        "Cal": "Elm",
        "Dan": "Elm",
        "Eve": "Elm",
    }
    permits = [
        permit(key, applicant_name=name, area_name=areas[name])
        for key, name in enumerate(areas)
    ]
    empty_tables = dict.fromkeys(["territory_edits", "manual_assignments"], ())
    manual_responses = [answer(1, "2024-03-02", created("L9"), record_id=3)]
    input_dir = tmp_path / "in"
    add_rows(
        input_dir,
        permits=permits,
        uploads=[upload(1)],
        lead_responses=manual_responses,
        **OWNER_TABLES,
        **empty_tables
    )
    crm = make_fake_crm(journal=tmp_path / "journal")
    crm_delivery(spark, input_dir, tmp_path, crm=crm)

    def run_export():
        exported_df = correction_export(spark, input_dir, tmp_path)
        return collect_sorted_rows(
            exported_df,
            "record_id",
            "source",
            "lead_owner",
            "batch_no",
            "pos",
            "lead_exported",
        )

    edit = {
        "edit_id": 1,
        "edited_at": at("2024-04-01"),
        "area": "NEWTOWN",
        "owner": "Dee",
    }
    decisions = [decision(0, "Cy"), decision(1, "Cy"), decision(3, " Cy ")]
    add_rows(input_dir, territory_edits=[edit], manual_assignments=decisions)
    first_export = [(1, "map", "44", 0, 0, True), (3, "manual", "Cy", 0, 1, False)]
    assert run_export() == first_export
    add_rows(input_dir, manual_assignments=[decision(2, "Cy")])
    run_with_crash_before_append(monkeypatch, "exported_corrections", run_export)
    assert collect_sorted_rows(
        CorrectionTables(Outputs(spark, tmp_path)).leads.read(), "record_id"
    ) == [(1,)]
    for _ in range(2):
        assert run_export() == sorted([*first_export, (2, "manual", "Cy", 1, 0, True)])
        crm_delivery(spark, input_dir, tmp_path, crm=crm)
    assert accepted(tmp_path / "journal", "Permits") == ["Ada", "Ben", "Cal", "Dan"]
    assert accepted(tmp_path / "journal", "Leads") == ["Ada", "Ben", "Cal"]


def test_lead_update_contains_only_fields_changed_in_latest_valid_version(
    spark, tmp_path
):
    original = {
        "permission_no": "P1",
        "email": "old@mail.example",
        "mobile": "555",
        "brand": "Acme",
    }
    corrected = original | {
        "email": "New@mail.example",
        "mobile": " ",
        "area_name": "Elm",
    }
    permits = [
        permit(1, **original),
        permit(2, upload_id=2, **corrected | {"brand": "Between"}),
        permit(3, upload_id=2, **corrected),
        permit(4, upload_id=3, **original | {"brand": "Invalid"}),
        *(permit(record_id, permission_no="P2") for record_id in (5, 6)),
    ]
    uploads = [
        upload(1),
        upload(2, headers=list(REQUIRED_HEADERS)),
        upload(3, headers=None),
    ]
    leads = [
        (1, 5, "L1"),
        (2, 1, "L1"),
        (2, 1, "L1"),
        (3, 3, "L3"),
        (4, 5, "L5"),
        (5, 1, "Unknown"),
    ]
    responses = [
        answer(call_id, "2024-03-02", created(lead_id), record_id=record_id)
        for call_id, record_id, lead_id in leads
    ]
    folder = add_rows(
        tmp_path,
        permits=permits,
        uploads=uploads,
        lead_responses=responses,
        **OWNER_TABLES
    )
    for _ in range(2):
        [(*metadata, payload)] = collect_sorted_rows(
            lead_update_export(spark, folder, folder)
        )
    assert metadata == ["L1", 1, 3, "area_name,email"]
    expected_update = {"id": "L1", "Email": "New@mail.example", "Area_Name": "Elm"}
    assert json.loads(payload) == {"data": [expected_update], "trigger": ["workflow"]}
    assert stored(spark, folder, "lead_updates", file_format="json").count() == 1


def test_corrected_sheet_skips_rows_exported_by_earlier_versions(
    spark, tmp_path, monkeypatch
):
    folder = add_rows(tmp_path, **OWNER_TABLES)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    header = ["Planning Permission No.", "Applicant Name", *REQUIRED_HEADERS]

    def write_csv(name: str, *rows: str):
        (landing_dir / name).write_bytes(
            csv_file([header, *(row.split(",") for row in rows)])
        )

    def run_import():
        imported_df = corrected_sheet_import(
            spark, folder, folder, landing_dir=str(landing_dir)
        )
        sheet_df = imported_df.filter("file_path LIKE '%a.csv'")
        return collect_sorted_rows(
            sheet_df, "version", "row_no", "disposition", "owner", "pos"
        )

    (landing_dir / "a.csv").write_text("Planning Permis")
    write_csv("other.csv", "p1,Other,2,,Oakfield")
    assert run_import() == []
    write_csv(
        "a.csv",
        "p1,Ada,2,,Oakfield",
        "p2,Ben,2,,Elm",
        "-,Cal,2,,Oakfield",
        "p3,Dan,,,Oakfield",
    )
    run_with_crash_before_append(monkeypatch, "finished_uploads", run_import)
    write_csv(
        "a.csv",
        " P1,Ada,,,Elm",
        "p2,Ben,2,,Oakfield",
        "-,Cal,2,,Oakfield",
        "p2,Bea,2,,Oakfield",
    )
    assert run_import() == [
        (2, 2, "exported", "Ann", 0),
        (2, 3, "unmatched", None, None),
        (2, 4, "exported", "Bo", 1),
        (2, 5, "ineligible", None, None),
        (3, 2, "already_exported", None, None),
        (3, 3, "exported", "Ann", 0),
        (3, 4, "already_exported", None, None),
        (3, 5, "exported", "Bo", 1),
    ]
    quarantined_df = stored(spark, folder, "quarantined_versions")
    assert collect_sorted_rows(quarantined_df, "version", "outcome") == [
        (1, "missing_column")
    ]
    crm_delivery(spark, folder, folder, crm=make_fake_crm(journal=tmp_path / "journal"))
    assert accepted(tmp_path / "journal", "Leads") == [
        "Ada",
        "Bea",
        "Ben",
        "Cal",
        "Other",
    ]


def read_versioned_rows(drops: list[dict]):
    """Yield ``(location, cells)`` for each row of every changed file version, without Spark."""
    last_content, versions = {}, Counter()
    for drop in sorted(drops, key=lambda drop: (drop["landed_at"], drop["drop_id"])):
        path, content = drop["file_path"], drop["content"]
        if path.endswith(".txt") or last_content.get(path) == content:
            continue
        last_content[path], versions[path] = content, versions[path] + 1
        try:
            sheet_rows = (csv_cells if path.endswith(".csv") else workbook_cells)(
                content
            )
        except (csv.Error, zipfile.BadZipFile):
            continue
        for row_no, row in enumerate(sheet_rows[1:], start=2):
            cells = (None if cell in ("", *NULL_TOKENS) else cell for cell in row)
            yield (drop["drop_id"], row_no, path, versions[path]), dict(
                zip(SHEET_COLUMNS, cells)
            )


def test_importing_version_log_matches_sequential_imports(
    spark, awkward_dir, tmp_path, at_either_size
):
    tables = generate_edge_case_tables(seed=1)
    rows = dict(enumerate(read_versioned_rows(tables["sheet_drops"])))

    def run_reference_import(name: str, keys) -> dict:
        permits = [
            permit(key, upload_id=rows[key][0][0], **rows[key][1]) for key in keys
        ]
        uploads = map(upload, {row["upload_id"] for row in permits})
        inputs = {
            "permits": permits,
            "uploads": uploads,
            "territories": tables["territories"],
        }
        routed = collect_sorted_rows(
            run_sql(add_rows(tmp_path / name, **inputs), STREAM_PERMIT_IMPORT)
        )
        return {key: outcome for key, _, *outcome in routed}

    first_export_version, expected = {}, {}
    for key, (disposition, *_) in run_reference_import("all", rows).items():
        (*_, path, version), cells = rows[key]
        permission_no = (cells["permission_no"] or "").strip().upper()
        dedup_key = path, (
            permission_no
            if any(map(str.isdigit, permission_no))
            else tuple(cells.values())
        )
        if first_export_version.get(dedup_key, version) < version:
            expected[key] = "already_exported", None, None, None
        elif disposition != "assigned":
            expected[key] = disposition, None, None, None
        else:
            first_export_version[dedup_key] = version
    exported = run_reference_import("exported", rows.keys() - expected.keys())
    expected |= {
        key: ("exported", *assignment) for key, (_, *assignment) in exported.items()
    }

    assert len({outcome[0] for outcome in expected.values()}) == 4
    actual_df = corrected_sheet_import(spark, awkward_dir, tmp_path)
    assert collect_sorted_rows(actual_df) == sorted(
        (*rows[key][0], *expected[key]) for key in rows
    )
    assert PayloadTables(Outputs(spark, tmp_path)).lead_payloads.read().count() == len(
        exported
    )


def test_empty_version_log_returns_no_rows(spark, empty_dir):
    assert corrected_sheet_import(spark, empty_dir).isEmpty()

"""End-to-end import tests: outputs, and no data loss or duplicates after crashes and reruns."""

import json

from pyspark.sql import functions as F

from permitloom.plans import exports_sql, imports
from permitloom.plans.exports import PayloadTables
from permitloom.plans.intake_sql import VALID_UPLOAD_IDS, VALIDATE_UPLOADS
from permitloom.plans.resumable import ResumableExport, import_restart, resume_import
from permitloom.plans.segmentation_sql import SEGMENT_REPORT
from permitloom.plans.unmatched_areas_sql import UNMATCHED_AREA_REPORT
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs
from permitloom.sources.schemas import REQUIRED_HEADERS, SHEET_COLUMNS
from permitloom.streaming.permits_sql import STREAM_PERMIT_IMPORT
from tests.helpers import (
    add_rows,
    assert_same_rows,
    permit,
    run_sql,
    stored,
    make_territory_rows,
    collect_sorted_rows,
    upload,
)
from tests.sheet_builders import csv_file, workbook

OWNER_TABLES = {
    "territories": make_territory_rows(("Oakfield", "Ann/Bo")),
    "owner_ids": [],
}


def run_sql_for_valid_uploads(folder: str, sql: str):
    return run_sql(
        folder, f"SELECT * FROM ({sql}) WHERE upload_id IN ({VALID_UPLOAD_IDS})"
    )


def test_import_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        summary_df = imports.permit_import_run(spark, awkward_dir, tmp_path)
    payloads = PayloadTables(Outputs(spark, tmp_path))
    routed_df = stored(spark, tmp_path, "routed_permits")
    assignments_df = routed_df.select(
        "record_id", "upload_id", "disposition", "owner", "batch_no", "pos"
    )
    for actual_df, sql in [
        (assignments_df, STREAM_PERMIT_IMPORT),
        (payloads.record_batches.read(), exports_sql.RECORD_BATCH_EXPORT),
        (payloads.lead_payloads.read(), exports_sql.LEAD_PAYLOAD_EXPORT),
        (stored(spark, tmp_path, "segment_report"), SEGMENT_REPORT),
        (stored(spark, tmp_path, "unmatched_alerts"), UNMATCHED_AREA_REPORT),
    ]:
        assert_same_rows(actual_df, run_sql_for_valid_uploads(awkward_dir, sql))
    assert set(SHEET_COLUMNS) < set(routed_df.columns)
    assert routed_df.filter(
        "disposition = 'assigned' AND NOT sales_person <=> owner"
    ).isEmpty()
    rejected_df = run_sql(
        awkward_dir, f"FROM ({VALIDATE_UPLOADS}) WHERE outcome <> 'valid'"
    )
    assert_same_rows(
        stored(spark, tmp_path, "rejected_uploads")[rejected_df.schema.names],
        rejected_df,
    )
    assert_same_rows(stored(spark, tmp_path, "run_summary"), summary_df)


def test_imports_raw_files_from_landing_directory(spark, tmp_path, at_either_size):
    header = [*REQUIRED_HEADERS, "Applicant Name"]
    rows = [
        [4, "", "Oakfield", "Ravi Rao"],
        ["", "mall", "oakfield."],
        ["", "hut"],
        [2, "", "Elm"],
    ]
    landing_dir = tmp_path / "landing"
    (landing_dir / "desk").mkdir(parents=True)
    (landing_dir / "a.xlsx").write_bytes(workbook(Permits=[header, *rows]))
    (landing_dir / "b.csv").write_bytes(csv_file([header[1:], *rows]))
    (landing_dir / "desk" / "c.csv").write_bytes(csv_file([header, *rows[:1] * 101]))

    folder = add_rows(tmp_path, **OWNER_TABLES)
    summary_df = imports.sheet_file_import(
        spark, folder, folder, landing_dir=str(landing_dir)
    )
    with_basename_df = summary_df.withColumn(
        "name", F.substring_index("file_name", "/", -1)
    )
    assert collect_sorted_rows(
        with_basename_df,
        "name",
        "outcome",
        "total_rows",
        "eligible",
        "assigned",
        "unmatched",
    ) == [
        ("a.xlsx", "valid", 4, 3, 2, 1),
        ("b.csv", "missing_column", 0, 0, 0, 0),
        ("c.csv", "valid", 101, 101, 101, 0),
    ]
    batches_df = PayloadTables(Outputs(spark, folder)).record_batches.read()
    bodies = {
        size: json.loads(payload)
        for size, payload in collect_sorted_rows(batches_df, "records", "payload")
    }
    assert list(bodies) == [1, 2, 100]
    exported = [(record["Name"], record["Lead_Owner"]) for record in bodies[2]["data"]]
    assert exported == [("Ravi Rao", "Ann"), ("Record_20250101000000", "Bo")]
    leads_df = PayloadTables(Outputs(spark, folder)).lead_payloads.read()
    assert (
        len(set(collect_sorted_rows(leads_df, "record_id"))) == leads_df.count() == 103
    )


def test_xlsx_and_csv_imports_have_matching_counts(spark, awkward_dir, empty_dir):
    count_columns = ("total_rows", "eligible", "assigned", "unmatched")
    summaries = collect_sorted_rows(
        imports.sheet_file_import(spark, awkward_dir),
        "file_name",
        "outcome",
        *count_columns,
    )
    by_name = {name: rest for name, *rest in summaries}
    assert by_name["whole.xlsx"] == by_name["whole.CSV"]
    assert by_name["whole.xlsx"][:2] == ["valid", 150]
    assert by_name["cut.XLSX"] == by_name["unclosed.csv"] == ["unreadable", 0, 0, 0, 0]
    assert imports.sheet_file_import(spark, empty_dir).isEmpty()


def test_recovered_export_contains_each_payload_exactly_once(
    spark, awkward_dir, tmp_path
):
    recovered = collect_sorted_rows(import_restart(spark, awkward_dir, tmp_path))
    files_before_rerun = set(tmp_path.rglob("*"))
    assert collect_sorted_rows(resume_import(spark, awkward_dir, tmp_path)) == recovered
    assert set(tmp_path.rglob("*")) == files_before_rerun

    payloads = PayloadTables(Outputs(spark, tmp_path))
    for actual_df, sql in [
        (payloads.record_batches.read(), exports_sql.RECORD_BATCH_EXPORT),
        (payloads.lead_payloads.read(), exports_sql.LEAD_PAYLOAD_EXPORT),
    ]:
        assert_same_rows(actual_df, run_sql_for_valid_uploads(awkward_dir, sql))


def test_uncommitted_attempt_is_not_visible_to_readers(spark, tmp_path):
    folder = add_rows(
        tmp_path, permits=[permit(1)], uploads=[upload(1)], **OWNER_TABLES
    )
    resume_import(spark, folder, folder)
    add_rows(tmp_path, permits=[permit(2, upload_id=2)], uploads=[upload(2)])
    inputs = Inputs(spark, folder)
    export = ResumableExport(inputs, Outputs(spark, folder))
    export.write_payloads(export.claim(inputs.read("uploads")))
    assert collect_sorted_rows(
        PayloadTables(Outputs(spark, folder)).lead_payloads.read(), "record_id"
    ) == [(1,)]
    assert collect_sorted_rows(resume_import(spark, folder, folder)) == [
        (1, 1, 1, 1, 1),
        (2, 3, 1, 1, 1),
    ]

"""Tests for the request payloads written to disk and for export job options."""

import gzip
import json
from pathlib import Path

import pytest

from permitloom.operators import crm_shapes
from permitloom.operators.assignment import get_assigned_permits
from permitloom.operators.territories import area_lookup
from permitloom.plans import exports, exports_sql
from permitloom.sources.outputs import Outputs
from permitloom.sources.schemas import REQUIRED_COLUMNS, SHEET_HEADERS
from tests.helpers import (
    add_rows,
    assert_same_rows,
    make_df,
    permit,
    records,
    run_sql,
    make_territory_rows,
    collect_sorted_rows,
    upload,
)

OWNER_TABLES = {
    "territories": make_territory_rows(("Oakfield", "Ann / Bo")),
    "owner_ids": [{"owner": "Ann", "owner_id": "11"}],
}


def read_json_lines(spark, folder, table: str) -> list[dict]:
    """Read a table's gzipped JSON Lines files without Spark."""
    return [
        json.loads(line)
        for partition_dir in Outputs(spark, folder).table(table).folders()
        for path in Path(partition_dir).glob("*.json.gz")
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]


def read_bodies_by_batch(spark, folder, table: str) -> dict[int, dict]:
    lines = read_json_lines(spark, folder, table)
    bodies = {line["batch_no"]: line["payload"] for line in lines}
    assert len(bodies) == len(lines)
    return bodies


def test_batches_use_configured_size_and_are_overwritten_on_rerun(spark, tmp_path):
    permits = [permit(record_id, reference=str(record_id)) for record_id in range(5)]
    folder = add_rows(tmp_path, permits=permits, **OWNER_TABLES)
    exports.record_batch_export(spark, folder, folder)
    exports.record_batch_export(
        spark, folder, folder, batch_size=2, run_stamp="20240301"
    )
    batches = read_bodies_by_batch(spark, folder, "record_batches")
    actual = {
        batch_no: [
            (record["Reference"], record["Lead_Owner"]) for record in payload["data"]
        ]
        for batch_no, payload in batches.items()
    }
    assert actual == {
        0: [("0", "11"), ("1", "11")],
        1: [("2", "11"), ("3", "Bo")],
        2: [("4", "Bo")],
    }
    assert batches[2]["trigger"] == ["approval", "workflow", "blueprint"]
    [record] = batches[2]["data"]
    assert (len(record), record["Name"], record["Email"]) == (21, "Record_20240301", "")


def test_lead_payload_omits_blanks_and_keeps_zeros(spark, tmp_path):
    cells = {
        "dwelling_info": "Ten",
        "applicant_name": " ",
        "email": "nan",
        "mobile": " 12.0 ",
    }
    upload_row = upload(1, headers=["Area Name"])
    folder = add_rows(
        tmp_path, permits=[permit(7, **cells)], uploads=[upload_row], **OWNER_TABLES
    )
    for _ in range(2):
        exports.lead_payload_export(spark, folder, folder)
    [line] = read_json_lines(spark, folder, "lead_payloads")
    lead = {
        "Owner": "11",
        "Phone": "12.0",
        "First_Name": "Ann",
        "Last_Name": "Digital Lead",
        "Area_Name": "Oakfield",
        "Reference": "Digital Lead",
        "Architect_Phone": "Not Provided",
        "Lead_Source": "Digital Leads",
        "How_Much_Square_Feet": "0",
        "No_of_Bathrooms": 0,
        "No_of_Units": 0,
        "Future_Projects": "-None-",
    }
    assert (line["record_id"], line["payload"]) == (
        7,
        {"data": [lead], "trigger": ["workflow"]},
    )


@pytest.mark.parametrize("shape", [crm_shapes.permit_records, crm_shapes.lead_records])
def test_missing_optional_columns_are_treated_as_null(spark, shape):
    lookup_df = area_lookup(make_df(spark, "territories", OWNER_TABLES["territories"]))
    owner_ids_df = make_df(spark, "owner_ids", OWNER_TABLES["owner_ids"])
    full_df = make_df(spark, "permits", [permit(1)])
    required_only_df = full_df.select("record_id", "upload_id", *REQUIRED_COLUMNS)
    assert_same_rows(
        *(
            shape(get_assigned_permits(df, lookup_df), owner_ids_df)
            for df in (required_only_df, full_df)
        )
    )


def test_sparse_json_round_trip_preserves_all_cells(spark, awkward_dir, tmp_path):
    exports.sparse_permit_json(spark, awkward_dir, tmp_path)
    restored = [
        (line["record_id"], *map(line["record"].get, SHEET_HEADERS.values()))
        for line in read_json_lines(spark, tmp_path, "sparse_permits")
    ]
    permits_df = run_sql(awkward_dir, "FROM permits")
    assert sorted(restored) == collect_sorted_rows(
        permits_df, "record_id", *SHEET_HEADERS
    )


def test_retried_records_are_exported_at_new_batch_positions(
    spark, supplied_dir, tmp_path
):
    positions_df = exports.retry_batches(spark, supplied_dir, tmp_path)
    bodies = read_bodies_by_batch(spark, tmp_path, "retry_payloads")
    all_records = records(run_sql(supplied_dir, exports_sql.PERMIT_RECORDS))
    expected = {row["record_id"]: row for row in all_records}
    assert len(bodies) > 1
    for record_id, batch_no, pos in collect_sorted_rows(
        positions_df, "record_id", "retry_batch_no", "retry_pos"
    ):
        record = {
            name: expected[record_id][name.lower()]
            for name in exports_sql.RECORD_FIELDS
        }
        assert bodies[batch_no]["data"][pos] == record


def test_rejects_batch_size_below_one(spark, empty_dir):
    with pytest.raises(ValueError, match="batch size"):
        exports.batch_positions(spark, empty_dir, batch_size=0)

"""Tests for locating and reading input tables."""

import json

import pytest

from permitloom.plans.ownership import assign_owners
from permitloom.plans.segmentation import segment_permits
from permitloom.sources.inputs import Inputs
from permitloom.sources.schemas import MissingColumnError
from tests.helpers import (
    add_rows,
    make_df,
    permit,
    make_territory_rows,
    collect_sorted_rows,
)
from tests.sheet_builders import csv_file


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table 'permits'"):
        Inputs(spark, tmp_path).read("permits")


def test_csv_columns_are_resolved_by_name_or_sheet_header(spark, tmp_path):
    rows = [
        ["Mobile No.", "record_id", "Extra", "area_name"],
        ["007", "5", "x", 'Mill\n"End"'],
    ]
    (tmp_path / "permits.csv").write_bytes(csv_file(rows))
    permits_df = Inputs(spark, tmp_path).read("permits")
    assert permits_df.dtypes == make_df(spark, "permits", []).dtypes
    assert collect_sorted_rows(
        permits_df, "record_id", "mobile", "area_name", "nature"
    ) == [(5, "007", 'Mill\n"End"', None)]


def test_json_lines_are_read_with_declared_schema(spark, tmp_path):
    (tmp_path / "owner_ids.json").write_text(
        json.dumps({"owner_id": 12, "owner": "Ann"})
    )
    assert collect_sorted_rows(Inputs(spark, tmp_path).read("owner_ids")) == [
        ("Ann", "12")
    ]


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (segment_permits, "dwelling_info"),
        (segment_permits, "nature"),
        (assign_owners, "area_name"),
    ],
)
def test_missing_required_column_error_lists_available_columns(
    spark, tmp_path, job, column
):
    folder = add_rows(tmp_path, territories=make_territory_rows(("Oakfield", "Ann")))
    make_df(spark, "permits", [permit(1)]).drop(column).write.parquet(
        f"{folder}/permits.parquet"
    )
    with pytest.raises(MissingColumnError, match=f"'{column}' is absent.*site_address"):
        job(spark, folder)

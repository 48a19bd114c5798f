"""Tests for permit segmentation, owner assignment and their output tables."""

from pathlib import Path

from permitloom.operators.assignment import assign_owners, get_assigned_permits
from permitloom.operators.territories import area_lookup
from permitloom.plans import ownership, segmentation, unmatched_areas
from permitloom.plans.ownership import StoredAssignments
from permitloom.sources.outputs import Outputs
from tests.helpers import (
    add_rows,
    at,
    make_df,
    permit,
    make_territory_rows,
    collect_sorted_rows,
    upload,
)

TERRITORY_MAP = make_territory_rows(
    ("Oakfield", "Ann/Bo"), ("oak-field", "Cy"), ("Elm", "Cy")
)
PERMITS = [
    permit(1, sales_person="stale", brand="Acme"),
    permit(2, area_name="OAK.FIELD"),
    permit(3, area_name="Newtown", brand="Zenith"),
    permit(4, area_name=None),
    permit(5, dwelling_info=" ", nature="shed"),
]


def make_area_lookup(spark, *entries):
    return area_lookup(make_df(spark, "territories", make_territory_rows(*entries)))


def test_assigns_contiguous_blocks_with_remainder_to_first_owners(
    spark, at_either_size
):
    teams = ["ABCDE"[:size] for size in range(1, 6)]
    permits, expected = [], []
    for count in range(1, 24):
        for team in teams:
            for owner in sorted(team[i % len(team)] for i in range(count)):
                permits.append(permit(len(permits), upload_id=count, area_name=team))
                expected.append((len(expected), owner))
    lookup_df = make_area_lookup(spark, *((team, "/".join(team)) for team in teams))
    assigned_df = assign_owners(
        make_df(spark, "permits", permits[::-1]).repartition(5), lookup_df
    )
    assert collect_sorted_rows(assigned_df, "record_id", "owner") == expected


def test_orders_single_owner_territories_first_then_shared_by_first_occurrence(
    spark, at_either_size
):
    lookup_df = make_area_lookup(
        spark, ("z", "Y/Z"), ("a", "A/B"), ("one", "Cy"), ("two", "Dee")
    )
    areas = ["z", "one", "a", "nowhere", "z", "two", "a", "one"]
    permits_df = make_df(
        spark, "permits", [permit(i, area_name=area) for i, area in enumerate(areas)]
    )
    send_order = collect_sorted_rows(
        get_assigned_permits(permits_df, lookup_df), "send_index", "record_id"
    )
    assert send_order == list(enumerate([1, 5, 7, 0, 4, 2, 6]))


def test_writes_both_segment_partitions_with_all_columns(spark, tmp_path):
    data_dir = add_rows(tmp_path, permits=PERMITS)
    segmentation.segment_permits(spark, data_dir, data_dir)
    [table_dir] = Outputs(spark, data_dir).table("segmented_permits").folders()
    eligible_df = spark.read.parquet(f"{table_dir}/segment=eligible")
    brands = collect_sorted_rows(eligible_df, "record_id", "brand")
    assert brands == [(1, "Acme"), (2, None), (3, "Zenith"), (4, None)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{table_dir}/segment=ineligible"), "nature"
    ) == [("shed",)]


def test_supports_custom_keywords(spark, tmp_path):
    data_dir = add_rows(tmp_path, permits=PERMITS)
    segmented_df = segmentation.segment_permits(spark, data_dir, keywords=["SHE"])
    assert collect_sorted_rows(segmented_df, "record_id", "reason")[-1] == (
        5,
        "keyword",
    )
    hits_df = segmentation.keyword_hits(spark, data_dir, keywords=["SHE", "s.ed"])
    assert collect_sorted_rows(hits_df) == [("SHE", 1, 1, 1, 1), ("s.ed", 0, 0, 0, 0)]


def test_report_omits_partition_for_empty_segment(spark, tmp_path):
    orphan_permits = [permit(9, upload_id=404, dwelling_info=None)]
    data_dir = add_rows(
        tmp_path, permits=PERMITS[:4] + orphan_permits, uploads=[upload(1), upload(2)]
    )
    report_df = segmentation.segment_report(spark, data_dir, data_dir)
    assert collect_sorted_rows(
        report_df, "upload_id", "total_rows", "eligible_pct"
    ) == [(1, 4, 100.0), (2, 0, 0.0)]
    [table_dir] = Outputs(spark, data_dir).table("segment_report_rows").folders()
    assert [path.name for path in Path(table_dir).glob("segment=*")] == [
        "segment=eligible"
    ]


def test_writes_assignments_with_owner_as_sales_person(spark, tmp_path):
    data_dir = add_rows(tmp_path, permits=PERMITS, territories=TERRITORY_MAP)
    for _ in range(2):
        ownership.assign_owners(spark, data_dir, data_dir)
    outputs = Outputs(spark, data_dir)
    assignments = StoredAssignments(outputs)
    assert collect_sorted_rows(assignments.assigned(), "sales_person", "brand") == [
        ("Ann", "Acme"),
        ("Bo", None),
    ]
    assert collect_sorted_rows(assignments.unmatched(), "record_id", "brand") == [
        (3, "Zenith"),
        (4, None),
    ]
    assert collect_sorted_rows(outputs.table("assignment_counts").read()) == [(2, 2)]


def test_omits_unmatched_partition_when_all_permits_match(spark, tmp_path):
    data_dir = add_rows(tmp_path, permits=PERMITS[:2], territories=TERRITORY_MAP)
    ownership.assign_owners(spark, data_dir, data_dir)
    assert [path.name for path in tmp_path.glob("assignments/*/status=*")] == [
        "status=assigned"
    ]


def test_unmatched_area_report_returns_alert_and_writes_permits(spark, tmp_path):
    data_dir = add_rows(
        tmp_path, permits=PERMITS, territories=TERRITORY_MAP, uploads=[]
    )
    alerts_df = unmatched_areas.unmatched_area_report(spark, data_dir, data_dir)
    assert collect_sorted_rows(alerts_df) == [(1, None, 2, 1, 2)]
    unmatched_df = Outputs(spark, data_dir).table("unmatched_permits").read()
    assert collect_sorted_rows(unmatched_df, "record_id", "brand") == [
        (3, "Zenith"),
        (4, None),
    ]


def test_reprocessing_is_idempotent_and_preserves_existing_owners(spark, tmp_path):
    edits = [
        {"edit_id": i, "edited_at": at("2024-04-01"), "area": area, "owner": "Dee"}
        for i, area in enumerate(["Newtown", "Oakfield"])
    ]
    data_dir = add_rows(
        tmp_path, permits=PERMITS, territories=TERRITORY_MAP, territory_edits=edits
    )
    ownership.assign_owners(spark, data_dir, data_dir)
    for _ in range(2):
        result_df = ownership.reprocess_unmatched(spark, data_dir, data_dir)
        assert collect_sorted_rows(result_df, "record_id", "owner") == [
            (3, "Dee"),
            (4, None),
        ]
        assignments = StoredAssignments(Outputs(spark, data_dir))
        owners = collect_sorted_rows(
            assignments.assigned(), "record_id", "sales_person"
        )
        assert owners == [(1, "Ann"), (2, "Bo"), (3, "Dee")]
        assert collect_sorted_rows(assignments.unmatched(), "record_id") == [(4,)]

    areas = {6: "Newtown", 7: "Elm", 8: "Nowhere"}
    add_rows(
        tmp_path,
        permits=[
            permit(record_id, upload_id=2, area_name=areas[record_id])
            for record_id in areas
        ],
    )
    result_df = ownership.reprocess_unmatched(spark, data_dir, data_dir)
    assert collect_sorted_rows(result_df, "record_id", "owner") == [
        (3, "Dee"),
        (4, None),
        (6, "Dee"),
        (8, None),
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        ownership.reprocess_unmatched(spark, data_dir)
    )
    assert collect_sorted_rows(assignments.assigned(), "record_id") == [
        (1,),
        (2,),
        (3,),
        (6,),
        (7,),
    ]

"""Merge results are independent of batching, arrival order, replays and interruptions."""

import pytest
from pyspark.sql import functions as F

from permitloom.operators import manual_decisions, versions
from permitloom.plans import (
    ownership,
    ownership_sql,
    repeats,
    repeats_sql,
    territory_map,
)
from permitloom.plans.territory_map_sql import TERRITORY_AS_OF, TERRITORY_MERGE
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import MergedTable, Outputs
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    add_rows,
    assert_same_rows,
    make_df,
    permit,
    run_sql,
    collect_sorted_rows,
)


@pytest.fixture(params=["rewritten", "stored beside"])
def either_way_of_merging(request, monkeypatch):
    monkeypatch.setattr(
        MergedTable, "_worth_rewriting", lambda *_: request.param == "rewritten"
    )


def make_overlapping_deliveries(df, key: str):
    bucket = F.pmod(F.xxhash64(key), F.lit(4))
    return [
        df.filter(bucket.isin(buckets)) for buckets in ([3], [0, 1], [0, 1], [1, 2])
    ]


def test_permit_upsert_handles_overlapping_batches(
    spark, awkward_dir, tmp_path, either_way_of_merging
):
    permits_df = Inputs(spark, awkward_dir).read("permits")
    for batch_df in make_overlapping_deliveries(permits_df, "record_id"):
        current = repeats.CurrentPermits(Outputs(spark, tmp_path))
        current.upsert(batch_df)
    expected = run_sql(awkward_dir, repeats_sql.PERMIT_UPSERT)
    actual_df = current.table.read()
    assert_same_rows(actual_df.select(expected.schema.names), expected)
    assert actual_df.select(permits_df.columns).exceptAll(permits_df).isEmpty()
    unkeyed_sql = (
        "FROM permits WHERE NOT regexp_matches(coalesce(permission_no, ''), '[0-9]')"
    )
    assert_same_rows(current.unkeyed(), run_sql(awkward_dir, unkeyed_sql))


def test_interrupted_upsert_leaves_tables_unchanged(spark, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    current = repeats.CurrentPermits(Outputs(spark, tmp_path))
    current.upsert(make_df(spark, "permits", [permit(1, permission_no="P1")]))
    updates_df = make_df(spark, "permits", [permit(2, permission_no=" p1"), permit(3)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergedTable, "merge", interrupt)
        current.upsert(updates_df)
    assert collect_sorted_rows(current.table.read(), "record_id", "versions") == [
        (1, 1)
    ]
    assert current.unkeyed().isEmpty()

    current.upsert(updates_df)
    assert collect_sorted_rows(current.table.read(), "record_id", "versions") == [
        (2, 2)
    ]
    assert collect_sorted_rows(current.unkeyed(), "record_id") == [(3,)]


def test_lead_upsert_handles_overlapping_batches(
    spark, awkward_dir, tmp_path, either_way_of_merging
):
    table = repeats.current_leads_table(Outputs(spark, tmp_path))
    lead_details_df = Inputs(spark, awkward_dir).read("lead_details")
    for batch_df in make_overlapping_deliveries(lead_details_df, "fetch_id"):
        table.merge(versions.build_lead_entries(batch_df))
    expected = run_sql(awkward_dir, repeats_sql.LEAD_STATE_UPSERT)
    assert_same_rows(table.read().select(expected.schema.names), expected)


def test_territory_merge_handles_out_of_order_edits(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    edits = sorted(
        tables["territory_edits"], key=lambda edit: edit["edited_at"], reverse=True
    )
    for batch_no, batch in enumerate([edits[:20], edits[20:], edits[10:]]):
        input_tables = {"territories": tables["territories"], "territory_edits": batch}
        input_dir = add_rows(tmp_path / str(batch_no), **input_tables)
        merged_df = territory_map.territory_merge(spark, input_dir, tmp_path)
    assert_same_rows(merged_df, run_sql(awkward_dir, TERRITORY_MERGE))


def test_broadcast_as_of_join_includes_edits_at_exact_timestamp(spark, awkward_dir):
    actual_df = territory_map.territory_as_of(spark, awkward_dir)
    assert_same_rows(actual_df, run_sql(awkward_dir, TERRITORY_AS_OF))


def test_manual_assignment_merge_is_independent_of_arrival_order(
    spark, awkward_dir, tmp_path, either_way_of_merging
):
    tables = generate_edge_case_tables(seed=1)
    decisions = sorted(tables["manual_assignments"], key=lambda row: row["decided_at"])
    early_permits = [row for row in tables["permits"] if row["upload_id"] < 5]
    batches = [
        (early_permits, decisions[200:]),
        (tables["permits"], decisions[:200]),
        ([], decisions[:9]),
    ]
    for batch_no, (permits, batch_decisions) in enumerate(batches):
        input_tables = {"permits": permits, "manual_assignments": batch_decisions}
        input_dir = add_rows(
            tmp_path / str(batch_no), territories=tables["territories"], **input_tables
        )
        merged_df = ownership.manual_assignment_merge(spark, input_dir, tmp_path)
    assert_same_rows(
        merged_df, run_sql(awkward_dir, ownership_sql.MANUAL_ASSIGNMENT_MERGE)
    )


def test_interrupted_rerun_preserves_manual_assignments(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected_df = ownership.manual_assignment_merge(spark, awkward_dir, tmp_path)
    original_merge = MergedTable.merge

    def merge_then_interrupt(*args):
        original_merge(*args)
        raise InterruptedError

    monkeypatch.setattr(MergedTable, "merge", merge_then_interrupt)
    with pytest.raises(InterruptedError):
        ownership.manual_assignment_merge(spark, awkward_dir, tmp_path)
    table = Outputs(spark, tmp_path).merged_table(
        "permit_owners", manual_decisions.deciding_entries
    )
    assert_same_rows(manual_decisions.resolve_current_owners(table.read()), expected_df)


def test_unsent_permits_are_written_as_next_run_input(spark, awkward_dir, tmp_path):
    unsent_df = repeats.unsent_permits(spark, awkward_dir, tmp_path)
    permits_df = Inputs(spark, awkward_dir).read("permits")
    next_input_df = Inputs(spark, f"{tmp_path}/next_run,{awkward_dir}").read("permits")
    assert_same_rows(
        next_input_df, permits_df.join(unsent_df, "record_id", "left_semi")
    )

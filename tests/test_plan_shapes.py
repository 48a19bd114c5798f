"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from permitloom import settings
from permitloom.operators import crm_shapes, payloads, queues
from permitloom.operators.assignment import get_assigned_permits
from permitloom.operators.routing import route_permits
from permitloom.operators.skew import filter_to_key_range
from permitloom.plans import (
    answers,
    cells,
    exports,
    imports,
    ownership,
    resumable,
    sales_team,
    territory_map,
    unmatched_areas,
)
from permitloom.plans.common import (
    read_permits_and_lookup,
    read_assigned,
    read_lookup,
    read_upload_facts,
)
from permitloom.plans.intake_sql import VALID_UPLOAD_IDS
from permitloom.plans.ownership_sql import ASSIGNED_PERMITS
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs
from tests.helpers import configured, run_sql, collect_sorted_rows

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def inputs(spark, supplied_dir):
    return Inputs(spark, supplied_dir)


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first partition key of each shuffle, excluding the area lookup shuffle."""
    keys = re.findall(r"\bExchange (?:hashpartitioning\()?(\w+)", plan)
    return [key for key in keys if key != "area_key"]


@pytest.mark.parametrize(
    "job",
    [
        cells.unit_figures,
        cells.contact_fields,
        cells.permit_dates,
        territory_map.territory_as_of,
    ],
)
def test_row_level_jobs_avoid_permit_shuffles_and_python_udfs(
    spark, supplied_dir, plan_of, job
):
    plan = plan_of(job(spark, supplied_dir))
    assert get_shuffle_keys(plan) == []
    assert "Python" not in plan


def test_scan_prunes_unused_columns(spark, supplied_dir, plan_of):
    plan = plan_of(sales_team.owner_distribution(spark, supplied_dir), "formatted")
    assert (
        "struct<upload_id:bigint,nature:string,dwelling_info:string,area_name:string>"
        in plan
    )


def test_splitting_ordering_and_batching_share_one_shuffle(inputs, plan_of):
    records_df = crm_shapes.permit_records(
        read_assigned(inputs), inputs.read("owner_ids")
    )
    assert get_shuffle_keys(plan_of(payloads.record_batches(records_df))) == [
        "upload_id"
    ]


def test_sort_merge_join_with_uploads_does_not_reshuffle_permits(
    spark, inputs, plan_of
):
    upload_facts_df = spark.createDataFrame([], read_upload_facts(inputs).schema)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(
            get_assigned_permits(
                *read_permits_and_lookup(inputs), upload_facts_df, "inner"
            )
        )
    assert plan.rindex("Window") < plan.index("SortMergeJoin [upload_id")
    assert get_shuffle_keys(plan) == ["upload_id", "upload_id"]


def test_skewed_upload_scans_and_shuffles_sheet_columns_once(
    spark, awkward_dir, as_if_large, plan_of
):
    inputs = Inputs(spark, awkward_dir)
    with configured(spark, {settings.SMALL_INPUT_BYTES: "2000"}):
        assigned_df = get_assigned_permits(
            *read_permits_and_lookup(inputs), read_upload_facts(inputs), "inner"
        )
    plan = plan_of(assigned_df, "formatted")
    [shuffle] = re.findall(r"\) Exchange\nInput.*\bbrand#.*\nArguments: (.*)", plan)
    assert "slice_no" in shuffle
    assert len(re.findall(r"ReadSchema:.*\bbrand:", plan)) == 1


@pytest.mark.parametrize(
    ("job", "wanted"),
    [
        (imports.permit_import_run, f"upload_id IN ({VALID_UPLOAD_IDS})"),
        (ownership.assign_owners, "territory LIKE '%/%'"),
        (
            resumable.resume_import,
            f"upload_id IN ({VALID_UPLOAD_IDS}) AND upload_id % 2 = 0",
        ),
    ],
    ids=["assigned", "shared", "unfinished"],
)
def test_rows_are_filtered_before_queue_numbering(
    spark, awkward_dir, tmp_path, at_either_size, monkeypatch, job, wanted
):
    if job is resumable.resume_import:
        export = resumable.ResumableExport(
            Inputs(spark, awkward_dir), Outputs(spark, tmp_path)
        )
        export.run(export.inputs.read("uploads").filter("upload_id % 2 <> 0"))
    numbered_ids = []
    original_number_queues = queues.number_queues

    def spy_number_queues(df, sheet):
        numbered_ids.extend(collect_sorted_rows(df.select("record_id")))
        return original_number_queues(df, sheet)

    monkeypatch.setattr(queues, "number_queues", spy_number_queues)
    job(spark, awkward_dir, tmp_path)
    expected = run_sql(
        awkward_dir, f"SELECT record_id FROM ({ASSIGNED_PERMITS}) WHERE {wanted}"
    )
    assert numbered_ids == collect_sorted_rows(expected)


def test_unassigned_rows_are_not_shuffled(inputs, plan_of):
    routed_df = route_permits(
        inputs.read("permits"), read_upload_facts(inputs), read_lookup(inputs)
    )
    assert get_shuffle_keys(plan_of(routed_df)) == ["upload_id"]
    assert (
        get_shuffle_keys(plan_of(routed_df.filter("disposition <> 'assigned'"))) == []
    )


def test_key_range_filter_is_pushed_down(spark, inputs, plan_of):
    filtered_df = filter_to_key_range(
        inputs.read("permits"), spark.range(5, 9).toDF("upload_id"), "upload_id"
    )
    pushed_filters = "GreaterThanOrEqual(upload_id,5), LessThanOrEqual(upload_id,8)"
    assert pushed_filters in plan_of(filtered_df, "formatted")


@pytest.mark.parametrize(
    "job", [exports.batch_positions, unmatched_areas.unmatched_area_values]
)
def test_each_area_key_is_computed_once(spark, supplied_dir, plan_of, job):
    assert plan_of(job(spark, supplied_dir)).count("trim(area_name") == 1


@pytest.mark.parametrize(
    "job",
    [answers.created_lead_details, answers.push_summary, answers.lead_creation_summary],
)
def test_each_body_is_parsed_once(spark, supplied_dir, plan_of, job):
    assert plan_of(job(spark, supplied_dir)).count("parseJson") == 1


def test_lookup_above_size_threshold_is_not_broadcast(
    spark, awkward_dir, as_if_large, plan_of
):
    plan = plan_of(answers.created_lead_details(spark, awkward_dir))
    assert re.search(r"SortMergeJoin \[lead_id#\d+, salt", plan)
    broadcast_inputs = re.findall(
        r"BroadcastExchange.*\n\W+(.*)", re.sub(r"#\d+L?", "", plan)
    )
    assert set(broadcast_inputs) == {"LocalTableScan [lead_id, salt_count]"}
    assert plan.count("parseJson") == 1


def test_large_lookup_without_hot_keys_is_shuffled_once(
    spark, supplied_dir, as_if_large, plan_of
):
    with configured(spark, {settings.HOT_GROUP_ROWS: "1000"}):
        plan = plan_of(answers.created_lead_details(spark, supplied_dir))
    assert "Broadcast" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(lead_id#\d+, \d+\)", plan)) == 2
    assert len(get_shuffle_keys(plan)) == 3


@pytest.mark.parametrize(
    ("shape", "wrap"),
    [
        (crm_shapes.permit_records, payloads.record_batches),
        (crm_shapes.lead_records, payloads.lead_payloads),
    ],
)
def test_payload_codegen_stays_below_jit_method_size_limit(
    spark, inputs, plan_of, shape, wrap
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        records_df = shape(
            read_assigned(inputs, with_uploads=True), inputs.read("owner_ids")
        )
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(wrap(records_df), "codegen")
        )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES

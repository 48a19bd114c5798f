"""Jobs that reconcile logged CRM responses with the records and leads that were sent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.operators import leads, progress, pushes, responses
from permitloom.operators.assignment import get_matched_permits
from permitloom.operators.batches import BATCH_SIZE, compute_batch_sizes
from permitloom.operators.segments import with_segment
from permitloom.operators.skew import repartition_if_small
from permitloom.plans.common import (
    read_permits_and_lookup,
    read_assigned,
    read_log,
    read_upload_facts,
)
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs


def response_items(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse both response logs into one table of result items, keeping calls that have no items.

    Writes ``response_items``, and writes the raw text of malformed bodies to ``invalid_responses``.
    """
    outputs = Outputs(spark, output_dir)
    calls = repartition_if_small(_read_all_calls(Inputs(spark, input_dir)).distinct())
    stored = outputs.write("response_items", responses.extract_result_items(calls))
    invalid = stored.filter(F.col("body_kind") == "invalid").select(
        "channel",
        "call_id",
        "sent_at",
        "http_status",
        F.col("invalid_body").alias("body"),
    )
    outputs.write("invalid_responses", invalid)
    return stored.drop("sent_at", "invalid_body")


def crm_error_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the CRM's record and lead rejections by error code and field."""
    return responses.count_errors(
        repartition_if_small(_read_all_calls(Inputs(spark, input_dir)))
    )


def push_batch_outcomes(
    spark: SparkSession, input_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count the accepted and failed records in each batch, based on its latest response."""
    inputs = Inputs(spark, input_dir)
    batches = compute_batch_sizes(
        get_matched_permits(*read_permits_and_lookup(inputs)), batch_size
    )
    return pushes.count_batch_outcomes(batches, read_log(inputs, "push_responses"))


def push_summary(
    spark: SparkSession, input_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Aggregate batch outcomes per upload and report whether each push succeeded."""
    outcomes = push_batch_outcomes(spark, input_dir, batch_size=batch_size)
    return pushes.summarize_pushes(Inputs(spark, input_dir).read("uploads"), outcomes)


def response_reconcile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Determine whether the CRM accepted each sent record, matching response items by position.

    Writes ``record_outcomes`` partitioned by outcome; rejected records include their error message.
    """
    inputs = Inputs(spark, input_dir)
    sent = read_assigned(inputs, batch_size)
    outcomes = pushes.reconcile_records(sent, read_log(inputs, "push_responses"))
    stored = Outputs(spark, output_dir).write(
        "record_outcomes", outcomes, partition_by=["outcome"]
    )
    return stored.select(outcomes.columns)


def lead_creation_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the leads that the CRM created and confirmed for each upload."""
    inputs = Inputs(spark, input_dir)
    matched = get_matched_permits(*read_permits_and_lookup(inputs))
    calls = read_log(inputs, "lead_responses")
    return leads.summarize_lead_creation(inputs.read("uploads"), matched, calls)


def created_lead_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every created lead with its creator and its earliest fetched details."""
    inputs = Inputs(spark, input_dir)
    created = leads.get_created_leads(read_log(inputs, "lead_responses"))
    return leads.with_first_seen_details(created, inputs.read("lead_details"))


def owner_mismatch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each lead's assigned owner with its current owner in the CRM."""
    inputs = Inputs(spark, input_dir)
    created = leads.get_created_leads(read_log(inputs, "lead_responses"))
    return leads.compare_owners(
        created, read_assigned(inputs), inputs.read("lead_details")
    )


def record_lead_gaps(
    spark: SparkSession, input_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Find permits that have a CRM record but no lead, or a lead but no record."""
    inputs = Inputs(spark, input_dir)
    permits = leads.with_lead_calls(
        inputs.read("permits"), read_log(inputs, "lead_responses")
    )
    outcomes = _with_outcomes(read_assigned(inputs, batch_size), inputs)
    return progress.find_record_lead_gaps(permits, outcomes)


def import_funnel(
    spark: SparkSession, input_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build the monthly funnel from ingested permits to accepted records and created leads."""
    inputs = Inputs(spark, input_dir)
    segmented = with_segment(inputs.read("permits"))
    sent = read_assigned(inputs, batch_size, with_uploads=True).filter("upload_valid")
    calls = read_log(inputs, "lead_responses")
    sent_with_responses = leads.with_lead_calls(_with_outcomes(sent, inputs), calls)
    return progress.build_monthly_funnel(
        segmented, read_upload_facts(inputs), sent_with_responses
    )


def _read_all_calls(inputs: Inputs) -> DataFrame:
    return responses.union_channels(
        inputs.read("push_responses"), inputs.read("lead_responses")
    )


def _with_outcomes(sent: DataFrame, inputs: Inputs) -> DataFrame:
    return pushes.with_record_outcome(sent, read_log(inputs, "push_responses"))

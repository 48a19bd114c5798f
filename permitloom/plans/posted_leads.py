"""Jobs that process lists of leads posted as JSON."""

from pyspark.sql import DataFrame, SparkSession

from permitloom.operators import lead_requests
from permitloom.operators.batches import BATCH_SIZE
from permitloom.plans.common import read_assigned
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs, cached, run_concurrently

REQUEST_BATCHES_SCHEMA = (
    "request_id bigint, batch_no bigint, leads bigint, payload string"
)


def lead_request_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate that each request contains a non-empty list of leads, and return its response.

    Writes ``request_verdicts``, and ``rejected_requests`` with the raw body and rejection reason.
    """
    outputs = Outputs(spark, output_dir)
    with cached(_read_validated_requests(Inputs(spark, input_dir))) as validated:
        validation_results = validated.select(
            "request_id", "outcome", "lead_count", "status_code", "message"
        )
        stored, _ = run_concurrently(
            spark,
            lambda: outputs.write("request_verdicts", validation_results),
            lambda: outputs.write(
                "rejected_requests", lead_requests.rejected_requests(validated)
            ),
        )
    return stored


def lead_request_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Flatten the posted lists into one row per lead, assigning batch numbers per request.

    Writes ``posted_leads`` and ``rejected_requests``.
    """
    outputs = Outputs(spark, output_dir)
    with cached(_read_validated_requests(Inputs(spark, input_dir))) as validated:
        leads, _ = run_concurrently(
            spark,
            lambda: outputs.write(
                "posted_leads", lead_requests.posted_leads(validated, batch_size)
            ),
            lambda: outputs.write(
                "rejected_requests", lead_requests.rejected_requests(validated)
            ),
        )
    return leads


def lead_request_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Split each posted list into CRM payloads of at most ``batch_size`` leads, preserving order.

    Writes them to ``request_batches`` as JSON Lines.
    """
    batches = lead_requests.request_batches(
        _read_validated_requests(Inputs(spark, input_dir)), batch_size
    )
    return Outputs(spark, output_dir).write(
        "request_batches", batches, file_format="json", schema=REQUEST_BATCHES_SCHEMA
    )


def request_permit_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match posted leads to known applicants by email or phone to route them to the same owner."""
    inputs = Inputs(spark, input_dir)
    leads = lead_requests.posted_leads(_read_validated_requests(inputs))
    return lead_requests.match_leads_to_permits(
        leads, inputs.read("permits"), read_assigned(inputs)
    )


def _read_validated_requests(inputs: Inputs) -> DataFrame:
    return lead_requests.validate_requests(inputs.read("lead_requests"))

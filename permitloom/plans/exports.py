"""Jobs that transform assigned permits into CRM records and export them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.operators import crm_shapes, payloads
from permitloom.operators.assignment import with_backlog_send_index, get_matched_permits
from permitloom.operators.batches import (
    BATCH_SIZE,
    batch_summary_aggregates,
    rebatch,
    with_batch_position,
)
from permitloom.operators.crm_shapes import DEFAULT_RUN_STAMP
from permitloom.operators.pushes import filter_failed_batch_records
from permitloom.operators.skew import repartition_if_small
from permitloom.plans.common import (
    read_permits_and_lookup,
    read_assigned,
    read_log,
    with_permit_columns,
)
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs, Table, materialize, run_concurrently

# Payloads are stored as JSON objects. Declaring them as strings reads them back as raw JSON text.
_EXTENT = "records bigint, first_record_id bigint, last_record_id bigint"
RECORD_BATCHES_SCHEMA = f"upload_id bigint, batch_no bigint, {_EXTENT}, payload string"
MIXED_BATCHES_SCHEMA = (
    f"batch_no bigint, {_EXTENT}, "
    "origins array<struct<record_id: bigint, upload_id: bigint, batch_no: bigint>>, payload string"
)
LEAD_PAYLOADS_SCHEMA = "record_id bigint, upload_id bigint, field_count int, has_owner boolean, payload string"
SPARSE_RECORDS_SCHEMA = "record_id bigint, field_count int, record string"


class PayloadTables:
    """The JSON Lines tables ``record_batches`` and ``lead_payloads``, with one payload per line.

    Writers set ``committed_by`` to the table that commits their steps. Readers can omit it.
    """

    def __init__(self, outputs: Outputs, committed_by: str | None = None):
        self.spark = outputs.spark
        json_table = partial(
            outputs.table, file_format="json", committed_by=committed_by
        )
        self.record_batches = json_table("record_batches", schema=RECORD_BATCHES_SCHEMA)
        self.lead_payloads = json_table("lead_payloads", schema=LEAD_PAYLOADS_SCHEMA)

    def write(
        self,
        assigned: DataFrame,
        owner_ids: DataFrame,
        run_stamp: str,
        step: int | None = None,
    ) -> None:
        """Write the permits' payloads to both tables: append if ``step`` is set, else overwrite."""
        batches = payloads.record_batches(
            crm_shapes.permit_records(assigned, owner_ids, run_stamp)
        )
        leads = payloads.lead_payloads(crm_shapes.lead_records(assigned, owner_ids))
        write_table = Table.replace if step is None else Table.append
        run_concurrently(
            self.spark,
            lambda: write_table(self.record_batches, batches, step),
            lambda: write_table(self.lead_payloads, leads, step),
        )


def permit_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_stamp: str = DEFAULT_RUN_STAMP,
) -> DataFrame:
    """Map assigned permits to the CRM permit schema and write them to ``permit_records``."""
    inputs = Inputs(spark, input_dir)
    records = crm_shapes.permit_records(
        read_assigned(inputs), inputs.read("owner_ids"), run_stamp
    )
    return Outputs(spark, output_dir).write(
        "permit_records", records.drop("batch_no", "pos")
    )


def lead_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map assigned permits to the CRM lead schema and write them to ``lead_records``."""
    return Outputs(spark, output_dir).write(
        "lead_records", _read_lead_records(Inputs(spark, input_dir))
    )


def batch_positions(
    spark: SparkSession, input_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return each assigned permit's send index, batch number and position within its upload."""
    assigned = read_assigned(Inputs(spark, input_dir), batch_size)
    return assigned.select("record_id", "upload_id", "send_index", "batch_no", "pos")


def record_batch_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
    run_stamp: str = DEFAULT_RUN_STAMP,
) -> DataFrame:
    """Write each upload's permit records to ``record_batches`` as batched request payloads."""
    inputs = Inputs(spark, input_dir)
    assigned = read_assigned(inputs, batch_size)
    records = crm_shapes.permit_records(assigned, inputs.read("owner_ids"), run_stamp)
    table = PayloadTables(Outputs(spark, output_dir)).record_batches
    return table.replace(payloads.record_batches(records))


def lead_payload_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one request payload per lead to ``lead_payloads``, omitting blank fields."""
    table = PayloadTables(Outputs(spark, output_dir)).lead_payloads
    return table.replace(
        payloads.lead_payloads(_read_lead_records(Inputs(spark, input_dir)))
    )


def sparse_permit_json(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every sheet row to ``sparse_permits`` as a JSON record, omitting null fields."""
    permits = repartition_if_small(Inputs(spark, input_dir).read("permits"))
    table = Outputs(spark, output_dir).table(
        "sparse_permits", file_format="json", schema=SPARSE_RECORDS_SCHEMA
    )
    stored = table.replace(payloads.build_sparse_records(permits))
    return stored.withColumnRenamed("record", "record_json")


def backlog_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Batch the assigned permits across all uploads in send order and summarize each batch.

    Writes each permit's batch number and position to ``backlog_positions``.
    """
    matched = get_matched_permits(*read_permits_and_lookup(Inputs(spark, input_dir)))
    ordered = with_backlog_send_index(
        matched.select("record_id", "upload_id", "territory")
    )
    positions = with_batch_position(ordered, batch_size)
    stored = Outputs(spark, output_dir).write(
        "backlog_positions",
        positions.select("record_id", "upload_id", "batch_no", "pos"),
    )
    upload_count = F.count_distinct("upload_id").alias("uploads")
    return stored.groupBy("batch_no").agg(*batch_summary_aggregates(), upload_count)


def retry_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
    run_stamp: str = DEFAULT_RUN_STAMP,
) -> DataFrame:
    """Regroup records from valid uploads' completely failed batches into full retry batches.

    Writes the payloads to ``retry_payloads``, along with each record's original upload and batch.
    """
    inputs = Inputs(spark, input_dir)
    sent = read_assigned(inputs, batch_size, with_uploads=True).filter("upload_valid")
    positions = sent.select("record_id", "upload_id", "batch_no", "pos", "owner")
    failed = materialize(
        filter_failed_batch_records(positions, read_log(inputs, "push_responses"))
    )
    rebatched = with_permit_columns(rebatch(failed, batch_size), inputs)
    records = crm_shapes.permit_records(rebatched, inputs.read("owner_ids"), run_stamp)
    table = Outputs(spark, output_dir).table(
        "retry_payloads", file_format="json", schema=MIXED_BATCHES_SCHEMA
    )
    retry_positions = table.replace(
        payloads.build_cross_upload_batches(records)
    ).select(
        F.col("batch_no").alias("retry_batch_no"),
        F.posexplode("origins").alias("retry_pos", "origin"),
    )
    return retry_positions.select("origin.*", "retry_batch_no", "retry_pos")


def _read_lead_records(inputs: Inputs) -> DataFrame:
    assigned = read_assigned(inputs, with_uploads=True)
    return crm_shapes.lead_records(assigned, inputs.read("owner_ids"))

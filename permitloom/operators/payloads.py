"""CRM request bodies. Each ``payload`` is a struct; JSON serialization omits its null fields."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.operators.batches import batch_summary_aggregates
from permitloom.operators.crm_shapes import LEAD_FIELDS, RECORD_FIELDS
from permitloom.sources.schemas import SHEET_HEADERS, with_all_sheet_columns

# CRM automations triggered by each request type.
RECORD_TRIGGERS = ("approval", "workflow", "blueprint")
LEAD_TRIGGERS = ("workflow",)


def collect_in_batch_order(value: Column) -> Column:
    """Collect a batch's values into an array ordered by ``pos``, bounded by the batch size."""
    return F.sort_array(F.collect_list(F.struct("pos", value.alias("value"))))["value"]


def build_batch_payload(
    fields: Sequence[str] = RECORD_FIELDS, triggers: Sequence[str] = RECORD_TRIGGERS
) -> Column:
    """Aggregate a batch's rows into its request body."""
    return _build_payload(collect_in_batch_order(_build_crm_struct(fields)), triggers)


def record_batches(records: DataFrame) -> DataFrame:
    """Build one request body per batch. ``records`` must have ``batch_no`` and ``pos``."""
    return records.groupBy("upload_id", "batch_no").agg(
        *batch_summary_aggregates(), build_batch_payload()
    )


def build_cross_upload_batches(records: DataFrame) -> DataFrame:
    """Build request bodies for batches that span uploads, tracking each record's ``origin``."""
    origins = collect_in_batch_order(F.col("origin")).alias("origins")
    return records.groupBy("batch_no").agg(
        *batch_summary_aggregates(), origins, build_batch_payload()
    )


def lead_payloads(leads: DataFrame) -> DataFrame:
    """Build one request body per lead."""
    return leads.select(
        "record_id",
        "upload_id",
        _count_non_null(field.lower() for field in LEAD_FIELDS).alias("field_count"),
        F.isnotnull("owner").alias("has_owner"),
        _build_payload(F.array(_build_crm_struct(LEAD_FIELDS)), LEAD_TRIGGERS),
    )


def record_json() -> Column:
    """Serialize a permit record to JSON as it appears in a batch payload."""
    return F.to_json(_build_crm_struct(RECORD_FIELDS))


def build_update_payload(lead_id: Column, changes: dict[str, Column]) -> Column:
    """Build a request body that updates a lead with the non-null values in ``changes``."""
    fields = (value.alias(field) for field, value in changes.items())
    return _build_payload(
        F.array(F.struct(lead_id.alias("id"), *fields)), LEAD_TRIGGERS
    )


def build_sparse_records(permits: DataFrame) -> DataFrame:
    """Pack each permit's raw cell values into a ``record`` struct keyed by sheet header."""
    cells = (F.col(column).alias(header) for column, header in SHEET_HEADERS.items())
    return with_all_sheet_columns(permits).select(
        "record_id",
        _count_non_null(SHEET_HEADERS).alias("field_count"),
        F.struct(*cells).alias("record"),
    )


def _build_crm_struct(fields: Sequence[str]) -> Column:
    return F.struct(*(F.col(field.lower()).alias(field) for field in fields))


def _build_payload(data: Column, triggers: Sequence[str]) -> Column:
    return F.struct(data.alias("data"), F.lit(list(triggers)).alias("trigger")).alias(
        "payload"
    )


def _count_non_null(columns: Iterable[str]) -> Column:
    values = F.array(*(F.col(column).cast("string") for column in columns))
    return F.array_size(F.array_compact(values))

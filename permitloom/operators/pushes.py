"""Reconciliation of permit record batches against CRM push responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.operators.responses import ITEM_STATUS, is_success, parse_responses
from permitloom.operators.skew import broadcast_if_small, latest_per_key

BATCH_KEY = ["upload_id", "batch_no"]
UNKNOWN_ERROR = "Unknown error"

_RECORD_ITEM = f"{ITEM_STATUS}, message: string, details: struct<id: string>"


def _get_latest_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Return ``call_id`` and the given columns from the latest response for each batch."""
    order_by = ["sent_at", "call_id"]
    projected = responses.select(*BATCH_KEY, *order_by, *columns)
    return latest_per_key(projected, BATCH_KEY, order_by).drop("sent_at")


def _is_batch_failed() -> Column:
    """Return whether a batch's left-joined response is missing or not ``good``."""
    return ~F.col("good").eqNullSafe(True)


def count_batch_outcomes(
    batch_sizes: DataFrame, push_responses: DataFrame
) -> DataFrame:
    """Count accepted and failed records for each batch from ``batches.compute_batch_sizes``.

    All records fail if the latest response is missing or not ``good``. ``unaccounted`` is positive
    when a response has fewer items than the batch has records, and negative when it has more.
    """
    responses = _get_latest_responses(
        parse_responses(push_responses), "http_status", "good", "succeeded", "failed"
    )
    joined = batch_sizes.join(responses, BATCH_KEY, "left")
    return joined.select(
        *BATCH_KEY,
        "records",
        "call_id",
        "http_status",
        _is_batch_failed().alias("batch_failed"),
        F.coalesce("succeeded", F.lit(0)).alias("succeeded"),
        F.when(_is_batch_failed(), F.col("records"))
        .otherwise(F.col("failed"))
        .alias("failed"),
    ).withColumn("unaccounted", F.col("records") - F.col("succeeded") - F.col("failed"))


def summarize_pushes(uploads: DataFrame, batch_outcomes: DataFrame) -> DataFrame:
    """Aggregate ``count_batch_outcomes`` output per upload.

    ``pushed`` is true if any record was accepted or there was nothing to send. ``all_ok``
    requires every record to be accepted.
    """
    totals = batch_outcomes.groupBy("upload_id").agg(
        F.count("*").alias("batches"),
        F.count_if("batch_failed").alias("failed_batches"),
        *(F.sum(column).alias(column) for column in ("records", "succeeded", "failed")),
    )
    records = F.col("records")
    succeeded = F.col("succeeded")
    return (
        uploads.select("upload_id")
        .join(totals, "upload_id", "left")
        .fillna(0)
        .withColumn("pushed", (succeeded > 0) | (records == 0))
        .withColumn("all_ok", (F.col("failed") == 0) & (succeeded == records))
    )


def with_record_outcome(
    batched_records: DataFrame,
    push_responses: DataFrame,
    item_schema: str = ITEM_STATUS,
) -> DataFrame:
    """Add each record's ``outcome`` and its ``item`` at ``pos``, parsed with ``item_schema``."""
    outcome = (
        F.when(_is_batch_failed(), "batch_failed")
        .when(F.col("pos") >= F.array_size("items"), "no_item")
        .when(is_success(F.col("item")), "accepted")
        .otherwise("rejected")
    )
    responses = _get_latest_responses(
        parse_responses(push_responses, item_schema), "good", "items"
    )
    # Rows per join key are bounded by the batch size, so this join is not skewed.
    return (
        batched_records.join(responses, BATCH_KEY, "left")
        .withColumn("item", F.get("items", F.col("pos")))
        .withColumn("outcome", outcome)
        .drop("call_id", "good", "items")
    )


def reconcile_records(
    batched_records: DataFrame, push_responses: DataFrame
) -> DataFrame:
    """Return each record's batch position, ``outcome``, and ``crm_id`` or ``error_message``."""
    outcome = F.col("outcome")
    message = F.coalesce("item.message", F.lit(UNKNOWN_ERROR))
    return with_record_outcome(batched_records, push_responses, _RECORD_ITEM).select(
        "record_id",
        *BATCH_KEY,
        "pos",
        "outcome",
        F.when(outcome == "accepted", F.col("item.details.id")).alias("crm_id"),
        F.when(outcome == "rejected", message).alias("error_message"),
    )


def filter_failed_batch_records(
    batched_records: DataFrame, push_responses: DataFrame
) -> DataFrame:
    """Return the records of batches whose latest response is missing or not ``good``."""
    responses = _get_latest_responses(parse_responses(push_responses), "good")
    joined = batched_records.join(broadcast_if_small(responses), BATCH_KEY, "left")
    return joined.filter(_is_batch_failed()).drop("call_id", "good")

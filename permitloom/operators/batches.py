"""Split records, in send order, into batches within the CRM's size limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.functions.numbers import int_div
from permitloom.operators.ordering import with_global_row_number

# Maximum number of records the CRM accepts per request.
BATCH_SIZE = 100

_BATCHES_PER_CHUNK = 10_000


def batch_number(index: Column, batch_size: int = BATCH_SIZE) -> Column:
    """Return the 0-based batch number for a row index."""
    if batch_size < 1:
        raise ValueError(f"The batch size must be at least 1, not {batch_size}")
    return int_div(index, batch_size)


def with_batch_position(numbered: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add 0-based ``batch_no`` and ``pos`` columns derived from ``send_index``."""
    index = F.col("send_index")
    return numbered.withColumns(
        {
            "batch_no": batch_number(index, batch_size),
            "pos": (index % batch_size).cast("int"),
        }
    )


def rebatch(batched: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Repack batched rows into full batches across uploads, preserving their order.

    ``origin`` records each row's permit and original batch.
    """
    original_order = [F.col("upload_id"), F.col("batch_no"), F.col("pos")]
    with_origin = batched.withColumn(
        "origin", F.struct("record_id", "upload_id", "batch_no")
    )
    return with_batch_position(
        with_global_row_number(with_origin, original_order, "send_index"), batch_size
    )


def compute_batch_sizes(matched: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Compute ``records`` per ``upload_id`` and ``batch_no`` from row counts, without sorting.

    Batches are generated in chunks so that a very large upload is spread across many tasks.
    """
    last_batch = batch_number(F.col("count") - 1, batch_size)
    chunk_starts = F.sequence(F.lit(0), last_batch, F.lit(_BATCHES_PER_CHUNK))
    chunk_end = F.least(F.col("chunk_start") + _BATCHES_PER_CHUNK - 1, last_batch)
    n_records = F.least(
        F.lit(batch_size), F.col("count") - F.col("batch_no") * batch_size
    )
    return (
        matched.groupBy("upload_id")
        .count()
        .withColumn("chunk_start", F.explode(chunk_starts))
        .repartition("upload_id", "chunk_start")
        .withColumn("batch_no", F.explode(F.sequence("chunk_start", chunk_end)))
        .select("upload_id", "batch_no", n_records.alias("records"))
    )


def batch_summary_aggregates() -> list[Column]:
    """Return aggregate expressions for a batch's row count and its first and last record ids."""
    return [
        F.count("*").alias("records"),
        F.min_by("record_id", "pos").alias("first_record_id"),
        F.max_by("record_id", "pos").alias("last_record_id"),
    ]

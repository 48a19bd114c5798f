"""Assignment and send order for the permits in a sheet.

Each shared territory has its own *queue* of permits; all single-owner territories use one common
queue. Each queue is ordered by ``record_id``. The single-owner queue is sent first, followed by
the shared territories' queues in order of their first permit. Numbering adds these columns:

* ``queue``: the queue name;
* ``turn``: the zero-based position in the queue;
* ``queue_rows``: the number of rows in the queue;
* ``send_index``: the zero-based position in the send order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitloom.operators.territories import is_shared

_ONE_PERSON = "one person"


def number_queues(matched: DataFrame, sheet: list[str]) -> DataFrame:
    """Add queue positions, processing each sheet in a single task."""
    return _with_queue_positions(_with_queue(matched), sheet, size=F.lit(1))


def repartition_by_sheet(df: DataFrame, sheet: list[str]) -> DataFrame:
    """Repartition by ``sheet`` so joins on it, numbering and batching share one shuffle."""
    return df.select(*sheet, *df.drop(*sheet).columns).repartition(*sheet)


def compute_slice_offsets(sliced: DataFrame, sheet: list[str]) -> DataFrame:
    """Build a ``starts`` map per sheet and slice, from each queue to its first permit's numbering.

    Offsets are derived from counts alone. If ``sheet`` is empty, all rows form one sheet.
    """
    queue_counts = (
        _with_queue(sliced)
        .groupBy(*sheet, "slice_no", "queue")
        .agg(F.min("record_id").alias("record_id"), F.count("*").alias("size"))
    )
    offset_entry = F.struct("queue", F.struct("turn", "queue_rows", "send_index"))
    # The collected list is bounded: a slice has at most one queue per territory.
    offsets = F.map_from_entries(F.collect_list(offset_entry)).alias("starts")
    return (
        _with_queue_positions(queue_counts, sheet, size=F.col("size"))
        .groupBy(*sheet, "slice_no")
        .agg(offsets)
    )


def number_in_slices(
    sliced: DataFrame, sheet: list[str], offsets: DataFrame, how: str = "left"
) -> DataFrame:
    """Add queue positions in one shuffle, without sorting a large sheet in a single task.

    Each slice is numbered independently, then shifted by its ``compute_slice_offsets`` offsets.
    Single-slice sheets need no offsets, but if ``how`` is inner, sheets without offsets are
    dropped before the sort.
    """
    slice_key = [*sheet, "slice_no"]
    offset = F.try_element_at("starts", "queue")
    queue_pos = F.col("turn")
    shifted_cols = {
        "turn": F.coalesce(offset["turn"] + queue_pos, queue_pos),
        "queue_rows": F.coalesce(offset["queue_rows"], "queue_rows"),
        "send_index": F.coalesce(offset["send_index"] + queue_pos, "send_index"),
    }
    numbered = number_queues(
        repartition_by_sheet(sliced, slice_key).join(offsets, slice_key, how), slice_key
    )
    return numbered.withColumns(shifted_cols).drop("slice_no", "starts")


def _with_queue(matched: DataFrame) -> DataFrame:
    territory = F.col("territory")
    queue = F.when(is_shared(territory), territory).otherwise(_ONE_PERSON)
    return matched.withColumn("queue", queue)


def _with_queue_positions(df: DataFrame, sheet: list[str], size: Column) -> DataFrame:
    """Add queue positions. Each row represents ``size`` consecutive permits from ``record_id``."""
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    queue_window = Window.partitionBy(*sheet, "queue").orderBy("record_id")
    full_queue_window = queue_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sheet_window = Window.partitionBy(*sheet).orderBy(
        F.col("queue") != _ONE_PERSON, "queue_start", "record_id"
    )
    return (
        df.withColumns(
            {
                "turn": F.sum(size).over(queue_window.rowsBetween(*running_frame))
                - size,
                "queue_rows": F.sum(size).over(full_queue_window),
                "queue_start": F.min("record_id").over(full_queue_window),
            }
        )
        .withColumn(
            "send_index",
            F.sum(size).over(sheet_window.rowsBetween(*running_frame)) - size,
        )
        .drop("queue_start")
    )

"""Exact row numbering and predecessor lookups for data too large to sort in a single task.

Rows are range-partitioned into *slices*. Each slice is numbered independently, then offset by the
row count of the preceding slices. A bounded sample is used only to choose the slice boundaries.
These are embedded in the query plan as literals, so retried tasks see the same slices. The final
row numbers do not depend on the choice of boundaries.
"""

import json
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from permitloom import settings
from permitloom.functions.arrays import evaluate_once, count_up_to
from permitloom.sources.sizes import is_small

SAMPLES_PER_SLICE = 8
# Use several slices per partition so that hash partitioning distributes rows evenly.
SLICES_PER_PARTITION = 16
MIN_PROBES, MAX_PROBES = 512, 250_000
# Sentinel slice number for groups that are not split.
UNSLICED_GROUP = -1


class HotGroups(NamedTuple):
    """Expressions that flag rows in skewed groups and assign each row a slice number."""

    is_hot: Column
    slice_no: Column


def find_hot_groups(
    df: DataFrame, key: str, order_by: Sequence[Column]
) -> HotGroups | None:
    """Detect groups that exceed the target partition size. Return None if there are none.

    ``order_by`` must be integer columns that uniquely order the rows within a group.
    """
    if is_small(df):
        return None
    # Sort by key hash first so groups are contiguous and each boundary splits only one group.
    order_by = [F.xxhash64(key), *order_by]
    samples, num_partitions = _sample_rows(df, [F.col(key), *order_by])
    hot_threshold = max(SAMPLES_PER_SLICE, len(samples) / num_partitions)
    key_counts = Counter(row[0] for row in samples if row[0] is not None)
    hot_keys = {value for value, count in key_counts.items() if count > hot_threshold}
    if not hot_keys:
        return None
    is_hot = F.col(key).isin(sorted(hot_keys))
    slice_no = _slice_no(order_by, [row[1:] for row in samples if row[0] in hot_keys])
    return HotGroups(is_hot, F.when(is_hot, slice_no).otherwise(UNSLICED_GROUP))


def compute_global_slice_no(df: DataFrame, order_by: Sequence[Column]) -> Column:
    """Return each row's slice number, treating the whole DataFrame as one group."""
    samples, _ = _sample_rows(df, order_by)
    return _slice_no(order_by, samples)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a zero-based global row number as ``output_col``. Scans the input multiple times."""
    sliced = df.withColumn("slice_no", compute_global_slice_no(df, order_by))
    preceding = Window.orderBy("slice_no").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("count").over(preceding), F.lit(0)).alias("slice_start")
    # Safe to broadcast: one row per slice, at most MAX_PROBES / SAMPLES_PER_SLICE.
    offsets = F.broadcast(sliced.groupBy("slice_no").count().select("slice_no", offset))
    local_index = (
        F.row_number().over(Window.partitionBy("slice_no").orderBy(*order_by)) - 1
    )
    numbered = sliced.join(offsets, "slice_no").withColumn(
        output_col, F.col("slice_start") + local_index
    )
    return numbered.drop("slice_no", "slice_start")


def with_predecessor(
    df: DataFrame, key: str, order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add the preceding row count and previous value within each ``key``, handling skewed keys.

    ``earlier_rows`` counts the preceding rows; ``previous`` is their last non-null ``value_col``.
    """
    hot_groups = find_hot_groups(df, key, order_by)
    if hot_groups is None:
        return _with_predecessor_window(df, [key], order_by, value_col, size=F.lit(1))

    slice_key = [key, "slice_no"]
    sliced = df.withColumn("slice_no", hot_groups.slice_no)
    last_value = F.max_by(
        value_col, F.when(F.isnotnull(value_col), F.struct(*order_by))
    ).alias(value_col)
    slice_stats = (
        sliced.filter(hot_groups.is_hot)
        .groupBy(slice_key)
        .agg(F.count("*").alias("size"), last_value)
    )
    carryover = _with_predecessor_window(
        slice_stats, [key], [F.col("slice_no")], value_col, size=F.col("size")
    ).select(*slice_key, F.struct("earlier_rows", "previous").alias("hook"))
    joined = _with_predecessor_window(
        sliced, slice_key, order_by, value_col, size=F.lit(1)
    ).join(carryover, slice_key, "left")
    return joined.select(
        *df.columns,
        (F.col("earlier_rows") + F.coalesce("hook.earlier_rows", F.lit(0))).alias(
            "earlier_rows"
        ),
        F.coalesce("previous", "hook.previous").alias("previous"),
    )


def _with_predecessor_window(
    df: DataFrame,
    partition_by: list[str],
    order_by: Sequence[Column],
    value_col: str,
    size: Column,
) -> DataFrame:
    preceding = (
        Window.partitionBy(partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            "earlier_rows": F.coalesce(F.sum(size).over(preceding), F.lit(0)),
            "previous": F.last(value_col, ignorenulls=True).over(preceding),
        }
    )


def _sample_rows(df: DataFrame, columns: Sequence[Column]) -> tuple[list[Row], float]:
    """Return a sample of ``columns`` and the estimated number of partitions the data needs."""
    spark = df.sparkSession
    row_count = max(df.count(), 1)
    num_partitions = min(
        row_count / settings.hot_group_rows(spark), settings.shuffle_partitions(spark)
    )
    sample_size = min(
        max(num_partitions * SLICES_PER_PARTITION * SAMPLES_PER_SLICE, MIN_PROBES),
        MAX_PROBES,
    )
    return (
        df.sample(fraction=min(sample_size / row_count, 1.0), seed=0)
        .select(*columns)
        .collect(),
        num_partitions,
    )


def _slice_no(order_by: Sequence[Column], sampled_keys: Sequence[tuple]) -> Column:
    """Count the slice boundaries less than or equal to each row's sort key."""
    boundaries = sorted(sampled_keys)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    sort_key = F.array(*(column.cast("bigint") for column in order_by))
    slice_no = evaluate_once(sort_key, lambda key: count_up_to(boundary_array, key))
    # A non-nullable result stops Spark from duplicating the search in a filter below each join.
    return F.coalesce(slice_no, F.lit(0))

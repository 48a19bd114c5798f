"""Reports on eligible permits whose area does not match any territory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitloom.functions.dates import utc_month

# 2**14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
# The frequent-items sketch's count error is at most this factor times rows / counters.
_COUNTER_ERROR = 3.5
# Partial sketches are first merged into this many buckets so that no task receives them all.
_SKETCH_BUCKETS = 1000


def build_upload_alerts(enriched_permits: DataFrame, uploads: DataFrame) -> DataFrame:
    """Build one alert for each upload that has eligible permits without a ``territory``."""
    is_unmatched = F.isnull("territory")
    counts = enriched_permits.groupBy("upload_id").agg(
        F.count_if(is_unmatched).alias("unmatched_rows"),
        F.count_distinct(F.when(is_unmatched, F.col("area_name"))).alias(
            "distinct_areas"
        ),
        F.count("territory").alias("assigned_rows"),
    )
    return (
        counts.filter(F.col("unmatched_rows") > 0)
        .join(uploads.select("upload_id", "file_path"), "upload_id", "left")
        .select(
            "upload_id",
            "file_path",
            "unmatched_rows",
            "distinct_areas",
            "assigned_rows",
        )
    )


def spellings(unmatched: DataFrame) -> DataFrame:
    """Return the row count, upload count and first record ID for each unmatched raw area name."""
    return unmatched.groupBy("area_name", "area_key").agg(
        F.count("*").alias("unmatched_rows"),
        F.count_distinct("upload_id").alias("uploads"),
        F.min("record_id").alias("first_record_id"),
    )


def build_monthly_sketches(unmatched: DataFrame) -> DataFrame:
    """Count unmatched rows and build a HyperLogLog ``sketch`` of area names per UTC ``month``."""
    # Sketches ignore empty strings, so add a prefix to count them as a distinct value.
    prefixed_name = F.concat(F.lit("="), "area_name")
    return unmatched.groupBy(utc_month(F.col("loaded_at")).alias("month")).agg(
        F.count("*").alias("unmatched_rows"),
        F.hll_sketch_agg(prefixed_name, SKETCH_PRECISION).alias("sketch"),
    )


def estimate_distinct_per_month(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct area names per month from ``build_monthly_sketches``."""
    estimate = F.hll_sketch_estimate("sketch").alias("distinct_areas")
    return sketches.select(F.col("month").alias("period"), "unmatched_rows", estimate)


def estimate_distinct_overall(sketches: DataFrame, period: str = "all") -> DataFrame:
    """Merge any set of monthly sketches and estimate the distinct area names across them."""
    return sketches.agg(
        F.lit(period).alias("period"),
        F.coalesce(F.sum("unmatched_rows"), F.lit(0)).alias("unmatched_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_areas"),
    )


def find_frequent_keys(
    unmatched: DataFrame, share: float, tolerance: float
) -> DataFrame:
    """Find keys that account for at least ``share`` of the rows with a non-empty key.

    Uses a fixed-size frequent-items sketch. The count error is less than ``tolerance`` times the
    total row count, and no key below ``share - tolerance`` is returned. Rows with rare keys are
    never shuffled, because each task emits only its sketch.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError(
            "The tolerance must lie between 0 and the share, which is at most 1"
        )
    # Empty keys become null, which the sketch counts separately but which may take one top-k slot.
    key = F.nullif("area_key", F.lit(""))
    max_keys = math.ceil(1 / (share - tolerance)) + 1
    num_counters = max(max_keys, math.ceil(_COUNTER_ERROR / (tolerance / 2)))
    sketch = F.call_function("approx_top_k_accumulate", key, F.lit(num_counters))
    merged = F.call_function("approx_top_k_combine", "sketch", F.lit(num_counters))
    top_keys = F.call_function("approx_top_k_estimate", merged, F.lit(max_keys))
    is_frequent = F.col("estimated_rows") >= F.col("total_rows") * (
        share - tolerance / 2
    )
    return (
        unmatched.select("area_key")
        .withColumn("lot", F.spark_partition_id() % _SKETCH_BUCKETS)
        .groupBy("lot")
        .agg(sketch.alias("sketch"), F.count(key).alias("rows"))
        # Without a grouping key, a task with no input would try to emit an empty sketch and fail.
        .groupBy(F.lit("all").alias("lots"))
        .agg(top_keys.alias("commonest"), F.sum("rows").alias("total_rows"))
        .select(F.inline("commonest").alias("area_key", "estimated_rows"), "total_rows")
        .filter(F.isnotnull("area_key") & is_frequent)
    )

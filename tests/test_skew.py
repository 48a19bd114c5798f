"""Skew handling distributes hot keys across partitions without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from permitloom import settings
from permitloom.operators.assignment import assign_owners_per_upload
from permitloom.operators.batches import compute_batch_sizes
from permitloom.operators.ordering import (
    find_hot_groups,
    with_global_row_number,
    with_predecessor,
)
from permitloom.operators.skew import lookup_join
from tests.helpers import assert_same_rows, configured, collect_sorted_rows

NUM_ROWS = 24_000
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
ID_LAYOUTS = {
    "dense": "id",
    "scattered": "xxhash64(id)",
    "with outliers": "if(id % 1000 = 0, 9000000000000000000 + id, -id)",
}


def get_largest_share(df, group_col) -> float:
    sizes = [size for _, size in df.groupBy(group_col).count().collect()]
    return max(sizes) / sum(sizes)


def find_hot_uploads(df):
    return find_hot_groups(df, "upload_id", [F.col("record_id")])


def split(df):
    return assign_owners_per_upload(df, match=lambda matched_df: matched_df)


def make_skewed_df(spark, record_id_expr="id"):
    return spark.range(NUM_ROWS).selectExpr(
        f"{record_id_expr} AS record_id",
        "if(id % 2 = 0, -7, id % 997) AS upload_id",
        "array('Ann / Bo', 'Ann / Bo', 'Ann / Bo', 'Cy', 'Bo / Cy / Ann', 'Dee', NULL)[id % 7] "
        "AS territory",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [4, 5, None])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how, hot_key):
    join_key = (
        F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 500).alias("key")
    )
    df = spark.range(3000).select(join_key, "id")
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, ["key"], row_id=["id"], how=how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [4, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    join_key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    df = spark.range(NUM_ROWS).withColumn("key", join_key)
    lookup_df = spark.range(NUM_ROWS).selectExpr("id AS key", "-id AS value")
    with configured(spark, NO_COALESCING):
        joined_df = lookup_join(df, lookup_df, ["key"], row_id=["id"])
        assert get_largest_share(joined_df, F.spark_partition_id()) < 0.25


def test_hot_key_is_detected_from_sample(spark, as_if_large):
    df = spark.range(NUM_ROWS).selectExpr("if(id % 2 = 0, 4, id) AS key", "id")
    lookup_df = spark.range(NUM_ROWS).selectExpr("id AS key", "-id AS value")
    with configured(spark, NO_COALESCING | {settings.HOT_GROUP_ROWS: "400"}):
        joined_df = lookup_join(df, lookup_df, ["key"], row_id=["id"])
        assert get_largest_share(joined_df, F.spark_partition_id()) < 0.25
        assert_same_rows(joined_df, df.join(lookup_df, "key"))


@pytest.mark.parametrize("layout", ID_LAYOUTS)
def test_hot_upload_slices_are_small_for_any_id_distribution(
    spark, as_if_large, layout
):
    df = make_skewed_df(spark, ID_LAYOUTS[layout])
    hot_groups = find_hot_uploads(df)
    assert collect_sorted_rows(
        df.filter(hot_groups.is_hot).select("upload_id").distinct()
    ) == [(-7,)]
    assert get_largest_share(df.filter(hot_groups.is_hot), hot_groups.slice_no) < 0.1
    with configured(spark, {settings.HOT_GROUP_ROWS: str(NUM_ROWS)}):
        unsliced_df = split(df)
    assert_same_rows(split(df), unsliced_df)


def test_hot_upload_sort_is_distributed_across_partitions(spark, as_if_large):
    df = make_skewed_df(spark)
    with configured(spark, NO_COALESCING):
        numbered_df = split(df).filter("send_index >= 0")
        assert get_largest_share(numbered_df, F.spark_partition_id()) < 0.2


def test_evenly_sized_uploads_are_not_flagged_as_hot(spark, as_if_large):
    assert find_hot_uploads(make_skewed_df(spark).filter("upload_id >= 0")) is None


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_global_row_number_orders_by_two_columns(spark, size):
    df = spark.range(size).selectExpr("id % 3 AS major", "xxhash64(id) AS minor")
    numbered_df = with_global_row_number(df, [F.col("major"), F.col("minor")], "number")
    assert [
        row_number for _, _, row_number in collect_sorted_rows(numbered_df)
    ] == list(range(size))


def test_sparse_value_is_forward_filled_across_hot_key_slices(spark, as_if_large):
    df = spark.range(NUM_ROWS).selectExpr(
        "id",
        "if(id % 2 = 0, -7, id % 997) AS key",
        "if(id % 4001 = 4000, id, NULL) AS value",
    )
    counts = Counter()
    last_value_by_key = {}
    expected = []
    for row_id, key, value in collect_sorted_rows(df):
        expected.append((row_id, key, value, counts[key], last_value_by_key.get(key)))
        counts[key] += 1
        last_value_by_key[key] = value or last_value_by_key.get(key)
    with configured(spark, NO_COALESCING):
        result_df = with_predecessor(df, "key", [F.col("id")], "value")
        assert collect_sorted_rows(result_df) == expected
        assert (
            get_largest_share(
                result_df.filter("earlier_rows >= 0"), F.spark_partition_id()
            )
            < 0.2
        )


def test_compute_batch_sizes_lists_all_batches_of_large_upload(spark):
    batches_df = compute_batch_sizes(
        spark.range(40_003).selectExpr("1L AS upload_id"), batch_size=2
    )
    full_batches = [(1, batch_no, 2) for batch_no in range(20_001)]
    assert collect_sorted_rows(batches_df) == [*full_batches, (1, 20_001, 1)]

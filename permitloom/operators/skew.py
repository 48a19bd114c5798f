"""Skew-resistant joins and aggregations for data with hot keys."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom import settings
from permitloom.sources.sizes import is_small

# Caps the broadcast list of salted keys. Any key beyond the cap holds a negligible share of the
# rows and is joined without salting.
MAX_SALTED_KEYS = 10_000
# Expected number of sampled rows for a key at the hot-key threshold.
SAMPLES_PER_SALT = 100
# More salts per shuffle partition would not distribute a key any more evenly.
SALTS_PER_PARTITION = 4


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's input passes the size check."""
    return F.broadcast(df) if is_small(df) else df


def filter_to_key_range(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter to the min/max key range of ``keys_df``, using literals for predicate pushdown."""
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    return df.filter(F.col(key).between(min_key, max_key))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    row_id: Sequence[str],
    how: str = "left",
    probed: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one row per key, using join type ``how``.

    A small lookup is broadcast. Otherwise, any hot keys are salted by a hash of the ``row_id``
    columns to spread them across tasks, and only those keys' lookup rows are replicated for each
    salt.

    Hot keys are detected eagerly from a sample selected by ``row_id``. Stored IDs are cheapest, as
    they can be sampled at the scan. ``probed`` is an optional, cheaper source of the same keys and
    IDs to sample instead.
    """
    keys = list(keys)
    if is_small(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    row_hash = F.xxhash64(*row_id)
    hot_keys = _estimate_salt_counts(df if probed is None else probed, keys, row_hash)
    if hot_keys is None:
        return df.join(lookup, keys, how)

    salt_count = F.coalesce("salt_count", F.lit(1))
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = reduce(operator.or_, map(F.isnull, keys))
    salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, salt_count))
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    salted_df = (
        df.join(hot_keys, keys, "left").withColumn("salt", salt).drop("salt_count")
    )
    replicated_lookup = (
        lookup.join(hot_keys, keys, "left")
        .withColumn("salt", all_salts)
        .drop("salt_count")
    )
    return salted_df.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def _estimate_salt_counts(
    df: DataFrame, keys: list[str], row_hash: Column
) -> DataFrame | None:
    """Estimate each hot key's ``salt_count``, or return None to skip salting.

    The estimate affects only partitioning, never the join result.
    """
    if df.isStreaming or is_small(df):
        return None
    spark = df.sparkSession
    rows_per_salt = settings.hot_group_rows(spark)
    sample_interval = max(rows_per_salt // SAMPLES_PER_SALT, 1)
    sample_counts = df.filter(row_hash % sample_interval == 0).groupBy(keys).count()
    required_salts = F.ceil(F.col("count") * sample_interval / rows_per_salt)
    salt_count = F.least(
        required_salts, F.lit(SALTS_PER_PARTITION * settings.shuffle_partitions(spark))
    )
    hot_keys = (
        sample_counts.filter(required_salts > 1)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
    )
    salt_table = hot_keys.select(*keys, salt_count.alias("salt_count")).toArrow()
    return (
        F.broadcast(spark.createDataFrame(salt_table)) if salt_table.num_rows else None
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``, plus the named aggregates over all its rows.

    An aggregate replaces any column of the same name. Unlike a ranking window, this uses partial
    aggregation before the shuffle, so each task emits only one row for a hot key.
    """
    return _deduplicate_by_key(df, keys, order_by, F.max_by, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``; otherwise the same as ``latest_per_key``."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by, aggregates)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    select_row: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        column
        for column in df.columns
        if column not in keys and column not in aggregates
    ]
    selected_row = select_row(F.struct(*value_columns), F.struct(*order_by)).alias(
        "chosen"
    )
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        df.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*keys, "chosen.*", *aggregates)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores ahead of expensive per-row processing.

    Small files are read by only one or two tasks. Large inputs already have enough partitions.
    """
    if not is_small(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)

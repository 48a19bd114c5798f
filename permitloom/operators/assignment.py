"""Assign eligible permits to sales reps.

``area_lookup`` always has the columns ``area_key`` and ``territory``. Use the cheapest function
that returns the required columns: territory lookup needs no shuffle, owner assignment needs one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.functions.numbers import int_div
from permitloom.operators import queues
from permitloom.operators.ordering import (
    UNSLICED_GROUP,
    find_hot_groups,
    compute_global_slice_no,
)
from permitloom.operators.segments import eligible_permits
from permitloom.operators.territories import (
    is_shared,
    match_areas,
    get_seat_owner,
    seat_count,
)
from permitloom.sources.outputs import materialize
from permitloom.sources.sizes import is_small


def lookup_territories(permits: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Return all eligible permits with ``area_key`` and ``territory`` (null if unmatched)."""
    return match_areas(eligible_permits(permits), area_lookup)


def get_matched_permits(permits: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Return the eligible permits that match a territory and will therefore get an owner."""
    return match_areas(eligible_permits(permits), area_lookup, "inner")


def unmatched_permits(permits: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Return the eligible permits whose area matches no territory, with ``area_key``."""
    return match_areas(eligible_permits(permits), area_lookup, "left_anti")


def assign_owners(permits: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Return all eligible permits with ``area_key``, ``territory`` and ``owner``.

    Unmatched permits have a null territory and owner. Only permits in shared territories need
    ordering, so only those are shuffled.
    """
    territory = F.col("territory")
    in_shared_territory = is_shared(territory)
    unshared = lookup_territories(permits, area_lookup).filter(
        ~in_shared_territory.eqNullSafe(True)
    )
    unshared = unshared.withColumn("owner", territory)
    shared = assign_owners_per_upload(
        permits,
        lambda df: get_matched_permits(df, area_lookup).filter(in_shared_territory),
    )
    return unshared.unionByName(shared.select(unshared.columns))


def get_assigned_permits(
    permits: DataFrame,
    area_lookup: DataFrame,
    upload_facts: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Return only the permits with an owner, with the columns of ``assign_owners_per_upload``."""
    return assign_owners_per_upload(
        permits, lambda df: get_matched_permits(df, area_lookup), upload_facts, how
    )


def assign_backlog_owners(matched: DataFrame) -> DataFrame:
    """Add ``turn`` (index within the territory) and ``owner``, treating all uploads as one."""
    return _with_owner(_number_backlog(matched, ["territory"]))


def with_backlog_send_index(matched: DataFrame) -> DataFrame:
    """Add ``send_index``, treating all uploads as one sheet."""
    return _number_backlog(matched, [])


def _number_backlog(matched: DataFrame, sheet_keys: list[str]) -> DataFrame:
    """Number the rows, materializing them first as slicing, counting and numbering reuse them."""
    materialized = materialize(matched)
    sliced = materialized.withColumn(
        "slice_no", compute_global_slice_no(materialized, [F.col("record_id")])
    )
    return queues.number_in_slices(
        sliced, sheet_keys, queues.compute_slice_offsets(sliced, sheet_keys)
    )


def assign_owners_per_upload(
    permits: DataFrame,
    match: Callable[[DataFrame], DataFrame],
    upload_facts: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Distribute each territory's permits evenly among its sales reps, per upload.

    ``match`` filters the permits and adds ``territory``. The result also has ``seat``, ``owner``
    and the numbering from ``queues``. ``upload_facts`` (one row per ``upload_id``) is joined with
    join type ``how`` before numbering: broadcast at the scan if it is small, otherwise once the
    rows are already partitioned by upload. The full permit rows are therefore read once and
    shuffled once, even if some uploads are too large for one task.
    """
    sheet_keys = ["upload_id"]
    broadcast_facts = upload_facts is not None and is_small(upload_facts)
    join_after_shuffle = upload_facts is not None and not broadcast_facts

    def match_and_enrich(df: DataFrame) -> DataFrame:
        return (
            match(df).join(F.broadcast(upload_facts), sheet_keys, how)
            if broadcast_facts
            else match(df)
        )

    hot_groups = find_hot_groups(permits, "upload_id", [F.col("record_id")])
    if hot_groups is None:
        partitioned = queues.repartition_by_sheet(match_and_enrich(permits), sheet_keys)
        if join_after_shuffle:
            partitioned = partitioned.join(upload_facts, sheet_keys, how)
        return _with_owner(queues.number_queues(partitioned, sheet_keys))

    def match_and_slice(df: DataFrame) -> DataFrame:
        return match_and_enrich(df).withColumn("slice_no", hot_groups.slice_no)

    offsets = queues.compute_slice_offsets(
        match_and_slice(permits.filter(hot_groups.is_hot)), sheet_keys
    )
    if not join_after_shuffle:
        return _with_owner(
            queues.number_in_slices(match_and_slice(permits), sheet_keys, offsets)
        )
    offsets = offsets.join(
        upload_facts, sheet_keys, "full" if how == "left" else "right"
    )
    offsets = offsets.fillna(UNSLICED_GROUP, "slice_no")
    return _with_owner(
        queues.number_in_slices(match_and_slice(permits), sheet_keys, offsets, how)
    )


def rows_per_owner(owner_index: Column, n_rows: Column, n_owners: Column) -> Column:
    """Return an owner's row count in an even split, with the first owners taking the remainder."""
    return int_div(n_rows, n_owners) + (owner_index <= n_rows % n_owners).cast("int")


def owner_index_for_row(row_index: Column, n_rows: Column, n_owners: Column) -> Column:
    """Return a row's 1-based owner index, with owners taking contiguous blocks of rows in order."""
    base_size = int_div(n_rows, n_owners)
    remainder = n_rows % n_owners
    block_index = F.when(
        row_index < remainder * (base_size + 1), int_div(row_index, base_size + 1)
    ).otherwise(int_div(row_index - remainder, base_size))
    return (block_index + 1).cast("int")


def _with_owner(numbered: DataFrame) -> DataFrame:
    territory = F.col("territory")
    owner_index = owner_index_for_row(
        F.col("turn"), F.col("queue_rows"), F.col("seats")
    )
    return (
        numbered.withColumn("seats", seat_count(territory))
        .withColumn("seat", owner_index)
        .withColumn("owner", get_seat_owner(territory, F.col("seat")))
        .drop("seats", "queue", "queue_rows")
    )

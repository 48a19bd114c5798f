"""Territory map change history. On timestamp ties, the highest ``edit_id`` takes precedence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.functions.arrays import count_up_to
from permitloom.functions.text import area_key
from permitloom.operators.ordering import with_predecessor
from permitloom.operators.skew import latest_per_key, lookup_join
from permitloom.operators.territories import normalize_territory_or_null
from permitloom.sources.sizes import is_small

_MIN_TIMESTAMP_MICROS = -(2**63) + 1


def build_edit_entries(territory_edits: DataFrame) -> DataFrame:
    """Convert edits to change records for a stored map; a null ``territory`` deletes the area."""
    return territory_edits.select(
        area_key(F.col("area")).alias("area_key"),
        normalize_territory_or_null(F.col("owner")).alias("territory"),
        "edited_at",
        "edit_id",
        F.lit(None).cast("string").alias("starting_territory"),
    ).filter(F.col("area_key") != "")


def build_initial_entries(lookup: DataFrame) -> DataFrame:
    """Convert an area lookup to the ``build_edit_entries`` schema, ordered before any edit."""
    return lookup.select(
        "area_key",
        "territory",
        F.lit(None).cast("timestamp").alias("edited_at"),
        F.lit(None).cast("bigint").alias("edit_id"),
        F.col("territory").alias("starting_territory"),
    )


def deciding_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each area.

    Deletes are kept as tombstones so that a late-arriving older edit cannot undo them.
    """
    return latest_per_key(
        entries,
        ["area_key"],
        ["edited_at", "edit_id"],
        starting_territory=F.max("starting_territory"),
    )


def build_current_lookup(latest_entries: DataFrame) -> DataFrame:
    """Build the current area lookup from ``deciding_entries``, with each area's ``change`` type."""
    change_type = (
        F.when(F.isnull("starting_territory"), "added")
        .when(F.col("territory") != F.col("starting_territory"), "reassigned")
        .otherwise("kept")
    )
    active_entries = latest_entries.filter(F.isnotnull("territory"))
    return active_entries.select(
        "area_key", "territory", change_type.alias("change"), "edit_id"
    )


def apply_territory_edits(lookup: DataFrame, territory_edits: DataFrame) -> DataFrame:
    """Return the area lookup with all edits applied."""
    entries = build_initial_entries(lookup).unionByName(
        build_edit_entries(territory_edits)
    )
    return build_current_lookup(deciding_entries(entries))


def build_validity_periods(lookup: DataFrame, territory_edits: DataFrame) -> DataFrame:
    """Build contiguous validity periods per area, starting a new one when its territory changes.

    A null ``territory`` means the area is unassigned. ``valid_from`` is inclusive and ``valid_to``
    is exclusive; a null bound means the period is open-ended.
    """
    edits = build_edit_entries(territory_edits)
    # Every edited area starts unassigned unless it appears in the initial map.
    unassigned = edits.select("area_key", F.lit(None).cast("string").alias("territory"))
    entries = (
        build_initial_entries(lookup)
        .unionByName(build_initial_entries(unassigned))
        .unionByName(edits)
    )
    deduplicated = latest_per_key(
        entries, ["area_key", "edited_at"], ["edit_id", "territory"]
    )
    assignments = deduplicated.select(
        "area_key", "territory", F.col("edited_at").alias("valid_from")
    )
    start_micros = _to_epoch_micros("valid_from")
    with_previous = with_predecessor(
        _with_holder(assignments), "area_key", [start_micros], "holder"
    )
    changes = with_previous.filter(
        ~F.col("holder").eqNullSafe(F.col("previous"))
    ).select(assignments.columns)
    with_next_start = with_predecessor(
        changes, "area_key", [-start_micros], "valid_from"
    )
    return with_next_start.select(
        *assignments.columns, F.col("previous").alias("valid_to")
    )


def build_versioned_history(periods: DataFrame) -> DataFrame:
    """Return the assigned periods from ``build_validity_periods`` with a per-area ``version``."""
    assigned_periods = periods.filter(F.isnotnull("territory"))
    version = (F.col("earlier_rows") + 1).cast("int").alias("version")
    numbered = with_predecessor(
        assigned_periods, "area_key", [_to_epoch_micros("valid_from")], "territory"
    )
    return numbered.select("area_key", version, "territory", "valid_from", "valid_to")


def with_as_of_and_current_territory(
    permits: DataFrame, periods: DataFrame
) -> DataFrame:
    """Look up each permit's ``territory_then`` (as of ``loaded_at``) and ``territory_now``.

    ``handover`` is true if the two differ. Unlike a range join, this never produces a row for
    every combination of permit and period within an area.
    """
    keyed = permits.select(
        "record_id", "loaded_at", area_key(F.col("area_name")).alias("area_key")
    )
    as_of_join = _as_of_join_broadcast if is_small(periods) else _as_of_join_sorted
    as_of = F.col("territory_then")
    current = F.col("territory_now")
    return as_of_join(keyed, periods).select(
        "record_id",
        "area_key",
        as_of,
        current,
        (~as_of.eqNullSafe(current)).alias("handover"),
    )


def _as_of_join_broadcast(keyed: DataFrame, periods: DataFrame) -> DataFrame:
    """As-of join a small period table, broadcast as one row per area to avoid shuffling permits."""
    timeline = F.sort_array(F.collect_list(F.struct("valid_from", "territory")))
    timelines = periods.groupBy("area_key").agg(
        F.array_compact(timeline["valid_from"]).alias("changed_at"),
        timeline["territory"].alias("holders"),
    )
    as_of_index = count_up_to(F.col("changed_at"), F.col("loaded_at"))
    return keyed.join(F.broadcast(timelines), "area_key", "left").withColumns(
        {
            "territory_then": F.get("holders", as_of_index),
            "territory_now": F.element_at("holders", -1),
        }
    )


def _as_of_join_sorted(keyed: DataFrame, periods: DataFrame) -> DataFrame:
    """As-of join a period table of any size by sorting and forward-filling changes onto permits."""
    changes = _with_holder(periods).select("area_key", "valid_from", "holder")
    events = keyed.unionByName(changes, allowMissingColumns=True)
    is_permit = F.isnotnull("record_id")
    order_by = [
        _to_epoch_micros(F.coalesce("loaded_at", "valid_from")),
        is_permit.cast("int"),
        F.coalesce("record_id", F.lit(0)),
    ]
    permits_as_of = with_predecessor(events, "area_key", order_by, "holder").filter(
        is_permit
    )
    current_lookup = periods.filter(F.isnull("valid_to")).select(
        "area_key", "territory"
    )
    joined = lookup_join(
        permits_as_of, current_lookup, ["area_key"], row_id=["record_id"], probed=keyed
    )
    return joined.withColumns(
        {
            "territory_then": F.col("previous.territory"),
            "territory_now": F.col("territory"),
        }
    )


def _with_holder(df: DataFrame) -> DataFrame:
    """Add ``holder``, a struct wrapping ``territory`` that is non-null even when unassigned."""
    return df.withColumn("holder", F.struct("territory"))


def _to_epoch_micros(timestamp: Column | str) -> Column:
    return F.coalesce(F.unix_micros(timestamp), F.lit(_MIN_TIMESTAMP_MICROS))

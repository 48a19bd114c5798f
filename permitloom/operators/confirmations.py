"""Match lead creations to the subsequent lookups that confirm them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitloom.functions.dates import MICROS_PER_SECOND
from permitloom.functions.numbers import floor_div
from permitloom.operators.leads import parse_lead_creations
from permitloom.operators.skew import lookup_join

# A lookup confirms a lead if it occurs at most this long after the request that created it.
WINDOW_SECONDS = 600

_TICK_MICROS = 100_000


def lead_events(lead_responses: DataFrame, lead_details: DataFrame) -> DataFrame:
    """Union both logs into events with a ``lead_id`` and an ``at`` timestamp.

    Creation events have ``call_id`` and ``pos``; lookup events have ``fetch_id``.
    """
    creations = parse_lead_creations(lead_responses).filter(F.isnotnull("lead_id"))
    lookups = lead_details.select(
        "lead_id", F.col("fetched_at").alias("at"), "fetch_id"
    )
    return creations.select(
        "lead_id", F.col("sent_at").alias("at"), "call_id", "pos"
    ).unionByName(lookups, allowMissingColumns=True)


def merge_earlier_events(new_events: DataFrame, earlier_events: DataFrame) -> DataFrame:
    """Union new events with earlier events for the same leads and deduplicate."""
    lead_ids = new_events.select("lead_id").distinct()
    event_key = ["call_id", "pos", "fetch_id"]
    related = lookup_join(
        earlier_events, lead_ids, ["lead_id"], row_id=event_key, how="left_semi"
    )
    return new_events.unionByName(related).distinct()


def match_creations_to_lookups(events: DataFrame) -> DataFrame:
    """Return each creation with the count and earliest time of the lookups in its window.

    ``events`` must be deduplicated. They are pre-aggregated by lead and timestamp, so a task sorts
    only one tick of a lead, or its list of ticks in one slot, however many events the lead has.
    """
    event_counts = events.groupBy("lead_id", "at").agg(
        F.count("fetch_id").alias("fetches"),
        F.bool_or(F.isnull("fetch_id")).alias("created"),
    )
    return (
        events.filter(F.isnull("fetch_id"))
        .join(_compute_window_totals(event_counts), ["lead_id", "at"])
        .select(
            "call_id",
            "pos",
            "lead_id",
            F.col("at").alias("sent_at"),
            (F.col("lookups") > 0).alias("confirmed"),
            "confirmed_at",
            "lookups",
        )
    )


def _compute_window_totals(event_counts: DataFrame) -> DataFrame:
    """Compute ``lookups`` and ``confirmed_at`` for the window starting at each creation time.

    Time is bucketed into window-length slots, so a window covers the rest of its own slot and the
    next slot up to the same offset. Two running totals then cover all creations for a lead and
    slot, whereas a range join would pair every creation with every lookup. Slots are subdivided
    into ticks, and the totals run both within each tick and over the other ticks' aggregates.
    """
    window_micros = WINDOW_SECONDS * MICROS_PER_SECOND
    event_micros = F.unix_micros("at")
    has_fetches = F.col("fetches") > 0
    slot_filters = {
        "own": has_fetches & (F.col("slots_ahead") == 0),
        "next": F.col("slots_ahead") == 1,
    }
    bucketed = (
        event_counts.withColumn(
            "slots_ahead", F.explode(F.sequence(F.lit(0), has_fetches.cast("int")))
        )
        .withColumn(
            "slot", floor_div(event_micros, window_micros) - F.col("slots_ahead")
        )
        .withColumn("offset", F.pmod(event_micros, F.lit(window_micros)))
        .withColumn("tick", floor_div(F.col("offset"), _TICK_MICROS))
        .withColumns(
            {
                name: F.when(cond, F.col("fetches"))
                for name, cond in slot_filters.items()
            }
        )
        .withColumns(
            {
                f"{name}_at": F.when(cond, F.col("at"))
                for name, cond in slot_filters.items()
            }
        )
    )
    slot_key = ["lead_id", "slot"]
    tick_key = ["lead_id", "slot", "tick"]
    tick_totals = bucketed.groupBy(tick_key).agg(
        *(F.sum(name).alias(name) for name in slot_filters),
        *(F.min(f"{name}_at").alias(f"{name}_at") for name in slot_filters),
    )
    other_tick_totals = tick_totals.select(
        *tick_key, _running_totals(slot_key, "tick", reach=-1).alias("far")
    )
    return (
        bucketed.withColumn("near", _running_totals(tick_key, "offset", reach=0))
        .filter(F.col("created") & (F.col("slots_ahead") == 0))
        .join(other_tick_totals, tick_key)
        .select(
            "lead_id",
            "at",
            (F.col("near.lookups") + F.col("far.lookups")).alias("lookups"),
            F.least("near.first", "far.first").alias("confirmed_at"),
        )
    )


def _running_totals(partition_cols: list[str], order_col: str, reach: int) -> Column:
    """Aggregate own-slot lookups from the current position on and next-slot lookups up to it.

    ``reach`` is the range frame's upper bound: 0 includes the current position, -1 excludes it.
    """
    later, earlier = (
        Window.partitionBy(partition_cols)
        .orderBy(ordering)
        .rangeBetween(Window.unboundedPreceding, reach)
        for ordering in (F.desc(order_col), F.asc(order_col))
    )
    counts = (F.sum("own").over(later), F.sum("next").over(earlier))
    first_lookup_at = F.least(
        F.min("own_at").over(later), F.min("next_at").over(earlier)
    )
    n_lookups = sum(F.coalesce(count, F.lit(0)) for count in counts)
    return F.struct(n_lookups.alias("lookups"), first_lookup_at.alias("first"))


def fullest_pairings(pairings: DataFrame) -> DataFrame:
    """Keep the ``match_creations_to_lookups`` result with the most lookups for each creation."""
    return pairings.groupBy("call_id", "pos", "lead_id", "sent_at").agg(
        F.bool_or("confirmed").alias("confirmed"),
        F.min("confirmed_at").alias("confirmed_at"),
        F.max("lookups").alias("lookups"),
    )

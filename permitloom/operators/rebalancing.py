"""Load balancing across sales owners using a small number of area reassignments."""

from collections import Counter
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from permitloom.operators.territories import SEPARATOR, people
from permitloom.sources.outputs import materialize

# Areas with the same values in these columns are interchangeable move candidates.
_MOVE_CANDIDATE_COLUMNS = ["territory", "area_leads", "from_owner"]


class _Move(NamedTuple):
    move_no: int
    territory: str
    area_leads: int
    from_owner: str
    place: int
    to_owner: str
    from_load_before: float
    to_load_before: float


_MOVE_TYPES = [
    "int32",
    "string",
    "int64",
    "string",
    "int32",
    "string",
    "float64",
    "float64",
]


def propose_moves(
    matched: DataFrame, territory_lookup: DataFrame, tolerance: float
) -> DataFrame:
    """Return ordered moves that bring every load within ``tolerance`` of the mean, if possible.

    A move reassigns one owner's share of an area to someone who does not already own that area.
    Owners of a shared area split its leads equally. Each step greedily picks the move that most
    reduces the sum of squared loads, among those involving an owner outside the tolerance. This
    keeps the list short and makes any prefix of it usable. Each area moves at most once.

    Spark counts leads per area, then counts areas by territory and lead count. Only these
    aggregates are collected to the driver: n leads yield fewer than sqrt(2n) distinct lead counts.
    Moves are selected on the driver, then joined back to specific areas in Spark.
    """
    area_shares = materialize(_compute_area_shares(matched, territory_lookup))
    aggregates = F.count("*").alias("areas"), F.sum("leads").alias("load")
    candidates = (
        area_shares.groupBy(*_MOVE_CANDIDATE_COLUMNS, "people", "leads")
        .agg(*aggregates)
        .collect()
    )
    moves = [move._asdict() for move in _generate_greedy_moves(candidates, tolerance)]
    moves_table = pa.Table.from_pylist(
        moves, pa.schema(zip(_Move._fields, _MOVE_TYPES))
    )
    return _build_move_report(
        area_shares, matched.sparkSession.createDataFrame(moves_table)
    ).orderBy("move_no")


def _compute_area_shares(matched: DataFrame, territory_lookup: DataFrame) -> DataFrame:
    """Compute each owner's share of ``leads`` per area, as decimals for order-independent sums."""
    total_shares = F.array_size("people")
    owner_shares = total_shares - F.array_size(
        F.array_remove("people", F.col("from_owner"))
    )
    lead_counts = matched.groupBy("area_key").agg(F.count("*").alias("area_leads"))
    return (
        territory_lookup.join(lead_counts, "area_key", "left")
        .fillna(0, "area_leads")
        .withColumn("people", people(F.col("territory")))
        .withColumn("from_owner", F.explode(F.array_distinct("people")))
        .filter(F.col("from_owner") != "")
        .withColumn(
            "leads",
            (F.col("area_leads") * owner_shares / total_shares).cast("decimal(24,4)"),
        )
        .select("area_key", *_MOVE_CANDIDATE_COLUMNS, "people", "leads")
    )


def _generate_greedy_moves(candidates: list[Row], tolerance: float) -> Iterator[_Move]:
    exact_loads, move_counts = Counter(), Counter()
    for candidate in candidates:
        exact_loads[candidate.from_owner] += candidate.load
    loads = {owner: float(load) for owner, load in exact_loads.items()}
    mean = float(exact_loads.total()) / max(len(loads), 1)
    for move_no in count(1):
        imbalanced_owners = {
            owner
            for owner, load in loads.items()
            if abs(load - mean) > tolerance * mean
        }
        scored_moves = (
            (
                leads * (loads[from_owner] - loads[to_owner] - leads),
                territory,
                area_leads,
                from_owner,
                to_owner,
                leads,
            )
            for territory, area_leads, from_owner, current_owners, lead_share, area_count, _ in candidates
            if move_counts[territory, area_leads] < area_count
            and (leads := float(lead_share))
            for to_owner in (
                loads if from_owner in imbalanced_owners else imbalanced_owners
            )
            if to_owner not in current_owners
            and leads < loads[from_owner] - loads[to_owner]
        )
        best_move = max(scored_moves, default=None)
        if best_move is None:
            return
        _, territory, area_leads, from_owner, to_owner, leads = best_move
        move_counts[territory, area_leads] += 1
        area_rank = move_counts[territory, area_leads]
        yield _Move(
            move_no,
            territory,
            area_leads,
            from_owner,
            area_rank,
            to_owner,
            loads[from_owner],
            loads[to_owner],
        )
        loads[from_owner] -= leads
        loads[to_owner] += leads


def _build_move_report(area_shares: DataFrame, moves: DataFrame) -> DataFrame:
    new_owners = F.transform(
        "people",
        lambda owner: F.when(owner == F.col("from_owner"), F.col("to_owner")).otherwise(
            owner
        ),
    )
    leads = F.col("leads").cast("double")
    area_rank = F.row_number().over(
        Window.partitionBy(_MOVE_CANDIDATE_COLUMNS).orderBy("area_key")
    )
    moved_areas = area_shares.withColumn("place", area_rank).join(
        moves, [*_MOVE_CANDIDATE_COLUMNS, "place"]
    )
    return moved_areas.select(
        "move_no",
        "area_key",
        "from_owner",
        "to_owner",
        leads.alias("leads"),
        F.col("territory").alias("current_territory"),
        F.array_join(new_owners, SEPARATOR).alias("proposed_territory"),
        "from_load_before",
        (F.col("from_load_before") - leads).alias("from_load_after"),
        "to_load_before",
        (F.col("to_load_before") + leads).alias("to_load_after"),
    )

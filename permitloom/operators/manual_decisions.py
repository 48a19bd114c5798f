"""Manual owner assignments for permits with no match in the territory map.

Each stored entry holds a permit's latest territory assignment (``automatic``) and its latest
manual ``decision``. They can arrive in either order and never overwrite each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitloom.functions.text import is_blank, trim


def build_automatic_entries(assignments: DataFrame, run_no: int) -> DataFrame:
    """Convert ``assign_owners`` output to entries that supersede those of earlier runs."""
    automatic = F.struct(F.lit(run_no).alias("run_no"), "owner")
    return assignments.select("record_id", automatic.alias("automatic"))


def build_manual_entries(manual_assignments: DataFrame) -> DataFrame:
    """Convert manual decisions to entries. A null owner marks a withdrawn assignment."""
    owner = F.when(~is_blank(F.col("owner")), trim(F.col("owner"))).alias("owner")
    decision = F.struct("decided_at", "decision_id", owner)
    return manual_assignments.select("record_id", decision.alias("decision"))


def deciding_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one per permit, keeping the latest value of each column.

    Withdrawals are retained as tombstones so late-arriving older decisions cannot undo them.
    """
    latest_values = (
        F.max(column).alias(column) for column in entries.drop("record_id").columns
    )
    return entries.groupBy("record_id").agg(*latest_values)


def resolve_current_owners(stored_entries: DataFrame) -> DataFrame:
    """Return each eligible permit's owner, assignment source and, if manual, ``decision_id``."""
    auto_owner = F.col("automatic.owner")
    manual_owner = F.col("decision.owner")
    source = F.when(auto_owner.isNotNull(), "territory").when(
        manual_owner.isNotNull(), "manual"
    )
    return stored_entries.filter(F.isnotnull("automatic")).select(
        "record_id",
        F.coalesce(auto_owner, manual_owner).alias("owner"),
        source.otherwise("open").alias("source"),
        F.when(source == "manual", F.col("decision.decision_id")).alias("decision_id"),
    )

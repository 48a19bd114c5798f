"""Jobs that audit and maintain the territory map."""

from pyspark.sql import DataFrame, SparkSession

from permitloom.operators import territory_changes as changes
from permitloom.operators.assignment import get_matched_permits
from permitloom.operators.rebalancing import propose_moves
from permitloom.operators.segments import eligible_permits
from permitloom.operators.territories import area_lookup, audit_entries
from permitloom.plans.common import read_permits_and_lookup, read_lookup
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs


def territory_coverage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which map entries are effective, redundant or conflicting, with their usage counts.

    Writes the effective entry for each area to ``area_lookup``.
    """
    inputs = Inputs(spark, input_dir)
    territories = inputs.read("territories")
    lookup = Outputs(spark, output_dir).write("area_lookup", area_lookup(territories))
    return audit_entries(territories, lookup, inputs.read("permits"))


def territory_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the edit log into the stored map, adding, reassigning and removing areas.

    Maintains the ``territory_map`` table, which is seeded from ``territories`` on the first run.
    """
    inputs = Inputs(spark, input_dir)
    table = Outputs(spark, output_dir).merged_table(
        "territory_map", changes.deciding_entries
    )
    if not table.exists():
        table.replace(changes.build_initial_entries(read_lookup(inputs)))
    table.merge(changes.build_edit_entries(inputs.read("territory_edits")))
    return changes.build_current_lookup(table.read())


def territory_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each area's territory from the map and its edits.

    Writes the result to ``territory_history``.
    """
    history = changes.build_versioned_history(
        _read_validity_periods(Inputs(spark, input_dir))
    )
    return Outputs(spark, output_dir).write("territory_history", history)


def territory_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each eligible permit's territory as of its load time, and whether it has changed."""
    inputs = Inputs(spark, input_dir)
    eligible_df = eligible_permits(inputs.read("permits"))
    return changes.with_as_of_and_current_territory(
        eligible_df, _read_validity_periods(inputs)
    )


def territory_rebalance(
    spark: SparkSession, input_dir: str, *, tolerance: float = 0.05
) -> DataFrame:
    """Propose a few area reassignments to bring all workloads within ``tolerance`` of the mean."""
    permits, lookup = read_permits_and_lookup(Inputs(spark, input_dir))
    return propose_moves(get_matched_permits(permits, lookup), lookup, tolerance)


def _read_validity_periods(inputs: Inputs) -> DataFrame:
    return changes.build_validity_periods(
        read_lookup(inputs), inputs.read("territory_edits")
    )

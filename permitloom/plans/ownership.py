"""Jobs that assign permits to sales owners, using the territory map or manual decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.operators import assignment, manual_decisions
from permitloom.operators.segments import eligible_permits
from permitloom.plans.common import (
    exclude_processed,
    read_permits_and_lookup,
    read_edited_lookup,
    read_lookup,
)
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs
from permitloom.sources.schemas import REQUIRED_COLUMNS

_RESULT_COLUMNS = ("record_id", "upload_id", "area_key", "territory", "owner")


class StoredAssignments:
    """Eligible permits with all their columns, in the folders ``status=assigned|unmatched``.

    A write covers both sets, so they always change together. Each step adds to the assigned
    permits and holds all that are still unmatched; an empty set gets no folder.
    """

    def __init__(self, outputs: Outputs):
        self.table = outputs.table("assignments", partition_by=["status"])

    def start(self, assignments: DataFrame) -> DataFrame:
        """Overwrite the table with the assignment results for all permits."""
        return self.table.replace(self._as_stored(assignments, reprocessed=False))

    def add(self, assignments: DataFrame) -> None:
        """Append the results for new permits, carrying forward existing unmatched permits."""
        new_rows = self._as_stored(assignments, reprocessed=False)
        self.table.append(new_rows.unionByName(self.unmatched()))

    def settle(self, retried: DataFrame) -> None:
        """Append the results of retrying all unmatched permits, flagged as ``reprocessed``."""
        self.table.append(self._as_stored(retried, reprocessed=True))

    def assigned(self) -> DataFrame:
        """Return all permits that have an owner."""
        return self.table.read().filter(F.col("status") == "assigned")

    def unmatched(self) -> DataFrame:
        """Return the permits that have no owner as of the latest step."""
        return self.table.read_last_step().filter(F.col("status") == "unmatched")

    @staticmethod
    def _as_stored(assignments: DataFrame, reprocessed: bool) -> DataFrame:
        status = F.when(F.isnull("owner"), "unmatched").otherwise("assigned")
        return assignments.withColumns(
            {
                "sales_person": F.col("owner"),
                "reprocessed": F.lit(reprocessed),
                "status": status,
            }
        )


def assign_owners(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each eligible permit an owner by area, splitting shared territories per upload.

    Writes ``assignments`` (see ``StoredAssignments``) and status totals to ``assignment_counts``.
    """
    outputs = Outputs(spark, output_dir)
    stored = StoredAssignments(outputs).start(
        _compute_assignments(Inputs(spark, input_dir))
    )
    totals = (
        F.count_if(F.col("status") == status).alias(status)
        for status in ("assigned", "unmatched")
    )
    outputs.write("assignment_counts", stored.agg(*totals))
    return stored.select(*_RESULT_COLUMNS)


def reprocess_unmatched(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retry unmatched permits against the edited territory map, preserving existing assignments.

    Adds any missing permits to ``assignments`` in the output directory, then updates the table.
    Returns every permit the original map left unmatched, including those resolved in earlier runs.
    """
    inputs = Inputs(spark, input_dir)
    store = StoredAssignments(Outputs(spark, output_dir))
    if store.table.exists():
        eligible = eligible_permits(inputs.read("permits"))
        new_permits = exclude_processed(eligible, store.table.read(), "record_id")
        store.add(assignment.assign_owners(new_permits, read_lookup(inputs)))
    else:
        store.start(_compute_assignments(inputs))
    unmatched = store.unmatched().drop(
        "area_key", "territory", "owner", "reprocessed", "status"
    )
    store.settle(assignment.assign_owners(unmatched, read_edited_lookup(inputs)))
    reprocessed = store.assigned().filter("reprocessed").unionByName(store.unmatched())
    return reprocessed.select(*_RESULT_COLUMNS)


def manual_assignment_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply manual owner assignments to permits that the territory map left unmatched.

    Merges automatic assignments and then manual decisions into ``permit_owners``. The table
    retains entries from earlier runs, so permits and decisions may arrive in any order.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.merged_table("permit_owners", manual_decisions.deciding_entries)
    automatic_entries = manual_decisions.build_automatic_entries(
        _compute_assignments(inputs), table.next_step()
    )
    manual_entries = manual_decisions.build_manual_entries(
        inputs.read("manual_assignments")
    )
    empty_entries = automatic_entries.unionByName(
        manual_entries, allowMissingColumns=True
    ).limit(0)
    for entries in (automatic_entries, manual_entries):
        table.merge(
            empty_entries.unionByName(entries, allowMissingColumns=True), None, entries
        )
    return manual_decisions.resolve_current_owners(table.read())


def backlog_owner_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign owners across all uploads, so shared territories are split evenly overall."""
    matched = assignment.get_matched_permits(
        *read_permits_and_lookup(Inputs(spark, input_dir))
    )
    assigned = assignment.assign_backlog_owners(
        matched.select("record_id", "territory")
    )
    return assigned.select("record_id", "territory", "turn", "owner")


def _compute_assignments(inputs: Inputs) -> DataFrame:
    permits = inputs.read("permits", required=REQUIRED_COLUMNS)
    return assignment.assign_owners(permits, read_lookup(inputs))

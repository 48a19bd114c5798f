"""Upsert and deduplication jobs for permits, customers and leads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.functions.dates import utc_midnight
from permitloom.operators import leads, versions
from permitloom.operators.applicants import group_by_contact
from permitloom.plans.common import read_assigned, read_log, with_permit_columns
from permitloom.sources.history import History
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import (
    MergedTable,
    Outputs,
    materialize,
    run_concurrently,
)


class CurrentPermits:
    """The ``current_permits`` table, which holds the latest row for each permit number.

    Rows without a number are quarantined in ``unkeyed_permits``, and ``merged_rows`` tracks every
    processed row to prevent double counting. Both are read only up to the main table's last
    committed step, so an interrupted merge has no visible effect.
    """

    def __init__(self, outputs: Outputs):
        self.table = outputs.merged_table("current_permits", versions.current_permits)
        self._unkeyed = outputs.table("unkeyed_permits")
        self._merged = History(outputs, "merged_rows", "loaded_at")

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert permits, which may arrive in any order, skipping rows that are already merged."""
        step = self.table.next_step()
        new_df = self._merged.unseen(batch_df, ["record_id"], step)
        keyed_df = versions.with_permit_key(
            batch_df if new_df is batch_df else materialize(new_df)
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._merged.add(
                keyed_df.select("record_id", "loaded_at"), step, batch_df
            ),
            lambda: self._unkeyed.append(keyed_df.filter(F.isnull("permit_key")), step),
        )
        entries = versions.build_permit_entries(
            keyed_df.filter(F.isnotnull("permit_key"))
        )
        self.table.merge(entries, step, batch_df)

    def unkeyed(self) -> DataFrame:
        """Return the quarantined rows from all committed merges."""
        return self._unkeyed.read(before=self.table.next_step()).drop("permit_key")


def current_leads_table(outputs: Outputs) -> MergedTable:
    """Return the ``current_leads`` table, the merge target for ``versions.build_lead_entries``."""
    return outputs.merged_table("current_leads", versions.current_leads)


def permit_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split_day: str = "2024-01-01",
) -> DataFrame:
    """Upsert the latest row for each permit as corrected sheets arrive (see ``CurrentPermits``).

    The permits are merged in two batches: those loaded before ``split_day``, then the rest.
    """
    permits = Inputs(spark, input_dir).read("permits")
    current_permits = CurrentPermits(Outputs(spark, output_dir))
    is_before_split = F.col("loaded_at") < utc_midnight(split_day)
    current_permits.upsert(permits.filter(is_before_split))
    current_permits.upsert(permits.filter(~is_before_split))
    metadata_columns = (
        "permit_key",
        "record_id",
        "loaded_at",
        "first_loaded_at",
        "versions",
    )
    return current_permits.table.read().select(
        *metadata_columns, "area_name", "dwelling_info", "email", "mobile"
    )


def lead_state_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split_day: str = "2024-01-01",
) -> DataFrame:
    """Upsert each lead's latest known owner and names into the ``current_leads`` table.

    Records fetched on or after ``split_day`` are merged first, then the older ones as a backfill.
    """
    entries = versions.build_lead_entries(Inputs(spark, input_dir).read("lead_details"))
    table = current_leads_table(Outputs(spark, output_dir))
    is_recent = F.col("fetched_at") >= utc_midnight(split_day)
    table.merge(entries.filter(is_recent))
    table.merge(entries.filter(~is_recent))
    metadata_columns = ("lead_id", "fetch_id", "fetched_at", "first_fetched_at")
    return table.read().select(
        *metadata_columns, "owner_name", "owner_id", "first_name", "last_name"
    )


def permit_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the changed columns and any eligibility change for each permit revision."""
    return versions.find_revisions(Inputs(spark, input_dir).read("permits"))


def unsent_permits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the permits that still need a lead, so that reprocessing creates no duplicates.

    Writes them with all their columns to ``permits`` in the ``next_run`` subdirectory. List that
    directory first in the next run's inputs.
    """
    inputs = Inputs(spark, input_dir)
    permits = inputs.read("permits")
    lead_responses = read_log(inputs, "lead_responses")
    pending_permits = leads.find_permits_without_lead(
        permits, read_assigned(inputs), lead_responses
    )
    written_df = Outputs(spark, output_dir).write(
        "next_run/permits", with_permit_columns(pending_permits, inputs)
    )
    return written_df.select(pending_permits.columns)


def duplicate_leads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the permits for which duplicate rows or API calls created more than one lead."""
    inputs = Inputs(spark, input_dir)
    created_leads = leads.get_created_leads(read_log(inputs, "lead_responses"))
    return leads.find_permits_with_duplicate_leads(
        created_leads, inputs.read("permits")
    )


def applicant_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group each customer's permits by shared contact details, and count their assigned owners."""
    inputs = Inputs(spark, input_dir)
    return group_by_contact(inputs.read("permits"), read_assigned(inputs))

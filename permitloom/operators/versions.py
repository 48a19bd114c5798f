"""Deduplication and change tracking for corrected permits and re-fetched leads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.functions.text import permit_key
from permitloom.operators.leads import LOOKUP_ORDER, flatten_lead_details
from permitloom.operators.ordering import with_predecessor
from permitloom.operators.segments import is_eligible, qualifies
from permitloom.operators.skew import latest_per_key, lookup_join
from permitloom.sources.schemas import SHEET_COLUMNS, with_all_sheet_columns

VERSION_ORDER = ["loaded_at", "record_id"]


def with_permit_key(permits: DataFrame) -> DataFrame:
    """Add ``permit_key``, which is null for rows without a usable permit number."""
    conformed = with_all_sheet_columns(permits)
    return conformed.withColumn("permit_key", permit_key(F.col("permission_no")))


def build_permit_entries(keyed: DataFrame) -> DataFrame:
    """Convert keyed permits to the current-permits table schema, each with a version count of 1."""
    return keyed.withColumns(
        {"first_loaded_at": F.col("loaded_at"), "versions": F.lit(1).cast("bigint")}
    )


def current_permits(entries: DataFrame) -> DataFrame:
    """Deduplicate ``build_permit_entries`` output by key; the latest row fully replaces others."""
    return latest_per_key(
        entries,
        ["permit_key"],
        VERSION_ORDER,
        first_loaded_at=F.min("first_loaded_at"),
        versions=F.sum("versions"),
    )


def build_lead_entries(lead_details: DataFrame) -> DataFrame:
    """Convert fetched lead details to the current-leads table schema."""
    return flatten_lead_details(lead_details).withColumn(
        "first_fetched_at", F.col("fetched_at")
    )


def current_leads(entries: DataFrame) -> DataFrame:
    """Deduplicate ``build_lead_entries`` output, keeping the latest row for each lead."""
    first_fetched_at = F.min("first_fetched_at")
    return latest_per_key(
        entries, ["lead_id"], LOOKUP_ORDER, first_fetched_at=first_fetched_at
    )


def find_revisions(permits: DataFrame) -> DataFrame:
    """Report the changed columns and eligibility change for each permit version after the first."""
    keyed = with_permit_key(permits)
    content = F.struct("record_id", *SHEET_COLUMNS).alias("current")
    versions = keyed.filter(F.isnotnull("permit_key")).select(
        "permit_key", *VERSION_ORDER, content
    )
    order_by = [F.unix_micros("loaded_at"), F.col("record_id")]
    with_previous = with_predecessor(versions, "permit_key", order_by, "current")

    current = F.col("current")
    previous = F.col("previous")
    changed_columns = (
        F.when(~current[name].eqNullSafe(previous[name]), name)
        for name in SHEET_COLUMNS
    )
    eligibility_delta = _eligibility_flag(current) - _eligibility_flag(previous)
    return with_previous.filter(F.col("earlier_rows") > 0).select(
        "record_id",
        "permit_key",
        (F.col("earlier_rows") + 1).alias("version"),
        previous["record_id"].alias("previous_record_id"),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        F.get(F.lit(["lost", "same", "gained"]), eligibility_delta + 1).alias(
            "eligibility"
        ),
    )


def with_disposition_by_path(
    enriched_permits: DataFrame, previous_exports: DataFrame | None
) -> DataFrame:
    """Add ``disposition`` to rows from versioned sheets, deduplicating exports per file path.

    For each path, a permit is exported in the first version where it has an eligible row with a
    territory; in all later versions it is ``already_exported``. Rows from one path represent the
    same permit, with the same ``path_permit`` hash, if they share a permit key or, when the key is
    null, match on every sheet column.
    """
    row_json = F.to_json(F.array(*SHEET_COLUMNS))
    key = permit_key(F.col("permission_no"))
    dedup_key = F.to_json(F.array("file_path", key, F.when(key.isNull(), row_json)))
    keyed = enriched_permits.withColumn("path_permit", F.unhex(F.sha2(dedup_key, 256)))
    is_exportable = is_eligible() & F.isnotnull("territory")
    exportable = keyed.filter(is_exportable).select("path_permit", "version")
    if previous_exports is not None:
        exportable = exportable.union(previous_exports.select(exportable.columns))
    first_exports = exportable.groupBy("path_permit").agg(
        F.min("version").alias("exported_in")
    )
    disposition = (
        F.when(F.col("exported_in") < F.col("version"), "already_exported")
        .when(~is_eligible(), "ineligible")
        .when(F.isnull("territory"), "unmatched")
        .otherwise("exported")
    )
    joined = lookup_join(keyed, first_exports, ["path_permit"], row_id=["record_id"])
    return joined.withColumn("disposition", disposition).drop("exported_in")


def _eligibility_flag(record: Column) -> Column:
    return qualifies(record["dwelling_info"], record["nature"]).cast("int")

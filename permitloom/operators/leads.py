"""Lead outcomes derived from CRM responses and subsequent lead lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitloom.functions.text import or_empty, permit_key, trim
from permitloom.operators.responses import (
    HTTP_CREATED,
    ITEM_STATUS,
    explode_items,
    is_success,
    get_item_text,
    parse_responses,
)
from permitloom.operators.skew import earliest_per_key, latest_per_key, lookup_join

# Placeholders for values missing from CRM responses.
UNKNOWN = "Unknown"
NOT_SET = "Not set"

LOOKUP_ORDER = ["fetched_at", "fetch_id"]

_CREATION_ITEM = (
    f"{ITEM_STATUS}, details: struct<id: string, Created_By: struct<name: string>>"
)


def parse_lead_creations(lead_responses: DataFrame) -> DataFrame:
    """Return successful items of HTTP 201 responses, including duplicates. Supports streaming."""
    items = explode_items(
        lead_responses.filter(F.col("http_status") == HTTP_CREATED), _CREATION_ITEM
    )
    return items.filter(is_success(F.col("item"))).select(
        "call_id",
        "pos",
        "record_id",
        "sent_at",
        get_item_text("details.id").alias("lead_id"),
        get_item_text("details.Created_By.name").alias("created_by"),
    )


def get_created_leads(lead_responses: DataFrame) -> DataFrame:
    """Return the created leads, deduplicated. ``lead_id`` is null if the response omits it."""
    return parse_lead_creations(lead_responses).distinct()


def count_calls_per_permit(lead_responses: DataFrame) -> DataFrame:
    """Count ``lead_calls`` per sent ``record_id`` and set ``has_lead`` if any call succeeded."""
    return (
        parse_responses(lead_responses)
        .groupBy("record_id")
        .agg(
            F.count_distinct("call_id").alias("lead_calls"),
            F.bool_or(F.col("succeeded") > 0).alias("has_lead"),
        )
    )


def with_lead_calls(permits: DataFrame, lead_responses: DataFrame) -> DataFrame:
    """Add ``lead_calls`` and ``has_lead``, defaulting to 0 and false for unsent permits."""
    joined = permits.join(count_calls_per_permit(lead_responses), "record_id", "left")
    return joined.fillna({"lead_calls": 0, "has_lead": False})


def summarize_lead_creation(
    uploads: DataFrame, matched: DataFrame, lead_responses: DataFrame
) -> DataFrame:
    """Summarize lead creation per upload, using the latest call for each expected lead."""
    responses = parse_responses(lead_responses).select(
        "record_id", "sent_at", "call_id", "good", "succeeded"
    )
    latest_responses = latest_per_key(responses, ["record_id"], ["sent_at", "call_id"])
    totals = (
        matched.select("record_id", "upload_id")
        .join(latest_responses, "record_id", "left")
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("leads_due"),
            F.count_if("good").alias("leads_created"),
            F.count_if(F.col("succeeded") > 0).alias("leads_confirmed"),
            F.count_if(F.isnull("call_id")).alias("not_called"),
        )
    )
    per_upload = uploads.select("upload_id").join(totals, "upload_id", "left").fillna(0)
    return per_upload.withColumn(
        "all_confirmed", F.col("leads_confirmed") == F.col("leads_due")
    )


def get_latest_rejection_status(lead_responses: DataFrame) -> DataFrame:
    """Return ``rejected`` per record, from the first item of its latest response with items."""
    first_items = explode_items(lead_responses).filter(F.col("pos") == 0)
    statuses = first_items.select(
        "record_id",
        "sent_at",
        "call_id",
        (~is_success(F.col("item"))).alias("rejected"),
    )
    latest_statuses = latest_per_key(statuses, ["record_id"], ["sent_at", "call_id"])
    return latest_statuses.select("record_id", "rejected")


def flatten_lead_details(lead_details: DataFrame) -> DataFrame:
    """Flatten each lookup's ``owner`` struct into ``owner_name`` and ``owner_id``."""
    return lead_details.select(
        "lead_id",
        "fetch_id",
        "fetched_at",
        F.col("owner.name").alias("owner_name"),
        F.col("owner.id").alias("owner_id"),
        "first_name",
        "last_name",
    )


def with_first_seen_details(
    created_leads: DataFrame, lead_details: DataFrame
) -> DataFrame:
    """Enrich ``get_created_leads`` rows with the owner and names from their earliest lookup."""
    lookups = flatten_lead_details(lead_details).drop("owner_id")
    first_lookups = earliest_per_key(lookups, ["lead_id"], LOOKUP_ORDER)
    has_details = F.isnotnull("fetch_id")
    return lookup_join(
        created_leads, first_lookups, ["lead_id"], row_id=["call_id"]
    ).select(
        "call_id",
        "pos",
        "record_id",
        F.coalesce("lead_id", F.lit(UNKNOWN)).alias("lead_id"),
        F.coalesce("created_by", F.lit(UNKNOWN)).alias("created_by"),
        has_details.alias("details_found"),
        F.when(has_details, F.coalesce("owner_name", F.lit(UNKNOWN))).alias(
            "owner_name"
        ),
        F.when(has_details, F.coalesce("first_name", F.lit(NOT_SET))).alias(
            "first_name"
        ),
        F.when(has_details, F.coalesce("last_name", F.lit(NOT_SET))).alias("last_name"),
    )


def compare_owners(
    created_leads: DataFrame, assigned: DataFrame, lead_details: DataFrame
) -> DataFrame:
    """Count created leads by assigned owner and the CRM owner from their latest lookup."""
    lookups = flatten_lead_details(lead_details).select(
        "lead_id", "owner_name", *LOOKUP_ORDER
    )
    latest_lookups = latest_per_key(lookups, ["lead_id"], LOOKUP_ORDER)
    assigned_owners = assigned.select(
        "record_id", F.col("owner").alias("assigned_owner")
    )
    # Pre-aggregate by permit and CRM owner to avoid hot keys in the join to the assignments.
    crm_owner_counts = (
        lookup_join(created_leads, latest_lookups, ["lead_id"], row_id=["call_id"])
        .groupBy(
            "record_id", or_empty(F.lower(trim(F.col("owner_name")))).alias("crm_owner")
        )
        .count()
    )
    crm_owner = F.col("crm_owner")
    match_status = (
        F.when(crm_owner == "", "unknown")
        .when(crm_owner == F.lower("assigned_owner"), "same")
        .otherwise("different")
    )
    return (
        crm_owner_counts.join(assigned_owners, "record_id")
        .groupBy("assigned_owner", "crm_owner")
        .agg(F.sum("count").alias("leads"))
        .select("assigned_owner", "crm_owner", match_status.alias("verdict"), "leads")
    )


def find_permits_with_duplicate_leads(
    created_leads: DataFrame, permits: DataFrame
) -> DataFrame:
    """Return permit numbers with multiple created leads, selecting the earliest lead to keep."""
    permit_keys = permits.select(
        "record_id", "upload_id", permit_key(F.col("permission_no")).alias("permit_key")
    ).filter(F.isnotnull("permit_key"))
    leads_with_id = created_leads.filter(F.col("lead_id") != UNKNOWN)
    return (
        lookup_join(
            leads_with_id, permit_keys, ["record_id"], row_id=["call_id"], how="inner"
        )
        .groupBy("permit_key")
        .agg(
            F.count_distinct("lead_id").alias("leads"),
            F.count_distinct("record_id").alias("permit_rows"),
            F.count_distinct("upload_id").alias("uploads"),
            F.min_by("lead_id", F.struct("sent_at", "call_id", "pos")).alias(
                "keep_lead_id"
            ),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .filter(F.col("leads") > 1)
    )


def find_permits_without_lead(
    permits: DataFrame, assigned: DataFrame, lead_responses: DataFrame
) -> DataFrame:
    """Return the latest assigned row of each permit that has no lead for any of its rows.

    Rows are grouped by permit number; each row without one is treated as a separate permit.
    """
    permit_rows = permits.select(
        "record_id", "loaded_at", permit_key(F.col("permission_no")).alias("permit_key")
    ).join(assigned.select("record_id", "owner"), "record_id", "left")
    candidate = F.when(
        F.isnotnull("owner"), F.struct("loaded_at", "record_id", "owner")
    )
    return (
        with_lead_calls(permit_rows, lead_responses)
        .groupBy(
            "permit_key",
            F.when(F.isnull("permit_key"), F.col("record_id")).alias("alone"),
        )
        .agg(
            F.max(candidate).alias("latest"),
            F.bool_or("has_lead").alias("done"),
            F.sum("lead_calls").alias("earlier_calls"),
        )
        .filter(F.isnotnull("latest") & ~F.col("done"))
        .select("latest.record_id", "permit_key", "latest.owner", "earlier_calls")
    )

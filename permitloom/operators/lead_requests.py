"""Process lists of leads that are posted as JSON rather than uploaded as sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitloom.functions.contacts import contact_keys, looks_like_email
from permitloom.functions.dates import utc_day
from permitloom.functions.text import clean, or_empty
from permitloom.operators.batches import BATCH_SIZE, batch_number
from permitloom.operators.delivery import is_in_doubt
from permitloom.operators.payloads import LEAD_TRIGGERS, build_batch_payload
from permitloom.operators.responses import parse_responses
from permitloom.operators.skew import earliest_per_key, latest_per_key, lookup_join
from permitloom.operators.uploads import status_code
from permitloom.sources.json_bodies import restore_key_order, parse_json_body
from permitloom.sources.outputs import materialize

# The JSON fields of a posted lead.
POSTED_FIELDS = ("Lead_Name", "Company", "Email", "Phone", "Lead_Source")
# The documented error messages for invalid requests.
NOT_A_LIST_MESSAGE = "Leads should be in list format."
EMPTY_LIST_MESSAGE = "The list you provided is empty. Please ensure it is not empty."

_LEAD_SCHEMA = ", ".join(f"{field}: string" for field in POSTED_FIELDS)
REQUEST_SCHEMA = f"struct<leads: array<struct<{_LEAD_SCHEMA}>>>"
LEAD_KEY = ["request_id", "pos"]
BATCH_KEY = ["request_id", "batch_no"]


def validate_requests(lead_requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``leads``, ``outcome``, ``lead_count`` and the response."""
    leads = F.col("document.leads")
    outcome = F.col("outcome")
    validation_error = (
        F.when(F.isnull("document"), "malformed")
        .when(leads.isNull(), "not_list")
        .when(F.array_size(leads) == 0, "empty_list")
    )
    message = F.when(outcome == "empty_list", EMPTY_LIST_MESSAGE).when(
        outcome != "valid", NOT_A_LIST_MESSAGE
    )
    return (
        parse_json_body(lead_requests.distinct(), REQUEST_SCHEMA)
        .withColumn("outcome", validation_error.otherwise("valid"))
        .withColumns(
            {
                "leads": leads,
                "lead_count": F.coalesce(F.array_size(leads), F.lit(0)),
                "status_code": status_code(outcome == "valid"),
                "message": message,
            }
        )
        .drop("document")
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the invalid requests with their raw body and rejection reason."""
    return validated.filter(F.col("outcome") != "valid").drop("leads", "lead_count")


def posted_leads(validated: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Explode each request into one row per lead; non-object elements have null fields."""
    # An inner explode would add a filter on the array, which parses every body again.
    exploded = validated.select("*", F.posexplode_outer("leads").alias("pos", "lead"))
    return exploded.filter(F.isnotnull("pos")).select(
        *LEAD_KEY,
        batch_number(F.col("pos"), batch_size).alias("batch_no"),
        "received_at",
        *(
            restore_key_order(F.col("lead")[field], "leads", field).alias(field.lower())
            for field in POSTED_FIELDS
        ),
    )


def request_batches(validated: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch each request's leads into CRM payloads, with the number of ``leads`` in each."""
    batches = posted_leads(validated, batch_size).groupBy(BATCH_KEY)
    return batches.agg(
        F.count("*").alias("leads"), build_batch_payload(POSTED_FIELDS, LEAD_TRIGGERS)
    )


def get_delivery_results(
    validated: DataFrame, batches: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each request's result, using the latest response to each of its ``request_batches``.

    An invalid request keeps its ``outcome`` and status 400. A valid one is ``created`` (200) if the
    CRM accepted all its leads, ``partly_created`` (200) if only some, and otherwise ``failed``
    (500).
    """
    parsed = parse_responses(responses.withColumn("doubtful", is_in_doubt()))
    attempts = parsed.select(*BATCH_KEY, "call_id", "succeeded", "doubtful")
    counts = (
        batches.join(
            latest_per_key(attempts, BATCH_KEY, ["call_id"]), BATCH_KEY, "left"
        )
        .groupBy("request_id")
        .agg(
            F.count("*").alias("batches"),
            F.sum(F.least(F.coalesce("succeeded", F.lit(0)), "leads")).alias("created"),
            F.sum(F.when(F.col("doubtful"), F.col("leads"))).alias("in_doubt"),
        )
    )
    created = F.col("created")
    is_invalid = F.col("outcome") != "valid"
    outcome = F.when(created == 0, "failed").when(
        created < F.col("lead_count"), "partly_created"
    )
    delivery_columns = {
        "outcome": outcome.otherwise("created"),
        "status_code": F.when(created > 0, 200).otherwise(500),
        "message": F.format_string(
            "The CRM created %d of %d leads.", created, "lead_count"
        ),
    }
    return (
        validated.join(counts, "request_id", "left")
        .fillna(0)
        .select(
            "request_id",
            *(
                F.when(is_invalid, F.col(name)).otherwise(value).alias(name)
                for name, value in delivery_columns.items()
            ),
            "lead_count",
            "batches",
            "created",
            (F.col("lead_count") - created - F.col("in_doubt")).alias("failed"),
            "in_doubt",
        )
    )


def count_daily_leads(leads: DataFrame) -> DataFrame:
    """Count ``posted_leads``, their requests and their usable emails by UTC day and source."""
    return leads.groupBy(
        utc_day(F.col("received_at")).alias("day"),
        F.lower(or_empty(clean(F.col("lead_source")))).alias("source"),
    ).agg(
        F.count("*").alias("leads"),
        F.count_distinct("request_id").alias("requests"),
        F.count_if(looks_like_email(F.col("email"))).alias("with_email"),
    )


def match_leads_to_permits(
    leads: DataFrame, permits: DataFrame, assigned: DataFrame
) -> DataFrame:
    """Match each of the ``posted_leads`` to the latest permit by email, falling back to phone.

    Permits are deduplicated by contact first, so a common contact causes no join fan-out.
    """
    permit_contact = F.explode(contact_keys(F.col("email"), F.col("mobile")))
    contacts = permits.select(
        "record_id", "loaded_at", permit_contact.alias("contact")
    ).dropna()
    latest_permits = latest_per_key(
        contacts, ["contact"], ["loaded_at", "record_id"], permit_rows=F.count("*")
    )
    lead_contact = F.posexplode(contact_keys(F.col("email"), F.col("phone")))
    candidates = leads.select(*LEAD_KEY, lead_contact.alias("preference", "contact"))
    joined = lookup_join(
        candidates, latest_permits, ["contact"], row_id=["request_id"]
    ).select(
        *LEAD_KEY,
        F.isnull("record_id").alias("missed"),
        "preference",
        "permit_rows",
        "record_id",
    )
    best_matches = materialize(
        earliest_per_key(joined, LEAD_KEY, ["missed", "preference"])
    )
    matched_by = F.when(F.col("missed"), "none").when(F.col("preference") == 0, "email")
    owners = assigned.select("record_id", "owner")
    return lookup_join(
        best_matches, owners, ["record_id"], row_id=["request_id"]
    ).select(
        *LEAD_KEY,
        matched_by.otherwise("phone").alias("matched_by"),
        F.coalesce("permit_rows", F.lit(0)).alias("permit_rows"),
        "record_id",
        "owner",
    )

"""Build updates to existing CRM leads from permits that were resubmitted with corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.operators.crm_shapes import LEAD_FIELDS, NO_ARCHITECT_PHONE
from permitloom.operators.leads import UNKNOWN
from permitloom.operators.payloads import build_update_payload
from permitloom.operators.skew import lookup_join
from permitloom.operators.versions import VERSION_ORDER, with_permit_key


def get_sent_permits(creations: DataFrame) -> DataFrame:
    """Return the latest ``sent_record_id`` per known lead id in ``parse_lead_creations`` output."""
    identified = creations.filter(F.col("lead_id") != UNKNOWN)
    return identified.groupBy("lead_id").agg(
        F.max_by("record_id", "call_id").alias("sent_record_id")
    )


def find_later_versions(permits: DataFrame, valid_uploads: DataFrame) -> DataFrame:
    """Map each row (``sent_record_id``) to its latest version in a valid upload, if newer."""
    versions = with_permit_key(permits).filter(F.isnotnull("permit_key"))
    row_version = F.struct(*VERSION_ORDER).alias("own")
    versions = versions.select("record_id", "upload_id", "permit_key", row_version)
    join_kwargs = {"row_id": ["record_id"]}
    valid = lookup_join(
        versions, valid_uploads, ["upload_id"], how="left_semi", **join_kwargs
    )
    latest = valid.groupBy("permit_key").agg(F.max("own").alias("latest"))
    return (
        lookup_join(versions, latest, ["permit_key"], how="inner", **join_kwargs)
        .filter(F.col("latest") > F.col("own"))
        .select(F.col("record_id").alias("sent_record_id"), "latest.record_id")
    )


def find_changed_leads(sent: DataFrame, corrected: DataFrame) -> DataFrame:
    """Diff the sent and corrected ``lead_records`` by ``record_id``, dropping unchanged rows.

    ``changes`` holds the new value of each changed field and null for the others, and
    ``changed_fields`` lists their names. Blank and "Not Provided" values do not count as changes.
    """
    columns = [field.lower() for field in LEAD_FIELDS]
    old, new = F.col("old"), F.col("new")

    def diff_field(name: str) -> Column:
        is_provided = new[name].cast("string") != NO_ARCHITECT_PHONE
        return F.when(is_provided & ~new[name].eqNullSafe(old[name]), new[name]).alias(
            name
        )

    changed_names = (
        F.when(F.isnotnull(f"changes.{name}"), name) for name in sorted(columns)
    )
    return (
        sent.select("record_id", F.struct(*columns).alias("old"))
        .join(
            corrected.select("record_id", F.struct(*columns).alias("new")), "record_id"
        )
        .select("record_id", F.struct(*map(diff_field, columns)).alias("changes"))
        .withColumn("changed_fields", F.concat_ws(",", *changed_names))
        .filter(F.col("changed_fields") != "")
    )


def with_update_payload(changed_leads: DataFrame) -> DataFrame:
    """Convert the ``changes`` of each ``lead_id`` into an update payload."""
    changes = {field: F.col("changes")[field.lower()] for field in LEAD_FIELDS}
    return changed_leads.select(
        "*", build_update_payload(F.col("lead_id"), changes)
    ).drop("changes")

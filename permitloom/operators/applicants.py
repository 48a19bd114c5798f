"""Entity resolution: identify permits that belong to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitloom.functions.contacts import contact_keys
from permitloom.operators.components import connected_components
from permitloom.operators.skew import broadcast_if_small, lookup_join
from permitloom.sources.outputs import materialize


def group_by_contact(permits: DataFrame, assignments: DataFrame) -> DataFrame:
    """Group permits that are transitively connected by shared email addresses or phone numbers.

    Each permit gets its ``group_id``, ``group_size`` and the group's count of distinct ``owners``.
    """
    components = connected_components(_build_contact_edges(permits))
    members = materialize(
        permits.select("record_id")
        .join(assignments.select("record_id", "owner"), "record_id", "left")
        .join(
            broadcast_if_small(components.toDF("record_id", "component")),
            "record_id",
            "left",
        )
    )
    linked = members.filter(F.isnotnull("component"))
    groups = linked.groupBy("component").agg(
        F.min("record_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("owner").alias("owners"),
    )
    singletons = members.filter(F.isnull("component")).select(
        "record_id",
        F.col("record_id").alias("group_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.isnotnull("owner").cast("bigint").alias("owners"),
    )
    grouped = lookup_join(linked, groups, ["component"], row_id=["record_id"])
    return grouped.select(singletons.columns).unionByName(singletons)


def _build_contact_edges(permits: DataFrame) -> DataFrame:
    """Link each permit to the lowest ``record_id`` with the same contact.

    This avoids generating all pairs of permits for a frequently used contact.
    """
    contact = F.explode(contact_keys(F.col("email"), F.col("mobile"))).alias("contact")
    permit_contacts = materialize(permits.select("record_id", contact).dropna())
    shared_contacts = materialize(
        permit_contacts.groupBy("contact")
        .agg(F.min("record_id").alias("first_user"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
        .drop("count")
    )
    edges = lookup_join(
        permit_contacts, shared_contacts, ["contact"], row_id=["record_id"], how="inner"
    )
    return edges.select("first_user", "record_id").toDF("a", "b")

"""Operations on the territory map, which assigns areas to salespeople.

A *territory* is a list of owners, written ``'A / B'``. Each position in the list is a *seat*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.functions.text import area_key, is_blank, trim
from permitloom.operators.segments import is_eligible
from permitloom.operators.skew import earliest_per_key, lookup_join
from permitloom.sources.schemas import require_columns

SEPARATOR = " / "


def people(owner_text: Column) -> Column:
    """Split a slash-separated owner list into trimmed names, preserving their order."""
    return F.transform(F.split(owner_text, "/"), trim)


def normalize_territory(owner_text: Column) -> Column:
    """Return the canonical territory string for a map entry's owner list."""
    return F.array_join(people(owner_text), SEPARATOR)


def normalize_territory_or_null(owner_text: Column) -> Column:
    """Return an edit's canonical territory, or null for a blank owner, which removes the area."""
    return F.when(~is_blank(owner_text), normalize_territory(owner_text))


def is_shared(territory: Column) -> Column:
    """Return whether the territory has more than one seat."""
    return territory.contains("/")


def seat_count(territory: Column) -> Column:
    """Return the number of seats in the territory."""
    return F.array_size(F.split(territory, "/"))


def get_seat_owner(territory: Column, seat: Column) -> Column:
    """Return the owner at the given 1-based seat index."""
    return F.split_part(territory, F.lit(SEPARATOR), seat)


def normalize_map_entries(territories: DataFrame) -> DataFrame:
    """Normalize every map entry to ``priority``, ``area_key`` and ``territory``."""
    return territories.select(
        "priority",
        area_key(F.col("area")).alias("area_key"),
        normalize_territory(F.col("owner")).alias("territory"),
    )


def area_lookup(territories: DataFrame) -> DataFrame:
    """Deduplicate the map by ``area_key``, keeping the first entry and dropping empty keys."""
    # Spark would propagate a filter on '' across joins and compute every permit's key twice.
    entries = normalize_map_entries(territories).withColumn(
        "area_key", F.nullif("area_key", F.lit(""))
    )
    return earliest_per_key(
        entries.filter(F.isnotnull("area_key")), ["area_key"], ["priority"]
    )


def match_areas(permits: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Add ``area_key`` to the permits and join them to their ``territory``."""
    require_columns(permits, ["area_name"])
    keyed = permits.withColumn("area_key", area_key(F.col("area_name")))
    territories = lookup.select("area_key", "territory")
    return lookup_join(keyed, territories, ["area_key"], row_id=["record_id"], how=how)


def audit_entries(
    territories: DataFrame, lookup: DataFrame, permits: DataFrame
) -> DataFrame:
    """Compare each map entry with its key's effective entry, and count the permits it matches."""
    effective_entries = lookup.select(
        "area_key",
        F.col("priority").alias("winning_priority"),
        F.col("territory").alias("winning_territory"),
    )
    # Pre-aggregate by area name so the key is computed once per distinct name, not per permit.
    area_name_counts = permits.groupBy("area_name").agg(
        F.count("*").alias("permits"),
        F.count_if(is_eligible()).alias("eligible_permits"),
    )
    keyed = area_name_counts.withColumn("area_key", area_key(F.col("area_name")))
    match_counts = (
        lookup_join(
            keyed, effective_entries, ["area_key"], row_id=["area_name"], how="inner"
        )
        .groupBy(F.col("winning_priority").alias("priority"))
        .agg(
            F.sum("permits").alias("permits"),
            F.sum("eligible_permits").alias("eligible_permits"),
            F.count("*").alias("spellings"),
        )
    )
    state = (
        F.when(F.col("area_key") == "", "empty")
        .when(F.col("priority") == F.col("winning_priority"), "winner")
        .when(F.col("territory") == F.col("winning_territory"), "redundant")
        .otherwise("conflict")
    )
    count_columns = ["permits", "eligible_permits", "spellings"]
    return (
        lookup_join(
            normalize_map_entries(territories),
            effective_entries,
            ["area_key"],
            row_id=["priority"],
        )
        .join(match_counts, "priority", "left")
        .fillna(0, count_columns)
        .withColumn("state", state)
        .select(
            "priority",
            "area_key",
            "territory",
            "state",
            "winning_priority",
            *count_columns
        )
    )

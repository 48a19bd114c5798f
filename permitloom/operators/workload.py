"""Metrics on the distribution of assigned permits across salespeople.

Rankings and totals across owners run on data already aggregated to one row per owner, so their
input size is bounded by the territory map.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitloom.functions.dates import format_month, utc_day, utc_month
from permitloom.functions.numbers import first_number, parse_dwelling_units
from permitloom.functions.text import or_empty
from permitloom.operators.assignment import rows_per_owner
from permitloom.operators.territories import (
    is_shared,
    people,
    get_seat_owner,
    seat_count,
)

PERCENTILES = (50, 90, 99)
# The inverse of the maximum relative rank error of an approximate percentile.
PERCENTILE_ACCURACY = 1000


def count_leads_per_seat(matched: DataFrame) -> DataFrame:
    """Compute ``leads`` per territory and ``seat`` from row counts alone, avoiding a sort."""
    territory = F.col("territory")
    seat = F.col("seat")
    seats = F.col("seats")
    return (
        matched.groupBy("upload_id", "territory")
        .count()
        .withColumn("seats", seat_count(territory))
        .withColumn("seat", F.explode(F.sequence(F.lit(1), seats)))
        .groupBy("territory", "seats", "seat")
        .agg(F.sum(rows_per_owner(seat, F.col("count"), seats)).alias("leads"))
        .withColumn("owner", get_seat_owner(territory, seat))
    )


def rank_owners(matched: DataFrame) -> DataFrame:
    """Rank owners by lead count and compute each owner's share of all leads."""
    shared_leads = F.when(F.col("seats") > 1, F.col("leads")).otherwise(0)
    counts = (
        count_leads_per_seat(matched)
        .groupBy("owner")
        .agg(F.sum("leads").alias("leads"), F.sum(shared_leads).alias("shared_leads"))
        .filter(F.col("leads") > 0)
    )
    rank_window = Window.orderBy(F.desc("leads"), "owner")
    global_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "share": F.col("leads") / F.sum("leads").over(global_window),
            "place": F.row_number().over(rank_window),
        }
    )


def measure_split_fairness(matched: DataFrame) -> DataFrame:
    """Compare each shared seat's lead count with an even split of all uploads combined."""
    total = F.sum("leads").over(Window.partitionBy("territory"))
    return count_leads_per_seat(matched.filter(is_shared(F.col("territory")))).select(
        "territory",
        "seat",
        "owner",
        "leads",
        (total / F.col("seats")).alias("even_share"),
        (F.col("leads") - rows_per_owner(F.col("seat"), total, F.col("seats"))).alias(
            "surplus"
        ),
    )


def find_owners_without_id(
    territories: DataFrame, owner_ids: DataFrame, matched: DataFrame
) -> DataFrame:
    """Return the owners in the map who have no CRM user ID, with their entry and lead counts."""
    map_owners = territories.select(
        F.explode(F.array_distinct(people(F.col("owner")))).alias("owner")
    )
    crm_ids = owner_ids.select("owner", or_empty(F.col("owner_id")).alias("owner_id"))
    lead_counts = (
        count_leads_per_seat(matched)
        .groupBy("owner")
        .agg(F.sum("leads").alias("leads"))
    )
    problem = F.when(F.isnull("owner_id"), "not_listed").when(
        F.col("owner_id") == "", "no_id"
    )
    return (
        map_owners.groupBy("owner")
        .agg(F.count("*").alias("entries"))
        .join(crm_ids, "owner", "left")
        .select("owner", problem.alias("problem"), "entries")
        .filter(F.isnotnull("problem"))
        .join(lead_counts, "owner", "left")
        .fillna(0)
    )


def compute_monthly_workload(assigned: DataFrame) -> DataFrame:
    """Aggregate leads, dwelling units and distinct areas per owner and month.

    Covers every month from the earliest to the latest lead across all owners, zero-filling gaps.
    """
    metrics = {
        "leads": F.count("*"),
        "units": F.sum("units"),
        "areas": F.count_distinct("area_key"),
    }
    month = F.trunc(utc_day(F.col("loaded_at")), "month").alias("month")
    metrics_by_owner = (
        assigned.withColumn("units", parse_dwelling_units(F.col("dwelling_info")))
        .groupBy("owner", month)
        .agg(
            F.struct(*(expr.alias(name) for name, expr in metrics.items())).alias(
                "figures"
            )
        )
        .groupBy("owner")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "figures"))).alias(
                "calendar"
            ),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )
    global_window = Window.partitionBy()
    month_bounds = {
        "first_month": F.min("first_month").over(global_window),
        "last_month": F.max("last_month").over(global_window),
    }
    month_offsets = F.sequence(
        F.lit(0), F.months_between("last_month", "first_month").cast("int")
    )
    month_metrics = F.try_element_at("calendar", "month")
    owner_window = Window.partitionBy("owner").orderBy("month")
    return (
        metrics_by_owner.withColumns(month_bounds)
        .withColumn("month_no", F.explode(month_offsets))
        .withColumn("month", F.add_months("first_month", "month_no"))
        .select(
            "owner",
            format_month(F.col("month")).alias("month"),
            *(
                F.coalesce(month_metrics[name], F.lit(0)).alias(name)
                for name in metrics
            ),
        )
        .withColumn("lead_change", F.col("leads") - F.lag("leads").over(owner_window))
        .withColumn("leads_to_date", F.sum("leads").over(owner_window))
    )


def get_largest_projects(assigned: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` projects by dwelling units for each owner and month."""
    rank_window = Window.partitionBy("owner", "month").orderBy(
        F.desc("units"), "record_id"
    )
    projects = assigned.withColumns(
        {
            "units": parse_dwelling_units(F.col("dwelling_info")),
            "month": utc_month(F.col("loaded_at")),
        }
    )
    # Spark also applies the limit before the shuffle, so no task receives a full owner-month group.
    return (
        projects.withColumn("place", F.row_number().over(rank_window))
        .filter((F.col("place") <= top_n) & F.isnotnull("units"))
        .select(
            "owner",
            "month",
            "place",
            "record_id",
            "units",
            "applicant_name",
            "area_name",
        )
    )


def estimate_size_percentiles(assigned: DataFrame) -> DataFrame:
    """Compute approximate percentiles of dwelling units and floor area for each owner's leads."""
    sizes = assigned.select(
        "owner",
        first_number(F.col("dwelling_info")).alias("units"),
        first_number(F.col("square_feet")).alias("square_feet"),
    )
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    estimates_by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    return (
        sizes.unpivot("owner", ["units", "square_feet"], "measure", "value")
        .filter(F.col("value") > 0)
        .groupBy("owner", "measure")
        .agg(
            F.count("*").alias("observations"),
            F.percentile_approx("value", quantiles, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select("owner", "measure", "percentile", "observations", "estimate")
    )

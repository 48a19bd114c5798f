"""Jobs that report on areas without a sales owner and try to match them to a territory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.operators import area_spellings, unmatched
from permitloom.operators.assignment import lookup_territories, unmatched_permits
from permitloom.plans.common import read_permits_and_lookup
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs, materialize, run_concurrently


def unmatched_area_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an alert for each upload that has eligible permits with no matching owner.

    Writes ``unmatched_alerts``, plus the permits with all their columns to ``unmatched_permits``.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    permits, lookup = read_permits_and_lookup(inputs)
    alerts = unmatched.build_upload_alerts(
        lookup_territories(permits, lookup), inputs.read("uploads")
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: outputs.write("unmatched_alerts", alerts),
        lambda: outputs.write("unmatched_permits", unmatched_permits(permits, lookup)),
    )
    return written_df


def unmatched_area_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every area spelling with no matching owner, as a worklist for updating the map."""
    return unmatched.spellings(
        unmatched_permits(*read_permits_and_lookup(Inputs(spark, input_dir)))
    )


def approx_unmatched_areas(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct unmatched spellings, per month and overall.

    Writes ``unmatched_area_sketches``, from which ``unmatched.estimate_distinct_overall`` can
    compute the estimate for any range of months without rescanning the permits.
    """
    unmatched_df = unmatched_permits(*read_permits_and_lookup(Inputs(spark, input_dir)))
    outputs = Outputs(spark, output_dir)
    sketches = outputs.write(
        "unmatched_area_sketches", unmatched.build_monthly_sketches(unmatched_df)
    )
    return unmatched.estimate_distinct_per_month(sketches).unionByName(
        unmatched.estimate_distinct_overall(sketches)
    )


def frequent_unmatched_areas(
    spark: SparkSession,
    input_dir: str,
    *,
    share: float = 0.005,
    tolerance: float = 0.001
) -> DataFrame:
    """Find the most frequent unmatched areas (heavy hitters) without counting every rare key."""
    unmatched_df = unmatched_permits(*read_permits_and_lookup(Inputs(spark, input_dir)))
    return unmatched.find_frequent_keys(unmatched_df, share, tolerance)


def fuzzy_area_match(
    spark: SparkSession, input_dir: str, *, threshold: float = 85
) -> DataFrame:
    """Suggest a territory for each misspelt area by fuzzy matching it against the area lookup."""
    permits, lookup = read_permits_and_lookup(Inputs(spark, input_dir))
    rows_per_key = F.count("*").alias("unmatched_rows")
    key_counts = materialize(
        unmatched_permits(permits, lookup).groupBy("area_key").agg(rows_per_key)
    )
    non_empty_keys = key_counts.filter(F.col("area_key") != "")
    return area_spellings.fuzzy_match_area_keys(non_empty_keys, lookup, threshold)


def area_from_address(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer a territory for unmatched permits whose site address contains a known area."""
    permits, lookup = read_permits_and_lookup(Inputs(spark, input_dir))
    return area_spellings.find_area_keys_in_address(
        unmatched_permits(permits, lookup), lookup
    )


def area_spelling_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster the spelling variants of each area so that they can be added to the map."""
    return area_spellings.cluster_spellings(
        *read_permits_and_lookup(Inputs(spark, input_dir))
    )

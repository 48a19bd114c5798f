"""Jobs that report on sales owners and their leads."""

from pyspark.sql import DataFrame, SparkSession

from permitloom.operators import workload
from permitloom.operators.assignment import get_matched_permits
from permitloom.plans.common import read_permits_and_lookup, read_assigned
from permitloom.sources.inputs import Inputs


def owner_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank owners by the number of permits assigned to them."""
    return workload.rank_owners(
        get_matched_permits(*read_permits_and_lookup(Inputs(spark, input_dir)))
    )


def owners_without_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find territory owners with no CRM user ID, whose leads are exported without an owner."""
    inputs = Inputs(spark, input_dir)
    matched_permits = get_matched_permits(*read_permits_and_lookup(inputs))
    return workload.find_owners_without_id(
        inputs.read("territories"), inputs.read("owner_ids"), matched_permits
    )


def shared_split_fairness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much per-sheet splits favour the owners listed first in a shared territory."""
    return workload.measure_split_fairness(
        get_matched_permits(*read_permits_and_lookup(Inputs(spark, input_dir)))
    )


def owner_monthly_workload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each owner's monthly leads and dwelling units, with lead deltas and running totals."""
    return workload.compute_monthly_workload(read_assigned(Inputs(spark, input_dir)))


def largest_leads_per_owner(
    spark: SparkSession, input_dir: str, *, per_month: int = 10
) -> DataFrame:
    """Build a monthly call list of each owner's largest projects."""
    return workload.get_largest_projects(
        read_assigned(Inputs(spark, input_dir)), per_month
    )


def approx_lead_size_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of project size for each owner's leads."""
    return workload.estimate_size_percentiles(read_assigned(Inputs(spark, input_dir)))

"""Jobs that show the results of applying the cleaning rules to permit fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.functions import dates
from permitloom.functions.names import lead_name
from permitloom.functions.text import or_empty
from permitloom.operators.crm_shapes import contact_columns, with_unit_metrics
from permitloom.operators.profiling import profile_monthly_completeness
from permitloom.operators.skew import repartition_if_small
from permitloom.plans.common import read_assigned
from permitloom.sources.inputs import Inputs


def unit_figures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive dwelling units, bathrooms and floor area from the free-text size fields."""
    return with_unit_metrics(Inputs(spark, input_dir).read("permits")).select(
        "record_id",
        "dwelling_digits",
        "square_feet_digits",
        "units",
        "bathrooms",
        "estimated_square_feet",
    )


def contact_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean the email, phone and architect fields for both the CRM record and lead schemas."""
    cleaned_columns = (
        or_empty(column).alias(name) for name, column in contact_columns().items()
    )
    return (
        Inputs(spark, input_dir).read("permits").select("record_id", *cleaned_columns)
    )


def lead_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each lead's applicant name, using the owner's for blanks and long company names."""
    name_struct = lead_name(F.col("applicant_name"), F.col("owner")).alias("name")
    names_df = read_assigned(Inputs(spark, input_dir)).select("record_id", name_struct)
    return names_df.select("record_id", "name.*")


def permit_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the three date fields to CRM formats, passing through unparseable values."""
    permits = Inputs(spark, input_dir).read("permits")
    return permits.select(
        "record_id",
        dates.creation_time(F.col("creation_time")).alias("creation_time"),
        dates.permit_date(F.col("permit_date")).alias("date_of_permit"),
        dates.application_date(F.col("application_date")).alias("date_of_application"),
    )


def field_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every sheet column by month, counting nulls, blanks and null tokens separately."""
    permits = Inputs(spark, input_dir).read("permits")
    return profile_monthly_completeness(repartition_if_small(permits))

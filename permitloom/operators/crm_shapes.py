"""Map permits to the two schemas the CRM accepts.

A *permit record* always includes every field, as a string. A *lead* omits blank fields and has
numeric counts. The two apply different cleaning rules to the same source columns. Each output
column is the lowercased name of its CRM field.

Both projections are too large for the JVM to compile as one method. Because each contains a lambda,
Spark excludes it from whole-stage code generation and splits it into smaller methods.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.functions import contacts, dates
from permitloom.functions.arrays import evaluate_once
from permitloom.functions.names import lead_name
from permitloom.functions.numbers import (
    BATHROOMS_PER_UNIT,
    SQUARE_FEET_PER_UNIT,
    first_digits,
    first_number,
)
from permitloom.functions.text import blank_to_null, clean, or_empty, trim
from permitloom.operators.skew import lookup_join
from permitloom.sources.schemas import with_all_sheet_columns

# The CRM's field names for a permit record and for a lead.
RECORD_FIELDS = (
    "Name",
    "Lead_Owner",
    "Email",
    "Mobile_Number",
    "Date_of_Permit",
    "Lead_Name",
    "Nature_of_Developments",
    "Dwelling_Unit_Info",
    "Reference",
    "Company_Name",
    "Architect",
    "Plan_Permission",
    "Applicant_Address",
    "Future_Project",
    "Creation_Time",
    "Which_Brand_Looking_for",
    "How_Much_Square_Feet",
    "Area_Name",
    "Site_Address",
    "No_of_bathrooms",
    "Lead_Source",
)
LEAD_FIELDS = (
    "Owner",
    "Planning_Permission_No",
    "Email",
    "Phone",
    "Company",
    "First_Name",
    "Last_Name",
    "Nature_of_Development",
    "Area_Name",
    "Site_Address",
    "Reference",
    "Architect_Name",
    "Architect_Phone",
    "Lead_Source",
    "How_Much_Square_Feet",
    "Billing_Area",
    "No_of_Bathrooms",
    "No_of_Units",
    "Which_Brand_Looking_for",
    "Future_Projects",
    "Date_of_Permit",
    "Date_of_Application",
)
# Fixed field values that the CRM's picklists and views expect.
LEAD_SOURCE = "Digital Leads"
LEAD_REFERENCE = "Digital Lead"
NO_FUTURE_PROJECTS = "-None-"
NO_ARCHITECT_PHONE = "Not Provided"
# Used in fallback record names. Passed in rather than read from the clock for deterministic reruns.
DEFAULT_RUN_STAMP = "20250101000000"

_LINEAGE_COLUMNS = ("record_id", "upload_id", "batch_no", "pos", "origin")


def with_unit_metrics(permits: DataFrame) -> DataFrame:
    """Add the digits extracted from both size columns, ``units`` and its derived metrics."""
    return permits.withColumns(
        {
            "dwelling_digits": first_digits(F.col("dwelling_info")),
            "square_feet_digits": first_digits(F.col("square_feet")),
            "units": first_number(F.col("dwelling_info")),
        }
    ).withColumns(
        {
            "bathrooms": F.col("units") * BATHROOMS_PER_UNIT,
            "estimated_square_feet": F.col("units") * SQUARE_FEET_PER_UNIT,
        }
    )


def contact_columns() -> dict[str, Column]:
    """Return a permit's email, phone and architect columns, cleaned by each schema's rules."""
    email, mobile = F.col("email"), F.col("mobile")
    return {
        "record_email": contacts.checked_email(email),
        "record_mobile": contacts.dialable_number(mobile),
        "lead_email": clean(email),
        "lead_phone": clean(mobile),
        "architect_text": _architect_text(),
    }


def permit_records(
    assigned: DataFrame, owner_ids: DataFrame, run_stamp: str = DEFAULT_RUN_STAMP
) -> DataFrame:
    """Build a permit record for each assigned permit, preceded by any lineage columns.

    Falls back to the owner's name if the owner has no CRM user id.
    """
    applicant = F.col("applicant_name")
    company = F.col("company_name")
    names = F.transform(
        F.filter(F.array(applicant, company), lambda name: name != ""), trim
    )
    owner_id = F.col("owner_id")
    fields = {
        "name": F.coalesce(F.get(names, 0), F.lit(f"Record_{run_stamp}")),
        "lead_owner": F.when(owner_id != "", owner_id).otherwise(F.col("owner")),
        "email": contacts.checked_email(F.col("email")),
        "mobile_number": contacts.dialable_number(F.col("mobile")),
        "date_of_permit": trim(F.col("permit_date")),
        "lead_name": trim(applicant),
        "nature_of_developments": trim(F.col("nature")),
        "dwelling_unit_info": F.col("dwelling_digits"),
        "reference": trim(F.col("reference")),
        "company_name": trim(company),
        "architect": trim(F.col("architect_name")),
        "plan_permission": trim(F.col("permission_no")),
        "applicant_address": trim(F.col("applicant_address")),
        "future_project": trim(F.col("future_projects")),
        "creation_time": dates.creation_time(F.col("creation_time")),
        "which_brand_looking_for": trim(F.col("brand")),
        "how_much_square_feet": F.col("square_feet_digits"),
        "area_name": trim(F.col("area_name")),
        "site_address": trim(F.col("site_address")),
        "no_of_bathrooms": F.col("bathrooms").cast("string"),
        "lead_source": F.lit(LEAD_SOURCE),
    }
    return _prepare_permits(assigned, owner_ids).select(
        *(column for column in _LINEAGE_COLUMNS if column in assigned.columns),
        *(or_empty(value).alias(field) for field, value in fields.items()),
    )


def lead_records(assigned: DataFrame, owner_ids: DataFrame) -> DataFrame:
    """Build a lead for each assigned permit, with blank fields set to null.

    The owner is null if it has no CRM user id. For permits joined to
    ``uploads.select_upload_facts``, the architect's phone is ``NO_ARCHITECT_PHONE`` if the sheet
    had no such column.
    """
    if "architect_mobile_absent" not in assigned.columns:
        assigned = assigned.withColumn("architect_mobile_absent", F.lit(False))
    architect_phone = F.when(F.col("architect_mobile_absent"), NO_ARCHITECT_PHONE)
    fields = {
        "owner": blank_to_null(F.col("owner_id")),
        "planning_permission_no": clean(F.col("permission_no")),
        "email": clean(F.col("email")),
        "phone": clean(F.col("mobile")),
        "company": blank_to_null(F.col("applicant_name")),
        "first_name": F.col("lead_name.first_name"),
        "last_name": F.col("lead_name.last_name"),
        "nature_of_development": clean(F.col("nature")),
        "area_name": clean(F.col("area_name")),
        "site_address": clean(F.col("site_address")),
        "reference": F.lit(LEAD_REFERENCE),
        "architect_name": evaluate_once(_architect_text(), blank_to_null),
        "architect_phone": architect_phone.otherwise(
            blank_to_null(F.col("architect_mobile"))
        ),
        "lead_source": F.lit(LEAD_SOURCE),
        "how_much_square_feet": F.col("estimated_square_feet").cast("string"),
        "billing_area": clean(F.col("applicant_address")),
        "no_of_bathrooms": F.col("bathrooms"),
        "no_of_units": F.col("units"),
        "which_brand_looking_for": clean(F.col("brand")),
        "future_projects": F.lit(NO_FUTURE_PROJECTS),
        "date_of_permit": dates.permit_date(F.col("permit_date")),
        "date_of_application": dates.application_date(F.col("application_date")),
    }
    return (
        _prepare_permits(assigned, owner_ids)
        .withColumn("lead_name", lead_name(F.col("applicant_name"), F.col("owner")))
        .select(
            "record_id",
            "upload_id",
            *(value.alias(field) for field, value in fields.items()),
        )
    )


def _architect_text() -> Column:
    return contacts.architect_text(
        F.col("architect_name"), F.col("architect_address"), F.col("architect_email")
    )


def _prepare_permits(assigned: DataFrame, owner_ids: DataFrame) -> DataFrame:
    owner_lookup = owner_ids.select("owner", "owner_id")
    with_owner_ids = lookup_join(
        assigned, owner_lookup, ["owner"], row_id=["record_id"]
    )
    return with_unit_metrics(with_all_sheet_columns(with_owner_ids))

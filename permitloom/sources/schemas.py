"""The permit sheet layout and the declared schemas of all input tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each permit column to its sheet header, in table order.
SHEET_HEADERS = {
    "permission_no": "Planning Permission No.",
    "applicant_name": "Applicant Name",
    "applicant_address": "Applicant Address",
    "company_name": "Company_Name",
    "email": "Email ID",
    "mobile": "Mobile No.",
    "permit_date": "Date of permit",
    "application_date": "Date of Application",
    "creation_time": "Creation_Time",
    "nature": "Nature of Development",
    "dwelling_info": "Dwelling Unit Info",
    "area_name": "Area Name",
    "site_address": "Site Address",
    "architect_name": "Architect Name",
    "architect_address": "Architect Address",
    "architect_email": "Architect Email",
    "architect_mobile": "Architect Mobile",
    "reference": "Reference",
    "future_projects": "Future_Projects",
    "brand": "Which_Brand_Looking_for",
    "square_feet": "How_Much_Square_Feet",
    "sales_person": "Sales Person",
}
SHEET_COLUMNS = tuple(SHEET_HEADERS)
AREA_HEADER = SHEET_HEADERS["area_name"]
# Required for segmentation and assignment. Validated in this order.
REQUIRED_COLUMNS = ("dwelling_info", "nature", "area_name")
REQUIRED_HEADERS = tuple(SHEET_HEADERS[column] for column in REQUIRED_COLUMNS)

_SHEET_FIELDS = ", ".join(f"{column} string" for column in SHEET_COLUMNS)
_RESPONSE_FIELDS = "sent_at timestamp, http_status int, body string"

SHEET_ROWS_SCHEMA = f"file_id bigint, row_no bigint, {_SHEET_FIELDS}"
# Preserves a sheet's unmapped columns on loaded permits.
EXTRA_CELLS = "extra_cells array<struct<header: string, value: string>>"
TABLE_SCHEMAS = {
    "permits": f"record_id bigint, upload_id bigint, loaded_at timestamp, {_SHEET_FIELDS}",
    "uploads": (
        "upload_id bigint, file_path string, received_at timestamp, file_bytes bigint, "
        "probe_status int, headers array<string>, probe_deferred boolean"
    ),
    "sheet_files": "file_id bigint, file_name string, content binary",
    "sheet_drops": "drop_id bigint, file_path string, landed_at timestamp, content binary",
    "territories": "priority bigint, owner string, area string",
    "owner_ids": "owner string, owner_id string",
    "territory_edits": "edit_id bigint, edited_at timestamp, area string, owner string",
    "manual_assignments": (
        "decision_id bigint, record_id bigint, decided_at timestamp, owner string"
    ),
    "push_responses": f"call_id bigint, upload_id bigint, batch_no bigint, {_RESPONSE_FIELDS}",
    "lead_responses": f"call_id bigint, record_id bigint, {_RESPONSE_FIELDS}",
    "lead_details": (
        "fetch_id bigint, lead_id string, fetched_at timestamp, "
        "owner struct<name: string, id: string>, first_name string, last_name string"
    ),
    "lead_requests": "request_id bigint, received_at timestamp, body string",
}


class MissingColumnError(ValueError):
    """Raised when a table is missing a column needed to check its rows correctly."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` for the first missing column, listing the available ones."""
    available = df.columns
    for column in columns:
        if column not in available:
            raise MissingColumnError(
                f"The required column '{column}' is absent; available are: {', '.join(available)}"
            )


def with_all_sheet_columns(df: DataFrame) -> DataFrame:
    """Add any missing optional sheet columns as nulls."""
    available = set(df.columns)
    missing = [column for column in SHEET_COLUMNS if column not in available]
    return df.select(
        "*", *(F.lit(None).cast("string").alias(column) for column in missing)
    )


def get_first_missing_header(headers: Column) -> Column:
    """Return the first required header missing from ``headers``, or null if there is none."""
    return F.coalesce(
        *(
            F.when(F.array_position(headers, header) == 0, header)
            for header in REQUIRED_HEADERS
        )
    )


def build_missing_header_message(missing_header: Column, headers: Column) -> Column:
    """Build an error message for the sender naming the missing header and the headers found."""
    return F.format_string(
        "The sheet lacks the required column '%s'. Its columns are: %s",
        missing_header,
        F.array_join(headers, ", "),
    )

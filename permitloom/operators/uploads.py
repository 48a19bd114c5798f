"""Validate import requests before any of their rows are processed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.functions.text import or_empty, trim
from permitloom.sources.schemas import (
    REQUIRED_HEADERS,
    SHEET_HEADERS,
    get_first_missing_header,
    build_missing_header_message,
)

HTTP_OK = 200
HTTP_BAD_REQUEST = 400


def status_code(is_accepted: Column) -> Column:
    """Return the HTTP response status: 200 if the request is accepted, otherwise 400."""
    return F.when(is_accepted, HTTP_OK).otherwise(HTTP_BAD_REQUEST)


def with_validation_outcome(uploads: DataFrame) -> DataFrame:
    """Add ``outcome`` (the first validation error, or ``valid``) and the response details.

    Uploads with ``probe_deferred`` skip the connection check here; it runs before sending instead.
    """
    outcome = F.col("outcome")
    headers = F.col("headers")
    is_connected = F.col("probe_status").eqNullSafe(HTTP_OK)
    if "probe_deferred" in uploads.columns:
        is_connected |= F.col("probe_deferred").eqNullSafe(True)
    first_error = (
        F.when(F.isnull("file_bytes"), "no_file")
        .when(~is_connected, "no_connection")
        .when(headers.isNull(), "unreadable")
        .when(get_first_missing_header(headers).isNotNull(), "missing_column")
    )
    missing_header = F.when(
        outcome == "missing_column", get_first_missing_header(headers)
    )
    message = (
        F.when(
            outcome == "no_file", F.concat(F.lit("There is no file at "), "file_path")
        )
        .when(outcome == "no_connection", "The CRM did not pass the connection check.")
        .when(outcome == "unreadable", "The file cannot be read as a sheet.")
        .when(
            outcome == "missing_column",
            build_missing_header_message(missing_header, headers),
        )
        .otherwise("The sheet can be imported.")
    )
    return uploads.withColumn("outcome", first_error.otherwise("valid")).withColumns(
        {
            "missing_column": missing_header,
            "status_code": status_code(outcome == "valid"),
            "message": message,
        }
    )


def rejected_uploads(validated_uploads: DataFrame) -> DataFrame:
    """Return the uploads from ``with_validation_outcome`` that failed validation."""
    return validated_uploads.filter(F.col("outcome") != "valid")


def filter_valid_uploads(validated_uploads: DataFrame) -> DataFrame:
    """Return the uploads from ``with_validation_outcome`` that passed validation."""
    return validated_uploads.filter(F.col("outcome") == "valid")


def select_upload_facts(validated_uploads: DataFrame) -> DataFrame:
    """Select the flags needed to process permits: ``upload_valid`` and ``architect_mobile_absent``.

    Expects the output of ``with_validation_outcome``.
    """
    header_position = F.array_position("headers", SHEET_HEADERS["architect_mobile"])
    return validated_uploads.select(
        "upload_id",
        (F.col("outcome") == "valid").alias("upload_valid"),
        (header_position == 0).alias("architect_mobile_absent"),
    )


def find_header_issues(uploads: DataFrame) -> DataFrame:
    """Return one row for each missing, unknown or duplicate header in each readable upload."""
    expected = list(SHEET_HEADERS.values())
    expected_by_lowercase = F.map_from_arrays(
        F.lit(list(map(str.lower, expected))), F.lit(expected)
    )
    header = F.col("header")
    occurrences = F.col("occurrences")
    issue = (
        F.when(~header.isin(expected), "unknown")
        .when(occurrences == 0, "missing")
        .when(occurrences > 1, "repeated")
    )
    suggestion = F.try_element_at(expected_by_lowercase, F.lower(trim(header)))
    return (
        uploads.filter(F.isnotnull("headers"))
        .select("upload_id", F.transform("headers", or_empty).alias("headers"))
        .withColumn("header", F.explode(F.array_union("headers", F.lit(expected))))
        .withColumn(
            "occurrences", F.size("headers") - F.size(F.array_remove("headers", header))
        )
        .withColumn("issue", issue)
        .filter(F.isnotnull("issue"))
        .select(
            "upload_id",
            "header",
            "issue",
            "occurrences",
            header.isin(*REQUIRED_HEADERS).alias("required"),
            F.when(F.col("issue") == "unknown", suggestion).alias("suggestion"),
        )
    )

"""DuckDB reference queries for the field-cleaning jobs."""

from permitloom.plans.common_sql import (
    SHEET_COLUMNS,
    WHITESPACE_CHARS,
    clean,
    month,
    trim,
)
from permitloom.plans.ownership_sql import ASSIGNED_PERMITS


def extract_digits(column: str) -> str:
    """Return SQL for the first digit sequence: '0' if there is none, '' for null input."""
    return f"if({column} IS NULL, '', coalesce(nullif(regexp_extract({column}, '[0-9]+'), ''), '0'))"


def reformat_date(
    column: str, pattern: str, input_format: str, output_format: str = "%Y-%m-%d"
) -> str:
    """Return SQL that reformats a valid date matching ``pattern`` and yields null otherwise."""
    parsed = f"try_strptime({column}, '{input_format}')"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND year({parsed}) > 0"
    return f"if({is_valid}, strftime({parsed}, '{output_format}'), NULL)"


UNIT_FIGURES = f"""
SELECT record_id, {extract_digits("dwelling_info")} AS dwelling_digits,
    {extract_digits("square_feet")} AS square_feet_digits,
    if(length(ltrim(dwelling_digits, '0')) > 15, NULL, ('0' || dwelling_digits)::BIGINT) AS units,
    2 * units AS bathrooms, 1000 * units AS estimated_square_feet
FROM permits
"""

CONTACT_FIELDS = rf"""
SELECT record_id,
    if(email LIKE '%@%' AND email LIKE '%.%', {trim("email")}, '') AS record_email,
    coalesce(regexp_replace(regexp_replace({trim("mobile")}, '\.0$', ''), '[^0-9+]', '', 'g'), '')
        AS record_mobile,
    coalesce({clean("email")}, '') AS lead_email, coalesce({clean("mobile")}, '') AS lead_phone,
    {trim("architect")} AS architect_text
FROM (
    SELECT *, concat({clean("architect_name")}, ' ', {clean("architect_address")}, ' ',
        {clean("architect_email")}) AS architect
    FROM permits
)
"""


def lead_names(assigned_sql: str) -> str:
    """Return SQL that derives lead names for permits with an assigned owner."""
    return rf"""
WITH named AS (
    SELECT record_id, owner, coalesce({trim("applicant_name")}, '') AS name,
        CASE WHEN name = '' THEN 'owner'
            WHEN length(name) <= 40 THEN 'applicant'
            WHEN regexp_matches(upper(name), 'PVT|LTD|INC|LLC|CORP|ENTERPRISES|COMPANY|CO\.')
                THEN 'owner'
            ELSE 'cut' END AS name_source,
        regexp_split_to_array(if(name_source = 'owner', owner, name), '[{WHITESPACE_CHARS}]+') AS words
    FROM ({assigned_sql})
)
SELECT record_id, owner, name_source,
    CASE WHEN name_source = 'cut' THEN left(name, 40) WHEN words = [''] THEN 'Digital'
        WHEN len(words) = 1 THEN words[1] ELSE left(words[1], 40) END AS first_name,
    CASE WHEN words = [''] THEN 'Lead'
        WHEN name_source = 'cut' OR len(words) = 1 THEN 'Digital Lead'
        ELSE array_to_string(words[2:], ' ') END AS last_name
FROM named
"""


LEAD_NAMES = f"SELECT * EXCLUDE owner FROM ({lead_names(ASSIGNED_PERMITS)})"

_SHORT_NUMBER_PATTERN = "[0-9]{1,2}"
_DATE_PATTERN = f"[0-9]{{4}}-{_SHORT_NUMBER_PATTERN}-{_SHORT_NUMBER_PATTERN}"
_TIMESTAMP_PATTERN = f"{_DATE_PATTERN} {_SHORT_NUMBER_PATTERN}:{_SHORT_NUMBER_PATTERN}:{_SHORT_NUMBER_PATTERN}"

PERMIT_DATES = f"""
SELECT record_id,
    coalesce(
        {reformat_date("creation_time", _TIMESTAMP_PATTERN, "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S+05:30")},
        {reformat_date("creation_time", _DATE_PATTERN, "%Y-%m-%d")}, creation_time, '') AS creation_time,
    coalesce({reformat_date("permit_date", "[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y")},
        {clean("permit_date")}) AS date_of_permit,
    coalesce({reformat_date("application_date", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y")},
        {clean("application_date")}) AS date_of_application
FROM permits
"""

FIELD_COMPLETENESS = f"""
WITH cells AS (
    SELECT {month("loaded_at")} AS month, unnest({SHEET_COLUMNS}) AS column_name,
        unnest([{", ".join(SHEET_COLUMNS)}]) AS cell
    FROM permits
)
SELECT month, column_name, count(*) FILTER (cell IS NULL) AS nulls,
    count(*) FILTER ({trim("cell")} = '') AS blanks,
    count(*) FILTER (lower({trim("cell")}) IN ('nan', 'none', 'null')) AS null_words,
    count({clean("cell")}) AS filled, count(*) FILTER ({clean("cell")} <> cell) AS padded,
    max(length(cell))::INT AS max_length
FROM cells GROUP BY ALL
"""

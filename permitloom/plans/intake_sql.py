"""DuckDB SQL equivalents of the upload validation jobs."""

from permitloom.plans.common_sql import SHEET_HEADERS, trim

REQUIRED_HEADERS = "['Dwelling Unit Info', 'Nature of Development', 'Area Name']"

VALIDATE_UPLOADS = f"""
WITH checked AS (
    SELECT *, [name FOR name IN {REQUIRED_HEADERS} IF NOT list_contains(headers, name)][1] AS absent
    FROM uploads
)
SELECT upload_id,
    CASE WHEN file_bytes IS NULL THEN 'no_file'
        WHEN probe_status IS DISTINCT FROM 200 THEN 'no_connection'
        WHEN headers IS NULL THEN 'unreadable'
        WHEN absent IS NOT NULL THEN 'missing_column'
        ELSE 'valid' END AS outcome,
    if(outcome = 'missing_column', absent, NULL) AS missing_column,
    if(outcome = 'valid', 200, 400) AS status_code,
    CASE outcome WHEN 'no_file' THEN 'There is no file at ' || file_path
        WHEN 'no_connection' THEN 'The CRM did not pass the connection check.'
        WHEN 'unreadable' THEN 'The file cannot be read as a sheet.'
        WHEN 'missing_column' THEN concat('The sheet lacks the required column ''', absent,
            '''. Its columns are: ', array_to_string(headers, ', '))
        ELSE 'The sheet can be imported.' END AS message
FROM checked
"""

VALID_UPLOAD_IDS = f"SELECT upload_id FROM ({VALIDATE_UPLOADS}) WHERE outcome = 'valid'"

HEADER_DRIFT = f"""
WITH expected AS (SELECT unnest({SHEET_HEADERS}) AS name),
mentions AS (
    SELECT upload_id, unnest(headers) AS text, 1 AS found FROM uploads
    UNION ALL
    SELECT upload_id, unnest({SHEET_HEADERS}), 0 FROM uploads WHERE headers IS NOT NULL
),
counted AS (
    SELECT upload_id, coalesce(text, '') AS header, sum(found)::INT AS occurrences
    FROM mentions GROUP BY ALL
)
SELECT upload_id, header,
    CASE WHEN name IS DISTINCT FROM header THEN 'unknown'
        WHEN occurrences = 0 THEN 'missing' ELSE 'repeated' END AS issue,
    occurrences, list_contains({REQUIRED_HEADERS}, header) AS required,
    nullif(name, header) AS suggestion
FROM counted LEFT JOIN expected ON lower(name) = lower({trim("header")})
WHERE name IS DISTINCT FROM header OR occurrences <> 1
"""

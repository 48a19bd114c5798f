"""DuckDB SQL equivalents of the export jobs."""

from permitloom.plans.cells_sql import (
    CONTACT_FIELDS,
    PERMIT_DATES,
    UNIT_FIGURES,
    lead_names,
)
from permitloom.plans.common_sql import (
    SHEET_COLUMNS,
    SHEET_HEADERS,
    is_blank,
    clean,
    document,
    trim,
    json_strip_nulls,
)
from permitloom.plans.intake_sql import VALID_UPLOAD_IDS
from permitloom.plans.ownership_sql import ASSIGNED_PERMITS

# JSON field names of CRM permit records and leads.
RECORD_FIELDS = """
    Name Lead_Owner Email Mobile_Number Date_of_Permit Lead_Name Nature_of_Developments
    Dwelling_Unit_Info Reference Company_Name Architect Plan_Permission Applicant_Address
    Future_Project Creation_Time Which_Brand_Looking_for How_Much_Square_Feet Area_Name
    Site_Address No_of_bathrooms Lead_Source""".split()
LEAD_FIELDS = """
    Owner Planning_Permission_No Email Phone Company First_Name Last_Name Nature_of_Development
    Area_Name Site_Address Reference Architect_Name Architect_Phone Lead_Source
    How_Much_Square_Feet Billing_Area No_of_Bathrooms No_of_Units Which_Brand_Looking_for
    Future_Projects Date_of_Permit Date_of_Application""".split()


def json_object(fields: list[str]) -> str:
    """Return SQL that builds a JSON object from the given columns, keyed by column name."""
    return "json_object(" + ", ".join(f"'{field}', {field}" for field in fields) + ")"


def trim_or_empty(column: str) -> str:
    """Return SQL that trims a column and replaces null with an empty string."""
    return f"coalesce({trim(column)}, '')"


def assign_batch_positions(partition_key: str) -> str:
    """Return SQL for assigned permits' send index, batch and position per ``partition_key``."""
    return f"""
    SELECT record_id, upload_id,
        row_number() OVER (PARTITION BY {partition_key} ORDER BY shared_from NULLS FIRST, record_id) - 1
            AS send_index,
        send_index // 100 AS batch_no, (send_index % 100)::INT AS pos
    FROM (
        SELECT *,
            min(record_id) FILTER (territory LIKE '%/%') OVER (PARTITION BY {partition_key}, territory)
                AS shared_from
        FROM ({ASSIGNED_PERMITS})
    )"""


def with_cleaned_cells(assigned_sql: str) -> str:
    """Return SQL that joins assigned permits to their cleaned fields and owner IDs."""
    return f"""
({assigned_sql}) permit
JOIN ({UNIT_FIGURES}) USING (record_id)
JOIN ({CONTACT_FIELDS}) USING (record_id)
JOIN ({PERMIT_DATES}) dates USING (record_id)
LEFT JOIN owner_ids USING (owner)
"""


def permit_records(assigned_sql: str) -> str:
    """Return SQL that maps assigned permits to CRM permit records."""
    return f"""
SELECT record_id, upload_id,
    coalesce({trim("coalesce(nullif(applicant_name, ''), nullif(company_name, ''))")},
        'Record_20250101000000') AS name,
    coalesce(nullif(owner_id, ''), owner) AS lead_owner, record_email AS email,
    record_mobile AS mobile_number, {trim_or_empty("permit_date")} AS date_of_permit,
    {trim_or_empty("applicant_name")} AS lead_name, {trim_or_empty("nature")} AS nature_of_developments,
    dwelling_digits AS dwelling_unit_info, {trim_or_empty("reference")} AS reference,
    {trim_or_empty("company_name")} AS company_name, {trim_or_empty("architect_name")} AS architect,
    {trim_or_empty("permission_no")} AS plan_permission,
    {trim_or_empty("applicant_address")} AS applicant_address,
    {trim_or_empty("future_projects")} AS future_project, dates.creation_time,
    {trim_or_empty("brand")} AS which_brand_looking_for, square_feet_digits AS how_much_square_feet,
    {trim_or_empty("area_name")} AS area_name, {trim_or_empty("site_address")} AS site_address,
    coalesce(bathrooms::TEXT, '') AS no_of_bathrooms, 'Digital Leads' AS lead_source
FROM {with_cleaned_cells(assigned_sql)}
"""


def lead_records(assigned_sql: str, id_columns: str = "record_id, upload_id") -> str:
    """Return SQL that maps distinct (permit, owner) pairs to leads, with ``id_columns`` first."""
    return f"""
SELECT {id_columns}, if({is_blank("owner_id")}, NULL, owner_id) AS owner,
    {clean("permission_no")} AS planning_permission_no, nullif(lead_email, '') AS email,
    nullif(lead_phone, '') AS phone, if({is_blank("applicant_name")}, NULL, applicant_name) AS company,
    first_name, last_name, {clean("nature")} AS nature_of_development,
    {clean("area_name")} AS area_name, {clean("site_address")} AS site_address,
    'Digital Lead' AS reference, nullif(architect_text, '') AS architect_name,
    CASE WHEN NOT list_contains(headers, 'Architect Mobile') THEN 'Not Provided'
        WHEN NOT {is_blank("architect_mobile")} THEN architect_mobile END AS architect_phone,
    'Digital Leads' AS lead_source, estimated_square_feet::TEXT AS how_much_square_feet,
    {clean("applicant_address")} AS billing_area, bathrooms AS no_of_bathrooms,
    units AS no_of_units, {clean("brand")} AS which_brand_looking_for,
    '-None-' AS future_projects, date_of_permit, date_of_application
FROM {with_cleaned_cells(assigned_sql)} JOIN ({lead_names(assigned_sql)}) USING (record_id, owner)
LEFT JOIN uploads USING (upload_id)
"""


BATCH_POSITIONS = assign_batch_positions("upload_id")
PERMIT_RECORDS = permit_records(ASSIGNED_PERMITS)
LEAD_RECORDS = lead_records(ASSIGNED_PERMITS)

RECORD_BATCH_EXPORT = f"""
SELECT upload_id, batch_no, count(*) AS records, first(record_id ORDER BY pos) AS first_record_id,
    last(record_id ORDER BY pos) AS last_record_id,
    json_object('data', list({json_object(RECORD_FIELDS)} ORDER BY pos),
        'trigger', ['approval', 'workflow', 'blueprint'])::TEXT AS payload
FROM ({BATCH_POSITIONS}) JOIN ({PERMIT_RECORDS}) USING (record_id, upload_id)
GROUP BY upload_id, batch_no
"""

LEAD_PAYLOAD_EXPORT = f"""
SELECT record_id, upload_id, len(json_keys(lead))::INT AS field_count,
    json_exists(lead, '$.Owner') AS has_owner,
    json_object('data', [lead], 'trigger', ['workflow'])::TEXT AS payload
FROM (SELECT *, {json_strip_nulls(json_object(LEAD_FIELDS))} AS lead FROM ({LEAD_RECORDS}))
"""

_ALL_CELLS = f"to_json(map({SHEET_HEADERS}, [{', '.join(SHEET_COLUMNS)}]))"

SPARSE_PERMIT_JSON = f"""
SELECT record_id, len(json_keys(cells))::INT AS field_count, cells::TEXT AS record_json
FROM (SELECT record_id, {json_strip_nulls(_ALL_CELLS)} AS cells FROM permits)
"""

BACKLOG_BATCHES = f"""
SELECT batch_no, count(*) AS records, first(record_id ORDER BY pos) AS first_record_id,
    last(record_id ORDER BY pos) AS last_record_id, count(DISTINCT upload_id) AS uploads
FROM ({assign_batch_positions("'backlog'")}) GROUP BY batch_no
"""

RETRY_BATCHES = f"""
WITH answers AS (
    SELECT * FROM push_responses
    QUALIFY 1 = row_number()
        OVER (PARTITION BY upload_id, batch_no ORDER BY sent_at DESC, call_id DESC)
),
failed AS (
    SELECT *, row_number() OVER (ORDER BY upload_id, batch_no, pos) - 1 AS number
    FROM ({BATCH_POSITIONS}) LEFT JOIN answers USING (upload_id, batch_no)
    WHERE upload_id IN ({VALID_UPLOAD_IDS})
        AND (http_status IS DISTINCT FROM 201 OR {document("body")} IS NULL)
)
SELECT record_id, upload_id, batch_no, number // 100 AS retry_batch_no,
    (number % 100)::INT AS retry_pos
FROM failed
"""

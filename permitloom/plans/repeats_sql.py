"""DuckDB SQL equivalents of the upsert and deduplication jobs for permits and leads."""

from permitloom.plans.answers_sql import CREATED_LEADS, PERMIT_PROGRESS
from permitloom.plans.common_sql import SHEET_COLUMNS, permit_key, to_utc
from permitloom.plans.ownership_sql import ASSIGN_OWNERS
from permitloom.plans.segmentation_sql import SEGMENT_PERMITS

KEYED_PERMITS = f"""
SELECT *, {permit_key("permission_no")} AS permit_key FROM permits WHERE permit_key IS NOT NULL
"""

PERMIT_UPSERT = f"""
SELECT permit_key, record_id, {to_utc("loaded_at")} AS loaded_at,
    {to_utc("min(loaded_at) OVER (PARTITION BY permit_key)")} AS first_loaded_at,
    count(*) OVER (PARTITION BY permit_key) AS versions, area_name, dwelling_info, email, mobile
FROM ({KEYED_PERMITS})
QUALIFY row_number() OVER (PARTITION BY permit_key ORDER BY loaded_at DESC, record_id DESC) = 1
"""

LEAD_STATE_UPSERT = f"""
SELECT lead_id, fetch_id, {to_utc("fetched_at")} AS fetched_at,
    {to_utc("min(fetched_at) OVER (PARTITION BY lead_id)")} AS first_fetched_at,
    owner.name AS owner_name, owner.id AS owner_id, first_name, last_name
FROM lead_details
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

PERMIT_REVISIONS = f"""
WITH chained AS (
    SELECT record_id, permit_key, eligible, [{", ".join(SHEET_COLUMNS)}] AS cells,
        row_number() OVER in_time AS version, lag(record_id) OVER in_time AS previous_record_id,
        lag(cells) OVER in_time AS old_cells, lag(eligible) OVER in_time AS was_eligible
    FROM ({KEYED_PERMITS}) JOIN ({SEGMENT_PERMITS}) USING (record_id)
    WINDOW in_time AS (PARTITION BY permit_key ORDER BY loaded_at, record_id)
)
SELECT record_id, permit_key, version, previous_record_id,
    coalesce(array_to_string(
        [name FOR name, i IN {SHEET_COLUMNS} IF cells[i] IS DISTINCT FROM old_cells[i]], ','), '')
        AS changed_columns,
    CASE WHEN eligible = was_eligible THEN 'same' WHEN eligible THEN 'gained' ELSE 'lost' END
        AS eligibility
FROM chained WHERE version > 1
"""

UNSENT_PERMITS = f"""
SELECT record_id, permit_key, owner, sum(lead_calls) OVER same_permit::BIGINT AS earlier_calls
FROM (SELECT *, {permit_key("permission_no")} AS permit_key FROM ({PERMIT_PROGRESS}))
LEFT JOIN ({ASSIGN_OWNERS}) USING (record_id)
WINDOW same_permit AS (PARTITION BY permit_key, if(permit_key IS NULL, record_id, NULL))
QUALIFY owner IS NOT NULL AND NOT bool_or(has_lead) OVER same_permit
    AND row_number() OVER (same_permit ORDER BY owner IS NULL, loaded_at DESC, record_id DESC) = 1
"""

DUPLICATE_LEADS = f"""
SELECT permit_key, count(DISTINCT lead_id) AS leads, count(DISTINCT record_id) AS permit_rows,
    count(DISTINCT upload_id) AS uploads,
    first(lead_id ORDER BY sent_at, call_id, pos) AS keep_lead_id,
    {to_utc("min(sent_at)")} AS first_sent_at, {to_utc("max(sent_at)")} AS last_sent_at
FROM ({CREATED_LEADS}) JOIN ({KEYED_PERMITS}) USING (record_id)
WHERE lead_id <> 'Unknown'
GROUP BY permit_key HAVING leads > 1
"""

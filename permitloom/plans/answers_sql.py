"""DuckDB reference queries for the CRM response jobs."""

from permitloom.plans.common_sql import (
    document,
    json_array_elements,
    month,
    trim,
    to_utc,
)
from permitloom.plans.exports_sql import BATCH_POSITIONS
from permitloom.plans.intake_sql import VALID_UPLOAD_IDS
from permitloom.plans.ownership_sql import ASSIGNED_PERMITS
from permitloom.plans.segmentation_sql import SEGMENT_PERMITS


def calls(log_table: str) -> str:
    """Return SQL for deduplicated calls with their items, a success flag and a success count."""
    return f"""
    SELECT *, {json_array_elements("answer", "data")} AS items,
        coalesce(http_status = 201 AND answer IS NOT NULL, false) AS good,
        len([item FOR item IN items IF (item ->> '$.status') = 'success']) AS successes
    FROM (SELECT DISTINCT *, {document("body")} AS answer FROM {log_table})"""


def latest_calls_sql(log_table: str, partition_keys: str) -> str:
    """Return SQL for the latest row of ``calls`` per key."""
    return f"""
    SELECT * FROM ({calls(log_table)})
    QUALIFY row_number() OVER (PARTITION BY {partition_keys} ORDER BY sent_at DESC, call_id DESC) = 1"""


ALL_CALLS = f"""
SELECT 'record' AS channel, * FROM ({calls("push_responses")})
UNION ALL BY NAME
SELECT 'lead' AS channel, * FROM ({calls("lead_responses")})
"""
BATCH_RESPONSES = latest_calls_sql("push_responses", "upload_id, batch_no")

RESPONSE_ITEMS = f"""
SELECT channel, call_id, pos, http_status,
    CASE WHEN pos >= 0 THEN 'items' WHEN answer IS NULL THEN 'invalid' ELSE 'no_items' END
        AS body_kind,
    item ->> '$.status' AS item_status, item ->> '$.code' AS code, item ->> '$.message' AS message,
    item ->> '$.details.id' AS crm_id, item ->> '$.details.api_name' AS error_field,
    item ->> '$.details.Created_By.name' AS created_by
FROM (
    SELECT *, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item
    FROM ({ALL_CALLS})
    UNION ALL
    SELECT *, -1, NULL FROM ({ALL_CALLS}) WHERE len(items) = 0
)
"""

CRM_ERROR_BREAKDOWN = f"""
SELECT *, items / sum(items) OVER (PARTITION BY channel) AS share
FROM (
    SELECT channel, coalesce(code, '') AS code, coalesce(error_field, '') AS error_field,
        count(*) AS items, count(DISTINCT call_id) AS calls,
        {to_utc("min(sent_at)")} AS first_seen, {to_utc("max(sent_at)")} AS last_seen
    FROM ({RESPONSE_ITEMS}) JOIN ({ALL_CALLS}) USING (channel, call_id)
    WHERE body_kind = 'items' AND item_status IS DISTINCT FROM 'success'
    GROUP BY ALL
)
"""

PUSH_BATCH_OUTCOMES = f"""
SELECT upload_id, batch_no, records, call_id, http_status, good IS NOT TRUE AS batch_failed,
    if(batch_failed, 0, successes) AS succeeded,
    if(batch_failed, records, len(items) - successes) AS failed,
    records - succeeded - failed AS unaccounted
FROM (SELECT upload_id, batch_no, count(*) AS records FROM ({BATCH_POSITIONS}) GROUP BY ALL)
LEFT JOIN ({BATCH_RESPONSES}) USING (upload_id, batch_no)
"""

PUSH_SUMMARY = f"""
SELECT *, succeeded > 0 OR records = 0 AS pushed, failed = 0 AND succeeded = records AS all_ok
FROM (
    SELECT upload_id, count(batch_no) AS batches, count(*) FILTER (batch_failed) AS failed_batches,
        coalesce(sum(records), 0)::BIGINT AS records,
        coalesce(sum(succeeded), 0)::BIGINT AS succeeded,
        coalesce(sum(failed), 0)::BIGINT AS failed
    FROM uploads LEFT JOIN ({PUSH_BATCH_OUTCOMES}) USING (upload_id) GROUP BY upload_id
)
"""

RESPONSE_RECONCILE = f"""
SELECT record_id, upload_id, batch_no, pos,
    CASE WHEN good IS NOT TRUE THEN 'batch_failed' WHEN pos >= len(items) THEN 'no_item'
        WHEN (items[pos + 1] ->> '$.status') = 'success' THEN 'accepted'
        ELSE 'rejected' END AS outcome,
    if(outcome = 'accepted', items[pos + 1] ->> '$.details.id', NULL) AS crm_id,
    if(outcome = 'rejected', coalesce(items[pos + 1] ->> '$.message', 'Unknown error'), NULL)
        AS error_message
FROM ({BATCH_POSITIONS}) LEFT JOIN ({BATCH_RESPONSES}) USING (upload_id, batch_no)
"""

LEAD_CREATION_SUMMARY = f"""
SELECT upload_id, count(record_id) AS leads_due, count(*) FILTER (good) AS leads_created,
    count(*) FILTER (good AND successes > 0) AS leads_confirmed,
    leads_due - count(call_id) AS not_called, leads_confirmed = leads_due AS all_confirmed
FROM uploads
LEFT JOIN ({ASSIGNED_PERMITS}) USING (upload_id)
LEFT JOIN ({latest_calls_sql("lead_responses", "record_id")}) USING (record_id)
GROUP BY upload_id
"""

CREATED_LEADS = f"""
SELECT call_id, pos, record_id, sent_at, item ->> '$.details.id' AS lead_id,
    item ->> '$.details.Created_By.name' AS created_by
FROM (
    SELECT *, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item
    FROM ({calls("lead_responses")}) WHERE good
)
WHERE (item ->> '$.status') = 'success'
"""

CREATED_LEAD_DETAILS = f"""
WITH first_lookups AS (
    SELECT * FROM lead_details
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY fetched_at, fetch_id) = 1
)
SELECT call_id, pos, record_id, coalesce(lead_id, 'Unknown') AS lead_id,
    coalesce(created_by, 'Unknown') AS created_by, fetch_id IS NOT NULL AS details_found,
    if(details_found, coalesce(owner.name, 'Unknown'), NULL) AS owner_name,
    if(details_found, coalesce(first_name, 'Not set'), NULL) AS first_name,
    if(details_found, coalesce(last_name, 'Not set'), NULL) AS last_name
FROM ({CREATED_LEADS}) LEFT JOIN first_lookups USING (lead_id)
"""

OWNER_MISMATCH = f"""
WITH last_lookups AS (
    SELECT lead_id, lower({trim("owner.name")}) AS shown FROM lead_details
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT owner AS assigned_owner, coalesce(shown, '') AS crm_owner,
    CASE crm_owner WHEN '' THEN 'unknown' WHEN lower(owner) THEN 'same' ELSE 'different' END
        AS verdict,
    count(*) AS leads
FROM ({CREATED_LEADS})
JOIN ({ASSIGNED_PERMITS}) USING (record_id)
LEFT JOIN last_lookups USING (lead_id)
GROUP BY ALL
"""

PERMIT_PROGRESS = f"""
SELECT permits.*, outcome, outcome IS NOT DISTINCT FROM 'accepted' AS has_record,
    record_id IN (SELECT record_id FROM ({CREATED_LEADS})) AS has_lead,
    (SELECT count(DISTINCT call_id) FROM lead_responses WHERE record_id = permits.record_id)
        AS lead_calls
FROM permits LEFT JOIN ({RESPONSE_RECONCILE}) USING (record_id)
"""

RECORD_LEAD_GAPS = f"""
SELECT record_id, upload_id, if(has_record, 'lead_missing', 'record_missing') AS gap,
    coalesce(outcome, 'not_sent') AS record_outcome, lead_calls
FROM ({PERMIT_PROGRESS}) WHERE has_record <> has_lead
"""

IMPORT_FUNNEL = f"""
WITH stages AS (
    SELECT *, is_valid AND record_id IN (SELECT record_id FROM ({ASSIGNED_PERMITS})) AS is_assigned
    FROM (SELECT *, upload_id IN ({VALID_UPLOAD_IDS}) AS is_valid FROM ({PERMIT_PROGRESS}))
    JOIN ({SEGMENT_PERMITS}) USING (record_id, upload_id)
)
SELECT {month("loaded_at")} AS month, count(*) AS received,
    count(*) FILTER (is_valid) AS validated,
    count(*) FILTER (is_valid AND reason <> 'none') AS eligible,
    count(*) FILTER (is_assigned) AS assigned,
    count(*) FILTER (is_assigned AND has_record) AS records_accepted,
    count(*) FILTER (is_assigned AND has_lead) AS leads_created,
    count(*) FILTER (is_assigned AND has_record AND has_lead) AS complete,
    complete / received AS completion_rate
FROM stages GROUP BY month
"""

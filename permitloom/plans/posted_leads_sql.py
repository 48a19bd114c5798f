"""DuckDB SQL equivalents of the jobs that process posted leads."""

from permitloom.plans.common_sql import (
    document,
    json_array_elements,
    mail_key,
    phone_key,
    to_utc,
    json_strip_nulls,
)
from permitloom.plans.exports_sql import json_object
from permitloom.plans.ownership_sql import ASSIGN_OWNERS

PARSED_REQUESTS = f"""
SELECT *, {json_array_elements("posted", "leads")} AS leads
FROM (SELECT DISTINCT *, {document("body")} AS posted FROM lead_requests)
"""

LEAD_REQUEST_VALIDATION = f"""
SELECT request_id,
    CASE WHEN posted IS NULL THEN 'malformed'
        WHEN json_type(posted, '$.leads') IS DISTINCT FROM 'ARRAY' THEN 'not_list'
        WHEN len(leads) = 0 THEN 'empty_list' ELSE 'valid' END AS outcome,
    len(leads)::INT AS lead_count, if(outcome = 'valid', 200, 400) AS status_code,
    CASE outcome WHEN 'valid' THEN NULL
        WHEN 'empty_list' THEN 'The list you provided is empty. Please ensure it is not empty.'
        ELSE 'Leads should be in list format.' END AS message
FROM ({PARSED_REQUESTS})
"""

LEAD_REQUEST_INGEST = f"""
SELECT request_id, number::INT AS pos, number // 100 AS batch_no,
    {to_utc("received_at")} AS received_at, lead ->> '$.Lead_Name' AS lead_name,
    lead ->> '$.Company' AS company, lead ->> '$.Email' AS email, lead ->> '$.Phone' AS phone,
    lead ->> '$.Lead_Source' AS lead_source
FROM (
    SELECT *, generate_subscripts(leads, 1) - 1 AS number, unnest(leads) AS lead
    FROM ({PARSED_REQUESTS})
)
"""

_POSTED_LEAD = json_strip_nulls(
    json_object(["Lead_Name", "Company", "Email", "Phone", "Lead_Source"])
)

LEAD_REQUEST_BATCHES = f"""
SELECT request_id, batch_no, count(*) AS leads,
    json_object('data', list({_POSTED_LEAD} ORDER BY pos), 'trigger', ['workflow'])::TEXT AS payload
FROM ({LEAD_REQUEST_INGEST}) GROUP BY request_id, batch_no
"""

REQUEST_PERMIT_MATCH = f"""
WITH leads AS (
    SELECT request_id, pos, {mail_key("email")} AS mail_key, {phone_key("phone")} AS phone_key
    FROM ({LEAD_REQUEST_INGEST})
),
applicants AS (
    SELECT record_id, loaded_at, {mail_key("email")} AS mail_key, {phone_key("mobile")} AS phone_key
    FROM permits
),
pairs AS (
    SELECT request_id, pos, 'email' AS kind, record_id, loaded_at
    FROM leads JOIN applicants USING (mail_key)
    UNION ALL
    SELECT request_id, pos, 'phone', record_id, loaded_at
    FROM leads JOIN applicants USING (phone_key)
),
matches AS (
    SELECT request_id, pos, kind, count(*) AS found,
        last(record_id ORDER BY loaded_at, record_id) AS record_id
    FROM pairs GROUP BY request_id, pos, kind
    QUALIFY row_number() OVER (PARTITION BY request_id, pos ORDER BY kind) = 1
)
SELECT request_id, pos, coalesce(kind, 'none') AS matched_by, coalesce(found, 0) AS permit_rows,
    record_id, owner
FROM leads LEFT JOIN matches USING (request_id, pos) LEFT JOIN ({ASSIGN_OWNERS}) USING (record_id)
"""

"""DuckDB reference queries for the correction jobs."""

from permitloom.plans.answers_sql import CREATED_LEADS
from permitloom.plans.common_sql import permit_key, json_strip_nulls
from permitloom.plans.exports_sql import (
    LEAD_FIELDS,
    LEAD_RECORDS,
    RECORD_FIELDS,
    json_object,
    lead_records,
    permit_records,
)
from permitloom.plans.intake_sql import VALID_UPLOAD_IDS
from permitloom.plans.ownership_sql import (
    ASSIGN_OWNERS,
    MANUAL_ASSIGNMENT_MERGE,
    REPROCESS_UNMATCHED,
)


def build_lead_payload(fields: list[str]) -> str:
    """Return SQL that builds a lead's request body from the given fields, omitting nulls."""
    lead_json = json_strip_nulls(json_object(fields))
    return f"json_object('data', [{lead_json}], 'trigger', ['workflow'])::TEXT"


CORRECTION_EXPORT = f"""
WITH owned AS MATERIALIZED (
    SELECT permits.*, if(by_map.owner IS NULL, 'manual', 'map') AS source,
        coalesce(by_map.owner, by_hand.owner) AS owner,
        row_number() OVER (ORDER BY permits.upload_id, record_id) - 1 AS number,
        record_id NOT IN (SELECT record_id FROM ({CREATED_LEADS})) AS lead_exported
    FROM permits JOIN ({REPROCESS_UNMATCHED}) by_map USING (record_id)
    JOIN ({MANUAL_ASSIGNMENT_MERGE}) by_hand USING (record_id)
    WHERE permits.upload_id IN ({VALID_UPLOAD_IDS})
        AND coalesce(by_map.owner, by_hand.owner) IS NOT NULL
),
records AS (
    SELECT record_id, lead_owner, {json_object(RECORD_FIELDS)}::TEXT AS record_json
    FROM ({permit_records("FROM owned")})
),
leads AS (SELECT record_id, {build_lead_payload(LEAD_FIELDS)} AS body FROM ({lead_records("FROM owned")}))
SELECT record_id, upload_id, source, owner, number // 100 AS batch_no, (number % 100)::INT AS pos,
    lead_owner, lead_exported, record_json, if(lead_exported, body, NULL) AS lead_payload
FROM owned JOIN records USING (record_id) JOIN leads USING (record_id)
"""

_FIELDS = sorted(map(str.lower, LEAD_FIELDS))
_NEW_VALUES = ", ".join(
    f"if(fresh.{name}::TEXT <> 'Not Provided' AND fresh.{name} IS DISTINCT FROM held.{name}, "
    f"fresh.{name}, NULL) AS {name}"
    for name in _FIELDS
)
_CHANGED_NAMES = ", ".join(f"if({name} IS NULL, NULL, '{name}')" for name in _FIELDS)
_CORRECTED_ROWS = (
    "FROM permits NATURAL JOIN (SELECT DISTINCT record_id, owner FROM pairs)"
)

LEAD_UPDATE_EXPORT = f"""
WITH sent AS (
    SELECT lead_id, arg_max(record_id, call_id) AS record_id FROM ({CREATED_LEADS})
    WHERE lead_id <> 'Unknown' GROUP BY lead_id
),
ordered AS (
    SELECT record_id, upload_id, {permit_key("permission_no")} AS permit_key,
        row_number() OVER (ORDER BY loaded_at, record_id) AS place
    FROM permits
),
latest AS (
    SELECT * FROM ordered WHERE upload_id IN ({VALID_UPLOAD_IDS})
    QUALIFY place = max(place) OVER (PARTITION BY permit_key)
),
pairs AS MATERIALIZED (
    SELECT lead_id, sent.record_id AS sent_record_id, latest.record_id, owner
    FROM sent JOIN ordered USING (record_id) JOIN ({ASSIGN_OWNERS}) USING (record_id)
    JOIN latest ON latest.permit_key = ordered.permit_key AND latest.place > ordered.place
    WHERE owner IS NOT NULL
),
changes AS (
    SELECT lead_id AS id, sent_record_id, pairs.record_id, {_NEW_VALUES}
    FROM pairs JOIN ({LEAD_RECORDS}) held ON held.record_id = sent_record_id
    JOIN ({lead_records(_CORRECTED_ROWS, "record_id, permit.owner AS person")}) fresh
        ON fresh.record_id = pairs.record_id AND person = pairs.owner
)
SELECT id AS lead_id, sent_record_id, record_id, concat_ws(',', {_CHANGED_NAMES}) AS changed_fields,
    {build_lead_payload(["id", *LEAD_FIELDS])} AS payload
FROM changes WHERE changed_fields <> ''
"""

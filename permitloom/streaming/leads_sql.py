"""DuckDB SQL for the final results of the lead streaming jobs."""

from permitloom.plans.answers_sql import CREATED_LEADS
from permitloom.plans.common_sql import clean, to_utc
from permitloom.plans.posted_leads_sql import LEAD_REQUEST_INGEST

STREAM_LEAD_CONFIRMATION = f"""
SELECT call_id, pos, lead.lead_id, {to_utc("sent_at")} AS sent_at, count(fetch_id) > 0 AS confirmed,
    {to_utc("min(fetched_at)")} AS confirmed_at, count(DISTINCT fetch_id) AS lookups
FROM ({CREATED_LEADS}) lead
LEFT JOIN lead_details ON lead_details.lead_id = lead.lead_id
    AND epoch_us(fetched_at) - epoch_us(sent_at) BETWEEN 0 AND 600000000
WHERE lead.lead_id IS NOT NULL
GROUP BY ALL
"""

STREAM_LEAD_REQUESTS = f"""
SELECT received_at::DATE AS day, coalesce(lower({clean("lead_source")}), '') AS source,
    count(*) AS leads, count(DISTINCT request_id) AS requests,
    count(*) FILTER (email LIKE '%@%' AND email LIKE '%.%') AS with_email
FROM ({LEAD_REQUEST_INGEST}) GROUP BY ALL
"""

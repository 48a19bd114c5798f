"""DuckDB SQL for the final results of the CRM response streaming jobs."""

from permitloom.plans.answers_sql import ALL_CALLS
from permitloom.plans.common_sql import to_utc

STREAM_PUSH_HEALTH = f"""
SELECT channel, date_trunc('hour', {to_utc("sent_at")}) AS hour_start, count(*) AS calls,
    count(*) FILTER (NOT good) AS failed_calls,
    sum(if(good, successes, 0))::BIGINT AS items_succeeded,
    sum(if(good, len(items) - successes, 0))::BIGINT AS items_failed
FROM ({ALL_CALLS}) GROUP BY ALL
"""

STREAM_CRM_OUTAGES = f"""
WITH failing AS (
    SELECT channel, sent_at,
        epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (ORDER BY sent_at)) > 300000000 AS is_new
    FROM ({ALL_CALLS}) WHERE http_status IS NULL OR http_status = 429 OR http_status >= 500
)
SELECT {to_utc("min(sent_at)")} AS started_at, {to_utc("max(sent_at)")} AS ended_at,
    count(*) FILTER (channel = 'record') AS batch_calls,
    count(*) FILTER (channel = 'lead') AS lead_calls
FROM (SELECT *, count(*) FILTER (is_new) OVER (ORDER BY sent_at) AS outage FROM failing)
GROUP BY outage
"""

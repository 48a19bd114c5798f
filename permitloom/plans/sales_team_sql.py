"""DuckDB SQL equivalents of the exact (non-approximate) sales team reports."""

from permitloom.plans.cells_sql import UNIT_FIGURES
from permitloom.plans.common_sql import month, people, to_utc
from permitloom.plans.ownership_sql import (
    ASSIGNED_PERMITS,
    LOOKED_UP_PERMITS,
    split_evenly,
)

OWNER_DISTRIBUTION = f"""
SELECT owner, count(*) AS leads, count(*) FILTER (territory LIKE '%/%') AS shared_leads,
    leads / sum(leads) OVER () AS share,
    row_number() OVER (ORDER BY leads DESC, owner)::INT AS place
FROM ({ASSIGNED_PERMITS}) GROUP BY owner
"""

OWNERS_WITHOUT_ID = f"""
WITH named AS (SELECT DISTINCT priority, unnest({people("owner")}) AS name FROM territories)
SELECT name AS owner, if(owner_ids.owner IS NULL, 'not_listed', 'no_id') AS problem,
    count(*) AS entries,
    (SELECT count(*) FROM ({ASSIGNED_PERMITS}) permit WHERE permit.owner = name) AS leads
FROM named LEFT JOIN owner_ids ON owner_ids.owner = name
WHERE coalesce(owner_id, '') = ''
GROUP BY name, problem
"""

SHARED_SPLIT_FAIRNESS = f"""
WITH per_sheet AS (SELECT territory, seat, count(*) AS n FROM ({ASSIGNED_PERMITS}) GROUP BY ALL),
at_once AS (
    SELECT territory, seat, count(*) AS n FROM ({split_evenly(LOOKED_UP_PERMITS, "territory")})
    GROUP BY ALL
),
seats AS (
    SELECT territory, generate_subscripts(people, 1)::INT AS seat, unnest(people) AS owner,
        total / len(people) AS even_share
    FROM (
        SELECT territory, {people("territory")} AS people, sum(n) AS total
        FROM per_sheet WHERE territory LIKE '%/%' GROUP BY territory
    )
)
SELECT seats.territory, seats.seat, owner, coalesce(per_sheet.n, 0) AS leads, even_share,
    leads - coalesce(at_once.n, 0) AS surplus
FROM seats LEFT JOIN per_sheet USING (territory, seat) LEFT JOIN at_once USING (territory, seat)
"""

SIZED_LEADS = f"""
SELECT *, {month("loaded_at")} AS month
FROM ({ASSIGNED_PERMITS}) JOIN ({UNIT_FIGURES}) USING (record_id)
"""

OWNER_MONTHLY_WORKLOAD = f"""
WITH sized AS ({SIZED_LEADS}),
span AS (
    SELECT generate_series(date_trunc('month', {to_utc("min(loaded_at)")}), {to_utc("max(loaded_at)")},
        INTERVAL 1 MONTH) AS starts
    FROM sized
),
calendar AS (
    SELECT owner, strftime(unnest((SELECT starts FROM span)), '%Y-%m') AS month
    FROM (SELECT DISTINCT owner FROM sized)
)
SELECT owner, month, count(record_id) AS leads,
    coalesce(sum(units) FILTER (units <= 9999), 0)::BIGINT AS units,
    count(DISTINCT area_key) AS areas,
    leads - lag(leads) OVER (PARTITION BY owner ORDER BY month) AS lead_change,
    sum(leads) OVER (PARTITION BY owner ORDER BY month)::BIGINT AS leads_to_date
FROM calendar LEFT JOIN sized USING (owner, month)
GROUP BY owner, month
"""

LARGEST_LEADS_PER_OWNER = f"""
SELECT owner, month,
    row_number() OVER (PARTITION BY owner, month ORDER BY units DESC, record_id)::INT AS place,
    record_id, units, applicant_name, area_name
FROM ({SIZED_LEADS}) WHERE units BETWEEN 1 AND 9999
QUALIFY place <= 10
"""

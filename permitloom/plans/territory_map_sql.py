"""DuckDB SQL equivalents of the territory map jobs."""

from permitloom.plans.common_sql import area_key, is_blank, territory, to_utc
from permitloom.plans.segmentation_sql import ELIGIBLE_PERMITS, SEGMENT_PERMITS

MAP_ENTRIES = f"""
SELECT priority, {area_key("area")} AS area_key, {territory("owner")} AS territory FROM territories
"""

AREA_LOOKUP = f"""
SELECT * FROM ({MAP_ENTRIES}) WHERE area_key <> ''
QUALIFY row_number() OVER (PARTITION BY area_key ORDER BY priority) = 1
"""

KEYED_EDITS = f"""
SELECT DISTINCT edit_id, {to_utc("edited_at")} AS edited_at, {area_key("area")} AS area_key,
    if({is_blank("owner")}, NULL, {territory("owner")}) AS territory
FROM territory_edits WHERE area_key <> ''
"""

TERRITORY_COVERAGE = f"""
WITH usage AS (
    SELECT {area_key("area_name")} AS area_key, count(*) AS permits,
        count(*) FILTER (eligible) AS eligible_permits, count(DISTINCT area_name) AS spellings
    FROM permits JOIN ({SEGMENT_PERMITS}) USING (record_id) GROUP BY ALL
)
SELECT entry.*,
    CASE WHEN entry.area_key = '' THEN 'empty'
        WHEN entry.priority = winner.priority THEN 'winner'
        WHEN entry.territory = winner.territory THEN 'redundant'
        ELSE 'conflict' END AS state,
    winner.priority AS winning_priority, coalesce(usage.permits, 0) AS permits,
    coalesce(eligible_permits, 0) AS eligible_permits, coalesce(spellings, 0) AS spellings
FROM ({MAP_ENTRIES}) entry
LEFT JOIN ({AREA_LOOKUP}) winner ON winner.area_key = entry.area_key
LEFT JOIN usage ON usage.area_key = entry.area_key AND entry.priority = winner.priority
"""

TERRITORY_MERGE = f"""
WITH edit AS (
    SELECT * FROM ({KEYED_EDITS})
    QUALIFY row_number() OVER (PARTITION BY area_key ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT area_key, coalesce(edit.territory, listed.territory) AS territory,
    CASE WHEN listed.territory IS NULL THEN 'added'
        WHEN edit.territory <> listed.territory THEN 'reassigned' ELSE 'kept' END AS change,
    edit_id
FROM ({AREA_LOOKUP}) listed FULL JOIN edit USING (area_key)
WHERE edit_id IS NULL OR edit.territory IS NOT NULL
"""

TERRITORY_HISTORY = f"""
WITH states AS (
    SELECT area_key, territory, edited_at AS valid_from FROM ({KEYED_EDITS})
    QUALIFY row_number() OVER (PARTITION BY area_key, edited_at ORDER BY edit_id DESC) = 1
    UNION ALL
    SELECT area_key, territory, NULL FROM ({AREA_LOOKUP})
),
changes AS (
    SELECT * FROM states
    QUALIFY territory IS DISTINCT FROM
        lag(territory) OVER (PARTITION BY area_key ORDER BY valid_from NULLS FIRST)
),
periods AS (
    SELECT *,
        lead(valid_from) OVER (PARTITION BY area_key ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM changes
)
SELECT area_key,
    row_number() OVER (PARTITION BY area_key ORDER BY valid_from NULLS FIRST)::INT AS version,
    territory, valid_from, valid_to
FROM periods WHERE territory IS NOT NULL
"""

TERRITORY_AS_OF = f"""
WITH history AS ({TERRITORY_HISTORY}),
permit AS (
    SELECT record_id, {area_key("area_name")} AS area_key, {to_utc("loaded_at")} AS landed
    FROM ({ELIGIBLE_PERMITS})
)
SELECT record_id, permit.area_key, past.territory AS territory_then,
    present.territory AS territory_now,
    past.territory IS DISTINCT FROM present.territory AS handover
FROM permit
LEFT JOIN history past ON past.area_key = permit.area_key
    AND coalesce(past.valid_from <= landed, true) AND coalesce(landed < past.valid_to, true)
LEFT JOIN history present ON present.area_key = permit.area_key AND present.valid_to IS NULL
"""

"""DuckDB SQL equivalents of the exact (non-approximate) jobs for unmatched areas."""

from permitloom.plans.common_sql import area_key
from permitloom.plans.ownership_sql import SPLIT_PERMITS, UNMATCHED_PERMITS
from permitloom.plans.territory_map_sql import AREA_LOOKUP

UNMATCHED_AREA_REPORT = f"""
SELECT upload_id, file_path, count(*) FILTER (owner IS NULL) AS unmatched_rows,
    count(DISTINCT area_name) FILTER (owner IS NULL) AS distinct_areas,
    count(owner) AS assigned_rows
FROM ({SPLIT_PERMITS}) LEFT JOIN uploads USING (upload_id)
GROUP BY ALL HAVING unmatched_rows > 0
"""

UNMATCHED_AREA_VALUES = f"""
SELECT area_name, area_key, count(*) AS unmatched_rows, count(DISTINCT upload_id) AS uploads,
    min(record_id) AS first_record_id
FROM ({UNMATCHED_PERMITS}) GROUP BY ALL
"""

AREA_FROM_ADDRESS = f"""
WITH addresses AS (
    SELECT record_id,
        regexp_replace(' ' || {area_key("site_address")} || ' ', ' +', ' ', 'g') AS text
    FROM ({UNMATCHED_PERMITS})
),
phrases AS (
    SELECT *, regexp_replace(' ' || area_key || ' ', ' +', ' ', 'g') AS phrase
    FROM ({AREA_LOOKUP}) WHERE area_key <> ' '
)
SELECT record_id, count(area_key)::INT AS candidates,
    first(area_key ORDER BY length(area_key) DESC, priority) AS matched_key,
    first(territory ORDER BY length(area_key) DESC, priority) AS territory
FROM addresses LEFT JOIN phrases ON contains(text, phrase)
GROUP BY record_id
"""

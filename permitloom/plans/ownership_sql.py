"""DuckDB SQL equivalents of the assignment jobs."""

from permitloom.plans.common_sql import area_key, is_blank, people, trim
from permitloom.plans.segmentation_sql import ELIGIBLE_PERMITS
from permitloom.plans.territory_map_sql import AREA_LOOKUP, TERRITORY_MERGE


def split_evenly(permits_sql: str, partition_key: str) -> str:
    """Return SQL that adds each row's ntile bucket (``seat``) and owner within its partition."""
    return f"""
    SELECT *, {people("territory")}[seat] AS owner
    FROM (
        SELECT *, ntile(len(string_split(territory, '/')))
            OVER (PARTITION BY {partition_key} ORDER BY record_id) AS seat
        FROM ({permits_sql})
    )"""


LOOKED_UP_PERMITS = f"""
SELECT permit.*, territory
FROM (SELECT *, {area_key("area_name")} AS area_key FROM ({ELIGIBLE_PERMITS})) permit
LEFT JOIN ({AREA_LOOKUP}) USING (area_key)
"""
SPLIT_PERMITS = split_evenly(LOOKED_UP_PERMITS, "upload_id, territory")
ASSIGNED_PERMITS = f"SELECT * FROM ({SPLIT_PERMITS}) WHERE owner IS NOT NULL"
UNMATCHED_PERMITS = (
    f"SELECT * EXCLUDE territory FROM ({LOOKED_UP_PERMITS}) WHERE territory IS NULL"
)

ASSIGN_OWNERS = (
    f"SELECT record_id, upload_id, area_key, territory, owner FROM ({SPLIT_PERMITS})"
)

RETRIED_PERMITS = f"""
SELECT record_id, upload_id, area_key, territory
FROM ({UNMATCHED_PERMITS}) LEFT JOIN ({TERRITORY_MERGE}) USING (area_key)
"""
REPROCESS_UNMATCHED = f"""
SELECT * EXCLUDE seat FROM ({split_evenly(RETRIED_PERMITS, "upload_id, territory")})
"""

MANUAL_ASSIGNMENT_MERGE = f"""
WITH latest AS (
    SELECT * FROM manual_assignments
    QUALIFY 1 = row_number()
        OVER (PARTITION BY record_id ORDER BY decided_at DESC, decision_id DESC)
)
SELECT permit.record_id, coalesce(permit.owner, {trim("latest.owner")}) AS owner,
    CASE WHEN permit.owner IS NOT NULL THEN 'territory'
        WHEN decision_id IS NOT NULL THEN 'manual' ELSE 'open' END AS source,
    decision_id
FROM ({ASSIGN_OWNERS}) permit
LEFT JOIN latest
    ON latest.record_id = permit.record_id AND permit.owner IS NULL AND NOT {is_blank("latest.owner")}
"""

BACKLOG_OWNER_SPLIT = f"""
SELECT record_id, territory,
    row_number() OVER (PARTITION BY territory ORDER BY record_id) - 1 AS turn, owner
FROM ({split_evenly(LOOKED_UP_PERMITS, "territory")}) WHERE territory IS NOT NULL
"""

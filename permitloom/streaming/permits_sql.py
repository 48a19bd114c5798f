"""DuckDB SQL for the final results of the permit streaming jobs."""

from permitloom.plans.common_sql import to_utc
from permitloom.plans.exports_sql import BATCH_POSITIONS
from permitloom.plans.intake_sql import VALID_UPLOAD_IDS
from permitloom.plans.ownership_sql import ASSIGN_OWNERS, UNMATCHED_PERMITS
from permitloom.plans.segmentation_sql import SEGMENT_PERMITS

STREAM_PERMIT_IMPORT = f"""
WITH exported AS (
    SELECT record_id, owner, batch_no, pos
    FROM ({ASSIGN_OWNERS}) JOIN ({BATCH_POSITIONS}) USING (record_id, upload_id)
    WHERE upload_id IN ({VALID_UPLOAD_IDS})
)
SELECT record_id, upload_id,
    CASE WHEN upload_id NOT IN ({VALID_UPLOAD_IDS}) THEN 'rejected'
        WHEN NOT eligible THEN 'ineligible' WHEN owner IS NULL THEN 'unmatched'
        ELSE 'assigned' END AS disposition,
    owner, batch_no, pos
FROM ({SEGMENT_PERMITS}) LEFT JOIN exported USING (record_id)
"""

STREAM_UNMATCHED_AREAS = f"""
SELECT area_key, count(*) AS unmatched_rows, {to_utc("min(loaded_at)")} AS first_seen,
    {to_utc("max(loaded_at)")} AS last_seen,
    last(area_name ORDER BY loaded_at, record_id) AS latest_spelling
FROM ({UNMATCHED_PERMITS}) GROUP BY area_key
"""

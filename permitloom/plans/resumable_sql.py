"""DuckDB SQL for the expected result of the crash recovery simulation."""

from permitloom.plans.common_sql import to_utc
from permitloom.plans.intake_sql import VALID_UPLOAD_IDS
from permitloom.plans.ownership_sql import ASSIGNED_PERMITS

IMPORT_RESTART = f"""
WITH exported AS (SELECT * FROM ({ASSIGNED_PERMITS}) WHERE upload_id IN ({VALID_UPLOAD_IDS}))
SELECT upload_id, if({to_utc("received_at")} < TIMESTAMP '2024-01-01', 1, 3) AS attempt,
    count(record_id) AS records, (records + 99) // 100 AS batches, records AS leads
FROM uploads LEFT JOIN exported USING (upload_id)
GROUP BY upload_id, attempt
"""

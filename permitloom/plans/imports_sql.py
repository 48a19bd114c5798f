"""DuckDB SQL equivalents of the end-to-end import jobs."""

from permitloom.plans.answers_sql import LEAD_CREATION_SUMMARY, PUSH_SUMMARY
from permitloom.plans.intake_sql import VALID_UPLOAD_IDS, VALIDATE_UPLOADS
from permitloom.plans.segmentation_sql import SEGMENT_REPORT
from permitloom.plans.unmatched_areas_sql import UNMATCHED_AREA_REPORT
from permitloom.streaming.permits_sql import STREAM_PERMIT_IMPORT

PERMIT_IMPORT_RUN = f"""
WITH figures AS (
    SELECT upload_id, total_rows, eligible, records AS assigned, eligible - records AS unmatched,
        succeeded, failed, leads_created
    FROM ({SEGMENT_REPORT})
    JOIN ({PUSH_SUMMARY}) USING (upload_id)
    JOIN ({LEAD_CREATION_SUMMARY}) USING (upload_id)
    WHERE upload_id IN ({VALID_UPLOAD_IDS})
),
results AS (
    SELECT *,
        CASE WHEN outcome <> 'valid' THEN outcome WHEN assigned = 0 THEN 'no_records'
            WHEN succeeded = 0 THEN 'push_failed' ELSE 'ok' END AS result
    FROM ({VALIDATE_UPLOADS}) LEFT JOIN figures USING (upload_id)
)
SELECT upload_id, result AS outcome, if(result = 'ok', 200, 400) AS status_code,
    result = 'ok' AS status,
    CASE result
        WHEN 'ok' THEN printf(
            'The CRM accepted %d records and created %d leads for %d assigned permits.',
            succeeded, leads_created, assigned)
        WHEN 'no_records' THEN 'The sheet has no eligible permit in a listed area.'
        WHEN 'push_failed' THEN 'The CRM accepted none of the sheet''s records.'
        ELSE message END AS message,
    coalesce(total_rows, 0) AS total_rows, coalesce(eligible, 0) AS eligible,
    coalesce(assigned, 0) AS assigned, coalesce(unmatched, 0) AS unmatched,
    coalesce(succeeded, 0) AS succeeded, coalesce(failed, 0) AS failed,
    coalesce(leads_created, 0) AS leads_created
FROM results
"""

REVIEW_WORKBOOKS = f"""
WITH numbered AS (
    SELECT *, row_number()
        OVER (PARTITION BY upload_id, disposition ORDER BY batch_no, pos, record_id) - 1 AS place
    FROM ({STREAM_PERMIT_IMPORT}) WHERE disposition <> 'rejected'
)
SELECT upload_id, disposition, place // 10000 AS part,
    printf('upload-%d-%s-%d.xlsx', upload_id, disposition, place // 10000) AS file_name,
    count(*) AS permits
FROM numbered GROUP BY ALL
"""

IMPORT_NOTICES = f"""
SELECT upload_id, kind, subject, body,
    string_agg(file_name, ',' ORDER BY disposition = 'ineligible', disposition, part) AS attachments
FROM (
    SELECT upload_id, 'segment_report' AS kind,
        'Eligibility report for ' || string_split(file_path, '/')[-1] AS subject,
        printf('Of %d permits, %d (%.1f%%) are eligible and %d (%.1f%%) are not. ',
            total_rows, eligible, eligible_pct, ineligible, ineligible_pct)
        || 'Please check whether the ineligible ones lack dwelling information, '
        || 'and send them again if so.' AS body
    FROM ({SEGMENT_REPORT}) WHERE total_rows > 0
    UNION ALL
    SELECT upload_id, 'unmatched_alert',
        'Areas without a sales owner in ' || string_split(file_path, '/')[-1],
        printf('%d eligible permits with %d different area names found no sales owner; ',
            unmatched_rows, distinct_areas)
        || assigned_rows || ' others did. '
        || 'Please add the areas to the territory map or assign the permits by hand.'
    FROM ({UNMATCHED_AREA_REPORT})
) JOIN ({REVIEW_WORKBOOKS}) USING (upload_id)
WHERE kind = 'segment_report' OR disposition = 'unmatched' GROUP BY ALL
"""

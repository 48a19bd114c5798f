"""DuckDB SQL equivalents of the segmentation jobs."""

from permitloom.plans.common_sql import KEYWORDS, is_blank

SEGMENT_PERMITS = f"""
SELECT record_id, upload_id, reason <> 'none' AS eligible, reason
FROM (
    SELECT *,
        CASE WHEN NOT {is_blank("dwelling_info")} THEN 'dwelling'
            WHEN regexp_matches(lower(nature), array_to_string({KEYWORDS}, '|')) THEN 'keyword'
            ELSE 'none' END AS reason
    FROM permits
)
"""

ELIGIBLE_PERMITS = f"""
SELECT * FROM permits WHERE record_id IN (SELECT record_id FROM ({SEGMENT_PERMITS}) WHERE eligible)
"""

SEGMENT_REPORT = f"""
SELECT *,
    round_even(1000 * eligible / greatest(total_rows, 1), 0) / 10 AS eligible_pct,
    round_even(1000 * ineligible / greatest(total_rows, 1), 0) / 10 AS ineligible_pct
FROM (
    SELECT upload_id, file_path, count(record_id) AS total_rows,
        count(*) FILTER (reason <> 'none') AS eligible,
        count(*) FILTER (reason = 'none') AS ineligible
    FROM uploads LEFT JOIN ({SEGMENT_PERMITS}) USING (upload_id)
    GROUP BY ALL
)
"""

KEYWORD_HITS = rf"""
WITH hits AS (
    SELECT keyword, record_id, record_id IS NOT NULL AND {is_blank("dwelling_info")} AS deciding,
        count(*) OVER (PARTITION BY record_id) AS keywords_hit,
        regexp_matches(lower(nature), '(^|\PL)' || keyword || '(\PL|$)') AS stands_alone
    FROM (SELECT unnest({KEYWORDS}) AS keyword)
    LEFT JOIN permits ON contains(lower(nature), keyword)
)
SELECT keyword, count(record_id) AS hits, count(*) FILTER (deciding) AS deciding_hits,
    count(*) FILTER (deciding AND keywords_hit = 1) AS sole_hits,
    count(*) FILTER (NOT stands_alone) AS inside_word_hits
FROM hits GROUP BY keyword
"""

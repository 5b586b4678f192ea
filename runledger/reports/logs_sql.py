"""DuckDB SQL reference queries for the run log reports."""

from runledger.plans.views_sql import VIEWS, utc_date

CHUNK_OFFSETS = f"""{VIEWS}
SELECT execution_run_id, seq, storage_key, byte_length,
    (sum(byte_length) OVER in_turn - byte_length)::BIGINT AS start_offset,
    (sum(byte_length) OVER in_turn)::BIGINT AS end_offset,
    seq > 1 AND lag(seq) OVER in_turn IS DISTINCT FROM seq - 1 AS after_gap
FROM first_chunks
WINDOW in_turn AS (PARTITION BY execution_run_id ORDER BY seq)
"""

FAILED_RUN_LOG_TAILS = f"""{VIEWS},
laid_out AS (
    SELECT *, max(end_offset) OVER (PARTITION BY execution_run_id) - 16384 AS tail_start
    FROM ({CHUNK_OFFSETS})
)
SELECT execution_run_id, seq, storage_key, greatest(tail_start - start_offset, 0) AS read_from,
    byte_length - read_from AS read_bytes
FROM laid_out
WHERE read_bytes > 0 AND execution_run_id IN (SELECT id FROM projected_runs WHERE state = 'failed')
"""

LOG_COMPLETENESS = f"""{VIEWS}
SELECT execution_run_id, coalesce(e.n, 0) AS events, coalesce(c.n, 0) AS chunks,
    coalesce(c.bytes, 0)::BIGINT AS log_bytes, coalesce(c.absent, 0) AS missing_chunks,
    CASE WHEN execution_run_id NOT IN (SELECT id FROM execution_runs) THEN 'unknown_run'
        WHEN c.n IS NULL THEN 'no_log' WHEN e.n IS NULL THEN 'no_events'
        WHEN c.absent > 0 THEN 'gaps' ELSE 'complete' END AS verdict
FROM (SELECT execution_run_id, count(*) AS n FROM first_events GROUP BY ALL) e
FULL JOIN (
    SELECT execution_run_id, count(*) AS n, sum(byte_length) AS bytes,
        max(seq) FILTER (seq >= 1) - count(*) FILTER (seq >= 1) AS absent
    FROM first_chunks GROUP BY ALL
) c USING (execution_run_id)
"""

UNREFERENCED_OBJECTS = f"""{VIEWS}
SELECT s.storage_key, execution_run_id, seq, s.byte_length, s.ts AS uploaded_at,
    c.storage_key AS kept_storage_key
FROM log_chunk_stream s JOIN first_chunks c USING (execution_run_id, seq)
WHERE s.storage_key NOT IN (SELECT storage_key FROM first_chunks)
QUALIFY row_number() OVER (PARTITION BY s.storage_key ORDER BY s.arrival) = 1
"""

STORAGE_ROLLUP = f"""{VIEWS},
owned AS (
    SELECT c.*, {utc_date("c.ts")} AS day, j.unified_job_template_id,
        (SELECT organization_id FROM job_templates t
            WHERE t.unified_job_template_id = j.unified_job_template_id
            ORDER BY t.id LIMIT 1) AS organization_id
    FROM first_chunks c
    LEFT JOIN execution_runs r ON r.id = c.execution_run_id
    LEFT JOIN unified_jobs j ON j.id = r.unified_job_id
)
SELECT
    CASE grouping(organization_id, unified_job_template_id, day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'template' WHEN 3 THEN 'organization' ELSE 'total'
    END AS level,
    organization_id, unified_job_template_id, day, count(DISTINCT execution_run_id) AS runs,
    count(*) AS chunks, sum(byte_length)::BIGINT AS log_bytes
FROM owned
GROUP BY ROLLUP (organization_id, unified_job_template_id, day)
HAVING count(*) > 0
"""

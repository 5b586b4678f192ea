"""DuckDB reference SQL for the row counts that retention deletes and keeps."""

from runledger.defaults import RETAIN_FROM
from runledger.plans.views_sql import TERMINAL_STATES_SQL, VIEWS

PURGED_ROW_COUNTS = f"""{VIEWS},
old_jobs AS (
    SELECT id FROM unified_jobs
    WHERE status IN {TERMINAL_STATES_SQL} AND finished_at < TIMESTAMPTZ '{RETAIN_FROM}'
),
old_runs AS (SELECT id FROM execution_runs WHERE unified_job_id IN (FROM old_jobs))
SELECT table_name, rows_deleted, total - rows_deleted AS rows_kept
FROM (
    SELECT 'unified_jobs', count(*) FILTER (id IN (FROM old_jobs)), count(*) FROM unified_jobs
    UNION ALL
    SELECT 'execution_runs', count(*) FILTER (id IN (FROM old_runs)), count(*) FROM execution_runs
    UNION ALL
    SELECT 'job_events', count(*) FILTER (execution_run_id IN (FROM old_runs)), count(*)
    FROM known_events
    UNION ALL
    SELECT 'job_output_chunks', count(*) FILTER (execution_run_id IN (FROM old_runs)), count(*)
    FROM first_chunks
) AS counts(table_name, rows_deleted, total)
"""

"""DuckDB reference SQL for the rebuild from an exported log."""

from runledger.plans.views_sql import (
    TERMINAL_EVENT_TYPES_SQL,
    TASK_OUTCOMES_SQL,
    TERMINAL_STATES_SQL,
)

REBUILT_RUNS = f"""
WITH rebuilt AS (
    SELECT execution_run_id,
        CASE arg_min(event_type, (id, seq)) FILTER (event_type IN {TERMINAL_EVENT_TYPES_SQL})
            WHEN 'JOB_COMPLETED' THEN 'successful' WHEN 'JOB_FAILED' THEN 'failed'
            WHEN 'JOB_CANCELED' THEN 'canceled'
            ELSE CASE WHEN bool_or(event_type = 'JOB_STARTED') THEN 'running' ELSE 'pending' END
        END AS state,
        arg_min(created_at, (id, seq))
            FILTER (event_type = 'JOB_STARTED' OR event_type IN {TERMINAL_EVENT_TYPES_SQL}) AS started_at,
        arg_min(created_at, (id, seq)) FILTER (event_type IN {TERMINAL_EVENT_TYPES_SQL}) AS finished_at,
        max(seq) AS last_event_seq,
        count(host_id) FILTER (
            CASE WHEN json_valid(event_data) THEN event_data ->> '$.outcome' END IN {TASK_OUTCOMES_SQL}
        ) AS host_results
    FROM job_event_archive GROUP BY execution_run_id
)
SELECT b.*,
    CASE WHEN r.id IS NULL THEN 'unknown_run'
        WHEN r.state IN ('lost', 'reconciling') AND b.state NOT IN {TERMINAL_STATES_SQL} THEN 'provisional'
        WHEN r.state <> b.state THEN 'state_differs'
        WHEN r.last_event_seq IS DISTINCT FROM b.last_event_seq THEN 'cursor_differs'
        WHEN r.started_at IS DISTINCT FROM b.started_at
            OR r.finished_at IS DISTINCT FROM b.finished_at THEN 'times_differ'
        ELSE 'agrees' END AS verdict
FROM rebuilt b LEFT JOIN execution_runs r ON r.id = b.execution_run_id
"""

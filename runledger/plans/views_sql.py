"""Shared CTEs and helpers for the DuckDB reference SQL that defines each query's expected result.

The statements in the ``*_sql`` modules favor readability over scalability. They read views named
after the input tables, and the tests compare every query with its reference statement.
"""

TERMINAL_STATES_SQL = "('successful', 'failed', 'canceled')"
TERMINAL_EVENT_TYPES_SQL = "('JOB_COMPLETED', 'JOB_FAILED', 'JOB_CANCELED')"
TASK_OUTCOMES_SQL = "('changed', 'failed', 'ok', 'skipped', 'unreachable')"
FAILURE_OUTCOMES_SQL = "('failed', 'unreachable')"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for ``end`` minus ``start`` in seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def utc_date(ts: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({ts}))::DATE"


def floor_time(ts: str, bucket_seconds: int) -> str:
    """Return SQL that rounds a timestamp down to a multiple of ``bucket_seconds``."""
    return (
        f"to_timestamp(floor(epoch_us({ts}) / {bucket_seconds}e6) * {bucket_seconds})"
    )


def nearest_rank(value: str, percent: int) -> str:
    """Return SQL for the nearest-rank percentile, at ascending rank ``ceil(percent * n / 100)``."""
    rank = f"(count({value}) * {percent} + 99) // 100"
    return f"list_sort(list({value}), 'ASC', 'NULLS LAST')[{rank}]"


VIEWS = f"""
WITH RECURSIVE
first_events AS (
    SELECT *,
        CASE WHEN json_valid(diagnostic) THEN diagnostic ->> '$.outcome' END AS outcome,
        CASE event_type
            WHEN 'JOB_STARTED' THEN 'running' WHEN 'JOB_COMPLETED' THEN 'successful'
            WHEN 'JOB_FAILED' THEN 'failed' WHEN 'JOB_CANCELED' THEN 'canceled'
        END AS target_state
    FROM job_event_stream
    QUALIFY row_number() OVER (PARTITION BY execution_run_id, seq ORDER BY arrival) = 1
),
first_chunks AS (
    SELECT * FROM log_chunk_stream
    QUALIFY row_number() OVER (PARTITION BY execution_run_id, seq ORDER BY arrival) = 1
),
known_events AS (
    SELECT e.* EXCLUDE (unified_job_id), e.unified_job_id AS claimed_job_id,
        r.unified_job_id, r.state AS stored_state, j.unified_job_template_id
    FROM first_events e
    JOIN execution_runs r ON r.id = e.execution_run_id
    LEFT JOIN unified_jobs j ON j.id = r.unified_job_id
),
template_hosts AS (
    SELECT t.unified_job_template_id, h.name AS host, min(h.id) AS host_id
    FROM job_templates t JOIN hosts h USING (inventory_id)
    GROUP BY ALL
),
hosted_events AS (
    SELECT e.*, CASE WHEN e.host <> '' THEN h.host_id END AS host_id
    FROM known_events e LEFT JOIN template_hosts h USING (unified_job_template_id, host)
),
host_results AS (
    SELECT * FROM hosted_events WHERE host_id IS NOT NULL AND outcome IN {TASK_OUTCOMES_SQL}
),
turns AS (
    SELECT *,
        CASE WHEN stored_state IN {TERMINAL_STATES_SQL} THEN stored_state ELSE coalesce(
            arg_min(target_state, arrival) FILTER (target_state IN {TERMINAL_STATES_SQL}) OVER earlier,
            arg_max(target_state, arrival) OVER earlier,
            stored_state
        ) END AS run_state
    FROM known_events
    WHERE target_state IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY execution_run_id ORDER BY arrival
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
moves AS (
    SELECT *, target_state IN {TERMINAL_STATES_SQL} AS terminal,
        CASE target_state
            WHEN 'running' THEN 'started' WHEN 'successful' THEN 'success'
            WHEN 'failed' THEN 'error'
        END AS notification_event
    FROM turns
    WHERE run_state NOT IN {TERMINAL_STATES_SQL} AND run_state <> target_state
),
projected_runs AS (
    SELECT r.id, r.unified_job_id,
        coalesce(m.state, r.state) AS state,
        coalesce(r.started_at, m.first_ts) AS started_at,
        coalesce(m.ending_ts, r.finished_at) AS finished_at,
        greatest(r.last_event_seq, e.top_seq) AS last_event_seq,
        coalesce(e.logged, 0) AS events_logged
    FROM execution_runs r
    LEFT JOIN (
        SELECT execution_run_id AS id, arg_max(target_state, arrival) AS state,
            arg_min(ts, arrival) AS first_ts, max(ts) FILTER (terminal) AS ending_ts
        FROM moves GROUP BY ALL
    ) m USING (id)
    LEFT JOIN (
        SELECT execution_run_id AS id, max(seq) AS top_seq, count(*) AS logged
        FROM first_events GROUP BY ALL
    ) e USING (id)
),
sourced_jobs AS (
    SELECT j.*, s.id AS source_id, s.name AS source_name, s.inventory_id, s.inventory_name,
        s.organization_id, s.organization_name
    FROM unified_jobs j
    LEFT JOIN inventory_sources s ON s.id = CASE WHEN json_valid(job_args) THEN
        CASE WHEN json_type(job_args, '$.inventory_source_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(job_args ->> '$.inventory_source_id' AS BIGINT) END END
),
watchers AS (
    SELECT DISTINCT j.id AS unified_job_id, p.id AS notification_policy_id, p.organization_id,
        p.notification_template_id, p.resource_type, p.resource_id, p.event,
        n.name AS target_name, n.notification_type AS target_type,
        left(CASE WHEN p.resource_type = 'job_template' THEN j.name
            ELSE j.organization_name || ' / ' || j.source_name END, 255) AS subject_name,
        CASE WHEN p.resource_type = 'job_template' THEN 'job' ELSE 'inventory sync' END
            AS subject_kind
    FROM sourced_jobs j
    LEFT JOIN job_templates t USING (unified_job_template_id)
    JOIN notification_policies p
        ON p.resource_id = CASE p.resource_type
            WHEN 'job_template' THEN t.id WHEN 'inventory_source' THEN j.source_id END
    JOIN notification_templates n ON n.id = p.notification_template_id
    WHERE p.team_id IS NULL
),
notices AS (
    SELECT w.*, m.execution_run_id, m.seq, w.unified_job_id AS subject_id,
        'job_event' AS occurrence_type,
        format('{{}}:{{}}', m.execution_run_id, m.seq) AS occurrence_id,
        format('job-event:{{}}:{{}}:policy:{{}}', m.execution_run_id, m.seq, notification_policy_id)
            AS idempotency_key
    FROM moves m
    JOIN watchers w ON w.unified_job_id = m.unified_job_id AND w.event = m.notification_event
),
new_notices AS (
    SELECT * FROM notices ANTI JOIN notification_deliveries USING (idempotency_key)
)
"""

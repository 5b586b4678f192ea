"""DuckDB reference queries for the expected output of the job event batch jobs."""

from runledger.defaults import LOAD_CUTOFF
from runledger.plans.views_sql import (
    TERMINAL_EVENT_TYPES_SQL,
    TERMINAL_STATES_SQL,
    VIEWS,
)

RUN_TABLE = f"{VIEWS} SELECT * EXCLUDE (events_logged) FROM projected_runs"

SECOND_LOAD_CHANGES = f"""
WITH loaded AS (
    SELECT *, received_at >= TIMESTAMPTZ '{LOAD_CUTOFF}' AS is_second,
        row_number() OVER (ORDER BY is_second, arrival) AS turn,
        row_number() OVER (PARTITION BY execution_run_id, seq ORDER BY is_second, arrival) = 1
            AS is_new,
        CASE event_type WHEN 'JOB_COMPLETED' THEN 'successful' WHEN 'JOB_FAILED' THEN 'failed'
            WHEN 'JOB_CANCELED' THEN 'canceled' END AS ending
    FROM job_event_stream
)
SELECT r.id,
    CASE WHEN r.state IN {TERMINAL_STATES_SQL} THEN r.state ELSE coalesce(
        arg_min(ending, turn) FILTER (is_new AND NOT is_second AND event_type IN {TERMINAL_EVENT_TYPES_SQL}),
        max('running') FILTER (is_new AND NOT is_second AND event_type = 'JOB_STARTED'),
        r.state) END AS state_before,
    CASE WHEN r.state IN {TERMINAL_STATES_SQL} THEN r.state ELSE coalesce(
        arg_min(ending, turn) FILTER (is_new AND event_type IN {TERMINAL_EVENT_TYPES_SQL}),
        max('running') FILTER (is_new AND event_type = 'JOB_STARTED'),
        r.state) END AS state_after,
    greatest(r.last_event_seq, max(seq) FILTER (NOT is_second)) AS cursor_before,
    greatest(r.last_event_seq, max(seq)) AS cursor_after,
    count(*) FILTER (is_second AND is_new) AS new_events,
    count(*) FILTER (is_second AND NOT is_new) AS skipped_rows
FROM loaded JOIN execution_runs r ON r.id = execution_run_id
GROUP BY r.id, r.state, r.last_event_seq
HAVING bool_or(is_second)
"""

EVENT_LOG = f"""{VIEWS}
SELECT unified_job_id, execution_run_id, seq, event_type, host_id, task_name, play_name,
    coalesce(diagnostic, event_data, 'null') AS event_data, stdout_snippet, ts AS created_at
FROM hosted_events
"""

HELD_MESSAGES = """
SELECT DISTINCT arrival, execution_run_id, seq, event_type, received_at,
    arrival = min(arrival) OVER (PARTITION BY execution_run_id, seq) AS first_copy
FROM job_event_stream
WHERE execution_run_id NOT IN (SELECT id FROM execution_runs)
"""

DEDUPLICATED_EVENTS = (
    f"{VIEWS} SELECT * EXCLUDE (outcome, target_state) FROM first_events"
)

EVENT_JOBS = f"""{VIEWS}
SELECT execution_run_id, seq, claimed_job_id, unified_job_id FROM known_events
"""

EVENT_HOSTS = f"""{VIEWS}
SELECT execution_run_id, seq, unified_job_id, host, host_id FROM hosted_events
"""

STORED_PAYLOADS = f"""{VIEWS}
SELECT execution_run_id, seq,
    CASE WHEN diagnostic IS NOT NULL THEN 'diagnostic'
        WHEN event_data IS NOT NULL THEN 'event_data' ELSE 'none' END AS origin,
    coalesce(diagnostic, event_data, 'null') AS event_data
FROM first_events
"""

HOST_SUMMARIES = f"""{VIEWS}
SELECT unified_job_id, host_id,
    count(*) FILTER (outcome = 'changed') AS changed,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'ok') AS ok,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'unreachable') AS unreachable,
    max(ts) AS last_event_at
FROM host_results GROUP BY ALL
"""

LIFECYCLE_EVENTS = f"""{VIEWS}
SELECT execution_run_id, seq, arrival, event_type, target_state,
    target_state IN {TERMINAL_STATES_SQL} AS terminal, ts
FROM turns
"""

ACCEPTED_TRANSITIONS = f"""{VIEWS}
SELECT execution_run_id, seq, unified_job_id,
    row_number() OVER (PARTITION BY execution_run_id ORDER BY arrival)::INT AS step,
    run_state AS from_state, target_state AS to_state, terminal, notification_event, ts
FROM moves
"""

REJECTED_TRANSITIONS = f"""{VIEWS}
SELECT execution_run_id, seq, event_type, target_state, run_state,
    CASE WHEN run_state = target_state THEN 'same_state'
        WHEN target_state = 'running' THEN 'late_start' ELSE 'conflicting_end' END AS reason
FROM turns
WHERE run_state IN {TERMINAL_STATES_SQL} OR run_state = target_state
"""

RUN_CURSORS = f"""{VIEWS}
SELECT id, r.last_event_seq AS stored_seq, p.last_event_seq
FROM execution_runs r JOIN projected_runs p USING (id)
"""

JOB_STATES = f"""{VIEWS},
applied AS (
    SELECT m.unified_job_id AS id, arg_max(m.target_state, m.arrival) AS status,
        arg_min(m.ts, m.arrival) AS first_ts, max(m.ts) FILTER (m.terminal) AS ending_ts
    FROM moves m JOIN unified_jobs j ON j.id = m.unified_job_id
    WHERE j.status NOT IN {TERMINAL_STATES_SQL} AND NOT EXISTS (
        SELECT 1 FROM moves e
        WHERE e.unified_job_id = m.unified_job_id AND e.terminal AND e.arrival < m.arrival)
    GROUP BY ALL
)
SELECT id, coalesce(a.status, j.status) AS status,
    coalesce(j.started_at, a.first_ts) AS started_at,
    coalesce(a.ending_ts, j.finished_at) AS finished_at
FROM unified_jobs j LEFT JOIN applied a USING (id)
"""

EVENTS_PROJECTED = f"{VIEWS} SELECT count(*) AS total FROM known_events"

TERMINAL_TRANSITIONS = f"""{VIEWS}
SELECT status, (SELECT count(*) FROM moves WHERE target_state = status) AS total
FROM (VALUES ('successful'), ('failed'), ('canceled')) AS states(status)
"""

COUNTERS = f"""
SELECT 'events_projected_total' AS metric, 'all' AS status, total FROM ({EVENTS_PROJECTED})
UNION ALL
SELECT 'terminal_transitions_total', status, total FROM ({TERMINAL_TRANSITIONS})
"""

JOB_RESOURCES = f"""{VIEWS}
SELECT j.id AS unified_job_id, t.id AS job_template_id, source_id AS inventory_source_id,
    source_name, j.inventory_id, inventory_name, j.organization_id, organization_name
FROM sourced_jobs j LEFT JOIN job_templates t USING (unified_job_template_id)
"""

NOTIFIABLE_TRANSITIONS = f"""{VIEWS}
SELECT execution_run_id, seq, unified_job_id, notification_event AS event, ts
FROM moves WHERE notification_event IS NOT NULL
"""

POLICY_MATCHES = f"""{VIEWS}
SELECT execution_run_id, seq, notification_policy_id, event, resource_type, resource_id,
    notification_template_id
FROM notices
"""

DELIVERY_IDENTITIES = f"""{VIEWS}
SELECT idempotency_key, occurrence_type, occurrence_id, subject_id, subject_name, subject_kind
FROM notices
"""

QUEUED_DELIVERIES = f"""{VIEWS}
SELECT idempotency_key, organization_id, notification_policy_id, notification_template_id,
    target_name, target_type, resource_type, resource_id, event, occurrence_type, occurrence_id,
    subject_id, subject_name, subject_kind
FROM new_notices
"""

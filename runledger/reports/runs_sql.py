"""DuckDB SQL reference queries for the run reports."""

from runledger.defaults import PERIOD_CLOSED_AT, PERIOD_FIRST_DAY, PERIOD_LAST_DAY
from runledger.plans.views_sql import (
    TERMINAL_STATES_SQL,
    VIEWS,
    nearest_rank,
    seconds_between,
    utc_date,
)

LOST_RUN_RECOVERY = f"""{VIEWS}
SELECT id, r.state AS stored_state, p.state,
    CASE WHEN p.state IN {TERMINAL_STATES_SQL} THEN 'finished' WHEN p.state = 'running' THEN 'resumed'
        WHEN events_logged > 0 THEN 'heard' ELSE 'silent' END AS verdict,
    (SELECT arg_min(received_at, arrival) FROM moves WHERE execution_run_id = id) AS recovered_at,
    CASE WHEN p.state IN {TERMINAL_STATES_SQL} THEN {seconds_between("r.finished_at", "p.finished_at")} END
        AS finish_shift_seconds
FROM execution_runs r JOIN projected_runs p USING (id)
WHERE r.state IN ('lost', 'reconciling')
"""

JOB_RUN_MISMATCHES = f"""
WITH pairs AS (
    SELECT coalesce(j.id, r.unified_job_id) AS unified_job_id, j.status, r.state,
        count(r.id) OVER of_job AS runs, bool_or(r.state = j.status) OVER of_job AS one_agrees
    FROM unified_jobs j FULL JOIN execution_runs r ON r.unified_job_id = j.id
    WINDOW of_job AS (PARTITION BY coalesce(j.id, r.unified_job_id))
)
SELECT DISTINCT unified_job_id,
    CASE WHEN status IS NULL THEN 'missing_job'
        WHEN status = 'running' AND state IS NULL THEN 'running_without_run'
        WHEN status IN {TERMINAL_STATES_SQL} AND state NOT IN {TERMINAL_STATES_SQL} THEN 'ended_with_open_run'
        WHEN status NOT IN {TERMINAL_STATES_SQL} AND state IN {TERMINAL_STATES_SQL} THEN 'open_after_run_ended'
        WHEN state IN {TERMINAL_STATES_SQL} AND NOT one_agrees THEN 'ended_unlike_its_runs' END AS rule,
    status, runs
FROM pairs WHERE rule IS NOT NULL
"""

STALLED_RUNS = f"""{VIEWS}
SELECT id, unified_job_id, max(received_at) AS last_heard_at,
    floor({seconds_between("max(received_at)", f"TIMESTAMPTZ '{PERIOD_CLOSED_AT}'")})::BIGINT
        AS quiet_seconds,
    arg_max(task_name, seq) FILTER (task_name IS NOT NULL) AS last_task_name
FROM projected_runs
JOIN (
    SELECT execution_run_id, seq, received_at, task_name FROM first_events
    UNION ALL
    SELECT execution_run_id, seq, received_at, NULL FROM first_chunks
) ON execution_run_id = id
WHERE state NOT IN {TERMINAL_STATES_SQL}
GROUP BY id, unified_job_id
HAVING last_heard_at < TIMESTAMPTZ '{PERIOD_CLOSED_AT}' - to_hours(1)
"""

DAILY_RUN_STATES = f"""{VIEWS},
run_days AS (
    SELECT id, state,
        unnest(
            generate_series(DATE '{PERIOD_FIRST_DAY}', DATE '{PERIOD_LAST_DAY}', to_days(1))
        )::DATE AS day
    FROM execution_runs
)
SELECT day, state, count(*) AS runs
FROM (
    SELECT day, coalesce(arg_max(m.target_state, m.arrival), r.state) AS state
    FROM run_days r
    LEFT JOIN moves m ON m.execution_run_id = r.id AND {utc_date("m.received_at")} <= day
    GROUP BY r.id, r.state, day
)
GROUP BY ALL
"""

_TIMED_RUNS = f"""{VIEWS},
timed_runs AS (
    SELECT r.id, r.state, j.unified_job_template_id,
        CASE WHEN r.state = 'successful' AND r.started_at < r.finished_at
            THEN epoch_us(r.finished_at) - epoch_us(r.started_at) END AS micros
    FROM projected_runs r LEFT JOIN unified_jobs j ON j.id = r.unified_job_id
)
"""

TEMPLATE_RELIABILITY = f"""{_TIMED_RUNS}
SELECT unified_job_template_id, count(*) AS runs,
    count(*) FILTER (state = 'successful') AS successful,
    count(*) FILTER (state = 'failed') AS failed,
    count(*) FILTER (state = 'canceled') AS canceled,
    successful / nullif(successful + failed, 0) AS success_rate,
    {nearest_rank("micros", 50)} / 1e6 AS p50_seconds,
    {nearest_rank("micros", 95)} / 1e6 AS p95_seconds
FROM timed_runs
GROUP BY unified_job_template_id
"""

DURATION_OUTLIERS = f"""{_TIMED_RUNS},
centered AS (
    SELECT *, median(micros) OVER (PARTITION BY unified_job_template_id) AS middle
    FROM timed_runs
    WHERE micros IS NOT NULL AND unified_job_template_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY unified_job_template_id) >= 5
)
SELECT id, unified_job_template_id, micros / 1e6 AS duration_seconds,
    middle / 1e6 AS median_seconds, spread / 1e6 AS spread_seconds
FROM (
    SELECT *, median(abs(micros - middle)) OVER (PARTITION BY unified_job_template_id) AS spread
    FROM centered
)
WHERE micros > middle + 5 * spread
"""

HOURLY_LOAD = f"""{VIEWS},
run_hours AS (
    SELECT id, hour, greatest(began, hour) AS entered, least(ended, hour + 3600000000) AS gone
    FROM (
        SELECT id, epoch_us(started_at) AS began, epoch_us(finished_at) AS ended,
            unnest(range(began - began % 3600000000, ended, 3600000000)) AS hour
        FROM projected_runs
        WHERE state IN {TERMINAL_STATES_SQL} AND started_at < finished_at
    )
)
SELECT to_timestamp(hour // 1000000) AS hour_start, count(*) AS active_runs,
    max((SELECT count(*) FROM run_hours o
        WHERE o.hour = r.hour AND o.entered <= r.entered AND r.entered < o.gone)) AS peak_runs,
    sum(gone - entered) / 1e6 AS busy_seconds
FROM run_hours r
GROUP BY hour
"""

RERUN_OUTCOMES = f"""{VIEWS}
SELECT unified_job_id, count(*) AS runs, string_agg(state, '>' ORDER BY turn) AS states,
    coalesce(
        min(turn) FILTER (state IN ('failed', 'lost')) < max(turn) FILTER (state = 'successful'),
        false) AS rerun_helped,
    count(DISTINCT state) FILTER (state IN {TERMINAL_STATES_SQL}) > 1 AS endings_differ
FROM (SELECT *, row_number() OVER (ORDER BY started_at NULLS LAST, id) AS turn FROM projected_runs)
GROUP BY unified_job_id
HAVING runs > 1
"""

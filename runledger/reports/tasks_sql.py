"""DuckDB SQL reference queries for the task reports."""

from string import ascii_lowercase, ascii_uppercase

from runledger.plans.views_sql import (
    FAILURE_OUTCOMES_SQL,
    VIEWS,
    nearest_rank,
    seconds_between,
)

FIRST_FAILURES = f"""{VIEWS}
SELECT r.id AS execution_run_id, seq, host, task_name, outcome, stdout_snippet,
    count(DISTINCT host) OVER (PARTITION BY r.id) AS failing_hosts
FROM projected_runs r
LEFT JOIN (FROM first_events WHERE outcome IN {FAILURE_OUTCOMES_SQL} AND host <> '') e
    ON e.execution_run_id = r.id
WHERE r.state = 'failed'
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY seq) = 1
"""

TASK_DURATIONS = f"""{VIEWS},
timings AS (
    SELECT e.unified_job_template_id, e.task_name, {seconds_between("s.ts", "e.ts")} AS took
    FROM (FROM known_events WHERE event_type IN ('TASK_OK', 'TASK_FAILED')) e
    ASOF JOIN (FROM known_events WHERE event_type = 'TASK_STARTED') s
        ON s.execution_run_id = e.execution_run_id AND s.task_name = e.task_name AND e.seq > s.seq
)
SELECT unified_job_template_id, task_name, count(*) AS results, avg(took) AS mean_seconds,
    {nearest_rank("took", 95)} AS p95_seconds, max(took) AS max_seconds
FROM timings
WHERE took >= 0 AND unified_job_template_id IS NOT NULL
GROUP BY unified_job_template_id, task_name
"""

_TASK_RESULTS = f"""{VIEWS},
task_results AS (
    SELECT * FROM known_events
    WHERE outcome IN ('ok', 'changed', 'failed')
        AND unified_job_template_id IS NOT NULL AND task_name IS NOT NULL
)
"""

FAILURE_HOTSPOTS = f"""{_TASK_RESULTS}
SELECT unified_job_template_id,
    row_number() OVER (
        PARTITION BY unified_job_template_id ORDER BY failures DESC, results, task_name
    )::INT AS position,
    task_name, results, failures, failed_runs, failures / results AS failure_rate
FROM (
    SELECT unified_job_template_id, task_name, count(*) AS results,
        count(*) FILTER (outcome = 'failed') AS failures,
        count(DISTINCT execution_run_id) FILTER (outcome = 'failed') AS failed_runs
    FROM task_results GROUP BY ALL
)
WHERE failures > 0
QUALIFY position <= 3
"""

FAILURE_SIGNATURES = rf"""{VIEWS}
SELECT signature, count(*) AS events, count(DISTINCT execution_run_id) AS runs,
    min(ts) AS first_seen, max(ts) AS last_seen
FROM (
    SELECT execution_run_id, ts,
        split_part(coalesce(stdout_snippet, ''), chr(10), 1) AS headline,
        regexp_replace(headline, '\x1b\[[0-9;]*m', '', 'g') AS plain,
        translate(plain, '{ascii_uppercase}', '{ascii_lowercase}') AS folded,
        regexp_replace(folded, '[0-9]+', '#', 'g') AS masked,
        trim(regexp_replace(masked, '[ \t\r]+', ' ', 'g'), ' ') AS signature
    FROM first_events WHERE outcome IN {FAILURE_OUTCOMES_SQL}
)
GROUP BY signature
"""

FLAKY_TASKS = f"""{_TASK_RESULTS}
SELECT unified_job_template_id, task_name, count(flipped) AS pairs,
    count(*) FILTER (flipped) AS flips, flips / pairs AS flip_rate,
    count(DISTINCT host) FILTER (flipped) AS flipping_hosts
FROM (
    SELECT *, (outcome = 'failed') <> lag(outcome = 'failed') OVER (
        PARTITION BY unified_job_template_id, task_name, host ORDER BY ts, arrival) AS flipped
    FROM task_results WHERE host <> ''
)
GROUP BY unified_job_template_id, task_name
HAVING flips >= 2
"""

CONFIGURATION_DRIFT = f"""{_TASK_RESULTS}
SELECT unified_job_template_id, task_name, host, count(DISTINCT execution_run_id) AS runs,
    count(*) AS changes, min(ts) AS first_at, max(ts) AS last_at
FROM (
    SELECT * FROM task_results
    WHERE host <> '' AND outcome <> 'failed'
    QUALIFY bool_and(outcome = 'changed') OVER (
        PARTITION BY unified_job_template_id, task_name, host ORDER BY ts DESC, arrival DESC)
)
GROUP BY ALL
HAVING runs >= 3
"""

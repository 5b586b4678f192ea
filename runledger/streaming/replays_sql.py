"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from runledger.plans.deliveries_sql import DELIVERY_VIEWS, SETTLED_DELIVERIES
from runledger.plans.views_sql import (
    FAILURE_OUTCOMES_SQL,
    TASK_OUTCOMES_SQL,
    VIEWS,
    floor_time,
    seconds_between,
)

RUN_OVERVIEW = f"""{VIEWS}
SELECT id, state, events_logged,
    (SELECT count(*) FROM first_chunks WHERE execution_run_id = id) AS chunks_indexed,
    (SELECT count(target_type) FROM new_notices WHERE execution_run_id = id) AS notices_delivered
FROM projected_runs
"""

RUNS_WITH_EVENT_COUNTS = f"{VIEWS} SELECT * FROM projected_runs"

SETTLEMENTS = f"""{DELIVERY_VIEWS}
SELECT id, arrival, status, failure_code, next_attempt_at
FROM settling JOIN ({SETTLED_DELIVERIES}) USING (id)
"""

HOURLY_THROUGHPUT = f"""
SELECT {floor_time("received_at", 3600)} AS window_start, event_type,
    count(*) AS rows_received,
    count(*) FILTER (is_new) AS new_events,
    count(*) FILTER (NOT is_new) AS redeliveries,
    count(*) FILTER (is_new AND lag_seconds > 60) AS late_events,
    max(lag_seconds) FILTER (is_new) AS max_lag_seconds
FROM (
    SELECT *, {seconds_between("ts", "received_at")} AS lag_seconds,
        row_number() OVER (PARTITION BY execution_run_id, seq ORDER BY arrival) = 1 AS is_new
    FROM job_event_stream
)
GROUP BY ALL
"""

FAILURE_ALERTS = f"""{VIEWS}
SELECT {floor_time("ts", 900)} - to_minutes(back) AS window_start, unified_job_template_id,
    count(*) AS results, count(*) FILTER (outcome IN {FAILURE_OUTCOMES_SQL}) AS failures,
    failures / results AS failure_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM known_events)
WHERE unified_job_template_id IS NOT NULL AND outcome IN {TASK_OUTCOMES_SQL}
GROUP BY 1, 2
HAVING failures >= 3 AND failures * 10 >= results
"""

RUN_SESSIONS = f"""{VIEWS},
paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY execution_run_id ORDER BY ts) + to_seconds(300)
        AS after_silence
    FROM first_events
)
SELECT execution_run_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT *,
        count(*) FILTER (after_silence) OVER (PARTITION BY execution_run_id ORDER BY ts) AS spell
    FROM paused
)
GROUP BY execution_run_id, spell
"""

FAILURE_LOG_LINKS = f"""{VIEWS}
SELECT e.execution_run_id, e.seq, e.ts, c.seq AS chunk_seq, c.storage_key
FROM first_events e
LEFT JOIN first_chunks c
    ON c.execution_run_id = e.execution_run_id AND c.ts BETWEEN e.ts AND e.ts + to_seconds(300)
WHERE e.event_type IN ('TASK_FAILED', 'HOST_UNREACHABLE')
QUALIFY row_number() OVER (PARTITION BY e.execution_run_id, e.seq ORDER BY c.ts, c.seq) = 1
"""

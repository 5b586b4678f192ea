"""DuckDB SQL queries for the models' training and evaluation examples."""

from runledger.defaults import HISTORY_HOLDOUT_FROM, STREAM_HOLDOUT_FROM
from runledger.plans.views_sql import (
    TERMINAL_EVENT_TYPES_SQL,
    VIEWS,
    floor_time,
    seconds_between,
)
from runledger.vocabulary import TASK_OUTCOMES

HELD_OUT_RUN_LABELS = f"""{VIEWS}
SELECT execution_run_id, (event_type = 'JOB_FAILED')::INT AS label
FROM (
    SELECT * FROM known_events WHERE event_type IN {TERMINAL_EVENT_TYPES_SQL}
    QUALIFY row_number() OVER (PARTITION BY execution_run_id ORDER BY arrival) = 1
)
WHERE seq > 10 AND event_type <> 'JOB_CANCELED' AND ts >= TIMESTAMPTZ '{STREAM_HOLDOUT_FROM}'
"""

_DURATIONS = f"""
SELECT id, {seconds_between("started_at", "finished_at")} AS actual_seconds FROM execution_runs
WHERE state = 'successful' AND started_at < finished_at
"""

TRAINING_DURATIONS = (
    f"{_DURATIONS} AND started_at < TIMESTAMPTZ '{HISTORY_HOLDOUT_FROM}'"
)
HELD_OUT_DURATIONS = (
    f"{_DURATIONS} AND started_at >= TIMESTAMPTZ '{HISTORY_HOLDOUT_FROM}'"
)

SCORED_DELIVERIES = f"""
SELECT id,
    CASE WHEN first_attempt_at IS NOT NULL AND status IN ('failed', 'delivered')
        THEN (status = 'failed')::INT END AS label
FROM notification_deliveries
WHERE label IS NULL OR first_attempt_at >= TIMESTAMPTZ '{HISTORY_HOLDOUT_FROM}'
"""

HOST_PROFILES = f"""{VIEWS}
SELECT host_id, count(*), {", ".join(f"avg((outcome = '{o}')::INT)" for o in TASK_OUTCOMES)}
FROM host_results GROUP BY host_id HAVING count(*) >= 10
"""

HOURLY_VOLUMES = f"""{VIEWS}
SELECT {floor_time("received_at", 3600)}, count(*) FROM first_events GROUP BY 1
"""

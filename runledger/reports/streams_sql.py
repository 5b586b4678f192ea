"""DuckDB SQL reference queries for the event stream reports."""

from runledger.plans.views_sql import (
    TERMINAL_EVENT_TYPES_SQL,
    VIEWS,
    seconds_between,
    utc_date,
)
from runledger.reports.streams import CONTENT_COLUMNS


def _is_json_object(column: str) -> str:
    return f"CASE WHEN NOT json_valid({column}) THEN false ELSE json_type({column}) = 'OBJECT' END"


DAILY_QUALITY = f"""{VIEWS}
SELECT {utc_date("received_at")} AS day, count(*) AS rows_received,
    count(DISTINCT arrival) AS messages,
    count(*) FILTER (is_new) AS events,
    count(*) FILTER (is_new AND r.id IS NULL) AS unknown_run,
    count(*) FILTER (is_new AND e.unified_job_id NOT IN (0, r.unified_job_id)) AS wrong_job_id,
    count(*) FILTER (is_new AND event_type = '') AS empty_type,
    count(*) FILTER (is_new AND NOT ({_is_json_object("event_data")} AND {_is_json_object("diagnostic")}))
        AS bad_payload,
    count(*) FILTER (is_new AND ts > received_at + to_seconds(1)) AS clock_ahead
FROM (
    SELECT *, row_number() OVER (PARTITION BY execution_run_id, seq ORDER BY arrival) = 1 AS is_new
    FROM job_event_stream
) e
LEFT JOIN execution_runs r ON r.id = e.execution_run_id
GROUP BY ALL
"""

SEQUENCE_GAPS = """
SELECT execution_run_id,
    lag(seq, 1, 0) OVER (PARTITION BY execution_run_id ORDER BY seq) + 1 AS first_missing,
    seq - 1 AS last_missing, seq - first_missing AS missing
FROM (SELECT DISTINCT execution_run_id, seq FROM job_event_stream WHERE seq >= 1)
QUALIFY missing > 0
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in CONTENT_COLUMNS
)

CONFLICTING_REDELIVERIES = f"""
SELECT execution_run_id, seq, count(DISTINCT arrival) AS messages,
    count(DISTINCT row({", ".join(CONTENT_COLUMNS)})) AS versions,
    min(arrival) AS kept_arrival, concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM job_event_stream
GROUP BY execution_run_id, seq
HAVING versions > 1
"""

REDELIVERY_DELAYS = f"""{VIEWS}
SELECT event_type, count(*) AS copies,
    count(*) FILTER (delay > 60) AS after_one_minute,
    count(*) FILTER (delay > 3600) AS after_one_hour,
    count(*) FILTER (delay > 86400) AS after_one_day,
    count(*) FILTER (delay > 604800) AS after_one_week,
    max(delay) AS max_delay_seconds
FROM (
    SELECT DISTINCT c.arrival, c.event_type, {seconds_between("e.received_at", "c.received_at")} AS delay
    FROM job_event_stream c JOIN first_events e USING (execution_run_id, seq)
    WHERE c.arrival <> e.arrival
)
GROUP BY event_type
"""

OUT_OF_ORDER_EVENTS = f"""{VIEWS}
SELECT execution_run_id, seq, event_type, max(seq) OVER earlier AS cursor_before,
    cursor_before - seq AS seqs_behind, {seconds_between("ts", "max(ts) OVER earlier")} AS seconds_behind
FROM first_events
WINDOW earlier AS (
    PARTITION BY execution_run_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY seq < cursor_before
"""

CONFLICTING_TERMINAL_EVENTS = f"""{VIEWS}
SELECT execution_run_id, count(*) AS endings,
    first(target_state ORDER BY arrival) AS by_arrival,
    first(target_state ORDER BY seq) AS by_seq,
    first(target_state ORDER BY ts, arrival) AS by_time,
    NOT (by_arrival = by_seq AND by_seq = by_time) AS order_matters
FROM first_events
WHERE event_type IN {TERMINAL_EVENT_TYPES_SQL}
GROUP BY execution_run_id
HAVING count(DISTINCT target_state) > 1
"""

PAYLOAD_PROFILE = f"""{VIEWS}
SELECT event_type, member,
    CASE json_type(document, '/' || replace(replace(member, '~', '~0'), '/', '~1'))
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
    count(*) AS events, min(ts) AS first_seen, max(ts) AS last_seen
FROM (
    SELECT event_type, ts, unnest(list_distinct(json_keys(document))) AS member, document
    FROM (
        SELECT *, CASE WHEN {_is_json_object("event_data")} THEN event_data END AS document
        FROM first_events
    )
)
GROUP BY ALL
"""

NOISY_SOURCES = """
SELECT dimension, item, count(*) AS estimated_rows
FROM (SELECT execution_run_id, host, task_name FROM job_event_stream)
UNPIVOT (item FOR dimension IN (execution_run_id, host, task_name))
GROUP BY ALL
HAVING count(*) * 200 >= (SELECT count(*) FROM job_event_stream)
"""

# Sorted ingest lags per day: the exact values behind the approximate percentiles.
DAILY_LAGS = f"""{VIEWS}
SELECT {utc_date("received_at")}, list_sort(list({seconds_between("ts", "received_at")}))
FROM first_events GROUP BY ALL
"""

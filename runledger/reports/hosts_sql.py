"""DuckDB reference SQL for the host reports."""

from string import ascii_lowercase, ascii_uppercase

from runledger.plans.views_sql import FAILURE_OUTCOMES_SQL, VIEWS, utc_date


def _normalize_host_name(name: str) -> str:
    return f"translate(trim({name}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


UNMATCHED_HOSTS = f"""{VIEWS},
unmatched AS (
    SELECT unified_job_template_id, host, count(*) AS events,
        count(DISTINCT execution_run_id) AS runs
    FROM hosted_events WHERE host <> '' AND host_id IS NULL GROUP BY ALL
),
suggested AS (
    SELECT *,
        (SELECT min(host_id) FROM template_hosts h
            WHERE h.unified_job_template_id = u.unified_job_template_id
                AND {_normalize_host_name("h.host")} = {_normalize_host_name("u.host")}) AS suggested_host_id
    FROM unmatched u
)
SELECT *,
    CASE
        WHEN NOT EXISTS (
            SELECT 1 FROM job_templates t
            WHERE t.unified_job_template_id = s.unified_job_template_id
                AND t.inventory_id IS NOT NULL) THEN 'no_inventory'
        WHEN suggested_host_id IS NOT NULL THEN 'spelling'
        WHEN host IN (SELECT name FROM hosts) THEN 'other_inventory'
        ELSE 'unknown'
    END AS reason
FROM suggested s
"""

LATEST_STATUS = f"""{VIEWS}
SELECT h.id AS host_id, h.inventory_id, count(DISTINCT unified_job_id) AS jobs,
    last(outcome ORDER BY ts, arrival) AS last_outcome,
    last(unified_job_id ORDER BY ts, arrival) AS last_job_id,
    max(ts) AS last_event_at, max(ts) FILTER (outcome IN ('ok', 'changed')) AS last_good_at
FROM hosts h LEFT JOIN host_results r ON r.host_id = h.id
GROUP BY h.id, h.inventory_id
"""

OUTAGE_WINDOWS = f"""{VIEWS},
placed AS (
    SELECT *, lead(ts) OVER in_time AS next_ts,
        row_number() OVER in_time - row_number() OVER (
            PARTITION BY host_id, outcome = 'unreachable' ORDER BY ts, arrival) AS stretch
    FROM host_results
    WINDOW in_time AS (PARTITION BY host_id ORDER BY ts, arrival)
)
SELECT host_id, row_number() OVER (PARTITION BY host_id ORDER BY stretch)::INT AS outage,
    min(ts) AS first_at, max(ts) AS last_at, count(*) AS events,
    count(DISTINCT execution_run_id) AS runs, last(next_ts ORDER BY ts, arrival) AS recovered_at
FROM placed
WHERE outcome = 'unreachable'
GROUP BY host_id, stretch
"""

OVERLAPPING_RUNS = f"""{VIEWS},
visits AS (
    SELECT host_id, execution_run_id AS run, min(ts) AS first_at, max(ts) AS last_at
    FROM hosted_events GROUP BY ALL
)
SELECT a.host_id, a.run AS run_a, b.run AS run_b,
    greatest(a.first_at, b.first_at) AS overlap_from, least(a.last_at, b.last_at) AS overlap_to
FROM visits a
JOIN visits b ON a.host_id = b.host_id AND a.run < b.run
    AND a.first_at <= b.last_at AND b.first_at <= a.last_at
"""

# The exact distinct (organization, day, host) tuples whose counts the sketches estimate.
HOST_DAYS = f"""{VIEWS}
SELECT DISTINCT
    (SELECT organization_id FROM job_templates t
        WHERE t.unified_job_template_id = e.unified_job_template_id ORDER BY id LIMIT 1),
    {utc_date("ts")}, host
FROM known_events e WHERE host <> ''
"""

# Host failures. Hosts that share a run and day belong to the same connected component.
HOST_FAILURES = f"""{VIEWS}
SELECT host_id, execution_run_id, {utc_date("ts")} FROM host_results WHERE outcome IN {FAILURE_OUTCOMES_SQL}
"""

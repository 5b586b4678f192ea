"""DuckDB SQL reference queries for the notification reports."""

from runledger.plans.deliveries_sql import (
    DELIVERY_VIEWS,
    NOW,
    REPORT_VERDICTS,
    delay_seconds,
)
from runledger.plans.views_sql import VIEWS, floor_time, nearest_rank, seconds_between

POLICY_AUDIT = """
SELECT id,
    CASE WHEN team_id IS NOT NULL THEN 'team_scoped'
        WHEN (resource_type IN ('job_template', 'inventory_source')) IS NOT TRUE
            THEN 'other_resource'
        WHEN (event IN ('started', 'success', 'error')) IS NOT TRUE THEN 'other_event'
        WHEN (CASE WHEN resource_type = 'job_template'
            THEN resource_id IN (SELECT id FROM job_templates)
            ELSE resource_id IN (SELECT id FROM inventory_sources) END) IS NOT TRUE
            THEN 'missing_resource'
        WHEN (notification_template_id IN (SELECT id FROM notification_templates)) IS NOT TRUE
            THEN 'missing_target'
        WHEN notification_template_id IN (
            SELECT id FROM notification_templates WHERE notification_type IS NULL)
            THEN 'untyped_target'
        WHEN id > min(id) OVER (
            PARTITION BY team_id, resource_type, resource_id, event, notification_template_id)
            THEN 'duplicate'
        ELSE 'active' END AS verdict,
    (SELECT count(*) FROM notification_deliveries WHERE notification_policy_id = p.id)
        AS deliveries,
    (SELECT count(*) FROM notification_deliveries
        WHERE notification_policy_id = p.id AND status = 'failed') AS failed_deliveries
FROM notification_policies p
"""

UNWATCHED_FAILURES = f"""{VIEWS}
SELECT execution_run_id, unified_job_id, unified_job_template_id, ts AS failed_at
FROM moves
WHERE target_state = 'failed'
    AND unified_job_id NOT IN (SELECT unified_job_id FROM watchers WHERE event = 'error')
"""

MISSING_NOTIFICATIONS = f"""{VIEWS}
SELECT r.id AS execution_run_id, w.notification_policy_id, w.event, r.unified_job_id, r.finished_at
FROM execution_runs r
JOIN watchers w ON w.unified_job_id = r.unified_job_id
    AND w.event = CASE r.state WHEN 'successful' THEN 'success' WHEN 'failed' THEN 'error' END
WHERE NOT EXISTS (
    SELECT 1 FROM notification_deliveries d
    WHERE d.notification_policy_id = w.notification_policy_id AND d.event = w.event
        AND d.occurrence_type = 'job_event' AND split_part(d.occurrence_id, ':', 1) = r.id)
"""

NOTIFICATION_BURSTS = f"""{VIEWS}
SELECT notification_template_id, sum(n)::BIGINT AS notices, count(*) AS active_minutes,
    max(n) AS peak_notices, first(minute ORDER BY n DESC, minute) AS peak_minute
FROM (
    SELECT notification_template_id, {floor_time("ts", 60)} AS minute, count(*) AS n
    FROM notices JOIN moves USING (execution_run_id, seq) GROUP BY ALL
)
GROUP BY notification_template_id
"""

WORKER_HEALTH = f"""
SELECT lease_owner, count(id) AS leases,
    count(*) FILTER (lease_expires_at <= {NOW}) AS expired_leases,
    count(verdict) AS reports, count(*) FILTER (verdict <> 'current') AS stale_reports,
    max(last_attempt_at) AS last_claim_at
FROM (
    SELECT * FROM notification_deliveries WHERE status = 'sending' AND lease_owner IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT arrival, lease_owner, verdict
    FROM send_results JOIN ({REPORT_VERDICTS}) USING (arrival)
)
GROUP BY lease_owner
"""

DELIVERY_AUDIT = """
SELECT d.id, d.organization_id, d.status, d.attempt_count, count(a.outcome) AS logged_attempts,
    count(*) FILTER (a.outcome = 'delivered') AS delivered_attempts,
    count(*) FILTER (a.failure_code = 'worker_lease_expired') AS lease_expiries
FROM notification_deliveries d LEFT JOIN notification_delivery_attempts a ON a.delivery_id = d.id
GROUP BY ALL
"""

RETRY_SCHEDULE = f"""
SELECT a.delivery_id, a.attempt_number,
    CASE WHEN a.failure_code = 'worker_lease_expired' THEN 0
        ELSE {delay_seconds("a.attempt_number")} END AS delay_seconds,
    a.finished_at + to_seconds(delay_seconds) AS planned_at, n.started_at AS retried_at,
    {seconds_between("planned_at", "retried_at")} AS late_seconds
FROM notification_delivery_attempts a
LEFT JOIN notification_delivery_attempts n
    ON n.delivery_id = a.delivery_id AND n.attempt_number = a.attempt_number::BIGINT + 1
WHERE a.outcome = 'transient_failure'
"""

_ATTEMPTS = """
WITH tried AS (
    SELECT a.*, d.notification_template_id, d.target_type
    FROM notification_delivery_attempts a JOIN notification_deliveries d ON d.id = a.delivery_id
)
"""

TARGET_RELIABILITY = f"""{_ATTEMPTS}
SELECT notification_template_id, count(*) AS deliveries,
    count(*) FILTER (status = 'delivered') AS delivered,
    count(*) FILTER (status = 'failed') AS failed,
    (SELECT count(*) FROM tried t
        WHERE t.notification_template_id IS NOT DISTINCT FROM d.notification_template_id)
        AS attempts,
    (SELECT failure_code FROM tried t
        WHERE t.notification_template_id IS NOT DISTINCT FROM d.notification_template_id
            AND failure_code IS NOT NULL
        GROUP BY failure_code ORDER BY count(*) DESC, failure_code LIMIT 1) AS top_failure_code,
    {nearest_rank("took", 50)} AS p50_seconds, {nearest_rank("took", 95)} AS p95_seconds
FROM (
    SELECT notification_template_id, status,
        CASE WHEN status = 'delivered' THEN {seconds_between("first_attempt_at", "delivered_at")} END
            AS took
    FROM notification_deliveries
) d
GROUP BY notification_template_id
"""

TARGET_OUTAGES = f"""{_ATTEMPTS},
placed AS (
    SELECT *, lead(started_at) OVER in_time AS next_start, row_number() OVER in_time AS turn,
        count(*) FILTER (outcome = 'delivered') OVER in_time AS stretch
    FROM tried
    WHERE notification_template_id IS NOT NULL
    WINDOW in_time AS (
        PARTITION BY notification_template_id ORDER BY started_at, delivery_id, attempt_number)
)
SELECT notification_template_id,
    row_number() OVER (PARTITION BY notification_template_id ORDER BY stretch)::INT AS outage,
    min(started_at) AS first_at, max(finished_at) AS last_at, count(*) AS attempts,
    count(DISTINCT delivery_id) AS deliveries, last(next_start ORDER BY turn) AS recovered_at
FROM placed
WHERE outcome <> 'delivered'
GROUP BY notification_template_id, stretch
HAVING attempts >= 5 AND deliveries >= 2
"""

BACKLOG = f"""{DELIVERY_VIEWS}
SELECT organization_id, target_type, status, count(*) AS deliveries,
    count(*) FILTER (due_at IS NULL) AS never_due,
    count(*) FILTER (due_at > {NOW}) AS not_yet_due,
    count(*) FILTER (due_at <= {NOW} AND due_at > {NOW} - to_hours(1)) AS due_under_hour,
    count(*) FILTER (due_at <= {NOW} - to_hours(1) AND due_at > {NOW} - to_hours(24))
        AS due_under_day,
    count(*) FILTER (due_at <= {NOW} - to_hours(24)) AS due_longer,
    min(due_at) AS oldest_due_at
FROM outbox
WHERE status IN ('pending', 'retrying', 'sending')
GROUP BY ALL
"""

RETRY_FUNNEL = f"""{_ATTEMPTS}
SELECT *, delivered / attempts AS success_rate,
    sum(delivered) OVER (PARTITION BY target_type ORDER BY attempt_number)
        / nullif(sum(delivered) OVER (PARTITION BY target_type), 0) AS cumulative_share
FROM (
    SELECT target_type, attempt_number, count(*) AS attempts,
        count(*) FILTER (outcome = 'delivered') AS delivered,
        count(*) FILTER (outcome = 'transient_failure') AS transient_failures,
        count(*) FILTER (outcome = 'permanent_failure') AS permanent_failures
    FROM tried GROUP BY ALL
)
"""

INVARIANT_VIOLATIONS = f"""{DELIVERY_VIEWS},
checked AS (
    SELECT d.*, coalesce(a.numbers, []) AS numbers, coalesce(a.successes, 0) AS successes
    FROM outbox d
    LEFT JOIN (
        SELECT delivery_id AS id, list(attempt_number) AS numbers,
            count(*) FILTER (outcome = 'delivered') AS successes
        FROM notification_delivery_attempts GROUP BY ALL
    ) a USING (id)
)
SELECT id AS delivery_id, 'never_due' AS rule FROM checked
WHERE status IN ('pending', 'retrying', 'sending') AND due_at IS NULL
UNION ALL
SELECT id, 'stray_lease' FROM checked
WHERE status <> 'sending' AND (lease_owner IS NOT NULL OR lease_expires_at IS NOT NULL)
UNION ALL
SELECT id, 'over_limit' FROM checked WHERE attempt_count > max_attempts
UNION ALL
SELECT id, 'missing_attempt' FROM checked
WHERE NOT list_has_all(numbers, generate_series(1, attempt_count - (status = 'sending')::INT))
UNION ALL
SELECT id, 'extra_attempt' FROM checked WHERE list_max(numbers) > attempt_count
UNION ALL
SELECT id, 'delivered_mismatch' FROM checked WHERE successes <> (status = 'delivered')::INT
UNION ALL
SELECT DISTINCT delivery_id, 'orphan_attempt' FROM notification_delivery_attempts
WHERE delivery_id NOT IN (SELECT id FROM outbox)
"""

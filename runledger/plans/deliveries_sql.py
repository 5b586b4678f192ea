"""DuckDB SQL equivalents of the outbox batch jobs' results."""

from runledger.defaults import SNAPSHOT_AT

NOW = f"TIMESTAMPTZ '{SNAPSHOT_AT}'"


def delay_seconds(attempt_number: str) -> str:
    """Return SQL for the exponential backoff delay after a failed attempt."""
    return f"least(300, 5 * pow(2, least(greatest({attempt_number}, 1), 20) - 1))::INT"


DELIVERY_VIEWS = f"""
WITH RECURSIVE
outbox AS (
    SELECT d.*, t.notification_type,
        CASE WHEN status = 'sending' THEN lease_expires_at
            WHEN status IN ('pending', 'retrying') THEN next_attempt_at END AS due_at,
        status = 'sending' AND attempt_count >= max_attempts AS spent
    FROM notification_deliveries d
    LEFT JOIN notification_templates t ON t.id = d.notification_template_id
),
due AS (SELECT * FROM outbox WHERE due_at <= {NOW}),
results AS (
    SELECT DISTINCT arrival, delivery_id, attempt_number, lease_owner, error_kind,
        CASE WHEN error_kind IS NULL THEN 'delivered'
            WHEN error_kind = 'typed' AND retryable IS NOT TRUE THEN 'permanent_failure'
            ELSE 'transient_failure' END AS outcome,
        CASE WHEN error_kind = 'typed' THEN failure_code
            WHEN error_kind IS NOT NULL THEN 'unclassified_failure' END AS code,
        CASE WHEN error_kind = 'typed' THEN failure_reason
            WHEN error_kind IS NOT NULL THEN 'notification delivery failed' END AS reason,
        retryable AS flag
    FROM send_results
),
answers AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY delivery_id, attempt_number ORDER BY arrival) = 1
),
settling AS (
    SELECT d.id, r.arrival, r.outcome, r.code, r.reason,
        r.outcome = 'transient_failure' AND d.attempt_count >= d.max_attempts AS exhausted,
        CASE WHEN r.outcome = 'delivered' THEN 'delivered'
            WHEN r.outcome = 'transient_failure' AND NOT exhausted THEN 'retrying'
            ELSE 'failed' END AS verdict
    FROM outbox d
    JOIN results r ON r.delivery_id = d.id AND r.lease_owner = d.lease_owner
        AND r.attempt_number = d.attempt_count
    WHERE d.status = 'sending'
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY r.arrival) = 1
)
"""


def next_attempt(deliveries: str) -> str:
    """Return SQL that adds the next attempt's outcome to rows with the ``outbox`` schema."""
    return f"""
    SELECT d.*,
        d.attempt_count + (NOT d.spent)::INT AS new_count,
        CASE WHEN d.spent THEN 'transient_failure'
            WHEN d.notification_type IS NULL THEN 'permanent_failure'
            ELSE coalesce(a.outcome, 'transient_failure') END AS new_outcome,
        CASE WHEN new_outcome = 'delivered' THEN 'delivered'
            WHEN new_outcome = 'transient_failure' AND new_count < d.max_attempts THEN 'retrying'
            ELSE 'failed' END AS new_status,
        CASE WHEN new_outcome = 'transient_failure' AND new_status = 'failed'
                THEN 'attempts_exhausted'
            WHEN d.notification_type IS NULL THEN 'target_unavailable'
            WHEN a.arrival IS NULL THEN 'unclassified_failure'
            ELSE a.code END AS new_code
    FROM {deliveries} d
    LEFT JOIN answers a ON a.delivery_id = d.id AND a.attempt_number = d.attempt_count + 1
    """


DELIVERIES_AFTER_ONE_PASS = f"""{DELIVERY_VIEWS}
SELECT d.id, coalesce(new_status, d.status) AS status,
    coalesce(new_count, d.attempt_count) AS attempt_count,
    CASE WHEN new_status = 'retrying' THEN {NOW} + to_seconds({delay_seconds("new_count")})
        ELSE d.next_attempt_at END AS next_attempt_at,
    CASE WHEN new_status = 'delivered' THEN {NOW}
        WHEN new_status = 'failed' AND new_count > d.attempt_count THEN NULL
        ELSE d.delivered_at END AS delivered_at,
    CASE new_status WHEN 'failed' THEN {NOW} WHEN 'delivered' THEN NULL
        ELSE d.failed_at END AS failed_at,
    CASE WHEN new_status IS NULL THEN d.failure_code ELSE new_code END AS failure_code,
    CASE WHEN new_status IS NULL THEN d.lease_owner END AS lease_owner
FROM outbox d LEFT JOIN ({next_attempt("due")}) USING (id)
"""

DRAINED_DELIVERIES = f"""{DELIVERY_VIEWS},
turns AS (
    SELECT id, notification_type, max_attempts, spent, attempt_count, 'retrying' AS status,
        NULL::VARCHAR AS failure_code, greatest(due_at, {NOW}) AS turn_at
    FROM outbox WHERE due_at IS NOT NULL
    UNION ALL
    SELECT id, notification_type, max_attempts, false, new_count, new_status, new_code,
        turn_at + to_seconds(
            CASE WHEN new_status = 'retrying' THEN {delay_seconds("new_count")} ELSE 0 END)
    FROM ({next_attempt("turns")} WHERE d.status = 'retrying')
)
SELECT id, status, attempt_count, failure_code, turn_at AS settled_at
FROM turns WHERE status <> 'retrying'
"""

DUE_DELIVERIES = f"""{DELIVERY_VIEWS}
SELECT id, due_at, attempt_count + 1 AS attempt_number, status = 'sending' AS recovered_lease,
    notification_type, notification_type IS NOT NULL AS target_available
FROM due
"""

NEXT_DUE_DELIVERIES = f"""{DELIVERY_VIEWS}
SELECT row_number() OVER (ORDER BY due_at, id)::INT AS position, id, status, due_at
FROM due ORDER BY due_at, id LIMIT 100
"""

OPEN_DELIVERY_TARGETS = f"""{DELIVERY_VIEWS}
SELECT id, notification_template_id, target_type AS queued_type, notification_type,
    notification_type IS NOT NULL AS target_available,
    notification_type IS NOT NULL AND notification_type IS DISTINCT FROM target_type AS retyped
FROM outbox WHERE status IN ('pending', 'retrying', 'sending')
"""

EXPIRED_ATTEMPTS = f"""{DELIVERY_VIEWS}
SELECT d.id AS delivery_id, d.attempt_count AS attempt_number, a.outcome IS NULL AS newly_logged,
    coalesce(a.outcome, 'transient_failure') AS outcome,
    CASE WHEN newly_logged THEN 'worker_lease_expired' ELSE a.failure_code END AS failure_code,
    CASE WHEN newly_logged THEN 'notification worker stopped before recording an outcome'
        ELSE a.failure_reason END AS failure_reason,
    coalesce(a.started_at, d.last_attempt_at, {NOW}) AS started_at,
    coalesce(a.finished_at, {NOW}) AS finished_at,
    CASE WHEN spent THEN 'failed' ELSE 'sending' END AS delivery_status
FROM due d
LEFT JOIN notification_delivery_attempts a
    ON a.delivery_id = d.id AND a.attempt_number = d.attempt_count
WHERE d.status = 'sending'
"""

CLAIMS = f"""{DELIVERY_VIEWS}
SELECT id, 'sending' AS status, attempt_count + 1 AS attempt_count,
    coalesce(first_attempt_at, {NOW}) AS first_attempt_at, {NOW} AS last_attempt_at,
    'worker-a' AS lease_owner, {NOW} + to_seconds(45) AS lease_expires_at,
    NULL::VARCHAR AS failure_code, NULL::VARCHAR AS failure_reason, {NOW} AS updated_at
FROM due WHERE NOT spent
"""

MESSAGES = """
SELECT *,
    json_merge_patch('{}', json_object(
        'job_id', job_id, 'job_name', job_name, 'event', event, 'status', status, 'kind', kind
    ))::VARCHAR AS payload
FROM (
    SELECT id AS delivery_id, subject_id AS job_id, subject_name AS job_name, event,
        CASE event WHEN 'success' THEN 'succeeded' WHEN 'error' THEN 'failed'
            WHEN 'approval' THEN 'needs approval' WHEN 'timeout' THEN 'timed out'
            ELSE event END AS status,
        nullif(nullif(subject_kind, 'job'), '') AS kind
    FROM notification_deliveries
)
"""

SEND_RESULTS = f"""{DELIVERY_VIEWS}
SELECT d.id AS delivery_id, d.attempt_count + 1 AS attempt_number, idempotency_key,
    notification_type,
    CASE WHEN a.outcome = 'delivered' THEN NULL WHEN a.error_kind = 'typed' THEN 'typed'
        ELSE 'untyped' END AS error_kind,
    CASE WHEN a.error_kind = 'typed' THEN a.code END AS failure_code,
    CASE WHEN a.error_kind = 'typed' THEN a.reason END AS failure_reason,
    CASE WHEN a.error_kind = 'typed' THEN a.flag END AS retryable
FROM due d
LEFT JOIN answers a ON a.delivery_id = d.id AND a.attempt_number = d.attempt_count + 1
WHERE NOT spent AND notification_type IS NOT NULL
"""

CLASSIFIED_RESULTS = f"""{DELIVERY_VIEWS}
SELECT arrival, delivery_id, attempt_number, outcome, code AS failure_code,
    reason AS failure_reason, outcome = 'transient_failure' AS retryable
FROM results
"""

REPORT_VERDICTS = f"""{DELIVERY_VIEWS}
SELECT r.arrival, r.delivery_id, r.attempt_number,
    CASE WHEN d.id IS NULL THEN 'unknown_delivery'
        WHEN d.status <> 'sending' THEN 'not_sending'
        WHEN d.lease_owner IS DISTINCT FROM r.lease_owner THEN 'other_owner'
        WHEN d.attempt_count <> r.attempt_number THEN 'other_attempt'
        WHEN r.arrival IN (SELECT arrival FROM settling) THEN 'current'
        ELSE 'superseded' END AS verdict
FROM results r LEFT JOIN outbox d ON d.id = r.delivery_id
WHERE r.lease_owner IS NOT NULL
"""

ATTEMPT_LOG = f"""{DELIVERY_VIEWS}
SELECT * FROM notification_delivery_attempts
UNION ALL
SELECT d.id, d.attempt_count, s.outcome, nullif(s.code, ''),
    CASE WHEN s.code <> '' THEN s.reason END, d.last_attempt_at, {NOW}
FROM settling s
JOIN outbox d USING (id)
ANTI JOIN notification_delivery_attempts a
    ON a.delivery_id = d.id AND a.attempt_number = d.attempt_count
"""

SETTLED_DELIVERIES = f"""{DELIVERY_VIEWS}
SELECT id, coalesce(verdict, status) AS status,
    CASE WHEN verdict = 'retrying' THEN {NOW} + to_seconds({delay_seconds("attempt_count")})
        ELSE next_attempt_at END AS next_attempt_at,
    CASE verdict WHEN 'delivered' THEN {NOW} WHEN 'failed' THEN NULL
        ELSE delivered_at END AS delivered_at,
    CASE verdict WHEN 'failed' THEN {NOW} WHEN 'delivered' THEN NULL
        ELSE failed_at END AS failed_at,
    CASE WHEN verdict IS NULL THEN failure_code WHEN exhausted THEN 'attempts_exhausted'
        ELSE code END AS failure_code,
    CASE WHEN verdict IS NULL THEN failure_reason
        WHEN exhausted THEN 'notification delivery attempts were exhausted'
        ELSE reason END AS failure_reason,
    CASE WHEN verdict IS NULL THEN lease_owner END AS lease_owner,
    CASE WHEN verdict IS NULL THEN lease_expires_at END AS lease_expires_at,
    CASE WHEN verdict IS NULL THEN updated_at ELSE {NOW} END AS updated_at
FROM outbox LEFT JOIN settling USING (id)
"""

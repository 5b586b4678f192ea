"""Delivery state transitions as whole-table updates: find due rows, claim them, apply results.

Timestamp arguments accept either a single value for all rows or a column of per-row values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.deliveries import due_at, message_payload, retry_delay_seconds
from runledger.functions.times import TimestampLike, as_timestamp, add_seconds
from runledger.operators.dedup import distinct_messages, first_per_key
from runledger.vocabulary import FAILURE_REASONS, OPEN_STATUSES

ATTEMPT_KEY = ["delivery_id", "attempt_number"]

ColumnUpdates = dict[str, Column | str | None]


def _failure_updates(code: str) -> ColumnUpdates:
    return {"failure_code": code, "failure_reason": FAILURE_REASONS[code]}


def _failed_status_updates(failed_at: TimestampLike) -> ColumnUpdates:
    return {
        "status": "failed",
        "failed_at": as_timestamp(failed_at),
        "delivered_at": None,
    }


def _lease_release_updates(released_at: TimestampLike) -> ColumnUpdates:
    return {
        "lease_owner": None,
        "lease_expires_at": None,
        "updated_at": as_timestamp(released_at),
    }


def _abandoned_updates(failed_at: TimestampLike) -> ColumnUpdates:
    status_updates = {"status": "failed", "failed_at": as_timestamp(failed_at)}
    return (
        status_updates
        | _failure_updates("attempts_exhausted")
        | _lease_release_updates(failed_at)
    )


def _apply_updates(
    deliveries: DataFrame,
    *cases: tuple[Column, ColumnUpdates],
    otherwise: ColumnUpdates,
) -> DataFrame:
    """Apply the updates of the first matching case to each row, in a single projection."""
    updated_columns = {}
    for name in (
        dict.fromkeys(name for _, updates in cases for name in updates) | otherwise
    ):
        current_value = F.col(name)
        (condition, updates), *remaining_cases = cases
        value = F.when(condition, updates.get(name, current_value))
        for condition, updates in remaining_cases:
            value = value.when(condition, updates.get(name, current_value))
        value = value.otherwise(otherwise.get(name, current_value))
        updated_columns[name] = value.cast(
            schemas.LEDGER_DELIVERIES[name].dataType.simpleString()
        )
    return deliveries.withColumns(updated_columns)


def due(deliveries: DataFrame, now: TimestampLike) -> DataFrame:
    """Return the open deliveries that are due by ``now``, with a ``due_at`` column.

    A row that is still ``sending`` becomes due when its lease expires.
    """
    open_deliveries = deliveries.filter(F.col("status").isin(*OPEN_STATUSES))
    return open_deliveries.withColumn("due_at", due_at()).filter(
        F.col("due_at") <= as_timestamp(now)
    )


def oldest_due(due_deliveries: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most overdue rows. Each task keeps only its local top ``limit``."""
    return due_deliveries.orderBy("due_at", "id").limit(limit)


def mark_due(
    deliveries: DataFrame, now: TimestampLike, limit: int | None = None
) -> DataFrame:
    """Add ``picked_at``: ``now`` for due rows (the oldest ``limit``, if given), otherwise null."""
    is_picked = due_at() <= as_timestamp(now)
    if limit is not None:
        selected = oldest_due(due(deliveries, now).select("id", "due_at"), limit)
        deliveries = deliveries.join(selected, "id", "left")
        is_picked = F.col("due_at").isNotNull()
    return deliveries.withColumn("picked_at", F.when(is_picked, as_timestamp(now)))


def attempts_exhausted() -> Column:
    """Check whether a due row's lease expired on its last allowed attempt."""
    return (F.col("status") == "sending") & (
        F.col("attempt_count") >= F.col("max_attempts")
    )


def expired_attempts(due_deliveries: DataFrame, now: TimestampLike) -> DataFrame:
    """Build an attempt row for each expired lease, since an abandoned claim uses up an attempt."""
    return due_deliveries.filter(F.col("status") == "sending").select(
        F.col("id").alias("delivery_id"),
        F.col("attempt_count").alias("attempt_number"),
        F.lit("transient_failure").alias("outcome"),
        *(
            F.lit(value).alias(name)
            for name, value in _failure_updates("worker_lease_expired").items()
        ),
        F.coalesce("last_attempt_at", as_timestamp(now)).alias("started_at"),
        as_timestamp(now).alias("finished_at"),
    )


def filter_unlogged(new_attempts: DataFrame, attempt_log: DataFrame) -> DataFrame:
    """Keep the attempts that are not yet in the attempt log."""
    return new_attempts.join(attempt_log.select(*ATTEMPT_KEY), ATTEMPT_KEY, "left_anti")


def prelogged_attempt_keys(attempt_log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the keys of logged attempts at or beyond an open delivery's ``attempt_count``."""
    attempt_counts = deliveries.filter(F.col("status").isin(*OPEN_STATUSES)).select(
        "id", "attempt_count"
    )
    join_condition = [
        F.col("delivery_id") == F.col("id"),
        F.col("attempt_number") >= F.col("attempt_count"),
    ]
    return attempt_log.select(*ATTEMPT_KEY).join(
        attempt_counts, join_condition, "left_semi"
    )


def fail_exhausted(marked_deliveries: DataFrame) -> DataFrame:
    """Fail the rows selected by ``mark_due`` that have no attempts left; leave others unchanged."""
    picked_at = F.col("picked_at")
    return _apply_updates(
        marked_deliveries,
        (picked_at.isNotNull() & attempts_exhausted(), _abandoned_updates(picked_at)),
        otherwise={},
    )


def claim(
    marked_deliveries: DataFrame, owner: str, name: str, lease_seconds: int
) -> DataFrame:
    """Lease the rows selected by ``mark_due`` to ``owner``, or fail them if no attempts are left.

    In both cases the ``claim`` column records ``name`` and the overwritten values. Rows that were
    not selected are unchanged.
    """
    picked_at = F.col("picked_at")
    claim_updates = {
        "claim": F.struct(F.lit(name).alias("name"), *schemas.CLAIM_OVERWRITTEN_COLUMNS)
    }
    lease_updates = {
        "status": "sending",
        "attempt_count": F.col("attempt_count") + 1,
        "first_attempt_at": F.coalesce("first_attempt_at", picked_at),
        "last_attempt_at": picked_at,
        "lease_owner": owner,
        "lease_expires_at": add_seconds(picked_at, lease_seconds),
        "failure_code": None,
        "failure_reason": None,
        "updated_at": picked_at,
    }
    exhausted_case = (
        attempts_exhausted(),
        claim_updates | _abandoned_updates(picked_at),
    )
    return _apply_updates(
        marked_deliveries,
        (picked_at.isNull(), {}),
        exhausted_case,
        otherwise=claim_updates | lease_updates,
    )


def with_targets(deliveries: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the target's current ``notification_type`` and ``config``, and ``target_available``."""
    target_configs = targets.select(
        F.col("id").alias("notification_template_id"), "notification_type", "config"
    )
    return deliveries.join(
        target_configs, "notification_template_id", "left"
    ).withColumn("target_available", F.col("notification_type").isNotNull())


def redact_errors(results: DataFrame) -> DataFrame:
    """Null out the failure code and reason of raw send results, except for typed errors."""
    is_typed = F.col("error_kind") == "typed"
    failure_columns = ("failure_code", "failure_reason")
    return results.withColumns(
        {name: F.when(is_typed, F.col(name)) for name in failure_columns}
    )


def classify_results(results: DataFrame) -> DataFrame:
    """Replace each send result's ``error_kind`` with an ``outcome`` and set the failure columns.

    Only typed errors keep their own failure details. Other errors may contain secrets such as
    signed URLs, so they get a generic message and are treated as retryable.
    """
    succeeded = F.col("error_kind").isNull()
    is_typed = F.col("error_kind") == "typed"
    retryable = F.when(is_typed, F.col("retryable").eqNullSafe(True)).otherwise(
        ~succeeded
    )
    failure_updates = {
        name: F.when(is_typed, F.col(name)).when(~succeeded, fallback)
        for name, fallback in _failure_updates("unclassified_failure").items()
    }
    outcome = (
        F.when(succeeded, "delivered")
        .when(retryable, "transient_failure")
        .otherwise("permanent_failure")
    )
    return results.withColumns(
        {"outcome": outcome, "retryable": retryable, **failure_updates}
    ).drop("error_kind")


def validate_reports(reports: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Assign each worker report a ``verdict``: ``current`` if valid, else the rejection reason."""
    claim_key = [*ATTEMPT_KEY, "lease_owner"]
    reports_with_owner = reports.filter(F.col("lease_owner").isNotNull()).select(
        "arrival", *claim_key
    )
    earliest_arrivals = reports_with_owner.groupBy(*claim_key).agg(
        F.min("arrival").alias("arrival")
    )
    delivery_state = deliveries.select(
        F.col("id").alias("delivery_id"),
        "status",
        "attempt_count",
        F.col("lease_owner").alias("holder"),
    )
    validation_status = (
        F.when(F.col("status").isNull(), "unknown_delivery")
        .when(F.col("status") != "sending", "not_sending")
        .when(~F.col("holder").eqNullSafe(F.col("lease_owner")), "other_owner")
        .when(F.col("attempt_count") != F.col("attempt_number"), "other_attempt")
        .when(F.col("is_earliest"), "current")
        .otherwise("superseded")
    )
    return (
        distinct_messages(reports_with_owner)
        .join(
            earliest_arrivals.select("arrival", F.lit(True).alias("is_earliest")),
            "arrival",
            "left",
        )
        .join(delivery_state, "delivery_id", "left")
        .select("arrival", *claim_key, validation_status.alias("verdict"))
    )


def deduplicate_reports(reports: DataFrame, finished_at: TimestampLike) -> DataFrame:
    """Keep the first report per attempt and worker, as a send result with ``finished_at`` set."""
    reports_with_owner = reports.filter(F.col("lease_owner").isNotNull())
    return first_per_key(
        reports_with_owner, [*ATTEMPT_KEY, "lease_owner"], "arrival"
    ).withColumns({"attempted": F.lit(True), "finished_at": as_timestamp(finished_at)})


def build_send_requests(claimed_deliveries: DataFrame) -> DataFrame:
    """Build a send request with a rendered ``payload`` for each leased delivery."""
    return claimed_deliveries.filter(F.col("status") == "sending").select(
        F.col("id").alias("delivery_id"),
        F.col("attempt_count").alias("attempt_number"),
        "idempotency_key",
        "notification_template_id",
        message_payload().alias("payload"),
        "lease_owner",
        "lease_expires_at",
        F.col("last_attempt_at").alias("started_at"),
    )


def unsendable_results(send_requests: DataFrame) -> DataFrame:
    """Return a permanent failure, without sending, for each request whose target is unavailable."""
    failure_result = {
        "error_kind": "typed",
        **_failure_updates("target_unavailable"),
        "retryable": False,
    }
    return (
        send_requests.filter(~F.col("target_available"))
        .drop("config", "payload")
        .withColumns({name: F.lit(value) for name, value in failure_result.items()})
        .withColumn("attempted", F.lit(True))
    )


def with_results(deliveries: DataFrame, results: DataFrame) -> DataFrame:
    """Left join each delivery to the classified ``result`` of its current claim.

    Stale results, from a previous lease owner or a different attempt, do not match.
    """
    matches_claim = (
        (F.col("status") == "sending")
        & (F.col("id") == F.col("result.delivery_id"))
        & (F.col("lease_owner") == F.col("result.lease_owner"))
        & (F.col("attempt_count") == F.col("result.attempt_number"))
    )
    classified_results = classify_results(results).select(F.struct("*").alias("result"))
    return deliveries.join(classified_results, matches_claim, "left")


def finished_attempts(deliveries_with_results: DataFrame) -> DataFrame:
    """Build attempt log rows for the attempted sends in the output of ``with_results``.

    A failure reason is logged only if there is a failure code.
    """
    has_code = F.col("result.failure_code") != ""
    return deliveries_with_results.filter("result.attempted").select(
        "result.delivery_id",
        "result.attempt_number",
        "result.outcome",
        F.when(has_code, F.col("result.failure_code")).alias("failure_code"),
        F.when(has_code, F.col("result.failure_reason")).alias("failure_reason"),
        F.col("last_attempt_at").alias("started_at"),
        "result.finished_at",
    )


def apply_results(deliveries_with_results: DataFrame) -> DataFrame:
    """Release leases that have a result and mark them delivered, retrying with backoff, or failed.

    If the send was never attempted, the claim is rolled back and the delivery is immediately due.
    """
    finished_at = F.col("result.finished_at")
    retryable = F.col("result.retryable")
    result_updates = _lease_release_updates(finished_at) | {
        "failure_code": F.col("result.failure_code"),
        "failure_reason": F.col("result.failure_reason"),
    }
    delivered_updates = {
        "status": "delivered",
        "delivered_at": finished_at,
        "failed_at": None,
    }
    retry_updates = {
        "status": "retrying",
        "next_attempt_at": add_seconds(
            finished_at, retry_delay_seconds(F.col("attempt_count"))
        ),
    }
    rollback_updates = {
        name: F.col(f"claim.{name}") for name in schemas.CLAIM_OVERWRITTEN_COLUMNS
    } | {
        "status": F.when(F.col("claim.status") == "pending", "pending").otherwise(
            "retrying"
        ),
        "attempt_count": F.col("attempt_count") - 1,
        "next_attempt_at": F.least("next_attempt_at", "last_attempt_at"),
    }
    return _apply_updates(
        deliveries_with_results,
        (F.col("result").isNull(), {}),
        (
            ~F.col("result.attempted"),
            _lease_release_updates(finished_at) | rollback_updates,
        ),
        (F.col("result.outcome") == "delivered", result_updates | delivered_updates),
        (
            retryable & (F.col("attempt_count") < F.col("max_attempts")),
            result_updates | retry_updates,
        ),
        (
            retryable,
            _abandoned_updates(finished_at) | _failed_status_updates(finished_at),
        ),
        otherwise=result_updates | _failed_status_updates(finished_at),
    )

"""Batch jobs over the outbox that run full worker cycles or individual worker steps.

Jobs that send messages accept a ``sender`` and use the system clock when given one. Otherwise they
perform a dry run that replays the recorded ``send_results`` as of the tables' snapshot time.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import defaults, schemas
from runledger.clocks import Clock, DryRunClock, FixedClock, SystemClock
from runledger.functions.deliveries import message, message_payload
from runledger.operators import delivery
from runledger.operators.dedup import distinct_messages
from runledger.operators.delivery import ATTEMPT_KEY
from runledger.operators.dispatch import Sender
from runledger.plans.ledger import ATTEMPTS, DELIVERIES, DeliveryLedger
from runledger.plans.worker import DeliveryWorker
from runledger.senders import create_replay_sender
from runledger.session import run_concurrently
from runledger.sources.files import resolve_output_dir, write_table
from runledger.sources.tables import Tables
from runledger.vocabulary import OPEN_STATUSES

DEFAULT_WORKER_NAME = "worker-a"


def _open_ledger(
    spark: SparkSession, data_dir: str, output: str | None
) -> DeliveryLedger:
    ledger = DeliveryLedger(Tables(spark, data_dir), resolve_output_dir(spark, output))
    ledger.take_in_waiting()
    return ledger


def open_worker(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    clock: Clock | None = None,
    sender: Sender | None = None,
    name: str = DEFAULT_WORKER_NAME,
) -> DeliveryWorker:
    """Create a worker for the ledger under ``output``."""
    tables = Tables(spark, data_dir)
    ledger = DeliveryLedger(tables, resolve_output_dir(spark, output))
    clock = clock or (SystemClock() if sender else FixedClock(defaults.SNAPSHOT_AT))
    return DeliveryWorker(
        ledger, sender or create_replay_sender(tables.send_results), clock, name
    )


def _read_claimed_deliveries(ledger: DeliveryLedger) -> DataFrame:
    return ledger.store.read(DELIVERIES).filter(F.col("claim").isNotNull())


def delivery_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime | None = None,
    sender: Sender | None = None,
) -> DataFrame:
    """Attempt every due delivery once, and return the state of all deliveries."""
    worker = open_worker(spark, data_dir, output, now and FixedClock(now), sender)
    worker.run_cycle()
    return worker.ledger.store.read(DELIVERIES).select(
        "id",
        "status",
        "attempt_count",
        "next_attempt_at",
        "delivered_at",
        "failed_at",
        "failure_code",
        "lease_owner",
    )


def drain_delivery_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = defaults.SNAPSHOT_AT,
    sender: Sender | None = None,
    clock: Clock | None = None,
) -> DataFrame:
    """Retry with backoff until every open delivery is terminal, and return their final states.

    A dry run simulates each delivery's own retry schedule from ``now`` on, without waiting.
    """
    clock = clock or (SystemClock() if sender else DryRunClock(now))
    worker = open_worker(spark, data_dir, output, clock, sender)
    worker.drain()
    return _read_claimed_deliveries(worker.ledger).select(
        "id",
        "status",
        "attempt_count",
        "failure_code",
        F.col("updated_at").alias("settled_at"),
    )


def send_due_notifications(
    spark: SparkSession, data_dir: str, sender: Sender, *, output: str | None = None
) -> DataFrame:
    """Send everything due by the system clock, and return deliveries processed under ``output``.

    If the sender fails validation (e.g. a wrong key), the job stops before claiming anything.
    Retries that become due after the job starts are left to the next run.
    """
    worker = open_worker(spark, data_dir, output, sender=sender, name=str(uuid.uuid4()))
    started_at = worker.clock.now()
    while (due_at := worker.ledger.next_due_at()) is not None and due_at <= started_at:
        worker.run_cycle()
    return _read_claimed_deliveries(worker.ledger).select(
        "id", "status", "attempt_count", "failure_code", "next_attempt_at", "updated_at"
    )


def due_deliveries(
    spark: SparkSession, data_dir: str, *, now: datetime = defaults.SNAPSHOT_AT
) -> DataFrame:
    """Return all deliveries due for an attempt, with the current state of their targets."""
    tables = Tables(spark, data_dir)
    return delivery.with_targets(
        delivery.due(tables.deliveries, now), tables.targets
    ).select(
        "id",
        "due_at",
        (F.col("attempt_count") + 1).alias("attempt_number"),
        (F.col("status") == "sending").alias("recovered_lease"),
        "notification_type",
        "target_available",
    )


def next_due_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = defaults.SNAPSHOT_AT,
    limit: int = 100,
) -> DataFrame:
    """Return the next ``limit`` deliveries for a worker to claim, ordered by due time and id."""
    next_due = delivery.oldest_due(
        delivery.due(Tables(spark, data_dir).deliveries, now), limit
    )
    queue = F.sort_array(F.collect_list(F.struct("due_at", "id", "status")))
    return (
        next_due.agg(queue.alias("queue"))
        .select(F.posexplode("queue").alias("place", "row"))
        .select(
            (F.col("place") + 1).alias("position"), "row.id", "row.status", "row.due_at"
        )
    )


def delivery_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each open delivery's target is still available or has changed type."""
    tables = Tables(spark, data_dir)
    open_deliveries = tables.deliveries.filter(F.col("status").isin(*OPEN_STATUSES))
    is_same_type = F.col("notification_type").eqNullSafe(F.col("target_type"))
    return delivery.with_targets(open_deliveries, tables.targets).select(
        "id",
        "notification_template_id",
        F.col("target_type").alias("queued_type"),
        "notification_type",
        "target_available",
        (F.col("target_available") & ~is_same_type).alias("retyped"),
    )


def recover_expired_attempts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = defaults.SNAPSHOT_AT,
) -> DataFrame:
    """Log attempts whose lease expired, and fail deliveries that have exhausted their attempts.

    Returns the log entry for each expired attempt, with the status of its delivery.
    """
    ledger = _open_ledger(spark, data_dir, output)
    with ledger.store.batch() as batch:
        open_deliveries = batch.open_rows(DELIVERIES)
        existing_attempts = batch.read(ATTEMPTS)
        expired = delivery.due(open_deliveries, now).filter(
            F.col("status") == "sending"
        )
        new_attempts, _ = run_concurrently(
            spark,
            lambda: ledger.log(batch, delivery.expired_attempts(expired, now)),
            lambda: ledger.write(
                batch, delivery.fail_exhausted(delivery.mark_due(open_deliveries, now))
            ),
        )
    attempt_log = existing_attempts.withColumn(
        "newly_logged", F.lit(False)
    ).unionByName(new_attempts.rows.withColumn("newly_logged", F.lit(True)))
    attempts = expired.select(
        F.col("id").alias("delivery_id"),
        F.col("attempt_count").alias("attempt_number"),
        F.when(delivery.attempts_exhausted(), "failed")
        .otherwise("sending")
        .alias("delivery_status"),
    ).join(attempt_log, ATTEMPT_KEY)
    detail_columns = [
        name for name in schemas.ATTEMPTS.names if name not in ATTEMPT_KEY
    ]
    return attempts.select(
        *ATTEMPT_KEY, "newly_logged", *detail_columns, "delivery_status"
    )


def begin_attempts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = defaults.SNAPSHOT_AT,
    worker_name: str = DEFAULT_WORKER_NAME,
) -> DataFrame:
    """Lease all due deliveries to one worker before anything is sent, and return its claims."""
    claimed = open_worker(
        spark, data_dir, output, FixedClock(now), name=worker_name
    ).claim()
    return claimed.rows.filter(F.col("status") == "sending").select(
        "id",
        "status",
        "attempt_count",
        "first_attempt_at",
        "last_attempt_at",
        "lease_owner",
        "lease_expires_at",
        "failure_code",
        "failure_reason",
        "updated_at",
    )


def render_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the outgoing message of every delivery, as columns and as JSON."""
    rendered = Tables(spark, data_dir).deliveries.select(
        F.col("id").alias("delivery_id"),
        message().alias("message"),
        message_payload().alias("payload"),
    )
    return rendered.select("delivery_id", "message.*", "payload")


def dispatch_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime | None = None,
    sender: Sender | None = None,
) -> DataFrame:
    """Claim and send every due message that has a target, and return the stored raw results."""
    worker = open_worker(spark, data_dir, output, now and FixedClock(now), sender)
    results_dir = f"{worker.ledger.store.root}/send_results"
    results = write_table(worker.send(worker.claim()), results_dir, uuid.uuid4().hex)
    worker.record(results)
    return (
        results.filter("target_available")
        .filter("attempted")
        .select(
            *ATTEMPT_KEY,
            "idempotency_key",
            "notification_type",
            "error_kind",
            "failure_code",
            "failure_reason",
            "retryable",
        )
    )


def classify_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw send results as delivered, transient or permanent, redacting unknown errors."""
    results = distinct_messages(
        delivery.classify_results(Tables(spark, data_dir).send_results)
    )
    return results.select(
        "arrival",
        *ATTEMPT_KEY,
        "outcome",
        "failure_code",
        "failure_reason",
        "retryable",
    )


def current_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify worker reports as current (applicable to a delivery) or stale, with the reason."""
    tables = Tables(spark, data_dir)
    return delivery.validate_reports(tables.send_results, tables.deliveries).drop(
        "lease_owner"
    )


def _apply_reports(
    spark: SparkSession, data_dir: str, output: str | None, now: datetime
) -> DeliveryLedger:
    ledger = _open_ledger(spark, data_dir, output)
    with ledger.store.batch() as batch:
        ledger.record(
            batch, delivery.deduplicate_reports(ledger.tables.send_results, now)
        )
    return ledger


def delivery_attempt_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = defaults.SNAPSHOT_AT,
) -> DataFrame:
    """Apply the workers' current reports, and return the updated attempt log."""
    return _apply_reports(spark, data_dir, output, now).store.read(ATTEMPTS)


def settle_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = defaults.SNAPSHOT_AT,
) -> DataFrame:
    """Apply the workers' current reports, and return the resulting state of all deliveries."""
    deliveries = _apply_reports(spark, data_dir, output, now).store.read(DELIVERIES)
    return deliveries.select(
        "id",
        "status",
        "next_attempt_at",
        "delivered_at",
        "failed_at",
        "failure_code",
        "failure_reason",
        "lease_owner",
        "lease_expires_at",
        "updated_at",
    )

"""Tests for the delivery worker: retries, attempt limits, leases and secret handling."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runledger import schemas
from runledger.clocks import Clock, DryRunClock, FixedClock
from runledger.functions.deliveries import retry_delay_seconds
from runledger.operators.dispatch import Sender, SendError
from runledger.operators.outbox import MAX_EXTERNAL_ID
from runledger.plans.deliveries import (
    drain_delivery_outbox,
    render_messages,
    send_due_notifications,
)
from runledger.plans.ledger import ATTEMPTS, DELIVERIES, DeliveryLedger
from runledger.plans.worker import DeliveryWorker, LeaseTooShort
from runledger.senders import JsonPoster
from runledger.sources.files import materialize
from runledger.sources.tables import Tables
from tests.support.compare import collect_tuples
from tests.support.rows import (
    at,
    make_delivery,
    create_df,
    make_target,
    write_rows,
    write_tables,
)

# Dummy value for tests, not a real credential.
SECRET = "token=not-a-real-secret"


class WorkerHarness:
    """Set up a ledger and fixed-clock workers whose stub sender records each call in a file."""

    def __init__(self, spark, base_dir: Path, *deliveries: dict):
        targets = [make_target(config=SECRET), make_target(6, notification_type=None)]
        self.data_dir = data_dir = write_tables(
            base_dir,
            notification_deliveries=list(deliveries),
            notification_templates=targets,
        )
        self.output = base_dir / "output"
        self.calls = base_dir / "calls"
        self.calls.mkdir()
        self.ledger = DeliveryLedger(Tables(spark, data_dir), str(self.output))

    def worker(
        self, seconds: float, fail_until: int = 0, permanent: bool = False, **options
    ):
        calls_dir = self.calls

        def send(request):
            with open(
                calls_dir / f"{request.delivery_id}-{request.attempt_number}", "x"
            ) as call_file:
                json.dump(
                    [request.notification_type, request.config, request.payload],
                    call_file,
                )
            if permanent:
                raise SendError("unknown_backend", "no such backend", False)
            if request.attempt_number <= fail_until:
                raise ConnectionError(f"POST failed: {request.config}")

        return DeliveryWorker(
            self.ledger, Sender(send), FixedClock(at(seconds)), **options
        )

    def sends(self) -> list[str]:
        return sorted(path.name for path in self.calls.iterdir())

    def deliveries(self, *columns: str) -> list[tuple]:
        return collect_tuples(self.ledger.store.read(DELIVERIES), *columns)

    def attempts(self, *columns: str) -> list[tuple]:
        return collect_tuples(
            self.ledger.store.read(ATTEMPTS), "attempt_number", *columns
        )


@pytest.fixture
def stage(spark, tmp_path):
    return partial(WorkerHarness, spark, tmp_path)


def test_backoff_doubles_from_five_seconds_up_to_five_minutes(spark):
    attempt = F.col("id")
    delays = dict(
        collect_tuples(
            spark.range(-2, 70).select(attempt, retry_delay_seconds(attempt))
        )
    )
    assert [delays[n] for n in (0, 1, 2, 3, 6, 7, 10, 69)] == [
        5,
        5,
        10,
        20,
        160,
        300,
        300,
        300,
    ]


def test_render_messages_maps_event_to_status_and_omits_kind_for_jobs(spark, stage):
    status_by_event = {
        "started": "started",
        "success": "succeeded",
        "error": "failed",
        "approval": "needs approval",
        "approved": "approved",
        "denied": "denied",
        "timeout": "timed out",
        "custom": "custom",
    }
    kinds = ["job", "inventory sync"] * 4
    rows = [
        make_delivery(n, event=name, subject_kind=kinds[n])
        for n, name in enumerate(status_by_event)
    ]
    messages_df = render_messages(spark, stage(*rows).data_dir)
    rendered = collect_tuples(messages_df, "delivery_id", "status", "kind")
    assert rendered == list(
        zip(range(8), status_by_event.values(), [None, "inventory sync"] * 4)
    )


def test_failed_send_is_retried_after_backoff_without_leaking_secrets(stage):
    harness = stage(make_delivery(subject_name='say "é"'))
    harness.worker(0, fail_until=1).run_cycle()
    assert harness.deliveries(
        "status", "next_attempt_at", "failure_code", "failure_reason"
    ) == [("retrying", at(5), "unclassified_failure", "notification delivery failed")]
    assert harness.worker(4.999).run_cycle() == 0
    assert harness.worker(5).run_cycle() == 1

    assert harness.deliveries("status", "delivered_at", "failure_code") == [
        ("delivered", at(5), None)
    ]
    assert harness.attempts("outcome") == [(1, "transient_failure"), (2, "delivered")]
    notification_type, config, payload = json.loads((harness.calls / "1-2").read_text())
    assert (notification_type, config) == ("webhook", SECRET)
    expected = {
        "job_id": 1,
        "job_name": 'say "é"',
        "event": "success",
        "status": "succeeded",
    }
    assert json.loads(payload) == expected
    written = [
        pq.read_table(path).to_pylist()
        for path in harness.output.rglob("part-*.parquet")
    ]
    assert written and SECRET not in str(written)


def test_permanent_error_and_missing_target_fail_without_retry(stage):
    harness = stage(
        make_delivery(1),
        make_delivery(2, notification_template_id=6),
        make_delivery(3, notification_template_id=9),
    )
    harness.worker(0, permanent=True).run_cycle()
    assert harness.deliveries("id", "status", "failure_code") == [
        (1, "failed", "unknown_backend"),
        (2, "failed", "target_unavailable"),
        (3, "failed", "target_unavailable"),
    ]
    assert harness.sends() == ["1-1"]


def test_active_lease_blocks_claims_and_expired_lease_counts_as_attempt(stage):
    harness = stage(make_delivery(1), make_delivery(2, max_attempts=1))
    assert harness.worker(0).claim().count == 2
    assert harness.worker(44).run_cycle() == 0
    harness.worker(45).run_cycle()
    assert harness.deliveries(
        "id", "status", "attempt_count", "failure_code", "lease_owner"
    ) == [
        (1, "delivered", 2, None, None),
        (2, "failed", 1, "attempts_exhausted", None),
    ]
    expired_attempt = (1, "worker_lease_expired", at(0), at(45))
    attempts = harness.attempts("failure_code", "started_at", "finished_at")
    assert attempts == [expired_attempt, expired_attempt, (2, None, at(45), at(45))]
    assert harness.sends() == ["1-2"]


def test_result_is_ignored_after_worker_loses_lease(stage):
    harness = stage(make_delivery())
    slow_worker = harness.worker(0, name="slow")
    results_df = materialize(slow_worker.send(slow_worker.claim()))
    harness.worker(50, name="successor").claim()
    slow_worker.record(results_df)
    assert harness.deliveries("status", "lease_owner") == [("sending", "successor")]
    assert harness.attempts("failure_code") == [(1, "worker_lease_expired")]


def test_crashed_task_resends_but_records_one_attempt(stage):
    harness = stage(make_delivery())
    calls_dir = harness.calls

    def crash_after_first_send(request):
        call_count = len(list(calls_dir.iterdir()))
        (calls_dir / f"{request.idempotency_key} #{call_count}").touch()
        if not call_count:
            os._exit(1)

    DeliveryWorker(
        harness.ledger, Sender(crash_after_first_send), FixedClock(at(0))
    ).run_cycle()
    assert harness.sends() == ["key-1 #0", "key-1 #1"]
    assert harness.attempts("outcome") == [(1, "delivered")]


def test_limited_cycle_claims_earliest_due_deliveries_and_defers_the_rest(stage):
    harness = stage(
        make_delivery(1), make_delivery(2), make_delivery(3, next_attempt_at=at(-1))
    )
    worker = harness.worker(0, limit=2)
    worker.run_cycle()
    assert harness.sends() == ["1-1", "3-1"]
    worker.run_cycle()
    assert harness.deliveries("status") == [("delivered",)] * 3


class SteppingClock(Clock):
    """Fake clock that simulates waiting by advancing to the requested time."""

    time = at(0)

    def now(self) -> datetime:
        return self.time

    def wait_until(self, moment: datetime) -> bool:
        self.time = max(self.time, moment)
        return True


@pytest.mark.parametrize(
    "clock", [SteppingClock(), DryRunClock(at(0))], ids=["waiting", "dry"]
)
def test_drain_records_same_history_with_or_without_waiting(stage, clock):
    harness = stage(
        make_delivery(1),
        make_delivery(2, max_attempts=2),
        make_delivery(3, next_attempt_at=None),
    )
    worker = harness.worker(0, fail_until=2)
    worker.clock = clock
    worker.drain()
    assert harness.deliveries(
        "id", "status", "failure_code", "last_attempt_at", "updated_at"
    ) == [
        (1, "delivered", None, at(15), at(15)),
        (2, "failed", "attempts_exhausted", at(5), at(5)),
        (3, "pending", None, None, None),
    ]
    failures = [(1, "unclassified_failure", at(0))] * 2 + [
        (2, "unclassified_failure", at(5))
    ] * 2
    assert harness.attempts("failure_code", "started_at") == [
        *failures,
        (3, None, at(15)),
    ]
    assert harness.sends() == ["1-1", "1-2", "1-3", "2-1", "2-2"]


def test_drain_retries_at_max_backoff_with_large_max_attempts(stage):
    harness = stage(make_delivery(attempt_count=37, max_attempts=2**31 - 1))
    worker = harness.worker(0, fail_until=39)
    worker.clock = DryRunClock(at(0))
    worker.drain()
    assert harness.deliveries("attempt_count", "delivered_at") == [(40, at(600))]
    assert harness.attempts() == [(38,), (39,), (40,)]


def test_running_worker_sends_late_arriving_delivery_with_lower_id(stage, tmp_path):
    existing_rows = [make_delivery(1), make_delivery(50581)]
    harness = stage(*existing_rows)
    worker = harness.worker(0)
    worker.drain()
    outbox_path = tmp_path / "notification_deliveries.parquet"
    write_rows(
        outbox_path,
        schemas.DELIVERIES,
        [*existing_rows, make_delivery(2, event="approval")],
    )
    assert harness.ledger.next_due_at() == at(0)
    worker.drain()
    assert harness.sends() == ["1-1", "2-1", "50581-1"]
    assert harness.deliveries("status") == [("delivered",)] * 3


def test_external_deliveries_have_unique_ids_and_idempotency_keys(spark, stage):
    harness = stage(make_delivery(7))

    def submit_and_ingest(*rows):
        harness.ledger.hand_in(create_df(spark, schemas.DELIVERIES, rows))
        harness.ledger.take_in_waiting()
        return dict(harness.deliveries("idempotency_key", "id"))

    first_ids = submit_and_ingest(
        make_delivery(None, idempotency_key="no id"),
        make_delivery(7, idempotency_key="taken id"),
        make_delivery(9, idempotency_key="twice"),
        make_delivery(8, idempotency_key="twice"),
        make_delivery(8, idempotency_key="yet again 8"),
        make_delivery(99, idempotency_key="key-7"),
    )
    assert (first_ids.pop("key-7"), first_ids.pop("twice")) == (7, 8)
    assert len(first_ids) == 3 and min(first_ids.values()) > MAX_EXTERNAL_ID
    second_ids = submit_and_ingest(
        make_delivery(first_ids["no id"], idempotency_key="an issued id"),
        make_delivery(3),
    )
    assert (
        len(set(second_ids.values())) == len(harness.deliveries("id")) == 7
        and second_ids["key-3"] == 3
    )


class FileClock(Clock):
    """Fake clock shared by workers and Spark tasks; advances six seconds per recorded call file."""

    def __init__(self, calls_dir: Path):
        self.calls = calls_dir

    def now(self) -> datetime:
        return at(6 * len(list(self.calls.iterdir())))

    def wait_until(self, moment: datetime) -> bool:
        time.sleep(0.5)
        return True


def test_concurrent_workers_send_each_slow_delivery_once_within_lease(stage):
    harness = stage(*(make_delivery(n, failure_code="earlier") for n in range(1, 6)))
    sender = Sender(harness.worker(0).sender.send, concurrency=1)
    worker_a, worker_b = (
        DeliveryWorker(harness.ledger, sender, FileClock(harness.calls)) for _ in "ab"
    )

    # The 45s lease reserves 30s for a send and 5s for recording, so only two sends can start.
    assert worker_a.run_cycle() == 2
    released_row = ("pending", 0, None, "earlier", None)
    columns = (
        "status",
        "attempt_count",
        "first_attempt_at",
        "failure_code",
        "lease_owner",
    )
    assert harness.deliveries(*columns)[2:] == [released_row] * 3

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(DeliveryWorker.drain, [worker_a, worker_b]))
    assert harness.sends() == [f"{n}-1" for n in range(1, 6)]
    assert harness.attempts("outcome") == [(1, "delivered")] * 5


def test_drain_raises_when_lease_is_too_short_to_send(stage):
    class SlowClaimClock(FixedClock):
        def time_for(self, ready_at):
            return F.lit(at(0))

    harness = stage(make_delivery())
    with pytest.raises(LeaseTooShort):
        DeliveryWorker(
            harness.ledger, harness.worker(0).sender, SlowClaimClock(at(20))
        ).drain()
    assert (
        harness.deliveries("status", "attempt_count") == [("pending", 0)]
        and not harness.sends()
    )


def test_custom_sender_uses_wall_clock_backoff(spark, stage):
    harness = stage(make_delivery())
    drain_delivery_outbox(
        spark, harness.data_dir, sender=harness.worker(0, fail_until=1).sender
    )
    first_sent_at, second_sent_at = (
        (harness.calls / name).stat().st_mtime for name in harness.sends()
    )
    assert second_sent_at - first_sent_at >= 5


def test_wrong_decryption_key_aborts_delivery_and_url_is_never_persisted(
    spark, tmp_path, output
):
    # The URL is a dummy value, and its "encryption" is just string reversal.
    url = "https://hooks.invalid/not-a-real-token"
    request_log = tmp_path / "posted"
    data_dir = write_tables(
        tmp_path,
        notification_deliveries=[make_delivery()],
        notification_templates=[
            make_target(config=json.dumps({"endpoint": url[::-1]}))
        ],
    )

    def send(decrypt):
        def post(request, timeout):
            request_log.write_text(f"{request.full_url} {timeout}")

        sender = Sender(
            JsonPoster({"hooks.invalid"}, decrypt, ("cba", "abc"), post=post)
        )
        return send_due_notifications(spark, data_dir, sender, output=output)

    with pytest.raises(ValueError, match="does not decrypt"):
        send(str.upper)
    assert not Path(output).exists()
    assert collect_tuples(send(lambda ciphertext: ciphertext[::-1]), "status") == [
        ("delivered",)
    ]
    assert request_log.read_text() == f"{url} 30"
    written = [
        pq.read_table(path).to_pylist() for path in Path(output).rglob("part-*.parquet")
    ]
    assert written and "hooks" not in str(written) and "skooh" not in str(written)

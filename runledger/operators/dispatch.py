"""Send deliveries from the executors. This is the only step in which rows leave the JVM."""

import math
import threading
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from runledger import schemas
from runledger.clocks import Clock
from runledger.session import ship_package
from runledger.vocabulary import SEND_TIMEOUT_SECONDS

MAX_TASKS = 100_000


@dataclass(frozen=True, slots=True)
class SendRequest:
    """A single delivery attempt for a message.

    A retried task resends its messages, so forward ``idempotency_key`` to the receiver.
    """

    delivery_id: int
    attempt_number: int
    idempotency_key: str
    notification_type: str
    payload: str
    timeout_seconds: float
    config: str | None = field(repr=False)
    context: Any = field(default=None, repr=False)


class SendError(Exception):
    """A failure classified by the sender. Its code and reason are safe to persist."""

    def __init__(self, code: str | None, reason: str | None, retryable: bool | None):
        super().__init__(code, reason, retryable)
        self.code = None if code is None else str(code)
        self.reason = None if reason is None else str(reason)
        self.retryable = None if retryable is None else bool(retryable)


@dataclass(frozen=True)
class Sender:
    """A send function and the settings used to deliver messages with it.

    ``send`` returns on success and raises on failure. Each task handles about
    ``deliveries_per_task`` deliveries, all of which may be resent if the task is retried, and calls
    ``send`` from up to ``concurrency`` threads. ``context`` is an optional lookup table joined in
    to populate ``SendRequest.context``. It has join key columns, such as ``notification_type``, and
    one ``context`` value per key. If ``send`` has a ``verify`` method, a ``ValueError`` from it
    prevents the worker from starting.
    """

    send: Callable[[SendRequest], Any]
    context: DataFrame | None = None
    timeout_seconds: float = SEND_TIMEOUT_SECONDS
    concurrency: int = 16
    deliveries_per_task: int = 256

    def problems(self, lease_seconds: float) -> list[str]:
        """Return the validation errors for using this sender with the given lease duration."""
        errors = []
        if not 0 < self.timeout_seconds < lease_seconds:
            errors.append(
                "the send timeout must be positive and shorter than the lease"
            )
        try:
            getattr(self.send, "verify", lambda: None)()
        except ValueError as error:
            errors.append(str(error))
        return errors


class _SendResult(NamedTuple):
    error_kind: str | None = None
    failure_code: str | None = None
    failure_reason: str | None = None
    retryable: bool | None = None
    attempted: bool = True


_RESULT_SCHEMA = schemas.extend_schema(schemas.SEND_RESULTS, attempted=schemas.BOOLEAN)
_RESULT_FIELDS = [_RESULT_SCHEMA[name] for name in _SendResult._fields]
_RESULT_ARROW_TYPES = (pa.string(), pa.string(), pa.string(), pa.bool_(), pa.bool_())
_TRANSIENT_COLUMNS = ("config", "payload", "context")


def _try_send(send: Callable, request: SendRequest) -> _SendResult:
    try:
        send(request)
    except SendError as error:
        return _SendResult("typed", error.code, error.reason, error.retryable)
    except BaseException:
        # Discard the message of an unexpected exception, since it may contain secrets.
        return _SendResult("untyped")
    return _SendResult()


class _SendPool:
    """A thread pool that runs a list of calls and abandons any thread that times out."""

    def __init__(self, calls: list[Callable[[], _SendResult]], timeout_seconds: float):
        self._calls = calls
        self._timeout_seconds = timeout_seconds
        self._ready = deque(range(len(calls)))
        self._sending: dict[threading.Thread, tuple[int, float]] = {}
        self._answers = [_SendResult("untyped")] * len(calls)
        self._changed = threading.Condition()

    def run(self, concurrency: int) -> list[_SendResult]:
        """Run all calls and return their results in order. A timeout yields an untyped error."""
        with self._changed:
            while self._ready or self._sending:
                while self._ready and len(self._sending) < concurrency:
                    thread = threading.Thread(
                        target=self._work, args=[self._ready[0]], daemon=True
                    )
                    self._assign(thread)
                    thread.start()
                thread, (_, deadline) = min(
                    self._sending.items(), key=lambda item: item[1][1]
                )
                if deadline <= time.monotonic():
                    del self._sending[thread]
                else:
                    self._changed.wait(deadline - time.monotonic())
        return self._answers

    def _assign(self, thread: threading.Thread) -> int:
        index = self._ready.popleft()
        self._sending[thread] = (index, time.monotonic() + self._timeout_seconds)
        return index

    def _work(self, index: int) -> None:
        thread = threading.current_thread()
        while True:
            result = self._calls[index]()
            with self._changed:
                if self._sending.pop(thread, None) is None:
                    return
                self._answers[index] = result
                if not self._ready:
                    self._changed.notify()
                    return
                index = self._assign(thread)


def _send_batches(
    sender: Sender,
    clock: Clock,
    spare_seconds: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def send_row(lease_expires_at: datetime, **fields) -> _SendResult:
        seconds_left = (lease_expires_at - clock.now()).total_seconds()
        if seconds_left < sender.timeout_seconds + spare_seconds:
            return _SendResult(attempted=False)
        return _try_send(
            sender.send, SendRequest(timeout_seconds=sender.timeout_seconds, **fields)
        )

    for batch in filter(len, batches):
        request_cols = [
            name for name in SendRequest.__slots__ if name in batch.schema.names
        ]
        rows = batch.select(["lease_expires_at", *request_cols]).to_pylist()
        pool = _SendPool(
            [partial(send_row, **row) for row in rows], sender.timeout_seconds
        )
        passthrough_cols = [
            name for name in batch.schema.names if name not in _TRANSIENT_COLUMNS
        ]
        arrays = batch.select(passthrough_cols).columns
        arrays += map(pa.array, zip(*pool.run(sender.concurrency)), _RESULT_ARROW_TYPES)
        yield pa.RecordBatch.from_arrays(
            arrays, [*passthrough_cols, *_SendResult._fields]
        )


def dispatch(
    requests: DataFrame,
    sender: Sender,
    num_deliveries: int,
    clock: Clock,
    spare_seconds: float = 0,
) -> DataFrame:
    """Send each row as a ``SendRequest`` and append the raw result columns.

    The partition count is derived from ``num_deliveries``. A send that might not finish
    ``spare_seconds`` before the row's ``lease_expires_at`` is skipped, with ``attempted`` false.
    Config, payload and context are dropped; other columns pass through. Every evaluation of the
    result resends the messages, so write it once and read it back.
    """
    ship_package(requests.sparkSession)
    num_tasks = min(
        max(math.ceil(num_deliveries / sender.deliveries_per_task), 1), MAX_TASKS
    )
    if sender.context is not None:
        join_keys = [name for name in sender.context.columns if name != "context"]
        requests = requests.join(sender.context, join_keys, "left")
    schema = StructType(
        requests.drop(*_TRANSIENT_COLUMNS).schema.fields + _RESULT_FIELDS
    )
    send_batches = partial(
        _send_batches, replace(sender, context=None), clock, spare_seconds
    )
    return (
        requests.repartition(num_tasks, "delivery_id")
        .sortWithinPartitions("delivery_id")
        .mapInArrow(send_batches, schema.toNullable())
    )

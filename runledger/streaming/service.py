"""Service that runs event projection, chunk indexing and the delivery worker concurrently."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from runledger.clocks import Clock, SystemClock
from runledger.operators.dispatch import Sender
from runledger.plans.ledger import DELIVERIES
from runledger.plans.projection import ProjectionCounters
from runledger.plans.warehouse import CONFIG_TABLES, Warehouse
from runledger.plans.worker import DeliveryWorker
from runledger.plans.working_set import JOBS, RUNS
from runledger.sources import files
from runledger.sources.messages import CHUNK_FORMAT, EVENT_FORMAT, LandingZone
from runledger.sources.streams import create_inbox_reader
from runledger.sources.tables import Tables
from runledger.streaming import runner
from runledger.vocabulary import LEASE_SECONDS, MAX_ATTEMPTS, POLL_SECONDS

logger = logging.getLogger(__name__)

REQUIRED_TABLES = (RUNS, JOBS, DELIVERIES, *CONFIG_TABLES)
INBOX_FORMATS = ("parquet", "json")


@dataclass(frozen=True)
class Settings:
    """Input and output locations, plus retry, polling and batch size settings."""

    data_dir: str
    event_inbox: str
    chunk_inbox: str
    output: str
    inbox_format: str = "parquet"
    max_attempts: int = MAX_ATTEMPTS
    lease_seconds: int = LEASE_SECONDS
    poll_seconds: float = POLL_SECONDS
    max_batch_bytes: int | None = None
    deliveries_per_pass: int | None = None

    def problems(self, spark: SparkSession, sender: Sender) -> list[str]:
        """Validate the settings and the sender, and return the error messages."""
        errors = []
        for name in ("data_dir", "event_inbox", "chunk_inbox", "output"):
            path = getattr(self, name)
            if not path:
                errors.append(f"{name} is not set")
            elif name != "output" and not files.exists(spark, path):
                errors.append(f"{name} {path} does not exist")
        if not errors:
            tables = Tables(spark, self.data_dir)
            missing_tables = [name for name in REQUIRED_TABLES if not tables.has(name)]
            errors += [f"{tables.path(name)} does not exist" for name in missing_tables]
        if self.inbox_format not in INBOX_FORMATS:
            errors.append(f"inbox_format must be one of {', '.join(INBOX_FORMATS)}")
        for name in (
            "max_attempts",
            "poll_seconds",
            "max_batch_bytes",
            "deliveries_per_pass",
        ):
            if (value := getattr(self, name)) is not None and value <= 0:
                errors.append(f"{name} must be positive")
        if not isinstance(sender, Sender) or not callable(sender.send):
            errors.append("a Sender is required")
        else:
            errors += sender.problems(self.lease_seconds)
        return errors


class Service:
    """Runs both streams and the worker against one ``output``, resuming from it after a restart.

    The worker only shares the committed outbox with the projection, so a slow notification target
    never blocks event processing.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        sender: Sender,
        clock: Clock | None = None,
    ):
        if errors := settings.problems(spark, sender):
            raise ValueError("cannot start: " + "; ".join(errors))
        clock = clock or SystemClock()
        self.spark = spark
        self.settings = settings
        self.warehouse = Warehouse(
            Tables(spark, settings.data_dir),
            settings.output,
            clock,
            settings.max_attempts,
        )
        self.worker = DeliveryWorker(
            self.warehouse.ledger,
            sender,
            clock,
            lease_seconds=settings.lease_seconds,
            limit=settings.deliveries_per_pass,
        )

    def run_until_idle(self) -> ProjectionCounters:
        """Process all available input, drain the delivery queue and return cumulative counters."""
        with self._streams(until_idle=True) as queries:
            for query in queries:
                query.awaitTermination()
        self.warehouse.projection.catch_up()
        self.worker.drain()
        return self._report()

    def run(self, stop_event: threading.Event) -> ProjectionCounters:
        """Run until ``stop_event`` is set or a stream fails. Retries run even without new input.

        With no new input and no deliveries due, polling only lists directories and runs no Spark jobs.
        """
        with self._streams(until_idle=False) as queries:
            while not stop_event.is_set():
                for query in queries:
                    if error := query.exception():
                        raise error
                # Only needed when idle: a busy stream already catches up on every micro-batch.
                if not any(query.status["isDataAvailable"] for query in queries):
                    self.warehouse.projection.catch_up()
                if not self._deliver_due():
                    stop_event.wait(self.settings.poll_seconds)
        return self._report()

    @contextmanager
    def _streams(self, until_idle: bool) -> Iterator[list[StreamingQuery]]:
        """Start the streaming queries and stop them on exit. JSON input adds a landing query."""
        spark = self.spark
        settings = self.settings
        queries = []
        inputs = {
            "events": (self.warehouse.projection, settings.event_inbox, EVENT_FORMAT),
            "chunks": (self.warehouse.chunk_index, settings.chunk_inbox, CHUNK_FORMAT),
        }
        try:
            for name, (job, inbox, message_format) in inputs.items():
                reader = create_inbox_reader(spark, settings.max_batch_bytes)
                if settings.inbox_format == "json":
                    landing_zone = LandingZone(
                        spark, f"{settings.output}/landed_{name}", message_format
                    )
                    queries.append(landing_zone.start(reader.text(inbox), until_idle))
                    if until_idle:
                        queries[-1].awaitTermination()
                    stream_df = landing_zone.follow()
                else:
                    stream_df = reader.schema(message_format.schema).parquet(inbox)
                queries.append(runner.start(job, stream_df, until_idle=until_idle))
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _deliver_due(self) -> bool:
        """Run one worker cycle if a delivery is due. Errors are logged so the streams keep running."""
        try:
            next_due_at = self.warehouse.ledger.next_due_at()
            if next_due_at is None or next_due_at > self.worker.clock.now():
                return False
            return self.worker.run_cycle() > 0
        except Exception:
            logger.exception(
                "a delivery pass failed; its leases will run out and be taken over"
            )
            return False

    def _report(self) -> ProjectionCounters:
        counters = self.warehouse.projection.counters()
        logger.info("totals: %s", counters)
        return counters

"""Deliveries from all producers and their attempt log, storing open and closed rows separately."""

from collections.abc import Callable, Container, Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.deliveries import due_at
from runledger.functions.times import micros
from runledger.operators import delivery, outbox
from runledger.session import run_concurrently
from runledger.sources.batches import (
    Batch,
    BatchFolder,
    Snapshot,
    TableSpec,
    WriteResult,
)
from runledger.sources.inbox import Inbox
from runledger.sources.tables import Tables
from runledger.vocabulary import LEASE_SECONDS, OPEN_STATUSES

DELIVERIES = "notification_deliveries"
ATTEMPTS = "notification_delivery_attempts"
WRITE_AHEAD_ATTEMPTS = "attempts_logged_ahead"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Takes the names of the loads already consumed and returns the remaining loads, oldest first.
DeliveryProducer = Callable[[Container[str]], dict[str, DataFrame]]


class DeliveryLedger:
    """The single writer of the tables under ``<output>/delivery``. Worker access is serialized.

    Deliveries are ingested from the source outbox (reread whenever it changes), from ``hand_in``,
    and from any additional ``producers``. Claiming and recording results read only open deliveries.
    """

    def __init__(
        self,
        tables: Tables,
        output: str,
        producers: Sequence[DeliveryProducer] = (),
        sync_source_outbox: bool = True,
        **extra_tables: TableSpec,
    ):
        root = f"{output}/delivery"
        self._earlier_attempts = (
            tables.history(ATTEMPTS) if sync_source_outbox else None
        )
        table_specs = {
            DELIVERIES: TableSpec(
                schemas.LEDGER_DELIVERIES, sorted_by=("idempotency_key",)
            ),
            ATTEMPTS: TableSpec(schemas.ATTEMPTS, earlier=self._earlier_attempts),
            WRITE_AHEAD_ATTEMPTS: TableSpec(schemas.ATTEMPTS[:2]),
        }
        self.tables = tables
        self.follows_stored = sync_source_outbox
        self.store = BatchFolder(tables.spark, root, table_specs | extra_tables)
        self._inbox = Inbox(tables.spark, f"{root}/_inbox", schemas.DELIVERIES)
        self._producers = [*producers, self._inbox.waiting]

    def hand_in(self, deliveries: DataFrame) -> None:
        """Queue deliveries, with or without IDs. Safe to call from any application at any time."""
        self._inbox.hand_in(deliveries)

    def _waiting(self, snapshot: Snapshot) -> dict[str, DataFrame]:
        loads = {}
        if self.follows_stored:
            load_name = f"{DELIVERIES}@{self.tables.version(DELIVERIES)}"
            loads = (
                {}
                if load_name in snapshot.inputs
                else {load_name: self.tables.deliveries}
            )
        for producer in self._producers:
            loads |= producer(snapshot.inputs)
        return loads

    def _arrivals(self, snapshot: Snapshot, loads: list[DataFrame]) -> DataFrame:
        """Return the new deliveries in ``loads``. The first source outbox load is used as is."""
        existing, dfs = snapshot.read(DELIVERIES), []
        max_id = F.lit(snapshot.notes.get("highest_id"))
        if self.follows_stored and not snapshot.has(DELIVERIES):
            existing, *loads = loads
            dfs = [existing]
            max_id = existing.agg(F.max("id")).scalar()
        if loads:
            dfs.append(outbox.deduplicate_and_assign_ids(loads, existing, max_id))
        return reduce(DataFrame.union, dfs)

    def take_in_waiting(self) -> None:
        """Ingest the deliveries queued by producers. No Spark job runs if there are none."""
        with self.store.batch() as batch:
            if not (loads := self._waiting(batch)):
                return
            batch.used_up += loads
            new_deliveries = self._arrivals(batch, list(loads.values()))
            rows = batch.open_rows(DELIVERIES).unionByName(
                new_deliveries, allowMissingColumns=True
            )
            actions = [lambda: self.write(batch, rows)]
            if self._earlier_attempts and next(iter(loads)).startswith(
                f"{DELIVERIES}@"
            ):
                prelogged_keys = delivery.prelogged_attempt_keys(
                    self._earlier_attempts(), self.tables.deliveries
                )
                actions.append(
                    lambda: batch.write(WRITE_AHEAD_ATTEMPTS, prelogged_keys)
                )
            run_concurrently(self.store.spark, *actions)

    def deliveries(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return all deliveries, including those that are queued but not yet ingested."""
        snapshot = snapshot or self.store.snapshot()
        rows = snapshot.read(DELIVERIES).drop("claim")
        loads = list(self._waiting(snapshot).values())
        return rows.union(self._arrivals(snapshot, loads)) if loads else rows

    def write(self, batch: Batch, rows: DataFrame, *metrics: Column) -> WriteResult:
        """Write the current state of the deliveries. ``rows`` must include all that were open."""
        metadata_metrics = {
            "next_due": micros(F.min(due_at())),
            "highest_id": F.greatest(F.max("id"), F.lit(batch.notes.get("highest_id"))),
            "leases": F.count_if(F.col("status") == "sending"),
        }
        flagged_rows = rows.withColumn(
            "open", F.col("status").isin(*OPEN_STATUSES).eqNullSafe(True)
        )
        metric_columns = (
            metric.alias(name) for name, metric in metadata_metrics.items()
        )
        write_result = batch.write(DELIVERIES, flagged_rows, *metric_columns, *metrics)
        batch.notes.update(
            {name: write_result.metrics[name] for name in metadata_metrics}
        )
        return write_result

    def log(self, batch: Batch, attempts: DataFrame) -> WriteResult:
        """Append attempts, skipping those already in the source attempt log."""
        return batch.write(
            ATTEMPTS,
            delivery.filter_unlogged(attempts, batch.read(WRITE_AHEAD_ATTEMPTS)),
        )

    def next_due_at(self) -> datetime | None:
        """Return the time the next delivery is due, or ``None`` if none will become due."""
        self.take_in_waiting()
        next_due_micros = self.store.snapshot().notes.get("next_due")
        return (
            None
            if next_due_micros is None
            else _EPOCH + timedelta(microseconds=next_due_micros)
        )

    def claim(
        self,
        owner: str,
        claim_time_fn: Callable[[Column], Column],
        lease_seconds: int = LEASE_SECONDS,
        limit: int | None = None,
    ) -> WriteResult:
        """Lease up to ``limit`` due deliveries, earliest first, and log their expired leases."""
        self.take_in_waiting()
        with self.store.batch() as batch:
            marked_rows = delivery.mark_due(
                batch.open_rows(DELIVERIES), claim_time_fn(due_at()), limit
            )
            is_claimed_by_batch = F.col("claim.name") == batch.name
            lease_count = batch.notes.get("leases")

            def write_leases() -> WriteResult:
                leased_rows = delivery.claim(
                    marked_rows, owner, batch.name, lease_seconds
                )
                return self.write(
                    batch, leased_rows, F.count_if(is_claimed_by_batch).alias("claimed")
                )

            def log_expired_leases() -> None:
                if lease_count:
                    due_rows = marked_rows.filter(F.col("picked_at").isNotNull())
                    self.log(batch, delivery.expired_attempts(due_rows, "picked_at"))

            write_result, _ = run_concurrently(
                self.store.spark, write_leases, log_expired_leases
            )
            return WriteResult(
                write_result.rows.filter(is_claimed_by_batch),
                write_result.metrics["claimed"],
                {},
            )

    def record(self, batch: Batch, results: DataFrame) -> None:
        """Log the attempts and update the deliveries from ``results``, ignoring stale results."""
        deliveries_with_results = delivery.with_results(
            batch.open_rows(DELIVERIES), results
        )
        run_concurrently(
            self.store.spark,
            lambda: self.log(
                batch, delivery.finished_attempts(deliveries_with_results)
            ),
            lambda: self.write(batch, delivery.apply_results(deliveries_with_results)),
        )

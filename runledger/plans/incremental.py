"""Base class and shared helpers for jobs that update stored tables incrementally."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger import schemas
from runledger.operators import resolve
from runledger.operators.dedup import (
    message_block_keys,
    distinct_messages,
    deduplicate_messages,
    build_key_bitmaps,
    filter_unseen,
)
from runledger.operators.joins import semi_join
from runledger.sources.batches import Batch, BatchFolder, Snapshot, TableSpec

logger = logging.getLogger(__name__)

HELD_EVENTS = "held_job_events"
PENDING_RUNS = "awaited_runs"

# Selects a subset of messages without modifying them. Each run must be filtered independently.
MessageFilter = Callable[[DataFrame], DataFrame]


class IncrementalJob(ABC):
    """Applies incremental loads to its tables. A load may be a full backfill or one micro-batch."""

    # Columns that identify a stream, for jobs that read several with separate arrival sequences.
    stream_columns: tuple[str, ...] = ()

    def __init__(self, store: BatchFolder):
        self.store = store
        self.spark = store.spark

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Reduce messages to what ``update`` needs, using only row-level transformations.

        Streaming queries apply this before micro-batching, so unused columns are never read.
        """
        return messages

    def take_in_waiting(self) -> None:
        """Apply any pending input submitted to the job outside its regular loads."""

    @abstractmethod
    def update(self, batch: Batch, rows: DataFrame) -> Any:
        """Write the table changes that result from the prepared rows."""

    def apply(self, messages: DataFrame) -> Any:
        """Apply one load of messages atomically.

        The load is scanned several times, so ``materialize`` it first if it is costly to compute.
        """
        return self.apply_prepared(self.prepare(messages))

    def apply_prepared(
        self, rows: DataFrame, load_name: str | None = None, **options: Any
    ) -> Any:
        """Atomically apply rows returned by ``prepare``, at most once per ``load_name``.

        Any ``options`` are passed through to ``update``.
        """
        self.take_in_waiting()
        with self.store.batch() as batch:
            if load_name in batch.inputs:
                return None
            batch.used_up += [load_name] if load_name else []
            self._check_order(batch, rows)
            return self.update(batch, rows, **options)

    def _check_order(self, batch: Batch, rows: DataFrame) -> None:
        """Flag a load with arrivals at or below the high-water mark. No rows are dropped."""
        arrival_ranges = (
            rows.groupBy(*self.stream_columns)
            .agg(F.min("arrival"), F.max("arrival"))
            .dropna()
        )
        high_water_marks = dict(batch.notes.get("highest_arrivals", {}))
        is_late = False
        for *stream_key, min_arrival, max_arrival in arrival_ranges.collect():
            high_water_mark = high_water_marks.get(str(stream_key), min_arrival - 1)
            if min_arrival <= high_water_mark:
                is_late = True
                logger.warning(
                    "%s: arrival %d comes after %d was applied; among copies the earlier load wins",
                    *(self.store.root, min_arrival, high_water_mark),
                )
            high_water_marks[str(stream_key)] = max(high_water_mark, max_arrival)
        late_loads = batch.notes.get("late_loads", 0) + is_late
        batch.notes.update(
            highest_arrivals=high_water_marks,
            load_is_late=is_late,
            late_loads=late_loads,
        )

    def highest_arrival(self, *stream_key: str) -> int | None:
        """Return the highest committed arrival for the given ``stream_columns`` values."""
        return (
            self.store.snapshot()
            .notes.get("highest_arrivals", {})
            .get(str(list(stream_key)))
        )

    def late_loads(self) -> int:
        """Return the number of replayed or out-of-order loads so far."""
        return self.store.snapshot().notes.get("late_loads", 0)


def define_key_table(
    read_existing_log: Callable[[], DataFrame] | None = None,
) -> TableSpec:
    """Define a table of bitmaps of the keys seen so far, optionally seeded from an existing log."""
    initial = (
        (lambda: build_key_bitmaps(read_existing_log())) if read_existing_log else None
    )
    return TableSpec(
        schemas.KEY_BLOCKS, sorted_by=("execution_run_id", "block"), initial=initial
    )


def filter_new_messages(
    batch: Batch, keys_table: str, messages: DataFrame
) -> DataFrame:
    """Deduplicate messages and drop those whose key an earlier batch recorded in ``keys_table``."""
    return filter_unseen(
        deduplicate_messages(messages),
        batch.read(keys_table, message_block_keys(messages)),
    )


def record_keys(batch: Batch, keys_table: str, key_bitmaps: DataFrame) -> None:
    """Append key bitmaps to ``keys_table``, including its seed rows on the first write."""
    if not batch.has(keys_table):
        key_bitmaps = key_bitmaps.union(batch.read(keys_table))
    batch.write(keys_table, key_bitmaps)


def define_holding_tables(message_schema: StructType) -> dict[str, TableSpec]:
    """Define the tables of all messages ever held for an unknown run and of the pending run IDs."""
    return {
        HELD_EVENTS: TableSpec(message_schema, sorted_by=("execution_run_id",)),
        PENDING_RUNS: TableSpec(schemas.columns(execution_run_id=schemas.STRING)),
    }


def hold_unmatched_messages(
    batch: Batch,
    messages: DataFrame,
    runs: DataFrame,
    message_filter: MessageFilter | None = None,
) -> DataFrame:
    """Hold the messages whose run is not in ``runs`` and return all pending run IDs.

    The small set of unknown runs is computed first, so payloads of other runs are never shuffled,
    even if ``message_filter`` requires a shuffle.
    """
    run_ids = messages.select("execution_run_id").union(batch.open_rows(PENDING_RUNS))
    unknown_runs = resolve.find_unknown_runs(run_ids, runs).withColumn(
        "open", F.lit(True)
    )
    pending_runs = batch.write(PENDING_RUNS, unknown_runs)
    if pending_runs.count:
        unmatched = semi_join(messages, pending_runs.rows)
        unmatched = distinct_messages(
            message_filter(unmatched) if message_filter else unmatched
        )
        if batch.notes.get("load_is_late", True):
            unmatched = unmatched.join(batch.read(HELD_EVENTS), "arrival", "left_anti")
        batch.write(HELD_EVENTS, unmatched)
    return pending_runs.rows


def union_released_messages(
    batch: Batch, messages: DataFrame, runs: DataFrame
) -> DataFrame:
    """Union the messages with any held messages whose run is now in ``runs``."""
    if not batch.open_paths.get(PENDING_RUNS):
        return messages
    resolved_runs = batch.keep(
        semi_join(resolve.select_run_ids(runs), batch.open_rows(PENDING_RUNS))
    )
    if not resolved_runs.count:
        return messages
    released_messages = batch.keep(batch.read(HELD_EVENTS, resolved_runs.rows)).rows
    return messages.drop("block").unionByName(released_messages)


def read_held_messages(snapshot: Snapshot) -> DataFrame:
    """Read the held messages whose run is still unknown."""
    return snapshot.read(HELD_EVENTS, snapshot.open_rows(PENDING_RUNS))

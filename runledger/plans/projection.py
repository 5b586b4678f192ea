"""Project raw job events into the event log, host summaries, run and job states, and the outbox."""

import logging
from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger import schemas
from runledger.clocks import Clock, SystemClock
from runledger.operators import lifecycle, outbox, outside, resolve
from runledger.operators.dedup import (
    BLOCK_KEY,
    build_key_bitmaps,
    count_keys_per_run,
    merge_key_bitmaps,
    deduplicate_hot_blocks,
)
from runledger.operators.joins import shuffle_if_large
from runledger.operators.summaries import (
    HOST_SUMMARY_KEY,
    merge_host_summaries,
    aggregate_host_summaries,
)
from runledger.plans import views
from runledger.plans.incremental import (
    PENDING_RUNS,
    MessageFilter,
    IncrementalJob,
    read_held_messages,
    hold_unmatched_messages,
    define_holding_tables,
    define_key_table,
    union_released_messages,
)
from runledger.plans.working_set import (
    EVENT_KEYS,
    HOST_SUMMARIES,
    JOBS,
    RUNS,
    WorkingSet,
    read_seen_keys,
    filter_replayed_messages,
)
from runledger.session import run_concurrently, create_small_dataframe
from runledger.sources.batches import (
    Batch,
    BatchFolder,
    Snapshot,
    TableSpec,
    WriteResult,
)
from runledger.sources.inbox import Inbox
from runledger.sources.tables import Tables
from runledger.vocabulary import MAX_ATTEMPTS, TERMINAL_STATES

logger = logging.getLogger(__name__)

EVENT_LOG = "job_events"
TRANSITIONS = "run_transitions"
OUTBOX = "queued_deliveries"
EXTERNAL_RUN_CHANGES = "outside_run_changes"


@dataclass(frozen=True)
class ProjectionCounters:
    """Counts of newly logged events and transitions per terminal state, excluding redeliveries."""

    events_projected: int
    terminal_transitions: dict[str, int]


class Projection(IncrementalJob):
    """Incrementally maintains the tables under ``<output>/projection`` as their single writer.

    The event log is written first, and every other table is derived by reading only the required
    columns from its files. Only the log write handles payloads, and nothing has to be cached.
    External changes to runs and jobs arrive through the scheduler's tables or ``hand_in``, and
    are merged before the next events are processed.
    """

    def __init__(
        self,
        tables: Tables,
        output: str,
        clock: Clock | None = None,
        notify: bool = True,
        max_attempts: int = MAX_ATTEMPTS,
    ):
        root = f"{output}/projection"
        read_existing_log = tables.history(EVENT_LOG)
        table_specs = {
            EVENT_LOG: TableSpec(schemas.STORED_EVENT_LOG, earlier=read_existing_log),
            EVENT_KEYS: define_key_table(read_existing_log),
            HOST_SUMMARIES: TableSpec(
                schemas.HOST_SUMMARIES,
                HOST_SUMMARY_KEY,
                initial=tables.history(HOST_SUMMARIES),
            ),
            TRANSITIONS: TableSpec(schemas.TRANSITIONS),
            RUNS: TableSpec(schemas.PROJECTED_RUNS, ("id",)),
            JOBS: TableSpec(schemas.PROJECTED_JOBS, ("id",)),
            OUTBOX: TableSpec(schemas.QUEUED_DELIVERIES),
            EXTERNAL_RUN_CHANGES: TableSpec(schemas.EXTERNAL_CHANGES),
            **define_holding_tables(schemas.EVENT_MESSAGES),
        }
        super().__init__(BatchFolder(tables.spark, root, table_specs))
        self.tables = tables
        self.clock = clock or SystemClock()
        self.notify = notify
        self.max_attempts = max_attempts
        self._inboxes = {
            RUNS: Inbox(tables.spark, f"{root}/_inbox/{RUNS}", schemas.RUNS),
            JOBS: Inbox(tables.spark, f"{root}/_inbox/{JOBS}", schemas.JOBS),
        }

    def _registry_version(self) -> list[str]:
        return [self.tables.version(RUNS), self.tables.version(JOBS)]

    def apply(
        self, messages: DataFrame, choose: MessageFilter | None = None
    ) -> ProjectionCounters:
        """Apply one load of messages atomically, optionally filtered by ``choose``.

        The load is scanned several times, but the filter is fully evaluated only once, for the
        log. If the filter is built on ``deduplicate_by_block``, the log needs no extra shuffle.
        """
        if not choose:
            return super().apply(messages)
        return self.apply_prepared(self.prepare(messages), choose=choose)

    def update(
        self, batch: Batch, rows: DataFrame, choose: MessageFilter | None = None
    ) -> ProjectionCounters:
        version = self._registry_version()
        resync, batch.notes["registry"] = (
            batch.notes.get("registry") != version,
            version,
        )
        if batch.notes.get("load_is_late") and not choose:
            rows = filter_replayed_messages(batch, rows, self.highest_arrival())
        filtered_rows = choose(rows) if choose else rows
        messages, block_hosts = self.outline(batch, rows)
        if choose:
            messages = deduplicate_hot_blocks(filtered_rows, drawn_from=rows)
        # A pending run can only have been registered if the scheduler's tables have changed.
        pending_runs = batch.open_rows(PENDING_RUNS)
        block_keys = block_hosts.select(*BLOCK_KEY).join(
            pending_runs, "execution_run_id", "left_anti"
        )
        run_ids = block_keys.select("execution_run_id").union(
            pending_runs if resync else pending_runs.limit(0)
        )
        state, seen_keys = run_concurrently(
            self.spark,
            lambda: WorkingSet.load(
                batch, self.tables, run_ids.toDF("id"), resync=resync
            ),
            lambda: read_seen_keys(batch, block_keys),
        )
        if (
            resync
            and (
                with_released := union_released_messages(
                    batch, filtered_rows, state.runs
                )
            )
            is not filtered_rows
        ):
            messages, block_hosts = self.outline(batch, with_released)

        def project_events() -> ProjectionCounters:
            registry = views.registry(self.tables)._replace(
                runs=state.runs, jobs=state.jobs
            )
            # Pruning the registry tables scans the messages, which would re-evaluate the filter.
            if not choose:
                registry = registry.mentioned_in(messages)
            log_result = self.log_events(
                batch, messages, block_hosts, seen_keys, registry
            )
            if log_result.count or resync:
                return ProjectionCounters(
                    log_result.count, self.derive_tables(batch, state, log_result.rows)
                )
            return ProjectionCounters(0, dict.fromkeys(TERMINAL_STATES, 0))

        counters, _ = run_concurrently(
            self.spark,
            project_events,
            lambda: hold_unmatched_messages(batch, rows, state.runs, choose),
        )
        logger.info("projected %s", counters)
        return counters

    def outline(self, batch: Batch, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with hot blocks deduplicated, and their hosts per block for lookups."""
        messages = deduplicate_hot_blocks(rows)
        return messages, batch.keep(resolve.collect_hosts_per_block(messages)).rows

    def log_events(
        self,
        batch: Batch,
        messages: DataFrame,
        block_hosts: DataFrame,
        seen_keys: DataFrame,
        registry: resolve.Registry,
    ) -> WriteResult:
        """Log each event from ``outline`` whose run is known and whose key has not been seen."""
        resolved_blocks = resolve.resolve_blocks(block_hosts, seen_keys, registry)
        return batch.write(
            EVENT_LOG, resolve.build_event_log_rows(messages, resolved_blocks)
        )

    def derive_tables(
        self, batch: Batch, state: WorkingSet, logged_events: DataFrame
    ) -> dict[str, int]:
        """Update derived tables from newly logged events only and return terminal state counts."""
        events = logged_events.withColumnRenamed("created_at", "ts")
        transitioning_run_count = F.count(F.coalesce("start", "ending")).alias("moving")
        progress = batch.keep(
            lifecycle.run_progress(events, state.runs), transitioning_run_count
        )
        transitions = lifecycle.accepted_transitions(progress.rows)

        def update_state() -> None:
            updated_state = WorkingSet(
                lifecycle.apply_run_progress(progress.rows),
                lifecycle.apply_job_transitions(transitions, state.jobs),
                merge_host_summaries(state.summaries, aggregate_host_summaries(events)),
                merge_key_bitmaps(state.keys.union(build_key_bitmaps(events))),
            )
            run_concurrently(self.spark, *updated_state.writes(batch))

        if not progress.metrics["moving"]:
            update_state()
            return dict.fromkeys(TERMINAL_STATES, 0)
        *_, terminal_counts = run_concurrently(
            self.spark,
            update_state,
            lambda: self.queue_deliveries(batch, transitions, state.jobs),
            lambda: self.record_moves(batch, transitions),
        )
        return terminal_counts

    def record_moves(self, batch: Batch, transitions: DataFrame) -> dict[str, int]:
        """Append transitions to the run history and return their count per terminal state."""
        return batch.write(
            TRANSITIONS, transitions, *lifecycle.terminal_counts()
        ).metrics

    def queue_deliveries(
        self, batch: Batch, transitions: DataFrame, jobs: DataFrame
    ) -> None:
        """Append a pending delivery for each transition-policy match that is not already queued."""
        if not self.notify:
            return
        queued_keys = self.tables.deliveries.select("idempotency_key")
        if not batch.has(RUNS):
            # Once run state is persisted, transitions cannot repeat, so this check is unnecessary.
            queued_keys = queued_keys.union(
                batch.read(OUTBOX).select("idempotency_key")
            )
        subscriptions = views.get_active_subscriptions(self.tables)
        notifications = outbox.find_unqueued_notifications(
            transitions, shuffle_if_large(jobs), subscriptions, queued_keys
        )
        batch.write(
            OUTBOX,
            outbox.build_pending_deliveries(
                notifications, self.clock.now(), self.max_attempts
            ),
        )

    def queued_loads(self, consumed_loads: Container[str]) -> dict[str, DataFrame]:
        """Return the deliveries queued by each committed batch, excluding ``consumed_loads``."""
        paths = self.store.snapshot().closed_paths.get(OUTBOX, ())
        paths_by_name = {path.removeprefix(self.store.root): path for path in paths}
        reader = self.spark.read.schema(schemas.QUEUED_DELIVERIES)
        return {
            name: reader.parquet(path)
            for name, path in paths_by_name.items()
            if name not in consumed_loads
        }

    def hand_in(
        self, runs: DataFrame | None = None, jobs: DataFrame | None = None
    ) -> None:
        """Submit changed runs or jobs to the inbox. Safe from any application at any time."""
        for table, rows in ((RUNS, runs), (JOBS, jobs)):
            if rows is not None:
                self._inboxes[table].hand_in(rows)

    def take_in(
        self, runs: DataFrame | None = None, jobs: DataFrame | None = None
    ) -> None:
        """Submit changes and merge them immediately. Call from the projection's own application."""
        self.hand_in(runs, jobs)
        self.take_in_waiting()

    def take_in_waiting(self) -> None:
        """Merge each pending load of external changes in a separate batch, oldest first."""
        consumed_loads = self.store.snapshot().inputs
        run_loads, job_loads = (
            self._inboxes[table].waiting(consumed_loads) for table in (RUNS, JOBS)
        )
        for load_name in sorted(run_loads | job_loads):
            with self.store.batch() as batch:
                if load_name not in batch.inputs:
                    batch.used_up.append(load_name)
                    self._merge_changes(
                        batch,
                        run_loads.get(
                            load_name,
                            create_small_dataframe(self.spark, [], schemas.RUNS),
                        ),
                        job_loads.get(
                            load_name,
                            create_small_dataframe(self.spark, [], schemas.JOBS),
                        ),
                    )

    def _merge_changes(self, batch: Batch, runs: DataFrame, jobs: DataFrame) -> None:
        resync = batch.notes.get("registry") != self._registry_version()
        state = WorkingSet.load(
            batch, self.tables, runs.select("id"), jobs.select("id"), resync
        )
        classified_changes = batch.write(
            EXTERNAL_RUN_CHANGES, outside.classify_run_changes(state.runs, runs)
        ).rows
        updated_state = state._replace(
            runs=batch.keep(outside.apply_state_changes(state.runs, runs)).rows,
            jobs=outside.apply_state_changes(
                state.jobs, jobs.union(outside.derive_job_changes(classified_changes))
            ),
        )
        run_concurrently(self.spark, *updated_state.writes(batch))

    def catch_up(self) -> None:
        """Merge external changes and release messages held for them, without waiting for events.

        No Spark job runs unless changes were submitted or the scheduler's tables have changed.
        """
        self.take_in_waiting()
        if self.store.snapshot().notes.get("registry") != self._registry_version():
            self.apply(create_small_dataframe(self.spark, [], schemas.EVENT_MESSAGES))

    def runs(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return all runs, current or as of ``snapshot``, with the scheduler's latest changes."""
        projected_runs = (snapshot or self.store.snapshot()).read(RUNS)
        return outside.merge_registry(projected_runs, self.tables.runs).drop(
            "registered"
        )

    def jobs(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return all jobs, current or as of ``snapshot``, with the scheduler's latest changes."""
        projected_jobs = (snapshot or self.store.snapshot()).read(JOBS)
        return outside.merge_registry(projected_jobs, self.tables.jobs).drop(
            "registered"
        )

    def held_events(self) -> DataFrame:
        """Return the held messages whose run is still unknown."""
        return read_held_messages(self.store.snapshot())

    def events_per_run(self) -> DataFrame:
        """Return the ``events_logged`` count for each run with at least one logged event."""
        return count_keys_per_run(self.store.read(EVENT_KEYS), "events_logged")

    def counters(self) -> ProjectionCounters:
        """Return totals across all batches, computed from the tables so they survive a restart."""
        snapshot = self.store.snapshot()
        terminal_counts = (
            snapshot.read(TRANSITIONS).agg(*lifecycle.terminal_counts()).first()
        )
        return ProjectionCounters(
            snapshot.closed_rows(EVENT_LOG).count(), terminal_counts.asDict()
        )

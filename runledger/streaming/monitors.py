"""Metrics maintained incrementally from the event stream, each in its own store.

A batch upserts only the rows affected by its new events, no matter how late they arrive.
"""

from abc import abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.times import HOUR, MINUTE, floor_time, seconds_between
from runledger.operators import resolve
from runledger.operators.dedup import MESSAGE_KEY, build_key_bitmaps
from runledger.operators.joins import is_small, lookup_by_keys
from runledger.operators.sessions import merge_sessions, build_partial_sessions
from runledger.operators.summaries import (
    HOST_SUMMARY_KEY,
    merge_host_summaries,
    merge_totals,
    aggregate_host_summaries,
)
from runledger.plans import views
from runledger.plans.incremental import (
    PENDING_RUNS,
    IncrementalJob,
    hold_unmatched_messages,
    define_holding_tables,
    define_key_table,
    filter_new_messages,
    union_released_messages,
)
from runledger.plans.working_set import RUNS, select_job_ids
from runledger.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, columns
from runledger.session import run_concurrently, create_small_dataframe
from runledger.sources.batches import Batch, BatchFolder, Snapshot, TableSpec
from runledger.sources.tables import Tables
from runledger.vocabulary import FAILURE_OUTCOMES

EVENT_KEYS = "event_keys"
METRICS = "figures"

ENVELOPE_COLUMNS = ("arrival", *MESSAGE_KEY, "ts")


class MonitorInput(NamedTuple):
    """A batch's deduplicated new ``events``, all its ``messages``, and the run ``registry``."""

    events: DataFrame
    messages: DataFrame
    registry: resolve.Registry | None


class EventMonitor(IncrementalJob):
    """Base class that maintains one metrics table, counting each event exactly once.

    ``figures`` defines the table and ``reads`` lists the input columns. If ``needs_runs`` is set,
    events are buffered and counted only once their run is registered.
    """

    name: str
    figures: TableSpec
    reads: tuple[str, ...]
    needs_runs = False

    def __init__(self, tables: Tables, output: str):
        table_specs = {EVENT_KEYS: define_key_table(), METRICS: self.figures}
        self._no_messages = create_small_dataframe(
            tables.spark, [], schemas.EVENT_MESSAGES
        )
        if self.needs_runs:
            table_specs |= define_holding_tables(self.prepare(self._no_messages).schema)
        super().__init__(
            BatchFolder(tables.spark, f"{output}/{self.name}", table_specs)
        )
        self.tables = tables

    @abstractmethod
    def summarize(self, inputs: MonitorInput) -> DataFrame:
        """Aggregate one batch into a delta to merge into the stored metrics."""

    @abstractmethod
    def merge(self, snapshot: Snapshot, delta: DataFrame) -> DataFrame:
        """Merge the result of ``summarize`` with the stored metrics; return the rows to upsert."""

    def prepare(self, messages: DataFrame) -> DataFrame:
        selected_df = messages.select(*self.reads)
        if "diagnostic" in self.reads:
            return resolve.with_outcome(selected_df).drop("diagnostic")
        return selected_df

    def _registry_for(self, batch: Batch, df: DataFrame) -> resolve.Registry:
        """Return the registry, pruned to the needed runs and jobs if large and the batch small."""
        version = self.tables.version(RUNS)
        run_ids = df.select("execution_run_id")
        # A pending run can only have been registered if the runs table has changed.
        if batch.notes.get("registry") != version:
            run_ids = run_ids.union(batch.open_rows(PENDING_RUNS))
        batch.notes["registry"] = version
        registry = views.registry(self.tables)
        if is_small(registry.runs) or not is_small(run_ids):
            return registry
        run_job_ids = registry.runs.select("id", "unified_job_id")
        runs = batch.keep(lookup_by_keys(run_job_ids, run_ids.toDF("id"))).rows
        return registry._replace(
            runs=runs, jobs=lookup_by_keys(registry.jobs, select_job_ids(runs))
        )

    def update(self, batch: Batch, df: DataFrame) -> None:
        messages, registry, processed_keys = df, None, build_key_bitmaps(df)
        if self.needs_runs:
            registry = self._registry_for(batch, df)
            messages, pending_runs = run_concurrently(
                self.spark,
                lambda: union_released_messages(batch, df, registry.runs),
                lambda: hold_unmatched_messages(batch, df, registry.runs),
            )
            processed_keys = build_key_bitmaps(messages).join(
                pending_runs, "execution_run_id", "left_anti"
            )
            registry = registry.mentioned_in(messages)
        inputs = MonitorInput(
            filter_new_messages(batch, EVENT_KEYS, messages), messages, registry
        )
        run_concurrently(
            self.spark,
            lambda: batch.write(EVENT_KEYS, processed_keys),
            lambda: batch.write(
                METRICS, self.merge(batch, batch.keep(self.summarize(inputs)).rows)
            ),
        )

    def catch_up(self) -> None:
        """Process buffered events whose run is now registered, without waiting for another load.

        No Spark job runs unless the runs table has changed.
        """
        last_seen_version = self.store.snapshot().notes.get("registry")
        if self.needs_runs and last_seen_version != self.tables.version(RUNS):
            self.apply(self._no_messages)

    def touched(self, snapshot: Snapshot, delta: DataFrame) -> DataFrame:
        """Return the stored metric rows whose key appears in ``delta``."""
        return snapshot.read(METRICS, delta.select(*self.figures.key))

    def read(self) -> DataFrame:
        """Return the current metrics."""
        return self.store.read(METRICS)


class HostSummaryMonitor(EventMonitor):
    """Counts task outcomes per job and host."""

    name = "host_summary"
    figures = TableSpec(schemas.HOST_SUMMARIES, HOST_SUMMARY_KEY)
    reads = (*ENVELOPE_COLUMNS, "host", "diagnostic")
    needs_runs = True

    def summarize(self, inputs: MonitorInput) -> DataFrame:
        host_events = inputs.events.filter(F.col("host") != "")
        return aggregate_host_summaries(
            resolve.resolve_hosts(host_events, inputs.messages, inputs.registry)
        )

    def merge(self, snapshot: Snapshot, delta: DataFrame) -> DataFrame:
        return merge_host_summaries(self.touched(snapshot, delta), delta)


class ThroughputMonitor(EventMonitor):
    """Tracks message volume, redeliveries and lag per ingestion hour and event type."""

    name = "throughput"
    figures = TableSpec(
        columns(
            window_start=TIMESTAMP,
            event_type=STRING,
            rows_received=BIGINT,
            new_events=BIGINT,
            redeliveries=BIGINT,
            late_events=BIGINT,
            max_lag_seconds=DOUBLE,
        ),
        ("window_start", "event_type"),
    )
    reads = (*ENVELOPE_COLUMNS, "event_type", "received_at")
    late_after_seconds = MINUTE

    def summarize(self, inputs: MonitorInput) -> DataFrame:
        hour = floor_time("received_at", HOUR).alias("window_start")
        lag = seconds_between("ts", "received_at")
        message_counts = inputs.messages.select(
            hour, "event_type", F.lit(1).alias("rows_received")
        )
        new_event_metrics = inputs.events.select(
            hour,
            "event_type",
            F.lit(1).alias("new_events"),
            (lag > self.late_after_seconds).cast("int").alias("late_events"),
            lag.alias("max_lag_seconds"),
        )
        return self._add(message_counts, new_event_metrics)

    def merge(self, snapshot: Snapshot, delta: DataFrame) -> DataFrame:
        totals = self._add(self.touched(snapshot, delta), delta)
        return totals.withColumn(
            "redeliveries", F.col("rows_received") - F.col("new_events")
        )

    def _add(self, left: DataFrame, right: DataFrame) -> DataFrame:
        count_cols = ["rows_received", "new_events", "late_events"]
        return merge_totals(
            left, right, self.figures.key, count_cols, maxima=["max_lag_seconds"]
        )


class FailureAlertMonitor(EventMonitor):
    """Tracks task failure rates and alerts per template over one-hour sliding event-time windows.

    Non-alerting windows are stored too, since a late failure can raise an alert and a late success
    can clear one.
    """

    name = "failure_alerts"
    figures = TableSpec(
        columns(
            window_start=TIMESTAMP,
            unified_job_template_id=BIGINT,
            results=BIGINT,
            failures=BIGINT,
            failure_rate=DOUBLE,
            alerting=BOOLEAN,
        ),
        ("window_start", "unified_job_template_id"),
    )
    reads = (*ENVELOPE_COLUMNS, "diagnostic")
    needs_runs = True
    least_failures = 3
    most_results_per_failure = 10

    def summarize(self, inputs: MonitorInput) -> DataFrame:
        results = inputs.events.filter(F.col("outcome").isNotNull())
        # Pre-aggregate into 15-minute buckets so that only counts fan out to the four windows.
        return (
            resolve.resolve_jobs(results, inputs.messages, inputs.registry)
            .filter(F.col("unified_job_template_id").isNotNull())
            .groupBy(
                "unified_job_template_id",
                floor_time("ts", 15 * MINUTE).alias("quarter"),
            )
            .agg(
                F.count("*").alias("results"),
                F.count_if(F.col("outcome").isin(*FAILURE_OUTCOMES)).alias("failures"),
            )
            .withColumn(
                "window_start", F.window("quarter", "1 hour", "15 minutes").start
            )
        )

    def merge(self, snapshot: Snapshot, delta: DataFrame) -> DataFrame:
        results = F.col("results")
        failures = F.col("failures")
        is_alerting = (failures >= self.least_failures) & (
            results <= failures * self.most_results_per_failure
        )
        totals = merge_totals(
            self.touched(snapshot, delta),
            delta,
            self.figures.key,
            ["results", "failures"],
        )
        return totals.withColumns(
            {"failure_rate": failures / results, "alerting": is_alerting}
        )

    def read(self) -> DataFrame:
        """Return the windows that are currently alerting."""
        return super().read().filter("alerting").drop("alerting")


class RunActivityMonitor(EventMonitor):
    """Sessionizes each run's events by inactivity gap. A late event may merge two sessions.

    When a stored session is merged into one that starts earlier, its row becomes a tombstone with
    ``events`` set to 0.
    """

    name = "run_activity"
    figures = TableSpec(
        columns(
            execution_run_id=STRING,
            session_start=TIMESTAMP,
            session_end=TIMESTAMP,
            events=BIGINT,
            first_seq=BIGINT,
            last_seq=BIGINT,
        ),
        ("execution_run_id", "session_start"),
    )
    reads = ENVELOPE_COLUMNS
    longest_silence_seconds = 5 * MINUTE

    def summarize(self, inputs: MonitorInput) -> DataFrame:
        return build_partial_sessions(inputs.events, self.longest_silence_seconds)

    def merge(self, snapshot: Snapshot, delta: DataFrame) -> DataFrame:
        sessions = snapshot.read(METRICS, delta.select("execution_run_id")).filter(
            F.col("events") > 0
        )
        start = F.col("session_start")
        row_key = F.col("row_key")
        return (
            merge_sessions(sessions, delta, self.longest_silence_seconds)
            .withColumn("row_key", F.explode(F.array_union(F.array(start), "replaces")))
            .withColumn(
                "events", F.when(row_key == start, F.col("events")).otherwise(0)
            )
            .withColumn("session_start", row_key)
        )

    def read(self) -> DataFrame:
        """Return the current sessions, excluding tombstones."""
        return super().read().filter(F.col("events") > 0)

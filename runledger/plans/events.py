"""Batch jobs for job events: the full projection and a standalone job for each of its steps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import defaults, schemas
from runledger.clocks import FixedClock
from runledger.functions.times import as_timestamp
from runledger.operators import lifecycle, outbox, resolve
from runledger.operators.dedup import (
    BLOCK_KEY,
    MESSAGE_KEY,
    deduplicate_messages,
    build_key_bitmaps,
    count_keys_per_run,
)
from runledger.operators.joins import join_counts
from runledger.operators.summaries import aggregate_host_summaries
from runledger.plans import views
from runledger.plans.incremental import hold_unmatched_messages, record_keys
from runledger.plans.projection import EVENT_LOG, OUTBOX, Projection
from runledger.plans.working_set import EVENT_KEYS
from runledger.sources.files import materialize, resolve_output_dir, write_table
from runledger.sources.tables import Tables
from runledger.vocabulary import TERMINAL_STATES

NOTIFICATION_COLUMNS = [
    "idempotency_key",
    "organization_id",
    "notification_policy_id",
    "notification_template_id",
    "target_name",
    "target_type",
    "resource_type",
    "resource_id",
    "event",
    "occurrence_type",
    "occurrence_id",
    "subject_id",
    "subject_name",
    "subject_kind",
]


def open_projection(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    now: datetime = defaults.PERIOD_CLOSED_AT,
) -> Projection:
    """Open the projection under ``output``, with deliveries queued at the fixed time ``now``."""
    return Projection(
        Tables(spark, data_dir), resolve_output_dir(spark, output), FixedClock(now)
    )


def project_job_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = defaults.PERIOD_CLOSED_AT,
) -> DataFrame:
    """Backfill every projection table from the archived events and return the run table.

    The job is idempotent: rerunning it on the same ``output`` changes nothing.
    """
    projection = open_projection(spark, data_dir, output, now)
    projection.apply(projection.tables.event_stream)
    return projection.runs()


def incremental_projection_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    border: datetime = defaults.LOAD_CUTOFF,
) -> DataFrame:
    """Project the events received before ``border``, merge in the rest, and report the changes.

    Returns one row per known run in the second load, with its state and cursor before and after
    the merge, and the counts of new events and skipped duplicates.
    """
    projection = open_projection(spark, data_dir, output)
    messages = projection.tables.event_stream
    is_before_cutoff = F.col("received_at") < as_timestamp(border)
    projection.apply(messages.filter(is_before_cutoff))
    snapshot_before = projection.store.snapshot()
    projection.apply(messages.filter(~is_before_cutoff))
    snapshot_after = projection.store.snapshot()

    run_stats = (
        messages.filter(~is_before_cutoff)
        .groupBy(F.col("execution_run_id").alias("id"))
        .count()
    )
    for suffix, snapshot in {
        "before": snapshot_before,
        "after": snapshot_after,
    }.items():
        runs = projection.runs(snapshot).select(
            "id",
            F.col("state").alias(f"state_{suffix}"),
            F.col("last_event_seq").alias(f"cursor_{suffix}"),
        )
        logged_counts = count_keys_per_run(
            snapshot.read(EVENT_KEYS), f"logged_{suffix}"
        )
        run_stats = join_counts(run_stats.join(runs, "id"), "id", logged_counts)
    new_event_count = F.col("logged_after") - F.col("logged_before")
    return run_stats.select(
        "id",
        "state_before",
        "state_after",
        "cursor_before",
        "cursor_after",
        new_event_count.alias("new_events"),
        (F.col("count") - new_event_count).alias("skipped_rows"),
    )


def job_event_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build only the event log: deduplicated events with their resolved job, host and payload.

    The log is written to a separate directory because a projection treats logged events as
    already applied.
    """
    projection = open_projection(
        spark, data_dir, f"{resolve_output_dir(spark, output)}/log_only"
    )
    registry = views.registry(projection.tables)
    with projection.store.batch() as batch:
        messages, block_hosts = projection.outline(
            batch, projection.tables.event_stream
        )
        seen_keys = batch.read(EVENT_KEYS, block_hosts.select(*BLOCK_KEY))
        log_result = projection.log_events(
            batch, messages, block_hosts, seen_keys, registry
        )
        record_keys(batch, EVENT_KEYS, build_key_bitmaps(log_result.rows))
    return projection.store.read(EVENT_LOG).select(*schemas.EVENT_LOG.names)


def unresolved_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Hold and return the messages of unknown runs, flagging those that deduplication keeps."""
    projection = open_projection(
        spark, data_dir, f"{resolve_output_dir(spark, output)}/held_only"
    )
    with projection.store.batch() as batch:
        hold_unmatched_messages(
            batch, projection.tables.event_stream, projection.tables.runs
        )
    held_messages = projection.held_events()
    first_arrivals = deduplicate_messages(held_messages).select(
        "arrival", F.lit(True).alias("is_first")
    )
    return held_messages.join(first_arrivals, "arrival", "left").select(
        "arrival",
        *MESSAGE_KEY,
        "event_type",
        "received_at",
        F.col("is_first").isNotNull().alias("first_copy"),
    )


def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate event messages, keeping the first arrival. Later duplicates have no effect."""
    return deduplicate_messages(Tables(spark, data_dir).event_stream)


def resolve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event of a known run with the run's job ID and the job ID in the message."""
    tables = Tables(spark, data_dir)
    events = views.get_distinct_events(tables).withColumn(
        "claimed_job_id", F.col("unified_job_id")
    )
    return views.join_known_runs(tables, events).select(
        *MESSAGE_KEY, "claimed_job_id", "unified_job_id"
    )


def resolve_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event of a known run with the inventory host matching its host name, if any."""
    events = views.hosted_events(Tables(spark, data_dir))
    return events.select(*MESSAGE_KEY, "unified_job_id", "host", "host_id")


def event_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload stored for each event and the name of its source column."""
    payload_source = (
        F.when(F.col("diagnostic").isNotNull(), "diagnostic")
        .when(F.col("event_data").isNotNull(), "event_data")
        .otherwise("none")
    )
    messages = Tables(spark, data_dir).event_stream.withColumn("origin", payload_source)
    events = deduplicate_messages(resolve.with_stored_payload(messages))
    return events.select(*MESSAGE_KEY, "origin", "event_data")


def host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count task outcomes per job and host, aggregated across all runs of the job."""
    return aggregate_host_summaries(views.hosted_events(Tables(spark, data_dir)))


def lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events of known runs that request a state transition, accepted or not."""
    tables = Tables(spark, data_dir)
    matched_events = views.join_known_runs(
        tables, lifecycle.deduplicate_envelopes(tables.event_stream)
    )
    return lifecycle.lifecycle_events(matched_events).drop("received_at")


def accepted_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's state transitions with the notification event that each one triggers."""
    return views.get_accepted_transitions(Tables(spark, data_dir)).drop("arrival")


def rejected_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged lifecycle events that changed no state, with the rejection reason."""
    tables = Tables(spark, data_dir)
    requested_transitions = materialize(views.get_lifecycle_events(tables))
    return lifecycle.rejected_transitions(requested_transitions, tables.runs)


def run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's state, start and finish times, and cursor after applying the stream."""
    tables = Tables(spark, data_dir)
    progress = lifecycle.run_progress(
        lifecycle.deduplicate_envelopes(tables.event_stream), tables.runs
    )
    return lifecycle.apply_run_progress(progress).select(*schemas.RUNS.names)


def run_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's highest sequence number before and after the stream, ignoring gaps."""
    tables = Tables(spark, data_dir)
    max_seq_per_run = tables.event_stream.groupBy(
        F.col("execution_run_id").alias("id")
    ).agg(F.max("seq").alias("top_seq"))
    return tables.runs.join(max_seq_per_run, "id", "left").select(
        "id",
        F.col("last_event_seq").alias("stored_seq"),
        F.greatest("last_event_seq", "top_seq").alias("last_event_seq"),
    )


def job_state(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply run transitions to their jobs, write the job table, and return the job states."""
    tables = Tables(spark, data_dir)
    jobs = lifecycle.apply_job_transitions(
        views.get_accepted_transitions(tables), tables.jobs
    )
    written_jobs = write_table(jobs, resolve_output_dir(spark, output), "unified_jobs")
    return written_jobs.select("id", "status", "started_at", "finished_at")


def events_projected_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that the stream adds to the log, excluding redeliveries."""
    tables = Tables(spark, data_dir)
    run_counts = count_keys_per_run(build_key_bitmaps(tables.event_stream), "events")
    known_run_counts = run_counts.join(
        resolve.select_run_ids(tables.runs), "execution_run_id", "left_semi"
    )
    return known_run_counts.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("total"))


def terminal_transitions_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs that the stream transitions to each terminal state."""
    counts = views.get_accepted_transitions(Tables(spark, data_dir)).agg(
        *lifecycle.terminal_counts()
    )
    return counts.unpivot([], list(TERMINAL_STATES), "status", "total")


def projection_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both projection counters as rows of ``metric``, ``status`` and ``total``."""
    event_totals = events_projected_total(spark, data_dir).select(
        F.lit("events_projected_total").alias("metric"),
        F.lit("all").alias("status"),
        "total",
    )
    terminal_totals = terminal_transitions_total(spark, data_dir)
    return event_totals.unionByName(
        terminal_totals.withColumn("metric", F.lit("terminal_transitions_total"))
    )


def job_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job with its templates and the source, inventory and organization it syncs."""
    tables = Tables(spark, data_dir)
    return outbox.resolve_job_resources(
        tables.jobs, tables.templates, tables.inventory_sources
    )


def notifiable_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitions that policies can subscribe to, which excludes cancellations."""
    transitions = outbox.filter_notifiable_transitions(
        views.get_accepted_transitions(Tables(spark, data_dir))
    )
    return transitions.select(*MESSAGE_KEY, "unified_job_id", "event", "ts")


def _get_policy_matches(tables: Tables) -> DataFrame:
    transitions = outbox.filter_notifiable_transitions(
        views.get_accepted_transitions(tables)
    )
    return outbox.match_policies(
        transitions, tables.jobs, views.get_active_subscriptions(tables)
    )


def match_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transitions to the policies subscribed to them, including matches already queued."""
    return _get_policy_matches(Tables(spark, data_dir)).select(
        *MESSAGE_KEY,
        "notification_policy_id",
        "event",
        "resource_type",
        "resource_id",
        "notification_template_id",
    )


def delivery_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the idempotency key, occurrence and subject of each transition-policy match."""
    return outbox.add_notification_identity(
        _get_policy_matches(Tables(spark, data_dir))
    ).select(
        "idempotency_key",
        "occurrence_type",
        "occurrence_id",
        "subject_id",
        "subject_name",
        "subject_kind",
    )


def delivery_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = defaults.PERIOD_CLOSED_AT,
) -> DataFrame:
    """Queue a pending delivery per transition and matching policy, and return the added rows."""
    projection = open_projection(spark, data_dir, output, now)
    transitions = materialize(views.get_accepted_transitions(projection.tables))
    with projection.store.batch() as batch:
        projection.queue_deliveries(batch, transitions, projection.tables.jobs)
    return projection.store.read(OUTBOX).select(*NOTIFICATION_COLUMNS)

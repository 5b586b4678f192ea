"""Read-only views that apply the event stream to the stored tables.

Spark prunes the columns that a report does not use before any shuffle, which also avoids the cost
of reading or parsing them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators import lifecycle, resolve
from runledger.operators.dedup import deduplicate_messages
from runledger.operators.outbox import build_subscriptions
from runledger.sources.tables import Tables


def registry(tables: Tables) -> resolve.Registry:
    """Return the currently stored runs, jobs, templates and hosts."""
    return resolve.Registry(tables.runs, tables.jobs, tables.templates, tables.hosts)


def get_distinct_events(tables: Tables) -> DataFrame:
    """Return deduplicated events with their task ``outcome``, including those of unknown runs."""
    return deduplicate_messages(resolve.with_outcome(tables.event_stream))


def join_known_runs(
    tables: Tables, events: DataFrame, *template_lookups: DataFrame
) -> DataFrame:
    """Filter the stream's ``events`` to known runs and add each run's job and template."""
    return resolve.resolve_jobs(
        events, tables.event_stream, registry(tables), *template_lookups
    )


def join_templated_runs(tables: Tables, events: DataFrame) -> DataFrame:
    """Like ``join_known_runs``, but only for jobs with a non-null ``unified_job_template_id``."""
    return join_known_runs(tables, events).filter(
        F.col("unified_job_template_id").isNotNull()
    )


def hosted_events(tables: Tables) -> DataFrame:
    """Return the events of known runs with their job and ``host_id`` (null if no host matches)."""
    return resolve.resolve_hosts(
        get_distinct_events(tables), tables.event_stream, registry(tables)
    )


def get_matched_host_events(tables: Tables) -> DataFrame:
    """Return the ``hosted_events`` that match a host. Events with no host name skip the lookups."""
    return hosted_events(tables).filter(
        (F.col("host") != "") & F.col("host_id").isNotNull()
    )


def get_lifecycle_events(tables: Tables) -> DataFrame:
    """Return events whose first occurrence has a target state, including those of unknown runs."""
    return lifecycle.lifecycle_events(
        lifecycle.deduplicate_envelopes(tables.event_stream)
    )


def get_lifecycle_progress(tables: Tables) -> DataFrame:
    """Compute ``run_progress`` from lifecycle events only, since no others affect run state."""
    return lifecycle.run_progress(get_lifecycle_events(tables), tables.runs)


def projected_runs(tables: Tables) -> DataFrame:
    """Return every run with its state and timestamps after applying the stream."""
    return lifecycle.apply_run_progress(get_lifecycle_progress(tables)).select(
        "id", "unified_job_id", "state", "started_at", "finished_at"
    )


def get_accepted_transitions(tables: Tables) -> DataFrame:
    """Return every accepted run state transition."""
    return lifecycle.accepted_transitions(get_lifecycle_progress(tables))


def get_active_subscriptions(tables: Tables) -> DataFrame:
    """Return the notification policies that job events can currently trigger."""
    return build_subscriptions(
        tables.policies, tables.targets, tables.templates, tables.inventory_sources
    )

"""Replay archived streams through the streaming jobs to rebuild their tables or test a change.

Each job replays its input in arrival order, split into ``loads``, and restarts from its checkpoint
between loads. The result does not depend on how the input is split.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runledger import defaults
from runledger.clocks import Clock, DryRunClock, FixedClock, SystemClock
from runledger.operators.delivery import redact_errors
from runledger.operators.dispatch import Sender
from runledger.operators.joins import join_counts
from runledger.plans.chunks import CHUNK_INDEX, ChunkIndex
from runledger.plans.events import open_projection
from runledger.plans.ledger import DELIVERIES
from runledger.plans.warehouse import Warehouse
from runledger.senders import accepting_sender
from runledger.session import run_concurrently
from runledger.sources.files import resolve_output_dir
from runledger.sources.streams import DEFAULT_NUM_LOADS, ArchiveReplayer
from runledger.sources.tables import Tables
from runledger.streaming import failure_links, monitors
from runledger.streaming.runner import replay
from runledger.streaming.service import Service, Settings
from runledger.streaming.settlement import SETTLING_REPORTS, ReportSettlement


def run_event_service(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    sender: Sender | None = None,
    clock: Clock | None = None,
    now: datetime = defaults.PERIOD_CLOSED_AT,
    loads: int = 2,
) -> DataFrame:
    """Run the service end to end, from both raw streams to delivery, and return a per-run summary.

    With a ``sender``, the clock defaults to wall-clock time. Without one, this is a dry run from
    ``now``: nothing is sent, waits are skipped and every message is treated as delivered.
    """
    clock = clock or (SystemClock() if sender else DryRunClock(now))
    tables = Tables(spark, data_dir)
    event_replayer, chunk_replayer = run_concurrently(
        spark,
        lambda: ArchiveReplayer(tables.event_stream, loads),
        lambda: ArchiveReplayer(tables.chunk_stream, loads),
    )
    settings = Settings(
        data_dir,
        event_replayer.inbox,
        chunk_replayer.inbox,
        resolve_output_dir(spark, output),
    )
    for index in range(loads):
        event_replayer.release(index)
        chunk_replayer.release(index)
        Service(spark, settings, sender or accepting_sender(), clock).run_until_idle()
    return Warehouse(tables, settings.output).run_overview()


def stream_event_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Update all projection tables from the event stream and return runs with event counts."""
    projection = open_projection(spark, data_dir, output)
    replay(projection, projection.tables.event_stream, loads=loads)
    return join_counts(projection.runs(), "id", projection.events_per_run())


def stream_chunk_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Update the chunk index from the log chunk stream and return it."""
    tables = Tables(spark, data_dir)
    index = ChunkIndex(tables, resolve_output_dir(spark, output))
    replay(index, tables.chunk_stream, loads=loads)
    return index.store.read(CHUNK_INDEX)


def stream_delivery_settlement(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = defaults.SNAPSHOT_AT,
    loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Apply streamed worker reports to deliveries; return each with the report that settled it."""
    tables = Tables(spark, data_dir)
    settlement = ReportSettlement(
        tables, resolve_output_dir(spark, output), FixedClock(now)
    )
    # Redact first: reports are staged as files, which must not contain untyped error text either.
    replay(settlement, redact_errors(tables.send_results), loads=loads)
    snapshot = settlement.store.snapshot()
    return (
        snapshot.read(DELIVERIES)
        .join(snapshot.read(SETTLING_REPORTS), ["id", "attempt_count"])
        .select("id", "arrival", "status", "failure_code", "next_attempt_at")
    )


def _replay_monitor(
    monitor_cls: type[monitors.EventMonitor],
    tables: Tables,
    output: str | None,
    loads: int,
) -> DataFrame:
    monitor = monitor_cls(tables, resolve_output_dir(tables.spark, output))
    replay(monitor, tables.event_stream.select(*monitor.reads), loads=loads)
    return monitor.read()


def stream_host_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Maintain outcome counts per job and host, ignoring redelivered events."""
    return _replay_monitor(
        monitors.HostSummaryMonitor, Tables(spark, data_dir), output, loads
    )


def stream_event_throughput(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Monitor message volume, redeliveries and lag per hour and event type."""
    return _replay_monitor(
        monitors.ThroughputMonitor, Tables(spark, data_dir), output, loads
    )


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Alert on one-hour sliding windows where a template has >= 3 failures at a rate >= 10%."""
    return _replay_monitor(
        monitors.FailureAlertMonitor, Tables(spark, data_dir), output, loads
    )


def stream_run_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Sessionize each run's events, splitting on inactivity gaps longer than five minutes."""
    return _replay_monitor(
        monitors.RunActivityMonitor, Tables(spark, data_dir), output, loads
    )


def stream_failure_log_links(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Link each task failure to the next log chunk uploaded within five minutes."""
    tables = Tables(spark, data_dir)
    link_job = failure_links.FailureLogLinks(spark, resolve_output_dir(spark, output))
    replay(
        link_job,
        tables.event_stream.select(*failure_links.EVENT_COLUMNS),
        tables.chunk_stream.select(*failure_links.CHUNK_COLUMNS),
        loads=loads,
        combine=failure_links.both_streams,
    )
    return link_job.read()

"""Retention: purge expired jobs and cascade the delete to their dependent rows."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger import defaults, schemas
from runledger.functions.events import is_terminal
from runledger.functions.times import as_timestamp
from runledger.operators import resolve
from runledger.operators.dedup import (
    block_index,
    deduplicate_messages,
    build_key_bitmaps,
    filter_unseen,
    deduplicate_hot_blocks,
)
from runledger.operators.joins import join_salted
from runledger.plans import views
from runledger.session import run_concurrently, create_small_dataframe
from runledger.sources.files import materialize, resolve_output_dir, write_table
from runledger.sources.tables import Tables


class HistoryTables(NamedTuple):
    """The four tables that retention applies to."""

    unified_jobs: DataFrame
    execution_runs: DataFrame
    job_events: DataFrame
    job_output_chunks: DataFrame


class PurgeResult(NamedTuple):
    """Deleted and retained row counts for one table."""

    table_name: str
    rows_deleted: int
    rows_kept: int


def _propagate_expiry(
    children: DataFrame, parents: DataFrame, join_key: str, salt_by: str | Column
) -> DataFrame:
    """Copy each parent's ``expired`` flag to its children, salting the join to handle skew."""
    expired_parents = parents.filter("expired").select(
        F.col("id").alias(join_key), "expired"
    )
    marked = join_salted(children, expired_parents, [join_key], salt_by, "left")
    return marked.select(*children.columns, "expired")


def _propagate_run_expiry(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Propagate run expiry, salting by ``seq`` block to replicate a run per block, not per row."""
    return _propagate_expiry(df, runs, "execution_run_id", block_index(F.col("seq")))


def mark_expired(history: HistoryTables, retain_from: datetime) -> HistoryTables:
    """Flag jobs that finished before ``retain_from``, and their dependent rows, as ``expired``."""
    is_expired = is_terminal(F.col("status")) & (
        F.col("finished_at") < as_timestamp(retain_from)
    )
    jobs = history.unified_jobs.withColumn("expired", is_expired)
    runs = materialize(
        _propagate_expiry(history.execution_runs, jobs, "unified_job_id", "id")
    )
    return HistoryTables(
        jobs,
        runs,
        _propagate_run_expiry(history.job_events, runs),
        _propagate_run_expiry(history.job_output_chunks, runs),
    )


def write_unexpired(marked: HistoryTables, output: str) -> list[PurgeResult]:
    """Write the four tables without their expired rows as ``<output>/<table>.parquet``."""

    def write_retained_rows(name: str, df: DataFrame) -> PurgeResult:
        observation = Observation()
        is_expired = F.col("expired").eqNullSafe(True)
        observed_df = df.observe(
            observation,
            F.count_if(is_expired).alias("deleted"),
            F.count_if(~is_expired).alias("kept"),
        )
        write_table(observed_df.filter(~is_expired).drop("expired"), output, name)
        return PurgeResult(name, observation.get["deleted"], observation.get["kept"])

    writes = [
        partial(write_retained_rows, name, df) for name, df in marked._asdict().items()
    ]
    return run_concurrently(marked.unified_jobs.sparkSession, *writes)


def purge(
    history: HistoryTables, retain_from: datetime, output: str
) -> list[PurgeResult]:
    """Apply retention, leaving the input intact so readers can switch over after validation."""
    return write_unexpired(mark_expired(history, retain_from), output)


def read_history(tables: Tables) -> HistoryTables:
    """Read the stored jobs, runs, event log and chunk index. A missing log or index is empty."""

    def read_or_empty(name: str, schema: StructType) -> DataFrame:
        df = (
            tables.read(name)
            if tables.has(name)
            else create_small_dataframe(tables.spark, [], schema)
        )
        return df.select(*schema.names)

    event_log = read_or_empty("job_events", schemas.EVENT_LOG)
    return HistoryTables(
        tables.jobs,
        tables.runs,
        event_log,
        read_or_empty("job_output_chunks", schemas.CHUNK_INDEX),
    )


def union_archived_streams(
    marked: HistoryTables, stored: HistoryTables, tables: Tables
) -> HistoryTables:
    """Append the archived messages that are not yet in ``stored`` to the ``marked`` tables.

    Jobs, hosts and expiry are looked up per block of events, so the events are shuffled only once.
    """
    runs = marked.execution_runs
    messages = deduplicate_hot_blocks(tables.event_stream)
    block_hosts = materialize(resolve.collect_hosts_per_block(messages))
    seen_keys = build_key_bitmaps(stored.job_events)
    resolved_blocks = materialize(
        resolve.resolve_blocks(block_hosts, seen_keys, views.registry(tables))
    )
    marked_blocks = _propagate_expiry(
        resolved_blocks, runs, "execution_run_id", "block"
    )
    log_rows = resolve.build_event_log_rows(messages, marked_blocks, "expired")
    new_chunks = filter_unseen(
        deduplicate_messages(tables.chunk_stream),
        build_key_bitmaps(stored.job_output_chunks),
    )
    index_rows = _propagate_run_expiry(resolve.build_chunk_index_rows(new_chunks), runs)
    return marked._replace(
        job_events=marked.job_events.union(log_rows.select(*marked.job_events.columns)),
        job_output_chunks=marked.job_output_chunks.union(index_rows),
    )


def purge_finished_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    retain_from: datetime = defaults.RETAIN_FROM,
) -> DataFrame:
    """Purge expired jobs with their runs, events and chunk pointers, and return row counts."""
    tables = Tables(spark, data_dir)
    stored = read_history(tables)
    marked = union_archived_streams(mark_expired(stored, retain_from), stored, tables)
    purge_results = write_unexpired(marked, resolve_output_dir(spark, output))
    schema = schemas.columns(
        table_name=schemas.STRING, rows_deleted=schemas.BIGINT, rows_kept=schemas.BIGINT
    )
    return create_small_dataframe(spark, purge_results, schema)

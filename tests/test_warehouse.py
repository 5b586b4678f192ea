"""Tests for exporting warehouse state, resuming from an export, and retention."""

import pytest
from pyspark.sql import functions as F

from runledger import defaults, schemas
from runledger.plans import chunks_sql, events_sql
from runledger.plans.chunks import CHUNK_INDEX
from runledger.plans.projection import EVENT_LOG
from runledger.plans.retention import HistoryTables, purge, purge_finished_jobs
from runledger.plans.warehouse import Warehouse
from runledger.plans.working_set import HOST_SUMMARIES
from runledger.sources.tables import Tables
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.rows import at, chunk, event, job, run, write_rows, write_tables


def test_resuming_from_export_matches_uninterrupted_processing(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)

    def apply_batch(warehouse, condition):
        warehouse.projection.apply(tables.event_stream.filter(condition))
        warehouse.chunk_index.apply(tables.chunk_stream.filter(condition))

    original = Warehouse(tables, str(tmp_path / "first"))
    apply_batch(original, F.col("arrival") < 3000)
    original.export(str(tmp_path / "export"))

    resumed = Warehouse(
        Tables(spark, str(tmp_path / "export")), str(tmp_path / "second")
    )
    apply_batch(resumed, F.col("arrival") < 5000)
    apply_batch(resumed, F.lit(True))
    snapshot = resumed.projection.store.snapshot()
    event_log_df = snapshot.read(EVENT_LOG).select(*schemas.EVENT_LOG.names)
    assert_matches_sql(event_log_df, odd_dir, events_sql.EVENT_LOG)
    assert_matches_sql(
        snapshot.read(HOST_SUMMARIES), odd_dir, events_sql.HOST_SUMMARIES
    )
    assert_matches_sql(resumed.projection.runs(), odd_dir, events_sql.RUN_TABLE)
    assert_matches_sql(
        resumed.chunk_index.store.read(CHUNK_INDEX), odd_dir, chunks_sql.CHUNK_INDEX
    )


def test_purge_deletes_only_expired_jobs_and_their_dependent_rows(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path,
        unified_jobs=[
            job(1, status="failed", finished_at=at(0)),
            job(2, status="error", finished_at=at(0)),
            job(3, status="failed", finished_at=defaults.RETAIN_FROM),
            job(4, status="failed"),
        ],
        execution_runs=[run("old", 1, "running"), run("kept", 2), run("orphan", 9)],
        job_event_stream=[
            event(n, 1, "TASK_OK", run_id) for n, run_id in enumerate(["old", "kept"])
        ],
        log_chunk_stream=[chunk(1, 1, "old"), chunk(2, 1, "unknown")],
    )
    existing_events = [
        {"execution_run_id": "kept", "seq": 1},
        {"execution_run_id": "old", "seq": 9},
    ]
    write_rows(tmp_path / "job_events.parquet", schemas.EVENT_LOG, existing_events)

    assert collect_tuples(purge_finished_jobs(spark, data_dir, output=output)) == [
        ("execution_runs", 1, 2),
        ("job_events", 2, 1),
        ("job_output_chunks", 1, 1),
        ("unified_jobs", 1, 3),
    ]
    retained = HistoryTables(*map(Tables(spark, output).read, HistoryTables._fields))
    assert collect_tuples(retained.execution_runs, "id") == [("kept",), ("orphan",)]
    assert collect_tuples(retained.job_events, "execution_run_id") == [("kept",)]
    assert collect_tuples(retained.job_output_chunks, "execution_run_id") == [
        ("unknown",)
    ]

    rerun_results = purge(retained, defaults.RETAIN_FROM, f"{output}/again")
    assert [result.rows_deleted for result in rerun_results] == [0, 0, 0, 0]
    with pytest.raises(Exception, match="already exists"):
        purge(retained, defaults.RETAIN_FROM, output)

"""End-to-end projection tests: stored tables, idempotent replay, crash recovery and batching."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from runledger import schemas
from runledger.clocks import FixedClock
from runledger.operators import dedup
from runledger.plans import events_sql
from runledger.plans.chunks import CHUNK_INDEX, ChunkIndex
from runledger.plans.events import NOTIFICATION_COLUMNS
from runledger.plans.projection import (
    EVENT_LOG,
    OUTBOX,
    EXTERNAL_RUN_CHANGES,
    TRANSITIONS,
    ProjectionCounters,
    Projection,
)
from runledger.plans.warehouse import Warehouse
from runledger.plans.working_set import HOST_SUMMARIES, OPEN_BLOCK_LIMIT
from runledger.sources.streams import ArchiveReplayer
from runledger.sources.tables import Tables
from runledger.streaming import runner
from tests.support.compare import assert_matches_sql, collect_records, collect_tuples
from tests.support.rows import (
    INVENTORY_SOURCE,
    JOB_TEMPLATE,
    at,
    chunk,
    make_delivery,
    event,
    create_df,
    job,
    policy,
    run,
    make_target,
    write_rows,
    write_tables,
)

ZERO_TERMINAL_COUNTS = {"successful": 0, "failed": 0, "canceled": 0}


@pytest.fixture
def tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        execution_runs=[run(), run("sync", job=2)],
        unified_jobs=[
            job(name="n" * 300),
            job(2, template=None, job_args='{"inventory_source_id": 7}'),
        ],
        job_templates=[JOB_TEMPLATE],
        hosts=[{"id": n, "inventory_id": 3, "name": "web"} for n in (9, 8)],
        inventory_sources=[INVENTORY_SOURCE],
        notification_templates=[make_target()],
        notification_policies=[
            policy(1, "success"),
            policy(2, "error", "inventory_source"),
            policy(3, "success", team_id=4),
            policy(4, "success", notification_template_id=99),
        ],
        notification_deliveries=[make_delivery(5000)],
    )
    return Tables(spark, data_dir)


@pytest.fixture
def projection(tables, output):
    return Projection(tables, output, FixedClock(at(100)))


def messages(spark, *rows):
    return create_df(spark, schemas.EVENT_MESSAGES, rows)


def contents(projection):
    snapshot = projection.store.snapshot()
    return {
        name: collect_tuples(snapshot.read(name)) for name in projection.store.tables
    }


def test_replayed_late_and_conflicting_events_preserve_terminal_state(
    spark, projection
):
    start_event = event(1, 1, "JOB_STARTED", unified_job_id=999)
    first_counters = projection.apply(
        messages(spark, start_event, start_event | {"arrival": 2, "task_name": "x"})
    )
    assert first_counters == ProjectionCounters(1, ZERO_TERMINAL_COUNTS)
    assert collect_tuples(
        projection.store.read(EVENT_LOG), "unified_job_id", "task_name"
    ) == [(1, None)]

    projection.apply(messages(spark, event(3, 5, "JOB_COMPLETED")))
    late_counters = projection.apply(
        messages(spark, event(4, 2, "JOB_STARTED"), event(5, 6, "JOB_FAILED"))
    )
    assert late_counters == ProjectionCounters(2, ZERO_TERMINAL_COUNTS)

    assert collect_tuples(projection.runs())[0] == (
        "r1",
        1,
        "successful",
        at(1),
        at(3),
        6,
    )
    assert collect_tuples(projection.jobs(), "id", "status", "finished_at")[0] == (
        1,
        "successful",
        at(3),
    )
    assert projection.counters() == ProjectionCounters(
        4, ZERO_TERMINAL_COUNTS | {"successful": 1}
    )


def test_job_and_inventory_policies_each_queue_one_pending_delivery(
    spark, projection, output
):
    terminal_events_df = messages(
        spark, event(1, 5, "JOB_COMPLETED"), event(2, 8, "JOB_FAILED", "sync")
    )
    projection.apply(terminal_events_df)
    contents_before = contents(projection)
    assert projection.apply(terminal_events_df) == ProjectionCounters(
        0, ZERO_TERMINAL_COUNTS
    )
    assert contents(projection) == contents_before

    outbox_df = projection.store.read(OUTBOX)
    assert collect_tuples(
        outbox_df, "idempotency_key", "event", "subject_name", "subject_kind"
    ) == [
        ("job-event:r1:5:policy:1", "success", "n" * 255, "job"),
        ("job-event:sync:8:policy:2", "error", "Ops / cloud scan", "inventory sync"),
    ]
    retry_state = collect_tuples(
        outbox_df, "status", "attempt_count", "max_attempts", "next_attempt_at"
    )
    assert retry_state == [("pending", 0, 5, at(100))] * 2
    delivery_ids = [
        row["id"]
        for row in collect_records(
            Warehouse(projection.tables, output).ledger.deliveries()
        )
    ]
    assert len(set(delivery_ids)) == 3 and min(delivery_ids) == 5000


def test_nothing_is_queued_when_notifications_are_disabled(spark, tables, output):
    projection = Projection(tables, output, notify=False)
    projection.apply(messages(spark, event(1, 5, "JOB_COMPLETED")))
    assert not projection.store.snapshot().has(OUTBOX)


def test_events_are_held_until_run_exists_then_projected_once(
    spark, projection, tmp_path
):
    early_events_df = messages(
        spark,
        event(1, 1, "JOB_FAILED", "late"),
        event(2, 1, "JOB_STARTED", "later still"),
    )
    projection.apply(early_events_df)
    contents_before = contents(projection)
    projection.apply(early_events_df)
    assert collect_tuples(projection.held_events(), "arrival") == [(1,), (2,)]
    assert contents(projection) == contents_before

    write_rows(tmp_path / "execution_runs.parquet", schemas.RUNS, [run(), run("late")])
    projection.apply(messages(spark, event(3, 1, "JOB_COMPLETED", "late")))
    snapshot = projection.store.snapshot()
    assert collect_tuples(snapshot.read(EVENT_LOG), "event_type") == [("JOB_FAILED",)]
    assert collect_tuples(projection.held_events(), "arrival") == [(2,)]

    projection.catch_up()
    assert projection.store.snapshot().version == snapshot.version
    write_rows(tmp_path / "execution_runs.parquet", schemas.RUNS, [run("later still")])
    projection.catch_up()
    assert projection.held_events().isEmpty()
    assert projection.counters().events_projected == 2


def test_only_new_events_move_lost_run_back_to_running(spark, projection):
    def get_run_state():
        return collect_tuples(projection.runs().filter(F.col("id") == "r1"), "state")

    projection.apply(messages(spark, event(1, 1, "JOB_STARTED")))
    projection.take_in(runs=create_df(spark, schemas.RUNS, [run(state="lost")]))
    projection.apply(messages(spark, event(2, 1, "JOB_STARTED")))
    assert get_run_state() == [("lost",)]
    projection.apply(messages(spark, event(3, 2, "JOB_STARTED")))
    assert get_run_state() == [("running",)]


def test_stale_external_change_preserves_terminal_state_and_cursor(
    spark, tables, projection, output
):
    projection.apply(messages(spark, event(1, 1, "JOB_STARTED")))
    run_changes_df = create_df(
        spark, schemas.RUNS, [run(state="lost", finished_at=at(1), last_event_seq=1)]
    )
    job_changes_df = create_df(
        spark, schemas.JOBS, [job(status="error"), job(2, status="canceled")]
    )
    projection.apply(messages(spark, event(2, 9, "JOB_COMPLETED")))

    Projection(tables, output).hand_in(runs=run_changes_df, jobs=job_changes_df)
    projection.catch_up()
    assert collect_tuples(projection.runs())[0] == (
        "r1",
        1,
        "successful",
        at(1),
        at(2),
        9,
    )
    assert collect_tuples(projection.jobs(), "id", "status") == [
        (1, "successful"),
        (2, "canceled"),
    ]
    assert collect_tuples(projection.store.read(EXTERNAL_RUN_CHANGES), "verdict") == [
        ("refused",)
    ]


def test_applying_external_changes_is_idempotent(spark, projection):
    projection.apply(messages(spark, event(1, 4, "JOB_STARTED")))
    changes = [
        run(state="lost", finished_at=at(7)),
        run("sync", 2, "canceled"),
        run("unknown"),
    ]
    for _ in range(2):
        projection.take_in(runs=create_df(spark, schemas.RUNS, changes))
        assert collect_tuples(projection.runs()) == [
            ("r1", 1, "lost", at(1), at(7), 4),
            ("sync", 2, "canceled", None, None, 0),
        ]
        assert collect_tuples(projection.jobs(), "id", "status") == [
            (1, "error"),
            (2, "canceled"),
        ]


def test_run_canceled_in_scheduler_table_stays_canceled(spark, projection, tmp_path):
    projection.apply(messages(spark, event(1, 1, "JOB_STARTED")))
    write_rows(
        tmp_path / "execution_runs.parquet", schemas.RUNS, [run(state="canceled")]
    )
    write_rows(
        tmp_path / "unified_jobs.parquet", schemas.JOBS, [job(status="canceled")]
    )
    completed_df = messages(spark, event(2, 2, "JOB_COMPLETED"))
    assert projection.apply(completed_df) == ProjectionCounters(1, ZERO_TERMINAL_COUNTS)
    assert collect_tuples(projection.runs())[0] == ("r1", 1, "canceled", at(1), None, 2)
    assert collect_tuples(projection.jobs(), "id", "status")[0] == (1, "canceled")
    assert projection.store.read(OUTBOX).isEmpty()


def test_unchanged_scheduler_rows_are_not_reapplied(spark, projection, tmp_path):
    runs_path = tmp_path / "execution_runs.parquet"
    write_rows(runs_path, schemas.RUNS, [run(state="lost")])
    projection.apply(messages(spark, event(1, 1, "JOB_STARTED")))
    write_rows(runs_path, schemas.RUNS, [run(state="lost"), run("s")])
    projection.catch_up()
    assert collect_tuples(projection.runs(), "id", "state") == [
        ("r1", "running"),
        ("s", "pending"),
    ]


def test_duplicates_and_late_events_are_detected_after_state_is_closed(
    spark, projection
):
    result_fields = {"host": "web", "diagnostic": '{"outcome":"ok"}'}
    high_seq = 64 * (OPEN_BLOCK_LIMIT + 2)
    batches = [
        [
            event(1, 1, "TASK_OK", **result_fields),
            event(2, high_seq, "TASK_OK", **result_fields),
        ],
        [event(3, 1, "TASK_OK", **result_fields), event(4, 2, "JOB_FAILED")],
        [
            event(5, high_seq, "TASK_OK", **result_fields),
            event(6, 3, "TASK_OK", **result_fields),
        ],
    ]
    projected_counts = [
        projection.apply(messages(spark, *batch)).events_projected for batch in batches
    ]
    assert projected_counts == [2, 1, 1]
    assert collect_tuples(projection.store.read(HOST_SUMMARIES), "host_id", "ok") == [
        (8, 3)
    ]
    assert collect_tuples(projection.events_per_run()) == [("r1", 4)]


@pytest.mark.parametrize("listed", [0, 1, 10])
def test_replay_prefilter_keeps_all_unseen_messages(spark, monkeypatch, listed):
    monkeypatch.setattr(dedup, "MOST_LISTED_GAPS", listed)
    logged_rows = [(1, "a", 1), (3, "b", 0), (6, "a", 64)]
    gap_rows = [(2, "b", 63), (4, "c", -1), (5, "a", None), (7, None, 1)]
    new_rows = [(None, "a", 2), (9, "a", 3)]
    schema = "arrival long, execution_run_id string, seq long"
    df = create_df(spark, schema, logged_rows + gap_rows + new_rows)
    bitmaps_df = dedup.build_key_bitmaps(
        df.filter("arrival <= 8"), F.min("arrival").alias("arrival")
    )
    prefilter = dedup.unseen_prefilter(
        bitmaps_df, dedup.build_key_bitmaps(create_df(spark, schema, logged_rows)), 8
    )
    dropped_rows = set(logged_rows + gap_rows + new_rows) - set(
        map(tuple, df.filter(prefilter).collect())
    )
    assert dropped_rows == (
        {logged_rows[0], logged_rows[2]}
        if listed >= len(gap_rows)
        else {logged_rows[0]}
    )


def test_replay_recovers_missed_events_for_finished_new_and_unknown_runs(
    spark, projection, tmp_path
):
    initial_events = [
        event(2, 1, "JOB_FAILED"),
        event(4, 1, "X", "late"),
        event(9, 1, "X", "unknown"),
    ]
    missed_events = [
        event(1, 2, "X"),
        event(3, 1, "JOB_STARTED", "late"),
        event(5, 2, "X", "unknown"),
    ]
    projection.apply(
        messages(spark, *initial_events, event(6, 1, "JOB_FAILED", "sync"))
    )
    write_rows(tmp_path / "execution_runs.parquet", schemas.RUNS, [run(), run("late")])
    projection.apply(
        messages(
            spark, *initial_events, *missed_events, event(6, 1, "JOB_FAILED", "sync")
        )
    )
    assert collect_tuples(projection.store.read(EVENT_LOG), "arrival") == [
        (1,),
        (2,),
        (3,),
        (6,),
    ]
    assert collect_tuples(projection.held_events(), "arrival") == [(5,), (9,)]


def test_late_message_for_unknown_run_is_held_despite_existing_log_entry(
    spark, tables, output
):
    logged_event = {"execution_run_id": "unknown", "seq": 1}
    write_rows(Path(tables.path(EVENT_LOG)), schemas.STORED_EVENT_LOG, [logged_event])
    projection = Projection(tables, output)
    projection.apply(messages(spark, event(2, 1, "X")))
    projection.apply(messages(spark, event(1, 1, "X", "unknown")))
    assert collect_tuples(projection.held_events(), "arrival") == [(1,)]


def test_only_selected_messages_are_logged_or_held(spark, projection, tmp_path):
    def deduplicate_and_keep_odd_arrivals(df):
        return dedup.deduplicate_by_block(df).filter(F.col("arrival") % 2 == 1)

    known_run_events = [
        event(1, 1, "JOB_STARTED"),
        event(2, 2, "X"),
        event(3, 2, "JOB_FAILED"),
    ]
    unknown_run_events = [
        event(4, 1, "X", "late"),
        event(5, 2, "X", "late"),
        event(7, 2, "X", "late"),
    ]
    projection.apply(
        messages(spark, *known_run_events, *unknown_run_events),
        deduplicate_and_keep_odd_arrivals,
    )
    assert collect_tuples(projection.held_events(), "arrival") == [(5,)]

    write_rows(tmp_path / "execution_runs.parquet", schemas.RUNS, [run(), run("late")])
    projection.apply(
        messages(spark, *known_run_events, event(8, 3, "X"), event(9, 4, "X")),
        deduplicate_and_keep_odd_arrivals,
    )
    assert collect_tuples(projection.store.read(EVENT_LOG), "arrival") == [
        (1,),
        (5,),
        (9,),
    ]


def test_micro_batch_is_read_once_and_late_batch_is_reported(
    spark, projection, tmp_path, caplog
):
    input_dir = tmp_path / "inbox"
    batches = [[5, 6, 7], [2, 9]]
    for batch_index, arrivals in enumerate(batches):
        rows = [event(arrival, arrival, "JOB_COMPLETED") for arrival in arrivals]
        write_rows(input_dir / f"{batch_index}.parquet", schemas.EVENT_MESSAGES, rows)
        stream_df = spark.readStream.schema(schemas.EVENT_MESSAGES).parquet(
            str(input_dir)
        )
        query = runner.start(projection, stream_df, until_idle=True)
        query.awaitTermination()
        assert query.lastProgress.numInputRows == len(rows)
        assert projection.late_loads() == batch_index
    assert "arrival 2 comes after 7 was applied" in caplog.text
    assert projection.counters().events_projected == 5


def test_chunk_deduplication_keeps_first_arrival_across_batches(spark, tables, output):
    index = ChunkIndex(tables, output)
    assert (
        index.apply(
            create_df(spark, schemas.CHUNK_MESSAGES, [chunk(2, 64), chunk(1, 64)])
        )
        == 1
    )
    second_batch = [chunk(3, 64), chunk(4, 0), chunk(5, 64, "unknown")]
    assert index.apply(create_df(spark, schemas.CHUNK_MESSAGES, second_batch)) == 2
    storage_keys = collect_tuples(index.store.read(CHUNK_INDEX), "storage_key")
    assert storage_keys == [("logs/1",), ("logs/4",), ("logs/5",)]


class FailsBetweenTableWrites(Projection):
    def record_moves(self, batch, transitions):
        raise OSError("made-up disk failure")


def test_stream_matches_backfill_after_crash_between_table_writes(
    spark, odd_dir, output
):
    tables = Tables(spark, odd_dir)
    projection = Projection(tables, output)
    replayer = ArchiveReplayer(tables.event_stream)
    replayer.release(0)
    runner.start(projection, replayer.stream(), until_idle=True).awaitTermination()
    queued_count = projection.store.read(OUTBOX).count()

    replayer.release(1)
    failing_query = runner.start(
        FailsBetweenTableWrites(tables, output), replayer.stream(), until_idle=True
    )
    with pytest.raises(StreamingQueryException, match="made-up disk failure"):
        failing_query.awaitTermination()
    assert projection.store.read(OUTBOX).count() == queued_count

    replayer.release(2)
    runner.start(projection, replayer.stream(), until_idle=True).awaitTermination()
    outbox_dirs = list(Path(projection.store.root, OUTBOX).iterdir())
    assert len(outbox_dirs) == len(projection.queued_loads(())) + 1

    snapshot = projection.store.snapshot()
    job_states_df = projection.jobs().select(
        "id", "status", "started_at", "finished_at"
    )
    expectations = [
        (
            snapshot.read(EVENT_LOG).select(*schemas.EVENT_LOG.names),
            events_sql.EVENT_LOG,
        ),
        (snapshot.read(HOST_SUMMARIES), events_sql.HOST_SUMMARIES),
        (projection.runs(), events_sql.RUN_TABLE),
        (job_states_df, events_sql.JOB_STATES),
        (
            snapshot.read(OUTBOX).select(*NOTIFICATION_COLUMNS),
            events_sql.QUEUED_DELIVERIES,
        ),
        (
            snapshot.read(TRANSITIONS).drop("arrival"),
            f"SELECT * EXCLUDE (step) FROM ({events_sql.ACCEPTED_TRANSITIONS})",
        ),
        (
            projection.held_events(),
            f"SELECT DISTINCT * FROM job_event_stream SEMI JOIN ({events_sql.HELD_MESSAGES}) "
            "USING (arrival)",
        ),
    ]
    for actual_df, reference_sql in expectations:
        assert_matches_sql(actual_df, odd_dir, reference_sql)
    deliveries_df = Warehouse(tables, output).ledger.deliveries()
    assert deliveries_df.groupBy("id").count().filter(F.col("count") > 1).isEmpty()

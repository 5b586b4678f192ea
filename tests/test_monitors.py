"""Test the streaming monitors batch by batch against hand-computed results."""

import pytest

from runledger import schemas
from runledger.functions.times import HOUR, MINUTE
from runledger.sources.tables import Tables
from runledger.streaming import monitors
from runledger.streaming.failure_links import FailureLogLinks, both_streams
from tests.support.compare import collect_tuples
from tests.support.rows import (
    JOB_TEMPLATE,
    at,
    chunk,
    event,
    create_df,
    job,
    run,
    write_rows,
    write_tables,
)
from tests.support.settings import configured
from tests.support.work import work_done


@pytest.fixture
def tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        execution_runs=[run()],
        unified_jobs=[job()],
        job_templates=[JOB_TEMPLATE],
        hosts=[{"id": 8, "inventory_id": 3, "name": "web"}],
    )
    return Tables(spark, data_dir)


def result(arrival, seq, outcome, run_id="r1", **overrides):
    diagnostic = f'{{"outcome":"{outcome}"}}'
    return event(
        arrival, seq, "TASK_OK", run_id, host="web", diagnostic=diagnostic, **overrides
    )


def after(monitor, *events):
    monitor.apply(create_df(monitor.spark, schemas.EVENT_MESSAGES, events))
    return collect_tuples(monitor.read())


@pytest.mark.parametrize(
    "kind, column",
    [
        (monitors.HostSummaryMonitor, "failed"),
        (monitors.FailureAlertMonitor, "failures"),
    ],
)
def test_events_arriving_before_their_run_are_counted_once(
    tables, tmp_path, output, kind, column
):
    monitor = kind(tables, output)
    early_events = [result(n, n, "failed", "late", ts=at(0)) for n in (1, 2, 3)]
    assert after(monitor, *early_events) == []
    write_rows(tmp_path / "execution_runs.parquet", schemas.RUNS, [run(), run("late")])
    after(monitor, result(4, 1, "ok", "late"))
    assert set(collect_tuples(monitor.read(), column)) == {(3,)}
    after(monitor, result(5, 2, "failed", "late"))
    monitor.catch_up()
    assert set(collect_tuples(monitor.read(), column)) == {(3,)}


def test_large_runs_table_is_scanned_once_per_batch_and_never_when_idle(
    tables, tmp_path, output
):
    spark = tables.spark
    existing_runs = [run(f"r{n}", n) for n in range(1, 50_000)]
    write_rows(tmp_path / "execution_runs.parquet", schemas.RUNS, existing_runs)
    monitor = monitors.HostSummaryMonitor(tables, output)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert after(monitor, result(1, 1, "failed", "late")) == []
        with work_done(spark) as batch_metrics:
            after(monitor, result(2, 1, "ok"))
        with work_done(spark) as idle_metrics:
            monitor.catch_up()
        write_rows(
            tmp_path / "execution_runs.parquet",
            schemas.RUNS,
            [*existing_runs, run("late")],
        )
        monitor.catch_up()
    assert collect_tuples(monitor.read(), "ok", "failed") == [(1, 1)]
    assert batch_metrics.rows_read < 1.1 * len(existing_runs) and idle_metrics.jobs == 0


def test_duplicate_counts_in_its_arrival_hour_and_one_minute_lag_is_not_late(
    tables, output
):
    monitor = monitors.ThroughputMonitor(tables, output)
    after(
        monitor,
        event(60, 1, "A", ts=at(0)),
        event(HOUR - 1, 2, "A", ts=at(HOUR - 61.5)),
    )
    future_event = event(HOUR + 1, 1, "B", "ghost", ts=at(HOUR + 3))
    assert after(monitor, event(HOUR, 1, "A"), future_event) == [
        (at(0), "A", 2, 2, 0, 1, 60.5),
        (at(HOUR), "A", 1, 0, 1, 0, None),
        (at(HOUR), "B", 1, 1, 0, 0, -2),
    ]


def test_late_results_raise_alert_and_retract_it_below_ten_percent_failure_rate(
    tables, output
):
    monitor = monitors.FailureAlertMonitor(tables, output)
    failures = [
        result(1, 1, "failed", ts=at(0)),
        result(2, 2, "unreachable", ts=at(HOUR - 1)),
    ]
    assert after(monitor, *failures, result(3, 3, "failed", ts=at(2 * HOUR))) == []
    successes = [result(n, n, "ok", ts=at(MINUTE)) for n in range(5, 33)]
    assert after(monitor, result(4, 4, "failed", ts=at(5)), *successes[:27]) == [
        (at(0), 70, 30, 3, 0.1)
    ]
    assert after(monitor, successes[27]) == []


def test_five_minute_session_gap_is_inclusive_and_late_event_merges_sessions(
    tables, output
):
    monitor = monitors.RunActivityMonitor(tables, output)
    events = [
        event(n, n, "A", ts=at(ts)) for n, ts in enumerate([0, 300, 600.5, 450], 1)
    ]
    assert after(monitor, *events[:3]) == [
        ("r1", at(0), at(300), 2, 1, 2),
        ("r1", at(600.5), at(600.5), 1, 3, 3),
    ]
    assert after(monitor, events[3]) == [("r1", at(0), at(600.5), 4, 1, 4)]


def test_failure_links_to_chunk_up_to_five_minutes_later_and_relinks_to_nearer_chunk(
    spark, output
):
    links = FailureLogLinks(spark, output)

    def apply_and_collect_links(events, chunks):
        events_df = create_df(spark, schemas.EVENT_MESSAGES, events)
        links.apply(
            both_streams(events_df, create_df(spark, schemas.CHUNK_MESSAGES, chunks))
        )
        return collect_tuples(links.read(), "seq", "chunk_seq")

    failures = [
        event(99, 1, "TASK_FAILED"),
        event(100, 2, "HOST_UNREACHABLE"),
        event(101, 3, "A"),
    ]
    assert apply_and_collect_links(failures, [chunk(400, 9)]) == [(1, None), (2, 9)]
    tied_chunks = [chunk(401, 8, ts=at(100)), chunk(402, 7, ts=at(100))]
    assert apply_and_collect_links([event(400, 4, "TASK_FAILED")], tied_chunks) == [
        (1, 7),
        (2, 7),
        (4, 9),
    ]

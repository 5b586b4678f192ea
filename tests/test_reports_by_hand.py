"""Check every exact report against hand-computed results on small synthetic datasets.

The rows cover the edge cases of each rule: boundary values, ties, nulls and duplicates.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from runledger.functions.times import DAY, HOUR
from runledger.reports import hosts, logs, notifications, runs, streams, tasks
from tests.support.compare import collect_tuples
from tests.support.rows import (
    JOB_TEMPLATE,
    at,
    chunk,
    make_delivery,
    event,
    job,
    policy,
    run,
    make_target,
    write_tables,
)

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)

FIRST_EVENT = event(1, 2, "TASK_OK", event_data='{"a":"7","b":[1]}', unified_job_id=9)
STREAM_TABLES = {
    "execution_runs": [run()],
    "job_event_stream": [
        FIRST_EVENT,
        FIRST_EVENT,
        event(2, 5, "JOB_FAILED", ts=at(3), event_data='{"a":7}'),
        event(3, 4, "JOB_COMPLETED", ts=at(4.5), diagnostic="[1]"),
        FIRST_EVENT | {"arrival": 61, "received_at": at(61), "host": ""},
        event(DAY, 1, "", "ghost", event_data="null"),
        event(DAY + 3, 5, "JOB_FAILED", ts=at(3), event_data='{"a":7}'),
    ],
}
EXPECTED_STREAM_REPORTS = {
    streams.event_stream_quality: [
        (FIRST, 5, 4, 3, 0, 1, 0, 1, 1),
        (SECOND, 2, 2, 1, 1, 0, 1, 1, 0),
    ],
    streams.sequence_gaps: [("r1", 1, 1, 1), ("r1", 3, 3, 1)],
    streams.conflicting_redeliveries: [("r1", 2, 2, 2, 1, "host")],
    streams.redelivery_delays: [
        ("JOB_FAILED", 1, 1, 1, 1, 0, DAY + 1),
        ("TASK_OK", 1, 0, 0, 0, 0, 60),
    ],
    streams.out_of_order_events: [("r1", 4, "JOB_COMPLETED", 5, 1, -1.5)],
    streams.conflicting_outcomes: [("r1", 2, "failed", "successful", "failed", True)],
    streams.event_payload_profile: [
        ("JOB_FAILED", "a", "number", 1, at(3), at(3)),
        ("TASK_OK", "a", "string", 1, at(1), at(1)),
        ("TASK_OK", "b", "array", 1, at(1), at(1)),
    ],
    streams.approx_noisy_sources: [
        ("execution_run_id", "ghost", 1),
        ("execution_run_id", "r1", 6),
        ("host", "", 1),
    ],
}

LARGE_CHUNK_BYTES = 2**33
TOTAL_LOG_BYTES = LARGE_CHUNK_BYTES + 16_000
LOG_TABLES = {
    "execution_runs": [run(state="failed"), run("r2", 2), run("r3")],
    "unified_jobs": [job(), job(2, template=None)],
    "job_templates": [JOB_TEMPLATE],
    "job_event_stream": [event(1, 1, "TASK_OK"), event(2, 1, "TASK_OK", "r3")],
    "log_chunk_stream": [
        chunk(1, 1, byte_length=LARGE_CHUNK_BYTES),
        chunk(2, 3, byte_length=16_000),
        chunk(3, 3),
        chunk(4, 1, "r2"),
        chunk(5, 1, "r2", storage_key="logs/1"),
        chunk(DAY, 2, "ghost"),
    ],
}
EXPECTED_LOG_REPORTS = {
    logs.log_chunk_offsets: [
        ("ghost", 2, f"logs/{DAY}", 10, 0, 10, True),
        ("r1", 1, "logs/1", LARGE_CHUNK_BYTES, 0, LARGE_CHUNK_BYTES, False),
        ("r1", 3, "logs/2", 16_000, LARGE_CHUNK_BYTES, TOTAL_LOG_BYTES, True),
        ("r2", 1, "logs/4", 10, 0, 10, False),
    ],
    logs.failed_run_log_tails: [
        ("r1", 1, "logs/1", LARGE_CHUNK_BYTES - 384, 384),
        ("r1", 3, "logs/2", 0, 16_000),
    ],
    logs.log_completeness: [
        ("ghost", 0, 1, 10, 1, "unknown_run"),
        ("r1", 1, 2, TOTAL_LOG_BYTES, 1, "gaps"),
        ("r2", 0, 1, 10, 0, "no_events"),
        ("r3", 1, 0, 0, 0, "no_log"),
    ],
    logs.unreferenced_log_objects: [("logs/3", "r1", 3, 10, at(3), "logs/2")],
    logs.log_storage_rollup: [
        ("day", 1, 70, FIRST, 1, 2, TOTAL_LOG_BYTES),
        ("day", None, None, FIRST, 1, 1, 10),
        ("day", None, None, SECOND, 1, 1, 10),
        ("organization", 1, None, None, 1, 2, TOTAL_LOG_BYTES),
        ("organization", None, None, None, 2, 2, 20),
        ("template", 1, 70, None, 1, 2, TOTAL_LOG_BYTES),
        ("template", None, None, None, 2, 2, 20),
        ("total", None, None, None, 3, 4, TOTAL_LOG_BYTES + 20),
    ],
}

RUN_INTERVALS = [(0, 10), (10, 30), (20, 50), (100, 140), (3000, HOUR)]
RUN_TABLES = {
    "unified_jobs": [
        job(1, 70, "successful"),
        job(2, 80, "canceled"),
        job(3, 80, "running"),
    ],
    "execution_runs": [
        *(
            run(f"s{start}", 1, "successful", started_at=at(start), finished_at=at(end))
            for start, end in RUN_INTERVALS
        ),
        run("a", 2, "lost", started_at=at(3500), finished_at=at(3000)),
        run("b", 2, "lost"),
        run("c", 9, "reconciling"),
    ],
    "job_event_stream": [
        event(3700, 1, "JOB_FAILED", "a"),
        event(DAY, 1, "JOB_STARTED", "b", task_name="copy"),
        event(28 * DAY - HOUR, 1, "TASK_OK", "c"),
    ],
}
EXPECTED_RUN_REPORTS = {
    runs.lost_run_recovery: [
        ("a", "lost", "failed", "finished", at(3700), 700),
        ("b", "lost", "running", "resumed", at(DAY), None),
        ("c", "reconciling", "reconciling", "heard", None, None),
    ],
    runs.job_run_mismatches: [
        (2, "ended_with_open_run", "canceled", 2),
        (3, "running_without_run", "running", 0),
        (9, "missing_job", None, 1),
    ],
    runs.stalled_runs: [("b", 2, at(DAY), 27 * DAY, "copy")],
    runs.daily_run_states: [
        (date(2025, 3, day), state, 5 if state == "successful" else 1)
        for day in range(1, 29)
        for state in ["failed", "lost", "reconciling", "running", "successful"]
        if state != ("running" if day == 1 else "lost")
    ],
    runs.template_reliability: [
        (70, 5, 5, 0, 0, 1.0, 30, 600),
        (80, 2, 0, 1, 0, 0.0, None, None),
        (None, 1, 0, 0, 0, None, None, None),
    ],
    runs.run_duration_outliers: [("s3000", 70, 600, 30, 10)],
    runs.concurrent_runs_peak: [(at(0), 6, 2, 800), (at(HOUR), 1, 1, 100)],
    runs.job_rerun_outcomes: [
        (1, 5, ">".join(["successful"] * 5), False, False),
        (2, 2, "failed>running", False, False),
    ],
}


def result(arrival, run_id, host, outcome, task=None, **overrides):
    event_type = {"failed": "TASK_FAILED", "unreachable": "HOST_UNREACHABLE"}.get(
        outcome, "TASK_OK"
    )
    diagnostic = f'{{"outcome":"{outcome}"}}'
    return event(
        arrival,
        arrival,
        event_type,
        run_id,
        host=host,
        task_name=task,
        diagnostic=diagnostic,
        **overrides,
    )


ANSI_ERROR_OUTPUT = "\x1b[31mError  42\nmore"
TASK_TABLES = {
    "execution_runs": [
        run(state="failed"),
        run("r2"),
        run("r3"),
        run("r4", state="failed"),
    ],
    "unified_jobs": [job()],
    "job_templates": [JOB_TEMPLATE],
    "hosts": [
        {"id": 1, "inventory_id": 3, "name": "web"},
        {"id": 2, "inventory_id": 3, "name": "db"},
        {"id": 3, "inventory_id": 4, "name": "far"},
    ],
    "job_event_stream": [
        event(1, 1, "TASK_STARTED", task_name="ping"),
        result(3, "r1", "web", "ok", "ping"),
        result(5, "r1", "web", "failed", "ping", stdout_snippet=ANSI_ERROR_OUTPUT),
        result(6, "r1", "db", "unreachable", "ping", stdout_snippet="error 7 "),
        result(7, "r2", "db", "unreachable", "ping", ts=at(6)),
        result(8, "r2", "web", "ok", "ping"),
        result(9, "r3", "db", "ok", "copy"),
        *(result(9 + n, f"r{n}", "web", "changed", "copy") for n in (1, 2, 3)),
        result(13, "r1", " WEB", "ok"),
        result(14, "r1", "far", "ok"),
        result(15, "r2", "nowhere", "ok"),
    ],
}
EXPECTED_TASK_REPORTS = {
    tasks.first_failure_per_run: [
        ("r1", 5, "web", "ping", "failed", ANSI_ERROR_OUTPUT, 2),
        ("r4", None, None, None, None, None, 0),
    ],
    tasks.task_durations: [(70, "ping", 2, 3, 4, 4)],
    tasks.task_failure_hotspots: [(70, 1, "ping", 3, 1, 1, 1 / 3)],
    tasks.failure_signatures: [
        ("", 1, 1, at(6), at(6)),
        ("error #", 2, 1, at(5), at(6)),
    ],
    tasks.flaky_tasks: [(70, "ping", 2, 2, 1.0, 1)],
    tasks.configuration_drift: [(70, "copy", "web", 3, 3, at(10), at(12))],
    hosts.unmatched_hosts: [
        (70, " WEB", 1, 1, 1, "spelling"),
        (70, "far", 1, 1, None, "other_inventory"),
        (70, "nowhere", 1, 1, None, "unknown"),
    ],
    hosts.host_latest_status: [
        (1, 3, 1, "changed", 1, at(12), at(12)),
        (2, 3, 1, "ok", 1, at(9), at(9)),
        (3, 4, 0, None, None, None, None),
    ],
    hosts.host_outage_windows: [(2, 1, at(6), at(6), 2, 2, at(9))],
    hosts.overlapping_host_runs: [
        (1, "r1", "r2", at(8), at(10)),
        (2, "r1", "r2", at(6), at(6)),
    ],
    hosts.failing_host_groups: [(1, 1, 1, 2), (2, 2, 1, 2)],
}

POLICY_TABLES = {
    "execution_runs": [
        run("done", 1, "successful", finished_at=at(-5)),
        *map(run, ["r1", "r2", "r3"]),
    ],
    "unified_jobs": [job()],
    "job_templates": [JOB_TEMPLATE],
    "notification_templates": [make_target(), make_target(6, notification_type=None)],
    "notification_policies": [
        policy(1, "success"),
        policy(2, "success"),
        policy(3, "error", team_id=4),
        policy(4, "approval"),
        policy(5, "error", "project"),
        policy(6, "error", resource_id=8),
        policy(7, "error", notification_template_id=9),
        policy(8, "started", notification_template_id=6),
    ],
    "notification_deliveries": [
        make_delivery(status="failed", notification_policy_id=1)
        | {"occurrence_type": "job_event", "occurrence_id": "done:4"}
    ],
    "job_event_stream": [
        event(30, 1, "JOB_STARTED", "r3"),
        event(59, 1, "JOB_COMPLETED"),
        event(60, 1, "JOB_STARTED", "r2"),
        event(61, 2, "JOB_FAILED", "r2"),
    ],
}
EXPECTED_POLICY_REPORTS = {
    notifications.policy_audit: [
        (1, "active", 1, 1),
        (2, "duplicate", 0, 0),
        (3, "team_scoped", 0, 0),
        (4, "other_event", 0, 0),
        (5, "other_resource", 0, 0),
        (6, "missing_resource", 0, 0),
        (7, "missing_target", 0, 0),
        (8, "untyped_target", 0, 0),
    ],
    notifications.unwatched_failures: [("r2", 1, 70, at(61))],
    notifications.missing_notifications: [("done", 2, "success", 1, at(-5))],
    notifications.notification_bursts: [(5, 2, 1, 2, at(0)), (6, 2, 2, 1, at(0))],
}


def make_attempt(
    delivery_id,
    attempt_number,
    failure_code,
    start_seconds,
    outcome="transient_failure",
):
    key = {"delivery_id": delivery_id, "attempt_number": attempt_number}
    timestamps = {"started_at": at(start_seconds), "finished_at": at(start_seconds + 1)}
    return key | timestamps | {"outcome": outcome, "failure_code": failure_code}


LEASE = {"lease_owner": "a", "lease_expires_at": at(0), "last_attempt_at": at(-45)}
OUTBOX_TABLES = {
    "notification_deliveries": [
        make_delivery(1, status="delivered", attempt_count=4)
        | {"first_attempt_at": at(-100), "delivered_at": at(-40)},
        make_delivery(2, status="sending", attempt_count=3, **LEASE),
        make_delivery(3, next_attempt_at=at(-HOUR), lease_owner="a"),
        make_delivery(4, next_attempt_at=None),
        make_delivery(5, next_attempt_at=at(1), attempt_count=6),
    ],
    "notification_delivery_attempts": [
        make_attempt(1, 1, "down", -100),
        make_attempt(2, 1, "worker_lease_expired", -95),
        make_attempt(1, 2, "down", -90),
        make_attempt(2, 2, "busy", -80),
        make_attempt(1, 3, "busy", -70),
        make_attempt(1, 4, None, -41, "delivered"),
        make_attempt(9, 8, None, -10),
    ],
    "send_results": [
        {"arrival": n, "delivery_id": 2, "attempt_number": 3, "lease_owner": owner}
        for n, owner in enumerate("ab")
    ],
}
EXPECTED_OUTBOX_REPORTS = {
    notifications.delivery_audit: [
        (1, None, "delivered", 4, 4, 1, 0),
        (2, None, "sending", 3, 2, 0, 1),
        (3, None, "pending", 0, 0, 0, 0),
        (4, None, "pending", 0, 0, 0, 0),
        (5, None, "pending", 6, 0, 0, 0),
    ],
    notifications.retry_schedule: [
        (1, 1, 5, at(-94), at(-90), 4),
        (1, 2, 10, at(-79), at(-70), 9),
        (1, 3, 20, at(-49), at(-41), 8),
        (2, 1, 0, at(-94), at(-80), 14),
        (2, 2, 10, at(-69), None, None),
        (9, 8, 300, at(291), None, None),
    ],
    notifications.target_reliability: [(5, 5, 1, 0, 6, "busy", 60, 60)],
    notifications.target_outage_windows: [(5, 1, at(-100), at(-69), 5, 2, at(-41))],
    notifications.outbox_backlog: [
        (None, None, "pending", 3, 1, 1, 0, 1, 0, at(-HOUR)),
        (None, None, "sending", 1, 0, 0, 1, 0, 0, at(0)),
    ],
    notifications.retry_funnel: [
        (None, 1, 2, 0, 2, 0, 0.0, 0.0),
        (None, 2, 2, 0, 2, 0, 0.0, 0.0),
        (None, 3, 1, 0, 1, 0, 0.0, 0.0),
        (None, 4, 1, 1, 0, 0, 1.0, 1.0),
    ],
    notifications.outbox_consistency_check: [
        (3, "stray_lease"),
        (4, "never_due"),
        (5, "missing_attempt"),
        (5, "over_limit"),
        (9, "orphan_attempt"),
    ],
    notifications.worker_health: [("a", 1, 1, 1, 0, at(-45)), ("b", 0, 0, 1, 1, None)],
}

SCENARIOS = [
    (STREAM_TABLES, EXPECTED_STREAM_REPORTS),
    (LOG_TABLES, EXPECTED_LOG_REPORTS),
    (RUN_TABLES, EXPECTED_RUN_REPORTS),
    (TASK_TABLES, EXPECTED_TASK_REPORTS),
    (POLICY_TABLES, EXPECTED_POLICY_REPORTS),
    (OUTBOX_TABLES, EXPECTED_OUTBOX_REPORTS),
]
EXPECTED_REPORTS = {
    report: rows for _, expected in SCENARIOS for report, rows in expected.items()
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per report. Reports run concurrently as small jobs leave most cores idle."""

    def collect_report(report, data_dir):
        return collect_tuples(report(spark, data_dir))

    pool, futures = ThreadPoolExecutor(4), {}
    for tables, expected in SCENARIOS:
        data_dir = write_tables(tmp_path_factory.mktemp("scene"), **tables)
        futures |= {
            report: pool.submit(collect_report, report, data_dir) for report in expected
        }
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("report", EXPECTED_REPORTS, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(results, report):
    assert results[report].result() == EXPECTED_REPORTS[report]

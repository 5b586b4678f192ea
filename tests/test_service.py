"""Tests for the streaming service and the CLI."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from runledger import catalog, cli, schemas
from runledger.operators.dispatch import Sender, SendError
from runledger.plans.ledger import ATTEMPTS
from runledger.reports.notifications import delivery_audit
from runledger.senders import accepting_sender
from runledger.sources.messages import EVENT_FORMAT, LandingZone
from runledger.streaming.service import Service, Settings
from tests.support.compare import collect_tuples
from tests.support.rows import (
    JOB_TEMPLATE,
    chunk,
    event,
    job,
    to_json_line,
    policy,
    run,
    make_target,
    write_rows,
    write_tables,
)
from tests.support.work import work_done


@pytest.fixture
def settings(tmp_path, output):
    data_dir = write_tables(
        tmp_path / "tables",
        execution_runs=[run()],
        unified_jobs=[job()],
        job_templates=[JOB_TEMPLATE],
        notification_templates=[make_target()],
        notification_policies=[policy(1, "started"), policy(2, "success")],
    )
    write_rows(
        tmp_path / "events/1.parquet",
        schemas.EVENT_MESSAGES,
        [event(1, 1, "JOB_STARTED")],
    )
    write_rows(
        tmp_path / "chunks/1.parquet",
        schemas.CHUNK_MESSAGES,
        [chunk(1, 1), chunk(2, 1)],
    )
    return Settings(
        data_dir, str(tmp_path / "events"), str(tmp_path / "chunks"), output
    )


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    return lambda *args: cli.main(args)


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"output": ""}, "output is not set"),
        (
            {"event_inbox": "/no/such/folder"},
            "event_inbox /no/such/folder does not exist",
        ),
        ({"data_dir": "/"}, "execution_runs.parquet does not exist"),
        ({"inbox_format": "xml"}, "inbox_format must be one of"),
        ({"max_attempts": 0}, "max_attempts must be positive"),
        ({"lease_seconds": 30}, "shorter than the lease"),
    ],
)
def test_service_rejects_invalid_settings(spark, settings, change, complaint):
    with pytest.raises(ValueError, match=complaint):
        Service(spark, replace(settings, **change), accepting_sender())
    assert not Path(settings.output).exists()


def test_service_requires_sender(spark, settings):
    with pytest.raises(ValueError, match="a Sender is required"):
        Service(spark, settings, None)


def test_restarted_service_resumes_and_retries_without_new_input(
    spark, settings, command
):
    command(
        "serve",
        f"--data-dir={settings.data_dir}",
        f"--event-inbox={settings.event_inbox}",
        f"--chunk-inbox={settings.chunk_inbox}",
        f"--output={settings.output}",
        "--sender=runledger.senders:accepting_sender",
        "--until-idle",
    )

    def fail_first_attempt(request):
        if request.attempt_number == 1:
            raise SendError("busy", "try again", True)

    service = Service(spark, settings, Sender(fail_first_attempt))
    stop = threading.Event()
    assert collect_tuples(service.warehouse.run_overview()) == [
        ("r1", "running", 1, 1, 1)
    ]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(service.run, stop)
        try:
            next_batch = [event(2, 1, "JOB_STARTED"), event(3, 2, "JOB_COMPLETED")]
            write_rows(
                Path(settings.event_inbox, "2.parquet"),
                schemas.EVENT_MESSAGES,
                next_batch,
            )
            deadline = time.monotonic() + 180
            ledger_store = service.warehouse.ledger.store
            while ledger_store.read(ATTEMPTS).count() < 3 and not future.done():
                assert time.monotonic() < deadline
                time.sleep(1)
        finally:
            stop.set()
    assert future.result().terminal_transitions["successful"] == 1
    assert collect_tuples(service.warehouse.run_overview()) == [
        ("r1", "successful", 2, 1, 2)
    ]
    assert not spark.streams.active

    export_dir = f"{settings.output}-export"
    path_args = [f"--data-dir={settings.data_dir}", f"--output={settings.output}"]
    command("export", *path_args, f"--to={export_dir}")
    assert collect_tuples(
        delivery_audit(spark, export_dir), "status", "logged_attempts"
    ) == [
        ("delivered", 1),
        ("delivered", 2),
    ]


def test_idle_service_triggers_no_spark_jobs(spark, settings):
    service = Service(spark, settings, accepting_sender())
    service.run_until_idle()
    with work_done(spark) as metrics:
        service.warehouse.projection.catch_up()
        assert service.warehouse.ledger.next_due_at() is None
    assert metrics.jobs == 0


def test_service_ingests_json_lines_and_quarantines_malformed_records(
    spark, settings, tmp_path
):
    inboxes = {
        "event_inbox": tmp_path / "event_lines",
        "chunk_inbox": tmp_path / "chunk_lines",
    }
    for inbox in inboxes.values():
        inbox.mkdir()
    lines = [to_json_line(event(1, 1, "JOB_COMPLETED")), "made-up garbage"]
    (inboxes["event_inbox"] / "1.jsonl").write_text("\n".join(lines))
    paths = {name: str(inbox) for name, inbox in inboxes.items()}
    service = Service(
        spark, replace(settings, inbox_format="json", **paths), accepting_sender()
    )
    assert service.run_until_idle().events_projected == 1
    assert collect_tuples(service.warehouse.run_overview()) == [
        ("r1", "successful", 1, 0, 1)
    ]
    landing_zone = LandingZone(spark, f"{settings.output}/landed_events", EVENT_FORMAT)
    assert collect_tuples(landing_zone.quarantined()) == [
        ("made-up garbage", "malformed_json")
    ]


def test_cli_lists_all_queries_with_descriptions(command, capsys):
    command("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(catalog.queries())
    assert (
        "project_job_events" in descriptions and "open_projection" not in descriptions
    )


def test_cli_passes_typed_options(spark, command, small_dir, output):
    options = ["--set=limit=3", "--set=now=2025-04-01", f"--save={output}"]
    command("run", "next_due_deliveries", f"--data-dir={small_dir}", *options)
    assert collect_tuples(spark.read.parquet(output), "position") == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    "words, complaint",
    [
        (["nonsense"], "there is no query"),
        (
            ["stalled_runs", "--set=then=1"],
            "options of stalled_runs: now, patience_seconds",
        ),
        (["delivery_cycle", "--set=sender=no.such:sender"], "cannot load"),
    ],
)
def test_cli_reports_invalid_arguments(command, capsys, words, complaint):
    with pytest.raises(SystemExit):
        command("run", "--data-dir=unused", *words)
    assert complaint in capsys.readouterr().err

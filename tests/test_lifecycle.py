"""Test run and job state transitions against explicit cases and a sequential reference model."""

from itertools import product

import pytest

from runledger import schemas
from runledger.operators import lifecycle
from tests.support.compare import collect_records, collect_tuples
from tests.support.rows import at, event, create_df, job, run

EVENT_TO_STATE = {
    "JOB_STARTED": "running",
    "JOB_COMPLETED": "successful",
    "JOB_FAILED": "failed",
    "JOB_CANCELED": "canceled",
}
TERMINAL_STATES = {"successful", "failed", "canceled"}


@pytest.fixture
def progress(spark):
    return lambda events, runs: lifecycle.run_progress(
        create_df(spark, schemas.EVENT_MESSAGES, events),
        create_df(spark, schemas.RUNS, runs),
    )


def test_single_event_applies_only_valid_transitions(progress):
    cases = [
        ("pending", "JOB_STARTED", "running"),
        ("running", "JOB_STARTED", "running"),
        ("running", "TASK_OK", "running"),
        ("running", "JOB_FAILED ", "running"),
        ("running", "JOB_COMPLETED", "successful"),
        ("running", "JOB_FAILED", "failed"),
        ("running", "JOB_CANCELED", "canceled"),
        ("successful", "JOB_STARTED", "successful"),
        ("successful", "JOB_FAILED", "successful"),
        ("failed", "JOB_COMPLETED", "failed"),
        ("canceled", "JOB_COMPLETED", "canceled"),
        ("lost", "JOB_COMPLETED", "successful"),
        ("reconciling", "JOB_FAILED", "failed"),
    ]
    progress_df = progress(
        [event(n, 1, case[1], f"r{n:02}") for n, case in enumerate(cases)],
        [run(f"r{n:02}", state=case[0]) for n, case in enumerate(cases)],
    )
    states = collect_tuples(lifecycle.apply_run_progress(progress_df), "id", "state")
    assert [state for _, state in states] == [after for _, _, after in cases]
    transitions = collect_tuples(
        lifecycle.accepted_transitions(progress_df), "from_state", "to_state"
    )
    assert transitions == sorted(
        (before, after) for before, _, after in cases if before != after
    )


def test_events_apply_in_arrival_order_not_seq_or_event_time(progress):
    terminal_events = [
        event(1, 6, "JOB_FAILED", ts=at(90)),
        event(2, 5, "JOB_COMPLETED", ts=at(80)),
    ]
    updated_df = lifecycle.apply_run_progress(progress(terminal_events, [run()]))
    assert collect_tuples(updated_df, "state", "started_at", "finished_at") == [
        ("failed", at(90), at(90))
    ]


def test_only_terminal_event_overwrites_provisional_finished_at_of_lost_run(progress):
    lost_runs = [
        run(run_id, state="lost", started_at=at(-9), finished_at=at(-1))
        for run_id in "ab"
    ]
    updated_df = lifecycle.apply_run_progress(
        progress(
            [event(1, 2, "JOB_STARTED", "a"), event(2, 2, "JOB_COMPLETED", "b")],
            lost_runs,
        )
    )
    assert collect_tuples(updated_df, "id", "state", "started_at", "finished_at") == [
        ("a", "running", at(-9), at(-1)),
        ("b", "successful", at(-9), at(2)),
    ]


def test_first_finished_run_determines_job_status(spark, progress):
    progress_df = progress(
        [
            event(1, 1, "JOB_STARTED", "b"),
            event(2, 1, "JOB_FAILED", "a"),
            event(3, 2, "JOB_COMPLETED", "b"),
            event(4, 1, "JOB_COMPLETED", "c"),
        ],
        [run("a"), run("b"), run("c", job=2)],
    )
    transitions_df = lifecycle.accepted_transitions(progress_df)
    jobs_df = create_df(
        spark, schemas.JOBS, [job(1, status="error"), job(2, status="canceled"), job(3)]
    )
    assert transitions_df.count() == 4
    updated_df = lifecycle.apply_job_transitions(transitions_df, jobs_df)
    assert collect_tuples(updated_df, "id", "status", "started_at", "finished_at") == [
        (1, "failed", at(1), at(2)),
        (2, "canceled", None, None),
        (3, "pending", None, None),
    ]
    assert collect_tuples(
        lifecycle.apply_job_transitions(transitions_df, jobs_df).exceptAll(jobs_df),
        "id",
    ) == [(1,)]


def test_all_short_event_sequences_match_sequential_model(spark):
    runs = []
    events = []
    expected_accepted = []
    expected_rejected = []
    expected_runs = {}
    for initial_state, length in product(
        ["pending", "running", "lost", "failed"], range(5)
    ):
        for history in product([*EVENT_TO_STATE, "TASK_OK"], repeat=length):
            run_id = f"r{len(runs)}"
            state = initial_state
            started_at = None
            finished_at = None
            runs.append(run(run_id, state=initial_state))
            for index, event_type in enumerate(history):
                seq = 9 - index
                target_state = EVENT_TO_STATE.get(event_type)
                events.append(event(len(events), seq, event_type, run_id, ts=at(seq)))
                if target_state and (state in TERMINAL_STATES or state == target_state):
                    expected_rejected.append((run_id, seq, state))
                elif target_state:
                    expected_accepted.append((run_id, seq, state, target_state))
                    state = target_state
                    started_at = started_at or at(seq)
                    finished_at = at(seq) if target_state in TERMINAL_STATES else None
            expected_runs[run_id] = (
                state,
                started_at,
                finished_at,
                9 if history else 0,
            )

    events = create_df(spark, schemas.EVENT_MESSAGES, events)
    runs = create_df(spark, schemas.RUNS, runs)
    progress_df = lifecycle.run_progress(events, runs)
    assert {
        row["id"]: (
            row["state"],
            row["started_at"],
            row["finished_at"],
            row["last_event_seq"],
        )
        for row in collect_records(lifecycle.apply_run_progress(progress_df))
    } == expected_runs
    accepted_df = lifecycle.accepted_transitions(progress_df)
    assert collect_tuples(
        accepted_df, "execution_run_id", "seq", "from_state", "to_state"
    ) == sorted(expected_accepted)
    rejected_df = lifecycle.rejected_transitions(events, runs)
    assert collect_tuples(
        rejected_df, "execution_run_id", "seq", "run_state"
    ) == sorted(expected_rejected)

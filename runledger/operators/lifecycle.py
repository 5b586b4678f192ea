"""Derive run and job state from lifecycle events.

Events are applied in ``arrival`` order. Each one transitions a run to its target state, unless the
run is already in that state or in a terminal state. At most two events can therefore change a run:
its first terminal event, and its first start event if that arrives earlier. Both are minima, so the
whole state machine is a map-side aggregation that never sorts or collects a run's events.

All ``events`` inputs must be deduplicated to their first copy and not yet applied to ``runs``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.events import (
    is_terminal_event,
    is_terminal,
    notification_event,
    target_state,
)
from runledger.functions.text import recode
from runledger.vocabulary import STATE_BY_EVENT_TYPE, TERMINAL_STATES

# Encode states as integers, because a string aggregation buffer forces a sort-based aggregate.
_STATES = dict(enumerate(STATE_BY_EVENT_TYPE.values()))
_STATE_NUMBERS = {state: code for code, state in _STATES.items()}


def deduplicate_envelopes(messages: DataFrame) -> DataFrame:
    """Return the key, arrival, timestamps and lifecycle type, if any, of each message's first copy.

    State depends only on these columns. Unlike deduplicating full rows, this needs no sort.
    """
    event_types = dict(enumerate(STATE_BY_EVENT_TYPE))
    type_code = recode(
        F.col("event_type"), {name: code for code, name in event_types.items()}
    )
    timestamps = {
        name: F.when(type_code.isNotNull(), F.col(name))
        for name in ("ts", "received_at")
    }
    return messages.groupBy("execution_run_id", "seq").agg(
        F.min("arrival").alias("arrival"),
        recode(F.min_by(type_code, "arrival"), event_types).alias("event_type"),
        *(
            F.min_by(timestamp, "arrival").alias(name)
            for name, timestamp in timestamps.items()
        ),
    )


def lifecycle_events(events: DataFrame) -> DataFrame:
    """Select lifecycle events, adding ``target_state`` and ``terminal`` and dropping the payload."""
    event_type = F.col("event_type")
    return events.filter(event_type.isin(*STATE_BY_EVENT_TYPE)).select(
        "execution_run_id",
        "seq",
        "arrival",
        event_type,
        target_state(event_type).alias("target_state"),
        is_terminal_event(event_type).alias("terminal"),
        "ts",
        "received_at",
    )


def _earliest(condition: Column, state: Column, *extra_cols: str) -> Column:
    """Aggregate to a struct of the earliest-arriving row matching ``condition``, or null if none."""
    arrival = F.when(condition, F.col("arrival"))
    first_row = F.struct(
        F.min(arrival).alias("arrival"),
        recode(F.min_by(recode(state, _STATE_NUMBERS), arrival), _STATES).alias(
            "state"
        ),
        *(F.min_by(name, arrival).alias(name) for name in extra_cols),
    )
    return F.when(F.min(arrival).isNotNull(), first_row)


def run_progress(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per stored run, with a summary of how the events change it.

    ``start`` and ``ending`` are the accepted transitions, as structs of ``arrival``, ``state``,
    ``seq``, ``ts`` and ``received_at``. ``events`` and ``top_seq`` cover events of any type. Each
    of the four is null if the run has no applicable event.
    """
    event_type = F.col("event_type")
    extra_cols = ("seq", "ts", "received_at")
    state = target_state(event_type)
    event_summary = events.groupBy(F.col("execution_run_id").alias("id")).agg(
        _earliest(state == "running", state, *extra_cols).alias("start"),
        _earliest(is_terminal_event(event_type), state, *extra_cols).alias("ending"),
        F.count("*").alias("events"),
        F.max("seq").alias("top_seq"),
    )
    can_transition = ~is_terminal(F.col("state"))
    starts_before_end = F.col("ending").isNull() | (
        F.col("start.arrival") < F.col("ending.arrival")
    )
    return runs.join(event_summary, "id", "left").withColumns(
        {
            "start": F.when(
                can_transition & (F.col("state") != "running") & starts_before_end,
                F.col("start"),
            ),
            "ending": F.when(can_transition, F.col("ending")),
        }
    )


def apply_run_progress(progress: DataFrame) -> DataFrame:
    """Update the run columns of ``run_progress``, keeping the previous state as ``stored_state``.

    If a run's first transition is terminal, it starts and finishes at that timestamp. A terminal
    event overwrites the provisional finish time of a lost run; a new start leaves it unchanged.
    """
    return progress.withColumns(
        {
            "stored_state": F.col("state"),
            "state": F.coalesce("ending.state", "start.state", "state"),
            "started_at": F.coalesce("started_at", "start.ts", "ending.ts"),
            "finished_at": F.coalesce("ending.ts", "finished_at"),
            "last_event_seq": F.greatest("last_event_seq", "top_seq"),
        }
    )


def accepted_transitions(progress: DataFrame) -> DataFrame:
    """Return one row per transition in ``run_progress``, numbered within its run by ``step``."""
    start, ending = F.col("start"), F.col("ending")
    transitions = F.array(
        F.struct(
            start.alias("move"),
            F.lit(1).alias("step"),
            F.col("state").alias("from_state"),
        ),
        F.struct(
            ending.alias("move"),
            F.when(start.isNull(), 1).otherwise(2).alias("step"),
            F.coalesce("start.state", "state").alias("from_state"),
        ),
    )
    to_state = F.col("move.state")
    return (
        progress.filter(F.col("events").isNotNull())
        .select("id", "unified_job_id", F.inline(transitions))
        .filter(F.col("move").isNotNull())
        .select(
            F.col("id").alias("execution_run_id"),
            "move.seq",
            "unified_job_id",
            "step",
            "from_state",
            to_state.alias("to_state"),
            is_terminal(to_state).alias("terminal"),
            notification_event(to_state).alias("notification_event"),
            "move.ts",
            "move.arrival",
        )
    )


def rejected_transitions(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rejected lifecycle events of known runs, with ``run_state`` and ``reason``."""
    state_events = lifecycle_events(events)
    progress = run_progress(state_events, runs).select(
        F.col("id").alias("execution_run_id"),
        F.col("state").alias("stored_state"),
        F.col("start.arrival").alias("started"),
        F.col("ending.arrival").alias("ended"),
        F.col("ending.state").alias("final_state"),
    )
    arrival = F.col("arrival")
    requested_state = F.col("target_state")
    run_state = (
        F.when(arrival > F.col("ended"), F.col("final_state"))
        .when(arrival > F.col("started"), "running")
        .otherwise(F.col("stored_state"))
    )
    reason = (
        F.when(requested_state == run_state, "same_state")
        .when(requested_state == "running", "late_start")
        .otherwise("conflicting_end")
    )
    return (
        state_events.join(progress, "execution_run_id")
        .filter(
            ~arrival.eqNullSafe(F.col("started")) & ~arrival.eqNullSafe(F.col("ended"))
        )
        .select(
            "execution_run_id",
            "seq",
            "event_type",
            "target_state",
            run_state.alias("run_state"),
            reason.alias("reason"),
        )
    )


def apply_job_transitions(transitions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return all jobs with their runs' transitions applied.

    The first run to end determines the job's final status.
    """
    job_transitions = transitions.groupBy("unified_job_id").agg(
        _earliest(F.lit(True), F.col("to_state"), "ts").alias("first_move"),
        _earliest(F.col("terminal"), F.col("to_state"), "ts").alias("ending"),
    )
    join_condition = (F.col("id") == F.col("unified_job_id")) & ~is_terminal(
        F.col("status")
    )
    return (
        jobs.join(job_transitions, join_condition, "left")
        .withColumns(
            {
                "status": F.coalesce("ending.state", "first_move.state", "status"),
                "started_at": F.coalesce("started_at", "first_move.ts"),
                "finished_at": F.coalesce("ending.ts", "finished_at"),
            }
        )
        .select(*jobs.columns)
    )


def terminal_counts() -> list[Column]:
    """Return aggregates that count the transitions into each terminal state, aliased by state."""
    return [
        F.count_if(F.col("to_state") == state).alias(state) for state in TERMINAL_STATES
    ]

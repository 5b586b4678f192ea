"""Column expressions for classifying and parsing individual job events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.json_text import SCALAR, parse_object
from runledger.functions.text import recode
from runledger.vocabulary import (
    NOTIFICATION_BY_STATE,
    STATE_BY_EVENT_TYPE,
    TASK_OUTCOMES,
    TERMINAL_STATES,
)

# Fast path: executors write nearly all diagnostics in this format, which needs no JSON parsing.
_SIMPLE_DIAGNOSTIC_PATTERN = (
    rf'\A\{{"outcome":"\w*+"(?:,"(?!outcome")\w*+":{SCALAR})*+\}}\z'
)


def target_state(event_type: Column) -> Column:
    """Map a lifecycle event to its target state; null for any other event."""
    return recode(event_type, STATE_BY_EVENT_TYPE)


def is_terminal(state: Column) -> Column:
    """Return whether a run or job state is terminal, allowing no further transitions."""
    return state.isin(*TERMINAL_STATES)


def is_terminal_event(event_type: Column) -> Column:
    """Return whether the event's target state is terminal."""
    return event_type.isin(
        [
            name
            for name, state in STATE_BY_EVENT_TYPE.items()
            if state in TERMINAL_STATES
        ]
    )


def notification_event(state: Column) -> Column:
    """Return the notification triggered when a run enters this state, if any."""
    return recode(state, NOTIFICATION_BY_STATE)


def task_outcome(diagnostic: Column) -> Column:
    """Extract the diagnostic's top-level ``outcome``; null unless it is in ``TASK_OUTCOMES``."""
    prefix_outcome = F.coalesce(
        *(
            F.when(diagnostic.startswith(f'{{"outcome":"{name}"'), name)
            for name in TASK_OUTCOMES
        )
    )
    valid_outcomes = F.create_map(
        *(F.lit(name) for name in TASK_OUTCOMES for _ in range(2))
    )
    parsed_outcome = F.try_element_at(
        valid_outcomes, parse_object(diagnostic, "struct<outcome:string>")["outcome"]
    )
    return F.when(
        diagnostic.rlike(_SIMPLE_DIAGNOSTIC_PATTERN), prefix_outcome
    ).otherwise(parsed_outcome)


def stored_payload(diagnostic: Column, event_data: Column) -> Column:
    """Return the JSON payload to store in the log, preferring the diagnostic to the event data."""
    return F.coalesce(diagnostic, event_data, F.lit("null"))

"""Column expressions for delivery keys, retry scheduling and message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.text import recode
from runledger.vocabulary import (
    INITIAL_BACKOFF_SECONDS,
    MAX_BACKOFF_SECONDS,
    WAITING_STATUSES,
    STATUS_TEXT_BY_NOTIFICATION,
)

# The backoff has reached its cap by this exponent. Shifting further could overflow.
_MAX_BACKOFF_EXPONENT = (MAX_BACKOFF_SECONDS // INITIAL_BACKOFF_SECONDS).bit_length()


def occurrence_id(run_id: Column, seq: Column) -> Column:
    """Build the ``RUN:SEQ`` identifier of the event that triggered a delivery."""
    return F.concat(run_id, F.lit(":"), seq.cast("string"))


def run_id_from_occurrence(occurrence: Column) -> Column:
    """Extract the run id from an ``occurrence_id``."""
    return F.regexp_replace(occurrence, r":-?[0-9]+\z", "")


def idempotency_key(occurrence: Column, policy_id: Column) -> Column:
    """Build the key ``job-event:RUN:SEQ:policy:ID``, which is stable per event and policy."""
    return F.concat(
        F.lit("job-event:"), occurrence, F.lit(":policy:"), policy_id.cast("string")
    )


def due_at() -> Column:
    """Return when a delivery is next due for processing; null if it is terminal or unscheduled."""
    status = F.col("status")
    return F.when(status == "sending", F.col("lease_expires_at")).when(
        status.isin(*WAITING_STATUSES), F.col("next_attempt_at")
    )


def retry_delay_seconds(attempt_number: Column) -> Column:
    """Return the exponential backoff after a failed attempt: 5, 10, 20, ... up to 300 seconds."""
    exponent = F.least(
        F.greatest(attempt_number, F.lit(1)) - 1, F.lit(_MAX_BACKOFF_EXPONENT)
    ).cast("int")
    delay = F.call_function("shiftleft", F.lit(INITIAL_BACKOFF_SECONDS), exponent)
    return F.least(delay, F.lit(MAX_BACKOFF_SECONDS))


def message() -> Column:
    """Build the outgoing message struct for a delivery. ``kind`` is null for regular jobs."""
    event = F.col("event")
    kind = F.col("subject_kind")
    return F.struct(
        F.col("subject_id").alias("job_id"),
        F.col("subject_name").alias("job_name"),
        event,
        F.coalesce(recode(event, STATUS_TEXT_BY_NOTIFICATION), event).alias("status"),
        F.when(~kind.isin("job", ""), kind).alias("kind"),
    )


def message_payload() -> Column:
    """Serialize ``message`` to a JSON string, omitting null fields."""
    return F.to_json(message(), {"ignoreNullFields": "true"})

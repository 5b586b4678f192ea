"""Merge run and job updates from a scheduler or reconciler into the projected state.

External rows may be stale, so terminal states are immutable, ``started_at`` is never overwritten
once set, and ``last_event_seq`` never decreases. Merges are idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.events import is_terminal
from runledger.functions.text import recode
from runledger.operators.dedup import first_per_key
from runledger.vocabulary import JOB_STATUS_BY_RUN_STATE


def _get_state_column(rows: DataFrame) -> str:
    return "state" if "state" in rows.columns else "status"


def _merge_external_rows(
    stored: DataFrame, external: DataFrame, is_changed: Column, how: str
) -> DataFrame:
    state_column = _get_state_column(stored)
    should_update = F.col("own").isNull() | (
        is_changed & ~is_terminal(F.col(f"own.{state_column}"))
    )

    def merge_column(name: str) -> Column:
        current = F.col(f"own.{name}")
        incoming = F.col(f"other.{name}") if name in external.columns else current
        if name in (state_column, "finished_at"):
            return F.when(should_update, incoming).otherwise(current)
        if name == "last_event_seq":
            return F.greatest(current, incoming)
        return (
            F.coalesce(current, incoming)
            if name == "started_at"
            else F.coalesce(incoming, current)
        )

    joined = stored.select("id", F.struct("*").alias("own")).join(
        external.select("id", F.struct("*").alias("other")), "id", how
    )
    return joined.select(
        "id",
        *(merge_column(name).alias(name) for name in stored.columns if name != "id"),
    )


def as_registered(rows: DataFrame) -> DataFrame:
    """Add ``registered``, a hash of state and finish time, to the scheduler's run or job rows."""
    return rows.withColumn(
        "registered", F.xxhash64(_get_state_column(rows), "finished_at")
    )


def merge_registry(stored: DataFrame, registry: DataFrame) -> DataFrame:
    """Upsert new and changed registry rows into the stored rows.

    Events do not update the registry, so its state only applies if it changed since the last merge.
    """
    is_changed = F.col("other.registered") != F.col("own.registered")
    return _merge_external_rows(stored, as_registered(registry), is_changed, "full")


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Keep one change per run or job, preferring terminal states and then the earliest finish."""
    state = F.col(_get_state_column(changes))
    sort_order = F.desc(is_terminal(state)), F.asc_nulls_last("finished_at"), state
    return first_per_key(changes.filter(state.isNotNull()), ["id"], *sort_order)


def apply_state_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the state and finish time of each changed run or job, unless already terminal."""
    update_columns = (
        "id",
        _get_state_column(stored),
        "started_at",
        "finished_at",
        "last_event_seq",
    )
    updates = changes.select(
        [name for name in update_columns if name in changes.columns]
    )
    return _merge_external_rows(
        stored, deduplicate_changes(updates), F.col("other").isNotNull(), "left"
    )


def classify_run_changes(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Classify each run change as ``applied``, ``refused`` or ``unknown_run``, and add its job."""
    current_state = F.col("met")
    verdict = F.when(current_state.isNull(), "unknown_run").when(
        is_terminal(current_state), "refused"
    )
    return (
        deduplicate_changes(changes.select("id", "state", "finished_at"))
        .join(
            runs.select("id", "unified_job_id", F.col("state").alias("met")),
            "id",
            "left",
        )
        .withColumn("verdict", verdict.otherwise("applied"))
    )


def derive_job_changes(classified_changes: DataFrame) -> DataFrame:
    """Derive job status changes from the applied run changes."""
    return (
        classified_changes.filter(F.col("verdict") == "applied")
        .select(
            F.col("unified_job_id").alias("id"),
            recode(F.col("state"), JOB_STATUS_BY_RUN_STATE).alias("status"),
            "finished_at",
        )
        .to(schemas.JOBS)
    )

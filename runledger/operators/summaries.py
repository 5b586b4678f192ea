"""Aggregates that can be merged incrementally across batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.vocabulary import TASK_OUTCOMES

HOST_SUMMARY_KEY = ("unified_job_id", "host_id")


def host_results(events: DataFrame) -> DataFrame:
    """Return events with a task outcome and a resolved host, regardless of event type."""
    return events.filter(F.col("host_id").isNotNull() & F.col("outcome").isNotNull())


def aggregate_host_summaries(events: DataFrame) -> DataFrame:
    """Return the count of each outcome and the latest outcome time per job and host."""
    return (
        host_results(events)
        .groupBy(*HOST_SUMMARY_KEY)
        .agg(
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in TASK_OUTCOMES
            ),
            F.max("ts").alias("last_event_at"),
        )
    )


def merge_totals(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Merge stored and incoming totals into one row per key."""
    return (
        stored.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sums),
            *(F.max(name).alias(name) for name in maxima),
        )
    )


def merge_host_summaries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two outputs of ``aggregate_host_summaries``."""
    return merge_totals(
        stored, incoming, HOST_SUMMARY_KEY, TASK_OUTCOMES, ["last_event_at"]
    )

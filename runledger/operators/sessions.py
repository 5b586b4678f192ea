"""Sessionization per run. Late events can extend or merge existing sessions at any time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.times import MICROS_PER_SECOND, micros_between, time_bucket


def build_partial_sessions(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each run's events into time buckets of ``gap_seconds``.

    Events in one bucket always share a session. The input to ``merge_sessions`` therefore scales
    with a run's duration rather than its event count.
    """
    return (
        events.groupBy("execution_run_id", time_bucket("ts", gap_seconds).alias("span"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count("*").alias("events"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .drop("span")
    )


def merge_sessions(
    sessions: DataFrame, partial_sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the sessions that ``partial_sessions`` create or extend.

    Sessions up to and including ``gap_seconds`` apart are merged. ``replaces`` lists the start
    times of the existing ``sessions`` that were merged into each result.
    """
    run_window = Window.partitionBy("execution_run_id").orderBy(
        "session_start", "first_seq"
    )
    previous_end = F.max("session_end").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = micros_between(previous_end, "session_start")
    return (
        sessions.withColumn("stored_start", F.col("session_start"))
        .unionByName(partial_sessions, allowMissingColumns=True)
        .withColumn("breaks", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("session", F.count_if("breaks").over(run_window))
        .groupBy("execution_run_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            F.collect_list("stored_start").alias("replaces"),
            F.bool_or(F.col("stored_start").isNull()).alias("has_news"),
        )
        .filter("has_news")
        .drop("session", "has_news")
    )

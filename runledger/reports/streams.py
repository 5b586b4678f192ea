"""Event stream data quality reports: duplicates, gaps, ordering, payloads and volume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.events import is_terminal_event, target_state
from runledger.functions.json_text import is_object, member_types, outline
from runledger.functions.times import DAY, HOUR, MINUTE, seconds_between, utc_date
from runledger.operators import resolve
from runledger.operators.dedup import (
    MESSAGE_KEY,
    distinct_messages,
    deduplicate_messages,
    build_key_bitmaps,
)
from runledger.operators.intervals import missing_ranges
from runledger.operators.joins import aggregate_for_skew_join, join_counts
from runledger.operators.ordered import SlicedOrder, balanced_slices
from runledger.plans import views
from runledger.sources.files import materialize
from runledger.sources.tables import Tables

# Event content columns, excluding transport metadata.
CONTENT_COLUMNS = (
    "event_type",
    "ts",
    "host",
    "task_name",
    "play_name",
    "event_data",
    "diagnostic",
    "stdout_snippet",
)

CLOCK_TOLERANCE_SECONDS = 1

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def event_stream_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct messages, distinct events and events with each defect by receipt date."""
    tables = Tables(spark, data_dir)
    messages = tables.event_stream.withColumn("day", utc_date("received_at"))
    daily_volume = messages.groupBy("day").agg(
        F.count("*").alias("rows_received"),
        F.count_distinct("arrival").alias("messages"),
    )
    flagged_messages = messages.select(
        "arrival",
        *MESSAGE_KEY,
        "day",
        F.nullif("unified_job_id", F.lit(0)).alias("claimed_job_id"),
        (F.col("event_type") == "").alias("empty_type"),
        (~is_object(F.col("event_data")) | ~is_object(F.col("diagnostic"))).alias(
            "bad_payload"
        ),
        (seconds_between("received_at", "ts") > CLOCK_TOLERANCE_SECONDS).alias(
            "clock_ahead"
        ),
    )
    flag_columns = ("empty_type", "bad_payload", "clock_ahead")

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("events")))

    defect_counts = (
        deduplicate_messages(flagged_messages)
        .groupBy("day", "execution_run_id", "claimed_job_id")
        .agg(
            F.count("*").alias("events"),
            *(F.count_if(name).alias(name) for name in flag_columns),
        )
        .join(resolve.select_run_jobs(tables.runs), "execution_run_id", "left")
        .groupBy("day")
        .agg(
            F.sum("events").alias("events"),
            count_events_if(F.col("unified_job_id").isNull()).alias("unknown_run"),
            count_events_if(F.col("claimed_job_id") != F.col("unified_job_id")).alias(
                "wrong_job_id"
            ),
            *(F.sum(name).alias(name) for name in flag_columns),
        )
    )
    return join_counts(daily_volume, "day", defect_counts)


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing sequence numbers, which a run's cursor skips."""
    sequenced_messages = Tables(spark, data_dir).event_stream.filter(F.col("seq") >= 1)
    return missing_ranges(build_key_bitmaps(sequenced_messages)).withColumn(
        "missing", F.col("last_missing") - F.col("first_missing") + 1
    )


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events redelivered with different content, which keep-first deduplication hides.

    Redelivered keys are found from the key columns first, and only their content is compared.
    """
    messages = Tables(spark, data_dir).event_stream
    redelivered_keys = materialize(
        messages.groupBy(*MESSAGE_KEY)
        .agg((F.min("arrival") < F.max("arrival")).alias("redelivered"))
        .filter("redelivered")
    )
    duplicates = messages.join(redelivered_keys, MESSAGE_KEY, "left_semi").select(
        F.struct(*MESSAGE_KEY).alias("key"), "arrival", *CONTENT_COLUMNS
    )
    versions = (
        duplicates.distinct()
        .groupBy("key", *CONTENT_COLUMNS)
        .agg(F.count("*").alias("messages"), F.min("arrival").alias("arrival"))
    )
    differing_columns = (
        F.when(
            (F.min(name) < F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in CONTENT_COLUMNS
    )
    return (
        versions.groupBy("key")
        .agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("versions"),
            F.min("arrival").alias("kept_arrival"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter(F.col("versions") > 1)
        .select("key.*", "messages", "versions", "kept_arrival", "differing_columns")
    )


def redelivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between an event's first delivery and its redeliveries, per event type.

    This shows how many duplicates a deduplication window of a minute, hour, day or week would miss.
    """
    messages = Tables(spark, data_dir).event_stream
    arrival_bounds = aggregate_for_skew_join(
        messages,
        MESSAGE_KEY,
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
        F.min_by("received_at", "arrival").alias("first_received_at"),
    )
    redelivered_keys = materialize(
        arrival_bounds.filter(F.col("first_arrival") < F.col("last_arrival"))
    )
    redeliveries = messages.join(redelivered_keys, MESSAGE_KEY).filter(
        F.col("arrival") > F.col("first_arrival")
    )
    delay = seconds_between("first_received_at", "received_at")
    thresholds = {"minute": MINUTE, "hour": HOUR, "day": DAY, "week": 7 * DAY}
    return (
        distinct_messages(redeliveries)
        .groupBy("event_type")
        .agg(
            F.count("*").alias("copies"),
            *(
                F.count_if(delay > seconds).alias(f"after_one_{name}")
                for name, seconds in thresholds.items()
            ),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that arrived after a higher sequence number in the same run, with their lag."""
    tables = Tables(spark, data_dir)
    arrival_order = SlicedOrder(
        ["execution_run_id"],
        ["arrival"],
        balanced_slices(tables.event_stream, F.col("arrival")),
    )
    running_maxima = {"cursor_before": F.col("seq"), "latest_before": F.col("ts")}
    return (
        arrival_order.with_preceding(
            views.get_distinct_events(tables), maxima=running_maxima
        )
        .filter(F.col("seq") < F.col("cursor_before"))
        .select(
            *MESSAGE_KEY,
            "event_type",
            "cursor_before",
            (F.col("cursor_before") - F.col("seq")).alias("seqs_behind"),
            seconds_between("ts", "latest_before").alias("seconds_behind"),
        )
    )


def conflicting_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs with conflicting terminal states, and whether arrival order decided the result."""
    state = target_state(F.col("event_type"))
    by_arrival = F.col("by_arrival")
    by_seq = F.col("by_seq")
    by_time = F.col("by_time")
    return (
        views.get_distinct_events(Tables(spark, data_dir))
        .filter(is_terminal_event(F.col("event_type")))
        .groupBy("execution_run_id")
        .agg(
            F.count("*").alias("endings"),
            F.min_by(state, "arrival").alias("by_arrival"),
            F.min_by(state, "seq").alias("by_seq"),
            F.min_by(state, F.struct("ts", "arrival")).alias("by_time"),
            (F.min(state) < F.max(state)).alias("conflict"),
        )
        .filter("conflict")
        .drop("conflict")
        .withColumn("order_matters", (by_arrival != by_seq) | (by_arrival != by_time))
    )


def event_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their JSON types per event type, with first and last seen times."""
    messages = Tables(spark, data_dir).event_stream
    return (
        deduplicate_messages(
            messages.withColumn("outline", outline(F.col("event_data")))
        )
        .groupBy("event_type", "outline")
        .agg(
            F.count("*").alias("events"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
        .select("*", F.inline(member_types(F.col("outline"))))
        .groupBy("event_type", "member", "json_type")
        .agg(
            F.sum("events").alias("events"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag from event time to receipt, using mergeable sketches."""
    lag = seconds_between("ts", "received_at")
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        lag, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        views.get_distinct_events(Tables(spark, data_dir))
        .groupBy(utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("events"),
            *(estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )


def approx_noisy_sources(
    spark: SparkSession, data_dir: str, *, one_in: int = 200
) -> DataFrame:
    """Return heavy hitters: runs, hosts and tasks with at least ``1 / one_in`` of all rows.

    Duplicates are counted because they add load. Map-side aggregation in a single scan costs no
    more than a sketch would, so the counts are exact.
    """
    messages = Tables(spark, data_dir).event_stream
    total_rows = messages.agg(F.count("*")).scalar()
    return (
        messages.unpivot(
            [], ["execution_run_id", "host", "task_name"], "dimension", "item"
        )
        .filter(F.col("item").isNotNull())
        .groupBy("dimension", "item")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") * one_in >= total_rows)
    )

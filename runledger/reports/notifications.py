"""Reports on notification policy coverage, target health and outbox state."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import defaults
from runledger.functions.deliveries import due_at, retry_delay_seconds
from runledger.functions.events import notification_event
from runledger.functions.text import matching_condition_names
from runledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    as_seconds,
    floor_time,
    as_timestamp,
    micros,
    micros_between,
    add_seconds,
    seconds_between,
)
from runledger.operators.delivery import ATTEMPT_KEY, validate_reports
from runledger.operators.intervals import find_bad_streaks
from runledger.operators.joins import (
    aggregate_for_skew_join,
    join_counts,
    join_aggregates,
)
from runledger.operators.ordered import SlicedOrder, balanced_slices, counter_slices
from runledger.operators.outbox import match_policies, filter_notifiable_transitions
from runledger.operators.quantiles import percentile_rank, get_values_at_ranks
from runledger.operators.summaries import merge_totals
from runledger.plans import views
from runledger.reports import TARGET_ID
from runledger.sources.files import materialize
from runledger.sources.tables import Tables
from runledger.vocabulary import NOTIFICATION_BY_STATE, OPEN_STATUSES


def _join_attempts_to_deliveries(tables: Tables, delivery_col: str) -> DataFrame:
    """Inner join logged attempts to their deliveries, adding ``delivery_col``."""
    deliveries = tables.deliveries.select(
        F.col("id").alias("delivery_id"), delivery_col
    )
    return tables.attempts.join(deliveries, "delivery_id")


def policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate policies and those job events cannot trigger, with usage counts per policy."""
    tables = Tables(spark, data_dir)
    resource_tables = {
        "job_template": tables.templates,
        "inventory_source": tables.inventory_sources,
    }
    templates, sources = (
        table.select(
            F.lit(resource_type).alias("resource_type"),
            F.col("id").alias("resource_id"),
        )
        for resource_type, table in resource_tables.items()
    )
    resources = templates.union(sources).withColumn("has_resource", F.lit(True))
    targets = tables.targets.select(
        F.col("id").alias(TARGET_ID),
        F.col("notification_type").isNotNull().alias("has_type"),
    )
    dedup_key = ["resource_type", "resource_id", "event", TARGET_ID]
    original_policies = (
        tables.policies.filter(F.col("team_id").isNull())
        .groupBy(*dedup_key)
        .agg(F.min("id").alias("original_id"))
    )
    is_known_resource = F.col("resource_type").isin(*resource_tables)
    is_known_event = F.col("event").isin(*NOTIFICATION_BY_STATE.values())
    verdict = (
        F.when(F.col("team_id").isNotNull(), "team_scoped")
        .when(~is_known_resource.eqNullSafe(True), "other_resource")
        .when(~is_known_event.eqNullSafe(True), "other_event")
        .when(F.col("has_resource").isNull(), "missing_resource")
        .when(F.col("has_type").isNull(), "missing_target")
        .when(~F.col("has_type"), "untyped_target")
        .when(F.col("original_id") < F.col("id"), "duplicate")
        .otherwise("active")
    )
    verdicts = (
        tables.policies.join(resources, ["resource_type", "resource_id"], "left")
        .join(targets, TARGET_ID, "left")
        .join(original_policies, dedup_key, "left")
        .select("id", verdict.alias("verdict"))
    )
    usage = tables.deliveries.groupBy("notification_policy_id").agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("status") == "failed").alias("failed_deliveries"),
    )
    return join_counts(verdicts, "id", usage)


def unwatched_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed runs that trigger no notification because no policy covers their job."""
    tables = Tables(spark, data_dir)
    failures = materialize(
        views.get_accepted_transitions(tables)
        .filter(F.col("to_state") == "failed")
        .select(
            "execution_run_id",
            "unified_job_id",
            F.col("notification_event").alias("event"),
            F.col("ts").alias("failed_at"),
        )
    )
    covered_failures = match_policies(
        failures, tables.jobs, views.get_active_subscriptions(tables)
    )
    templates = tables.jobs.select(
        F.col("id").alias("unified_job_id"), "unified_job_template_id"
    )
    return (
        failures.join(
            covered_failures.select("execution_run_id"), "execution_run_id", "left_anti"
        )
        .join(templates, "unified_job_id", "left")
        .select(
            "execution_run_id", "unified_job_id", "unified_job_template_id", "failed_at"
        )
    )


def missing_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find end-of-run notifications that current policies require but that were never queued."""
    tables = Tables(spark, data_dir)
    finished_runs = tables.runs.filter(
        F.col("state").isin("successful", "failed")
    ).select(
        F.col("id").alias("execution_run_id"),
        "unified_job_id",
        notification_event(F.col("state")).alias("event"),
        "finished_at",
    )
    queued = tables.deliveries.filter(F.col("occurrence_type") == "job_event").select(
        F.substring_index("occurrence_id", ":", 1).alias("execution_run_id"),
        "notification_policy_id",
        "event",
    )
    return (
        match_policies(
            finished_runs, tables.jobs, views.get_active_subscriptions(tables)
        )
        .join(queued.distinct(), queued.columns, "left_anti")
        .select(*queued.columns, "unified_job_id", "finished_at")
    )


def notification_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stream-triggered notifications per target and find the peak minute, for rate limits."""
    tables = Tables(spark, data_dir)
    transitions = filter_notifiable_transitions(views.get_accepted_transitions(tables))
    notification_count = F.col("count")
    return (
        match_policies(transitions, tables.jobs, views.get_active_subscriptions(tables))
        .groupBy(TARGET_ID, floor_time("ts", MINUTE).alias("minute"))
        .count()
        .groupBy(TARGET_ID)
        .agg(
            F.sum(notification_count).alias("notices"),
            F.count("*").alias("active_minutes"),
            F.max(notification_count).alias("peak_notices"),
            F.min_by("minute", F.struct(-notification_count, "minute")).alias(
                "peak_minute"
            ),
        )
    )


def worker_health(
    spark: SparkSession, data_dir: str, *, now: datetime = defaults.SNAPSHOT_AT
) -> DataFrame:
    """Count held and expired leases, and total and stale reports, per delivery worker."""
    tables = Tables(spark, data_dir)
    leases = tables.deliveries.filter(
        (F.col("status") == "sending") & F.col("lease_owner").isNotNull()
    ).select(
        "lease_owner",
        F.lit(1).alias("leases"),
        (F.col("lease_expires_at") <= as_timestamp(now))
        .cast("int")
        .alias("expired_leases"),
        F.col("last_attempt_at").alias("last_claim_at"),
    )
    reports = validate_reports(tables.send_results, tables.deliveries).select(
        "lease_owner",
        F.lit(1).alias("reports"),
        (F.col("verdict") != "current").cast("int").alias("stale_reports"),
    )
    count_cols = ["leases", "expired_leases", "reports", "stale_reports"]
    return merge_totals(leases, reports, ["lease_owner"], count_cols, ["last_claim_at"])


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged attempts, successful attempts and lease expirations per delivery."""
    tables = Tables(spark, data_dir)
    attempt_counts = tables.attempts.groupBy("delivery_id").agg(
        F.count("*").alias("logged_attempts"),
        F.count_if(F.col("outcome") == "delivered").alias("delivered_attempts"),
        F.count_if(F.col("failure_code") == "worker_lease_expired").alias(
            "lease_expiries"
        ),
    )
    deliveries = tables.deliveries.select(
        "id", "organization_id", "status", "attempt_count"
    )
    return join_counts(deliveries, "id", attempt_counts)


def retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scheduled and actual retry time of each transient failure."""
    attempts = Tables(spark, data_dir).attempts
    attempt_number = F.col("attempt_number")
    lease_expired = F.col("failure_code") == "worker_lease_expired"
    retries = attempts.select(
        "delivery_id",
        (attempt_number.cast("bigint") - 1).alias("attempt_number"),
        F.col("started_at").alias("retried_at"),
    )
    return (
        attempts.filter(F.col("outcome") == "transient_failure")
        .withColumn(
            "delay_seconds",
            F.when(lease_expired, 0).otherwise(retry_delay_seconds(attempt_number)),
        )
        .withColumn("planned_at", add_seconds("finished_at", F.col("delay_seconds")))
        .join(retries, ATTEMPT_KEY, "left")
        .select(
            *ATTEMPT_KEY,
            "delay_seconds",
            "planned_at",
            "retried_at",
            seconds_between("planned_at", "retried_at").alias("late_seconds"),
        )
    )


def target_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery counts, latency percentiles and the most common failure code per target."""
    tables = Tables(spark, data_dir)
    is_delivered = F.col("status") == "delivered"
    totals = tables.deliveries.groupBy(TARGET_ID).agg(
        F.count("*").alias("deliveries"),
        F.count_if(is_delivered).alias("delivered"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )
    failure_code = F.col("failure_code")
    by_frequency = F.when(
        failure_code.isNotNull(), F.struct(-F.col("count"), failure_code)
    )
    attempt_stats = (
        _join_attempts_to_deliveries(tables, TARGET_ID)
        .groupBy(TARGET_ID, failure_code)
        .count()
        .groupBy(TARGET_ID)
        .agg(
            F.sum("count").alias("attempts"),
            F.min_by(failure_code, by_frequency).alias("top_failure_code"),
        )
    )
    ranks = {"p50": percentile_rank(50), "p95": percentile_rank(95)}
    latency_micros = micros_between("first_attempt_at", "delivered_at")
    latencies = get_values_at_ranks(
        tables.deliveries.filter(is_delivered), [TARGET_ID], latency_micros, ranks
    )
    return join_aggregates(totals, [TARGET_ID], attempt_stats, latencies).select(
        *totals.columns,
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "top_failure_code",
        *(as_seconds(F.col(name)).alias(f"{name}_seconds") for name in ranks),
    )


def target_outage_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    least_attempts: int = 5,
    least_deliveries: int = 2,
) -> DataFrame:
    """Find each target's outages: streaks of failures spanning several attempts and deliveries."""
    tables = Tables(spark, data_dir)
    is_failure = F.col("bad")
    attempts = (
        _join_attempts_to_deliveries(tables, TARGET_ID)
        .filter(F.col(TARGET_ID).isNotNull())
        .withColumn("bad", F.col("outcome") != "delivered")
    )
    slices = balanced_slices(
        tables.attempts, micros("started_at"), *map(F.col, ATTEMPT_KEY)
    )
    agg_exprs = [
        F.min("started_at").alias("first_at"),
        F.max(F.when(is_failure, F.col("finished_at"))).alias("last_at"),
        F.count_if(is_failure).alias("attempts"),
        F.count_distinct(F.when(is_failure, F.col("delivery_id"))).alias("deliveries"),
        F.max(F.when(~is_failure, F.col("started_at"))).alias("recovered_at"),
    ]
    is_outage = (F.col("attempts") >= least_attempts) & (
        F.col("deliveries") >= least_deliveries
    )
    time_order = SlicedOrder([TARGET_ID], ["started_at", *ATTEMPT_KEY], slices)
    return find_bad_streaks(attempts, time_order, agg_exprs, is_outage).select(
        TARGET_ID,
        "outage",
        "first_at",
        "last_at",
        "attempts",
        "deliveries",
        "recovered_at",
    )


def outbox_backlog(
    spark: SparkSession, data_dir: str, *, now: datetime = defaults.SNAPSHOT_AT
) -> DataFrame:
    """Summarize the count and age of open deliveries by organization, target type and status."""
    overdue = seconds_between("due_at", now)
    return (
        Tables(spark, data_dir)
        .deliveries.filter(F.col("status").isin(*OPEN_STATUSES))
        .withColumn("due_at", due_at())
        .groupBy("organization_id", "target_type", "status")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(overdue.isNull()).alias("never_due"),
            F.count_if(overdue < 0).alias("not_yet_due"),
            F.count_if((overdue >= 0) & (overdue < HOUR)).alias("due_under_hour"),
            F.count_if((overdue >= HOUR) & (overdue < DAY)).alias("due_under_day"),
            F.count_if(overdue >= DAY).alias("due_longer"),
            F.min("due_at").alias("oldest_due_at"),
        )
    )


def retry_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates by target type and attempt number, to help tune the attempt limit."""
    outcome = F.col("outcome")
    delivered = F.col("delivered")
    funnel_steps = (
        _join_attempts_to_deliveries(Tables(spark, data_dir), "target_type")
        .groupBy("target_type", "attempt_number")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(outcome == "delivered").alias("delivered"),
            F.count_if(outcome == "transient_failure").alias("transient_failures"),
            F.count_if(outcome == "permanent_failure").alias("permanent_failures"),
        )
    )
    # Wrap the nullable target type in a struct to get a null-safe join key.
    keyed_steps = materialize(funnel_steps).withColumn("kind", F.struct("target_type"))
    attempt_order = SlicedOrder(
        ["kind"], ["attempt_number"], counter_slices(F.col("attempt_number"))
    )
    totals = aggregate_for_skew_join(
        keyed_steps, ["kind"], F.sum(delivered).alias("all_delivered")
    )
    return (
        attempt_order.with_preceding(keyed_steps, sums={"earlier": delivered})
        .join(totals, "kind")
        .select(
            *funnel_steps.columns,
            (delivered / F.col("attempts")).alias("success_rate"),
            F.try_divide(F.col("earlier") + delivered, "all_delivered").alias(
                "cumulative_share"
            ),
        )
    )


def outbox_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the outbox against its attempt log, with one row per delivery and violated rule."""
    tables = Tables(spark, data_dir)
    status = F.col("status")
    attempt_count = F.col("attempt_count")
    attempt_number = F.col("attempt_number")
    finished_count = F.greatest(
        attempt_count.cast("bigint") - (status == "sending").cast("int"), F.lit(0)
    )
    deliveries = tables.deliveries.withColumnRenamed("id", "delivery_id")
    # Attempt numbers are unique per delivery, so counting those in the expected range detects gaps.
    attempt_stats = aggregate_for_skew_join(
        tables.attempts.join(deliveries, "delivery_id", "left"),
        ["delivery_id"],
        F.count_if(attempt_number.between(1, finished_count)).alias("expected"),
        F.count_if(F.col("outcome") == "delivered").alias("successes"),
        F.max(attempt_number).alias("highest"),
    )
    has_lease = F.col("lease_owner").isNotNull() | F.col("lease_expires_at").isNotNull()
    rules = {
        "never_due": status.isin(*OPEN_STATUSES) & due_at().isNull(),
        "stray_lease": (status != "sending") & has_lease,
        "over_limit": attempt_count > F.col("max_attempts"),
        "missing_attempt": F.col("expected") < finished_count,
        "extra_attempt": F.col("highest") > attempt_count,
        "delivered_mismatch": F.col("successes") != (status == "delivered").cast("int"),
        "orphan_attempt": status.isNull(),
    }
    return (
        deliveries.join(attempt_stats, "delivery_id", "full")
        .fillna(0, ["expected", "successes"])
        .select("delivery_id", F.explode(matching_condition_names(rules)).alias("rule"))
    )

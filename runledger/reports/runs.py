"""Reports on run recovery, stalled runs, state history, reliability, load and reruns."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import defaults
from runledger.functions.events import is_terminal_event, is_terminal
from runledger.functions.text import matching_condition_names, recode
from runledger.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    as_seconds,
    floor_div,
    micros_between,
    seconds_between,
    time_bucket,
    utc_date,
)
from runledger.operators import lifecycle
from runledger.operators.dedup import deduplicate_messages
from runledger.operators.intervals import hourly_load
from runledger.operators.joins import is_small, semi_join, join_aggregates
from runledger.operators.quantiles import (
    lower_middle,
    percentile_rank,
    upper_middle,
    get_values_at_ranks,
)
from runledger.operators.resolve import select_run_ids
from runledger.plans import views
from runledger.reports import TEMPLATE_ID
from runledger.sources.files import materialize
from runledger.sources.tables import Tables
from runledger.vocabulary import TERMINAL_STATES


def lost_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each lost or reconciling run after applying its events."""
    tables = Tables(spark, data_dir)
    unresolved_runs = tables.runs.filter(F.col("state").isin("lost", "reconciling"))
    messages = tables.event_stream
    if is_small(unresolved_ids := materialize(select_run_ids(unresolved_runs))):
        messages = semi_join(messages, unresolved_ids)
    progress = lifecycle.run_progress(
        lifecycle.deduplicate_envelopes(messages), unresolved_runs
    ).withColumn("finish_shift_seconds", seconds_between("finished_at", "ending.ts"))
    verdict = (
        F.when(F.col("ending").isNotNull(), "finished")
        .when(F.col("start").isNotNull(), "resumed")
        .when(F.col("events").isNotNull(), "heard")
        .otherwise("silent")
    )
    return lifecycle.apply_run_progress(progress).select(
        "id",
        "stored_state",
        "state",
        verdict.alias("verdict"),
        F.coalesce("start.received_at", "ending.received_at").alias("recovered_at"),
        "finish_shift_seconds",
    )


def job_run_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored jobs whose status conflicts with their runs, one row per job and violated rule.

    These cases need reconciliation, such as a canceled job whose run is still active.
    """
    tables = Tables(spark, data_dir)
    state = F.col("state")
    status = F.col("status")
    run_count = F.coalesce("runs", F.lit(0))
    run_stats = tables.runs.groupBy("unified_job_id").agg(
        F.count("*").alias("runs"),
        F.count_if(is_terminal(state)).alias("ended"),
        *(F.bool_or(state == name).alias(name) for name in TERMINAL_STATES),
    )
    has_matching_run = recode(status, {name: F.col(name) for name in TERMINAL_STATES})
    rules = {
        "missing_job": status.isNull(),
        "running_without_run": (status == "running") & (run_count == 0),
        "ended_with_open_run": is_terminal(status) & (F.col("ended") < run_count),
        "open_after_run_ended": ~is_terminal(status) & (F.col("ended") > 0),
        "ended_unlike_its_runs": ~has_matching_run & (F.col("ended") > 0),
    }
    return (
        tables.jobs.withColumnRenamed("id", "unified_job_id")
        .join(run_stats, "unified_job_id", "full")
        .select(
            "unified_job_id",
            F.explode(matching_condition_names(rules)).alias("rule"),
            status,
            run_count.alias("runs"),
        )
    )


def stalled_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = defaults.PERIOD_CLOSED_AT,
    patience_seconds: int = HOUR,
) -> DataFrame:
    """Find unfinished runs with no recent activity on either stream, along with their last task."""
    tables = Tables(spark, data_dir)
    messages = views.get_distinct_events(tables).unionByName(
        deduplicate_messages(tables.chunk_stream), allowMissingColumns=True
    )
    task_seq = F.when(F.col("task_name").isNotNull(), F.col("seq"))
    run_activity = messages.groupBy(F.col("execution_run_id").alias("id")).agg(
        F.max("received_at").alias("last_heard_at"),
        F.count_if(is_terminal_event(F.col("event_type"))).alias("endings"),
        F.max_by("task_name", task_seq).alias("last_task_name"),
    )
    idle_micros = micros_between("last_heard_at", now)
    return (
        run_activity.filter(
            (F.col("endings") == 0)
            & (idle_micros > patience_seconds * MICROS_PER_SECOND)
        )
        .join(tables.runs.filter(~is_terminal(F.col("state"))), "id")
        .select(
            "id",
            "unified_job_id",
            "last_heard_at",
            floor_div(idle_micros, MICROS_PER_SECOND).alias("quiet_seconds"),
            "last_task_name",
        )
    )


def daily_run_states(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.PERIOD_FIRST_DAY,
    last_day: date = defaults.PERIOD_LAST_DAY,
) -> DataFrame:
    """Count the runs in each state at the end of each day.

    Runs with the same history are pre-aggregated before being exploded over the date range.
    """
    histories = (
        views.get_lifecycle_progress(Tables(spark, data_dir))
        .groupBy(
            F.col("state").alias("stored_state"),
            utc_date("start.received_at").alias("started_on"),
            utc_date("ending.received_at").alias("ended_on"),
            F.col("ending.state").alias("final_state"),
        )
        .count()
    )
    day = F.col("day")
    state = (
        F.when(F.col("ended_on") <= day, F.col("final_state"))
        .when(F.col("started_on") <= day, "running")
        .otherwise(F.col("stored_state"))
    )
    return (
        histories.withColumn(
            "day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .groupBy(day, state.alias("state"))
        .agg(F.sum("count").alias("runs"))
    )


def _get_run_durations(tables: Tables) -> DataFrame:
    """Return each run's final state, template and ``duration`` in microseconds.

    The duration is null unless the run succeeded with a positive elapsed time.
    """
    elapsed = micros_between("started_at", "finished_at")
    duration = F.when((F.col("state") == "successful") & (elapsed > 0), elapsed)
    templates = tables.jobs.select(F.col("id").alias("unified_job_id"), TEMPLATE_ID)
    return materialize(
        views.projected_runs(tables)
        .join(templates, "unified_job_id", "left")
        .select("id", TEMPLATE_ID, "state", duration.alias("duration"))
    )


def template_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome counts and exact duration percentiles of successful runs per template."""
    runs = _get_run_durations(Tables(spark, data_dir))
    outcome_counts = runs.groupBy(TEMPLATE_ID).agg(
        F.count("*").alias("runs"),
        *(
            F.count_if(F.col("state") == state).alias(state)
            for state in TERMINAL_STATES
        ),
    )
    ranks = {"p50": percentile_rank(50), "p95": percentile_rank(95)}
    durations = get_values_at_ranks(runs, [TEMPLATE_ID], F.col("duration"), ranks)
    return join_aggregates(outcome_counts, [TEMPLATE_ID], durations).select(
        *outcome_counts.columns,
        F.try_divide("successful", F.col("successful") + F.col("failed")).alias(
            "success_rate"
        ),
        *(as_seconds(F.col(name)).alias(f"{name}_seconds") for name in ranks),
    )


def _compute_doubled_median(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Sum the two middle values per template, giving twice the median so it stays an integer."""
    middle_values = get_values_at_ranks(
        df, [TEMPLATE_ID], value, {"lower": lower_middle, "upper": upper_middle}
    )
    return middle_values.select(
        TEMPLATE_ID, (F.col("lower") + F.col("upper")).alias(output_col)
    )


def run_duration_outliers(
    spark: SparkSession, data_dir: str, *, spreads: int = 5, least_runs: int = 5
) -> DataFrame:
    """Find successful runs more than ``spreads`` MADs above their template's median duration.

    The median absolute deviation (MAD) measures the spread because it is robust to outliers.
    """
    duration = F.col("duration")
    median_x2 = F.col("median_x2")
    spread_x4 = F.col("spread_x4")
    runs = _get_run_durations(Tables(spark, data_dir)).dropna(
        subset=[TEMPLATE_ID, "duration"]
    )
    eligible_templates = (
        runs.groupBy(TEMPLATE_ID).count().filter(F.col("count") >= least_runs)
    )
    medians = _compute_doubled_median(runs, duration, "median_x2")
    runs_with_median = runs.join(
        materialize(medians.join(eligible_templates, TEMPLATE_ID, "left_semi")),
        TEMPLATE_ID,
    )
    deviations = _compute_doubled_median(
        runs_with_median, F.abs(2 * duration - median_x2), "spread_x4"
    )
    return (
        runs_with_median.join(deviations, TEMPLATE_ID)
        .filter(4 * duration > 2 * median_x2 + spreads * spread_x4)
        .select(
            "id",
            TEMPLATE_ID,
            as_seconds(duration).alias("duration_seconds"),
            as_seconds(median_x2 / 2).alias("median_seconds"),
            as_seconds(spread_x4 / 4).alias("spread_seconds"),
        )
    )


def concurrent_runs_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly executor load from finished runs: active runs, peak concurrency, busy time."""
    finished_runs = views.projected_runs(Tables(spark, data_dir)).filter(
        is_terminal(F.col("state"))
    )
    load = hourly_load(materialize(finished_runs.select("started_at", "finished_at")))
    return load.withColumnsRenamed({"active": "active_runs", "peak": "peak_runs"})


def job_rerun_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the run states in order for jobs with multiple runs, and flag whether a rerun helped.

    Runs are pre-aggregated by start minute to mitigate skew. For a job with very many runs, the
    final aggregation then only merges the partial state sequences.
    """
    state = F.col("state")
    never_started = F.col("started_at").isNull()
    sort_key = F.struct(never_started.alias("never_started"), "started_at", "id")
    runs = views.projected_runs(Tables(spark, data_dir)).select(
        "unified_job_id",
        time_bucket("started_at", MINUTE).alias("minute"),
        F.when(never_started, F.substring("id", 1, 3)).alias("id_range"),
        sort_key.alias("turn"),
        F.lit(1).alias("runs"),
        state.alias("states"),
        F.when(state.isin("failed", "lost"), sort_key).alias("first_setback"),
        F.when(state == "successful", sort_key).alias("last_success"),
        F.when(is_terminal(state), state).alias("lowest_ending"),
        F.when(is_terminal(state), state).alias("highest_ending"),
    )
    ordered_states = F.sort_array(F.collect_list(F.struct("turn", "states")))["states"]
    agg_exprs = [
        F.min("turn").alias("turn"),
        F.sum("runs").alias("runs"),
        F.array_join(ordered_states, ">").alias("states"),
        F.min("first_setback").alias("first_setback"),
        F.max("last_success").alias("last_success"),
        F.min("lowest_ending").alias("lowest_ending"),
        F.max("highest_ending").alias("highest_ending"),
    ]
    succeeded_after_failure = F.col("first_setback") < F.col("last_success")
    terminal_states_differ = F.col("lowest_ending") < F.col("highest_ending")
    return (
        runs.groupBy("unified_job_id", "minute", "id_range")
        .agg(*agg_exprs)
        .groupBy("unified_job_id")
        .agg(*agg_exprs)
        .filter(F.col("runs") > 1)
        .select(
            "unified_job_id",
            "runs",
            "states",
            succeeded_after_failure.eqNullSafe(True).alias("rerun_helped"),
            terminal_states_differ.eqNullSafe(True).alias("endings_differ"),
        )
    )

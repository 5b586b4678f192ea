"""Task reports: failures, flakiness, configuration drift and durations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.events import is_terminal_event, is_terminal, target_state
from runledger.functions.text import message_signature
from runledger.functions.times import as_seconds, micros, micros_between
from runledger.operators import resolve
from runledger.operators.dedup import deduplicate_messages
from runledger.operators.joins import aggregate_for_skew_join
from runledger.operators.ordered import SlicedOrder, balanced_slices, counter_slices
from runledger.operators.quantiles import percentile_rank, get_values_at_ranks
from runledger.plans import views
from runledger.reports import TEMPLATE_ID
from runledger.sources.files import materialize
from runledger.sources.tables import Tables
from runledger.vocabulary import FAILURE_OUTCOMES, SUCCESS_OUTCOMES

TASK_KEY = [TEMPLATE_ID, "task_name"]
TASK_HOST_KEY = [*TASK_KEY, "host"]

# Outcomes of tasks that actually executed, which excludes skipped tasks and unreachable hosts.
EXECUTED_OUTCOMES = (*SUCCESS_OUTCOMES, "failed")


def _get_events_with_failure_output(tables: Tables) -> DataFrame:
    """Return deduplicated events, keeping stdout only for failures to reduce shuffle size."""
    failure_output = F.when(
        F.col("outcome").isin(*FAILURE_OUTCOMES), F.col("stdout_snippet")
    )
    messages = resolve.with_outcome(tables.event_stream)
    return deduplicate_messages(messages.withColumn("stdout_snippet", failure_output))


def _get_host_task_results(tables: Tables, outcomes: tuple[str, ...]) -> DataFrame:
    return views.join_templated_runs(tables, views.get_distinct_events(tables)).filter(
        F.col("outcome").isin(*outcomes)
        & F.col("task_name").isNotNull()
        & (F.col("host") != "")
    )


def first_failure_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed run's first failing task and host, and its number of failing hosts."""
    tables = Tables(spark, data_dir)
    is_host_failure = F.col("outcome").isin(*FAILURE_OUTCOMES) & (F.col("host") != "")
    is_run_end = is_terminal_event(F.col("event_type"))
    failure = F.struct("seq", "host", "task_name", "outcome", "stdout_snippet")
    terminal_event = F.struct(
        "arrival", target_state(F.col("event_type")).alias("state")
    )
    run_summaries = (
        _get_events_with_failure_output(tables)
        .filter(is_host_failure | is_run_end)
        .groupBy(
            "execution_run_id",
            F.when(is_host_failure, F.col("host")).alias("failing_host"),
        )
        .agg(
            F.min(F.when(is_host_failure, failure)).alias("failure"),
            F.min(F.when(is_run_end, terminal_event)).alias("ending"),
        )
        .groupBy(F.col("execution_run_id").alias("id"))
        .agg(
            F.min("failure").alias("failure"),
            F.min("ending").alias("ending"),
            F.count("failing_host").alias("failing_hosts"),
        )
    )
    state = F.when(is_terminal(F.col("state")), F.col("state")).otherwise(
        F.col("ending.state")
    )
    return (
        tables.runs.join(run_summaries, "id", "left")
        .filter(state == "failed")
        .select(
            F.col("id").alias("execution_run_id"),
            "failure.*",
            F.coalesce("failing_hosts", F.lit(0)).alias("failing_hosts"),
        )
    )


def task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize durations per template and task, from the latest task start to each host result."""
    tables = Tables(spark, data_dir)
    is_start = F.col("event_type") == "TASK_STARTED"
    duration = F.col("duration")
    task_events = views.get_distinct_events(tables).filter(
        F.col("event_type").isin("TASK_STARTED", "TASK_OK", "TASK_FAILED")
        & F.col("task_name").isNotNull()
    )
    seq_order = SlicedOrder(
        ["execution_run_id", "task_name"], ["seq"], counter_slices(F.col("seq"))
    )
    latest_start = {"start": F.when(is_start, F.struct("seq", "ts"))}
    results = (
        seq_order.with_preceding(task_events, maxima=latest_start)
        .withColumn("duration", micros_between("start.ts", "ts"))
        .filter(~is_start & (duration >= 0))
    )
    timings = materialize(
        views.join_templated_runs(tables, results).select(*TASK_KEY, "duration")
    )
    return (
        timings.groupBy(*TASK_KEY)
        .agg(
            F.count("*").alias("results"),
            F.avg(duration).alias("mean"),
            F.max(duration).alias("max"),
        )
        .join(
            get_values_at_ranks(
                timings, TASK_KEY, duration, {"p95": percentile_rank(95)}
            ),
            TASK_KEY,
        )
        .select(
            *TASK_KEY,
            "results",
            *(
                as_seconds(F.col(name)).alias(f"{name}_seconds")
                for name in ("mean", "p95", "max")
            ),
        )
    )


def task_failure_hotspots(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Return each template's ``top`` tasks by failures, breaking ties by fewer results, then name."""
    tables = Tables(spark, data_dir)
    failures = F.col("failures")
    failed_run_id = F.when(F.col("outcome") == "failed", F.col("execution_run_id"))
    rank_window = Window.partitionBy(TEMPLATE_ID).orderBy(
        failures.desc(), "results", "task_name"
    )
    return (
        views.join_templated_runs(tables, views.get_distinct_events(tables))
        .filter(
            F.col("outcome").isin(*EXECUTED_OUTCOMES) & F.col("task_name").isNotNull()
        )
        .groupBy(*TASK_KEY)
        .agg(
            F.count("*").alias("results"),
            F.count(failed_run_id).alias("failures"),
            F.count_distinct(failed_run_id).alias("failed_runs"),
        )
        .filter(failures > 0)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select(
            TEMPLATE_ID,
            "position",
            "task_name",
            "results",
            failures,
            "failed_runs",
            (failures / F.col("results")).alias("failure_rate"),
        )
    )


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by message, normalizing numbers, case and whitespace to find common causes."""
    return (
        _get_events_with_failure_output(Tables(spark, data_dir))
        .filter(F.col("outcome").isin(*FAILURE_OUTCOMES))
        .groupBy(message_signature(F.col("stdout_snippet")).alias("signature"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("execution_run_id").alias("runs"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def flaky_tasks(
    spark: SparkSession, data_dir: str, *, least_flips: int = 2
) -> DataFrame:
    """Return tasks whose consecutive results on the same host flip between failure and success."""
    tables = Tables(spark, data_dir)
    slices = balanced_slices(tables.event_stream, micros("ts"), F.col("arrival"))
    time_order = SlicedOrder(TASK_HOST_KEY, ["ts", "arrival"], slices)
    failed, flips = F.col("failed"), F.col("flips")
    results = _get_host_task_results(tables, EXECUTED_OUTCOMES).withColumn(
        "failed", F.col("outcome") == "failed"
    )
    return (
        time_order.with_previous(results, "failed_before", failed)
        .groupBy(*TASK_HOST_KEY)
        .agg(
            F.count("failed_before").alias("pairs"),
            F.count_if(failed != F.col("failed_before")).alias("flips"),
        )
        .groupBy(*TASK_KEY)
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum(flips).alias("flips"),
            F.count_if(flips > 0).alias("flipping_hosts"),
        )
        .filter(flips >= least_flips)
        .select(
            *TASK_KEY,
            "pairs",
            flips,
            F.try_divide(flips, "pairs").alias("flip_rate"),
            "flipping_hosts",
        )
    )


def configuration_drift(
    spark: SparkSession, data_dir: str, *, least_runs: int = 3
) -> DataFrame:
    """Return tasks that changed a host in ``least_runs`` or more runs since its last ``ok`` result."""
    results = _get_host_task_results(Tables(spark, data_dir), SUCCESS_OUTCOMES)
    order_key = F.struct("ts", "arrival")
    last_ok = F.col("last_ok")
    last_ok_results = aggregate_for_skew_join(
        results.filter(F.col("outcome") == "ok"),
        TASK_HOST_KEY,
        F.max(order_key).alias("last_ok"),
    )
    change_streaks = aggregate_for_skew_join(
        results.filter(F.col("outcome") == "changed")
        .join(last_ok_results, TASK_HOST_KEY, "left")
        .filter(last_ok.isNull() | (order_key > last_ok)),
        TASK_HOST_KEY,
        F.count_distinct("execution_run_id").alias("runs"),
        F.count("*").alias("changes"),
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
    )
    return change_streaks.filter(F.col("runs") >= least_runs)

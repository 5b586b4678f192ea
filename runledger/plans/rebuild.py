"""Rebuild run state and host summaries from an exported log when the messages are unavailable."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.events import is_terminal, task_outcome
from runledger.operators import lifecycle
from runledger.operators.summaries import aggregate_host_summaries
from runledger.session import run_concurrently
from runledger.sources.files import resolve_output_dir, write_table
from runledger.sources.tables import Tables


def convert_log_to_events(exported_log: DataFrame) -> DataFrame:
    """Convert log rows to the deduplicated event schema, using write order as arrival order."""
    has_host = F.col("host_id").isNotNull()
    return exported_log.withColumns(
        {
            "arrival": F.struct("id", "seq"),
            "ts": F.col("created_at"),
            "received_at": F.col("created_at"),
            "outcome": F.when(has_host, task_outcome(F.col("event_data"))),
        }
    ).drop("id")


def rebuilt_runs(events: DataFrame) -> DataFrame:
    """Replay each run's events from ``pending`` and return its state and ``host_results`` count."""
    initial_runs = events.groupBy(F.col("execution_run_id").alias("id")).agg(
        F.min("unified_job_id").alias("unified_job_id"),
        F.lit("pending").alias("state"),
        *(
            F.lit(None).cast("timestamp").alias(name)
            for name in ("started_at", "finished_at")
        ),
        F.max("seq").alias("last_event_seq"),
        F.count("outcome").alias("host_results"),
    )
    progress = lifecycle.run_progress(lifecycle.lifecycle_events(events), initial_runs)
    return lifecycle.apply_run_progress(progress).select(
        *schemas.RUNS.names, "host_results"
    )


def _classify_rebuilt_run() -> Column:
    def differs_from_stored(name: str) -> Column:
        return ~F.col(name).eqNullSafe(F.col(f"stored.{name}"))

    is_provisional = F.col("stored.state").isin("lost", "reconciling")
    return (
        F.when(F.col("stored").isNull(), "unknown_run")
        .when(is_provisional & ~is_terminal(F.col("state")), "provisional")
        .when(differs_from_stored("state"), "state_differs")
        .when(differs_from_stored("last_event_seq"), "cursor_differs")
        .when(
            differs_from_stored("started_at") | differs_from_stored("finished_at"),
            "times_differ",
        )
        .otherwise("agrees")
    )


def rebuild_from_event_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild runs and host summaries from an exported log and compare with the stored runs.

    Writes ``rebuilt_runs`` and ``rebuilt_host_summaries``; the stored tables are not modified.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    events = convert_log_to_events(tables.exported_log)
    runs, _ = run_concurrently(
        spark,
        lambda: write_table(rebuilt_runs(events), output_dir, "rebuilt_runs"),
        lambda: write_table(
            aggregate_host_summaries(events), output_dir, "rebuilt_host_summaries"
        ),
    )
    return runs.join(
        tables.runs.select("id", F.struct("*").alias("stored")), "id", "left"
    ).select(
        F.col("id").alias("execution_run_id"),
        *("state", "started_at", "finished_at", "last_event_seq", "host_results"),
        _classify_rebuilt_run().alias("verdict"),
    )

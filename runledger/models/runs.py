"""Models that predict run failure and run duration.

To score in-progress runs, load a saved ``PipelineModel`` and apply it to the output of
``early_event_features`` or ``run_duration_features``.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import defaults
from runledger.functions.events import is_terminal_event
from runledger.functions.json_text import integer_member
from runledger.functions.text import message_signature, matching_condition_names, recode
from runledger.functions.times import as_timestamp, seconds_between
from runledger.models import linear
from runledger.plans import views
from runledger.sources.files import materialize, resolve_output_dir, write_table
from runledger.sources.tables import Tables

# Only events up to this sequence number are used as features.
EARLY_EVENTS = 10

# Duration prior: without training data, assume a run takes between one and ten minutes.
PRIOR_LOG_SECONDS = (math.log(60), math.log(600))


def _job_attributes(tables: Tables) -> DataFrame:
    return tables.jobs.select(
        F.col("id").alias("unified_job_id"),
        F.col("unified_job_template_id").alias("template"),
        integer_member(F.col("job_args"), "inventory_source_id").alias("source"),
        "name",
    )


def early_event_features(tables: Tables) -> DataFrame:
    """Build features (``traits``) for each run with events, using only its job and early events.

    Runs that failed or completed after those events also have a ``label`` and ``ended_at``.
    """
    event_type = F.col("event_type")
    outcome = F.col("outcome")
    terminal_arrival = F.when(is_terminal_event(event_type), F.col("arrival"))
    label = recode(event_type, {"JOB_COMPLETED": 0, "JOB_FAILED": 1})
    indicators = {
        "failed_task": outcome == "failed",
        "unreachable_host": (outcome == "unreachable")
        | (event_type == "HOST_UNREACHABLE"),
        "tolerated_failure": (event_type == "TASK_FAILED") & outcome.isNull(),
    }
    is_early = F.col("seq") <= EARLY_EVENTS
    event_features = matching_condition_names(
        {name: F.col(name) for name in indicators}
    )
    job_features = linear.traits(template=F.col("template"), source=F.col("source"))
    return (
        views.get_distinct_events(tables)
        .groupBy(F.col("execution_run_id").alias("id"))
        .agg(
            F.min_by(label, terminal_arrival).alias("label"),
            F.min_by("seq", terminal_arrival).alias("ending_seq"),
            F.min_by("ts", terminal_arrival).alias("ended_at"),
            *(
                F.bool_or(is_early & condition).alias(name)
                for name, condition in indicators.items()
            ),
        )
        .join(tables.runs, "id")
        .join(_job_attributes(tables), "unified_job_id", "left")
        .select(
            F.col("id").alias("execution_run_id"),
            F.when(F.col("ending_seq") > EARLY_EVENTS, F.col("label")).alias("label"),
            "ended_at",
            F.concat(job_features, event_features).alias("traits"),
        )
    )


def run_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    holdout_from: datetime = defaults.STREAM_HOLDOUT_FROM,
) -> DataFrame:
    """Train a failure classifier on each run's job and first ten events; score the holdout set."""
    output_dir = f"{resolve_output_dir(spark, output)}/run_failure_model"
    examples = materialize(
        early_event_features(Tables(spark, data_dir)).dropna(subset="label")
    )
    is_holdout = F.col("ended_at") >= as_timestamp(holdout_from)
    model = linear.fit_classifier(examples.filter(~is_holdout), penalty=2.0)
    scored = linear.save_and_reload(model, output_dir).transform(
        examples.filter(is_holdout)
    )
    predictions = write_table(
        scored.select("execution_run_id", "label", linear.positive_probability()),
        output_dir,
        "predictions",
    )
    linear.report_metrics(spark, linear.evaluate_classifier(predictions), output_dir)
    return predictions


def run_duration_features(tables: Tables) -> DataFrame:
    """Build features (``traits``) for each stored run, using only its job attributes.

    Successful runs also have ``actual_seconds``. Durations vary multiplicatively, so the ``label``
    and the model's predictions are in log seconds.
    """
    template = F.col("template")
    duration = seconds_between("started_at", "finished_at")
    actual_seconds = F.when((F.col("state") == "successful") & (duration > 0), duration)
    # Jobs without a template, such as syncs and ad hoc commands, are categorized by name.
    job_kind = F.when(
        template.isNull(), F.substring_index(message_signature(F.col("name")), " ", 1)
    )
    return tables.runs.join(_job_attributes(tables), "unified_job_id", "left").select(
        "id",
        "started_at",
        actual_seconds.alias("actual_seconds"),
        F.log(actual_seconds).alias("label"),
        linear.traits(template=template, kind=job_kind).alias("traits"),
    )


def run_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    holdout_from: datetime = defaults.HISTORY_HOLDOUT_FROM,
) -> DataFrame:
    """Train a run duration regressor for planning and timeouts; score the holdout set."""
    output_dir = f"{resolve_output_dir(spark, output)}/run_duration_model"
    examples = materialize(
        run_duration_features(Tables(spark, data_dir)).dropna(subset="label")
    )
    is_holdout = F.col("started_at") >= as_timestamp(holdout_from)
    training = examples.filter(~is_holdout)
    model = linear.fit_regressor(training, penalty=0.2, prior_labels=PRIOR_LOG_SECONDS)
    scored = linear.save_and_reload(model, output_dir).transform(
        examples.filter(is_holdout)
    )
    predictions = write_table(
        scored.select(
            "id", "actual_seconds", F.exp("prediction").alias("predicted_seconds")
        ),
        output_dir,
        "predictions",
    )

    log_actual = F.log("actual_seconds")
    training_median = training.agg(F.percentile_approx("label", 0.5)).scalar()
    metrics = predictions.agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(F.log("predicted_seconds") - log_actual)).alias(
            "mean_absolute_log_error"
        ),
        F.avg(F.abs(training_median - log_actual)).alias("error_of_training_median"),
    )
    linear.report_metrics(spark, metrics.first().asDict(), output_dir)
    return predictions

"""Predict which deliveries will fail."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import defaults
from runledger.functions.text import recode
from runledger.functions.times import as_timestamp
from runledger.models import linear
from runledger.sources.files import resolve_output_dir, write_table
from runledger.sources.tables import Tables

# Only use columns that are set when a delivery is enqueued, to avoid label leakage.
ENQUEUE_TIME_FEATURES = (
    "notification_template_id",
    "target_name",
    "target_type",
    "organization_id",
    "subject_kind",
    "max_attempts",
)


def delivery_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    holdout_from: datetime = defaults.HISTORY_HOLDOUT_FROM,
) -> DataFrame:
    """Train a failure classifier on completed deliveries, and score holdout and unlabelled ones."""
    model_dir = f"{resolve_output_dir(spark, output)}/delivery_failure_model"
    first_attempt_at = F.col("first_attempt_at")
    failure_label = recode(F.col("status"), {"delivered": 0, "failed": 1})
    deliveries = Tables(spark, data_dir).deliveries.select(
        "id",
        first_attempt_at,
        F.when(first_attempt_at.isNotNull(), failure_label).alias("label"),
        linear.traits(**{name: F.col(name) for name in ENQUEUE_TIME_FEATURES}).alias(
            "traits"
        ),
    )
    is_training = F.col("label").isNotNull() & (
        first_attempt_at < as_timestamp(holdout_from)
    )
    model = linear.fit_classifier(deliveries.filter(is_training), penalty=2.0)
    scored = linear.save_and_reload(model, model_dir).transform(
        deliveries.filter(~is_training)
    )
    predictions = write_table(
        scored.select("id", "label", linear.positive_probability()),
        model_dir,
        "predictions",
    )
    linear.report_metrics(spark, linear.evaluate_classifier(predictions), model_dir)
    return predictions

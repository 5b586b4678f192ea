"""Event volume forecasting."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger import defaults
from runledger.functions.times import HOUR, bucket_start, time_bucket, utc_date
from runledger.models.linear import report_metrics
from runledger.operators.joins import join_counts
from runledger.plans import views
from runledger.sources.files import resolve_output_dir, write_table
from runledger.sources.tables import Tables

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def seasonal_forecast(hourly_volumes: DataFrame) -> DataFrame:
    """Add ``predicted_events`` to a time series of ``hour_start`` and ``known`` volumes.

    ``known`` is null over the forecast horizon. The baseline is the median volume per hour of day,
    computed separately for weekdays and weekends, and is scaled by a day-of-week factor. Medians
    make the forecast robust to outliers such as the occasional fleet-wide run.
    """
    weekday = F.weekday(utc_date("hour_start"))
    hour_of_day = F.pmod(time_bucket("hour_start", HOUR), F.lit(HOURS_PER_DAY))
    seasonal_window = Window.partitionBy(weekday >= 5, hour_of_day)
    baseline = F.col("usual")
    observed = F.col("known")
    day_factor = F.median(F.try_divide(observed, baseline)).over(
        Window.partitionBy(weekday)
    )
    return (
        hourly_volumes.withColumn("usual", F.median(observed).over(seasonal_window))
        .withColumn(
            "predicted_events", F.coalesce(baseline * day_factor, baseline, F.lit(0.0))
        )
        .drop("usual")
    )


def event_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: date = defaults.PERIOD_FIRST_DAY,
    forecast_from: datetime = defaults.STREAM_HOLDOUT_FROM,
    hours_ahead: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Forecast hourly event volume (one week by default) and return it alongside the actuals."""
    output_dir = f"{resolve_output_dir(spark, output)}/event_volume_forecast"
    first_hour, first_forecast_hour = (
        int(dt.timestamp()) // HOUR
        for dt in (datetime.combine(first_day, time(), timezone.utc), forecast_from)
    )
    calendar = spark.range(first_hour, first_forecast_hour + hours_ahead).toDF("hour")
    event_counts = (
        views.get_distinct_events(Tables(spark, data_dir))
        .groupBy(time_bucket("received_at", HOUR).alias("hour"))
        .agg(F.count("*").alias("actual_events"))
    )
    actual = F.col("actual_events")
    is_forecast = F.col("hour") >= first_forecast_hour
    hourly_volumes = join_counts(calendar, "hour", event_counts).withColumns(
        {
            "hour_start": bucket_start(F.col("hour"), HOUR),
            "known": F.when(~is_forecast, actual),
        }
    )
    fitted = write_table(seasonal_forecast(hourly_volumes), output_dir, "hours")

    training_mean = fitted.agg(F.avg("known")).scalar()
    metrics = fitted.filter(is_forecast).agg(
        F.avg(F.abs(F.col("predicted_events") - actual)).alias("mean_absolute_error"),
        F.avg(F.abs(training_mean - actual)).alias("error_of_training_mean"),
    )
    report_metrics(spark, metrics.first().asDict(), output_dir)
    return fitted.filter(is_forecast).select("hour_start", actual, "predicted_events")

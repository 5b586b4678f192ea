"""Evaluate models against simple baselines on held-out data and with too little training data."""

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from runledger.functions.times import DAY
from runledger.models.deliveries import delivery_failure_model
from runledger.models.examples_sql import (
    HELD_OUT_DURATIONS,
    HELD_OUT_RUN_LABELS,
    HOST_PROFILES,
    HOURLY_VOLUMES,
    SCORED_DELIVERIES,
    TRAINING_DURATIONS,
)
from runledger.models.hosts import host_behavior_clusters
from runledger.models.patterns import output_pattern_mining
from runledger.models.runs import run_duration_model, run_failure_model
from runledger.models.volume import event_volume_forecast
from tests.support.compare import (
    assert_matches_sql,
    collect_records,
    run_sql,
    collect_tuples,
)
from tests.support.rows import at, make_delivery, event, run, write_tables


def area_under_roc(predictions_df) -> float:
    rows = collect_tuples(predictions_df, "label", "probability")
    assert all(0 <= probability <= 1 for _, probability in rows)
    positives, negatives = (
        np.array([p for label, p in rows if label == target]) for target in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def read_quality_metrics(spark, model_dir: str) -> dict[str, float]:
    return dict(collect_tuples(spark.read.parquet(f"{model_dir}/quality.parquet")))


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_run_failure_model_meets_min_auc_using_early_events(
    request, spark, tables, output
):
    data_dir = request.getfixturevalue(tables)
    predictions_df = run_failure_model(spark, data_dir, output=output)
    assert_matches_sql(
        predictions_df.drop("probability"), data_dir, HELD_OUT_RUN_LABELS
    )
    auc = area_under_roc(predictions_df)
    assert auc >= 0.65
    metrics = read_quality_metrics(spark, f"{output}/run_failure_model")
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert PipelineModel.load(f"{output}/run_failure_model/model").stages


@pytest.mark.parametrize("tables, share", [("medium_dir", 0.9), ("large_dir", 0.7)])
def test_run_duration_model_beats_median_baseline(
    request, spark, tables, share, output
):
    data_dir = request.getfixturevalue(tables)
    predictions_df = run_duration_model(spark, data_dir, output=output)
    assert_matches_sql(
        predictions_df.drop("predicted_seconds"), data_dir, HELD_OUT_DURATIONS
    )
    training_data = run_sql(data_dir, TRAINING_DURATIONS)
    actual, predicted = np.log(
        collect_tuples(predictions_df, "actual_seconds", "predicted_seconds")
    ).T
    log_mae = np.abs(predicted - actual).mean()
    assert (
        log_mae
        <= share
        * np.abs(np.log(np.median(training_data["actual_seconds"])) - actual).mean()
    )
    metrics = read_quality_metrics(spark, f"{output}/run_duration_model")
    assert metrics["mean_absolute_log_error"] == pytest.approx(log_mae)


@pytest.mark.parametrize("tables, least", [("medium_dir", 0.55), ("large_dir", 0.65)])
def test_delivery_failure_model_meets_min_auc_using_enqueue_time_features(
    request, spark, tables, least
):
    data_dir = request.getfixturevalue(tables)
    predictions_df = delivery_failure_model(spark, data_dir)
    assert_matches_sql(predictions_df.drop("probability"), data_dir, SCORED_DELIVERIES)
    assert area_under_roc(predictions_df) >= least


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_host_clusters_explain_most_variance(request, spark, tables, output):
    data_dir = request.getfixturevalue(tables)
    assignments = collect_tuples(host_behavior_clusters(spark, data_dir, output=output))
    hosts = collect_tuples(run_sql(data_dir, HOST_PROFILES))
    assert [row[:2] for row in assignments] == [row[:2] for row in hosts]
    features = np.array([row[2:] for row in hosts])
    cluster_ids = np.array([r[2] for r in assignments])
    clusters = [features[cluster_ids == n] for n in range(4)]
    inertia = sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
    assert inertia <= 0.5 * len(features) * features.var(axis=0).sum()
    summary = collect_tuples(spark.read.parquet(f"{output}/host_clusters.parquet"))
    assert np.allclose(
        summary, [(n, len(c), *c.mean(axis=0)) for n, c in enumerate(clusters)]
    )


def test_volume_forecast_beats_mean_baseline(spark, large_dir, output):
    forecast = collect_tuples(event_volume_forecast(spark, large_dir, output=output))
    volumes = dict(collect_tuples(run_sql(large_dir, HOURLY_VOLUMES)))
    hourly_series = [
        (at(n * 3600), volumes.get(at(n * 3600), 0)) for n in range(28 * 24)
    ]
    assert [row[:2] for row in forecast] == hourly_series[-168:]
    actual, predicted = np.array([row[1:] for row in forecast]).T
    mae = np.abs(predicted - actual).mean()
    assert (
        mae
        <= 0.75
        * np.abs(
            np.mean([volume for _, volume in hourly_series[:-168]]) - actual
        ).mean()
    )
    metrics = read_quality_metrics(spark, f"{output}/event_volume_forecast")
    assert metrics["mean_absolute_error"] == pytest.approx(mae)


def test_models_score_rows_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        job_event_stream=[
            event(1, 11, "JOB_FAILED", ts=at(25 * DAY), received_at=at(25 * DAY))
        ],
        execution_runs=[run(state="successful", started_at=at(0), finished_at=at(9))],
        notification_deliveries=[make_delivery(notification_template_id=None)],
    )
    for model in (run_failure_model, delivery_failure_model):
        assert collect_tuples(model(spark, data_dir), "probability") == [
            (pytest.approx(0.5),)
        ]
    [(predicted,)] = collect_tuples(
        run_duration_model(spark, data_dir), "predicted_seconds"
    )
    assert 0 < predicted < math.inf
    assert (
        collect_tuples(event_volume_forecast(spark, data_dir), "predicted_events")
        == [(0.0,)] * 168
    )
    assert collect_tuples(host_behavior_clusters(spark, data_dir)) == []
    assert collect_tuples(output_pattern_mining(spark, data_dir)) == []


def test_pattern_mining_recovers_and_flags_synthetic_patterns(spark, tmp_path):
    # The task output below is synthetic.
    steady = "copied <*> files to <*>"
    surging = "lock held by <*> for <*> s"
    new = "磁盘 <*> 已满 (<*>)"
    constant = "all done"
    days_by_pattern = {
        steady: list(range(28)) * 20,
        surging: list(range(28)) * 2 + [12] * 60,
        new: [24, 25, 26] * 4,
        constant: list(range(28)) * 5,
        "---": list(range(28)),
    }
    rng, events = random.Random(0), []
    for pattern, days in days_by_pattern.items():
        for day in days:
            values = [rng.randint(0, 9999), f"node{rng.randint(0, 999)}"]
            text = pattern.replace("<*>", "{}").format(*values)
            snippet = f"\x1b[31m{text}\x1b[0m\r\n\n  {text} "
            seq = len(events)
            events.append(event(seq, seq, "TASK_OK", stdout_snippet=snippet))
            events[-1]["received_at"] = at(day * DAY)

    patterns_df = output_pattern_mining(
        spark, write_tables(tmp_path, job_event_stream=events * 2)
    )
    stats_by_pattern = {row["pattern"]: row for row in collect_records(patterns_df)}
    assert {pattern: row["lines"] for pattern, row in stats_by_pattern.items()} == {
        pattern: 2 * len(days) for pattern, days in days_by_pattern.items()
    }
    assert [pattern for pattern, row in stats_by_pattern.items() if row["is_new"]] == [
        new
    ]
    assert [
        pattern for pattern, row in stats_by_pattern.items() if row["is_surging"]
    ] == [surging]
    assert stats_by_pattern[surging]["peak_day"] == at(12 * DAY).date()

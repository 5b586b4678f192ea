"""Collect Spark workload metrics during a test from a temporary event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    largest_result: int = 0
    peak_memory: int = 0


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield workload metrics that are populated when the `with` block exits."""
    workload = WorkloadMetrics()
    with TemporaryDirectory() as folder:
        with _capture_event_log(spark, Path(folder)):
            yield workload
        for event in map(json.loads, Path(folder, "events").read_bytes().splitlines()):
            workload.jobs += event["Event"] == "SparkListenerJobStart"
            if metrics := event.get("Task Metrics"):
                workload.rows_read += metrics["Input Metrics"]["Records Read"]
                workload.rows_shuffled += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                workload.bytes_shuffled += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                workload.largest_result = max(
                    workload.largest_result, metrics["Result Size"]
                )
                workload.peak_memory = max(
                    workload.peak_memory, metrics["Peak Execution Memory"]
                )

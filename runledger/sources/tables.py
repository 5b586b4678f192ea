"""Schemas and readers for an installation's input tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from runledger import schemas
from runledger.sources import files

INPUT_SCHEMAS = {
    "job_event_stream": schemas.EVENT_MESSAGES,
    "log_chunk_stream": schemas.CHUNK_MESSAGES,
    "execution_runs": schemas.RUNS,
    "unified_jobs": schemas.JOBS,
    "job_templates": schemas.TEMPLATES,
    "hosts": schemas.HOSTS,
    "inventory_sources": schemas.INVENTORY_SOURCES,
    "notification_templates": schemas.TARGETS,
    "notification_policies": schemas.POLICIES,
    "notification_deliveries": schemas.DELIVERIES,
    "notification_delivery_attempts": schemas.ATTEMPTS,
    "send_results": schemas.SEND_RESULTS,
    "job_event_archive": schemas.EXPORTED_EVENT_LOG,
}

# Optional tables that exist only after events have been projected, by this or a legacy system.
HISTORY_SCHEMAS = {
    "job_events": schemas.STORED_EVENT_LOG,
    "job_host_summaries": schemas.HOST_SUMMARIES,
    "job_output_chunks": schemas.CHUNK_INDEX,
}


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The ``{name}`` table.")


@dataclass(frozen=True)
class Tables:
    """Reads ``<data_dir>/<table>.parquet``, a file or a directory, with its declared schema.

    File listings are refreshed on every access, so a long-running job sees newly registered runs
    and changed policies in its next batch.
    """

    spark: SparkSession
    data_dir: str

    event_stream = _table_property("job_event_stream")
    chunk_stream = _table_property("log_chunk_stream")
    runs = _table_property("execution_runs")
    jobs = _table_property("unified_jobs")
    templates = _table_property("job_templates")
    hosts = _table_property("hosts")
    inventory_sources = _table_property("inventory_sources")
    targets = _table_property("notification_templates")
    policies = _table_property("notification_policies")
    deliveries = _table_property("notification_deliveries")
    attempts = _table_property("notification_delivery_attempts")
    send_results = _table_property("send_results")
    exported_log = _table_property("job_event_archive")

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path(name))

    def version(self, name: str) -> str:
        """Return a fingerprint that changes with the table's files, without running a Spark job."""
        return files.version(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema. Columns missing from its files are null."""
        schema = (INPUT_SCHEMAS | HISTORY_SCHEMAS)[name]
        return self.spark.read.schema(schema).parquet(self.path(name))

    def history(self, name: str) -> Callable[[], DataFrame] | None:
        """Return a function that reads a history table, or ``None`` if the table does not exist."""
        return partial(self.read, name) if self.has(name) else None

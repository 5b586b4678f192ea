"""A single interface to all the tables stored under one output directory."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.clocks import Clock
from runledger.functions.deliveries import run_id_from_occurrence
from runledger.operators.joins import join_counts
from runledger.plans.chunks import CHUNK_INDEX, ChunkIndex
from runledger.plans.incremental import read_held_messages
from runledger.plans.ledger import ATTEMPTS, DELIVERIES, DeliveryLedger
from runledger.plans.projection import EVENT_LOG, OUTBOX, Projection
from runledger.plans.working_set import HOST_SUMMARIES, JOBS, RUNS
from runledger.session import run_concurrently, create_small_dataframe
from runledger.sources.files import write_table
from runledger.sources.tables import INPUT_SCHEMAS, Tables
from runledger.vocabulary import MAX_ATTEMPTS

# Read-only input tables, followed by the input tables whose rows are consumed once applied.
CONFIG_TABLES = (
    "job_templates",
    "hosts",
    "inventory_sources",
    "notification_policies",
    "notification_templates",
)
APPLIED_INPUT_TABLES = ("log_chunk_stream", "send_results")


class Warehouse:
    """The projection, the chunk index, and the delivery ledger for the projection's outbox."""

    def __init__(
        self,
        tables: Tables,
        output: str,
        clock: Clock | None = None,
        max_attempts: int = MAX_ATTEMPTS,
    ):
        self.tables = tables
        self.projection = Projection(tables, output, clock, max_attempts=max_attempts)
        self.chunk_index = ChunkIndex(tables, output)
        self.ledger = DeliveryLedger(tables, output, [self.projection.queued_loads])

    def run_overview(self) -> DataFrame:
        """Return each run's state and its counts of events, chunks and delivered notifications.

        Only notifications that this warehouse both enqueued and delivered are counted.
        """
        delivered_counts = (
            self.ledger.store.read(DELIVERIES)
            .filter(F.col("status") == "delivered")
            .join(self.projection.store.read(OUTBOX), "idempotency_key", "left_semi")
            .groupBy(run_id_from_occurrence(F.col("occurrence_id")).alias("run"))
            .agg(F.count("*").alias("notices_delivered"))
        )
        return join_counts(
            self.projection.runs().select("id", "state"),
            "id",
            self.projection.events_per_run(),
            self.chunk_index.chunks_per_run(),
            delivered_counts,
        )

    def export(self, destination: str) -> None:
        """Export the current state as a new data directory of plain Parquet tables.

        Reports, retention and external tools can read the export, and it can seed a new warehouse.
        Its event stream contains the buffered messages whose run is still unknown.
        """
        spark = self.tables.spark
        projection_snapshot = self.projection.store.snapshot()
        ledger_snapshot = self.ledger.store.snapshot()
        export_tables = {
            **{name: self.tables.read(name) for name in CONFIG_TABLES},
            **{
                name: create_small_dataframe(spark, [], INPUT_SCHEMAS[name])
                for name in APPLIED_INPUT_TABLES
            },
            **{
                name: projection_snapshot.read(name)
                for name in (EVENT_LOG, HOST_SUMMARIES)
            },
            RUNS: self.projection.runs(projection_snapshot),
            JOBS: self.projection.jobs(projection_snapshot),
            DELIVERIES: self.ledger.deliveries(ledger_snapshot),
            ATTEMPTS: ledger_snapshot.read(ATTEMPTS),
            CHUNK_INDEX: self.chunk_index.store.read(CHUNK_INDEX),
            "job_event_stream": read_held_messages(projection_snapshot),
        }
        writes = (
            partial(write_table, df, destination, name)
            for name, df in export_tables.items()
        )
        run_concurrently(spark, *writes)

"""Settle deliveries using reports from workers that send notifications outside Spark."""

from pyspark.sql import DataFrame

from runledger.clocks import Clock
from runledger.operators import delivery
from runledger.plans.incremental import IncrementalJob
from runledger.plans.ledger import DELIVERIES, DeliveryLedger
from runledger.schemas import BIGINT, INT, columns
from runledger.session import run_concurrently
from runledger.sources.batches import Batch, TableSpec
from runledger.sources.tables import Tables

SETTLING_REPORTS = "settling_reports"


class ReportSettlement(IncrementalJob):
    """Settles each delivery with the lease holder's first report and records which one was used.

    Settlement releases the lease, so duplicate and later reports have no effect.
    """

    def __init__(self, tables: Tables, output: str, clock: Clock):
        reports_spec = TableSpec(columns(id=BIGINT, attempt_count=INT, arrival=BIGINT))
        self.ledger = DeliveryLedger(tables, output, settling_reports=reports_spec)
        self.clock = clock
        super().__init__(self.ledger.store)

    def take_in_waiting(self) -> None:
        self.ledger.take_in_waiting()

    def update(self, batch: Batch, df: DataFrame) -> None:
        results_df = batch.keep(
            delivery.redact_errors(delivery.deduplicate_reports(df, self.clock.now()))
        ).rows
        joined_df = delivery.with_results(batch.open_rows(DELIVERIES), results_df)
        settling_reports_df = joined_df.filter("result.attempted").select(
            "id", "attempt_count", "result.arrival"
        )
        run_concurrently(
            self.spark,
            lambda: self.ledger.record(batch, results_df),
            lambda: batch.write(SETTLING_REPORTS, settling_reports_df),
        )

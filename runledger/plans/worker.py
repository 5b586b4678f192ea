"""Delivery worker that claims due deliveries, sends them and records the results.

Claims are persisted before sending and results afterwards. Rows are therefore written exactly
once, while messages are sent at least once: if the worker crashes in between, its lease expires
and the next worker counts the attempt as used.
"""

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from runledger.clocks import Clock, SystemClock
from runledger.operators import delivery
from runledger.operators.dispatch import Sender, dispatch
from runledger.plans.ledger import DeliveryLedger
from runledger.sources.batches import WriteResult
from runledger.sources.files import computed_once
from runledger.vocabulary import LEASE_SECONDS

logger = logging.getLogger(__name__)

# Fraction of the lease time beyond one send timeout that is reserved for persisting the results.
RECORDING_LEASE_FRACTION = 1 / 3
MAX_IDLE_PASSES = 3


class LeaseTooShort(RuntimeError):
    """Raised when persisting a claim leaves too little of its lease to start any send."""


@dataclass
class DeliveryWorker:
    """Processes due deliveries, up to ``limit`` per cycle.

    A send starts only if its remaining lease covers the sender's timeout. The other deliveries
    are released without consuming an attempt, and the next cycle claims them again.
    """

    ledger: DeliveryLedger
    sender: Sender
    clock: Clock = field(default_factory=SystemClock)
    name: str = field(default_factory=lambda: str(uuid.uuid4()))
    lease_seconds: int = LEASE_SECONDS
    limit: int | None = None

    def __post_init__(self):
        if config_errors := self.sender.problems(self.lease_seconds):
            raise ValueError("cannot start: " + "; ".join(config_errors))
        self._idle_passes = 0

    def claim(self) -> WriteResult:
        """Lease due deliveries without sending them."""
        claimed = self.ledger.claim(
            self.name, self.clock.time_for, self.lease_seconds, self.limit
        )
        logger.info("worker %s took %d deliveries", self.name, claimed.count)
        return claimed

    def send(self, claimed: WriteResult) -> DataFrame:
        """Return a lazy DataFrame of raw send results for the leased deliveries.

        Every evaluation sends the messages again, so write it only once.
        """
        requests = delivery.with_targets(
            delivery.build_send_requests(claimed.rows), self.ledger.tables.targets
        )
        reserved_seconds = RECORDING_LEASE_FRACTION * (
            self.lease_seconds - self.sender.timeout_seconds
        )
        sendable = requests.filter("target_available")
        send_results = dispatch(
            sendable, self.sender, claimed.count, self.clock, reserved_seconds
        )
        return send_results.unionByName(delivery.unsendable_results(requests))

    def record(self, results: DataFrame) -> None:
        """Log and apply materialized ``send`` results for deliveries this worker still leases."""
        finished = results.withColumn(
            "finished_at", self.clock.time_for(F.col("started_at"))
        )
        with self.ledger.store.batch() as batch:
            self.ledger.record(batch, finished)

    def run_cycle(self) -> int:
        """Run one claim, send and record cycle, and return the number of deliveries attempted."""
        claimed, observation = self.claim(), Observation()
        if not claimed.count:
            return 0
        released_count = F.count_if(~F.col("attempted")).alias("given_back")
        with computed_once(
            self.send(claimed).observe(observation, released_count)
        ) as results:
            self.record(results)
        attempted_count = claimed.count - observation.get["given_back"]
        self._idle_passes = 0 if attempted_count else self._idle_passes + 1
        if self._idle_passes >= MAX_IDLE_PASSES:
            raise LeaseTooShort(
                f"no send could start within a lease of {self.lease_seconds} s"
            )
        return attempted_count

    def drain(self) -> None:
        """Run cycles until nothing will become due, waiting for backoff and other workers' leases."""
        while (
            due_at := self.ledger.next_due_at()
        ) is not None and self.clock.wait_until(due_at):
            self.run_cycle()

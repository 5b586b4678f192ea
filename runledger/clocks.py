"""Clock implementations for jobs that depend on the current time."""

import time
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.times import as_timestamp


class Clock(ABC):
    """Source of the current time. Sender tasks get a copy to check their remaining lease time."""

    @abstractmethod
    def now(self) -> datetime:
        """Return the current time."""

    @abstractmethod
    def wait_until(self, target_time: datetime) -> bool:
        """Block until ``target_time`` and return True, or return False if it is unreachable."""

    def time_for(self, ready_at: Column) -> Column:
        """Return the processing time for a row that becomes ready at ``ready_at``."""
        return as_timestamp(self.now())


class SystemClock(Clock):
    """Clock backed by the system wall clock."""

    def now(self) -> datetime:
        return datetime.now(timezone.utc)

    def wait_until(self, target_time: datetime) -> bool:
        time.sleep(max(0.0, (target_time - self.now()).total_seconds()))
        return True


@dataclass(frozen=True)
class FixedClock(Clock):
    """Clock frozen at a fixed timestamp, for backfills and reproducible results."""

    at: datetime

    def now(self) -> datetime:
        return self.at

    def wait_until(self, target_time: datetime) -> bool:
        return target_time <= self.at


class DryRunClock(FixedClock):
    """Clock that never blocks: each row is processed at the later of its ready time and ``at``."""

    def wait_until(self, target_time: datetime) -> bool:
        return True

    def time_for(self, ready_at: Column) -> Column:
        return F.greatest(ready_at, as_timestamp(self.at))

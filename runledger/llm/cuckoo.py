"""Cuckoo filters over 64-bit keys, stored as a table with one filter per key shard.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (CoNEXT 2014). A filter has no false
negatives and a false positive rate of about 1 in 10,000.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.session import ship_package, create_small_dataframe
from runledger.sources.files import materialize

SLOTS_PER_BUCKET = 4
MAX_LOAD_FACTOR = 0.95
MAX_EVICTIONS = 500

_FILTER_SCHEMA = "shard int, slots binary"
_RESULT_SCHEMA = f"{_FILTER_SCHEMA}, hits array<struct<key:bigint,added:boolean>>"


class FilterFullError(Exception):
    """Raised when the keys do not fit. The filter has lost entries and must be rebuilt."""


class CuckooFilter:
    """A cuckoo filter of 16-bit fingerprints, each stored in one of two candidate buckets.

    0 denotes an empty slot. Every operation takes an array of keys and returns a boolean hit mask.
    """

    def __init__(self, slots: bytes):
        self.slots = np.frombuffer(slots, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def with_room(cls, num_keys: int) -> "CuckooFilter":
        """Create an empty filter sized for a load factor of 3/8 to 3/4 with ``num_keys`` keys."""
        return cls(bytes(2 * SLOTS_PER_BUCKET << (num_keys // 3).bit_length()))

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((keys >> 32) % 0xFFFF + 1).astype(np.uint16), keys & (
            len(self.slots) - 1
        )

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints.astype(np.int64) * 0x5BD1E995 >> 8)) & (
            len(self.slots) - 1
        )

    def _holds(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return self.slots[buckets] == fingerprints[:, None]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership."""
        fingerprints, buckets = self._locate(keys)
        matches = self._holds(fingerprints, buckets) | self._holds(
            fingerprints, self._other(fingerprints, buckets)
        )
        return matches.any(axis=1)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Insert keys known to be new, placing one pending fingerprint per bucket per iteration."""
        if np.count_nonzero(self.slots) + len(keys) > MAX_LOAD_FACTOR * self.slots.size:
            raise FilterFullError
        (fingerprints, buckets), rng = self._locate(keys), np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(fingerprints):
                return np.zeros(len(keys), bool)
            targets, first_idx = np.unique(buckets, return_index=True)
            is_free = self.slots[targets] == 0
            victim = rng.integers(SLOTS_PER_BUCKET, size=len(targets))
            slot = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victim)
            fingerprints[first_idx], self.slots[targets, slot] = (
                self.slots[targets, slot],
                fingerprints[first_idx],
            )
            buckets[first_idx] = self._other(fingerprints[first_idx], targets)
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
        raise FilterFullError

    def add_missing(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key and insert it on a miss, so that later duplicates are hits."""
        hits = np.ones(len(keys), bool)
        pending = np.arange(len(keys))
        while len(pending := pending[~self.contains(keys[pending])]):
            _, first_idx = np.unique(self._locate(keys[pending])[1], return_index=True)
            self.add(keys[pending[first_idx]])
            hits[pending[first_idx]] = False
        return hits

    def remove(self, keys: np.ndarray) -> np.ndarray:
        """Delete distinct keys that are known to have been inserted."""
        fingerprints, buckets = self._locate(keys)
        while len(fingerprints):
            in_bucket = self._holds(fingerprints, buckets).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(fingerprints, buckets))
            targets, first_idx = np.unique(buckets, return_index=True)
            matches = self._holds(fingerprints[first_idx], targets)
            if not matches.any(axis=1).all():
                raise KeyError("a key to remove is not in the filter")
            self.slots[targets, matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, first_idx)
            buckets = np.delete(buckets, first_idx)
        return np.zeros(len(keys), bool)


Operation = Callable[[CuckooFilter, np.ndarray], np.ndarray]


def _apply_operation(
    operation: Operation, slots: bytes | None, keys: np.ndarray, stored: np.ndarray
):
    """Apply an operation to one shard and return its new slots (``None`` on overflow) and hits.

    Without ``slots``, build a filter from ``stored``, doubling its size until the operation fits.
    """
    for attempt in count():
        capacity = (len(stored) + len(keys)) << attempt
        cuckoo = CuckooFilter(slots) if slots else CuckooFilter.with_room(capacity)
        try:
            cuckoo.add(stored)
            hits = operation(cuckoo, keys)
            return cuckoo.slots.tobytes(), hits
        except FilterFullError:
            if slots:
                return None, np.zeros(len(keys), bool)


@dataclass(frozen=True)
class FilterTable:
    """A table of sharded cuckoo filters, with columns ``shard`` and ``slots``.

    Keys are shuffled to their shard's filter; filters are never broadcast to the keys.
    """

    filters: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, num_shards: int) -> "FilterTable":
        """Create an empty filter table."""
        return cls(
            create_small_dataframe(spark, [], StructType.fromDDL(_FILTER_SCHEMA)),
            num_shards,
        )

    def _dealt(self, keys: DataFrame, stored: bool) -> DataFrame:
        shard = F.pmod(F.xxhash64("key"), self.shards).cast("int")
        return keys.select(shard.alias("shard"), "key", F.lit(stored).alias("stored"))

    @staticmethod
    def _outcomes(
        operation: Operation, sharded_keys: DataFrame, filters: DataFrame
    ) -> DataFrame:
        def process_shard(
            shard: tuple, key_rows: pa.Table, filter_rows: pa.Table
        ) -> pa.Table:
            key_rows = key_rows.sort_by("key")
            keys = key_rows["key"].to_numpy()
            is_stored = key_rows["stored"].to_numpy()
            slots = filter_rows["slots"][0].as_py() if filter_rows.num_rows else None
            slots, is_hit = _apply_operation(
                operation, slots, input_keys := keys[~is_stored], keys[is_stored]
            )
            hit_keys = np.unique(input_keys[is_hit])
            hits = pc.make_struct(
                hit_keys,
                np.isin(hit_keys, input_keys[~is_hit]),
                field_names=["key", "added"],
            )
            return pa.table(
                {
                    "shard": pa.array(shard),
                    "slots": pa.array([slots], pa.binary()),
                    "hits": pa.ListArray.from_arrays([0, len(hits)], hits),
                }
            )

        ship_package(sharded_keys.sparkSession)
        cogrouped = sharded_keys.groupBy("shard").cogroup(filters.groupBy("shard"))
        return materialize(cogrouped.applyInArrow(process_shard, _RESULT_SCHEMA))

    def apply(
        self, operation: Operation, keys: DataFrame, stored: DataFrame
    ) -> tuple["FilterTable", DataFrame]:
        """Apply a ``CuckooFilter`` method to the ``key`` column and return the new table and hits.

        The hits have one row per ``key``, with ``added`` set if this call also inserted that key.
        ``stored`` lists the keys currently in the table. It is read only to rebuild overflowed
        filters with a larger capacity.
        """
        sharded_keys = self._dealt(keys, stored=False)
        results = self._outcomes(operation, sharded_keys, self.filters)
        overflowed = results.filter(F.col("slots").isNull()).select("shard")
        if not overflowed.isEmpty():
            # Safe to broadcast: at most one integer per shard.
            stored_keys, retry_keys = (
                df.join(F.broadcast(overflowed), "shard", "left_semi")
                for df in (self._dealt(stored, stored=True), sharded_keys)
            )
            resized = self._outcomes(
                operation,
                stored_keys.distinct().union(retry_keys),
                self.filters.limit(0),
            )
            results = results.filter(F.col("slots").isNotNull()).union(resized)
        return replace(self, filters=results.drop("hits")), results.select(
            F.inline("hits")
        )

"""Exact deduplication against a document index that supports inserts and deletes.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. The digest of each incoming text is checked against a cuckoo filter. A miss guarantees that
the text is new. A hit may be a false positive, so those texts are compared in full, with each other
and with the stored contents in their digest's bucket.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.llm.corpus import WHITE_SPACE, coalesce_empty
from runledger.llm.cuckoo import CuckooFilter, FilterTable
from runledger.operators.dedup import first_per_key
from runledger.operators.joins import join_salted, shuffle_partitions
from runledger.session import create_small_dataframe
from runledger.sources.files import materialize

CONTENT_BUCKETS = 256
KEYS_PER_FILTER = 2_000_000

# Maximum number of candidate duplicate IDs to broadcast when fetching texts; more are shuffled.
MOST_BROADCAST_IDS = 2_000_000

_MEMBER_SCHEMA = (
    "doc_id bigint, length int, digest binary, key bigint, content_id bigint"
)
_CONTENT_SCHEMA = "key bigint, content_id bigint, content string, bucket int"


def sha256(content: Column) -> Column:
    """Compute the binary SHA-256 digest. This is the default digest function for an index."""
    return F.unhex(F.sha2(content, 256))


def _bucket() -> Column:
    return F.pmod("key", CONTENT_BUCKETS).cast("int").alias("bucket")


def _cap_key_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cap each key at two copies per batch before the shuffle; two suffice to detect duplicates."""
    for batch in batches:
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        yield pa.record_batch({"key": np.repeat(keys, np.minimum(counts, 2))})


@dataclass(frozen=True)
class DedupIndex:
    """An immutable deduplication index of documents. Every update returns a new index.

    ``members`` has one narrow row per document. ``contents`` has one row per distinct text,
    identified by ``key`` (a 64-bit hash of its digest) and ``content_id``. ``filters`` holds each
    indexed key once. Until the index is saved, contents are read from the inserted DataFrames.
    """

    members: DataFrame
    contents: DataFrame
    filters: FilterTable
    digest_of: Callable[[Column], Column] = sha256

    @classmethod
    def empty(cls, spark: SparkSession, digest_of=sha256) -> "DedupIndex":
        """Create an empty index."""
        tables = (
            create_small_dataframe(spark, [], StructType.fromDDL(ddl))
            for ddl in (_MEMBER_SCHEMA, _CONTENT_SCHEMA)
        )
        return cls(*tables, FilterTable.empty(spark, 1), digest_of)

    @classmethod
    def load(
        cls, spark: SparkSession, index_dir: str, digest_of=sha256
    ) -> "DedupIndex":
        """Load an index written by ``save``."""
        filters = spark.read.parquet(f"{index_dir}/filters")
        num_shards = filters.agg(F.max("shards")).first()[0] or 1
        return cls(
            spark.read.schema(_MEMBER_SCHEMA).parquet(f"{index_dir}/members"),
            spark.read.schema(_CONTENT_SCHEMA).parquet(f"{index_dir}/contents"),
            FilterTable(filters.drop("shards"), num_shards),
            digest_of,
        )

    def save(self, index_dir: str) -> None:
        """Write the index to a new directory, with contents partitioned by bucket, sorted by key."""
        self.members.write.parquet(f"{index_dir}/members")
        contents = self.contents.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "key"
        )
        contents.write.partitionBy("bucket").parquet(f"{index_dir}/contents")
        filters = self.filters.filters.withColumn("shards", F.lit(self.filters.shards))
        filters.write.parquet(f"{index_dir}/filters")

    def _digested(self, documents: DataFrame) -> DataFrame:
        text = coalesce_empty("text")
        return (
            documents.select(
                F.col("doc_id").cast("bigint"),
                F.length(text).alias("length"),
                F.regexp_replace(text, WHITE_SPACE, "").alias("content"),
            )
            .withColumn("digest", self.digest_of(F.col("content")))
            .withColumn("key", F.xxhash64("digest"))
        )

    def _fetched(self, documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
        texts = documents.select("doc_id", "text")
        return self._digested(
            texts.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        )

    def _stored_contents(self, hits: DataFrame) -> DataFrame:
        """Return the stored contents that may match the filter hits, reading only their buckets."""
        candidate_keys = hits.filter(~F.col("added")).select("key", _bucket())
        buckets = [
            row.bucket for row in candidate_keys.select("bucket").distinct().collect()
        ]
        contents = self.contents.filter(F.col("bucket").isin(buckets))
        return materialize(
            contents.join(candidate_keys, ["key", "bucket"], "left_semi")
        )

    def _verified(
        self,
        documents: DataFrame,
        incoming: DataFrame,
        hits: DataFrame,
        stored: DataFrame,
    ) -> DataFrame:
        """Add ``stored_id`` (matching stored content) and ``first_id`` (lowest matching new ID)."""
        candidate_ids = materialize(
            join_salted(incoming, hits, ["key"], "doc_id").select("doc_id")
        )
        if candidate_ids.count() <= MOST_BROADCAST_IDS:
            candidate_ids = F.broadcast(candidate_ids)
        texts = materialize(
            self._fetched(documents, candidate_ids).select("key", "content", "doc_id")
        )
        variants = (
            texts.unionByName(stored, allowMissingColumns=True)
            .groupBy("key", F.col("content").alias("variant"))
            .agg(
                F.min("content_id").alias("stored_id"),
                F.min("doc_id").alias("first_id"),
            )
        )
        exact_matches = (
            join_salted(texts, variants, ["key"], "doc_id")
            .filter(F.col("content") == F.col("variant"))
            .groupBy("doc_id", "key")
            .agg(
                F.min("stored_id").alias("stored_id"),
                F.min("first_id").alias("first_id"),
            )
        )
        return incoming.join(exact_matches, ["doc_id", "key"], "left")

    def _new_contents(self, documents: DataFrame, verified: DataFrame) -> DataFrame:
        """Return one row per new text, even if rows are duplicated or an ID has multiple texts."""
        is_first = F.col("stored_id").isNull() & (
            F.col("doc_id") == F.col("content_id")
        )
        join_keys = ["doc_id", "key"]
        first_rows = self._digested(documents).join(
            verified.filter(is_first), join_keys, "left_semi"
        )
        return first_per_key(first_rows, join_keys, "length").select(
            "key", F.col("doc_id").alias("content_id"), "content", _bucket()
        )

    def _filters_for(self, num_keys: int) -> FilterTable:
        """Return the filters, resharded if ``num_keys`` would put too many keys in one task."""
        min_shards = max(
            math.ceil(num_keys / KEYS_PER_FILTER), shuffle_partitions(self.members)
        )
        if min_shards <= self.filters.shards:
            return self.filters
        resharded = FilterTable.empty(self.members.sparkSession, 2 * min_shards)
        if self.members.isEmpty():
            return resharded
        indexed_keys = self.members.select("key").distinct()
        return resharded.apply(CuckooFilter.add, indexed_keys, indexed_keys.limit(0))[0]

    def insert(self, documents: DataFrame) -> "DedupIndex":
        """Upsert rows of ``doc_id`` and ``text`` by ID, so replaying a batch is idempotent."""
        index = self.delete(documents)
        incoming = materialize(index._digested(documents).drop("content"))
        incoming_keys = incoming.select("key").mapInArrow(
            _cap_key_duplicates, "key bigint"
        )
        filters = index._filters_for(index.members.count() + incoming.count())
        filters, hits = filters.apply(
            CuckooFilter.add_missing, incoming_keys, index.members
        )
        stored = index._stored_contents(hits)
        verified = materialize(
            index._verified(documents, incoming, hits, stored).withColumn(
                "content_id", F.coalesce("stored_id", "first_id", "doc_id")
            )
        )
        members = index.members.unionByName(verified.select(index.members.columns))

        # A false positive needs its own fingerprint, or deleting the colliding key would drop it.
        false_positives = hits.filter(~F.col("added")).join(stored, "key", "left_anti")
        if not false_positives.isEmpty():
            inserted_keys = (
                members.select("key")
                .distinct()
                .join(false_positives, "key", "left_anti")
            )
            filters, _ = filters.apply(CuckooFilter.add, false_positives, inserted_keys)

        contents = index.contents.unionByName(index._new_contents(documents, verified))
        return DedupIndex(members, contents, filters, self.digest_of)

    def delete(self, documents: DataFrame) -> "DedupIndex":
        """Delete documents by ``doc_id``, along with any texts and digests left unreferenced."""
        ids = documents.select("doc_id")
        deleted = self.members.join(ids, "doc_id", "left_semi")
        if deleted.isEmpty():
            return self
        members = materialize(self.members.join(ids, "doc_id", "left_anti"))
        orphaned_keys = (
            deleted.select("key").distinct().subtract(members.select("key").distinct())
        )
        filters, _ = self.filters.apply(
            CuckooFilter.remove, orphaned_keys, self.members
        )
        join_keys = ["key", "content_id"]
        orphaned_contents = (
            deleted.select(join_keys)
            .distinct()
            .subtract(members.select(join_keys).distinct())
        )
        contents = self.contents.join(
            materialize(orphaned_contents), join_keys, "left_anti"
        )
        return replace(self, members=members, contents=contents, filters=filters)

    def lookup(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``known``, which is true if ``text`` matches an indexed document.

        The output has one row per input row. Null text is treated as empty. A row with a null ID is
        never known, consistent with ``groups``, where it matches no other document.
        """
        incoming = materialize(self._digested(documents).drop("content"))
        lookup_keys = incoming.select("key").distinct()
        _, hits = self.filters.apply(CuckooFilter.contains, lookup_keys, self.members)
        verified = self._verified(
            documents, incoming, hits, self._stored_contents(hits)
        )
        return verified.select("doc_id", F.col("stored_id").isNotNull().alias("known"))

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per indexed row.

        Each duplicate group keeps the text with the most code points, with ties broken by lowest
        ID. Repeated rows are each listed and counted. A row with a null ID matches no other
        document.
        """
        best_id = F.min(F.struct((-F.col("length")).alias("rank"), "doc_id"))["doc_id"]
        duplicate_groups = materialize(
            self.members.groupBy("key", "content_id")
            .agg(best_id.alias("best_id"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        keep_id = F.coalesce("best_id", "doc_id")
        return join_salted(
            self.members, duplicate_groups, ["key", "content_id"], "doc_id", "left"
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("copies", F.lit(1)).alias("group_size"),
            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            "digest",
        )


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return ``DedupIndex.groups`` for these documents only. Empty input yields no rows."""
    return DedupIndex.empty(documents.sparkSession).insert(documents).groups()

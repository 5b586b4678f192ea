"""Incrementally link task failures in the event stream to chunks in the log stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.times import MINUTE, time_bucket
from runledger.operators.dedup import MESSAGE_KEY, build_key_bitmaps
from runledger.operators.joins import semi_join
from runledger.operators.log_links import link_next_chunk
from runledger.plans.incremental import (
    IncrementalJob,
    define_key_table,
    filter_new_messages,
)
from runledger.schemas import BIGINT, STRING, TIMESTAMP, columns
from runledger.session import run_concurrently
from runledger.sources.batches import Batch, BatchFolder, TableSpec

EVENT_KEYS = "event_keys"
CHUNK_KEYS = "chunk_keys"
CHUNKS = "chunks"
LINKS = "links"

FAILURE_EVENT_TYPES = ("TASK_FAILED", "HOST_UNREACHABLE")
LINK_WINDOW_SECONDS = 5 * MINUTE

EVENT_COLUMNS = ("arrival", *MESSAGE_KEY, "ts", "event_type")
CHUNK_COLUMNS = ("arrival", *MESSAGE_KEY, "ts", "storage_key")

_TABLE_SPECS = {
    EVENT_KEYS: define_key_table(),
    CHUNK_KEYS: define_key_table(),
    CHUNKS: TableSpec(
        columns(
            execution_run_id=STRING,
            span=BIGINT,
            seq=BIGINT,
            ts=TIMESTAMP,
            storage_key=STRING,
        ),
        sorted_by=("execution_run_id", "span"),
    ),
    LINKS: TableSpec(
        columns(
            execution_run_id=STRING,
            span=BIGINT,
            seq=BIGINT,
            ts=TIMESTAMP,
            chunk_seq=BIGINT,
            storage_key=STRING,
        ),
        ("execution_run_id", "span", "seq"),
    ),
}


def both_streams(events: DataFrame, chunks: DataFrame) -> DataFrame:
    """Union both streams as input for ``FailureLogLinks``, so one checkpoint covers them."""
    return (
        events.select(*EVENT_COLUMNS, F.lit(False).alias("is_chunk"))
        .unionByName(
            chunks.select(*CHUNK_COLUMNS, F.lit(True).alias("is_chunk")),
            allowMissingColumns=True,
        )
        .withColumn("span", time_bucket("ts", LINK_WINDOW_SECONDS))
    )


def _get_adjacent_time_buckets(df: DataFrame, *offsets: int) -> DataFrame:
    adjacent_bucket = F.explode(
        F.array(*(F.col("span") + offset for offset in offsets))
    )
    return df.select("execution_run_id", adjacent_bucket.alias("span"))


def _deduplicate_and_record_keys(
    batch: Batch, keys_table: str, messages: DataFrame
) -> DataFrame:
    batch.write(keys_table, build_key_bitmaps(messages))
    return filter_new_messages(batch, keys_table, messages)


class FailureLogLinks(IncrementalJob):
    """Links each task failure to the next log chunk uploaded for the same run.

    Time buckets (``span``) are as wide as the link window, so a failure's chunk is in the same
    bucket or the next. Each batch links its new failures and relinks only the stored failures in
    the same bucket as a new chunk or the preceding one.
    """

    stream_columns = ("is_chunk",)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(
            BatchFolder(spark, f"{output}/failure_log_links", _TABLE_SPECS)
        )

    def update(self, batch: Batch, df: DataFrame) -> None:
        is_chunk = F.col("is_chunk")
        new_events, new_chunks = run_concurrently(
            self.spark,
            lambda: _deduplicate_and_record_keys(
                batch, EVENT_KEYS, df.filter(~is_chunk)
            ),
            lambda: self._store_chunks(batch, df.filter(is_chunk)),
        )
        new_failures = new_events.filter(F.col("event_type").isin(*FAILURE_EVENT_TYPES))
        stored_failures = batch.read(
            LINKS, _get_adjacent_time_buckets(new_chunks, -1, 0)
        )
        failure_cols = [*MESSAGE_KEY, "span", "ts"]
        affected = new_failures.select(*failure_cols).union(
            stored_failures.select(*failure_cols)
        )
        failures = batch.keep(affected).rows
        buckets = _get_adjacent_time_buckets(failures, 0, 1)
        candidate_chunks = batch.read(CHUNKS, buckets).unionByName(
            semi_join(new_chunks, buckets)
        )
        links = link_next_chunk(
            failures, batch.keep(candidate_chunks).rows, LINK_WINDOW_SECONDS
        )
        batch.write(
            LINKS, links.withColumn("span", time_bucket("ts", LINK_WINDOW_SECONDS))
        )

    def _store_chunks(self, batch: Batch, chunks: DataFrame) -> DataFrame:
        return batch.write(
            CHUNKS, _deduplicate_and_record_keys(batch, CHUNK_KEYS, chunks)
        ).rows

    def read(self) -> DataFrame:
        """Return every failure seen so far with its linked chunk, if any."""
        return self.store.read(LINKS).drop("span")

"""The index of log chunk pointers."""

from pyspark.sql import DataFrame, SparkSession

from runledger import schemas
from runledger.operators.dedup import build_key_bitmaps, count_keys_per_run
from runledger.operators.resolve import build_chunk_index_rows
from runledger.plans.incremental import (
    IncrementalJob,
    define_key_table,
    filter_new_messages,
    record_keys,
)
from runledger.sources.batches import Batch, BatchFolder, TableSpec
from runledger.sources.files import resolve_output_dir
from runledger.sources.tables import Tables

CHUNK_INDEX = "job_output_chunks"
CHUNK_KEYS = "job_output_chunk_keys"


class ChunkIndex(IncrementalJob):
    """Stores each pointer's first occurrence under ``<output>/chunks``. Runs are not looked up."""

    def __init__(self, tables: Tables, output: str):
        historical_index = tables.history(CHUNK_INDEX)
        table_specs = {
            CHUNK_INDEX: TableSpec(schemas.CHUNK_INDEX, earlier=historical_index),
            CHUNK_KEYS: define_key_table(historical_index),
        }
        super().__init__(BatchFolder(tables.spark, f"{output}/chunks", table_specs))

    def update(self, batch: Batch, rows: DataFrame) -> int:
        indexed = batch.write(
            CHUNK_INDEX,
            build_chunk_index_rows(filter_new_messages(batch, CHUNK_KEYS, rows)),
        )
        if indexed.count:
            record_keys(batch, CHUNK_KEYS, build_key_bitmaps(indexed.rows))
        return indexed.count

    def chunks_per_run(self) -> DataFrame:
        """Return the ``chunks_indexed`` count for each run with at least one chunk."""
        return count_keys_per_run(self.store.read(CHUNK_KEYS), "chunks_indexed")


def log_chunk_index(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill the chunk index from the archived pointers, and return it.

    The backfill is idempotent for a given ``output``.
    """
    tables = Tables(spark, data_dir)
    index = ChunkIndex(tables, resolve_output_dir(spark, output))
    index.apply(tables.chunk_stream)
    return index.store.read(CHUNK_INDEX)

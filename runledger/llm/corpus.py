"""I/O helpers for corpus and model directories, and column expressions shared by operators."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.sources import files

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, such as ``documents`` or ``benchmark``, from a corpus or model directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def save_model(spark: SparkSession, model_dir: str, metadata: dict) -> None:
    """Write model metadata as JSON. Call after writing the tables so a partial model never loads."""
    files.create_file_atomically(
        spark, f"{model_dir}/model.json", json.dumps(metadata).encode()
    )


def load_model(spark: SparkSession, model_dir: str) -> dict:
    """Load the metadata written by ``save_model``."""
    return json.loads(files.read_text(spark, f"{model_dir}/model.json"))


def coalesce_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a document join key that works even if ``doc_id`` is null or has multiple texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Encode a list or dict as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a uniform value in (0, 1), so that task retries are deterministic."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)


def take_lowest_hashes(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` distinct rows with the lowest hashes, in hash order.

    Intended for inputs that are not much larger than ``max_rows``.
    """
    return df.distinct().orderBy(uniform(*df.columns)).limit(max_rows)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by content hash, independent of partitioning.

    Rows are pre-filtered at the scan to avoid every task sending ``max_rows`` rows to one task.
    """
    fraction = 2 * max_rows / max(df.count(), 1)
    return take_lowest_hashes(df.filter(uniform(*df.columns) < fraction), max_rows)

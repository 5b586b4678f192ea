"""A file-based queue through which any application submits rows to a job's single writer."""

import time
import uuid
from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger.sources import files

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Inbox:
    """A queue of loads, each a Parquet directory that is visible once it has a success marker."""

    spark: SparkSession
    folder: str
    schema: StructType

    def hand_in(self, df: DataFrame) -> None:
        """Enqueue a DataFrame as a new load. Missing columns are filled with nulls."""
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        writer = df.to(self.schema).write.option(_SUCCESS_MARKER_CONF, True)
        writer.parquet(f"{self.folder}/{name}")

    def waiting(self, consumed: Container[str]) -> dict[str, DataFrame]:
        """Return the complete loads that are not yet consumed, keyed by name, oldest first."""
        return {
            name: self.spark.read.schema(self.schema).parquet(f"{self.folder}/{name}")
            for name in files.list_directory(self.spark, self.folder)
            if name not in consumed
            and files.exists(self.spark, f"{self.folder}/{name}/_SUCCESS")
        }

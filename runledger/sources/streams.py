"""Streaming sources of typed messages: a watched directory or an archive replay."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from runledger.operators.ordered import sample_slice_boundaries
from runledger.session import run_concurrently
from runledger.sources import files

DEFAULT_NUM_LOADS = 3


def create_inbox_reader(
    spark: SparkSession, max_batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively and reads the oldest first."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


class ArchiveReplayer:
    """Replays archived messages into an inbox in ``arrival`` order, one load at a time.

    The archive is split into ranges of similar size with one filtered scan per range, which avoids
    sorting or shuffling payloads. Rows are passed through unchanged, including duplicates.
    """

    def __init__(self, archive: DataFrame, loads: int = DEFAULT_NUM_LOADS):
        self.spark = archive.sparkSession
        self.schema = archive.schema
        self.loads = loads
        self._folder = files.create_scratch_dir(self.spark, "replay")
        self.inbox = f"{self._folder}/inbox"
        files.make_directory(self.spark, self.inbox)
        arrival = F.col("arrival")
        boundaries = sample_slice_boundaries(archive, F.array(arrival), loads)
        meets_lower_bound = [
            F.lit(True),
            *(arrival >= bound for (bound,) in boundaries),
            F.lit(False),
        ]

        def stage_load(index: int) -> None:
            df = archive.filter(
                meets_lower_bound[index]
                & (~meets_lower_bound[index + 1] | arrival.isNull())
            )
            df.write.parquet(
                f"{self._folder}/staged/load={index}", compression=files.COMPRESSION
            )

        if not archive.isEmpty():
            run_concurrently(
                self.spark,
                *(partial(stage_load, index) for index in range(len(boundaries) + 1)),
            )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that picks up each load once it is released."""
        return create_inbox_reader(self.spark).schema(self.schema).parquet(self.inbox)

    def release(self, index: int) -> None:
        """Publish the staged load with the given zero-based index to the inbox."""
        staged_path = f"{self._folder}/staged/load={index}"
        if files.exists(self.spark, staged_path):
            files.publish(self.spark, staged_path, f"{self.inbox}/load-{index}")

"""As-of join from task failures to the next uploaded log chunk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.times import MICROS_PER_SECOND, micros, time_bucket
from runledger.operators.ordered import SlicedOrder

_SLICE_SECONDS = 1


def link_next_chunk(
    failures: DataFrame, chunks: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Add the ``chunk_seq`` and ``storage_key`` of the run's next log chunk to each failure.

    The match is the earliest chunk from the failure's ``ts`` to ``tolerance_seconds`` later, with
    ties broken by lowest ``seq``. Both sides are unioned and scanned in reverse time order, so a
    failure never matches more than one chunk. Each time bucket of ``tolerance_seconds`` is
    processed separately, along with the next bucket's chunks, to spread a long run across tasks.
    """
    # Bitwise NOT reverses the sort order, so the maximum struct is the earliest chunk.
    candidate = F.struct(
        F.bitwise_not(micros("ts")).alias("earliness"),
        F.bitwise_not("seq").alias("lowness"),
        "ts",
        "seq",
        "storage_key",
    )
    bucket = time_bucket("ts", tolerance_seconds)
    chunk_buckets = F.explode(F.array(bucket - 1, bucket)).alias("span")
    timeline = failures.select(
        "execution_run_id", "seq", "ts", bucket.alias("span")
    ).unionByName(
        chunks.select(
            "execution_run_id", "seq", "ts", chunk_buckets, candidate.alias("chunk")
        ),
        allowMissingColumns=True,
    )
    is_failure = F.col("chunk").isNull()
    reverse_time_order = SlicedOrder(
        ["execution_run_id", "span"],
        [-micros("ts"), is_failure, "seq"],
        -time_bucket("ts", _SLICE_SECONDS),
    )
    in_tolerance = (
        micros("next_chunk.ts") - micros("ts") <= tolerance_seconds * MICROS_PER_SECOND
    )
    return (
        reverse_time_order.with_preceding(
            timeline, maxima={"next_chunk": F.col("chunk")}
        )
        .filter(is_failure)
        .select(
            "execution_run_id",
            "seq",
            "ts",
            F.when(in_tolerance, F.col("next_chunk.seq")).alias("chunk_seq"),
            F.when(in_tolerance, F.col("next_chunk.storage_key")).alias("storage_key"),
        )
    )

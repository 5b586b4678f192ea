"""Run incremental jobs with Structured Streaming.

These jobs do not use watermarks. Duplicates and late events can arrive weeks later and must still
be recognized, so state is stored in tables, which also serve backfills and outlive checkpoints.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from runledger.plans.incremental import IncrementalJob
from runledger.session import run_concurrently
from runledger.sources.streams import DEFAULT_NUM_LOADS, ArchiveReplayer


def start(
    job: IncrementalJob,
    stream_df: DataFrame,
    checkpoint_name: str = "live",
    until_idle: bool = False,
) -> StreamingQuery:
    """Start a query that applies ``job`` to each micro-batch, resuming from the named checkpoint.

    Spark commits a batch only after the job has stored it, and the job skips replays of a batch
    it has already stored. With ``until_idle``, the query stops after processing all available data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = job.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Persist to read the source only once. Partitions lost with an executor are re-read from it.
        batch_df.persist()
        try:
            job.apply_prepared(batch_df, f"{query_id or checkpoint_name}:{batch_id}")
        finally:
            batch_df.unpersist()

    writer = job.prepare(stream_df).writeStream.foreachBatch(process_batch)
    if until_idle:
        writer = writer.trigger(availableNow=True)
    return writer.start(
        checkpointLocation=f"{job.store.root}/_checkpoints/{checkpoint_name}"
    )


def replay(
    job: IncrementalJob,
    *archive_dfs: DataFrame,
    loads: int = DEFAULT_NUM_LOADS,
    combine: Callable[..., DataFrame] = lambda stream_df: stream_df,
) -> None:
    """Replay archives through a job in arrival order, restarting the query for each load.

    ``combine`` merges the streams of multiple archives into the job's single input stream.
    """
    replayers = run_concurrently(
        job.spark, *(partial(ArchiveReplayer, df, loads) for df in archive_dfs)
    )
    stream_df = combine(*(replayer.stream() for replayer in replayers))
    checkpoint_name = f"replay-{uuid.uuid4().hex}"
    for load_index in range(loads):
        for replayer in replayers:
            replayer.release(load_index)
        start(job, stream_df, checkpoint_name, until_idle=True).awaitTermination()

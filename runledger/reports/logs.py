"""Reports on run log offsets, completeness and storage usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.times import utc_date
from runledger.operators import resolve
from runledger.operators.dedup import (
    MESSAGE_KEY,
    deduplicate_messages,
    first_per_key,
    build_key_bitmaps,
    count_keys_per_run,
)
from runledger.operators.ordered import SlicedOrder, counter_slices
from runledger.plans import views
from runledger.sources.tables import Tables


def log_chunk_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chunk's byte offsets within its run's log, to support range reads.

    Missing chunks do not advance the offset; ``after_gap`` flags the first chunk after a gap.
    """
    seq = F.col("seq")
    size = F.col("byte_length")
    start = F.col("start_offset")
    seq_order = SlicedOrder(["execution_run_id"], ["seq"], counter_slices(seq))
    chunk_offsets = seq_order.with_preceding(
        deduplicate_messages(Tables(spark, data_dir).chunk_stream),
        sums={"start_offset": size},
        maxima={"seq_before": seq},
    )
    return chunk_offsets.select(
        *MESSAGE_KEY,
        "storage_key",
        size,
        start,
        (start + size).alias("end_offset"),
        ((seq > 1) & ~F.col("seq_before").eqNullSafe(seq - 1)).alias("after_gap"),
    )


def failed_run_log_tails(
    spark: SparkSession, data_dir: str, *, tail_bytes: int = 16_384
) -> DataFrame:
    """Return the object byte ranges covering the last ``tail_bytes`` of each failed run's log."""
    tables = Tables(spark, data_dir)
    reverse_seq = F.bitwise_not("seq")
    size = F.col("byte_length")
    reverse_order = SlicedOrder(
        ["execution_run_id"], [reverse_seq], counter_slices(reverse_seq)
    )
    failed_runs = views.projected_runs(tables).filter(F.col("state") == "failed")
    read_bytes = F.least(size, tail_bytes - F.col("bytes_after"))
    return (
        reverse_order.with_preceding(
            deduplicate_messages(tables.chunk_stream), sums={"bytes_after": size}
        )
        .filter(read_bytes > 0)
        .join(failed_runs, F.col("execution_run_id") == F.col("id"), "left_semi")
        .select(
            *MESSAGE_KEY,
            "storage_key",
            (size - read_bytes).alias("read_from"),
            read_bytes.alias("read_bytes"),
        )
    )


def log_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check log completeness for each run in the event stream or the chunk stream."""
    tables = Tables(spark, data_dir)
    missing_chunks = F.greatest(F.max("seq"), F.lit(0)) - F.count_if(F.col("seq") >= 1)
    log_stats = (
        deduplicate_messages(tables.chunk_stream)
        .groupBy("execution_run_id")
        .agg(
            F.count("*").alias("chunks"),
            F.sum("byte_length").alias("log_bytes"),
            missing_chunks.alias("missing_chunks"),
        )
    )
    metric_cols = ["events", "chunks", "log_bytes", "missing_chunks"]
    verdict = (
        F.when(F.col("unified_job_id").isNull(), "unknown_run")
        .when(F.col("chunks") == 0, "no_log")
        .when(F.col("events") == 0, "no_events")
        .when(F.col("missing_chunks") > 0, "gaps")
        .otherwise("complete")
    )
    return (
        count_keys_per_run(build_key_bitmaps(tables.event_stream), "events")
        .join(log_stats, "execution_run_id", "full")
        .fillna(0, metric_cols)
        .join(resolve.select_run_jobs(tables.runs), "execution_run_id", "left")
        .select("execution_run_id", *metric_cols, verdict.alias("verdict"))
    )


def unreferenced_log_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded objects that the chunk index does not reference and that can be deleted."""
    chunk_stream = Tables(spark, data_dir).chunk_stream
    kept_storage_key = F.col("kept_storage_key")
    chunk_index = deduplicate_messages(chunk_stream).select(
        *MESSAGE_KEY, F.col("storage_key").alias("kept_storage_key")
    )
    indexed_objects = chunk_index.select(
        kept_storage_key.alias("storage_key")
    ).distinct()
    return (
        first_per_key(chunk_stream, ["storage_key"], "arrival")
        .join(indexed_objects, "storage_key", "left_anti")
        .join(chunk_index, MESSAGE_KEY)
        .select(
            "storage_key",
            *MESSAGE_KEY,
            "byte_length",
            F.col("ts").alias("uploaded_at"),
            kept_storage_key,
        )
    )


def log_storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up log storage by organization, template and day, with subtotals at each ``level``."""
    tables = Tables(spark, data_dir)
    registry = views.registry(tables)
    run_owners = resolve.join_run_templates(
        registry, resolve.get_template_owners(registry.templates)
    )
    daily_run_usage = (
        deduplicate_messages(tables.chunk_stream)
        .groupBy("execution_run_id", utc_date("ts").alias("day"))
        .agg(F.count("*").alias("chunks"), F.sum("byte_length").alias("log_bytes"))
    )
    rollup_cols = ["organization_id", "unified_job_template_id", "day"]
    level = (
        F.when(F.grouping("day") == 0, "day")
        .when(F.grouping("unified_job_template_id") == 0, "template")
        .when(F.grouping("organization_id") == 0, "organization")
        .otherwise("total")
    )
    return (
        daily_run_usage.join(run_owners, "execution_run_id", "left")
        .rollup(*rollup_cols)
        .agg(
            level.alias("level"),
            F.count_distinct("execution_run_id").alias("runs"),
            F.sum("chunks").alias("chunks"),
            F.sum("log_bytes").alias("log_bytes"),
        )
        .select("level", *rollup_cols, "runs", "chunks", "log_bytes")
    )

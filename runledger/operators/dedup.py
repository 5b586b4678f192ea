"""Message deduplication for streams with at-least-once delivery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MESSAGE_KEY = ["execution_run_id", "seq"]
BLOCK_KEY = ["execution_run_id", "block"]

BLOCK_BITS = 6
BLOCK_SIZE = 1 << BLOCK_BITS

# A block with more than HOT_BLOCK_ROWS messages is hot (skewed by duplicates). At most
# MOST_LISTED_FLOODS hot blocks are handled separately before falling back to a full deduplication.
HOT_BLOCK_ROWS = 64 * BLOCK_SIZE
MOST_LISTED_FLOODS = 512

# Maximum number of blocks with unseen keys to list individually when prefiltering a replay.
MOST_LISTED_GAPS = 512


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], *order_by: str | Column
) -> DataFrame:
    """Keep the first row per key in the given order.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits one
    row per key, so even a key with billions of duplicates does not overload a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the earliest arrival per ``(execution_run_id, seq)``, even if duplicates differ."""
    # This numeric sort key resolves nearly every comparison without reading the run ID, and it
    # still clusters rows by run, which helps compression and partial aggregation.
    sort_key = F.shiftleft(F.xxhash64("execution_run_id"), 32).bitwiseXOR(F.col("seq"))
    return first_per_key(messages, [sort_key, *MESSAGE_KEY], "arrival")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Drop exact duplicates: rows with the same ``arrival`` are the same message."""
    return first_per_key(messages, ["arrival"], "arrival")


def block_index(number: Column) -> Column:
    """Return the index of the block of 64 consecutive integers that contains ``number``."""
    return F.shiftright(number.cast("bigint"), BLOCK_BITS)


def bit_mask(number: Column) -> Column:
    """Return the single-bit mask for ``number`` within its block."""
    offset = number.bitwiseAND(BLOCK_SIZE - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)


def with_block(messages: DataFrame) -> DataFrame:
    """Add a ``block`` column derived from ``seq``. A null ``seq`` maps to block 0.

    An existing ``block`` column is left as is, so Spark can reuse any partitioning on it.
    """
    if "block" in messages.columns:
        return messages
    return messages.withColumn("block", F.coalesce(block_index(F.col("seq")), F.lit(0)))


def deduplicate_hot_blocks(
    messages: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the messages in hot blocks, so that every block fits in a single task.

    Triggers a Spark job over the keys of ``messages``, or of their source rows ``drawn_from`` if
    given. Other messages are not shuffled unless there are over ``MOST_LISTED_FLOODS`` hot blocks.
    """
    block_hash = F.xxhash64("execution_run_id", block_index(F.col("seq")))
    source = messages if drawn_from is None else drawn_from
    hot_block_counts = (
        source.groupBy(block_hash).count().filter(F.col("count") > HOT_BLOCK_ROWS)
    )
    hot_blocks = [row[0] for row in hot_block_counts.take(MOST_LISTED_FLOODS + 1)]
    if not hot_blocks:
        return messages
    if len(hot_blocks) > MOST_LISTED_FLOODS:
        return deduplicate_messages(messages)
    is_hot = block_hash.isin(hot_blocks)
    return messages.filter(~is_hot).union(deduplicate_messages(messages.filter(is_hot)))


def deduplicate_by_block(messages: DataFrame) -> DataFrame:
    """Add ``block``, repartition by ``BLOCK_KEY`` and keep the earliest arrival per message key.

    The input should already have passed through ``deduplicate_hot_blocks``. This suits wide rows:
    they are sorted only after the shuffle, a run's adjacent rows stay together and compress well,
    and a downstream join on ``BLOCK_KEY`` needs no further shuffle or sort.
    """
    return first_per_key(
        with_block(messages).repartition(*BLOCK_KEY), [*BLOCK_KEY, "seq"], "arrival"
    )


def build_key_bitmaps(messages: DataFrame, *aggregations: Column) -> DataFrame:
    """Encode the exact set of message keys as one 64-bit bitmap per run and ``seq`` block.

    A typical run fits in one row and a long run spans many, so the result is about the size of
    the run table. Jobs use it to detect redeliveries without scanning their ever-growing logs.
    """
    seq = F.col("seq")
    return messages.groupBy("execution_run_id", block_index(seq).alias("block")).agg(
        F.bit_or(bit_mask(seq)).alias("bits"), *aggregations
    )


def message_block_keys(messages: DataFrame) -> DataFrame:
    """Select the run ID and ``block`` of each message."""
    return messages.select("execution_run_id", block_index(F.col("seq")).alias("block"))


def merge_key_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge key bitmaps into one row per run and block."""
    return bitmaps.groupBy("execution_run_id", "block").agg(
        F.bit_or("bits").alias("bits")
    )


def count_keys_per_run(bitmaps: DataFrame, name: str) -> DataFrame:
    """Count the keys per run as column ``name``. The bitmaps must not overlap."""
    return bitmaps.groupBy("execution_run_id").agg(
        F.sum(F.bit_count("bits")).alias(name)
    )


def filter_unseen(messages: DataFrame, seen_bitmaps: DataFrame) -> DataFrame:
    """Keep the messages whose key is not in ``seen_bitmaps`` (see ``build_key_bitmaps``)."""
    seen = seen_bitmaps.select(F.col("execution_run_id").alias("_run"), "block", "bits")
    seq = F.col("seq")
    is_seen = (
        (F.col("execution_run_id") == F.col("_run"))
        & (block_index(seq) == F.col("block"))
        & (bit_mask(seq).bitwiseAND(F.col("bits")) != 0)
    )
    return messages.join(seen, is_seen, "left_anti")


def unseen_prefilter(
    bitmaps: DataFrame, seen_bitmaps: DataFrame, max_arrival: int
) -> Column:
    """Build a scan predicate that keeps every unseen message and drops most replayed ones.

    ``bitmaps`` holds the key bitmaps, each with its minimum ``arrival``, of the messages up to
    ``max_arrival``. Triggers a Spark job to find the blocks that contain an unseen key. The
    earliest ``MOST_LISTED_GAPS`` are listed individually; if there are more, the predicate also
    keeps every message from the first unlisted block's ``arrival`` onwards.
    """
    unseen_bits = F.bit_or("bits").bitwiseAND(
        F.bitwise_not(F.coalesce(F.bit_or("seen"), F.lit(0)))
    )
    unseen_blocks = (
        bitmaps.unionByName(
            seen_bitmaps.withColumnRenamed("bits", "seen"), allowMissingColumns=True
        )
        .groupBy(*BLOCK_KEY)
        .agg(
            F.min("arrival").alias("arrival"),
            unseen_bits.eqNullSafe(0).alias("all_seen"),
        )
        .filter(F.col("arrival").isNotNull() & ~F.col("all_seen"))
        .select("arrival", F.xxhash64(*BLOCK_KEY).alias("block"))
        .orderBy("arrival")
        .take(MOST_LISTED_GAPS + 1)
    )
    arrival = F.col("arrival")
    block_hash = F.xxhash64("execution_run_id", block_index(F.col("seq")))
    past_cutoff = (
        arrival >= unseen_blocks.pop().arrival
        if len(unseen_blocks) > MOST_LISTED_GAPS
        else arrival > max_arrival
    )
    return (
        past_cutoff
        | arrival.isNull()
        | block_hash.isin([row.block for row in unseen_blocks])
    )

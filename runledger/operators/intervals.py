"""Operators on time intervals and numeric ranges: overlaps, load, outages and gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    as_seconds,
    bucket_start,
    floor_div,
    micros,
)
from runledger.operators.dedup import BLOCK_SIZE
from runledger.operators.ordered import SlicedOrder, balanced_slices, counter_slices
from runledger.sources.files import materialize

_POSITIONS_PER_PAGE = 16


def overlapping_pairs(intervals: DataFrame, key: str, label_col: str) -> DataFrame:
    """Find overlapping pairs of closed intervals ``first_at``..``last_at`` with the same ``key``.

    Returns ``key`` and the structs ``earlier`` and ``later``, assigned by start time. With a key's
    intervals ranked by start, each one pairs with exactly the ranks after its own, up to the number
    of intervals started by its end. Pairs are joined on bucketed rank, so the cost scales with the
    output size even when one key has many intervals.
    """
    interval = F.struct(label_col, "first_at", "last_at")
    endpoints = materialize(intervals).select(
        key,
        interval.alias("span"),
        F.posexplode(F.array("first_at", "last_at")).alias("is_end", "at"),
    )
    time_order = SlicedOrder(
        [key],
        ["at", "is_end", f"span.{label_col}"],
        balanced_slices(endpoints, micros("at")),
    )
    prior_starts = F.col("begun")
    is_end = F.col("is_end") == 1
    ranked = materialize(
        time_order.with_preceding(endpoints, sums={"begun": 1 - F.col("is_end")})
        .groupBy(key, "span")
        .agg(
            F.max(F.when(~is_end, prior_starts + 1)).alias("place"),
            F.max(F.when(is_end, prior_starts)).alias("reach"),
        )
    )

    rank, max_rank = F.col("place"), F.col("reach")
    pages = F.sequence(
        floor_div(rank + 1, _POSITIONS_PER_PAGE),
        floor_div(max_rank, _POSITIONS_PER_PAGE),
    )
    earlier = ranked.filter(max_rank > rank).select(
        key,
        F.explode(pages).alias("page"),
        F.col("span").alias("earlier"),
        rank.alias("own_place"),
        max_rank,
    )
    later = ranked.select(
        key,
        floor_div(rank, _POSITIONS_PER_PAGE).alias("page"),
        F.col("span").alias("later"),
        rank,
    )
    return (
        earlier.join(later, [key, "page"])
        .filter((rank > F.col("own_place")) & (rank <= max_rank))
        .select(key, "earlier", "later")
    )


def hourly_load(intervals: DataFrame) -> DataFrame:
    """Compute the load per UTC hour from half-open intervals ``started_at``..``finished_at``.

    Returns ``hour_start``, the ``active`` interval count, ``peak`` concurrency and ``busy_seconds``
    for each hour that an interval overlaps. Starts and ends go through a sweep line partitioned by
    minute. Intervals carried over into an hour are pre-aggregated by first and last hour, so long
    intervals are never exploded individually. ``intervals`` is read twice.
    """
    hour_micros = HOUR * MICROS_PER_SECOND
    start = micros("started_at")
    finish = micros("finished_at")
    nonempty_intervals = intervals.filter(start < finish)

    first_hour = F.col("first_hour")
    last_hour = F.col("last_hour")
    carryover = (
        nonempty_intervals.groupBy(
            floor_div(start, hour_micros).alias("first_hour"),
            floor_div(finish - 1, hour_micros).alias("last_hour"),
        )
        .count()
        .filter(last_hour > first_hour)
        .select(F.explode(F.sequence(first_hour + 1, last_hour)).alias("hour"), "count")
        .groupBy("hour")
        .agg(F.sum("count").alias("carried"))
    )

    # An interval ending on an hour boundary is not carried into that hour, so skip its end point.
    timestamp = F.col("at")
    delta = F.col("change")
    is_end = F.col("is_end")
    remaining_micros = hour_micros - F.pmod(timestamp, F.lit(hour_micros))
    minute_stats = (
        nonempty_intervals.select(
            F.posexplode(F.array(start, finish)).alias("is_end", "at")
        )
        .filter((is_end == 0) | (remaining_micros < hour_micros))
        .groupBy("at")
        .agg(F.sum(1 - 2 * is_end).alias("change"), F.sum(1 - is_end).alias("starts"))
        .withColumn("minute", floor_div(timestamp, MINUTE * MICROS_PER_SECOND))
        .withColumn(
            "level", F.sum(delta).over(Window.partitionBy("minute").orderBy("at"))
        )
        .groupBy("minute")
        .agg(
            F.sum(delta).alias("change"),
            F.sum("starts").alias("starts"),
            F.max("level").alias("rise"),
            F.sum(delta.cast("decimal(20,0)") * remaining_micros).alias("busy"),
        )
    )
    hour_window = Window.partitionBy("hour").orderBy("minute")
    hour_stats = (
        minute_stats.withColumn("hour", floor_div(F.col("minute"), HOUR // MINUTE))
        .withColumn("rise", F.sum(delta).over(hour_window) - delta + F.col("rise"))
        .groupBy("hour")
        .agg(
            F.sum("starts").alias("starts"),
            F.max("rise").alias("rise"),
            F.sum("busy").alias("busy"),
        )
    )

    zero = F.lit(0)
    carryover_count = F.coalesce("carried", zero)
    busy_micros = carryover_count.cast("decimal(20,0)") * hour_micros + F.coalesce(
        "busy", zero
    )
    return hour_stats.join(carryover, "hour", "full").select(
        bucket_start(F.col("hour"), HOUR).alias("hour_start"),
        (carryover_count + F.coalesce("starts", zero)).alias("active"),
        (carryover_count + F.greatest("rise", zero)).alias("peak"),
        as_seconds(busy_micros.cast("double")).alias("busy_seconds"),
    )


def find_bad_streaks(
    df: DataFrame,
    order: SlicedOrder,
    agg_exprs: Sequence[Column],
    condition: Column,
) -> DataFrame:
    """Return one row per maximal streak of consecutive rows where ``bad`` is true.

    ``agg_exprs`` are computed over each streak plus the good row that ends it, if any. Streaks
    whose aggregates satisfy ``condition`` are kept and numbered per key in the ``outage`` column.
    """
    good_flag = (~F.col("bad")).cast("int")
    streaks = materialize(
        order.with_preceding(df, sums={"good_before": good_flag})
        .groupBy(*order.keys, "good_before")
        .agg(F.bool_or("bad").alias("bad"), *agg_exprs)
        .filter(F.col("bad") & condition)
    )
    streak_order = SlicedOrder(
        order.keys, ["good_before"], counter_slices(F.col("good_before"))
    )
    return (
        streak_order.with_row_number(streaks, "outage")
        .withColumn("outage", F.col("outage").cast("int"))
        .drop("good_before", "bad")
    )


def missing_ranges(bitmaps: DataFrame) -> DataFrame:
    """Return the maximal ranges of missing ``seq`` values between 1 and each run's maximum.

    ``bitmaps`` is the output of ``build_key_bitmaps`` for sequence numbers of 1 and above. Every
    gap ends just below an existing number, so it can be detected within that number's block, given
    the highest number in the run's previous block.
    """
    bits = F.col("bits")
    block_start = F.col("block") * BLOCK_SIZE

    def max_seq(mask: Column) -> Column:
        return F.when(mask != 0, block_start + (F.length(F.bin(mask)) - 1))

    block_order = SlicedOrder(
        ["execution_run_id"], ["block"], counter_slices(F.col("block"))
    )
    range_start_bits = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(BLOCK_SIZE - 1)),
        lambda n: F.bit_get(range_start_bits, n) == 1,
    )
    offset = F.col("offset")
    high_bits_mask = F.call_function("shiftleft", F.lit(-1).cast("bigint"), offset)
    previous_seq = F.coalesce(
        max_seq(bits.bitwiseAND(F.bitwise_not(high_bits_mask))),
        "highest_before",
        F.lit(0),
    )
    return (
        block_order.with_previous(bitmaps, "highest_before", max_seq(bits))
        .withColumn("offset", F.explode(offsets))
        .select(
            "execution_run_id",
            (previous_seq + 1).alias("first_missing"),
            (block_start + offset - 1).alias("last_missing"),
        )
        .filter(F.col("first_missing") <= F.col("last_missing"))
    )

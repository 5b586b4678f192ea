"""Exact order statistics per group, without collecting each group's values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.times import floor_div
from runledger.operators.joins import (
    aggregate_for_skew_join,
    broadcast_if_small,
    is_small,
)
from runledger.sources.files import materialize

RankFunction = Callable[[Column], Column]

# Bins per factor of e. All 64-bit integers fit in under 6,000 bins, each 1.6% of its value wide.
BINS_PER_LOG_UNIT = 64


def percentile_rank(percentile: int) -> RankFunction:
    """Return the nearest-rank function ``ceil(percentile * n / 100)`` for ``n`` sorted values."""
    return lambda n: floor_div(n * percentile + 99, 100)


def lower_middle(n: Column) -> Column:
    """Return the rank of the median, or of the lower middle value if ``n`` is even."""
    return floor_div(n + 1, 2)


def upper_middle(n: Column) -> Column:
    """Return the rank of the median, or of the upper middle value if ``n`` is even."""
    return floor_div(n, 2) + 1


def get_values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: Column, ranks: Mapping[str, RankFunction]
) -> DataFrame:
    """Return the integer ``value`` at each named rank per group, ignoring null values.

    Keys may be null. A bounded-size histogram locates the bins containing the target ranks, and
    only their distinct values are sorted. ``df`` is read twice, so materialize it if it is costly.
    """
    value_col = F.col("value")
    binned = (
        df.select(F.struct(*keys).alias("group"), value.alias("value"))
        .filter(value_col.isNotNull())
        .withColumn(
            "bin",
            F.floor(
                F.signum(value_col) * F.log1p(F.abs(value_col)) * BINS_PER_LOG_UNIT
            ),
        )
    )

    bin_window = Window.partitionBy("group").orderBy("bin")
    target_ranks = F.array(*(rank_fn(F.col("size")) for rank_fn in ranks.values()))
    count_below = F.col("below")
    count = F.col("count")
    target_bins = (
        binned.groupBy("group", "bin")
        .count()
        .withColumns(
            {
                "below": F.sum(count).over(bin_window) - count,
                "size": F.sum(count).over(Window.partitionBy("group")),
            }
        )
        .filter(
            F.exists(
                target_ranks,
                lambda rank: (rank > count_below) & (rank <= count_below + count),
            )
        )
        .drop("count")
    )
    if not is_small(binned):
        # With accurate size statistics for the bins, Spark drops other values before the shuffle.
        target_bins = materialize(target_bins)

    value_window = Window.partitionBy("group", "bin").orderBy("value")
    candidates = binned.join(
        broadcast_if_small(target_bins, bounded_by=binned), ["group", "bin"]
    )
    return (
        aggregate_for_skew_join(
            candidates, candidates.columns, F.count("*").alias("count")
        )
        .withColumn("reached", count_below + F.sum(count).over(value_window))
        .groupBy("group")
        .agg(
            *(
                F.min(
                    F.when(F.col("reached") >= rank_fn(F.col("size")), value_col)
                ).alias(name)
                for name, rank_fn in ranks.items()
            )
        )
        .select("group.*", *ranks)
    )

"""Running aggregates and lag values for keys with too many rows for a single task.

A regular window shuffles all rows of a key to one task. Here each key's rows are range-partitioned
into slices that are processed independently, and only one summary row per slice is combined with
the key's other slices.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MAX_SLICES = 4096
SAMPLED_ROWS_PER_SLICE = 24

# Each counter slice covers 2**14 values, so a key with 10**11 values yields 6 million summary rows.
COUNTER_SLICE_BITS = 14


def counter_slices(counter: Column) -> Column:
    """Return the slice id for ordering by a counter that is unique per key, such as ``seq``."""
    return F.shiftright(counter, COUNTER_SLICE_BITS)


def sample_slice_boundaries(
    df: DataFrame, sort_key: Column, slices: int
) -> list[tuple[int, ...]]:
    """Sample the array column ``sort_key`` to pick the lower bound of each slice after the first."""
    fraction = min(1.0, max(slices, 32) * SAMPLED_ROWS_PER_SLICE / max(df.count(), 1))
    sample = sorted(
        tuple(row[0]) for row in df.sample(fraction, seed=1).select(sort_key).collect()
    )
    return sorted(
        {sample[len(sample) * n // slices] for n in range(1, slices) if sample}
    )


def balanced_slices(
    df: DataFrame, *sort_cols: Column, slices: int | None = None
) -> Column:
    """Return a slice id expression that splits any ordering into ranges of similar size.

    ``sort_cols`` are integer columns, most significant first. The boundaries come from a sample of
    ``df`` whose size depends only on the number of slices. They are embedded as literals, so
    retried tasks use the same ones, and a poor sample can cause skew but never incorrect results.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = slices or min(4 * num_partitions, MAX_SLICES)
    sort_key = F.array(*(col.cast("bigint") for col in sort_cols))
    boundaries = sample_slice_boundaries(df, sort_key, slices)
    if not boundaries:
        return F.lit(0)

    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    strides = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(len(boundaries).bit_length())))
    )

    def bisect(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return F.when(
            F.get(boundary_array, candidate - 1) <= sort_key, candidate
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), bisect)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SlicedOrder:
    """A window partitioned by ``keys``, sorted by ascending ``order`` and split by ``slice_of``.

    Keys must be non-null, ``order`` must have no ties within a key, and ``slice_of`` must be
    non-decreasing in that order.
    """

    keys: Sequence[str]
    order: Sequence[str | Column]
    slice_of: Column

    def with_preceding(
        self,
        df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running aggregates over each key's preceding rows, excluding the current row.

        ``sums`` start at 0 and ``maxima`` start at null.
        """
        sums, maxima = sums or {}, maxima or {}
        aggs = [(name, F.sum, value) for name, value in sums.items()]
        aggs += [(name, F.max, value) for name, value in maxima.items()]
        slice_key = [*self.keys, "_slice"]
        slice_window = _preceding_rows(
            Window.partitionBy(*slice_key).orderBy(*self.order)
        )
        key_window = _preceding_rows(Window.partitionBy(*self.keys).orderBy("_slice"))

        sliced = df.withColumn("_slice", self.slice_of)
        prior_slice_aggs = (
            sliced.groupBy(*slice_key)
            .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in aggs))
            .select(
                *slice_key,
                *(
                    agg_fn(name).over(key_window).alias(f"_{name}")
                    for name, agg_fn, _ in aggs
                ),
            )
            .dropna("all", subset=[f"_{name}" for name, _, _ in aggs])
        )
        zero = F.lit(0)
        return (
            sliced.withColumns(
                {name: agg_fn(value).over(slice_window) for name, agg_fn, value in aggs}
            )
            .join(prior_slice_aggs, slice_key, "left")
            .select(
                *df.columns,
                *(
                    (F.nvl(name, zero) + F.nvl(f"_{name}", zero)).alias(name)
                    for name in sums
                ),
                *(F.greatest(name, f"_{name}").alias(name) for name in maxima),
            )
        )

    def with_row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.with_preceding(df, sums={name: F.lit(1)}).withColumn(
            name, F.col(name) + 1
        )

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the key's previous row, reading ``df`` only once.

        A second window groups the first and last rows of all slices, so that a slice's first row
        can read the last row of the previous slice. All other rows stay partitioned by slice.
        """
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        interior_slice = F.when(~F.col("_opens") & ~F.col("_closes"), F.col("_slice"))
        boundary_window = Window.partitionBy(*self.keys, interior_slice).orderBy(
            *self.order
        )
        previous = F.when(
            F.col("_opens"), F.lag(value).over(boundary_window)
        ).otherwise(F.col(name))
        return (
            df.withColumn("_slice", self.slice_of)
            .withColumns(
                {
                    name: F.lag(value).over(slice_window),
                    "_opens": F.lag("_slice").over(slice_window).isNull(),
                    "_closes": F.lead("_slice").over(slice_window).isNull(),
                }
            )
            .select(*df.columns, previous.alias(name))
        )

"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys to collect to the driver for predicate pushdown.
MAX_PUSHDOWN_KEYS = 512

# Approximate ratio of in-memory size to Parquet size for id and key columns.
KEY_EXPANSION = 8

ROWS_PER_SALT = 1 << 10


def is_small(rows: DataFrame, expansion: int = 1) -> bool:
    """Check whether the size estimated from files fits the broadcast threshold. Triggers no job."""
    size = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        expansion * int(str(size))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def shuffle_if_large(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless the lookup fits the broadcast threshold when decompressed.

    A broadcast first collects all rows to the driver, and a stream repeats it every micro-batch.
    """
    return lookup if is_small(lookup, KEY_EXPANSION) else lookup.hint("merge")


def broadcast_if_small(lookup: DataFrame, bounded_by: DataFrame) -> DataFrame:
    """Broadcast ``lookup`` if ``bounded_by`` is small.

    ``lookup`` must have at most one narrow row per row of ``bounded_by``. Spark estimates the size
    of a join as the product of its inputs, so it would otherwise shuffle a tiny lookup built by a
    join, or even broadcast the events instead. Above the session's broadcast threshold no hint is
    added: both sides are shuffled, and hot keys are split at runtime.
    """
    return F.broadcast(lookup) if is_small(bounded_by) else lookup


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str | Column], *agg_exprs: Column
) -> DataFrame:
    """Apply ``groupBy(keys).agg(agg_exprs)`` directly before or after a join on the same keys.

    Spark only splits a join's hot key across tasks if no other operator shares either of its
    shuffles. Grouping by a struct of the keys prevents the aggregation from sharing one.
    """
    grouped = rows.groupBy(F.struct(*keys).alias("_key")).agg(
        F.count("*").alias("_rows"), *agg_exprs
    )
    return grouped.select("_key.*", "*").drop("_key", "_rows")


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup with few rows per key to a DataFrame whose keys may be heavily skewed.

    A small lookup is broadcast. Otherwise ``rows`` is salted with a hash of ``salt_by`` to spread
    each key across tasks, and lookup rows are replicated only for the salts that their key uses.
    """
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), shuffle_partitions(rows))
    )
    salted_lookup = (
        salted_rows.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(rows: DataFrame, key: str, rows_per_salt: int) -> DataFrame:
    """Return the most frequent values of ``key``, with the number of ``salts`` each one needs.

    The result has at most one row per shuffle partition, so it can be broadcast. Any other value
    has fewer rows than an average partition, or no more than ``rows_per_salt``.
    """
    num_partitions = shuffle_partitions(rows)
    num_salts = F.least(
        F.ceil(F.col("count") / rows_per_salt), F.lit(4 * num_partitions)
    ).cast("int")
    frequent_keys = rows.groupBy(key).count().filter(F.col("count") > rows_per_salt)
    hot_keys = frequent_keys.orderBy(F.desc("count"), key).limit(num_partitions)
    return F.broadcast(hot_keys.select(key, num_salts.alias("salts")))


def join_state(rows: DataFrame, state: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Left-join ``state``, with one row per key, to a DataFrame in which most keys have few rows.

    The state is broadcast if it is small even when decompressed. Otherwise each side is shuffled
    once, and only the keys from ``find_hot_keys`` are salted, using the ``salt_by`` column.
    """
    if is_small(state, KEY_EXPANSION):
        return rows.join(F.broadcast(state), key, "left")
    hot_keys = find_hot_keys(rows, key, ROWS_PER_SALT)
    num_salts = F.coalesce("salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("salts")

    salted_state = add_salt(state, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted_rows = add_salt(rows, F.pmod(F.hash(salt_by), num_salts))
    return salted_rows.join(salted_state.hint("merge"), [key, "_salt"], "left").drop(
        "_salt"
    )


def semi_join(
    rows: DataFrame, keys: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns.

    The keys are broadcast if they are small, so a large table is filtered at the scan instead of
    shuffled. If given, ``bounded_by`` is an upper bound on ``keys`` and is used for the size check.
    """
    size_bound = keys if bounded_by is None else bounded_by
    distinct_keys = broadcast_if_small(
        aggregate_for_skew_join(keys, keys.columns), size_bound
    )
    return rows.join(distinct_keys, keys.columns, "left_semi")


def push_down_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Pre-filter a large table on the first column of a small set of ``keys``, before ``semi_join``.

    Unlike a join, an ``IN`` predicate is pushed down to the Parquet reader, which uses it to skip
    row groups and pages. If there are too many keys or the table is small, it is left unfiltered.
    """
    key_col = keys.columns[0]
    if is_small(rows) or not is_small(keys):
        return rows
    values = [
        row[0] for row in keys.select(key_col).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    ]
    return (
        rows
        if len(values) > MAX_PUSHDOWN_KEYS
        else rows.filter(F.col(key_col).isin(values))
    )


def lookup_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply ``semi_join`` to a stored table, with predicate pushdown if there are few keys."""
    return semi_join(push_down_keys(rows, keys), keys)


def join_aggregates(
    groups: DataFrame, keys: Sequence[str], *aggregate_dfs: DataFrame
) -> DataFrame:
    """Left-join tables that have one row per key, using null-safe equality on the join keys."""
    aliases = {key: f"_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    for aggregate_df in aggregate_dfs:
        groups = groups.join(
            aggregate_df.withColumnsRenamed(aliases), join_condition, "left"
        ).drop(*aliases.values())
    return groups


def join_counts(rows: DataFrame, key: str, *count_dfs: DataFrame) -> DataFrame:
    """Left-join count tables by matching their first column to ``key``. Missing counts become 0."""
    for count_df in count_dfs:
        right_key, *count_cols = count_df.columns
        rows = rows.join(
            count_df.withColumnRenamed(right_key, key), key, "left"
        ).withColumns({name: F.coalesce(name, F.lit(0)) for name in count_cols})
    return rows

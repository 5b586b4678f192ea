"""Deal records into weighted shards by rendezvous hashing, with built-in functions only.

Each shard draws a number from a hash of the record's key and its own id, and the best draw wins.
A shard's draws do not depend on the others. Adding, removing or reweighting one therefore moves
records only into or out of that shard. See Schindelhauer and Schomaker, "Weighted Distributed Hash
Tables" (SPAA 2005).
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.corpus import collection_literal, uniform
from runledger.operators.joins import shuffle_partitions
from runledger.operators.ordered import SlicedOrder

Weights = Mapping[int, float]


def equal_shards(count: int) -> dict[int, float]:
    """Shards 0 to ``count - 1``, all of one weight."""
    return dict.fromkeys(range(count), 1.0)


def shard_for_key(key: str, weights: Weights) -> Column:
    """The shard of each value of the column ``key``, with a chance in proportion to its weight.

    Keys are hashed as text, so widening their type moves nothing. Null is a key like any other, a
    shard of weight 0 stays empty, and equal draws go to the lower shard.
    """
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be above 0"
        )
    shards = collection_literal(
        [
            {"id": shard, "weight": weight}
            for shard, weight in weights.items()
            if weight
        ],
        "array<struct<id:int,weight:double>>",
    )

    def winner(hashed: Column) -> Column:
        def draw(shard: Column) -> Column:
            wait = -F.log(uniform(hashed, shard["id"])) / shard["weight"]
            return F.struct(wait.alias("wait"), shard["id"].alias("id"))

        return F.array_min(F.transform(shards, draw))["id"]

    # Passing the hash through an array of one has it computed once per row, not once per shard.
    return F.transform(F.array(F.xxhash64(F.col(key).cast("string"))), winner)[0]


def assign_shards(
    records: DataFrame, weights: Weights, key: str = "doc_id", identity: str = "doc_id"
) -> DataFrame:
    """All records and columns with their ``shard`` and ``slot``, replacing columns of those names.

    Records with one ``key`` share a shard; pass ``text`` to keep equal texts together. Slots number
    a shard's records from 0 without gaps, shuffled by a hash of ``identity``, and repeated rows get
    neighboring slots. Ranges of that hash are numbered in separate tasks, so neither a large shard
    nor a frequent key ends up in one.
    """
    rows = records.select(
        F.struct("*").alias("record"),
        shard_for_key(key, weights).alias("shard"),
        F.xxhash64(F.lit("slot"), F.col(identity).cast("string")).alias("place"),
        F.col(identity).alias("identity"),
    )
    largest_share = max(weights.values()) / sum(weights.values())
    slice_bits = math.ceil(4 * shuffle_partitions(rows) * largest_share).bit_length()
    slices = F.shiftright("place", 64 - slice_bits)
    numbered = SlicedOrder(["shard"], ["place", "identity"], slices).with_preceding(
        rows, sums={"slot": F.lit(1)}
    )
    record = (
        F.col("record")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot"))
    )
    return numbered.select(record.alias("record")).select("record.*")


def moved_records(
    records: DataFrame, before: Weights, after: Weights, key: str = "doc_id"
) -> DataFrame:
    """``key``, ``old_shard`` and ``new_shard`` of the records that a change of shards moves."""
    return records.select(
        key,
        shard_for_key(key, before).alias("old_shard"),
        shard_for_key(key, after).alias("new_shard"),
    ).filter(F.col("old_shard") != F.col("new_shard"))


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, as ``shard=N`` sorted by slot."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )

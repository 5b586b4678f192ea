"""Test rendezvous hashing against a reference implementation and verify its guarantees."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from runledger.llm.sharding import (
    assign_shards,
    equal_shards,
    moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.samples import DOCUMENTS_SCHEMA, with_conflicting_columns
from tests.support.compare import collect_tuples
from tests.support.rows import create_df

WEIGHTS = {0: 1.0, 1: 2.0, 5: 5.0, 7: 0.0}


@pytest.fixture
def many(spark):
    return spark.range(40_000).toDF("doc_id")


def assert_contiguous(assigned_df):
    assignments = collect_tuples(assigned_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    return sizes


def test_selects_shard_with_lowest_weighted_hash_score(many):
    def compute_score(key, shard):
        key_hash = xxh64_intdigest(str(key).encode(), 42).to_bytes(8, "little")
        bits = xxh64_intdigest(
            shard.to_bytes(4, "little"), xxh64_intdigest(key_hash, 42)
        )
        return -math.log(((bits >> 12) + 0.5) / 2**52) / WEIGHTS[shard]

    for key, shard in collect_tuples(
        many.limit(500).select("doc_id", shard_for_key("doc_id", WEIGHTS))
    ):
        assert shard == min(
            (0, 1, 5), key=lambda candidate: compute_score(key, candidate)
        )


def test_assigns_shards_by_weight_with_contiguous_slots_and_no_python_udfs(many):
    assigned_df = assign_shards(many, WEIGHTS)
    assert assert_contiguous(assigned_df) == pytest.approx(
        {0: 5000, 1: 10_000, 5: 25_000}, rel=0.04
    )
    assert collect_tuples(
        assign_shards(many.repartition(3), WEIGHTS)
    ) == collect_tuples(assigned_df)
    assert not re.search(
        "Python|Arrow", assigned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_resharding_moves_records_only_to_added_or_from_removed_shards(many):
    destinations = collect_tuples(
        moved_records(many, equal_shards(24), equal_shards(25)), "new_shard"
    )
    assert set(destinations) == {(24,)} and len(destinations) == pytest.approx(
        40_000 / 25, rel=0.1
    )
    assert set(
        collect_tuples(moved_records(many, WEIGHTS, WEIGHTS | {1: 0}), "old_shard")
    ) == {(1,)}


def test_assigns_all_edge_case_rows_and_colocates_equal_keys(spark, output):
    edge_cases = [
        (None, None),
        (None, ""),
        (1, "x" * 2_000_000),
        (2, "same"),
        (2, "same"),
        (3, "same"),
    ]
    df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, edge_cases))
    write_shards(assign_shards(df, equal_shards(24), key="text"), output)
    output_df = spark.read.parquet(output)
    assert sorted(output_df.columns) == sorted(df.columns)
    assert assert_contiguous(output_df).total() == 6
    assert collect_tuples(output_df, "doc_id", "text", "place") == collect_tuples(
        df, "doc_id", "text", "place"
    )
    assert (
        len(set(collect_tuples(output_df.filter(F.col("text") == "same"), "shard")))
        == 1
    )
    assert assign_shards(df.limit(0), WEIGHTS).count() == 0


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: math.nan}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", weights)

"""Tests for the cuckoo filter, and for the deduplication index against an in-memory reference."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from runledger.llm.cuckoo import CuckooFilter, FilterFullError, FilterTable
from runledger.llm.exact_dedup import DedupIndex, exact_duplicate_groups
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    NO_BROADCAST_CONF,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples
from tests.support.rows import create_df
from tests.support.settings import configured

GROUP = ("doc_id", "keep_id", "group_size", "kept")


def generate_random_keys(count, seed=0):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def expected_groups(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


def make_documents_df(spark, docs):
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in docs],
    )


def count_occupied_slots(table):
    return sum(
        np.count_nonzero(CuckooFilter(slots).slots)
        for _, slots in collect_tuples(table.filters)
    )


def test_filter_has_no_false_negatives_and_supports_deletion():
    keys = generate_random_keys(60_000)
    cuckoo = CuckooFilter.with_room(40_000)
    cuckoo.add(keys)
    assert np.count_nonzero(cuckoo.slots) / cuckoo.slots.size > 0.9
    assert cuckoo.contains(keys).all()
    assert cuckoo.contains(generate_random_keys(100_000, seed=1)).mean() < 5e-4
    cuckoo.remove(keys[:30_000])
    assert (
        cuckoo.contains(keys[30_000:]).all()
        and cuckoo.contains(keys[:30_000]).mean() < 5e-4
    )
    cuckoo.remove(keys[30_000:])
    assert not cuckoo.slots.any()
    with pytest.raises(FilterFullError):
        cuckoo.add(generate_random_keys(70_000))


def test_add_missing_reports_one_miss_per_distinct_key():
    keys = np.repeat(generate_random_keys(500), 3)
    assert (~CuckooFilter.with_room(500).add_missing(keys)).sum() == 500


def test_filter_is_rebuilt_from_stored_keys_on_overflow(spark):
    keys_df = spark.range(5000).select("id", F.xxhash64("id").alias("key"))
    initial_df = keys_df.filter(F.col("id") < 20)
    remaining_df = keys_df.filter(F.col("id") >= 20)
    initial_table, _ = FilterTable.empty(spark, 2).apply(
        CuckooFilter.add, initial_df, initial_df.limit(0)
    )
    rebuilt_table, _ = initial_table.apply(CuckooFilter.add, remaining_df, initial_df)
    assert (
        count_occupied_slots(initial_table),
        count_occupied_slots(rebuilt_table),
    ) == (20, 5000)
    assert (
        rebuilt_table.apply(CuckooFilter.contains, keys_df, keys_df)[1].count() == 5000
    )


def test_edge_case_groups_match_reference(spark, monkeypatch):
    monkeypatch.setattr("runledger.llm.exact_dedup.MOST_BROADCAST_IDS", 0)
    long_text = generate_text(0, 300_000)
    texts = [None, "", " \t\x0b", "a b", "ab", "a\nb", "a\xa0b", "A b"]
    texts += [long_text, long_text + " ", long_text + "x"]
    docs = [
        *enumerate(texts),
        (3, "a b"),
        *((doc_id, "hot") for doc_id in range(100, 3000)),
    ]
    with configured(spark, NO_BROADCAST_CONF):
        groups_df = exact_duplicate_groups(
            with_conflicting_columns(make_documents_df(spark, docs))
        )
        assert collect_tuples(groups_df, *GROUP) == expected_groups(docs)


def test_handles_empty_input_and_keeps_null_ids(spark):
    assert exact_duplicate_groups(documents(spark, [])).count() == 0
    groups_df = exact_duplicate_groups(
        make_documents_df(spark, [(None, "a"), (1, "a")])
    )
    assert collect_tuples(groups_df, *GROUP) == [(1, 1, 1, True), (None, None, 1, True)]


def test_rows_with_duplicate_ids_are_grouped_and_looked_up_by_text(spark):
    docs = [(1, "a"), (5, "a"), (5, "b"), (8, "b"), (9, "")]
    index = DedupIndex.empty(spark).insert(make_documents_df(spark, docs))
    assert collect_tuples(index.groups(), *GROUP) == expected_groups(docs)
    query_docs = [(2, None), (3, "b"), (3, "b"), (3, "c"), (None, "a")]
    expected = [(2, True), (3, False), (3, True), (3, True), (None, False)]
    assert (
        collect_tuples(index.lookup(make_documents_df(spark, query_docs))) == expected
    )


def test_false_positive_key_gets_its_own_fingerprint(spark):
    distinct_df = spark.range(150_000).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    assert (
        count_occupied_slots(DedupIndex.empty(spark).insert(distinct_df).filters)
        == 150_000
    )


def test_inserts_and_deletes_are_exact_despite_hash_collisions(spark, output):
    def first_letter_digest(content):
        return F.left(content, F.lit(1)).cast("binary")

    docs = {1: "apple", 2: "app le", 3: "avocado", 4: "berry", 5: "cherry"}
    DedupIndex.empty(spark, first_letter_digest).insert(
        make_documents_df(spark, docs.items())
    ).save(output)

    upserts = {5: "avocado ", 6: "a p p l e", 7: "apricot"}
    index = DedupIndex.load(spark, output, first_letter_digest).insert(
        make_documents_df(spark, upserts.items())
    )
    index = index.delete(make_documents_df(spark, [(1, None), (4, None), (99, None)]))
    docs = {
        doc_id: text
        for doc_id, text in (docs | upserts).items()
        if doc_id not in (1, 4)
    }
    assert collect_tuples(index.groups(), *GROUP) == expected_groups(docs.items())
    assert count_occupied_slots(index.filters) == 1
    lookup_df = index.lookup(
        documents(spark, ["apple", "apricot", "almond", "berry", "cherry"])
    )
    assert [row[1] for row in collect_tuples(lookup_df)] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_stores_each_text_once_despite_duplicate_rows_and_ids(spark):
    def make_batch(*rows):
        return create_df(spark, "doc_id bigint, text string", rows)

    index = DedupIndex.empty(spark).insert(make_batch((20, "a")))
    index = index.insert(make_batch((9, "a"), (9, "b"), (9, "b"))).insert(
        make_batch((30, "a"))
    )
    assert collect_tuples(index.groups(), "doc_id", "group_size") == [
        *[(9, 2), (9, 2)],
        *[(9, 3), (20, 3), (30, 3)],
    ]
    assert collect_tuples(index.contents, "content_id", "content") == [
        (9, "b"),
        (20, "a"),
    ]

"""Test SimHash fingerprints and connected components against brute-force implementations."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from runledger.llm import simhash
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


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text, shingle_size=3):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^ \t-\r]+", lowercased)
    offsets = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in offsets
    ]
    majority_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return signed(sum(1 << bit for bit in majority_bits))


def reference_components(fingerprints, max_distance):
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            labels[a] != labels[b]
            and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return list(enumerate(labels))


@pytest.mark.parametrize("length", [1, 3])
def test_fingerprints_match_reference_implementation(spark, length):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one TWO",
        "a b c d",
        "É é\xa0x\x1cy\x0bz w",
        "a " * 9,
    ]
    texts += [generate_text(1, 60_000), "x" * 300_000 + " y"]
    actual = collect_tuples(
        simhash.compute_fingerprints(documents(spark, texts), length)
    )
    assert actual == [
        (n, reference_fingerprint(text, length)) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "max_distance, bucket_rows", [(2, 1024), (2, 16), (3, 64), (0, 1024)]
)
def test_components_match_brute_force_with_skewed_buckets(
    spark, max_distance, bucket_rows
):
    rng = Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(30)] + [0, 2**63, 2**64 - 1]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        fingerprints.append(
            rng.choice([fingerprints[0], fingerprints[-1], rng.choice(fingerprints)])
            ^ flip_mask
        )
    rng.shuffle(fingerprints)
    df = create_df(
        spark, "doc_id bigint, fingerprint bigint", enumerate(map(signed, fingerprints))
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    with configured(spark, NO_BROADCAST_CONF | small_batch_conf):
        actual = simhash.with_components(df, max_distance, bucket_rows)
        assert collect_tuples(actual, "doc_id", "component_id") == reference_components(
            fingerprints, max_distance
        )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(2, 8000)
    texts = [
        text,
        text.upper() + " more",
        generate_text(3, 8000),
        None,
        "",
        *["hot copy"] * 2000,
    ]
    df = with_conflicting_columns(documents(spark, texts))
    deduped_df = simhash.drop_near_duplicates(df.union(df))
    assert collect_tuples(deduped_df) == [
        row for row in collect_tuples(df) if row[0] in (0, 2, 3, 5)
    ]


def test_id_with_two_fingerprints_does_not_merge_clusters(spark):
    distant_hash = signed(2**64 - 256)
    rows = [
        (1, 0),
        (5, 1),
        (5, distant_hash),
        (8, distant_hash + 1),
        (None, distant_hash),
    ]
    actual = simhash.with_components(
        create_df(spark, "doc_id bigint, fingerprint bigint", rows)
    )
    assert set(collect_tuples(actual)) == {
        (*row, min_id) for row, min_id in zip(rows, [1, 1, 5, 5, None])
    }


def test_keeps_distinct_texts_with_same_id(spark):
    duplicate_text, unique_text, second_text, third_text = (
        generate_text(seed, 200) for seed in range(4)
    )
    expected = [
        (1, duplicate_text, "xx", "a"),
        (5, unique_text, "xx", "a"),
        (6, second_text, "xx", "a"),
    ]
    expected.append((6, third_text, "xx", "a"))
    duplicates = [
        (5, duplicate_text, "xx", "a"),
        (1, duplicate_text, "xx", "b"),
        (7, third_text, "xx", "a"),
    ]
    for rows in (expected + duplicates, duplicates + expected):
        deduped_df = simhash.drop_near_duplicates(
            create_df(spark, DOCUMENTS_SCHEMA, rows)
        )
        assert collect_tuples(deduped_df) == sorted(expected)


def test_empty_input_produces_no_clusters(spark):
    assert simhash.near_duplicate_classes(documents(spark, [])).count() == 0

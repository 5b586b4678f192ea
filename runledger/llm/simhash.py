"""Cluster near-duplicate documents by SimHash fingerprint.

If two fingerprints differ in at most ``k`` bits, then for any split of the bits into blocks, they
match on all but at most ``k`` blocks. Distinct fingerprints are therefore bucketed by every block
combination that omits ``k`` blocks, and Hamming distance is verified within each bucket. See Manku
et al., "Detecting Near-Duplicates for Web Crawling" (WWW 2007).

Exact duplicates share a fingerprint, which is processed once. Oversized buckets are split again on
their remaining bits in the same way, so no edge is lost. Each bucket emits a spanning forest of its
edges.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from runledger.llm.corpus import collection_literal, row_key
from runledger.llm.texts import as_bytes, map_texts
from runledger.operators.components import connected_components
from runledger.operators.joins import join_salted
from runledger.session import ship_package
from runledger.sources.files import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_ROWS = 1024

# Long texts are shingled in chunks of about 256 KB that end on a word boundary.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles for each chunk of the text."""
    words = []
    has_full_shingle = False
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, text in zip(bit_votes, as_bytes(texts)):
        for shingles in _shingles(text, shingle_words):
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
            text_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return pa.array(np.packbits(bit_votes > 0).view("<i8"))


def _fingerprint_column(spark: SparkSession, shingle_words: int) -> Column:
    return map_texts(spark, partial(_compute_simhashes, shingle_words), "bigint").alias(
        "fingerprint"
    )


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each document's full ``text``.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles, counting duplicates, so a tie leaves it unset. A text with
    too few words forms a single shingle, and a null or blank text has fingerprint 0.
    """
    return documents.select(
        "doc_id", _fingerprint_column(documents.sparkSession, shingle_words)
    )


def refine_masks(mask: int, max_distance: int) -> list[int]:
    """Return wider masks such that near-duplicates matching on ``mask`` match on at least one.

    The unmasked bits are split round-robin into blocks, and each new mask omits ``max_distance``
    of those blocks.
    """
    free_bits = [
        bit
        for bit in [*(1 << shift for shift in range(63)), -(1 << 63)]
        if not mask & bit
    ]
    num_blocks = min(max_distance + 2, len(free_bits))
    blocks = [sum(free_bits[offset::num_blocks]) for offset in range(num_blocks)]
    return [
        mask | sum(subset) for subset in combinations(blocks, num_blocks - max_distance)
    ]


def _bounded_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Bucket distinct fingerprints so that every near-duplicate pair shares at least one bucket.

    No bucket has more than ``bucket_rows`` rows.
    """
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    pending, masks, completed = (
        fingerprints.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        refined = {str(mask): refine_masks(mask, max_distance) for mask in masks}
        child_masks = collection_literal(refined, "map<string,array<bigint>>")[
            F.col("mask").cast("string")
        ]
        keyed = pending.withColumn("mask", F.explode(child_masks))
        # Deduplicate, because two oversized buckets can split into the same sub-bucket.
        keyed = (materialize(keyed.distinct()) if completed else keyed).withColumn(
            "bucket", bucket
        )
        sizes = keyed.groupBy("bucket", "mask").agg(F.count("*").alias("size"))
        oversized = materialize(sizes.filter(F.col("size") > bucket_rows))
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            flagged = join_salted(
                keyed, oversized, ["bucket", "mask"], "fingerprint", "left"
            )
            pending = flagged.filter(F.col("size").isNotNull()).select(
                "fingerprint", "mask"
            )
            keyed = flagged.filter(F.col("size").isNull())
        completed.append(keyed.select("bucket", "fingerprint"))
    return reduce(DataFrame.union, completed)


def _spanning_edges(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Verify pairs within complete buckets and link each fingerprint to its component's minimum."""
    buckets = rows[0]
    fingerprints = rows[1].view(np.uint64)
    nodes, node_ids = np.unique(rows[1], return_inverse=True)
    left, pairs = np.arange(len(buckets)), []
    for offset in count(1):
        left = left[left + offset < len(buckets)]
        left = left[buckets[left] == buckets[left + offset]]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= max_distance
        ]
        pairs.append(np.stack([node_ids[matches], node_ids[matches + offset]]))
        if not len(left):
            break
    edges = np.hstack(pairs)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
    non_root = nodes[parent] != nodes
    return pa.record_batch({"node": nodes[non_root], "other": nodes[parent[non_root]]})


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [carryover, np.stack([column.to_numpy() for column in batch.columns])]
        )
        complete, carryover = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _spanning_edges(complete, max_distance)
    yield _spanning_edges(carryover, max_distance)


def _component_roots(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` that has an edge to its connected component's ``root``."""
    ship_package(fingerprints.sparkSession)
    edges = (
        _bounded_buckets(fingerprints.select("fingerprint"), max_distance, bucket_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_link_buckets, max_distance), "node bigint, other bigint")
    )
    non_roots = connected_components(edges).toDF("fingerprint", "root")
    return non_roots.union(non_roots.select("root").distinct().select("root", "root"))


def _with_component_min(
    fingerprints: DataFrame, value_col: str, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Add a ``lowest`` column with the minimum of ``value_col`` in each row's component.

    Components depend only on fingerprints, so an id with several texts does not merge them.
    """
    if not 0 <= max_distance < bucket_rows.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of bucket_rows"
        )
    distinct = materialize(
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min(value_col).alias("own"), (F.count("*") > 1).alias("shared"))
    )
    members = materialize(
        distinct.join(
            _component_roots(distinct, max_distance, bucket_rows), "fingerprint", "left"
        )
        .filter(F.col("shared") | F.col("root").isNotNull())
        .select("fingerprint", "own", F.coalesce("root", "fingerprint").alias("root"))
    )
    minima = members.groupBy("root").agg(F.min("own").alias("lowest"))
    components = materialize(
        join_salted(members, minima, ["root"], "fingerprint").select(
            "fingerprint", "lowest"
        )
    )
    return join_salted(
        fingerprints, components, ["fingerprint"], "doc_id", "left"
    ).withColumn(
        "lowest", F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", value_col))
    )


def with_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the component's minimum ``doc_id``.

    ``fingerprints`` is read twice, so it should be materialized. ``bucket_rows`` limits the work
    per bucket and does not affect the result.
    """
    fingerprints = fingerprints.select(F.col("doc_id").cast("bigint"), "fingerprint")
    return _with_component_min(
        fingerprints, "doc_id", max_distance, bucket_rows
    ).select("doc_id", "fingerprint", F.col("lowest").alias("component_id"))


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Null and blank texts are treated as exact duplicates and share a component. Rows with a null id
    get no component. Rows that share an id are each assigned based on their own text.
    """
    return with_components(
        materialize(compute_fingerprints(documents, shingle_words)), max_distance
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per near-duplicate component and all rows with a null id, with all columns.

    The row with the lowest id is kept. Ties are broken by text hash and then by the remaining
    columns, so the result does not depend on row order.
    """
    fingerprint = _fingerprint_column(documents.sparkSession, shingle_words)
    fingerprints = materialize(
        documents.select("doc_id", row_key().alias("row"), fingerprint)
    )
    clustered = _with_component_min(fingerprints, "row", max_distance, MAX_BUCKET_ROWS)
    keep_keys = clustered.filter(F.col("row") == F.col("lowest")).select("row.*")
    keyed = documents.select(row_key().alias("row"), F.struct("*").alias("document"))
    keyed = keyed.select("row.*", "document")
    first_document = F.min_by(
        "document", F.to_json(F.col("document").dropFields("text"))
    )
    deduplicated = (
        keyed.join(keep_keys, keep_keys.columns, "left_semi")
        .groupBy(keep_keys.columns)
        .agg(first_document)
    )
    return (
        keyed.filter(F.col("doc_id").isNull()).union(deduplicated).select("document.*")
    )

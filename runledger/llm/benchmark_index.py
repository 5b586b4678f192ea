"""A BM25 inverted index of benchmark items, built with Spark and split into bounded-size shards.

Terms are word n-grams. Unigrams are shared by any two texts in the same language and would give
block-max WAND little to prune. Long items are indexed in chunks (the ``piece`` column), so that
each chunk of a leaked item fits entirely within one passage of the contaminated text.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.texts import map_texts, split_words, word_ids
from runledger.llm.wand import PostingLists
from runledger.operators.joins import join_salted
from runledger.sources.files import materialize

# Standard BM25 parameters: term frequency saturation and length normalization strength.
K1, B = 1.2, 0.75

# Maximum terms per chunk. Passages are twice this long and use this value as their stride.
TERMS_PER_CHUNK = 64
# Adjacent chunks overlap by this many terms, so a boundary cannot halve a short excerpt's score.
OVERLAP_TERMS = 16
MIN_ITEM_WORDS = 4


class RetrievedItem(NamedTuple):
    """A benchmark item matched by passages of a text. Words are encoded as vocabulary ids."""

    row: int
    item_id: int | None
    score: float
    question: list[int]
    answer: list[int]
    surroundings: list[np.ndarray]


def folded_words(texts: pa.Array) -> pa.ListArray:
    """Tokenize texts into case-folded words without punctuation. Each Han character is a word."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return split_words(
        pc.replace_substring_regex(texts, r"(\p{Han})|[^\x00-\x7F\pL\pM\pN]", r" \1 ")
    )


def _merge_spans(starts: list[int], length: int) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent fixed-length spans, clamping start offsets to 0."""
    sorted_starts = np.unique(starts)
    for group in np.split(
        sorted_starts, np.flatnonzero(np.diff(sorted_starts) > length) + 1
    ):
        yield max(group[0], 0), group[-1] + length


class IndexShard:
    """In-memory postings and words for a subset of the items, broadcast to the search tasks."""

    def __init__(self, items: pa.Table, postings: pa.Table, term_words: int):
        items = items.sort_by("item")
        words = items["words"].combine_chunks()
        self.term_words = term_words
        self.vocabulary = pc.unique(words.values)
        self.item_ids = items["item_id"].to_pylist()
        self.words = word_ids(words.values, self.vocabulary)
        self.starts = words.offsets.to_numpy()
        self.answer_starts = self.starts[:-1] + items["question_words"].to_numpy()

        # Sort so that short chunks, whose terms have the highest impacts, get the lowest entry ids.
        postings = postings.sort_by(
            [(name, "ascending") for name in ("total", "item", "piece")]
        )
        item_idx = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        is_new_entry = (
            np.diff(self.starts[item_idx] + postings["piece"].to_numpy(), prepend=-1)
            != 0
        )
        positions = self.starts[item_idx] + postings["place"].to_numpy()
        self.terms, term_ids = np.unique(
            self._terms_at(self.words, positions), return_inverse=True
        )
        self.item_of_entry = item_idx[is_new_entry]
        self.lists = PostingLists(
            term_ids, np.cumsum(is_new_entry) - 1, postings["impact"].to_numpy()
        )

    def _terms_at(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        codes = np.zeros(len(positions), np.int64)
        for offset in range(self.term_words):
            codes = codes * len(self.vocabulary) + words[positions + offset]
        return codes

    def _passage_terms(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return distinct (passage start offset, indexed term id) pairs as two parallel arrays."""
        positions = np.arange(len(words) - self.term_words + 1)
        for offset in range(self.term_words):
            positions = positions[words[positions + offset] >= 0]
        term_ids = word_ids(
            pa.array(self._terms_at(words, positions)), pa.array(self.terms)
        )
        positions = positions[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        rows = np.searchsorted(starts, positions, "right") - 1
        latest_starts = positions - (positions - starts[rows]) % TERMS_PER_CHUNK
        passages = np.stack(
            [latest_starts, np.maximum(latest_starts - TERMS_PER_CHUNK, starts[rows])]
        )
        within_text = positions + self.term_words <= starts[rows + 1]
        unique_pairs = np.unique(
            (passages * len(self.terms) + term_ids)[:, within_text]
        )
        return np.divmod(unique_pairs, len(self.terms))

    def search(self, texts: pa.Array, min_score: float) -> Iterator[RetrievedItem]:
        """Query the index with every passage, yielding each retrieved item once per text."""
        tokenized = folded_words(texts)
        words = word_ids(tokenized.values, self.vocabulary)
        starts = tokenized.offsets.to_numpy()
        passages, term_ids = self._passage_terms(words, starts)
        hits = defaultdict(list)
        for passage, entry, score in self.lists.retrieve(passages, term_ids, min_score):
            row = int(np.searchsorted(starts, passage, "right")) - 1
            hits[row, self.item_of_entry[entry]].append((score, passage - starts[row]))
        for (row, item), matches in hits.items():
            start = self.starts[item]
            answer_start = self.answer_starts[item]
            end = self.starts[item + 1]
            text_words, margin = words[starts[row] : starts[row + 1]], end - start
            span_starts = [position - margin for _, position in matches]
            spans = _merge_spans(span_starts, 2 * (TERMS_PER_CHUNK + margin))
            yield RetrievedItem(
                row,
                self.item_ids[item],
                min(max(matches)[0], 1.0),
                self.words[start:answer_start].tolist(),
                self.words[answer_start:end].tolist(),
                [text_words[span_start:span_end] for span_start, span_end in spans],
            )


def _build_postings(
    items: DataFrame, term_words: int, num_chunks: int, num_terms: int
) -> DataFrame:
    """Compute BM25 term weights per chunk, normalized by the chunk's self-score (``total``)."""
    position = F.col("place")
    chunk_window = Window.partitionBy("item", "piece")
    start, next_start = (
        F.floor(chunk_idx * (F.col("terms") - OVERLAP_TERMS) / F.col("pieces"))
        for chunk_idx in (F.col("piece"), F.col("piece") + 1)
    )
    term = F.array_join(F.slice("words", position.cast("int") + 1, term_words), " ")
    term_counts = materialize(
        items.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumn(
            "place", F.explode(F.sequence(start, next_start + OVERLAP_TERMS - 1))
        )
        .groupBy("item", "piece", term.alias("term"))
        .agg(F.count("*").alias("frequency"), F.min(position).alias("place"))
        .withColumn("length", F.sum("frequency").over(chunk_window))
    )
    idf_expr = F.log1p((num_chunks - F.count("*") + 0.5) / (F.count("*") + 0.5))
    term_idf = term_counts.groupBy("term").agg(idf_expr.alias("idf"))
    length_norm = K1 * (1 - B + B * F.col("length") * num_chunks / num_terms)
    weight = (
        F.col("idf")
        * F.col("frequency")
        * (K1 + 1)
        / (F.col("frequency") + length_norm)
    )
    return (
        join_salted(term_counts, term_idf, ["term"], "item")
        .withColumn("total", F.sum(weight).over(chunk_window))
        .select(
            "item", "piece", "place", "total", (weight / F.col("total")).alias("impact")
        )
    )


def build_index(
    items: DataFrame, term_words: int = 3, shard_words: int = 1_000_000
) -> list[Broadcast]:
    """Index ``item_id``, ``question`` and ``answer``, returning a broadcast per ``IndexShard``.

    Items are hash-partitioned into shards of roughly ``shard_words`` words, which bounds the size
    of each broadcast. Term statistics are global, so scores do not depend on the sharding. A null
    question or answer is treated as empty, and rows are deduplicated. Items with fewer than
    ``MIN_ITEM_WORDS`` words are excluded because any text could contain them by chance.
    """
    if not 1 <= term_words <= MIN_ITEM_WORDS:
        raise ValueError(f"term_words must lie between 1 and {MIN_ITEM_WORDS}")
    spark = items.sparkSession
    question, answer = (
        map_texts(spark, folded_words, "array<string>", column).alias(column)
        for column in ("question", "answer")
    )
    num_strides = F.ceil(
        (F.col("terms") - OVERLAP_TERMS) / (TERMS_PER_CHUNK - OVERLAP_TERMS)
    )
    tokenized = materialize(
        items.select(F.col("item_id").cast("bigint"), question, answer)
        .select(
            "item_id",
            F.size("question").alias("question_words"),
            F.concat("question", "answer").alias("words"),
        )
        .filter(F.size("words") >= MIN_ITEM_WORDS)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "question_words", "words"))
        .withColumn("terms", F.size("words") - term_words + 1)
        .withColumn("pieces", F.greatest(num_strides, F.lit(1)))
    )
    terms_with_overlap = F.col("terms") + (F.col("pieces") - 1) * OVERLAP_TERMS
    num_chunks, num_terms = tokenized.agg(
        F.sum("pieces"), F.sum(terms_with_overlap)
    ).first()
    if not num_chunks:
        return []
    postings = materialize(
        _build_postings(tokenized, term_words, num_chunks, num_terms)
    )
    num_shards = math.ceil(num_terms / shard_words)
    shards = []
    for shard_id in range(num_shards):
        in_shard = F.pmod("item", num_shards) == shard_id
        if (shard_items := tokenized.filter(in_shard).toArrow()).num_rows:
            shard = IndexShard(
                shard_items, postings.filter(in_shard).toArrow(), term_words
            )
            shards.append(spark.sparkContext.broadcast(shard))
    return shards

"""Detect and remove training documents that leak benchmark items.

Each document passage queries a BM25 index of the items using block-max WAND. Every item that meets
the score threshold is then verified by measuring how much of its question and answer appears in or
near the passages that retrieved it. The corpus is scanned once per index shard and not shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.benchmark_index import RetrievedItem
from runledger.llm.corpus import coalesce_empty, row_key
from runledger.llm.texts import map_texts

MATCHES_TYPE = (
    "array<struct<score:double,item_id:bigint,"
    "question_overlap:double,answer_overlap:double,leak:string>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "item_id": pa.int64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "leak": pa.string(),
    }
)


def _word_ngrams(words: list[int], n: int) -> list[tuple[int, ...]]:
    return list(zip(*(words[offset:] for offset in range(n))))


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for retrieving benchmark items and classifying them as leaked.

    A passage retrieves an item if it reaches ``min_score`` times the item's BM25 score against
    itself. The overlap of a question or answer is the fraction of its words covered by n-grams of
    length ``run_words`` that also occur in the text. A part is present if its overlap is at least
    ``min_overlap``. An item has leaked if its present parts have at least ``min_words`` matched
    words (or all words of a shorter item), or if ``excerpt_words`` consecutive words match, even
    across the boundary between question and answer.
    """

    min_score: float = 0.1
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    excerpt_words: int = 13

    def __post_init__(self):
        if not 0.001 <= self.min_score <= 1:
            raise ValueError("min_score must lie between 0.001 and 1")

    def _repeated(self, part: list[int], contexts: list[list[int]]) -> np.ndarray:
        n = min(self.run_words, len(part))
        context_ngrams = {
            ngram for words in contexts for ngram in _word_ngrams(words, n)
        }
        is_matched = np.zeros(len(part), bool)
        for start, ngram in enumerate(_word_ngrams(part, n)):
            if ngram in context_ngrams:
                is_matched[start : start + n] = True
        return is_matched

    def _has_excerpt(self, item_words: list[int], contexts: list[list[int]]) -> bool:
        runs = groupby(self._repeated(item_words, contexts).tolist())
        return any(sum(run) >= self.excerpt_words for _, run in runs)

    def verify(self, candidate: RetrievedItem) -> dict:
        """Compute a retrieved item's overlaps and determine which parts leaked, if any."""
        contexts = [words.tolist() for words in candidate.surroundings]
        masks = {
            "question": self._repeated(candidate.question, contexts),
            "answer": self._repeated(candidate.answer, contexts),
        }
        item_words = candidate.question + candidate.answer
        overlaps = {
            name: float(mask.mean()) for name, mask in masks.items() if len(mask)
        }
        present_parts = [
            name for name, overlap in overlaps.items() if overlap >= self.min_overlap
        ]
        leak_type = None
        if sum(masks[name].sum() for name in present_parts) >= min(
            self.min_words, len(item_words)
        ):
            leak_type = "_and_".join(present_parts)
        elif self._has_excerpt(item_words, contexts):
            leak_type = "excerpt"
        return {
            "score": round(candidate.score, 6),
            "item_id": candidate.item_id,
            "leak": leak_type,
            **{f"{name}_overlap": overlap for name, overlap in overlaps.items()},
        }


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split rows of ``item_id`` and ``text`` into ``item_id``, ``question`` and ``answer``.

    The answer is the text after the last question mark, falling back to the last sentence or line.
    A single-sentence item has an empty answer.
    """
    text = F.regexp_replace(coalesce_empty("text"), r"(?<!\s)\s++\z", "")
    question_prefix, sentence_prefix = (
        F.nullif(F.regexp_extract(text, rf"(?s)\A.*(?:{delimiter})", 0), F.lit(""))
        for delimiter in (r"\?\s", r"[.!]\s|\n")
    )
    question = F.coalesce(question_prefix, sentence_prefix, text)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _shard_matches(spark: SparkSession, shard: Broadcast, rules: LeakRules) -> Column:
    def match_batch(texts: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for candidate in shard.value.search(texts, rules.min_score):
            matches[candidate.row].append(rules.verify(candidate))
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    return map_texts(spark, match_batch, MATCHES_TYPE)


def _with_matches(
    documents: DataFrame, index: Sequence[Broadcast], rules: LeakRules
) -> DataFrame:
    """Return each input row as a ``document`` struct alongside its ``matches``."""
    spark = documents.sparkSession
    document = F.struct("*").alias("document")
    no_matches = F.array().cast(MATCHES_TYPE)
    match_cols = [_shard_matches(spark, shard, rules) for shard in index] or [
        no_matches
    ]
    if len(match_cols) == 1:
        return documents.select(document, match_cols[0].alias("matches"))
    # A task holds one shard at a time, so each shard gets a separate scan that emits only hits.
    join_key = row_key().alias("row")
    shard_hits = (
        documents.select(join_key, match_col.alias("matches")).select(
            "row", F.explode("matches")
        )
        for match_col in match_cols
    )
    hits = (
        reduce(DataFrame.union, shard_hits)
        .groupBy("row")
        .agg(F.collect_set("col").alias("found"))
    )
    return (
        documents.select(join_key, document)
        .join(hits, "row", "left")
        .select("document", F.coalesce("found", no_matches).alias("matches"))
    )


def confirmed_leaks(matches: Column | str) -> Column:
    """Filter an array of matches to those verified as leaks."""
    return F.filter(matches, lambda match: match["leak"].isNotNull())


def match_items(
    documents: DataFrame, index: Sequence[Broadcast], rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id`` and ``matches``, the items retrieved by ``text``, by descending score.

    A match has ``score``, ``item_id``, ``question_overlap`` and ``answer_overlap`` (null for an
    empty part), and ``leak``: ``question_and_answer``, ``question``, ``answer``, ``excerpt``, or
    null if verification rejected it. Ties are broken by descending item ID. The output has one row
    per input row, including duplicates and rows with a null ID. Null or empty texts and an empty
    index produce no matches. Long texts are searched in full.
    """
    return _with_matches(documents.select("doc_id", "text"), index, rules).select(
        "document.doc_id", F.sort_array("matches", asc=False).alias("matches")
    )


def drop_contaminated(
    documents: DataFrame, index: Sequence[Broadcast], rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop documents in which ``match_items`` finds a leak, preserving all columns."""
    matched = _with_matches(documents, index, rules)
    return matched.filter(F.size(confirmed_leaks("matches")) == 0).select("document.*")

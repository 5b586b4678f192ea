"""Detect license text using a positional inverted index of each template's rarest words.

Texts are read once and encoded as the positions of words in the template vocabulary. The words of
each template with the highest inverse document frequency (IDF) over the corpus become its anchors,
and only anchors are indexed. Document terms are joined to these postings, and hits are grouped by
the template start position they imply. A template matches if a group covers enough of its total
anchor IDF and contains an exact match of every key phrase.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.llm.corpus import row_key
from runledger.llm.license_templates import MENTIONS, NOTICES, Template
from runledger.llm.texts import map_texts, split_words, word_ids
from runledger.session import create_small_dataframe
from runledger.sources.files import materialize

# Postings are broadcast, and their count is bounded by the total number of template words.
MAX_TEMPLATE_WORDS = 1_000_000

_POSTING_SCHEMA = (
    "term int, name string, label string, offset int, share double, slack int, phrases int,"
    " phrase int, phrase_terms array<int>, phrase_offset int"
)


def _tokenize(*texts: str) -> list[list[str]]:
    return split_words(pa.array(texts, pa.string())).to_pylist()


def _encode_license_words(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    """Return each text's word count and the positions and term ids of its in-vocabulary words."""
    words = split_words(texts)
    terms = word_ids(words.values, vocabulary)
    starts = words.offsets.to_numpy()
    in_vocab = np.flatnonzero(terms >= 0)
    offsets = np.searchsorted(in_vocab, starts).astype(np.int32)
    positions = in_vocab - np.repeat(starts[:-1], np.diff(offsets))
    lists = (
        pa.ListArray.from_arrays(offsets, v.astype(np.int32))
        for v in (positions, terms[in_vocab])
    )
    return pa.StructArray.from_arrays(
        [np.diff(starts), *lists], ["n_words", "places", "terms"]
    )


def _build_postings(
    template: Template,
    term_ids: Mapping[str, int],
    idf: Mapping[str, float],
    max_anchors: int,
) -> Iterator[tuple]:
    """Yield a posting for each anchor occurrence and for the rarest word of each key phrase.

    Key phrase postings include the phrase's terms so the full phrase can be verified at each hit.
    """
    words, *phrases = _tokenize(
        template.text, *(template.key_phrases or [template.text])
    )
    by_rarity = sorted(set(words), key=lambda word: (-idf[word], word))
    anchors = by_rarity[: min(max_anchors, math.ceil(len(by_rarity) / 2))]
    weights = {
        offset: idf[word] for offset, word in enumerate(words) if word in anchors
    }
    slack = len(words) // 4 if template.key_phrases else 0

    def make_posting(offset: int, *phrase_fields) -> tuple:
        idf_fraction = weights.get(offset, 0.0) / sum(weights.values())
        base_fields = (
            template.name,
            template.label,
            offset,
            idf_fraction,
            slack,
            len(phrases),
        )
        return term_ids[words[offset]], *base_fields, *phrase_fields

    yield from (make_posting(offset, None, None, None) for offset in weights)
    for phrase_id, phrase in enumerate(phrases):
        starts = [
            n
            for n in range(len(words))
            if phrase and words[n : n + len(phrase)] == phrase
        ]
        if not starts:
            raise ValueError(f"a key phrase of {template.name} is not part of its text")
        rarest_idx = phrase.index(min(phrase, key=by_rarity.index))
        yield make_posting(
            starts[0] + rarest_idx,
            phrase_id,
            [term_ids[word] for word in phrase],
            rarest_idx,
        )


def _compute_idf(encoded_df: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    terms_df = encoded_df.select(F.explode(F.array_distinct("terms")).alias("term"))
    doc_freq = dict(terms_df.groupBy("term").count().collect())
    n_docs = encoded_df.count()
    return {
        word: math.log((n_docs + 2) / (doc_freq.get(term_id, 0) + 1))
        for term_id, word in enumerate(vocabulary)
    }


def _find_anchor_hits(encoded_df: DataFrame, postings: DataFrame) -> DataFrame:
    """Return anchor hits with the implied template start (``origin``) and verified ``phrase``."""
    start = F.col("index") - F.col("phrase_offset")
    length = F.size("phrase_terms")
    is_contiguous = (
        F.get("places", start + length - 1) - F.get("places", start) == length - 1
    )
    verified = F.when(
        is_contiguous, F.slice("terms", start + 1, length) == F.col("phrase_terms")
    )
    return (
        encoded_df.select(
            "row", "places", "terms", F.posexplode("terms").alias("index", "term")
        )
        .join(F.broadcast(postings), "term")
        .select(
            *("row", "name", "label", "offset", "share", "slack", "phrases"),
            (F.get("places", "index") - F.col("offset")).alias("origin"),
            F.when(verified, F.col("phrase")).alias("phrase"),
        )
    )


def _match_templates(hits: DataFrame, min_score: float) -> DataFrame:
    """Group hits by origin into scored matches, allowing ``slack`` inserted or deleted words."""
    by_origin = Window.partitionBy("row", "name").orderBy("origin")
    is_new_region = F.col("origin") - F.lag("origin").over(by_origin) > F.col("slack")
    start = F.greatest(F.mode("origin", deterministic=True), F.lit(0))
    weights = F.sort_array(F.collect_set(F.struct("offset", "share")))["share"]
    return (
        hits.repartition("row")
        .withColumn("apart", is_new_region)
        .withColumn("region", F.count_if("apart").over(by_origin))
        .groupBy("row", "name", "label", "phrases", "region")
        .agg(
            start.cast("bigint").alias("start"),
            F.round(F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x), 6).alias(
                "score"
            ),
            F.size(F.collect_set("phrase")).alias("verified"),
        )
        .filter((F.col("verified") == F.col("phrases")) & (F.col("score") >= min_score))
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = (*MENTIONS, *NOTICES),
    max_anchors: int = 12,
    min_score: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all license ``matches`` in ``text`` for each row.

    Each match has the template's ``start`` (a zero-based word offset), ``name`` and ``label``, and
    a ``score``: the matched fraction of the IDF of its rarest words (up to ``max_anchors``). IDF
    ties are broken alphabetically. Matches are sorted by start and name. Matching ignores ASCII
    case and punctuation. Null or empty texts have no words and no matches. Duplicate rows and rows
    with a null id are processed like any other row.
    """
    spark = documents.sparkSession
    tokenized = _tokenize(*(template.text for template in templates))
    if sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")
    vocabulary = sorted({word for words in tokenized for word in words})
    encoded_words = map_texts(
        spark,
        partial(_encode_license_words, pa.array(vocabulary, pa.string())),
        "struct<n_words:int,places:array<int>,terms:array<int>>",
    )
    words_df = documents.select(row_key().alias("row"), encoded_words.alias("words"))
    encoded_df = materialize(words_df.select("row", "words.*"))
    idf = _compute_idf(encoded_df, vocabulary)
    term_ids = {word: term_id for term_id, word in enumerate(vocabulary)}
    postings = [
        row
        for template in templates
        for row in _build_postings(template, term_ids, idf, max_anchors)
    ]
    hits = _find_anchor_hits(
        encoded_df,
        create_small_dataframe(spark, postings, StructType.fromDDL(_POSTING_SCHEMA)),
    )
    match = F.struct("start", "name", "label", "score")
    matches_df = (
        _match_templates(hits, min_score)
        .groupBy("row")
        .agg(F.collect_list(match).alias("matches"))
    )
    return encoded_df.join(matches_df, "row", "left").select(
        "row.doc_id",
        F.col("n_words").cast("bigint"),
        F.sort_array(F.coalesce("matches", F.array())).alias("matches"),
    )

"""Tests for block-max WAND and BM25 against brute force, and leak detection on synthetic texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from runledger.llm.benchmark_index import TERMS_PER_CHUNK, build_index
from runledger.llm.decontamination import drop_contaminated, match_items, split_items
from runledger.llm.wand import PostingLists
from tests.llm.samples import documents, generate_text, with_conflicting_columns
from tests.support.compare import collect_records, collect_tuples
from tests.support.rows import create_df

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
QUESTIONS = [f"{generate_text(n, 24)} straße?" for n in range(30)]
ANSWERS = [generate_text(100 + n, 10) for n in range(30)]
LONG_ITEM = generate_text(200, 600)


@pytest.fixture(scope="module")
def items(spark):
    rows = list(zip(range(30), QUESTIONS, ANSWERS))
    edge_cases = [
        (30, LONG_ITEM, None),
        (31, None, None),
        (32, "ka", "lo"),
        (None, generate_text(300, 20), ""),
    ]
    return create_df(spark, ITEMS_SCHEMA, [*rows, rows[0], *edge_cases])


@pytest.fixture(scope="module")
def index(items):
    return build_index(items)


def leaks(docs_df, index):
    return {
        row["doc_id"]: [
            (hit["item_id"], hit["leak"]) for hit in row["matches"] if hit["leak"]
        ]
        for row in collect_records(match_items(docs_df, index))
    }


@pytest.mark.parametrize("block_entries", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.05, 0.5, 1.25])
def test_wand_retrieval_matches_brute_force(block_entries, threshold):
    rng = np.random.default_rng(block_entries)
    # Impacts are multiples of 1/8 so that many scores tie with the threshold.
    impacts = rng.integers(1, 6, (40, 200)) / 8 * (rng.random((40, 200)) < 0.1)
    query_mask = rng.random((100, 40)) < 0.15
    postings = PostingLists(*np.nonzero(impacts), impacts[impacts > 0], block_entries)
    scores = query_mask @ impacts
    expected = [
        (*coords, scores[*coords])
        for coords in np.argwhere(scores >= threshold).tolist()
    ]
    assert (
        expected
        and sorted(postings.retrieve(*np.nonzero(query_mask), threshold)) == expected
    )


@pytest.mark.parametrize(
    "term_words, syllables", [(1, "ka lo mi nu"), (2, "ka lo"), (3, "ka lo")]
)
def test_passage_scores_match_reference_bm25(spark, term_words, syllables):
    def extract_ngrams(text):
        return list(zip(*(text.split()[offset:] for offset in range(term_words))))

    texts = [generate_text(n, 10 + 3 * n, syllables) for n in range(12)]
    items_df = create_df(
        spark, ITEMS_SCHEMA, [(item_id, text, "") for item_id, text in enumerate(texts)]
    )
    [shard] = build_index(items_df, term_words)
    term_freqs = [Counter(extract_ngrams(text)) for text in texts]
    avg_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def bm25(tf, query_terms):
        total = 0
        for term in query_terms & set(tf):
            doc_freq = sum(term in other_tf for other_tf in term_freqs)
            idf = math.log(1 + (len(term_freqs) - doc_freq + 0.5) / (doc_freq + 0.5))
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_length)
            total += idf * tf[term] * 2.2 / (tf[term] + length_norm)
        return total

    text = generate_text(99, 500, syllables)
    terms = extract_ngrams(text)
    passages = [
        set(terms[i : i + 2 * TERMS_PER_CHUNK])
        for i in range(0, len(terms), TERMS_PER_CHUNK)
    ]
    best_scores = [
        max(bm25(tf, passage) for passage in passages) / bm25(tf, set(tf))
        for tf in term_freqs
    ]
    threshold = sorted(best_scores)[6]
    actual = {
        hit.item_id: hit.score
        for hit in shard.value.search(pa.array([text]), threshold)
    }
    assert actual == pytest.approx(
        {i: score for i, score in enumerate(best_scores) if score >= threshold}
    )


def test_detects_exact_and_modified_copies_without_false_positives(spark, index):
    def pad_with_filler(passage):
        return f"{generate_text(1000, 90)} {passage} {generate_text(1001, 70)}"

    words = f"{QUESTIONS[3]} {ANSWERS[3]}".split()
    edited_words = [word if i % 6 else "xx" for i, word in enumerate(words)]
    cases = {
        pad_with_filler(f"{QUESTIONS[0]} {ANSWERS[0]}"): [(0, "question_and_answer")],
        pad_with_filler(f"Q: “{QUESTIONS[1].upper()}”\nA: {ANSWERS[1]}"): [
            (1, "question_and_answer")
        ],
        pad_with_filler(QUESTIONS[2].replace(" ", " ,\n")): [(2, "question")],
        pad_with_filler(" ".join(edited_words)): [(3, "question_and_answer")],
        pad_with_filler(ANSWERS[4]): [(4, "answer")],
        pad_with_filler(" ".join(LONG_ITEM.split()[250:310])): [(30, "excerpt")],
        generate_text(300, 20): [(None, "question")],
        pad_with_filler(" ".join(sorted(QUESTIONS[5].split()))): [],
        pad_with_filler(" ".join(QUESTIONS[6].split()[:6])): [],
        generate_text(1002, 5000): [],
        "ka lo": [],
    }
    assert leaks(documents(spark, list(cases)), index) == dict(
        enumerate(cases.values())
    )


def test_detects_copy_at_any_offset_including_end_of_long_text(spark, index):
    texts = [
        f"{'zz ' * offset}{QUESTIONS[7]}" for offset in [*range(0, 200, 7), 1_000_000]
    ]
    assert list(leaks(documents(spark, texts), index).values()) == [
        [(7, "question")]
    ] * len(texts)


def test_detects_minimum_length_excerpt_anywhere_in_long_item(spark):
    words = generate_text(200, 10 * TERMS_PER_CHUNK + 2).split()
    index = build_index(create_df(spark, ITEMS_SCHEMA, [(30, " ".join(words), None)]))
    texts = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    leaks_by_doc = leaks(documents(spark, texts), index)
    assert [
        start
        for start, doc_leaks in leaks_by_doc.items()
        if doc_leaks != [(30, "excerpt")]
    ] == []


def test_detects_excerpt_spanning_question_and_answer(spark):
    words = generate_text(400, 60).split()
    index = build_index(
        create_df(
            spark, ITEMS_SCHEMA, [(1, " ".join(words[:30]), " ".join(words[30:]))]
        )
    )
    texts = [
        " ".join(words[start : start + length])
        for length in (13, 12)
        for start in range(17, 31)
    ]
    leaks_by_doc = leaks(documents(spark, texts), index)
    assert list(leaks_by_doc.values()) == [[(1, "excerpt")]] * 14 + [[]] * 14


def test_does_not_match_across_document_boundaries(spark, index):
    words = QUESTIONS[8].split()
    halves = [" ".join(words[:12]), " ".join(words[12:24])]
    assert leaks(documents(spark, halves).coalesce(1), index) == {0: [], 1: []}


def test_index_sharding_does_not_change_results(spark, items, index):
    edge_cases = [(1, " ".join(QUESTIONS)), (None, LONG_ITEM), (2, None)]
    docs_df = create_df(spark, "doc_id bigint, text string", edge_cases)
    sharded_index = build_index(items, shard_words=700)
    assert len(sharded_index) > 1
    assert collect_tuples(match_items(docs_df, sharded_index)) == collect_tuples(
        match_items(docs_df, index)
    )


def test_preserves_schema_and_clean_rows_for_edge_case_input(spark, index):
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", " \n", QUESTIONS[0], "clean"])
    )
    docs_df = docs_df.union(docs_df)
    clean_df = drop_contaminated(docs_df, index)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_tuples(clean_df) == [
        row for row in collect_tuples(docs_df) if row[0] != 3
    ]
    assert match_items(docs_df.limit(0), index).count() == 0
    assert (
        drop_contaminated(
            docs_df, build_index(create_df(spark, ITEMS_SCHEMA, []))
        ).count()
        == 10
    )


def test_splits_items_after_question_or_before_last_sentence(spark):
    texts = ["A b. Why? So. Yes.", "A b.\nC d. E f. ", "A b c?", "", None]
    benchmark_df = create_df(spark, "item_id bigint, text string", enumerate(texts))
    assert [row[1:] for row in collect_tuples(split_items(benchmark_df))] == [
        ("A b. Why? ", "So. Yes."),
        ("A b.\nC d. ", "E f."),
        ("A b c?", ""),
        ("", ""),
        ("", ""),
    ]

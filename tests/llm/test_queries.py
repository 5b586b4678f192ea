"""End-to-end tests of the queries and the corpus pipeline on the sample tables."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from runledger.llm import queries, queries_sql
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text, with_conflicting_columns
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.support.compare import collect_records, collect_tuples
from tests.support.rows import create_df


def read_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def index_by_doc_id(table):
    return {row["doc_id"]: row for row in collect_records(table)}


@pytest.fixture(scope="module")
def documents(medium_dir):
    return index_by_doc_id(read_table(medium_dir, "documents"))


@pytest.fixture(scope="module")
def leaking(medium_dir, documents):
    benchmark_items = [
        text.casefold()
        for text in read_table(medium_dir, "benchmark")["text"].to_pylist()
    ]
    texts = {doc_id: row["text"].casefold() for doc_id, row in documents.items()}
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir, leaking
):
    actual = index_by_doc_id(queries.benchmark_leaks(spark, medium_dir))
    assert (
        leaking
        and {doc_id for doc_id, row in actual.items() if row["contaminated"]} == leaking
    )


def test_exact_duplicates_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.register("documents", read_table(medium_dir, "documents"))
        expected = pa.table(conn.sql(queries_sql.EXACT_DUPLICATES))
    actual = queries.exact_duplicates(spark, medium_dir)
    assert actual.columns == expected.column_names and collect_tuples(
        actual
    ) == collect_tuples(expected)


def test_near_duplicates_match_brute_force(spark, small_dir):
    texts = [
        text
        for _, text in collect_tuples(
            read_table(small_dir, "documents"), "doc_id", "text"
        )
    ]
    fingerprints = [reference_fingerprint(text) % 2**64 for text in texts]
    expected = [
        (n, f"{fingerprints[n]:016x}", min_id)
        for n, min_id in reference_components(fingerprints, 2)
    ]
    assert [
        row[:3] for row in collect_tuples(queries.near_duplicates(spark, small_dir))
    ] == expected


def test_predicts_language_of_held_out_documents(spark, medium_dir, documents):
    held_out = collect_records(
        queries.document_languages(spark, medium_dir).filter("held_out")
    )
    is_correct = [
        row["lang_pred"] == documents[row["doc_id"]]["lang"] for row in held_out
    ]
    assert len(is_correct) > 0.2 * len(documents) and sum(is_correct) > 0.98 * len(
        is_correct
    )


def test_adding_shard_moves_rows_only_to_new_shard(spark, medium_dir, documents):
    actual = index_by_doc_id(queries.document_shards(spark, medium_dir))
    assert actual.keys() == documents.keys()
    for doc_id, row in actual.items():
        assert row["size"] == len(documents[doc_id]["text"].encode()) + 8
        assert row["grown_shard"] in (row["shard"], 24) and 0 <= row["shard"] < 24


def test_mixture_matches_target_domain_proportions(spark, medium_dir):
    rows = collect_records(queries.mixture_rates(spark, medium_dir))
    total_tokens = sum(row["tokens"] * row["rate"] for row in rows)
    targets = {row["domain"]: row["domain_target"] for row in rows}
    assert len(targets) > 2 and sum(targets.values()) == pytest.approx(1)
    for domain, target in targets.items():
        domain_tokens = sum(
            row["tokens"] * row["rate"] for row in rows if row["domain"] == domain
        )
        assert domain_tokens / total_tokens == pytest.approx(target, abs=0.01)


def test_license_labels_match_license_text(spark, medium_dir, documents):
    label_by_phrase = {
        "MIT License": "mit",
        "CC BY-NC": "cc-by-nc",
        "GNU General": "gpl-3",
    }
    for doc_id, row in index_by_doc_id(
        queries.document_licenses(spark, medium_dir)
    ).items():
        for phrase, label in label_by_phrase.items():
            assert (phrase.lower() in documents[doc_id]["text"].lower()) == (
                label in row["labels"]
            )
        assert "gpl-3" not in row["base_labels"] and bool(row["base_labels"]) == bool(
            row["n_base"]
        )


def test_each_stage_consumes_previous_stage_output(
    spark, medium_dir, documents, leaking, output
):
    result = corpus_pipeline.run(spark, medium_dir, output)
    *filtered, sharded = (
        index_by_doc_id(read_table(output, name)) for name, _ in corpus_pipeline.STAGES
    )
    stage_input = documents
    for stage_output in filtered:
        assert stage_output and all(
            stage_input[doc_id] == row for doc_id, row in stage_output.items()
        )
        stage_input = stage_output
    lang_filtered, deduped, decontaminated, sampled = filtered
    assert len(lang_filtered) > 0.99 * len(documents)
    assert (
        len({row["text"] for row in deduped.values()})
        == len(deduped)
        > 0.9 * len(lang_filtered)
    )
    assert decontaminated.keys() == deduped.keys() - leaking
    assert len(sampled) < len(decontaminated) and sharded.keys() == sampled.keys()
    assert result.columns[-2:] == ["shard", "slot"]


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("language_id", [3, 3, 4, 5, None]),
        ("simhash_near_dedup", [1, 3, 5, None]),
        ("decontamination", [1, 2, 3, 3, 4, 5, None]),
        ("mixing", [1, 2, 3, 3, 4, 5, None]),
        ("sharding", [1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, small_dir, stage, kept
):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "a copy"),
        (3, "a copy"),
        (4, "a copy"),
        (None, "has no id"),
    ]
    edge_cases.append((5, generate_text(0, 200_000)))
    # Offset the IDs to avoid collisions with the labelled documents.
    df = create_df(spark, DOCUMENTS_SCHEMA, edge_cases).withColumn(
        "doc_id", F.col("doc_id") + 10**9
    )
    df = with_conflicting_columns(df)
    result = dict(corpus_pipeline.STAGES)[stage](spark, df, small_dir)
    assert result.columns == df.columns
    assert collect_tuples(result.select(F.col("doc_id") - 10**9, "key")) == [
        (n, "theirs") for n in kept
    ]


@pytest.mark.parametrize(
    "texts", [[], [None, "", "123", "two words"]], ids=["empty", "odd"]
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, small_dir, tmp_path, texts):
    rows = [{"doc_id": n, "text": text, "lang": "xx"} for n, text in enumerate(texts)]
    for name, table_rows in (("documents", rows), ("labels", []), ("benchmark", [])):
        table = pa.Table.from_pylist(table_rows, read_table(small_dir, name).schema)
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path)), "text") == [
        (t,) for t in texts[3:]
    ]

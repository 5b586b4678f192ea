"""Test the random forest and the secret scanner. All credentials here are synthetic."""

import re
import string
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from runledger.llm.forest import train_forest
from runledger.llm.secret_scan import SecretScanner, find_candidates, frequent_words
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples
from tests.support.rows import create_df

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
WORDS = (
    "account balance cache handler loader manager reader service stream window".split()
)


def generate_findings(seed, count):
    """Generate labelled findings.

    Each negative example differs from a secret in one respect: context, path, or spelling.
    """
    rng, rows = Random(seed), []
    for _ in range(count):
        hex_value = rng.randbytes(rng.randint(12, 24)).hex()
        letters = "".join(rng.choices(string.ascii_letters, k=rng.randint(18, 30)))
        path, prefix, value, is_secret = rng.choice(
            [
                ("app/main.py", 'token = "', hex_value, True),
                ("app/main.py", 'commit = "', hex_value, False),
                ("tests/main.py", 'token = "', hex_value, False),
                ("app/main.py", "api_key: ", letters, True),
                (
                    "app/main.py",
                    "api_key: ",
                    "".join(map(str.title, rng.sample(WORDS, 4))),
                    False,
                ),
            ]
        )
        rows.append(
            (
                path,
                f"{generate_text(rng.random(), 3)} {prefix}",
                value,
                '" and so on',
                is_secret,
            )
        )
    return rows


@pytest.fixture(scope="module")
def dictionary(spark):
    return create_df(spark, "word string", [(word,) for word in [*WORDS, None]])


@pytest.fixture(scope="module")
def scanner(spark, dictionary):
    edge_cases = [(None, None, None, None, False), ("a", "b", "c", "d", None)]
    labelled_df = create_df(
        spark, FINDINGS_SCHEMA, generate_findings(0, 600) + edge_cases
    )
    return SecretScanner.train(
        with_conflicting_columns(labelled_df), dictionary, trees=16, depth=6
    )


def test_forest_learns_feature_interaction_and_scores_match_tree_traversal(spark):
    features = np.random.default_rng(0).random((3000, 4)).round(2)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    rows = zip(range(3000), features.tolist(), labels.tolist())
    examples_df = create_df(
        spark, "example bigint, features array<double>, label boolean", rows
    )
    forest = train_forest(
        examples_df.filter(F.col("example") >= 500), trees=12, depth=6
    )
    held_out_df = examples_df.filter(F.col("example") < 500)
    scores = collect_tuples(
        held_out_df.select("example", forest.probability(F.col("features")))
    )

    def predict_tree(node, row):
        while "left" in node:
            node = forest.nodes[
                node["left"] + (row[node["feature"]] > node["threshold"])
            ]
        return node["share"]

    expected = np.array(
        [
            np.mean([predict_tree(root, row) for root in forest.nodes[:12]])
            for row in features
        ]
    )
    assert [probability for _, probability in scores] == pytest.approx(expected[:500])
    assert np.mean((expected > 0.5)[:500] == labels[:500]) > 0.97


def test_separates_held_out_secrets_from_false_positives(spark, scanner):
    held_out = generate_findings(1, 300)
    rows = [(n, "".join(row[1:4]), None, row[0]) for n, row in enumerate(held_out)]
    findings_df = scanner.scan(create_df(spark, DOCUMENTS_SCHEMA, rows))
    expected = [(n, len(row[1]), len(row[2]), row[4]) for n, row in enumerate(held_out)]
    actual = collect_tuples(findings_df, "doc_id", "start", "length", "is_secret")
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert len(set(actual) & set(expected)) >= 0.98 * len(expected)
    assert not re.search(
        "Python|Arrow", findings_df._jdf.queryExecution().executedPlan().toString()
    )


def test_scanner_save_and_load_preserves_probabilities(spark, scanner, output):
    df = documents(spark, ["".join(row[1:4]) for row in generate_findings(3, 20)])
    scanner.save(output)
    assert collect_tuples(SecretScanner.load(spark, output).scan(df)) == collect_tuples(
        scanner.scan(df)
    )


def test_candidate_offsets_are_exact(spark):
    values = ["a1" * 8, "a1" * 8, "hunter2!x", "Zm9v/YmFy+Zm9vYmFy=="]
    text = "é😀 {} {}\nsee db://bob:{}@host, {} ".format(*values)
    text += "but not uncharacteristically or x=short"
    candidates = collect_tuples(
        find_candidates(documents(spark, [text])), "start", "value"
    )
    assert [value for _, value in candidates] == values
    assert [text[start : start + len(value)] for start, value in candidates] == values


def test_finds_quoted_values_with_special_characters_or_leading_padding(spark):
    cases = {
        'password = "P@ssw0rd(1)"': "P@ssw0rd(1)",
        "'pwd' => 'hunter2!x',": "hunter2!x",
        'secret:         "one{two},3"': "one{two},3",
        'url = "db://bob:hunter2!x@host"': "hunter2!x",
    }
    df = documents(spark, [*cases, 'they said "wonderful"', 'title = "so it goes"'])
    assert collect_tuples(find_candidates(df), "doc_id", "value") == list(
        enumerate(cases.values())
    )


def test_scans_edge_case_rows_and_long_texts_without_truncation(spark, scanner):
    secret = f' token = "{Random(2).randbytes(20).hex()}"'
    texts = [
        None,
        "",
        "plain words",
        generate_text(0, 300_000) + secret,
        "A1" * 100_000,
        secret * 300,
    ]
    df = with_conflicting_columns(documents(spark, texts))
    findings = collect_tuples(
        scanner.scan(df.union(df)), "doc_id", "start", "length", "is_secret"
    )
    assert findings[0] == (3, len(texts[3]) - 41, 40, True) and findings[1][:3] == (
        4,
        0,
        200_000,
    )
    assert findings[2:] == [(5, 10 + n * len(secret), 40, True) for n in range(300)]
    assert scanner.scan(df.limit(0)).count() == 0


def test_flags_all_candidates_without_training_data(spark, dictionary):
    scanner = SecretScanner.train(
        create_df(spark, FINDINGS_SCHEMA, []), dictionary.limit(0)
    )
    assert collect_tuples(scanner.scan(documents(spark, ["a1" * 8]))) == [
        (0, 0, 16, 1.0, True)
    ]


def test_dictionary_contains_short_words_with_high_document_frequency(spark):
    texts = (
        ["The cat, the dog"] * 3
        + ["cat éabc abcd1 extraordinary"] * 3
        + ["rare " * 9, None]
    )
    assert collect_tuples(frequent_words(documents(spark, texts))) == [
        ("cat",),
        ("dog",),
        ("the",),
    ]

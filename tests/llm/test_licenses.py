"""Tests for license scanning: mentions against a naive search, and notices with synthetic edits."""

import re
from itertools import product
from random import Random

import pytest

from runledger.llm.license_templates import MENTIONS, NOTICES, Template
from runledger.llm.licenses import scan_licenses
from tests.llm.samples import documents, generate_text, with_conflicting_columns
from tests.support.compare import collect_records, collect_tuples
from tests.support.rows import create_df

LICENSE_TEXTS = {template.name: template.text for template in NOTICES}


def words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def found(scan_df, *fields):
    rows = sorted(collect_records(scan_df), key=lambda row: row["doc_id"])
    return [
        [tuple(match[name] for name in fields) for match in row["matches"]]
        for row in rows
    ]


def test_mention_positions_match_naive_search(spark):
    rng = Random(0)
    fragments = ["under the", "MIT", "License", "apache license", "version 2", "cc by"]
    fragments += "2.0 CC by nc é İ mité".split()
    separators = [" ", " ", "-", ",\n", "\xa0"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(400))
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        "--",
        "cc by nc cc by nc",
        "nc",
        "cc by",
        generate_text(0, 400_000) + " CC_BY_NC",
    ]
    scan_df = scan_licenses(documents(spark, texts), MENTIONS)
    phrases = {template.name: words(template.text) for template in MENTIONS}

    def find_mentions(tokens):
        candidates = product(range(len(tokens)), phrases.items())
        return [
            (i, name)
            for i, (name, phrase) in candidates
            if tokens[i : i + len(phrase)] == phrase
        ]

    expected = [find_mentions(words(text)) for text in texts]
    assert found(scan_df, "start", "name") == expected
    assert {name for doc_matches in expected for _, name in doc_matches} == set(phrases)
    assert collect_tuples(scan_df, "doc_id", "n_words") == list(
        enumerate(len(words(text)) for text in texts)
    )


def test_each_notice_matches_its_template_at_correct_offset(spark):
    texts = [
        f"{generate_text(1, 30)} {text} {generate_text(2, 30)}"
        for text in LICENSE_TEXTS.values()
    ]
    matches = found(scan_licenses(documents(spark, texts)), "start", "name", "score")
    assert all(
        (30, name, 1.0) in doc_matches
        for name, doc_matches in zip(LICENSE_TEXTS, matches)
    )


def test_notices_tolerate_small_edits_but_require_key_phrases_and_word_order(spark):
    mit_grant = LICENSE_TEXTS["mit_grant"]
    gpl_notice = LICENSE_TEXTS["gpl_2_notice"]
    cases = {
        mit_grant.replace("this software", "the fine Acme software").replace(
            "merge, ", ""
        ): ["mit"],
        " * " + mit_grant.upper().replace(", ", ",\n * "): ["mit"],
        f"{mit_grant} {generate_text(3, 40)} {mit_grant}": ["mit", "mit"],
        gpl_notice: ["gpl-2"],
        gpl_notice.replace("version 2", "version 3"): ["gpl-3"],
        mit_grant.replace("is hereby granted", "is hereby not granted"): [],
        " ".join(reversed(mit_grant.split())): [],
        mit_grant.replace(", to any", f" {generate_text(4, 200)} to any"): [],
    }
    labels = found(scan_licenses(documents(spark, list(cases))), "label")
    assert [[label for (label,) in doc_labels] for doc_labels in labels] == list(
        cases.values()
    )


def test_documents_with_null_ids_are_scanned_separately(spark):
    df = create_df(
        spark, "doc_id bigint, text string", [(None, "see CC BY-NC"), (None, "see cc")]
    )
    assert collect_tuples(scan_licenses(df).select("n_words", "matches.start")) == [
        (2, []),
        (4, [1]),
    ]


def test_duplicate_rows_and_extra_columns_do_not_affect_matches(spark):
    df = with_conflicting_columns(documents(spark, ["CC BY-NC", None]))
    assert (
        found(scan_licenses(df.union(df)), "label") == [[("cc-by-nc",)]] * 2 + [[]] * 2
    )
    assert scan_licenses(df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="not part of its text"):
        scan_licenses(df, [Template("broken", "x", "a b c", ("c b",))])

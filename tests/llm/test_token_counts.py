"""Test token counts against reference tokenizers and rollups against a full recomputation."""

import os
from collections import defaultdict
from pathlib import Path
from random import Random

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from runledger.llm.token_counts import TokenRollup, count_tokens
from runledger.llm.vocabularies import Vocabulary
from runledger.sources import files
from tests.llm.samples import documents, generate_text, with_conflicting_columns
from tests.support.compare import collect_tuples
from tests.support.rows import create_df
from tests.support.work import work_done

COUNTS_SCHEMA = (
    "doc_id bigint, tokenizer_version string, source string, lang string, tokens bigint"
)


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


def compute_expected_totals(state):
    groups = defaultdict(list)
    for (_, version), (source, lang, tokens) in state.items():
        groups[source, lang, version].append(tokens)
    return {(*group, len(counts), sum(counts)) for group, counts in groups.items()}


def test_each_vocabulary_format_counts_tokens_without_truncation(spark, folder):
    filenames = ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")
    tiktoken_vocab, hf_vocab, spm_vocab = (
        Vocabulary.from_file(spark, folder / name) for name in filenames
    )
    texts = [None, "", "it's  é😀\n\n<|endoftext|>", generate_text(0, 100_000)]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts)),
        [tiktoken_vocab, hf_vocab, spm_vocab],
    )
    actual = defaultdict(list)
    for _, version, tokens in collect_tuples(
        counts_df, "doc_id", "tokenizer_version", "tokens"
    ):
        actual[version].append(tokens)

    hf_tokenizer = tokenizers.Tokenizer.from_file(str(folder / filenames[1]))
    hf_tokenizer.encode_special_tokens = True
    spm_processor = sentencepiece.SentencePieceProcessor(
        model_file=str(folder / filenames[2])
    )
    expected = [len(hf_tokenizer.encode(text or "")) for text in texts]
    assert actual[tiktoken_vocab.version] == actual[hf_vocab.version] == expected
    assert actual[spm_vocab.version] == [
        len(spm_processor.encode(text or "")) for text in texts
    ]
    whitespace_counts_df = count_tokens(
        documents(spark, [" " * 2_000_000 + "x"]), [tiktoken_vocab]
    )
    assert collect_tuples(whitespace_counts_df, "tokens") == [(2_000_000,)]


def test_totals_match_full_recomputation_after_each_batch(spark, output):
    rng, rollup, state, expected_totals = Random(0), TokenRollup(spark, output), {}, []
    assert collect_tuples(rollup.totals()) == []
    for batch in range(4):
        deletes = [(rng.randrange(70),) for _ in range(15)]
        upserts = {
            (rng.randrange(60), rng.choice("ab")): (
                rng.choice(["web", "books", None]),
                rng.choice(["en", None]),
                rng.choice([0, 7, 2**33]),
            )
            for _ in range(50)
        }
        counts_df = create_df(
            spark, COUNTS_SCHEMA, [(*key, *value) for key, value in upserts.items()] * 2
        )
        deletes_df = create_df(spark, "doc_id int", deletes)
        assert rollup.commit(batch, with_conflicting_columns(counts_df), deletes_df)
        state = {
            key: value for key, value in state.items() if key[:1] not in deletes
        } | upserts
        expected_totals.append(compute_expected_totals(state))
    reopened = TokenRollup(spark, output)
    assert [
        set(collect_tuples(reopened.totals(batch))) for batch in reopened.batches()
    ] == expected_totals


def test_commit_prunes_history_by_id_range(spark, output):
    def make_counts(start, end, tokens):
        literals = {
            "tokenizer_version": "a",
            "source": "web",
            "lang": "en",
            "tokens": tokens,
        }
        ids_df = spark.range(start, end).toDF("doc_id")
        return ids_df.withColumns(
            {name: F.lit(value) for name, value in literals.items()}
        )

    rollup = TokenRollup(spark, output)
    num_docs = 2_000_000
    rollup.commit("first", make_counts(0, num_docs, 1))
    with work_done(spark) as append_metrics:
        rollup.commit("appended", make_counts(num_docs, num_docs + 10, 1))
    with work_done(spark) as update_metrics:
        rollup.commit("revised", make_counts(500, 510, 3), make_counts(510, 515, 0))
    assert collect_tuples(rollup.totals()) == [
        ("web", "en", "a", num_docs + 5, num_docs + 25)
    ]
    assert append_metrics.rows_read < 1000 and update_metrics.rows_read < num_docs / 5


def test_batch_is_applied_exactly_once_across_replays_and_retries(
    spark, output, monkeypatch
):
    def raise_disk_error(*_):
        raise OSError("made-up disk failure")

    rollup = TokenRollup(spark, output)
    rows = [
        (1, "a", "web", "en", 5),
        (1, "a", "web", "de", 3),
        (None, "a", "web", "en", 9),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish", raise_disk_error)
        rollup.commit("first", create_df(spark, COUNTS_SCHEMA, rows))
    assert collect_tuples(rollup.totals()) == []

    assert rollup.commit("first", create_df(spark, COUNTS_SCHEMA, rows))
    assert collect_tuples(rollup.totals()) == [("web", "en", "a", 1, 5)]
    assert rollup.commit(
        "second", deleted=create_df(spark, "doc_id bigint", [(1,), (1,)])
    )
    assert not rollup.commit("first", create_df(spark, COUNTS_SCHEMA, rows))
    assert rollup.commit("empty", create_df(spark, COUNTS_SCHEMA, []))
    assert collect_tuples(rollup.totals()) == []
    with pytest.raises(ValueError):
        rollup.commit("../elsewhere")

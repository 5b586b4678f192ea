"""Tests for ByteNet gradients and for language identification on synthetic languages."""

import numpy as np
import pytest

from runledger.llm.byte_net import WINDOW_BYTES, ByteNet
from runledger.llm.language import (
    LanguageModel,
    identify_languages,
    filter_languages,
    train_language_model,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples
from tests.support.rows import create_df

# The first two languages use the same letters and differ only in letter order.
SYLLABLES = {"aa": "kal mon ris", "bb": "lak nom sir", "cc": "жи ло 语 言"}


def labelled(spark):
    rows = [
        (0, generate_text(n, 60, SYLLABLES[lang]), lang)
        for n in range(20)
        for lang in SYLLABLES
    ]
    edge_cases = [(0, None, "xx"), (0, "12 34", "yy"), (0, "unlabelled", None), rows[0]]
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows + edge_cases)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(labelled(spark), steps=80)


def test_gradients_match_finite_differences():
    float32_net = ByteNet.untrained(3, (2, 4), 5, seed=0)
    rng = np.random.default_rng(0)
    *filter_banks, weights, bias = (
        param.astype(np.float64) for param in float32_net.parameters
    )
    net = ByteNet(filter_banks, weights, bias)
    windows = rng.integers(256, size=(6, WINDOW_BYTES))
    labels = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(net.predict(windows)[np.arange(6), labels]).mean()

    for param, gradient in zip(net.parameters, net.gradients(windows, labels)):
        perturbation = 1e-7 * rng.standard_normal(param.shape)
        baseline_loss = compute_loss()
        param += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        param -= perturbation


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, output):
    df = documents(spark, ["kal nom", "жи lak ris", None])
    model.save(spark, output)
    loaded_model = LanguageModel.load(spark, output)
    assert collect_tuples(identify_languages(df, loaded_model)) == collect_tuples(
        identify_languages(df, model)
    )
    with pytest.raises(FileExistsError):
        model.save(spark, output)


def test_classifies_unseen_texts_ignoring_existing_labels(spark, model):
    expected_langs = list(SYLLABLES) * 40
    texts = [
        generate_text(500 + i, 3 + i, SYLLABLES[lang])
        for i, lang in enumerate(expected_langs)
    ]
    predictions = collect_tuples(
        identify_languages(documents(spark, texts, lang="aa"), model)
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [lang for _, lang, _ in predictions] == expected_langs
    assert all(0.8 < score <= 1 for *_, score in predictions)


def test_scores_long_text_without_truncation(spark, model):
    text = f"{generate_text(1, 100_000, SYLLABLES['aa'])} {generate_text(2, 200_000, SYLLABLES['bb'])}"
    [(_, lang, score)] = collect_tuples(
        identify_languages(documents(spark, [text]), model)
    )
    assert lang == "bb" and score == pytest.approx(2 / 3, abs=0.03)


def test_rejects_texts_without_letters_or_majority_language(spark, model):
    mixed_text = " ".join(
        generate_text(3, 99, syllables) for syllables in SYLLABLES.values()
    )
    texts = [None, "", "12 + 3 € 😀", mixed_text, "KALMON RIS", "laknom sir"]
    df = with_conflicting_columns(documents(spark, texts))
    assert [row[1:] for row in collect_tuples(identify_languages(df, model))[:3]] == [
        ("und", 0.0)
    ] * 3
    assert collect_tuples(filter_languages(df, model)) == collect_tuples(df)[4:]
    assert collect_tuples(filter_languages(df.union(df), model, {"bb"}), "doc_id") == [
        (5,),
        (5,),
    ]
    assert identify_languages(df.limit(0), model).count() == 0


def test_training_sample_is_independent_of_partitioning(spark):
    first_model, second_model = (
        train_language_model(
            labelled(spark).repartition(num_partitions), most_windows=90, steps=3
        )
        for num_partitions in (1, 5)
    )
    assert np.array_equal(first_model.net.weights, second_model.net.weights)


@pytest.mark.parametrize(
    "texts, expected", [([], ("und", 0.0)), (["kal"], ("aa", 1.0))]
)
def test_model_predicts_with_zero_or_one_language(spark, texts, expected):
    model = train_language_model(documents(spark, texts, lang="aa"))
    assert collect_tuples(identify_languages(documents(spark, ["mon"]), model)) == [
        (0, *expected)
    ]

"""Test the domain classifier on synthetic domains and fitted rates against a reference solver."""

import numpy as np
import pytest

from runledger.llm.domains import DomainClassifier, train_domain_classifier
from runledger.llm.mixing import sample_mixture, fit_rates, temperature_weights
from tests.llm.samples import documents, generate_text, with_conflicting_columns
from tests.support.compare import collect_tuples
from tests.support.rows import create_df

SYLLABLES = {"code": "if do var", "news": "ka lo mi", "talk": "um ah so"}
DOMAINS = tuple(SYLLABLES)
MEMBERSHIPS_SCHEMA = "doc_id bigint, tokens bigint, posteriors array<double>"
TOKENS = np.random.default_rng(0).integers(0, 900, 600)
POSTERIORS = np.random.default_rng(1).dirichlet([0.6, 0.2, 0.1], 600)


@pytest.fixture(scope="module")
def memberships(spark):
    return create_df(
        spark, MEMBERSHIPS_SCHEMA, zip(range(600), TOKENS.tolist(), POSTERIORS.tolist())
    )


def collect_rates(mixture):
    return np.array(
        [rate for _, rate in collect_tuples(mixture.rates, "doc_id", "rate")]
    )


def test_posteriors_are_confident_for_single_domain_text_and_soft_for_mixed_or_empty_text(
    spark,
):
    rows = [
        (generate_text(n, 200, SYLLABLES[name]), name)
        for n in range(10)
        for name in DOMAINS
    ]
    labelled_df = create_df(
        spark, "text string, domain string", [*rows, (None, "void"), ("ka", None)]
    )
    classifier = train_domain_classifier(with_conflicting_columns(labelled_df))
    texts = [
        generate_text(99, 200_000 if name == "talk" else 20, SYLLABLES[name])
        for name in DOMAINS
    ]
    rows = with_conflicting_columns(
        documents(spark, [*texts, " if ka\ndo lo ", None, "", "unheard"])
    )
    _, tokens, posteriors = zip(*collect_tuples(classifier.memberships(rows)))
    assert classifier.domains == DOMAINS and tokens == (20, 20, 200_000, 4, 0, 0, 1)
    expected = [*np.eye(3), [0.5, 0.5, 0], *[[1 / 3] * 3] * 3]
    assert np.array(posteriors) == pytest.approx(np.array(expected), abs=0.01)


def test_classifier_save_and_load_preserves_posteriors(spark, output):
    labelled_df = create_df(spark, "domain string, text string", SYLLABLES.items())
    classifier = train_domain_classifier(labelled_df)
    df = documents(spark, ["if ka do", None])
    classifier.save(output)
    loaded = DomainClassifier.load(spark, output)
    assert loaded.domains == DOMAINS
    assert collect_tuples(loaded.memberships(df)) == collect_tuples(
        classifier.memberships(df)
    )


def test_expected_domain_tokens_match_targets(memberships):
    mixture = fit_rates(
        memberships, DOMAINS, {"code": 2, "news": 1, "talk": 2, "absent": 1}
    )
    rates = collect_rates(mixture)
    target_tokens = TOKENS.sum() * np.array([0.4, 0.2, 0.4])
    target_tokens *= sum(mixture.wanted.values()) / target_tokens.sum()
    assert (rates * TOKENS) @ POSTERIORS == pytest.approx(
        list(mixture.expected.values())
    )
    assert list(mixture.wanted.values()) == pytest.approx(target_tokens)
    assert rates.min() >= 0 and rates.max() <= 4
    feasible_mixture = fit_rates(
        memberships, DOMAINS, dict.fromkeys(DOMAINS, 1), budget=60_000
    )
    assert (collect_rates(feasible_mixture) * TOKENS) @ POSTERIORS == pytest.approx(
        [20_000] * 3, abs=6
    )


@pytest.mark.parametrize("lift, least_kept", [(1.0, 1.0), (1.01, 0.98)])
def test_downsampling_is_minimal_when_corpus_is_at_or_near_targets(
    memberships, lift, least_kept
):
    weights = dict(zip(DOMAINS, (TOKENS @ POSTERIORS * [1, 1, lift]).tolist()))
    mixture = fit_rates(memberships, DOMAINS, weights, max_rate=1)
    assert mixture.gap <= 1e-4
    assert collect_rates(mixture) @ TOKENS / TOKENS.sum() >= least_kept - 1e-8


def test_infeasible_targets_yield_least_squares_optimum(memberships, caplog):
    mixture = fit_rates(memberships, DOMAINS, {"talk": 1}, budget=90_000, max_rate=2)
    available_tokens, target_tokens, rates = (
        TOKENS @ POSTERIORS,
        np.array([0, 0, 90_000]),
        np.ones(600),
    )
    for _ in range(5000):
        gradient = ((rates * TOKENS) @ POSTERIORS - target_tokens) / available_tokens
        rates = np.clip(rates - POSTERIORS @ gradient, 0, 2)

    def compute_loss(rates):
        return (
            ((rates * TOKENS) @ POSTERIORS - target_tokens) ** 2 / available_tokens
        ).sum()

    assert compute_loss(collect_rates(mixture)) == pytest.approx(
        compute_loss(rates), rel=1e-3
    )
    assert mixture.gap > 0.1 and "misses a target" in caplog.text


def test_sample_counts_match_sampling_rates(spark):
    df = with_conflicting_columns(documents(spark, [None, "", *["text"] * 4000]))
    rates_df = create_df(
        spark, "doc_id bigint, rate double", enumerate([0.0, 2.0, *[1.25] * 4000])
    )
    sampled_df = sample_mixture(df, rates_df)
    counts = dict(collect_tuples(sampled_df.groupBy("doc_id").count()))
    assert sampled_df.dtypes == df.dtypes and 0 not in counts and counts.pop(1) == 2
    assert set(counts.values()) == {1, 2} and sum(counts.values()) == pytest.approx(
        5000, rel=0.02
    )


def test_no_reweighting_without_labels_or_documents(spark, memberships):
    classifier = train_domain_classifier(
        create_df(spark, "text string, domain string", [])
    )
    df = documents(spark, ["a b", None])
    mixture = fit_rates(classifier.memberships(df.union(df)), classifier.domains, {})
    assert collect_tuples(mixture.rates) == [(0, 4, [], 1.0), (1, 0, [], 1.0)]
    assert fit_rates(memberships.limit(0), DOMAINS, {"code": 1}).rates.count() == 0


def test_temperature_scaling_upweights_small_domains():
    assert temperature_weights({"a": 900, "b": 100, "c": 0}, 0.5) == {
        "a": 0.75,
        "b": 0.25,
    }

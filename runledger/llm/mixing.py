"""Mix a corpus to target domain weights when documents belong to domains only in part.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` is expected to give ``r t p``
tokens to the domains. The rates minimize the squared gaps between these totals and their targets,
each divided by the domain's supply, within the bounds 0 and ``max_rate``. They are fitted by
accelerated projected gradient descent (Beck and Teboulle, SIAM J. Imaging Sciences, 2009).

Rates stay in their rows. A step is one aggregation, which returns a number per domain. With steps
measured in tokens the curvature is at most 1, so the step size is 1. Only built-in functions run.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.corpus import collection_literal, uniform
from runledger.sources.files import materialize

_STEPS_PER_CHECKPOINT = 12
_MAX_BUDGET_MARGIN = 0.05

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """The memberships with a ``rate`` each, and the ``wanted`` and ``expected`` domain tokens."""

    rates: DataFrame
    wanted: Mapping[str, float]
    expected: Mapping[str, float]
    steps: int

    @property
    def gap(self) -> float:
        """The largest difference between an expected and a wanted total, as a share of all."""
        gaps = [
            abs(self.expected[name] - tokens) for name, tokens in self.wanted.items()
        ]
        return max(gaps, default=0.0) / (sum(self.wanted.values()) or 1)


def domain_tokens(
    memberships: DataFrame, domains: Sequence[str], rate: Column | float = 1.0
) -> dict[str, float]:
    """The tokens that each domain can expect at a rate; by default, its supply."""
    if not domains:
        return {}
    tokens = F.col("tokens") * rate
    totals = (F.sum(tokens * F.col("posteriors")[n]) for n in range(len(domains)))
    # The last digits depend on the order of summation, and must not reach the rates.
    (row,) = memberships.agg(*totals).collect()
    return {domain: float(f"{total or 0:.10g}") for domain, total in zip(domains, row)}


def temperature_weights(
    supply: Mapping[str, float], exponent: float, total: float = 1.0
) -> dict[str, float]:
    """Weights that add up to ``total`` and follow a power of the supply, to lift small domains."""
    powers = {domain: tokens**exponent for domain, tokens in supply.items() if tokens}
    return {
        domain: total * power / sum(powers.values()) for domain, power in powers.items()
    }


def _default_budget(
    supply: Mapping[str, float], shares: Mapping[str, float], max_rate: float
) -> float:
    """The corpus's size, or somewhat less than the scarcest domain allows.

    A domain cannot give all it has while others are thinned out, as documents belong to several.
    The margin for that shrinks with the thinning, down to none for a corpus that is on target.
    """
    corpus = sum(supply.values())
    allowed = min(
        (supply[name] / share for name, share in shares.items()), default=corpus
    )
    return min(
        corpus,
        max_rate * (allowed - min(_MAX_BUDGET_MARGIN * allowed, corpus - allowed)),
    )


def _target_tokens(
    supply: Mapping[str, float],
    weights: Mapping[str, float],
    budget: float | None,
    max_rate: float,
) -> dict[str, float]:
    if not all(0 <= weight < math.inf for weight in weights.values()) or max_rate <= 0:
        raise ValueError(
            "weights must be finite and not negative, and max_rate above 0"
        )
    shares = temperature_weights(
        {name: weights.get(name, 0) for name in supply if supply[name]}, 1
    )
    if lacking := [
        name for name, weight in weights.items() if weight and name not in shares
    ]:
        _log.warning(
            "no document supplies %s; the other weights are scaled up", lacking
        )
    if budget is None:
        budget = _default_budget(supply, shares, max_rate)
    return {name: budget * shares.get(name, 0) for name in supply}


def _apply_gradient_step(
    rates: DataFrame, slopes: list[float], momentum: float, max_rate: float
) -> DataFrame:
    terms = F.zip_with(
        "posteriors",
        collection_literal(slopes, "array<double>"),
        lambda p, slope: p * slope,
    )
    ahead = F.col("rate") + momentum * (F.col("rate") - F.col("earlier"))
    moved = F.aggregate(terms, ahead, lambda rate, term: rate - term)
    projected = F.least(F.greatest(moved, F.lit(0.0)), F.lit(float(max_rate)))
    return rates.withColumns({"rate": projected, "earlier": F.col("rate")})


def fit_rates(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    most_steps: int = 200,
) -> Mixture:
    """Fit a rate to each row of ``doc_id``, ``tokens`` and ``posteriors``, a stored table.

    ``budget`` is the number of tokens to draw. By default it is that of the corpus, or less if a
    domain would otherwise need nearly all that it can give at ``max_rate``. A domain without a
    weight is wanted not at all, and weights of domains without supply are passed over with a
    warning. Fitting ends when every total is within ``tolerance`` of the budget from its target.
    Targets that cannot be met give the closest mixture, a warning and a ``gap`` above that.
    Documents with equal posteriors get equal rates. Without any domain or token all rates are 1,
    and an empty table gives no rows.
    """
    supply = domain_tokens(memberships, domains)
    wanted = _target_tokens(supply, weights, budget, max_rate)
    share = sum(wanted.values()) / sum(supply.values()) if any(supply.values()) else 1.0
    start = min(share, float(max_rate))
    rates = memberships.select("doc_id", "tokens", "posteriors").withColumns(
        {"rate": F.lit(start), "earlier": F.lit(start)}
    )
    earlier = {name: start * tokens for name, tokens in supply.items()}
    mixture = Mixture(rates, wanted, earlier, 0)
    still = 0
    while mixture.gap > tolerance and mixture.steps < most_steps and still < 3:
        steps, totals = mixture.steps + 1, mixture.expected
        momentum = (steps - 1) / (steps + 2)
        # Totals are linear in the rates, so those of the look-ahead point need no further pass.
        ahead = {
            name: totals[name] + momentum * (totals[name] - earlier[name])
            for name in domains
        }
        slopes = [
            (ahead[name] - wanted[name]) / (supply[name] or 1) for name in domains
        ]
        rates = _apply_gradient_step(rates, slopes, momentum, max_rate)
        if steps % _STEPS_PER_CHECKPOINT == 0:
            rates = materialize(rates)
        expected = domain_tokens(rates, domains, F.col("rate"))
        change = max(abs(expected[name] - totals[name]) for name in domains)
        still = still + 1 if change < 0.01 * tolerance * sum(wanted.values()) else 0
        mixture, earlier = Mixture(rates, wanted, expected, steps), totals
    if mixture.gap > tolerance:
        _log.warning(
            "the closest mixture misses a target by %.2g of the budget", mixture.gap
        )
    return Mixture(rates.drop("earlier"), wanted, mixture.expected, mixture.steps)


def copies(seed: int = 0) -> Column:
    """How often a row of ``doc_id`` and ``rate`` is drawn: its whole part, and once more by lot."""
    return F.floor(
        F.col("rate") + uniform(F.lit("mixing"), F.lit(seed), "doc_id")
    ).cast("int")


def sample_mixture(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """The documents, with all their columns, each as often as ``copies`` draws it."""
    drawn = rates.select(
        F.col("doc_id").alias("drawn_id"), copies(seed).alias("copies")
    )
    return (
        documents.select("doc_id", F.struct("*").alias("document"))
        .join(
            drawn.filter(F.col("copies") > 0),
            F.col("doc_id").eqNullSafe(F.col("drawn_id")),
        )
        .select("document", F.explode(F.sequence(F.lit(1), "copies")))
        .select("document.*")
    )

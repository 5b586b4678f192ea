"""A naive Bayes domain classifier over hashed word features, using only Spark built-ins."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.corpus import (
    WHITE_SPACE,
    load_model,
    coalesce_empty,
    read_table,
    save_model,
)
from runledger.sources.files import materialize, write_table

# The model has at most NUM_FEATURES rows of MAX_DOMAINS doubles (32 MB), so it can be broadcast.
NUM_FEATURES = 1 << 16
MAX_DOMAINS = 64


def _words() -> Column:
    return F.split(coalesce_empty("text"), WHITE_SPACE)


def _feature_index() -> Column:
    """Hash ``word`` to a feature index. Empty tokens from leading/trailing whitespace give null."""
    return F.when(F.col("word") != "", F.pmod(F.hash("word"), NUM_FEATURES)).alias(
        "feature"
    )


@dataclass(frozen=True)
class DomainClassifier:
    """A trained model: sorted domains, their log priors and per-feature log-likelihood ratios."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    ratios: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DomainClassifier":
        """Load a classifier written by ``save``."""
        metadata = load_model(spark, model_dir)
        ratios = read_table(spark, model_dir, "ratios")
        return cls(tuple(metadata["domains"]), tuple(metadata["priors"]), ratios)

    def save(self, model_dir: str) -> None:
        """Write the classifier to a new directory."""
        spark = write_table(self.ratios, model_dir, "ratios").sparkSession
        save_model(spark, model_dir, {"domains": self.domains, "priors": self.priors})

    def memberships(self, documents: DataFrame, evidence_words: int = 8) -> DataFrame:
        """Return ``doc_id``, ``tokens`` (word count) and ``posteriors``, in ``domains`` order.

        All words in ``text`` are scored. Because words are far from independent, their mean
        log-likelihood ratio is weighted as at most ``evidence_words`` words, which avoids
        overconfident posteriors for mixed-domain texts. A null or blank text has zero tokens and
        gets the priors. Rows with the same ID, including null, are treated as one document.
        """
        indices = range(len(self.domains))
        ratio_sums = F.array(
            *(F.coalesce(F.sum(F.col("ratios")[i]), F.lit(0.0)) for i in indices)
        )
        evidence = (
            documents.select("doc_id", F.explode(_words()).alias("word"))
            .select("doc_id", _feature_index())
            .join(F.broadcast(self.ratios), "feature", "left")
            .groupBy("doc_id")
            .agg(
                F.count("feature").alias("tokens"),
                ratio_sums.cast("array<double>").alias("sums"),
            )
        )
        weight = evidence_words / F.greatest("tokens", F.lit(evidence_words))
        priors = F.array(*map(F.lit, self.priors)).cast("array<double>")
        return (
            evidence.withColumn(
                "logits", F.zip_with(priors, "sums", lambda p, s: p + weight * s)
            )
            .withColumn(
                "odds",
                F.transform("logits", lambda x: F.exp(x - F.array_max("logits"))),
            )
            .withColumn(
                "total", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
            )
            .withColumn("posteriors", F.transform("odds", lambda x: x / F.col("total")))
            .select("doc_id", "tokens", "posteriors")
        )


def train_domain_classifier(
    labelled: DataFrame, smoothing: float = 0.02
) -> DomainClassifier:
    """Train a classifier from the word counts of all rows of ``text`` and ``domain``.

    Each domain's word frequencies are interpolated with the global frequencies, which get weight
    ``smoothing``. Rows with no domain or no words are ignored; if no rows remain, the classifier
    has no domains.
    """
    counts = materialize(
        labelled.filter(F.col("domain").isNotNull())
        .select(
            F.col("domain").cast("string"),
            F.posexplode(_words()).alias("place", "word"),
        )
        .groupBy("domain", _feature_index())
        .agg(
            F.count(_feature_index()).alias("words"),
            F.count_if(F.col("place") == 0).alias("texts"),
        )
    )
    totals = counts.groupBy("domain").agg(
        *(F.sum(c).alias(c) for c in ("words", "texts"))
    )
    totals = totals.filter(F.col("words") > 0).orderBy("domain").take(MAX_DOMAINS + 1)
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"domain has more than {MAX_DOMAINS} values")
    num_words = sum(row.words for row in totals)
    num_texts = sum(row.texts for row in totals)

    def log_ratio(domain: str, domain_words: int) -> Column:
        freq = (
            F.sum(F.when(F.col("domain") == domain, F.col("words")).otherwise(0))
            / domain_words
        )
        return F.log(smoothing + (1 - smoothing) * freq / (F.sum("words") / num_words))

    ratio_array = F.array(*(log_ratio(row.domain, row.words) for row in totals)).cast(
        "array<double>"
    )
    ratios = counts.dropna().groupBy("feature").agg(ratio_array.alias("ratios"))
    return DomainClassifier(
        tuple(row.domain for row in totals),
        tuple(math.log(row.texts / num_texts) for row in totals),
        materialize(ratios),
    )

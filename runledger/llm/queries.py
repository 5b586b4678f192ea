"""Queries that run the operators on the full tables of a corpus, with production settings."""

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import (
    decontamination,
    exact_dedup,
    language,
    mixing,
    sharding,
    simhash,
)
from runledger.llm.benchmark_index import build_index
from runledger.llm.corpus import (
    bounded_sample,
    collection_literal,
    coalesce_empty,
    read_table,
)
from runledger.llm.domains import train_domain_classifier
from runledger.llm.license_templates import MENTIONS
from runledger.llm.licenses import scan_licenses
from runledger.sources.files import materialize

SHARDS = 24

# Mixture settings: low-quality text is capped at a fixed fraction, and languages split the rest in
# proportion to the square root of their size. MAX_LABELLED caps the classifier's training set.
LOW_QUALITY = "low_quality"
LOW_QUALITY_SHARE = 0.02
LANGUAGE_EXPONENT = 0.5
MAX_LABELLED = 20_000


def benchmark_index(spark: SparkSession, data_dir: str) -> list[Broadcast]:
    """Build the index of the ``benchmark`` table in ``data_dir``."""
    return build_index(
        decontamination.split_items(read_table(spark, data_dir, "benchmark"))
    )


def training_mixture(
    documents: DataFrame,
    labels: DataFrame,
    max_rate: float,
    max_labelled: int = MAX_LABELLED,
) -> mixing.Mixture:
    """Fit sampling rates that balance languages and downsample low-quality text.

    The domain classifier is trained on up to ``max_labelled`` documents that have a ``quality`` in
    ``labels``. A document's domain is ``LOW_QUALITY`` if its quality is 0, otherwise its ``lang``.
    """
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    quality_df = labels.select("doc_id", "quality").dropna()
    labelled_df = documents.select("doc_id", "lang").join(quality_df, "doc_id")
    sample = bounded_sample(
        labelled_df.select("doc_id", domain.alias("domain")).dropna(), max_labelled
    )
    classifier = train_domain_classifier(
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    )
    memberships = materialize(classifier.memberships(documents))
    token_counts = mixing.domain_tokens(memberships, classifier.domains)
    total_tokens = sum(token_counts.values()) or 1
    low_quality_weight = min(
        LOW_QUALITY_SHARE, token_counts.pop(LOW_QUALITY, 0) / total_tokens
    )
    weights = mixing.temperature_weights(
        token_counts, LANGUAGE_EXPONENT, 1 - low_quality_weight
    ) | {LOW_QUALITY: low_quality_weight}
    return mixing.fit_rates(memberships, classifier.domains, weights, max_rate=max_rate)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and best-match scores."""
    documents = read_table(spark, data_dir, "documents")
    matched = decontamination.match_items(documents, benchmark_index(spark, data_dir))
    best_match = F.coalesce(F.get("leaks", 0), F.get("matches", 0))
    return matched.withColumn(
        "leaks", decontamination.confirmed_leaks("matches")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_leaked"),
        F.size("matches").alias("n_retrieved"),
        F.concat_ws(",", F.sort_array("leaks.item_id").cast("array<string>")).alias(
            "leaked_items"
        ),
        best_match["leak"].alias("leak"),
        *(
            F.coalesce(best_match[name], F.lit(0.0)).alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    groups = exact_dedup.exact_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate component."""
    components = simhash.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )
    return components.withColumns(
        {
            "fingerprint": F.lower(F.lpad(F.hex("fingerprint"), 16, "0")),
            "kept": F.col("doc_id") == F.col("component_id"),
        }
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train_language_model(documents.filter(~held_out))
    return language.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling to ``n_shards + 1``."""
    text = coalesce_empty("text").cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(records, sharding.equal_shards(n_shards)).withColumn(
        "grown_shard",
        sharding.shard_for_key("doc_id", sharding.equal_shards(n_shards + 1)),
    )


def mixture_rates(
    spark: SparkSession, data_dir: str, max_rate: float = 4.0
) -> DataFrame:
    """Return each document's domain posteriors, mixture sampling rate and copy count."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    mixture = training_mixture(documents, labels, max_rate)
    domains = collection_literal(list(mixture.wanted), "array<string>")
    argmax = F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    weights = collection_literal(
        mixing.temperature_weights(mixture.wanted, 1), "map<string,double>"
    )
    return mixture.rates.withColumn("domain", F.get(domains, argmax)).select(
        "doc_id",
        "tokens",
        "domain",
        F.coalesce(weights[F.col("domain")], F.lit(0.0)).alias("domain_target"),
        F.to_json(
            F.map_from_arrays(
                domains, F.transform("posteriors", lambda p: F.round(p, 6))
            )
        ).alias("posteriors"),
        F.round("rate", 6).alias("rate"),
        mixing.copies().alias("copies"),
    )


def _labels(matches_col: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of its short mentions (base matches)."""
    mention_names = [template.name for template in MENTIONS]
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn(
            "base", F.filter("matches", lambda match: match["name"].isin(mention_names))
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("bigint").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            _labels("base").alias("base_labels"),
            _labels("matches").alias("labels"),
            F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        )
    )

"""Prepare a training corpus: filter, deduplicate, decontaminate, sample and shard raw documents.

Each stage consumes the previous stage's output. Results are written to shared storage as Parquet
and read back, so losing an executor recomputes at most part of one stage. Every stage processes
untruncated text, passes extra columns through unchanged and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from runledger.llm import decontamination, language, mixing, queries, sharding, simhash
from runledger.llm.corpus import read_table
from runledger.sources import files


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or where no language gets at least half the vote.

    The model is trained on rows with a ``lang`` label. If there are none, only texts without
    letters are dropped, including null and empty texts. Duplicate rows get the same result.
    """
    return language.filter_languages(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents with similar SimHash fingerprints.

    Null and blank texts form one cluster, duplicate rows are kept once, and all rows with a null id
    are kept. Rows that share an id are evaluated independently, based on their text.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.benchmark_index(spark, sf_dir)
    )


def draw_training_mixture(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample documents to the target domain weights, without replacement.

    Null and empty texts are sampled using the priors, and rows that share an id are kept or dropped
    together. If no document appears in ``labels``, all are kept.
    """
    mixture = queries.training_mixture(
        docs, read_table(spark, sf_dir, "labels"), max_rate=1.0
    )
    return mixing.sample_mixture(docs, mixture.rates)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its position in that shard's shuffled order.

    Existing columns with these names are overwritten. Rows that share an id, including a null id,
    get consecutive slots.
    """
    return sharding.assign_shards(docs, sharding.equal_shards(queries.SHARDS))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", draw_training_mixture),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result under ``output``."""
    output_dir = files.resolve_output_dir(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = files.write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs

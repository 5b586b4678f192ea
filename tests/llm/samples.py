"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_salt _slice bucket component_id content copies digest document features fingerprint key"
    " length matches place position posteriors predicted rank rate record score segments shard"
    " slot tokens value word"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    """Generate a text of random pseudo-words, in which short words repeat most often."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: list[str | None], **column_values: str
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    rows = [
        {"doc_id": doc_id, "text": text} | column_values
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting or dotted names, which operators must ignore without failing."""
    names = [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("theirs").alias(name) for name in names))

"""Identify languages with a byte-level convolutional network trained on the corpus's own labels.

The network is trained on a bounded sample of byte windows, balanced across languages. Inference
runs on every window of every text and needs no shuffle.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.byte_net import PADDING, WINDOW_BYTES, ByteNet
from runledger.llm.corpus import (
    collection_literal,
    load_model,
    take_lowest_hashes,
    save_model,
    uniform,
)
from runledger.llm.texts import as_bytes, map_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

# Translation table that lowercases A-Z and maps non-letter ASCII bytes to padding.
_LETTER_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else PADDING for byte in range(256)
).lower()


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows (at least one per text) and the index of each text's first window."""
    counts = [max(-(-len(text) // WINDOW_BYTES), 1) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES) for text, count in zip(texts, counts)
    )
    windows = np.frombuffer(padded.translate(_LETTER_BYTES), np.uint8).reshape(
        -1, WINDOW_BYTES
    )
    return windows, np.cumsum(counts) - counts


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the sorted language labels and the trained network."""

    languages: tuple[str, ...]
    net: ByteNet

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        saved = load_model(spark, path)
        *kernels, weights, bias = (
            np.array(values, np.float32) for values in saved["parameters"]
        )
        return cls(tuple(saved["languages"]), ByteNet(kernels, weights, bias))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so it can be applied to unlabelled corpora later."""
        parameters = [values.tolist() for values in self.net.parameters]
        save_model(spark, path, {"languages": self.languages, "parameters": parameters})

    def _classify(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            windows, offsets = _split_into_windows(as_bytes(texts.filter(has_letter)))
            letter_counts = (windows != PADDING).sum(axis=1, keepdims=True)
            votes = np.add.reduceat(self.net.predict(windows) * letter_counts, offsets)
            languages[has_letter] = np.array(self.languages, object)[
                votes.argmax(axis=1)
            ]
            scores[has_letter] = (votes.max(axis=1) / votes.sum(axis=1)).round(4)
        return pc.make_struct(
            pa.array(languages, pa.string()), scores, field_names=["lang_pred", "score"]
        )

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``, predicted from ``text``."""
        return map_texts(spark, self._classify, "struct<lang_pred:string,score:double>")


def train_language_model(
    labelled_df: DataFrame,
    most_windows: int = 60_000,
    kernel_sizes: Sequence[int] = (2, 3, 4),
    n_filters: int = 32,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling up to ``most_windows`` windows from the full input.

    Rows with no label or no letters are ignored, and windows are deduplicated. If no rows remain,
    the model has no languages and classifies every text as undetermined.
    """
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"),
        F.col("text").cast("binary").alias("bytes"),
        F.xxhash64("text", F.lit(seed)).alias("seed"),
        F.ceil(F.octet_length("text") / WINDOW_BYTES).alias("windows"),
    )
    counts = dict(
        valid_df.groupBy("lang")
        .agg(F.sum("windows"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    rates = {
        lang: most_windows / len(counts) / windows for lang, windows in counts.items()
    }
    start = (F.col("number") * WINDOW_BYTES + 1).cast("int")
    sampled_df = (
        valid_df.withColumn(
            "share", collection_literal(rates, "map<string,double>")[F.col("lang")]
        )
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .filter(uniform("seed", "number") < F.col("share"))
        .select("lang", F.substring("bytes", start, WINDOW_BYTES).alias("window"))
    )
    sample = take_lowest_hashes(sampled_df, most_windows).collect()
    languages = tuple(sorted({row.lang for row in sample}))
    net = ByteNet.untrained(len(languages), kernel_sizes, n_filters, seed)
    if len(languages) > 1:
        windows, _ = _split_into_windows([bytes(row.window) for row in sample])
        net.fit(
            windows,
            np.array([languages.index(row.lang) for row in sample]),
            steps,
            seed,
        )
    return LanguageModel(languages, net)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using only its full ``text``.

    Window probabilities are averaged, weighted by letter count. The score is the top language's
    average probability, so mixed-language texts also score low. Ties are broken alphabetically.
    Null texts and texts with no letters get ``und`` with score 0.
    """
    predicted = model.prediction(documents.sparkSession).alias("predicted")
    return documents.select("doc_id", predicted).select("doc_id", "predicted.*")


def filter_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents written mostly in one of the given ``languages``, preserving all columns.

    Defaults to all of the model's languages. Texts with no letters are always dropped. If the model
    has no languages and ``languages`` is None, no other rows are dropped.
    """
    if languages is None and not model.languages:
        return documents.filter(_has_letter())
    accepted = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    predicted = model.prediction(documents.sparkSession).alias("predicted")
    return (
        documents.select(F.struct("*").alias("document"), predicted)
        .filter(F.col("predicted.lang_pred").isin(accepted))
        .filter(F.col("predicted.score") >= min_score)
        .select("document.*")
    )

"""Detect credentials in text, using a random forest to filter out false positives.

A single high-recall regex extracts candidates. Their features include length, character class
transitions, dictionary word coverage, file path and surrounding keywords. A forest trained on
labelled findings then scores each candidate. Only built-in Spark functions are used, and scan
results never include a candidate's value.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.corpus import (
    bounded_sample,
    load_model,
    coalesce_empty,
    read_table,
    save_model,
)
from runledger.llm.forest import Forest, train_forest
from runledger.operators.joins import join_salted
from runledger.sources.files import computed_once, materialize, write_table

CONTEXT_CHARS = 40
SHORTEST_WORD, LONGEST_WORD = 3, 8

# A candidate is a long run of key characters containing a digit or a non-leading uppercase letter,
# or any sufficiently long value that is assigned to a name or used as the password in a URL. Quoted
# values may contain any symbol except "=" and ":", so URL components are left to the other patterns.
_LONG_RUN = (
    r"(?=[\w+/-]{16})(?=.[a-z_+/-]*+[A-Z0-9])[\w+/-]++(?:\.[\w-]{16,}+){0,2}={0,2}"
)
_ASSIGNED = r"""(?<=[=:][ \t]?["']?)(?!//)[\w!#$%&*+/.?^~-]{8,}+={0,2}"""
_QUOTED = r"""(?<=["'])(?<=(?:[=:]|=>)[ \t]{0,24}.)[^\s"'=:]{8,}+={0,2}(?=["'])"""
CANDIDATE = rf"(?<![\w+/-])(?:{_QUOTED}|{_ASSIGNED}|{_LONG_RUN})"

# Keywords that usually indicate a secret, a non-sensitive identifier, or a placeholder value.
SECRET_WORDS = "auth|bearer|credential|key|pass|pwd|secret|token"
NON_SECRET_WORDS = (
    "build|checksum|commit|digest|etag|hash|invoice|md5|order|request|sha|uuid|version"
)
PLACEHOLDER_WORDS = (
    "changeme|dummy|example|fake|insert|placeholder|redacted|sample|xxxx|your"
)

# Path patterns for configuration files, and for files that mostly contain samples and checksums.
SETTINGS_PATHS = (
    r"\.env|\.ini|\.properties|\.ya?ml|config|credential|deploy|secret|settings"
)
SAMPLE_PATHS = r"\.lock|\.md|\.sum|docs?/|example|fixture|readme|sample|test"


def find_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidate secrets and their surrounding context.

    Returns ``doc_id``, ``start`` (0-based character offset), ``path``, ``before``, ``value`` and
    ``after``. Documents are deduplicated by id, path and ``text``. Context is truncated at adjacent
    candidates. Only candidates are shuffled, never full texts.
    """
    split_df = documents.filter(F.col("text").rlike(CANDIDATE)).select(
        "doc_id",
        coalesce_empty(path_col).alias("path"),
        F.xxhash64("text").alias("text_hash"),
        F.split("text", CANDIDATE).alias("gaps"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("values"),
    )
    index = F.col("number")
    gap = F.get("gaps", index)
    doc_keys = ["doc_id", "path", "text_hash"]
    end = F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy(doc_keys).orderBy(index)
    )
    return (
        split_df.select(
            *doc_keys, "gaps", F.posexplode_outer("values").alias("number", "value")
        )
        .select(
            *doc_keys,
            index,
            F.length(gap).alias("gap"),
            F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
            "value",
            F.left(F.get("gaps", index + 1), F.lit(CONTEXT_CHARS)).alias("after"),
        )
        .distinct()
        .withColumn("start", end - F.length("value"))
        .select("doc_id", "start", "path", "before", "value", "after")
    )


def frequent_words(
    documents: DataFrame, size: int = 20_000, min_count: int = 3
) -> DataFrame:
    """Build a dictionary of the ``size`` short words with the highest document frequency."""
    word_pattern = f"[A-Za-z][a-z]{{{SHORTEST_WORD - 1},{LONGEST_WORD - 1}}}+"
    pattern = rf"(?<![\w\P{{ASCII}}]){word_pattern}(?![\w\P{{ASCII}}])"
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), 0))
    return (
        documents.select(F.explode_outer(words).alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .agg(F.count("word").alias("holders"))
        .filter(F.col("holders") >= min_count)
        .orderBy(F.desc("holders"), "word")
        .limit(size)
        .select("word")
    )


def _dictionary_coverage(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the characters of each distinct value that are covered by a dictionary word."""
    lookahead_pattern = F.lit(f"(?=([a-z]{{0,{LONGEST_WORD}}})).")
    lookaheads = F.regexp_extract_all(F.lower("value"), lookahead_pattern)
    substrings = (
        candidates.select("value_hash", "value")
        .distinct()
        .select("value_hash", F.posexplode(lookaheads).alias("place", "ahead"))
        .filter(F.length("ahead") >= SHORTEST_WORD)
        .withColumn(
            "length", F.explode(F.sequence(F.lit(SHORTEST_WORD), F.length("ahead")))
        )
        .withColumn("word", F.left("ahead", "length"))
    )
    positions = F.sequence("place", F.col("place") + F.col("length") - 1)
    return (
        join_salted(substrings, dictionary, ["word"], "value_hash", "left_semi")
        .select("value_hash", F.explode(positions).alias("place"))
        .groupBy("value_hash")
        .agg(F.count_distinct("place").alias("covered"))
    )


def _features() -> list[Column]:
    value = F.col("value")
    length = F.greatest(F.length("value"), F.lit(1))
    path, before, after = (
        F.lower(col_name) for col_name in ("path", "before", "after")
    )
    key_name = F.regexp_extract(before, r"(?:[a-z0-9]+[^a-z0-9]*){0,2}+\z", 0)

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    return [
        length,
        # Transitions: any character class, letter/digit, lower to upper case, and repeated character
        match_ratio(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"),
        match_ratio(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_ratio(r"[a-z](?=[A-Z])"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio(r"\d"),
        match_ratio(r"[0-9A-Fa-f]"),
        match_ratio(r"[\W_]"),
        F.coalesce("covered", F.lit(0)) / length,
        F.lower(value).rlike(PLACEHOLDER_WORDS),
        path.rlike(SETTINGS_PATHS),
        path.rlike(SAMPLE_PATHS),
        key_name.rlike(SECRET_WORDS),
        key_name.rlike(NON_SECRET_WORDS),
        before.rlike(r"""[=:]\s*["']?\z"""),
        F.concat_ws(" ", before, after).rlike(PLACEHOLDER_WORDS),
        after.startswith("@"),
    ]


def _with_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    hashed = candidates.withColumn("value_hash", F.xxhash64("value"))
    coverage = materialize(_dictionary_coverage(hashed, dictionary))
    features = F.array(*(F.round(feature.cast("double"), 2) for feature in _features()))
    examples = hashed.withColumn("example", F.xxhash64(*candidates.columns))
    joined = join_salted(examples, coverage, ["value_hash"], "example", "left")
    return joined.withColumn("features", features)


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: DataFrame

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: DataFrame,
        max_findings: int = 20_000,
        **forest_params,
    ) -> "SecretScanner":
        """Train on at most ``max_findings`` distinct labelled rows, sampled by hash.

        ``findings`` needs ``path``, ``before``, ``value`` and ``after`` as returned by
        ``find_candidates``, plus ``is_secret``. Null strings are treated as empty and unlabelled
        rows are ignored. With no training rows, no candidate is rejected. ``dictionary`` needs a
        ``word`` column. Additional keyword arguments are passed to ``train_forest``.
        """
        words = materialize(dictionary.select(F.lower("word").alias("word")).distinct())
        labelled = findings.filter(F.col("is_secret").isNotNull()).select(
            coalesce_empty("path").alias("path"),
            F.right(coalesce_empty("before"), F.lit(CONTEXT_CHARS)).alias("before"),
            coalesce_empty("value").alias("value"),
            F.left(coalesce_empty("after"), F.lit(CONTEXT_CHARS)).alias("after"),
            F.col("is_secret").cast("boolean").alias("label"),
        )
        with computed_once(bounded_sample(labelled, max_findings)) as sample:
            examples = _with_features(sample, words).select(
                "example", "features", "label"
            )
            return cls(train_forest(materialize(examples), **forest_params), words)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SecretScanner":
        """Load a scanner written by ``save``."""
        return cls(
            Forest(**load_model(spark, folder)), read_table(spark, folder, "dictionary")
        )

    def save(self, folder: str) -> None:
        """Write the forest and its dictionary to a new folder. Training findings are not saved."""
        spark = write_table(self.dictionary, folder, "dictionary").sparkSession
        save_model(spark, folder, asdict(self.forest))

    def scan(
        self, documents: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Score every candidate in the full ``text`` of each document.

        Returns ``doc_id``, ``start``, ``length``, ``probability`` and ``is_secret``. The threshold
        is inclusive. Null or empty texts have no candidates, null paths are treated as empty, null
        ids are preserved, and duplicate rows are reported once. Candidate values are removed from
        scratch storage as soon as their features are computed.
        """
        with computed_once(find_candidates(documents, path_col)) as candidates:
            features_df = _with_features(candidates, self.dictionary).select(
                "doc_id", "start", F.length("value").alias("length"), "features"
            )
            features_df = materialize(features_df)
        probability = F.round(self.forest.probability(F.col("features")), 4)
        return (
            features_df.withColumn("probability", probability)
            .withColumn("is_secret", F.col("probability") >= threshold)
            .drop("features")
        )

"""Unsupervised log pattern mining on task output.

Lines with the same punctuation are compared word by word. A word that occurs at the same position
in many distinct lines is a constant part of the pattern, and one much rarer than the rest of its
line is a parameter. Based on Nagappan and Vouk, "Abstracting Log Lines to Log Event Types for
Mining Software System Logs" (MSR 2010).
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger import defaults
from runledger.functions.text import strip_color_codes
from runledger.functions.times import as_timestamp, utc_date
from runledger.operators.joins import aggregate_for_skew_join
from runledger.plans import views
from runledger.sources.files import materialize
from runledger.sources.tables import Tables

WORD = r"[\p{L}\p{M}\p{N}]+"
PARAMETER = "<*>"

# A word is constant if its support is at least this fraction of its line's upper-quartile support.
FIXED_WORD_SHARE = 0.6

# A position with at most this many distinct words identifies the message type and is not masked.
MAX_KEYWORDS = 3

# A daily line count is a spike if it reaches both this multiple of the expected count and this
# z-score.
SPIKE_FACTOR = 3
SPIKE_Z_SCORE = 5


def output_lines(events: DataFrame) -> DataFrame:
    """Explode output into non-blank ``line`` rows, stripping color codes and extra whitespace."""
    lines = F.split(strip_color_codes(F.col("stdout_snippet")), r"[\r\n]+")
    return (
        events.withColumn("line", F.explode(lines))
        .withColumn("line", F.trim(F.regexp_replace("line", r"\s+", " ")))
        .filter(F.col("line") != "")
        .drop("stdout_snippet")
    )


def line_patterns(lines: DataFrame) -> DataFrame:
    """Return the ``pattern`` of each distinct ``line``. ``lines`` is scanned several times."""
    line = F.col("line")
    distinct_lines = (
        lines.select(line).distinct().withColumn("line_id", F.unhex(F.md5(line)))
    )
    word_key = ["shape", "position", "word"]
    words = distinct_lines.withColumn(
        "shape", F.xxhash64(F.regexp_replace(line, WORD, "w"))
    ).select(
        "line_id",
        "shape",
        F.posexplode(F.regexp_extract_all(line, F.lit(WORD), 0)).alias(
            "position", "word"
        ),
    )
    word_counts = aggregate_for_skew_join(words, word_key, F.count("*").alias("lines"))
    cardinalities = aggregate_for_skew_join(
        word_counts, ["shape", "position"], F.count("*").alias("choices")
    )
    repeated_words = word_counts.filter(F.col("lines") > 1).join(
        cardinalities, ["shape", "position"]
    )
    word_stats = F.struct(
        "position", F.coalesce("lines", F.lit(1)).alias("lines"), "choices"
    )
    support = F.col("evidence.lines")
    upper_quartile = F.get(F.sort_array(support), (F.size(support) * 0.75).cast("int"))
    constant_flags = F.zip_with(
        "evidence",
        F.array_repeat(upper_quartile * FIXED_WORD_SHARE, F.size(support)),
        lambda stats, min_support: (stats["lines"] >= min_support)
        | (stats["choices"] <= MAX_KEYWORDS),
    )
    flags_by_line = (
        words.join(repeated_words, word_key, "left")
        .groupBy("line_id")
        .agg(F.sort_array(F.collect_list(word_stats)).alias("evidence"))
        .select("line_id", constant_flags.alias("fixed"))
    )

    masked_words = F.zip_with(
        F.regexp_extract_all(line, F.lit(WORD), 0),
        "fixed",
        lambda word, is_constant: F.when(is_constant, word).otherwise(PARAMETER),
    )
    segments = F.zip_with(
        F.split(line, WORD), masked_words, lambda sep, word: F.concat_ws("", sep, word)
    )
    return distinct_lines.join(flags_by_line, "line_id", "left").select(
        line, F.coalesce(F.array_join(segments, ""), line).alias("pattern")
    )


def _poisson_z_score(observed: Column, expected: Column) -> Column:
    """Compute the z-score of a count against a Poisson mean, using the Anscombe transform."""
    return 2 * (F.sqrt(observed + 0.375) - F.sqrt(expected + 0.375))


def output_pattern_mining(
    spark: SparkSession,
    data_dir: str,
    *,
    new_since: datetime = defaults.STREAM_HOLDOUT_FROM
) -> DataFrame:
    """Mine log patterns from task output and flag those that are new or spiking.

    A pattern is new if it was first received at or after ``new_since``. Its ``peak_day`` is the day
    with the highest z-score, where the expected count is based on the pattern's share of lines on
    all other days.
    """
    daily_lines = materialize(
        output_lines(views.get_distinct_events(Tables(spark, data_dir)))
        .groupBy("line", utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("lines"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    line_count = F.col("lines")
    volume = F.col("volume")
    aggregations = [
        F.sum(line_count).alias("lines"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("line").alias("line"),
    ]
    daily_volumes = daily_lines.groupBy("day").agg(F.sum(line_count).alias("volume"))
    other_days_count = (
        F.sum(line_count).over(Window.partitionBy("pattern")) - line_count
    )
    expected = F.coalesce(
        volume * F.try_divide(other_days_count, F.col("all_lines") - volume), line_count
    )
    peak = F.struct(
        _poisson_z_score(line_count, F.col("expected")).alias("score"),
        "day",
        line_count,
        "expected",
    )
    is_spike = (F.col("peak.score") >= SPIKE_Z_SCORE) & (
        F.col("peak.lines") >= SPIKE_FACTOR * F.col("peak.expected")
    )
    return (
        daily_lines.join(line_patterns(daily_lines), "line")
        .groupBy("pattern", "day")
        .agg(*aggregations)
        .join(
            daily_volumes.withColumn(
                "all_lines", daily_lines.agg(F.sum(line_count)).scalar()
            ),
            "day",
        )
        .withColumn("expected", expected)
        .groupBy("pattern")
        .agg(*aggregations, F.max(peak).alias("peak"))
        .select(
            "pattern",
            F.col("line").alias("example"),
            line_count,
            "first_seen",
            "last_seen",
            (F.col("first_seen") >= as_timestamp(new_since)).alias("is_new"),
            F.col("peak.day").alias("peak_day"),
            F.col("peak.lines").alias("peak_lines"),
            F.col("peak.expected").alias("expected_lines"),
            is_spike.alias("is_surging"),
        )
    )

"""Incrementally maintain token totals by source, language and tokenizer version.

Changes are stored as signed deltas: an insert is a row with sign +1, a delete retracts the stored
row with sign -1, and an update does both. Each batch adds its deltas to the previous batch's
totals, so only new and changed texts are tokenized and history is never re-aggregated. Deltas are
sorted by id on write, so lookups of the rows to retract can skip the rest of the history.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.llm.vocabularies import Vocabulary
from runledger.operators.joins import broadcast_if_small, push_down_keys
from runledger.session import create_small_dataframe
from runledger.sources import files

GROUP = ["source", "lang", "tokenizer_version"]

_GROUP_SCHEMA = "source string, lang string, tokenizer_version string"
_DELTA_SCHEMA = f"doc_id bigint, {_GROUP_SCHEMA}, tokens bigint, sign int"
_TOTALS_SCHEMA = f"{_GROUP_SCHEMA}, documents bigint, tokens bigint"
_BATCH_FOLDER = re.compile(r"\d{10}-([\w.-]+)", re.ASCII)


def count_tokens(documents: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Count the tokens in each document with each vocabulary.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer_version`` and ``tokens``.
    """
    spark = documents.sparkSession
    counts = F.map_from_arrays(
        F.array(*(F.lit(vocabulary.version) for vocabulary in vocabularies)),
        F.array(*(vocabulary.tokens(spark) for vocabulary in vocabularies)),
    )
    return documents.select("doc_id", "source", "lang", counts.alias("counts")).select(
        "doc_id",
        "source",
        "lang",
        F.explode("counts").alias("tokenizer_version", "tokens"),
    )


def apply_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add signed deltas to the totals. Null is a valid group key, and empty groups are dropped."""
    signed_tokens = F.col("sign") * F.col("tokens")
    changes = deltas.select(
        *GROUP, F.col("sign").alias("documents"), signed_tokens.alias("tokens")
    )
    return (
        totals.unionByName(changes)
        .groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .filter(F.col("documents") != 0)
    )


def _net_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the signs of otherwise identical deltas and drop those that net to zero."""
    summed = deltas.groupBy("doc_id", *GROUP, "tokens").agg(
        F.sum("sign").cast("int").alias("sign")
    )
    return summed.filter(F.col("sign") != 0)


@dataclass(frozen=True)
class TokenRollup:
    """A folder of committed batches, each with its deltas and totals. Supports a single writer."""

    spark: SparkSession
    folder: str

    def batches(self) -> dict[str, str]:
        """Map each committed batch id to its folder, in commit order."""
        matches = map(
            _BATCH_FOLDER.fullmatch, files.list_directory(self.spark, self.folder)
        )
        return {match[1]: f"{self.folder}/{match[0]}" for match in matches if match}

    def _read(self, batch_dirs: Sequence[str], table: str, schema: str) -> DataFrame:
        if not batch_dirs:
            return create_small_dataframe(self.spark, [], StructType.fromDDL(schema))
        paths = [f"{batch_dir}/{table}.parquet" for batch_dir in batch_dirs]
        return self.spark.read.schema(schema).parquet(*paths)

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return ``documents`` and ``tokens`` per group as of batch ``as_of`` (default: latest)."""
        batches = self.batches()
        batch_dirs = list(batches.values())[-1:] if as_of is None else [batches[as_of]]
        return self._read(batch_dirs, "totals", _TOTALS_SCHEMA)

    def _standing(self, affected_keys: DataFrame) -> DataFrame:
        """Return the current counts for each ``id`` and ``version``. A null version matches all.

        Only the Parquet pages of the history that may contain these ids are read.
        """
        history = self._read(list(self.batches().values()), "deltas", _DELTA_SCHEMA)
        min_id, max_id = affected_keys.agg(F.min("id"), F.max("id")).first()
        history = push_down_keys(
            history, affected_keys.select(F.col("id").alias("doc_id"))
        )
        version_matches = F.col("version").isNull() | (
            F.col("version") == F.col("tokenizer_version")
        )
        lookup_keys = broadcast_if_small(
            affected_keys.distinct(), bounded_by=affected_keys
        )
        pruned = history.filter(F.col("doc_id").between(min_id, max_id))
        return _net_deltas(
            pruned.join(
                lookup_keys,
                (F.col("doc_id") == F.col("id")) & version_matches,
                "left_semi",
            )
        )

    def _deltas(self, counts: DataFrame, deleted: DataFrame) -> DataFrame:
        dimensions = (
            F.col(name).cast("string").alias(name) for name in ("source", "lang")
        )
        tokens = F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens")
        counts = counts.dropna(subset=["doc_id", "tokenizer_version"])
        doc_id = F.col("doc_id").cast("bigint")
        inserts = (
            counts.groupBy(doc_id.alias("doc_id"), "tokenizer_version")
            .agg(F.max(F.struct(tokens, *dimensions)).alias("best"))
            .select("doc_id", "tokenizer_version", "best.*", F.lit(1).alias("sign"))
        )
        if not self.batches():
            return inserts
        upsert_keys = counts.select(
            doc_id.alias("id"), F.col("tokenizer_version").alias("version")
        )
        affected_keys = upsert_keys.union(deleted.select(doc_id, F.lit(None)))
        retractions = self._standing(affected_keys).withColumn("sign", F.lit(-1))
        return _net_deltas(inserts.unionByName(retractions))

    def commit(
        self,
        batch_id: str | int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Delete each ``doc_id`` in ``deleted``, then upsert ``counts``, exactly once per batch.

        ``counts`` has the schema returned by ``count_tokens``. If the batch is already committed,
        returns False without reading any data. The batch is published with one atomic rename, so a
        failed commit leaves the totals unchanged and can be retried.

        Unchanged counts and deletes of unknown ids produce no delta. If a document has several
        counts for one version, the highest is kept, with ties going to the greatest source and
        language. Null counts are treated as 0, and rows with a null id or version are ignored.
        """
        batches = self.batches()
        batch_name = f"{len(batches):010d}-{batch_id}"
        if not _BATCH_FOLDER.fullmatch(batch_name):
            raise ValueError("a batch id consists of letters, digits, '_', '.' and '-'")
        if str(batch_id) in batches:
            return False
        empty_df = self._read([], "deltas", _DELTA_SCHEMA)
        counts = (empty_df if counts is None else counts).select(
            "doc_id", *GROUP, "tokens"
        )
        deleted = (empty_df if deleted is None else deleted).select("doc_id")
        staging_dir = f"{self.folder}/staged-{uuid.uuid4().hex}"
        with files.computed_once(counts) as upserts, files.computed_once(
            deleted
        ) as deletes:
            deltas = self._deltas(upserts, deletes).sortWithinPartitions("doc_id")
            deltas = files.write_table(deltas, staging_dir, "deltas")
        files.write_table(apply_deltas(self.totals(), deltas), staging_dir, "totals")
        files.publish(self.spark, staging_dir, f"{self.folder}/{batch_name}")
        return True

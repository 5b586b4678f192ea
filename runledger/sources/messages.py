"""Decode JSON messages into typed rows and land them, quarantining invalid records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import DataType, StructType

from runledger import schemas
from runledger.functions.json_text import variant_members

_RFC_3339 = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[-+]\d\d:\d\d)\z"


@dataclass(frozen=True)
class MessageFormat:
    """The schema and required fields of a message type."""

    schema: StructType
    required: tuple[str, ...]


EVENT_FORMAT = MessageFormat(
    schemas.EVENT_MESSAGES, ("arrival", "execution_run_id", "seq", "event_type", "ts")
)
CHUNK_FORMAT = MessageFormat(
    schemas.CHUNK_MESSAGES, tuple(schemas.CHUNK_MESSAGES.names)
)


def _extract_typed_value(variant: Column, data_type: DataType) -> Column:
    """Extract a variant's value without type coercion, returning null on a type mismatch."""
    actual_type = F.schema_of_variant(variant)
    if data_type == schemas.BIGINT:
        return F.when(actual_type == "BIGINT", variant.try_cast("bigint"))
    text = F.when(actual_type == "STRING", variant.try_cast("string"))
    if data_type == schemas.TIMESTAMP:
        return F.regexp_extract(text, _RFC_3339, 0).try_cast("timestamp")
    return text


def decode(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Decode the ``value`` column of a batch or streaming DataFrame, such as text lines or a topic.

    Returns one row per message. Valid messages populate the schema's columns. Invalid ones keep
    their ``raw`` text and get a ``reason``: ``malformed_json``, ``wrong_type:<field>`` or
    ``missing:<field>``.
    """
    schema = message_format.schema
    raw = F.col("raw")
    members = F.col("members")

    def has_wrong_type(name: str) -> Column:
        return (
            F.col(name).isNull()
            & members[name].isNotNull()
            & ~F.is_variant_null(members[name])
        )

    reason = F.coalesce(
        F.when(members.isNull(), "malformed_json"),
        *(F.when(has_wrong_type(name), f"wrong_type:{name}") for name in schema.names),
        *(
            F.when(F.col(name).isNull(), f"missing:{name}")
            for name in message_format.required
        ),
    )
    is_valid = F.col("reason").isNull()
    return (
        messages.select(F.col("value").cast("string").alias("raw"))
        .withColumn("members", variant_members(raw, schema.names))
        .withColumns(
            {
                field.name: _extract_typed_value(members[field.name], field.dataType)
                for field in schema
            }
        )
        .withColumn("reason", reason)
        .select(
            *(F.when(is_valid, F.col(name)).alias(name) for name in schema.names),
            F.when(~is_valid, raw).alias("raw"),
            "reason",
        )
    )


@dataclass(frozen=True)
class LandingZone:
    """A directory of decoded messages, both valid and quarantined.

    Both are stored in a single write, so each message is parsed once and none can be lost.
    """

    spark: SparkSession
    folder: str
    message_format: MessageFormat

    @property
    def _path(self) -> str:
        return f"{self.folder}/messages"

    def load(self, messages: DataFrame) -> None:
        """Decode and append a batch of messages."""
        decode(messages, self.message_format).write.mode("append").parquet(self._path)

    def start(self, stream: DataFrame, until_idle: bool = False) -> StreamingQuery:
        """Decode and append a stream of messages, exactly once across restarts."""
        writer = decode(stream, self.message_format).writeStream.format("parquet")
        if until_idle:
            writer = writer.trigger(availableNow=True)
        return writer.start(self._path, checkpointLocation=f"{self.folder}/_checkpoint")

    def valid(self) -> DataFrame:
        """Return the valid messages landed so far."""
        return self._valid(self.spark.read)

    def follow(self) -> DataFrame:
        """Stream the valid messages. Call this after ``start`` to read only committed batches."""
        return self._valid(self.spark.readStream)

    def quarantined(self) -> DataFrame:
        """Return the ``raw`` text and rejection ``reason`` of each invalid message."""
        landed_df = self._read(self.spark.read)
        return landed_df.filter(F.col("reason").isNotNull()).select("raw", "reason")

    def _valid(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return self._read(reader).filter(F.col("reason").isNull()).drop("raw", "reason")

    def _read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        quarantine_schema = schemas.columns(raw=schemas.STRING, reason=schemas.STRING)
        schema = StructType(
            self.message_format.schema.fields + quarantine_schema.fields
        )
        return reader.schema(schema).parquet(self._path)

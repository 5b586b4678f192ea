"""Format conversations for training using a template-driven state machine over roles.

The state is the role of the previous turn. For each turn, the machine validates the transition and
emits the turn's segments, each with a loss mask flag. Conversations are processed in turn ranges
that pass only their final state to the next range, so no task has to hold a whole conversation.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.llm.corpus import coalesce_empty
from runledger.session import ship_package

START = "<start>"

# Conversations are split into parts of 2**8 turn numbers, each formatted by a single task.
_PART_BITS = 8


@dataclass(frozen=True)
class Role:
    """A state in the conversation state machine.

    ``follows`` lists the allowed previous states. ``loss`` includes the role's text in the training
    loss, and ``final`` allows a complete conversation to end with this role.
    """

    follows: tuple[str, ...]
    loss: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Rules for turn order, delimiters and loss masking.

    A turn is rendered as ``header`` (with ``{role}`` substituted), the text, and ``footer``; the
    first turn is prefixed with ``opening``. ``controls`` are the control strings that must be
    escaped in text. ``footer_loss`` extends the loss mask to the footer of roles with ``loss`` set.
    """

    roles: Mapping[str, Role]
    header: str
    footer: str
    controls: tuple[str, ...]
    opening: str = ""
    footer_loss: bool = False

    def __post_init__(self):
        predecessors = {state for role in self.roles.values() for state in role.follows}
        if START not in predecessors or not predecessors <= {START, *self.roles}:
            raise ValueError(
                "roles must follow declared roles, and one of them the start"
            )
        if self.header.count("{role}") != 1:
            raise ValueError("the header must hold {role} once")
        if not self.controls or any(
            len(control) < 2 or "\\" in control for control in self.controls
        ):
            raise ValueError(
                "control strings need two or more characters and no backslash"
            )

    def _after_control_start(self, escape: str) -> str:
        """Build a regex that matches ``escape`` after the first character of a control string.

        Backslashes inside the control string are ignored.
        """
        encoded = (
            [rf"\x{{{ord(char):x}}}" for char in control] for control in self.controls
        )
        return "|".join(
            rf"(?<={first}){escape}(?=\\*+" + r"\\*+".join(rest) + ")"
            for first, *rest in encoded
        )

    def escape(self, text: Column) -> Column:
        """Insert a backslash into every control string, including already escaped ones."""
        return F.regexp_replace(text, self._after_control_start(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``, restoring the original text exactly."""
        return F.regexp_replace(text, self._after_control_start(r"\\"), "")


CHAT_ML = ChatTemplate(
    roles={
        "system": Role(follows=(START,)),
        "user": Role(follows=(START, "system", "assistant")),
        "assistant": Role(follows=("user", "tool"), loss=True, final=True),
        "tool": Role(follows=("assistant", "tool")),
    },
    header="<|im_start|>{role}\n",
    footer="<|im_end|>\n",
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


def _with_turn_states(conversations: DataFrame) -> DataFrame:
    """Add each turn's ``position``, incoming ``state`` and ``previous`` turn."""
    turn = F.col("turn").cast("bigint")
    sort_key = F.struct(
        F.coalesce(turn, F.lit(2**63 - 1)).alias("turn"),
        coalesce_empty("role").alias("role"),
    )
    turns = (
        conversations.where(F.col("conv_id").isNotNull())
        .select(
            "conv_id",
            turn.alias("turn"),
            sort_key.alias("rank"),
            coalesce_empty("text").alias("text"),
        )
        .withColumn("part", F.shiftright("rank.turn", _PART_BITS))
    )
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    part_states = (
        turns.groupBy("conv_id", "part")
        .agg(F.count("*").alias("turns"), F.max("rank").alias("last"))
        .select(
            "conv_id",
            "part",
            F.count("*").over(Window.partitionBy("conv_id")).alias("parts"),
            (F.sum("turns").over(conv_window) - F.col("turns")).alias("turns_before"),
            F.lag("last").over(conv_window).alias("last_before"),
        )
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("rank", "text")
    previous = F.coalesce(F.lag("rank").over(part_window), "last_before")
    # Force a sort-merge join: broadcasting the turns would leave them partitioned by conv_id only.
    return turns.join(part_states.hint("merge"), ["conv_id", "part"]).withColumns(
        {
            "position": F.col("turns_before") + F.row_number().over(part_window) - 1,
            "role": F.col("rank.role"),
            "previous": previous,
            "state": F.coalesce(previous["role"], F.lit(START)),
        }
    )


def _validation_error(template: ChatTemplate) -> Column:
    role, is_allowed = F.col("role"), F.lit(False)
    for name, rule in template.roles.items():
        is_allowed |= (role == name) & F.col("state").isin(list(rule.follows))
    return (
        F.when(~role.isin(list(template.roles)), "unknown_role")
        .when(F.col("turn").isNull(), "missing_turn")
        .when(F.col("turn") == F.col("previous.turn"), "repeated_turn")
        .when(~is_allowed, "wrong_order")
    )


def _segments(template: ChatTemplate) -> Column:
    def build_segment(kind: str, text: Column | str, loss: Column | bool) -> Column:
        fields = {"kind": kind, "text": text, "loss": loss}
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    has_loss = F.col("role").isin(
        [name for name, role in template.roles.items() if role.loss]
    )
    prefix, suffix = (F.lit(part) for part in template.header.split("{role}"))
    segments = F.array(
        build_segment(
            "header",
            F.concat(prefix, template.escape(F.url_encode("role")), suffix),
            False,
        ),
        build_segment("content", template.escape(F.col("text")), has_loss),
        build_segment(
            "footer", template.footer, has_loss & F.lit(template.footer_loss)
        ),
    )
    if not template.opening:
        return segments
    with_opening = F.concat(
        F.array(build_segment("opening", template.opening, False)), segments
    )
    return F.when(F.col("position") == 0, with_opening).otherwise(segments)


def format_turns(
    conversations: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, one output row per turn.

    Returns ``conv_id``, ``position`` (zero-based), ``turn``, ``role``, ``problem`` and
    ``segments``, an array of ``kind``, ``text`` and ``loss`` structs. Concatenating the segment
    texts in position order gives the formatted conversation. ``part`` identifies the turns that
    were formatted together, and ``parts`` is the number of parts in the conversation.

    Invalid turns are still formatted, with ``problem`` set to ``unknown_role``, ``missing_turn``,
    ``repeated_turn`` or ``wrong_order``. Null turn numbers sort last, and ties (including duplicate
    rows) are broken by role, then text. A null role or text is treated as empty, roles are
    percent-encoded, text is never truncated, and rows with a null ``conv_id`` are dropped.
    """
    return _with_turn_states(conversations).select(
        "conv_id",
        "position",
        "turn",
        "role",
        _validation_error(template).alias("problem"),
        _segments(template).alias("segments"),
        "part",
        "parts",
    )


def validate_conversations(
    formatted: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Return ``first_problem``, ``complete`` and ``accepted`` for each conversation.

    A conversation is accepted if it has no validation errors and ends in a final state.
    """
    final_roles = [name for name, role in template.roles.items() if role.final]
    error_position = F.when(F.col("problem").isNotNull(), F.col("position"))
    return (
        formatted.groupBy("conv_id")
        .agg(
            F.min_by("problem", error_position).alias("first_problem"),
            F.max_by(F.col("role").isin(final_roles), "position").alias("complete"),
        )
        .withColumn("accepted", F.col("complete") & F.col("first_problem").isNull())
    )


def parse_formatted_turns(
    formatted: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Parse formatted turns into ``role``, ``text`` and ``loss_text`` (the text trained on)."""
    prefix, suffix = template.header.split("{role}")
    offset = F.when(F.col("position") == 0, len(template.opening)).otherwise(0) + len(
        prefix
    )
    length = F.length("formatted")
    body = F.substr("formatted", offset + 1, length - offset - len(template.footer))
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    return (
        formatted.withColumn("formatted", F.array_join("segments.text", ""))
        .withColumn("halves", F.split(body, re.escape(suffix), 2))
        .select(
            *("conv_id", "part", "parts", "position", "problem"),
            F.url_decode(template.unescape(F.col("halves")[0])).alias("role"),
            template.unescape(F.col("halves")[1]).alias("text"),
            template.unescape(F.array_join(loss_texts, "")).alias("loss_text"),
            length.alias("formatted_chars"),
        )
    )


def _digest_conversation(conv_id: int, turns: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    num_turns = loss_chars = formatted_chars = num_problems = 0
    for num_turns, turn in enumerate(turns, 1):
        loss_text = turn["text"] if turn["loss_text"] is None else turn["loss_text"]
        turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += turn["formatted_chars"]
        num_problems += turn["problem"] is not None
    digests = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
    return conv_id, num_turns, *digests, formatted_chars, num_problems, not num_problems


def _digest_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    turns = (turn for batch in batches for turn in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(turns, itemgetter("conv_id"))
    )
    for rows in batched(digests, 10_000):
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of ``parse_formatted_turns``, for audits.

    ``turns_sha256`` hashes the role and text of each turn, each followed by a newline, and
    ``loss_sha256`` hashes the text included in the loss. SHA-256 digests cannot be merged across
    parts, so each conversation is streamed through a single task, one batch at a time. Only
    multi-part conversations need an extra shuffle for this.
    """
    schema = StructType.fromDDL(
        f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns bigint, turns_sha256 string,"
        " loss_chars bigint, loss_sha256 string, formatted_chars bigint, n_problems bigint,"
        " valid boolean"
    )
    ship_package(formatted.sparkSession)
    # Set loss_text to null when it equals text, to avoid transferring the same string twice.
    turns = parse_formatted_turns(formatted, template).withColumn(
        "loss_text", F.nullif("loss_text", "text")
    )
    single_part = turns.where(F.col("parts") == 1).repartition("conv_id", "part")
    multi_part = turns.where(F.col("parts") > 1).repartition("conv_id")
    return (
        single_part.union(multi_part)
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(partial(_digest_batches, to_arrow_schema(schema)), schema)
    )

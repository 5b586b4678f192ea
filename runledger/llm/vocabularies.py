"""Count tokens with a tokenizer loaded from a vocabulary file."""

import base64
import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from runledger.llm.texts import map_texts

MAX_FILE_BYTES = 64 << 20

# Default pre-tokenization pattern for byte-level BPE rank files, applied before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pre-tokenizer overflows its stack on a million consecutive whitespace characters, so very long
# texts are split at long whitespace runs.
_MAX_ENCODE_CHARS = 500_000
_BLANK_RUN = re.compile(r"(\s{4096})")

TokenCounter = Callable[[str], int]


def _tiktoken_counter(content: bytes, pattern: str) -> TokenCounter:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    encoding = tiktoken.Encoding(
        "file", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        chunks = _BLANK_RUN.split(text) if len(text) > _MAX_ENCODE_CHARS else [text]
        return sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)

    return count_tokens


def _json_counter(content: bytes, _pattern: str) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _sentencepiece_counter(content: bytes, _pattern: str) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _tiktoken_counter,
    ".json": _json_counter,
    ".model": _sentencepiece_counter,
}


@lru_cache(maxsize=4)
def _load_counter(suffix: str, content: bytes, pattern: str) -> TokenCounter:
    return _COUNTER_FACTORIES[suffix](content, pattern)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer whose ``version`` includes a content hash, so counts never mix vocabularies."""

    version: str
    suffix: str
    content: Broadcast
    pattern: str

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a local ``.tiktoken``, ``.json`` or ``.model`` file and broadcast it to executors."""
        path = Path(path)
        if (
            path.suffix not in _COUNTER_FACTORIES
            or path.stat().st_size > MAX_FILE_BYTES
        ):
            raise ValueError(
                f"{path} is not one of {', '.join(_COUNTER_FACTORIES)}, or is too large"
            )
        content = path.read_bytes()
        version = (
            f"{path.stem}@{hashlib.sha256(content + pattern.encode()).hexdigest()[:12]}"
        )
        return cls(version, path.suffix, spark.sparkContext.broadcast(content), pattern)

    def _count(self, texts: pa.Array) -> pa.Array:
        count_tokens = _load_counter(self.suffix, self.content.value, self.pattern)
        return pa.array([count_tokens(text) for text in texts.to_pylist()], pa.int64())

    def tokens(self, spark: SparkSession) -> Column:
        """Count the tokens in the full ``text`` (0 for null), treating special tokens as text."""
        return map_texts(spark, self._count, "bigint")

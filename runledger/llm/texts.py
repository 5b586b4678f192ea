"""Apply vectorized Python functions to a text column in size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from runledger.llm.corpus import coalesce_empty
from runledger.session import ship_package

SLICE_BYTES = 1 << 21

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
) -> Column:
    """Apply ``func`` to full texts as an Arrow UDF, without a shuffle. Nulls are treated as empty.

    Each call to ``func`` receives one text plus at most ``SLICE_BYTES`` of additional texts.
    """
    ship_package(spark)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
            starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            for start, stop in pairwise([*starts, len(texts)]):
                yield func(texts[start:stop])

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a pushed-down filter.
    text_udf = F.arrow_udf(apply_in_slices, return_type).asNondeterministic()
    return text_udf(F.make_valid_utf8(coalesce_empty(column)))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    normalized = [
        text.translate(_WORD_BYTES).strip() or None for text in as_bytes(texts)
    ]
    words = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 if it is out of vocabulary."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)

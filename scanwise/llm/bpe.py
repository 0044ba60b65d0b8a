"""Encode a text column as byte-level BPE tokens, and decode tokens back to text.

Each row is streamed in chunks through the encoder or decoder in ``transducer``. The fixed-size tokenizer
definition is broadcast and compiled once per Python worker. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from scanwise.llm.rows import text_or_empty
from scanwise.llm.transducer import ID_TYPE, StreamDecoder, StreamEncoder, Vocabulary
from scanwise.llm.workers import with_computed_columns
from scanwise.sources.location import Location

_CHUNK_SIZE = 8192

_compile_vocabulary = lru_cache(maxsize=1)(Vocabulary.from_json)


class Tokenizer:
    """A tokenizer loaded from a ``tokenizers`` library file at a local path or a URI that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        definition = (
            Location(spark, path).read_text()
            if "://" in path
            else Path(path).read_text("utf-8")
        )
        # Compile on the driver so that an invalid file fails fast instead of in every task.
        _compile_vocabulary(definition)
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``token_ids`` for the full ``text`` of each row, without truncation or padding.

        No special tokens are added, but any that appear literally in the text map to their IDs. Null or
        empty text yields no tokens. Duplicate rows get identical results, and empty input yields empty
        output. An existing ``token_ids`` column is replaced; all other columns pass through, including nulls.
        """
        encode_fn = partial(_encode, _LazyVocabulary(self._definition))
        return with_computed_columns(
            df, text_or_empty(), encode_fn, "token_ids array<int>"
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each row's ``token_ids``, including special tokens, into a ``decoded`` column.

        A null or empty array yields an empty string, null and unknown IDs are skipped, and invalid UTF-8
        bytes become U+FFFD. Rows and other columns are handled as in ``encode``.
        """
        ids = coalesce("token_ids", array().cast("array<int>"))
        return with_computed_columns(
            df,
            ids,
            partial(_decode, _LazyVocabulary(self._definition)),
            "decoded string",
        )

    def round_trip(self, df: DataFrame, packed: bool = False) -> DataFrame:
        """Run ``encode`` and then ``decode`` in a single pass through the Python workers.

        If ``packed``, ``token_ids`` is binary: little-endian 32-bit integers, as training data loaders expect.
        """
        output_schema = (
            f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
        )
        round_trip_fn = partial(_round_trip, _LazyVocabulary(self._definition), packed)
        return with_computed_columns(df, text_or_empty(), round_trip_fn, output_schema)


class _LazyVocabulary:
    """A handle that is serialized with each task and loads the worker's compiled vocabulary on first use."""

    def __init__(self, definition: Broadcast):
        self._definition = definition

    @cached_property
    def value(self) -> Vocabulary:
        return _compile_vocabulary(self._definition.value)


def _encode(vocabulary: _LazyVocabulary, text: str) -> tuple[np.ndarray]:
    packed = b"".join(_feed_in_chunks(StreamEncoder(vocabulary.value), text))
    return (np.frombuffer(packed, ID_TYPE),)


def _decode(vocabulary: _LazyVocabulary, ids: np.ndarray) -> tuple[str]:
    return ("".join(_feed_in_chunks(StreamDecoder(vocabulary.value), ids)),)


def _round_trip(
    vocabulary: _LazyVocabulary, packed: bool, text: str
) -> tuple[np.ndarray | bytes, str]:
    (ids,) = _encode(vocabulary, text)
    return ids.astype("<u4").tobytes() if packed else ids, *_decode(vocabulary, ids)


def _feed_in_chunks(
    transducer: StreamEncoder | StreamDecoder, items: Sequence
) -> Iterator:
    for start in range(0, len(items), _CHUNK_SIZE):
        yield transducer.feed(
            items[start : start + _CHUNK_SIZE], last=start + _CHUNK_SIZE >= len(items)
        )

"""Remove substrings that also occur in an earlier document, using fixed-block anchors.

Split each document into blocks of half a window, so that every full window contains one such block, its anchor.

1. Index the anchors and probe the index with the rolling block at each word. Most probes miss.
2. Extend each hit to the windows containing it, and look up the earliest document for each window.
3. Merge the windows found in an earlier document into maximal duplicate spans, and remove them.

The corpus is shuffled once, into shards of bounded size. Each hash is assigned to an owner shard, and a shard
sends every owner one message of packed entries per step, so a probe costs four bytes. A shard emits a hash at
most twice regardless of its frequency, and occurrences are never joined pairwise.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from scanwise.llm.rows import text_or_empty
from scanwise.llm.workers import prepare_workers
from scanwise.sources.scratch import materialize

_MESSAGE_SCHEMA = "shard int, sender int, entries binary"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "repeats array<struct<start long, end long, source_id long>>, text string"
)

# A probe is 31 bits of a block's hash plus an anchor flag in the lowest bit. A collision only adds a false hit.
_PROBE_DTYPE = np.dtype("<u4")
# A window is identified by 96 hash bits and by its owner shard, which is derived from additional bits.
_CANDIDATE_DTYPE = np.dtype(
    [("hash", "<u8"), ("check", "<u4"), ("place", "<u4"), ("doc_id", "<i8")]
)
_MATCH_DTYPE = np.dtype([("place", "<u4"), ("source_id", "<i8")])

# Odd multipliers for two independent hashes of a word sequence.
_HASH = np.uint64(0x9E3779B97F4A7C15)
_CHECK = np.uint64(0xC2B2AE3D27D4EB4F)
_MAX_DOC_ID = np.iinfo(np.int64).max

# Per-row overhead added to the text size, so that empty texts also count toward the shard size.
_ROW_BYTES = 16

# Maximum shards a task processes sequentially, since shuffle blocks grow quadratically with the task count.
_SHARDS_PER_TASK = 8


def remove_duplicate_substrings(
    docs: DataFrame, window_words: int = 13, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    ``docs`` has an integer ``doc_id`` and ``text``. Words are split on ASCII whitespace and compared without
    normalization, and windows are matched against the original input. ``shard_bytes``, the amount of text a
    task holds at a time, does not affect the result. For each input row the result has ``doc_id`` and:

    ``n_words``, ``n_removed``  the total and removed word counts
    ``repeats``                 the maximal removed spans, from ``start`` (zero-based) to ``end`` (exclusive),
                                each with the smallest ``source_id`` that contains one of its windows
    ``text``                    the remaining text, with its original formatting

    Null text is treated as empty, text shorter than a window is unchanged, and long text is searched in full.
    Duplicates within one document are kept, and rows sharing an id are not deduplicated against each other.
    Null ids sort last. Other columns are ignored, and empty input produces an empty result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    keyed_df, total_bytes = _with_shard_key(texts, shard_bytes)
    min_shards = total_bytes // shard_bytes + 1
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(min_shards / _SHARDS_PER_TASK),
    )
    num_shards = num_tasks * math.ceil(min_shards / num_tasks)
    search = _DuplicateSearch(
        window_words, num_shards, to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))
    )

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_tasks, "shard").groupBy("shard")

    corpus = group_by_shard(
        keyed_df.withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
    )
    probes = corpus.applyInArrow(lambda shard: search.probe(shard), _MESSAGE_SCHEMA)
    hits = group_by_shard(
        group_by_shard(probes).applyInArrow(_resolve_probes, _MESSAGE_SCHEMA)
    )
    candidates = corpus.cogroup(hits).applyInArrow(
        lambda shard, messages: search.extend(shard, messages), _MESSAGE_SCHEMA
    )
    matches = group_by_shard(
        group_by_shard(candidates).applyInArrow(_resolve_candidates, _MESSAGE_SCHEMA)
    )
    return corpus.cogroup(matches).applyInArrow(
        lambda shard, messages: search.cut(shard, messages), _RESULT_SCHEMA
    )


def _with_shard_key(texts: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a shard key, ``draw``, that is stable across retries, and their total size in bytes.

    A row hash is sufficient unless the duplicates of one row exceed the shard size. Identical rows cannot be
    distinguished by content, so in that case all rows are assigned unique ids and materialized.
    """
    keyed_df = texts.withColumn("draw", xxhash64("doc_id", "text"))
    row_bytes = F.length("text").cast("long") + _ROW_BYTES
    sizes_by_key = keyed_df.groupBy("draw").agg(
        F.sum(row_bytes).alias("together"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = sizes_by_key.selectExpr(
        "zeroifnull(sum(together))", "zeroifnull(max(together - one))"
    ).first()
    if max_duplicate_bytes > shard_bytes:
        keyed_df = materialize(
            texts.withColumn("draw", xxhash64(monotonically_increasing_id()))
        )
    return keyed_df, total_bytes


class _Shard:
    """A shard's documents in deterministic order, flattened into one array of word hashes indexed by position."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("draw", "ascending")])
        self.number = docs["shard"][0].as_py()
        self.ids = docs["doc_id"].to_pylist()
        self.texts = docs["text"].to_pylist()
        hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in self.texts
        ]
        lengths = [len(words) for words in hashes]
        self.bounds = np.cumsum([0, *lengths])
        self.doc_id = np.repeat(
            docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), lengths
        )
        self.offset = np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], lengths)
        self._room = np.repeat(lengths, lengths) - self.offset
        self._words = np.concatenate(hashes)

    def starts(self, length: int) -> np.ndarray:
        """Return the start positions of all sequences of ``length`` words that fit within one document."""
        return np.flatnonzero(self._room >= length)

    def hashes(
        self, positions: np.ndarray, length: int, multiplier: np.uint64
    ) -> np.ndarray:
        """Hash the ``length`` words starting at each position."""
        state = np.zeros(len(positions), np.uint64)
        for step in range(length):
            state ^= self._words[step:][positions]
            state *= multiplier
            state ^= state >> 29
        return state


@dataclass(frozen=True)
class _DuplicateSearch:
    """Per-shard logic for the three deduplication steps."""

    window: int
    shards: int
    result: pa.Schema

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, docs: pa.Table) -> pa.Table:
        shard = _Shard(docs)
        positions, keys = self._blocks(shard)
        probes = np.sort(keys | (shard.offset[positions] % self.block == 0))
        probes = probes[_run_boundary_mask(probes >> 1)]
        return _pack_messages(shard.number, probes >> 32, probes.astype(_PROBE_DTYPE))

    def extend(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        shard = _Shard(docs)
        owners, hits = _unpack_messages(messages, _PROBE_DTYPE)
        positions, keys = self._blocks(shard)
        is_hit = np.zeros(len(shard.offset) + 1, bool)
        is_hit[
            positions[_find_indices(owners.astype(np.uint64) << 32 | hits, keys) >= 0]
            + 1
        ] = True
        hits_before, starts = np.cumsum(is_hit), shard.starts(self.window)
        starts = starts[
            hits_before[starts + self.window - self.block + 1] > hits_before[starts]
        ]

        hashes, checks = (
            shard.hashes(starts, self.window, multiplier)
            for multiplier in (_HASH, _CHECK)
        )
        order = np.lexsort((checks, hashes))
        selected = np.sort(order[_run_boundary_mask(hashes[order], checks[order])])
        candidates = _build_entries(
            _CANDIDATE_DTYPE,
            hashes[selected],
            checks[selected],
            starts[selected],
            shard.doc_id[starts[selected]],
        )
        return _pack_messages(shard.number, self._owners(checks[selected]), candidates)

    def cut(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        shard = _Shard(docs)
        starts, source_ids = self._repeated_windows(
            shard, _unpack_messages(messages, _MATCH_DTYPE)[1]
        )
        bounds = np.searchsorted(starts, shard.bounds)
        rows = []
        for i, (doc_id, text) in enumerate(zip(shard.ids, shard.texts, strict=True)):
            doc_slice = slice(bounds[i], bounds[i + 1])
            spans = self._chained(
                starts[doc_slice] - shard.bounds[i], source_ids[doc_slice]
            )
            num_removed = sum(end - start for start, end, _ in spans)
            rows.append(
                (
                    doc_id,
                    shard.bounds[i + 1] - shard.bounds[i],
                    num_removed,
                    spans,
                    _remove_word_spans(text, spans),
                )
            )
        return pa.table([list(column) for column in zip(*rows)], schema=self.result)

    def _owners(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.shards >> 32

    def _blocks(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return each rolling block's position and a key that packs its owner shard and probe."""
        positions = shard.starts(self.block)
        hashes = shard.hashes(positions, self.block, _HASH)
        return positions, self._owners(hashes) << 32 | hashes & 0xFFFFFFFE

    def _repeated_windows(
        self, shard: _Shard, matches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return positions and source ids of windows to remove. A match applies to every occurrence in the shard."""
        match_hashes = shard.hashes(matches["place"], self.window, _HASH)
        starts = shard.starts(self.window)
        match_indices = _find_indices(
            match_hashes, shard.hashes(starts, self.window, _HASH)
        )
        starts = starts[match_indices >= 0]
        matches = matches[match_indices[match_indices >= 0]]
        is_verified = shard.hashes(starts, self.window, _CHECK) == shard.hashes(
            matches["place"], self.window, _CHECK
        )
        is_duplicate = is_verified & (shard.doc_id[starts] > matches["source_id"])
        return starts[is_duplicate], matches["source_id"][is_duplicate]

    def _chained(
        self, starts: np.ndarray, source_ids: np.ndarray
    ) -> list[tuple[int, int, int]]:
        if not len(starts):
            return []
        run_starts = np.flatnonzero(
            np.diff(starts, prepend=-self.window - 1) > self.window
        )
        ends = np.maximum.reduceat(starts, run_starts) + self.window
        return list(
            zip(
                starts[run_starts].tolist(),
                ends.tolist(),
                np.minimum.reduceat(source_ids, run_starts).tolist(),
            )
        )


def _resolve_probes(parcels: pa.Table) -> pa.Table:
    """Return messages listing each shard's blocks that match an anchor and occur more than once."""
    senders, probes = _unpack_messages(parcels, _PROBE_DTYPE)
    sorted_probes = np.sort(probes)
    anchors = sorted_probes[1:][sorted_probes[1:] == sorted_probes[:-1] | 1]
    is_hit = _find_indices(anchors, probes | 1) >= 0
    return _pack_messages(
        parcels["shard"][0].as_py(), senders[is_hit], probes[is_hit] >> 1 << 1
    )


def _resolve_candidates(parcels: pa.Table) -> pa.Table:
    """Return messages listing each shard's windows found under a smaller ``doc_id``, with the smallest such id."""
    senders, candidates = _unpack_messages(parcels, _CANDIDATE_DTYPE)
    order = np.lexsort((candidates["check"], candidates["hash"]))
    is_run_start = _run_start_mask(
        candidates["hash"][order], candidates["check"][order]
    )
    source_ids = np.empty(len(candidates), np.int64)
    source_ids[order] = np.minimum.reduceat(
        candidates["doc_id"][order], np.flatnonzero(is_run_start)
    )[np.cumsum(is_run_start) - 1]
    is_duplicate = candidates["doc_id"] > source_ids
    matches = _build_entries(
        _MATCH_DTYPE, candidates["place"][is_duplicate], source_ids[is_duplicate]
    )
    return _pack_messages(parcels["shard"][0].as_py(), senders[is_duplicate], matches)


def _build_entries(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    entries = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        entries[name] = column
    return entries


def _pack_messages(sender: int, receivers: np.ndarray, entries: np.ndarray) -> pa.Table:
    order = np.argsort(receivers, kind="stable")
    run_starts = np.flatnonzero(_run_start_mask(receivers[order]))
    return pa.table(
        {
            "shard": receivers[order[run_starts]].astype(np.int32),
            "sender": np.full(len(run_starts), sender, np.int32),
            "entries": pa.array(
                [chunk.tobytes() for chunk in np.split(entries[order], run_starts)[1:]],
                pa.binary(),
            ),
        }
    )


def _unpack_messages(
    parcels: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into parallel arrays of senders and entries."""
    payloads = parcels["entries"].to_pylist()
    senders = np.repeat(
        parcels["sender"].to_numpy(),
        [len(payload) // dtype.itemsize for payload in payloads],
    )
    return senders, np.frombuffer(b"".join(payloads), dtype)


def _run_start_mask(*sorted_keys: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [keys[1:] != keys[:-1] for keys in sorted_keys]
    )
    return is_run_start


def _run_boundary_mask(*sorted_keys: np.ndarray) -> np.ndarray:
    is_run_start = _run_start_mask(*sorted_keys)
    return is_run_start | np.roll(is_run_start, -1)


def _find_indices(lookup: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``lookup``, or -1 if it is missing."""
    return pc.index_in(values, pa.array(lookup)).fill_null(-1).to_numpy()


def _remove_word_spans(text: bytes, spans: list[tuple[int, int, int]]) -> str:
    """Remove the given word spans and their trailing whitespace from the text."""
    if spans:
        codes = np.frombuffer(b" " + text, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        word_starts = np.append(
            np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text)
        )
        bounds = [
            0,
            *word_starts[[bound for span in spans for bound in span[:2]]].tolist(),
            len(text),
        ]
        text = b"".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
    return text.decode(errors="replace")

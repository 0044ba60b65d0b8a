"""Link 64-bit fingerprints within a Hamming distance threshold using the pigeonring principle.

The bits are split into m segments arranged in a ring. If two fingerprints differ in at most d bits, there
is a start position from which every chain of l consecutive segments contains at most l * d / m differing
bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).

Short chains, with an error budget of 0 or 1, guarantee exactly matching segments, which form the shuffle
key. Longer chains prune candidate pairs within a bucket before the full Hamming distance check.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    col,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from scanwise.llm.workers import prepare_workers
from scanwise.operators.scale.joins import join_dimension
from scanwise.sources.scratch import materialize

BITS = 64
ALL_BITS = 2**BITS - 1

_BUCKET_KEYS = ["start", "mask", "bits"]


@dataclass(frozen=True)
class Ring:
    """The set bits of ``free_bits``, split into a ring of ``2 * max_distance + 1`` segments."""

    max_distance: int
    free_bits: int = ALL_BITS

    @cached_property
    def segments(self) -> list[int]:
        """The bit mask of each segment."""
        bits = [
            1 << position for position in range(BITS) if self.free_bits >> position & 1
        ]
        n_segments = 2 * self.max_distance + 1
        return [
            sum(bits[n * len(bits) // n_segments : (n + 1) * len(bits) // n_segments])
            for n in range(n_segments)
        ]

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // len(self.segments)

    def chain(self, start: int, length: int) -> int:
        """Return the bit mask of ``length`` consecutive segments beginning at ``start``."""
        return sum(
            self.segments[(start + offset) % len(self.segments)]
            for offset in range(length)
        )

    def key_masks(self, start: int) -> set[int]:
        """Return key masks such that any pair whose chains from ``start`` are within budget matches on at least one."""
        length = max(n for n in range(1, len(self.segments) + 1) if self.budget(n) <= 1)
        wildcard_segments = [
            self.chain(start + n, 1) for n in range(length) if self.budget(n + 1)
        ]
        return {
            self.chain(start, length) & ~segment for segment in wildcard_segments or [0]
        }


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return ``(source, target)`` edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints_df`` must be a materialized table of distinct ``fingerprint`` values. A bucket of n fingerprints
    yields fewer than n edges. Buckets larger than ``max_bucket_size`` are split repeatedly, using a ring over
    the bits in which their members may still differ, so no pair is lost.
    """
    prepare_workers(fingerprints_df.sparkSession)
    ring = Ring(max_distance)
    keys = [
        struct(lit(start).alias("start"), _long_literal(mask).alias("mask"))
        for start in range(len(ring.segments))
        for mask in sorted(ring.key_masks(start))
    ]
    keyed_df = fingerprints_df.select("fingerprint", inline(array(*keys)))
    return (
        reduce(
            DataFrame.unionByName,
            _split_oversized_buckets(keyed_df, max_distance, max_bucket_size),
        )
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS, "fingerprint")
        .mapInArrow(partial(_link_buckets, ring), "source long, target long")
    )


def to_signed_long(bits: int) -> int:
    """Reinterpret an unsigned 64-bit value as a signed long."""
    return bits - (bits >> (BITS - 1) << BITS)


def _long_literal(bits: int) -> Column:
    return lit(to_signed_long(bits)).cast("long")


def _split_oversized_buckets(
    keyed_df: DataFrame, max_distance: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    # A bucket with fewer free bits than segments cannot be split, but it also has few distinct members.
    is_splittable = bit_count(bitwise_not("mask")) > 2 * max_distance
    while True:
        keyed_df = keyed_df.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized_df = materialize(
            keyed_df.filter(is_splittable)
            .groupBy(*_BUCKET_KEYS)
            .count()
            .filter(f"count > {max_bucket_size}")
        )
        if oversized_df.isEmpty():
            yield keyed_df
            return
        joined_df = join_dimension(
            keyed_df, oversized_df, _BUCKET_KEYS, "left", stored=True
        )
        yield joined_df.filter("count IS NULL").drop("count")
        masks = [
            row.mask & ALL_BITS
            for row in oversized_df.select("mask").distinct().collect()
        ]
        refined_masks = map_from_arrays(
            array(*map(_long_literal, masks)),
            array(*(_refine_masks(mask, max_distance) for mask in masks)),
        )
        split_df = joined_df.filter("count IS NOT NULL").withColumn(
            "mask", explode(refined_masks[col("mask")])
        )
        keyed_df = materialize(
            split_df.select("fingerprint", "start", "mask").distinct()
        )


def _refine_masks(mask: int, max_distance: int) -> Column:
    ring = Ring(max_distance, ALL_BITS & ~mask)
    refined_masks = {
        mask | key
        for start in range(len(ring.segments))
        for key in ring.key_masks(start)
    }
    return expr(
        f"array({', '.join(f'{to_signed_long(bits)}L' for bits in sorted(refined_masks))})"
    )


def _link_buckets(
    ring: Ring, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each bucket of a sorted partition, buffering a batch's last bucket until it is complete."""
    buffered_rows = np.empty((0, len(_BUCKET_KEYS) + 1), np.int64)
    for batch in batches:
        batch_rows = np.column_stack(
            [batch[name].to_numpy() for name in (*_BUCKET_KEYS, "fingerprint")]
        )
        rows = np.concatenate([buffered_rows, batch_rows])
        last_bucket_start = _bucket_bounds(rows)[-2]
        buffered_rows = rows[last_bucket_start:]
        yield _build_spanning_forest(ring, rows[:last_bucket_start])
    yield _build_spanning_forest(ring, buffered_rows)


def _bucket_bounds(rows: np.ndarray) -> np.ndarray:
    boundaries = np.flatnonzero((rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)) + 1
    return np.concatenate([[0], boundaries, [len(rows)]])


def _build_spanning_forest(ring: Ring, rows: np.ndarray) -> pa.RecordBatch:
    """Build a spanning forest from each bucket's close pairs, skipping pairs that are already connected."""
    bounds = _bucket_bounds(rows)
    bucket_start, bucket_end = (
        np.repeat(offsets, np.diff(bounds)) for offsets in (bounds[:-1], bounds[1:])
    )
    fingerprints = rows[:, -1]
    component_ids = np.arange(len(rows))
    edges = []
    for left_indices, right_indices in _find_close_pairs(
        ring, fingerprints.astype(np.uint64), rows[:, 0], bucket_end
    ):
        disconnected = component_ids[left_indices] != component_ids[right_indices]
        for left, right in zip(
            left_indices[disconnected].tolist(),
            right_indices[disconnected].tolist(),
            strict=True,
        ):
            if component_ids[left] != component_ids[right]:
                bucket_components = component_ids[bucket_start[left] : bucket_end[left]]
                bucket_components[bucket_components == component_ids[right]] = (
                    component_ids[left]
                )
                edges.append((left, right))
    endpoints = fingerprints[np.array(edges, np.intp).reshape(-1, 2)]
    return pa.record_batch({"source": endpoints[:, 0], "target": endpoints[:, 1]})


def _find_close_pairs(
    ring: Ring,
    fingerprints: np.ndarray,
    chain_starts: np.ndarray,
    bucket_end: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of same-bucket pairs within ``ring.max_distance``, by increasing row offset."""
    n_segments = len(ring.segments)
    # Check only the longest chain for each budget; if it passes, so do the shorter ones.
    max_length_by_budget = {
        ring.budget(length): length
        for length in range(1, n_segments)
        if ring.budget(length)
    }
    chain_masks = {
        budget: np.array(
            [ring.chain(start, length) for start in range(n_segments)], np.uint64
        )
        for budget, length in max_length_by_budget.items()
    }
    row_indices = np.arange(len(fingerprints))
    offset = 1
    while len(
        row_indices := row_indices[row_indices + offset < bucket_end[row_indices]]
    ):
        left_indices = row_indices
        diff_bits = fingerprints[row_indices] ^ fingerprints[row_indices + offset]
        for budget, masks in chain_masks.items():
            within_budget = (
                np.bitwise_count(diff_bits & masks[chain_starts[left_indices]])
                <= budget
            )
            left_indices = left_indices[within_budget]
            diff_bits = diff_bits[within_budget]
        left_indices = left_indices[np.bitwise_count(diff_bits) <= ring.max_distance]
        yield left_indices, left_indices + offset
        offset += 1

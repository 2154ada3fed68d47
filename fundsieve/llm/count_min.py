"""A distributed count-min sketch that scales with its input and is never collected or broadcast.

The sketch is sharded into slices. Each hash maps to one slice and to one counter in each row of that
slice. Its estimated count is the minimum of those counters, so collisions can only cause
overestimates (Cormode and Muthukrishnan, 2005).

Each input partition builds a local sketch: a sparse table with one row per slice, listing the
non-zero ``cells`` and their ``counts``. Grouping by slice sums the local sketches, and each partition
receives the totals for its own cells. Hashes and their positions stay local to their partition.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundsieve.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    equal_run_offsets,
)

COUNTERS_SCHEMA = "part long, slice long, cells array<int>, counts array<tinyint>"
TOTALS_SCHEMA = "part long, slice long, counts array<tinyint>"

_MAX_WIDTH = 2**24
_HASH_BATCH_SIZE = 2**14


class CountMinSketch(NamedTuple):
    """A sketch of ``slices`` slices, each ``depth`` x ``width`` counters saturating at ``ceiling``."""

    slices: int
    width: int
    depth: int = 2
    ceiling: int = 2

    @classmethod
    def with_counters(cls, per_row: int, min_slices: int = 1) -> CountMinSketch:
        """Create a sketch with at least ``per_row`` counters per row, in slices that fit in a task."""
        num_slices = max(-(-per_row // _MAX_WIDTH), min_slices)
        return cls(num_slices, max(-(-per_row // num_slices), 1))

    def fill(self, partition_id: int, hashes: np.ndarray) -> pa.Table:
        """Build the local sketch of a partition's 64-bit hashes, as :data:`COUNTERS_SCHEMA` rows.

        Cell indices are delta-encoded because small values compress better.
        """
        addresses, counts = np.unique(self._addresses(hashes), return_counts=True)
        slice_size = self.depth * self.width
        slice_ids = addresses // slice_size
        offsets = equal_run_offsets(slice_ids)
        slice_starts = offsets[:-1]
        deltas = np.diff(addresses, prepend=0)
        deltas[slice_starts] = addresses[slice_starts] % slice_size
        columns = {
            "part": np.full(len(slice_starts), partition_id, np.int64),
            "slice": slice_ids[slice_starts],
            "cells": to_list_array(offsets, deltas.astype(np.int32)),
            "counts": to_list_array(
                offsets, np.minimum(counts, self.ceiling).astype(np.int8)
            ),
        }
        return pa.table(columns)

    def merge(self, counters: DataFrame) -> DataFrame:
        """Replace each local count with its sum over all partitions, as :data:`TOTALS_SCHEMA` rows."""

        def merge_slice(table: pa.Table) -> pa.Table:
            deltas = table["cells"].combine_chunks()
            lengths = deltas.value_lengths().to_numpy()
            offsets = lengths_to_offsets(lengths)
            prefix_sums = lengths_to_offsets(deltas.flatten().to_numpy())
            cells = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], lengths)
            counts = table["counts"].combine_chunks().flatten().to_numpy()
            sums = np.zeros(self.depth * self.width, np.int32)
            np.add.at(sums, cells, counts.astype(np.int32))
            totals = np.minimum(sums[cells], self.ceiling).astype(np.int8)
            return table.select(["part", "slice"]).append_column(
                "counts", to_list_array(offsets, totals)
            )

        return counters.groupBy("slice").applyInArrow(merge_slice, TOTALS_SCHEMA)

    def estimate(self, hashes: np.ndarray, totals: pa.Table) -> np.ndarray:
        """Estimate global counts for the hashes a partition passed to :meth:`fill`, from its totals."""
        addresses = self._addresses(hashes)
        sorted_addresses, order = _sort_with_indices(addresses.ravel())
        counts = totals.sort_by("slice")["counts"].combine_chunks().flatten().to_numpy()
        counters = np.empty(addresses.shape, np.int8)
        counters.ravel()[order] = np.repeat(
            counts, np.diff(equal_run_offsets(sorted_addresses))
        )
        return counters.min(axis=0)

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Return the global counter index of each hash in each sketch row."""
        addresses = np.empty((self.depth, len(hashes)), np.uint64)
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            batch = hashes[start : start + _HASH_BATCH_SIZE]
            row_starts = (batch % self.slices * self.depth + rows) * self.width
            columns = (mix64(batch + rows) >> 32) * self.width >> 32
            addresses[:, start : start + _HASH_BATCH_SIZE] = row_starts + columns
        return addresses.view(np.int64)


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative integers in ascending order, along with their original indices.

    If value and index fit in 63 bits, they are packed and sorted together, which is much faster.
    """
    index_bits = len(values).bit_length()
    if values.max(initial=0) >> (63 - index_bits):
        order = np.argsort(values)
        return values[order], order
    packed = values << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)

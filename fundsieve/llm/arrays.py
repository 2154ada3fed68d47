"""Texts as NumPy arrays of hashed words, for work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work on about this much text at a time, which bounds their memory whatever the batch size.
CHUNK_BYTES = 4 * 1024 * 1024

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_NOT_WHITE_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])


class Words:
    """The words of several texts, end to end. Those of text ``i`` start at index ``bounds[i]``.

    A word is a run of the bytes for which ``word_bytes`` is true.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: np.ndarray = _NOT_WHITE_SPACE
    ) -> None:
        data, self.text_offsets = string_bytes(texts)
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])
        inside = np.concatenate([[False], word_bytes[data], [False]])
        opens = inside[1:] > inside[:-1]
        closes = inside[1:] < inside[:-1]
        opens[self.text_offsets] = inside[self.text_offsets + 1]
        closes[self.text_offsets] = inside[self.text_offsets]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes)
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word, taken over all of its bytes, eight at a time."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        salt = np.uint64(seed * int(_GOLDEN_GAMMA) % 2**64)
        total = mix64(
            (eights[self.starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]) ^ salt
        )

        long = np.flatnonzero(lengths > 8)
        parts = (lengths[long] - 1) // 8
        word = np.repeat(long, parts)
        skipped = 8 * (ranks(parts) + 1)
        kept = _LEADING_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        place = mix64(skipped.astype(np.uint64) ^ salt)
        np.add.at(
            total, word, mix64((eights[self.starts[word] + skipped] & kept) ^ place)
        )
        return mix64(total + lengths.astype(np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finalizer of SplitMix64."""
    mixed = values + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each index on, made by doubling the width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] * _GOLDEN_GAMMA + hashes[step:])
        covered += step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they lie end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``lengths[i]`` numbers from each ``starts[i]`` on, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def ranks(lengths: np.ndarray) -> np.ndarray:
    """Each element's index within its run."""
    return concat_ranges(0, lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """The number of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def equal_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The :func:`offsets` of the runs of equal rows."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_edge)


def find_in_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The index of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    index = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[index] == keys, index, -1)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end, and their :func:`offsets`."""
    strings = strings.cast(pa.large_binary())
    _, bounds, data = strings.buffers()
    bounds = np.frombuffer(bounds, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """Runs of values as an Arrow column of arrays."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def to_binary_array(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """Runs of bytes as an Arrow column."""
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with about ``size`` bytes in column ``text``. No text is cut."""
    for batch in batches:
        before = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        bounds = equal_run_offsets(before // size)
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))

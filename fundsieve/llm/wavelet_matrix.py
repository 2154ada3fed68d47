"""A Huffman-shaped wavelet matrix (Claude, Navarro and Ordonez, 2015) over one shard's token ids.

Plane ``d`` holds bit ``d`` of every token's code. Tokens are stably sorted by that bit between
planes, so rank maps a position to the next plane and select maps it back. Codes are assigned so that
those ending at a plane sort last and can be dropped from the next. The planes together are therefore
as small as the Huffman-coded sequence, and support access, rank and select without decoding it.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from fundsieve.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BITS = np.array([2**count - 1 for count in range(65)], np.uint64)


class BitPlane:
    """A packed bit vector of length ``size``, with one rank directory entry per 512 bits."""

    def __init__(self, packed: bytes, size: int) -> None:
        self.packed, self.size = packed, size

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self.size, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masked_words = (
            self._blocks[block]
            & _LOW_BITS[np.clip(bit_offset[:, None] - _WORD_STARTS, 0, 64)]
        )
        ones = self._ones_before[block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        ones = self._ones_before
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        positions = (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def down(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map the positions of tokens with this ``bit`` to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self._zeros

    def up(self, bit: int, positions: np.ndarray) -> np.ndarray:
        """Map positions in the next plane back to this one. Inverse of :meth:`down`."""
        return self.select(bit, positions - bit * self._zeros)

    @cached_property
    def _blocks(self) -> np.ndarray:
        num_blocks = self.size // _BLOCK_BITS + 1
        padded = self.packed.ljust(num_blocks * _BLOCK_BITS // 8, b"\0")
        return np.frombuffer(padded, "<u8").reshape(num_blocks, -1)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    @property
    def _zeros(self) -> int:
        return self.size - int(self._ones_before[-1])


class WaveletMatrix:
    """A compressed, non-empty sequence of token ids.

    ``alphabet`` lists the distinct ids in ascending order of ``code_lengths``, and ``counts`` holds
    their frequencies. The codes are derived from their lengths, so they are not stored.
    """

    def __init__(
        self,
        alphabet: np.ndarray,
        code_lengths: np.ndarray,
        counts: np.ndarray,
        planes: Sequence[bytes],
    ) -> None:
        self.alphabet = alphabet
        self.code_lengths = code_lengths
        self.counts = counts
        self._sizes = _plane_sizes(code_lengths, counts)
        self.planes = [*map(BitPlane, planes, self._sizes)]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a sequence of token ids."""
        frequencies = np.bincount(ids)
        distinct_ids = np.flatnonzero(frequencies)
        lengths = _huffman_lengths(frequencies[distinct_ids])
        order = np.argsort(lengths, kind="stable")
        alphabet = distinct_ids[order]
        lengths = lengths[order]

        code_by_id = np.zeros(
            len(frequencies), np.min_scalar_type(2 ** int(lengths[-1]) - 1)
        )
        code_by_id[alphabet] = _assign_codes(lengths)
        codes, planes = code_by_id[ids], []
        for depth, size in enumerate(_plane_sizes(lengths, frequencies[alphabet])[1:]):
            bits = (codes & 1 << depth) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])[:size]
        return cls(alphabet, lengths, frequencies[alphabet], planes)

    def __len__(self) -> int:
        return self._sizes[0]

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, from last to first."""
        alphabet = self.alphabet.astype(np.min_scalar_type(self.alphabet.max()))
        ids = alphabet[:0]
        for depth in reversed(range(len(self.planes))):
            is_leaf = self.code_lengths == depth + 1
            sorted_ids = np.concatenate(
                [ids, np.repeat(alphabet[is_leaf], self.counts[is_leaf])]
            )
            bits = self.planes[depth].bits()
            ids = np.empty_like(sorted_ids)
            zero_positions = np.flatnonzero(~bits)
            ids[zero_positions], ids[np.flatnonzero(bits)] = np.split(
                sorted_ids, [len(zero_positions)]
            )
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        ids = np.empty(len(positions), np.int64)
        pending = np.arange(len(positions))
        for depth, plane in enumerate(self.planes):
            positions = plane.down(plane.at(positions), positions)
            is_leaf = self.code_lengths == depth + 1
            leaf_offsets = positions - self._sizes[depth + 1]
            is_resolved = leaf_offsets >= 0
            leaves = np.searchsorted(
                np.cumsum(self.counts[is_leaf]), leaf_offsets[is_resolved], side="right"
            )
            ids[pending[is_resolved]] = self.alphabet[is_leaf][leaves]
            positions = positions[~is_resolved]
            pending = pending[~is_resolved]
        return ids

    def rank(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token_id`` before each position in ``[0, len(self)]``."""
        path = self._path(token_id)
        mapped_positions = np.append(0, positions)
        for plane, bit in path:
            mapped_positions = plane.down(bit, mapped_positions)
        return (
            mapped_positions[1:] - mapped_positions[0]
            if path
            else np.zeros(len(positions), np.int64)
        )

    def select(self, token_id: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of ``token_id`` at each zero-based rank. The occurrence must exist."""
        path = self._path(token_id)
        range_start = np.zeros(1, np.int64)
        for plane, bit in path:
            range_start = plane.down(bit, range_start)
        positions = range_start + ranks
        for plane, bit in reversed(path):
            positions = plane.up(bit, positions)
        return positions

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]]:
        """Return the (plane, bit) pairs for a token's code, or an empty list if it is absent."""
        is_match = self.alphabet == token_id
        if not is_match.any():
            return []
        code = _assign_codes(self.code_lengths)[is_match].item()
        planes = self.planes[: self.code_lengths[is_match].item()]
        return [(plane, code >> depth & 1) for depth, plane in enumerate(planes)]


def _huffman_lengths(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's Huffman code length, using 1 if there is only one symbol."""
    heap = sorted(zip(counts.tolist(), range(len(counts))))
    parents = [0] * (2 * len(counts) - 1)
    for node in range(len(counts), len(parents)):
        (left_weight, left), (right_weight, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left] = parents[right] = node
        heapq.heappush(heap, (left_weight + right_weight, node))
    depths = [0] * len(parents)
    for node in reversed(range(len(parents) - 1)):
        depths[node] = depths[parents[node]] + 1
    return np.maximum(depths[: len(counts)], 1)


def _assign_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign LSB-first codes for ascending ``lengths``. At each depth the last nodes are leaves."""
    internal_nodes, codes = np.zeros(1, np.int64), []
    for depth, num_leaves in enumerate(np.bincount(lengths)[1:]):
        children = np.concatenate([internal_nodes, internal_nodes | 1 << depth])
        internal_nodes, leaf_codes = np.split(children, [len(children) - num_leaves])
        codes.append(leaf_codes)
    return np.concatenate(codes)


def _plane_sizes(lengths: np.ndarray, counts: np.ndarray) -> list[int]:
    """Return the number of tokens in each plane, followed by a trailing 0."""
    return [int(counts[lengths > depth].sum()) for depth in range(lengths[-1] + 1)]

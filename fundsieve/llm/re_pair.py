"""Re-Pair compression (Larsson and Moffat, 2000) with one grammar shared across sequences."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby

Pair = tuple[int, int]

_SEPARATOR = -1


def re_pair(
    sequences: Iterable[Sequence[int]], terminals: int
) -> tuple[list[Pair], list[int]]:
    """Return the grammar rules and each sequence's root symbol. Sequences must be non-empty.

    Symbols below ``terminals`` are input symbols, and rule ``i`` defines symbol ``terminals + i``
    as a pair of earlier symbols. The most frequent adjacent pair across all sequences is replaced
    by a new rule until no pair repeats. Each sequence is then merged pairwise into a single root.
    """
    symbols = [symbol for sequence in sequences for symbol in (*sequence, _SEPARATOR)]
    prev_pos = [*range(-1, len(symbols) - 1)]
    next_pos = [*range(1, len(symbols)), 0]
    positions: dict[Pair, set[int]] = defaultdict(set)
    rules: list[Pair] = []
    heap: list[tuple[int, Pair]] = []

    def pair_at(pos: int) -> Pair:
        return symbols[pos], symbols[next_pos[pos]]

    def enqueue(pairs: Iterable[Pair]) -> None:
        for pair in pairs:
            if len(positions[pair]) > 1 and _SEPARATOR not in pair:
                heapq.heappush(heap, (-len(positions[pair]), pair))

    def add_rule(pair: Pair) -> int:
        rules.append(pair)
        return terminals + len(rules) - 1

    def replace_pair(pair: Pair) -> set[Pair]:
        rule, new_pairs = add_rule(pair), set()
        for pos in filter(positions[pair].__contains__, sorted(positions[pair])):
            left, right = prev_pos[pos], next_pos[pos]
            for affected_pos in (left, pos, right):
                positions[pair_at(affected_pos)].discard(affected_pos)
            symbols[pos], symbols[right] = rule, None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for affected_pos in (left, pos):
                positions[pair_at(affected_pos)].add(affected_pos)
                new_pairs.add(pair_at(affected_pos))
        return new_pairs

    def merge_to_root(nodes: list[int]) -> int:
        while len(nodes) > 1:
            parents = [*map(add_rule, zip(nodes[::2], nodes[1::2]))]
            nodes = parents + nodes[2 * len(parents) :]
        return nodes[0]

    for pos in range(len(symbols)):
        positions[pair_at(pos)].add(pos)
    enqueue(positions)
    while heap:
        # Counts only decrease once a pair is on the heap, so stale entries can be re-enqueued.
        neg_count, pair = heapq.heappop(heap)
        enqueue(replace_pair(pair) if -neg_count == len(positions[pair]) else [pair])

    groups = groupby(
        (symbol for symbol in symbols if symbol is not None), key=_SEPARATOR.__eq__
    )
    return rules, [
        merge_to_root([*group]) for is_separator, group in groups if not is_separator
    ]

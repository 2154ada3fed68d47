"""Minimum-cost binary labelling of a small graph via max-flow/min-cut (Greig et al., 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the sink side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an
    edge from the node to the sink. Each ``(a, b, capacity)`` in ``edges`` is undirected.

    Each node's excess is pushed along shortest augmenting paths to the nearest deficit. If no path
    exists, all reachable nodes are assigned to the source side and skipped by later searches.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in parents:
                    on_source_side[node] = True
            else:
                _augment(start, end, parents, excess, residual)
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    parents, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return parents, node
        for neighbour, capacity in residual[node].items():
            if capacity and not on_source_side[neighbour] and neighbour not in parents:
                parents[neighbour] = node
                queue.append(neighbour)
    return parents, None


def _augment(
    start: int,
    end: int,
    parents: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
    excess[start] -= flow
    excess[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow

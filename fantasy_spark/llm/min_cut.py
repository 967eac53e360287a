"""Two-way labelling of a row of nodes by a minimum cut."""

from __future__ import annotations

from collections import deque

import numpy as np

_REST = 1e-9


def _settled(odds: np.ndarray, edges: list[tuple[int, int, float]]) -> np.ndarray:
    """1 or 0 for nodes whose own odds outweigh all their undecided edges, else -1.

    Such a node has the same label in every minimum cut, so it only shifts the odds
    of its neighbours, which may settle them in turn.  ``odds`` takes these shifts.
    """
    near: list[list[tuple[int, float]]] = [[] for _ in odds]
    for a, b, weight in edges:
        near[a].append((b, weight))
        near[b].append((a, weight))
    room = np.array([sum(w for _, w in own) for own in near])
    label = np.full(len(odds), -1)
    waiting = deque(range(len(odds)))
    while waiting:
        node = waiting.popleft()
        if label[node] >= 0 or abs(odds[node]) <= room[node]:
            continue
        label[node] = odds[node] > 0
        for other, weight in near[node]:
            if label[other] < 0:
                odds[other] += weight if label[node] else -weight
                room[other] -= weight
                waiting.append(other)
    return label


def min_cut_labels(odds: np.ndarray, edges: list[tuple[int, int, float]]) -> np.ndarray:
    """True for the nodes on the source side of the minimum cut.

    A node's positive odds are the capacity of its link from the source, negative
    ones that of its link to the sink, and each edge costs its weight when the cut
    separates its nodes.  Nodes that either side may take stay on the sink side.
    """
    odds = np.array(odds, np.float64)
    label = _settled(odds, edges)
    left = np.flatnonzero(label < 0).tolist()
    source, sink = len(odds), len(odds) + 1
    room: dict[int, dict[int, float]] = {n: {} for n in [*left, source, sink]}

    def join(a: int, b: int, there: float, back: float) -> None:
        room[a][b] = room[a].get(b, 0.0) + there
        room[b][a] = room[b].get(a, 0.0) + back

    for node in left:
        if odds[node] > 0:
            join(source, node, odds[node], 0.0)
        elif odds[node] < 0:
            join(node, sink, -odds[node], 0.0)
    for a, b, weight in edges:
        if label[a] < 0 and label[b] < 0:
            join(a, b, weight, weight)
    while True:
        came = {source: source}
        waiting = deque([source])
        while waiting and sink not in came:
            node = waiting.popleft()
            for other, free in room[node].items():
                if free > _REST and other not in came:
                    came[other] = node
                    waiting.append(other)
        if sink not in came:
            break
        path, node = [], sink
        while node != source:
            path.append((came[node], node))
            node = came[node]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow
    for node in left:
        label[node] = node in came
    return label.astype(bool)

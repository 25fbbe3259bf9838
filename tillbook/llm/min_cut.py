"""Two-way labelling of a small graph by minimum cut."""

from __future__ import annotations

from collections import deque


def min_cut_labels(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels that cost least: a node pays ``abs(score)`` if its label differs
    from ``score > 0``, and an edge pays its weight if its ends differ.

    A node whose own score outweighs all its open edges is settled at once and
    moves its neighbours' scores.  Maximum flow settles the rest.
    """
    scores = list(scores)
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, w in edges:
        near[a][b] = near[a].get(b, 0.0) + w
        near[b][a] = near[b].get(a, 0.0) + w
    labels: list[bool | None] = [None] * len(scores)
    open_nodes = deque(range(len(scores)))
    while open_nodes:
        i = open_nodes.popleft()
        if labels[i] is None and abs(scores[i]) >= sum(near[i].values()):
            labels[i] = scores[i] > 0
            for j, w in near[i].items():
                scores[j] += w if labels[i] else -w
                del near[j][i]
                open_nodes.append(j)
            near[i] = {}
    rest = [i for i, label in enumerate(labels) if label is None]
    for i in rest:
        labels[i] = False
    for i in _source_side(rest, scores, near):
        labels[i] = True
    return labels


def _source_side(nodes: list[int], scores: list[float], near: list[dict[int, float]]) -> list[int]:
    """Nodes left on the source's side by a maximum flow."""
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in nodes}
    room[source], room[sink] = {}, {}
    for i in nodes:
        a, b = (source, i) if scores[i] > 0 else (i, sink)
        room[a][b] = room[a].get(b, 0.0) + abs(scores[i])
        room[b].setdefault(a, 0.0)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, c in room[a].items():
                if c > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [i for i in level if i >= 0]
        ways = {a: iter(list(room[a])) for a in level}
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                flow = min(room[x][y] for x, y in zip(path, path[1:]))
                for x, y in zip(path, path[1:]):
                    room[x][y] -= flow
                    room[y][x] = room[y].get(x, 0.0) + flow
                cut = next(k for k, (x, y) in enumerate(zip(path, path[1:])) if room[x][y] <= 1e-9)
                del path[cut + 1:]
                continue
            step = next((b for b in ways[a] if room[a][b] > 1e-9 and level.get(b) == level[a] + 1), None)
            if step is None:
                path.pop()
            else:
                path.append(step)

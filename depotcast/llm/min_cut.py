"""Exact binary labelling with smoothness costs via max-flow/min-cut (Greig et al., 1989)."""

from collections.abc import Iterable


def min_cut_labels(
    gains: list[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties by the fewest True labels.

    Node `i` costs ``max(gains[i], 0)`` if labelled False and ``max(-gains[i], 0)`` if labelled True.
    An edge ``(i, j, cost)`` adds its cost if its nodes' labels differ. Positive gains are capacities
    from the source and negative gains are capacities to the sink. Uses Dinic's algorithm.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost
    while True:
        sources = [node for node, amount in enumerate(excess) if amount > 0]
        level_graph = _build_level_graph(sources, residual)
        if all(excess[node] >= 0 for node in level_graph):
            return [node in level_graph for node in range(len(gains))]
        for source in sources:
            _push_blocking_flow(source, excess, residual, level_graph)


def _build_level_graph(
    sources: list[int], residual: list[dict[int, int]]
) -> dict[int, list[int]]:
    """Map each node reachable in the residual graph to its neighbours in the next BFS level."""
    depth = dict.fromkeys(sources, 0)
    level_graph = {}
    queue = list(sources)
    for node in queue:
        level_graph[node] = []
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in depth:
                depth[neighbour] = depth[node] + 1
                queue.append(neighbour)
            if capacity and depth[neighbour] > depth[node]:
                level_graph[node].append(neighbour)
    return level_graph


def _push_blocking_flow(
    source: int,
    excess: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push the source's excess through the level graph, pruning saturated and dead-end edges."""
    path = [source]
    while path and excess[source] > 0:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[source], -excess[node], *(residual[u][v] for u, v in path_edges)
            )
            excess[source] -= flow
            excess[node] += flow
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()

"""Minimum-cost binary labelling of a small graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    unary_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the labels that minimise unary costs plus the weights of edges between different labels.

    A positive score is the capacity of a node's edge from the source, which represents True, and a
    negative score gives the capacity of its edge to the sink. An edge (a, b, weight) has that capacity
    in both directions. Ties are broken in favour of the labelling with the fewest True labels.
    """
    supply = list(unary_scores)
    residual = [{} for _ in unary_scores]
    for left, right, weight in edges:
        residual[left][right] = residual[right][left] = (
            residual[left].get(right, 0) + weight
        )
    while True:
        parents = _build_bfs_forest(supply, residual)
        if all(supply[node] >= 0 for node in parents):
            return [node in parents for node in range(len(supply))]
        _augment_flow(parents, supply, residual)


def _build_bfs_forest(supply: list[int], residual: list[dict]) -> dict[int, int | None]:
    """Map each node reachable from the source in the residual graph to its parent, in BFS order."""
    parents = {node: None for node, amount in enumerate(supply) if amount > 0}
    queue = list(parents)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents:
                parents[neighbour] = node
                queue.append(neighbour)
    return parents


def _augment_flow(
    parents: dict[int, int | None], supply: list[int], residual: list[dict]
) -> None:
    """Send the maximum flow through the BFS forest: sum demands bottom-up, then push flow top-down."""
    demand = {node: max(0, -supply[node]) for node in parents}
    for node, parent in reversed(parents.items()):
        if parent is not None:
            demand[node] = min(demand[node], residual[parent][node])
            demand[parent] += demand[node]
    for node, parent in parents.items():
        if parent is not None and (flow := min(demand[node], supply[parent])) > 0:
            supply[parent] -= flow
            supply[node] += flow
            residual[parent][node] -= flow
            residual[node][parent] += flow

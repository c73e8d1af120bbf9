"""Convert source weights to word quotas and allocate words from overlapping sources to them by min-cost flow."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Hashable, Mapping

Source = Hashable
# The sources that a document belongs to.
Pattern = tuple[Source, ...]


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Split ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = sorted(
        (source for source in sizes if weights.get(source, 0) > 0),
        key=lambda s: sizes[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in active_sources:
        targets[source] = float(
            min(max_epochs * sizes[source], total * weights[source] / remaining_weight)
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Allocate each pattern's words to its sources, filling the quotas as far as possible with minimal repetition.

    In the flow network, each epoch of a pattern is an arc whose capacity is the pattern's size and whose cost is higher
    than the previous epoch's. Arcs from patterns to sources and from sources to the sink have zero cost. A shortest
    augmenting path is therefore any path from the earliest epoch that still has one, and the resulting flow is optimal
    for any convex repetition cost.
    """
    remaining_quotas = Counter(quotas)
    flow: dict[Source, Counter] = {
        source: Counter() for pattern in sizes for source in pattern
    }
    for _ in range(max_epochs):
        exhausted: set[Source] = set()
        for pattern in sorted(sizes, key=len):
            capacity = sizes[pattern]
            while capacity and (
                path := _find_augmenting_path(
                    pattern, flow, remaining_quotas, exhausted
                )
            ):
                reverse_arcs = [
                    (source, supplier)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                bottleneck = min(
                    capacity,
                    remaining_quotas[path[-1][1]],
                    *(flow[source][supplier] for source, supplier in reverse_arcs),
                )
                for supplier, source in path:
                    flow[source][supplier] += bottleneck
                for source, supplier in reverse_arcs:
                    flow[source][supplier] -= bottleneck
                remaining_quotas[path[-1][1]] -= bottleneck
                capacity -= bottleneck
    return {
        pattern: {s: flow[s][pattern] for s in pattern if flow[s][pattern]}
        for pattern in sizes
    }


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Source, Counter],
    remaining_quotas: Counter,
    exhausted: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find a path of (pattern, source) arcs to an unmet quota by breadth-first search, or return an empty list.

    Each arc after the first reroutes its pattern's words away from the previous arc's source. A source that cannot
    reach an unmet quota will never be able to, so it is added to ``exhausted``.
    """
    paths = {source: [(start, source)] for source in start if source not in exhausted}
    queue = deque(paths)
    while queue:
        source = queue.popleft()
        if remaining_quotas[source] > 0:
            return paths[source]
        for supplier in +flow[source]:
            for next_source in supplier:
                if next_source not in paths and next_source not in exhausted:
                    paths[next_source] = [*paths[source], (supplier, next_source)]
                    queue.append(next_source)
    exhausted.update(paths)
    return []

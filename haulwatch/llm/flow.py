"""Plan a data mix from aggregate counts: allocate quotas by weight and fill them by min-cost flow."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None

# The sources that a document belongs to.
Pattern = tuple[Source, ...]

Arc = tuple[Pattern, Source]


def allocate_capped_targets(
    weights: Mapping[Source, float], limits: Mapping[Source, int], budget: int
) -> dict[Source, float]:
    """Allocate `budget` by weight, redistributing any excess over a source's limit to the others."""
    targets = dict.fromkeys(weights, 0.0)
    active_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    budget_left = Fraction(budget)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: limits[source] / active_weights[source]
    ):
        target = min(limits[source], budget_left * active_weights[source] / weight_left)
        targets[source] = float(target)
        budget_left = budget_left - target
        weight_left = weight_left - active_weights[source]
    return targets


def min_cost_max_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Arc, int]:
    """Return the number of words each pattern supplies to each source, as a min-cost max flow.

    A pattern supplies its size once per pass, and each pass costs more per word than the previous
    one. No other arc has a cost, so the successive shortest path algorithm reduces to saturating
    each pass before starting the next. The flow is optimal for every such convex cost.
    """
    flow: dict[Source, Counter[Pattern]] = defaultdict(Counter)
    demand = dict(quotas)
    for _ in range(max_repeats):
        dead_ends: set[Source] = set()
        for pattern, supply in sizes.items():
            while supply and (
                path := _find_augmenting_path(pattern, flow, demand, dead_ends)
            ):
                # Each intermediate pattern reroutes flow from the previous source to the next.
                back_arcs = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                target = path[-1][1]
                bottleneck = min(
                    supply,
                    demand[target],
                    *(flow[dst][supplier] for supplier, dst in back_arcs),
                )
                for supplier, source in path:
                    flow[source][supplier] += bottleneck
                for supplier, source in back_arcs:
                    flow[source][supplier] -= bottleneck
                supply -= bottleneck
                demand[target] -= bottleneck
    return {
        (supplier, dst): n_words
        for dst in flow
        for supplier, n_words in flow[dst].items()
        if n_words
    }


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Source, Counter[Pattern]],
    demand: Mapping[Source, int],
    dead_ends: set[Source],
) -> list[Arc]:
    """Return the forward arcs of a shortest path in the residual graph.

    If there is no path, add the visited sources to `dead_ends` and return an empty list.
    """
    visited = set(start) | dead_ends
    queue = deque([(start, source)] for source in start if source not in dead_ends)
    while queue:
        path = queue.popleft()
        current = path[-1][1]
        if demand[current]:
            return path
        for supplier, n_words in flow[current].items():
            if n_words:
                queue.extend(
                    [*path, (supplier, source)]
                    for source in supplier
                    if source not in visited
                )
                visited.update(supplier)
    dead_ends |= visited
    return []

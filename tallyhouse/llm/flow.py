"""Word budget allocation across sources, using min-cost flow to assign documents shared between sources."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight. Cap each source at ``max_epochs`` times its size and redistribute the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    budget_left = Fraction(budget)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        share = min(
            budget_left * active_weights[source] / weight_left,
            max_epochs * sizes[source],
        )
        targets[source], budget_left, weight_left = (
            float(share),
            budget_left - share,
            weight_left - active_weights[source],
        )
    return targets


def solve_min_cost_flow(
    capacities: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps_per_epoch: int = 4,
) -> dict[Pattern, dict[Source, int]]:
    """Return the number of words allocated from each membership pattern to each of its sources.

    A pattern supplies up to ``max_epochs`` times its capacity, in steps of increasing cost per word. The flow fills
    as much of the quotas as possible at minimum cost. Since only those steps have a cost, the successive shortest
    path algorithm reduces to saturating all augmenting paths from one step before moving to the next.
    """
    network = _FlowNetwork(quotas)
    allocated = Counter()
    for step in range(1, max_epochs * steps_per_epoch + 1):
        for pattern, capacity in capacities.items():
            supply = math.ceil(Fraction(capacity * step, steps_per_epoch))
            while allocated[pattern] < supply and (
                flow := network.augment(pattern, supply - allocated[pattern])
            ):
                allocated[pattern] += flow
    return {
        pattern: {
            source: n_words
            for source in pattern
            if (n_words := network.inflow[source][pattern])
        }
        for pattern in capacities
        if allocated[pattern]
    }


class _FlowNetwork:
    """Tracks the flow from patterns to sources and the remaining quotas."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.unmet = Counter(quotas)
        self.inflow: dict[Source, Counter[Pattern]] = defaultdict(Counter)
        self._dead_ends: set[Source] = set()

    def augment(self, origin: Pattern, supply: int) -> int:
        """Push up to ``supply`` words to an unmet quota, rerouting existing flow as needed. Return the amount sent."""
        paths = {
            source: [(origin, source)]
            for source in origin
            if source not in self._dead_ends
        }
        queue = list(paths)
        for source in queue:
            if self.unmet[source]:
                return self._push(paths[source], supply)
            for pattern in +self.inflow[source]:
                for neighbour in pattern:
                    if neighbour not in paths and neighbour not in self._dead_ends:
                        paths[neighbour] = [*paths[source], (pattern, neighbour)]
                        queue.append(neighbour)
        self._dead_ends.update(queue)
        return 0

    def _push(self, path: list[tuple[Pattern, Source]], supply: int) -> int:
        reverse_edges = [
            (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
        ]
        _, target = path[-1]
        flow = min(
            supply,
            self.unmet[target],
            *(self.inflow[source][pattern] for pattern, source in reverse_edges),
        )
        for pattern, source in path:
            self.inflow[source][pattern] += flow
        for pattern, source in reverse_edges:
            self.inflow[source][pattern] -= flow
        self.unmet[target] -= flow
        return flow

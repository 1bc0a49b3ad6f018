"""Exact bounded knapsack solver using an expanding core (Pisinger, 2000).

The greedy solution by gain-to-cost ratio is nearly optimal, so the search starts there and tries changes
from the break item outward. It keeps only states that are not dominated in remaining budget and gain,
and whose upper bound (the fractional relaxation of the remaining changes) exceeds the best gain so far.
Runtime therefore depends on how many items are close to the break item, not on the size of the budget.
"""

from collections.abc import Iterator
from itertools import zip_longest

import numpy as np

from shelfcast.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def _binary_split(count: int) -> Iterator[int]:
    """Yield descending quantities whose subset sums cover every integer from 0 to ``count``."""
    while count > 0:
        yield count - count // 2
        count //= 2


class _CandidateChanges:
    """Candidate additions to, or removals from, the greedy solution, ordered from most to least promising."""

    def __init__(
        self,
        items: np.ndarray,
        counts: np.ndarray,
        costs: np.ndarray,
        gains: np.ndarray,
    ):
        self.steps = [
            (item, quantity)
            for item in items.tolist()
            for quantity in _binary_split(int(counts[item]))
        ]
        self.costs = np.cumsum(
            [0.0, *[costs[item] * quantity for item, quantity in self.steps]]
        )
        self.gains = np.cumsum(
            [0.0, *[gains[item] * quantity for item, quantity in self.steps]]
        )
        self.n_tried = 0

    def worth(self, budget: np.ndarray, fill_value: float | None = None) -> np.ndarray:
        """Return the gain of the next untried steps costing ``budget`` in total, taking the last one fractionally."""
        cumulative_gain = np.interp(
            self.costs[self.n_tried] + budget, self.costs, self.gains, right=fill_value
        )
        return cumulative_gain - self.gains[self.n_tried]


def _pareto_front_indexes(slack: np.ndarray, net_gain: np.ndarray) -> np.ndarray:
    order = np.lexsort((-net_gain, -slack))
    return order[np.diff(np.maximum.accumulate(net_gain[order]), prepend=-np.inf) > 0]


def solve_bounded_knapsack(
    costs: np.ndarray, gains: np.ndarray, counts: np.ndarray, budget: float
) -> np.ndarray:
    """Return the quantity of each item, up to its count, that maximizes total gain within the budget.

    Costs and gains are integers stored as floats. Costs must be non-negative and gains positive.
    """
    solution = np.where(costs == 0, counts, 0)
    items = np.flatnonzero((costs > 0) & (costs <= budget))
    items = items[np.argsort(-gains[items] / costs[items], kind="stable")]
    prefix_costs = np.append(0, np.cumsum(costs[items] * counts[items]))[:-1]
    solution[items] = np.clip((budget - prefix_costs) // costs[items], 0, counts[items])

    # Some optimal solution differs from the greedy one by fewer units than twice the highest cost.
    max_changes = 2 * costs[items].max(initial=0)
    additions = _CandidateChanges(
        items, np.minimum(counts - solution, max_changes), costs, gains
    )
    removals = _CandidateChanges(
        items[::-1], np.minimum(solution, max_changes), costs, gains
    )
    step_pairs = zip_longest(
        additions.steps, [(item, -quantity) for item, quantity in removals.steps]
    )
    steps = [step for pair in step_pairs for step in pair if step]

    # Each state has its remaining budget, its gain over the greedy solution, and a bitmask of applied steps.
    slack = np.array([budget - costs[items] @ solution[items]])
    net_gain = np.zeros(1)
    masks = np.zeros(1, object)
    best_gain, best_mask = 0.0, 0
    for step_index, (item, quantity) in enumerate(steps):
        gain_bound = np.where(
            slack >= 0, additions.worth(slack), -removals.worth(-slack, np.inf)
        )
        if not (can_improve := net_gain + gain_bound > best_gain + 0.5).any():
            break
        (additions if quantity > 0 else removals).n_tried += 1
        slack = np.append(
            slack[can_improve], slack[can_improve] - quantity * costs[item]
        )
        net_gain = np.append(
            net_gain[can_improve], net_gain[can_improve] + quantity * gains[item]
        )
        masks = np.append(masks[can_improve], masks[can_improve] + (1 << step_index))
        pareto_front = _pareto_front_indexes(slack, net_gain)
        slack = slack[pareto_front]
        net_gain = net_gain[pareto_front]
        masks = masks[pareto_front]
        if (last_feasible := np.count_nonzero(slack >= 0) - 1) >= 0 and net_gain[
            last_feasible
        ] > best_gain:
            best_gain = net_gain[last_feasible]
            best_mask = masks[last_feasible]

    for step_index, (item, quantity) in enumerate(steps):
        solution[item] += quantity * (best_mask >> step_index & 1)
    return solution

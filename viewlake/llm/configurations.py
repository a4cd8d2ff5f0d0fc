"""Plan sequence packing using only a histogram of item lengths.

A configuration is a multiset of lengths that fits into one sequence. The configuration linear
program (Gilmore and Gomory, 1961) minimises the fractional number of sequences needed to cover
the histogram. It is solved approximately with multiplicative weights (Garg and Koenemann, 1998)
and then rounded. Runtime depends on the sequence capacity, not on the corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# Item lengths in descending order.
Configuration = tuple[int, ...]

# Learning rates: the total decrease in a length's log price as its demand is covered.
# The smallest suits histograms that pack without waste; harder ones need the larger rates.
PRICE_DECAYS = (0.02, 1.0, 10.0)
# Total step budget, split across distinct lengths, and the bounds on steps per length.
ALL_STEPS, MIN_STEPS, MAX_STEPS = 16_000, 8, 200
# Initial prices are slightly superlinear in length, because long items are harder to pack.
LENGTH_POWER = 1.02
# Accept a configuration or plan once it is provably within this relative gap of the optimum.
SLACK = 0.001


def plan_sequences(
    histogram: dict[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the number of sequences per configuration, covering the histogram exactly."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    volume_bound = -(-sum(length * n for length, n in histogram.items()) // capacity)
    large_item_bound = sum(
        n for length, n in histogram.items() if 2 * length > capacity
    )
    plans = []
    for decay in PRICE_DECAYS:
        solution = solve_fractionally(histogram, capacity, decay)
        plans.append(round_solution(solution, histogram, capacity))
        if sum(plans[-1].values()) <= math.ceil(
            (1 + SLACK) * max(volume_bound, large_item_bound)
        ):
            break
    return min(plans, key=lambda plan: sum(plan.values()))


def solve_fractionally(
    histogram: dict[int, int], capacity: int, decay: float
) -> dict[Configuration, float]:
    """Return fractional sequence counts per configuration that cover the histogram.

    Each length has a price. Each step adds a fractional amount of the highest-priced configuration
    and decays the price of each of its lengths according to the fraction of demand covered.
    """
    step_size = 1 / min(max(ALL_STEPS // (len(histogram) or 1), MIN_STEPS), MAX_STEPS)
    prices = np.zeros(capacity + 1)
    prices[list(histogram)] = [
        (length / capacity) ** LENGTH_POWER for length in histogram
    ]
    knapsack = Knapsack(prices, max(SLACK, decay * step_size / 10))
    unmet_demand = dict.fromkeys(histogram, 1.0)
    solution: dict[Configuration, float] = Counter()
    while unmet_demand:
        configuration = knapsack.dearest()
        shares = {
            length: n / histogram[length]
            for length, n in Counter(configuration).items()
        }
        amount = min(
            min(unmet_demand[length], step_size) / share
            for length, share in shares.items()
        )
        solution[configuration] += amount
        for length, share in shares.items():
            unmet_demand[length] -= amount * share
            prices[length] *= math.exp(-decay * amount * share)
            if unmet_demand[length] < 1e-12:
                prices[length] = 0.0
                del unmet_demand[length]
    return solution


def round_solution(
    solution: dict[Configuration, float], histogram: dict[int, int], capacity: int
) -> dict[Configuration, int]:
    """Round each configuration's count down, then pack the remaining items using best fit."""
    plan: dict[Configuration, int] = {}
    remaining = Counter(histogram)
    for configuration, amount in solution.items():
        counts = Counter(configuration)
        copies = min(
            int(amount + 1e-6),
            *(remaining[length] // n for length, n in counts.items()),
        )
        if copies:
            plan[configuration] = copies
            remaining.subtract({length: n * copies for length, n in counts.items()})
    return _pack_best_fit(plan, remaining, capacity)


class Knapsack:
    """Unbounded knapsack solver for the highest-priced configuration. `prices` must not increase.

    `best[capacity]` is the maximum total price for that capacity. After prices decrease, the DP
    table remains an upper bound, so it is rebuilt only when its solution is out of tolerance.
    """

    def __init__(self, prices: np.ndarray, slack: float) -> None:
        self.prices = prices
        self.slack = slack
        self.best = np.zeros(len(prices))
        self._fill()

    def dearest(self) -> Configuration:
        """Return a configuration priced within relative tolerance `slack` of the maximum."""
        lengths = self._trace()
        if self.prices[lengths].sum() < (1 - self.slack) * self.best[-1]:
            self._fill()
            lengths = self._trace()
        return tuple(sorted(lengths, reverse=True))

    def _fill(self) -> None:
        for capacity in range(1, len(self.best)):
            self._choose(capacity)

    def _trace(self) -> list[int]:
        lengths, capacity = [], len(self.best) - 1
        while self.best[capacity] > 0:
            length = self._choose(capacity)
            capacity -= length
            if self.prices[length] > 0:
                lengths.append(length)
        return lengths

    def _choose(self, capacity: int) -> int:
        """Update `best[capacity]` and return the largest first-item length that achieves it."""
        totals = self.prices[capacity:0:-1] + self.best[:capacity]
        remaining_capacity = int(totals.argmax())
        self.best[capacity] = totals[remaining_capacity]
        return capacity - remaining_capacity


def _pack_best_fit(
    plan: dict[Configuration, int], remaining: dict[int, int], capacity: int
) -> dict[Configuration, int]:
    """Add the remaining items to the plan using best-fit decreasing bin packing."""
    groups = sorted(
        (capacity - sum(lengths), lengths, copies) for lengths, copies in plan.items()
    )
    for length, num_items in sorted(remaining.items(), reverse=True):
        while num_items:
            index = bisect_left(groups, (length,))
            empty_group = capacity, (), num_items
            free_space, lengths, copies = (
                groups.pop(index) if index < len(groups) else empty_group
            )
            per_sequence = min(free_space // length, num_items)
            num_filled = min(copies, num_items // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if lengths and copies > num_filled:
                insort(groups, (free_space, lengths, copies - num_filled))
            num_items -= per_sequence * num_filled
    merged_plan: dict[Configuration, int] = Counter()
    for _, lengths, copies in groups:
        merged_plan[tuple(sorted(lengths, reverse=True))] += copies
    return dict(merged_plan)

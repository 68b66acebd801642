"""Bin packing on a histogram of lengths, so the problem size is independent of the corpus size.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program
(LP) minimises the fractional number of sequences needed to cover the demand for every length. It is
solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each length has a price, a
knapsack solver finds the highest-value configurations, a small amount of each is added, and the
prices of their lengths decay. The fractional solution is then rounded to whole sequences.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Configuration = tuple[int, ...]

# Each step covers at most this fraction of a length's demand, or one piece if that is more.
STEP = 0.25
# Covering all of a length's demand multiplies its price by exp(-LEARNING_RATE).
LEARNING_RATE = 0.05
# Knapsack solutions are reused while their value is at least this fraction of the optimum.
NEAR_OPTIMAL_RATIO = 0.98
# Initial prices are slightly superlinear in length, since long pieces are hardest to place late.
PRICE_EXPONENT = 1.02
# Fractional parts at which to round up. Each is tried, and the plan with fewest sequences is kept.
ROUND_UP_THRESHOLDS = (1.0, 0.5)


def plan_sequences(demand: Mapping[int, int], capacity: int) -> Counter[Configuration]:
    """Return sequence counts per configuration, with exactly `demand[length]` slots per length."""
    if any(length is None or not 1 <= length <= capacity for length in demand):
        raise ValueError(f"Every length must be between 1 and {capacity}")
    lp_solution = solve_configuration_lp(demand, capacity)
    plans = (
        _round_lp_solution(lp_solution, demand, capacity, threshold)
        for threshold in ROUND_UP_THRESHOLDS
    )
    return min(plans, key=Counter.total)


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return fractional configuration counts that cover the demand with a near-minimal total."""
    remaining = {length: float(count) for length, count in demand.items() if count}
    prices = [0.0] * (capacity + 1)
    for length in remaining:
        prices[length] = (length / capacity) ** PRICE_EXPONENT
    solution: dict[Configuration, float] = defaultdict(float)
    while remaining:
        knapsack = Knapsack(np.array(prices))
        min_value = NEAR_OPTIMAL_RATIO * knapsack.worth[capacity]
        for required_length in knapsack.lengths_worth(min_value):
            if required_length not in remaining:
                continue
            lengths = knapsack.best_with(required_length)
            while (
                all(current_prices := [prices[n] for n in lengths])
                and sum(current_prices) >= min_value
            ):
                length_counts = Counter(lengths).items()
                amount = min(
                    min(max(STEP * demand[n], 1), remaining[n]) / k
                    for n, k in length_counts
                )
                solution[lengths] += amount
                for length, k in length_counts:
                    remaining[length] -= amount * k
                    prices[length] *= math.exp(
                        -LEARNING_RATE * amount * k / demand[length]
                    )
                    if remaining[length] < 1e-3:
                        del remaining[length]
                        prices[length] = 0.0
    return solution


class Knapsack:
    """Unbounded knapsack solver that maximises the total price for every size up to the capacity.

    Set `prices[length]` to 0 to exclude a length. A length may be used more than once.
    """

    def __init__(self, prices: np.ndarray) -> None:
        self._prices = prices
        self.capacity = len(prices) - 1
        # The optimum for each size is its best single piece or a split into two subproblems.
        self.worth = np.maximum.accumulate(prices).astype(np.float32)
        is_running_max = (prices > 0) & (prices == np.maximum.accumulate(prices))
        self._piece = np.maximum.accumulate(
            is_running_max * np.arange(len(prices))
        ).tolist()
        splits = np.zeros(len(prices), int)
        min_size = 2
        while min_size <= self.capacity:
            # A multi-piece solution splits into parts that are single pieces or at most two thirds
            # of its size, so all sizes up to 1.5 times the solved ones can be solved in one batch.
            max_size = min(min_size * 3 // 2 - 1, self.capacity)
            half = max_size // 2
            sizes = np.arange(min_size, max_size + 1)
            larger_part_values = sliding_window_view(
                self.worth[min_size - half : max_size], half
            )
            split_values = larger_part_values + np.ascontiguousarray(
                self.worth[half:0:-1]
            )
            best_idx = split_values.argmax(axis=1)
            best_values = split_values[sizes - min_size, best_idx]
            improved = best_values > self.worth[sizes]
            self.worth[sizes[improved]], splits[sizes[improved]] = (
                best_values[improved],
                half - best_idx[improved],
            )
            min_size = max_size + 1
        self._splits = splits.tolist()

    def lengths_worth(self, min_value: float) -> list[int]:
        """Return the priced lengths whose best configuration reaches `min_value`, longest first."""
        values = self._prices + self.worth[::-1]
        return np.flatnonzero((self._prices > 0) & (values >= min_value))[::-1].tolist()

    def best_with(self, length: int) -> Configuration:
        """Return the highest-value configuration that contains a piece of the given length."""
        lengths = [length]
        stack = [self.capacity - length]
        while stack:
            size = stack.pop()
            if split := self._splits[size]:
                stack += [split, size - split]
            elif self._piece[size]:
                lengths.append(self._piece[size])
        return tuple(sorted(lengths, reverse=True))


def _round_lp_solution(
    lp_solution: Mapping[Configuration, float],
    demand: Mapping[int, int],
    capacity: int,
    round_up_threshold: float,
) -> Counter[Configuration]:
    """Round the LP solution without exceeding the demand, then pack the remainder by best fit."""
    plan: Counter[Configuration] = Counter()
    remaining = Counter(demand)
    for lengths, amount in lp_solution.items():
        max_count = min(
            remaining[length] // k for length, k in Counter(lengths).items()
        )
        if count := min(math.floor(amount + 1 - round_up_threshold + 1e-9), max_count):
            plan[lengths] = count
            for length in lengths:
                remaining[length] -= count
    return pack_best_fit_decreasing(plan, +remaining, capacity)


def pack_best_fit_decreasing(
    plan: Mapping[Configuration, int], demand: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return `plan` with pieces added longest first, each to the fullest sequence it fits in."""
    configs_by_space: dict[int, Counter[Configuration]] = defaultdict(Counter)
    free_spaces: list[int] = []

    def add_sequences(lengths: Configuration, count: int) -> None:
        free_space = capacity - sum(lengths)
        if not configs_by_space[free_space]:
            insort(free_spaces, free_space)
        configs_by_space[free_space][lengths] += count

    for lengths, count in plan.items():
        add_sequences(lengths, count)
    for length, remaining in sorted(demand.items(), reverse=True):
        while remaining:
            idx = bisect_left(free_spaces, length)
            lengths, available = (), 0
            if idx < len(free_spaces):
                lengths, available = configs_by_space[free_spaces[idx]].popitem()
                if not configs_by_space[free_spaces[idx]]:
                    del free_spaces[idx]
            pieces_per_sequence = min((capacity - sum(lengths)) // length, remaining)
            count = min(available or remaining, remaining // pieces_per_sequence)
            add_sequences(lengths + (length,) * pieces_per_sequence, count)
            if available > count:
                add_sequences(lengths, available - count)
            remaining -= pieces_per_sequence * count
    return Counter(
        {
            lengths: n
            for group in configs_by_space.values()
            for lengths, n in group.items()
        }
    )

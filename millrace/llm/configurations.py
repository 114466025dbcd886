"""Plan sequence packing from a length histogram using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fits in one sequence. The LP chooses how often to use
each one so that all items are covered by the fewest sequences (Gilmore and Gomory, 1961). It is
solved with multiplicative weights and then rounded. Runtime depends on the capacity, not on the
number of items. A histogram is an array of counts indexed by length, from 0 to the capacity.
"""

import math
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# Price decay rates. Slow decay suits lengths that can fill their sequences; fast decay suits the rest.
_DECAY_RATES = (0.5, 12.0)
# Each step covers at most this fraction of a length's demand, or half an item if that is larger.
_STEP_FRACTION = 1 / 30
# Each step uses the configurations whose value is at least this fraction of the best one's.
_NEAR_BEST_RATIO = 0.9
# Minimum fill ratio for a configuration to survive rounding; other items fall back to best fit.
_MIN_FILL_RATIO = 0.995
# Stop searching once a plan is within this factor of the lower bound.
_OPTIMALITY_TOLERANCE = 1.002


def price_configurations(prices: np.ndarray) -> np.ndarray:
    """Return the highest-value configuration containing each priced length, as zero-padded rows.

    All lengths share one knapsack table, which stores the best packing for each remaining capacity.
    """
    capacity = len(prices) - 1
    value = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for space in range(1, capacity + 1):
        options = prices[space:0:-1] + value[:space]
        remainder = options.argmax()
        value[space], choice[space] = options[remainder], space - remainder

    selected = [np.flatnonzero(prices)]
    space = capacity - selected[0]
    while value[space].any():
        selected.append(np.where(prices[choice[space]] > 0, choice[space], 0))
        space = space - choice[space]
    return np.stack(selected, axis=1)


def solve_fractional(histogram: np.ndarray, decay: float) -> dict[Configuration, float]:
    """Return fractional configuration counts that cover the histogram.

    Each length's price starts at the length itself and decays exponentially with the fraction of its
    demand covered so far. Each step adds a small amount of the currently highest-value configurations.
    """
    demand = histogram.astype(float)
    covered = np.zeros(len(demand))
    solution: dict[Configuration, float] = Counter()
    while (unmet := covered < demand - 1e-6).any():
        coverage = covered / np.maximum(demand, 1)
        prices = np.arange(len(demand)) * np.exp(-decay * coverage) * unmet
        candidates = price_configurations(prices)
        values = prices[candidates].sum(axis=1)
        best = np.unique(
            -np.sort(-candidates[values >= _NEAR_BEST_RATIO * values.max()]), axis=0
        )

        # Split each length's step budget among the configurations that contain it.
        occurrences = np.bincount(best.ravel(), minlength=len(demand))
        budget = np.maximum(demand * _STEP_FRACTION, 0.5) / np.maximum(occurrences, 1)
        budget[0] = np.inf
        amounts = budget[best].min(axis=1)
        covered += np.bincount(
            best.ravel(), np.repeat(amounts, best.shape[1]), len(demand)
        )
        for lengths, amount in zip(best.tolist(), amounts.tolist()):
            solution[tuple(filter(None, lengths))] += amount
    return solution


def best_fit_decreasing(
    plan: dict[Configuration, int], histogram: np.ndarray
) -> dict[Configuration, int]:
    """Add the histogram's items to a plan, longest first, placing each where it leaves the least space.

    Identical sequences are processed in bulk, which avoids placing items one at a time.
    """
    capacity = len(histogram) - 1
    bins_by_space: list[list[tuple[Configuration, int]]] = [[] for _ in histogram]
    for lengths, count in [*plan.items(), ((), int(histogram.sum()))]:
        bins_by_space[capacity - sum(lengths)].append((lengths, count))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            space = next(
                space for space in range(length, capacity + 1) if bins_by_space[space]
            )
            lengths, count = bins_by_space[space].pop()
            per_bin = min(space // length, remaining)
            filled = min(count, remaining // per_bin)
            bins_by_space[space - per_bin * length].append(
                (lengths + (length,) * per_bin, filled)
            )
            if filled < count:
                bins_by_space[space].append((lengths, count - filled))
            remaining -= per_bin * filled

    result: dict[Configuration, int] = Counter()
    for bins in bins_by_space[:capacity]:
        for lengths, count in bins:
            result[tuple(sorted(lengths, reverse=True))] += count
    return result


def round_plan(
    solution: dict[Configuration, float], histogram: np.ndarray
) -> dict[Configuration, int]:
    """Round a fractional solution to integer counts that match the histogram exactly.

    A first pass rounds down and a second rounds up while items remain. Leftovers are packed by best fit.
    """
    remaining = histogram.tolist()
    well_filled = [
        lengths
        for lengths in solution
        if sum(lengths) >= _MIN_FILL_RATIO * (len(histogram) - 1)
    ]
    well_filled.sort(key=lambda lengths: (lengths[0], solution[lengths]), reverse=True)
    plan: dict[Configuration, int] = Counter()
    for round_fn in (math.floor, math.ceil):
        for lengths in well_filled:
            available = min(
                remaining[length] // lengths.count(length) for length in set(lengths)
            )
            if count := min(round_fn(solution[lengths]), available):
                plan[lengths] += count
                for length in lengths:
                    remaining[length] -= count
    return best_fit_decreasing(plan, np.array(remaining))


def plan_sequences(histogram: np.ndarray) -> dict[Configuration, int]:
    """Return the number of sequences per configuration that packs exactly the histogram's items."""
    capacity = len(histogram) - 1
    total_length = int(histogram @ np.arange(capacity + 1))
    lower_bound = max(
        -(-total_length // capacity), histogram[capacity // 2 + 1 :].sum()
    )
    plans = []
    for decay in _DECAY_RATES:
        plans.append(round_plan(solve_fractional(histogram, decay), histogram))
        if sum(plans[-1].values()) <= _OPTIMALITY_TOLERANCE * lower_bound + 1:
            break
    return min(plans, key=lambda plan: sum(plan.values()))

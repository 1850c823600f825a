"""Fit whole documents to a word budget, given a histogram of document lengths."""

import numpy as np


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    knapsack_words: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return how many documents of each positive length to select to approximate the word budget.

    All but `knapsack_words` words are allocated proportionally, preserving the length distribution.
    A bounded knapsack fills the remainder as closely as the unselected documents allow.
    """
    selected = _allocate_proportionally(
        lengths, counts, max(0, budget - knapsack_words)
    )
    return selected + solve_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths), rng
    )


def solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total length is closest to the budget, preferring the smaller total on ties.

    Each count is split into bundles of 1, 2, 4 and so on, which are processed in random order. For
    backtracking, the dynamic programming table records the bundle that first reached each total.
    """
    capacity = 2 * budget
    bundles = [
        (index, size, size * length)
        for index, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist()))
        for size in _bundle_sizes(min(count, capacity // length))
    ]
    reachable = np.arange(capacity + 1) == 0
    reached_by = np.zeros(capacity + 1, np.int32)
    for bundle_index in rng.permutation(len(bundles)):
        if reachable[budget]:
            break
        n_words = bundles[bundle_index][2]
        new_totals = n_words + np.flatnonzero(
            reachable[:-n_words] & ~reachable[n_words:]
        )
        reachable[new_totals], reached_by[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        index, size, n_words = bundles[reached_by[total]]
        selected[index] += size
        total -= n_words
    return selected


def _bundle_sizes(count: int) -> list[int]:
    powers = [1 << bit for bit in range((count + 1).bit_length() - 1)]
    remainder = count - sum(powers)
    return powers + [remainder] if remainder else powers


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each length, rounding down and carrying remainders to shorter lengths."""
    total_words = int(lengths @ counts)
    cumulative_words = 0
    allocated_words = 0
    selected = np.zeros_like(counts)
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_words += length * count
        selected[index] = min(
            count,
            (budget * cumulative_words // total_words - allocated_words) // length,
        )
        allocated_words += int(selected[index]) * length
    return selected

"""Gradient-boosted trees with log loss, L1/L2 regularization, a leaf limit and native null handling.

Spark ML's GBT supports none of the last three. Trees are trained sequentially, each on the gradients
of the ensemble so far. A tree takes one pass per level, which many models and training sets can
share, and its leaf values come from the last of those passes.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from ebbwatch.models.binning import BinnedRows
from ebbwatch.models.ensemble import TreeEnsemble
from ebbwatch.models.growing import (
    HistogramLayout,
    TreeBuilder,
    TreeSettings,
    grow_trees,
    find_leaf_indices,
    pack_stats,
)
from ebbwatch.models.passes import FitKey, TrainingRows, train_all
from ebbwatch.operators.weighting import ClassWeights

# Gradients are quantized to integer multiples of the largest class weight divided by this scale.
_FIXED_POINT_SCALE = 2.0**22
_MIN_HESSIAN = 1e-3


@dataclass(frozen=True)
class BoostSettings:
    """Gradient boosting hyperparameters.

    A `leaver_weight` of None balances the classes. `feature_share` is the fraction of features sampled
    per tree. Trees grow level-wise, so a small `max_leaves` stops them before they reach `max_depth`.
    """

    rounds: int
    rate: float = 0.1
    max_depth: int = 6
    max_leaves: int = 63
    min_leaf_rows: int = 20
    feature_share: float = 0.6
    l1: float = 0.0
    l2: float = 1.0
    leaver_weight: float | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rounds, self.max_depth, self.max_leaves, self.min_leaf_rows) < 1:
            raise ValueError(
                "rounds, max_depth, max_leaves and min_leaf_rows must be at least 1"
            )
        if (
            not 0 < self.feature_share <= 1
            or self.rate <= 0
            or min(self.l1, self.l2) < 0
        ):
            raise ValueError(
                "need 0 < feature_share <= 1, a positive rate, and l1 and l2 from 0"
            )

    @property
    def n_leaves(self) -> int:
        """The effective maximum number of leaves per tree."""
        return min(self.max_leaves, 2**self.max_depth)

    def features_of(self, round_idx: int, n_features: int) -> np.ndarray:
        """Return the indices of the features sampled for a boosting round."""
        order = np.random.default_rng([self.seed, round_idx]).permutation(n_features)
        return np.sort(order[: max(1, round(self.feature_share * n_features))])


@dataclass(frozen=True)
class _Fit:
    """Training configuration for one model on one training set."""

    settings: BoostSettings
    weights: tuple[float, float]
    prior: float
    widths: np.ndarray

    @classmethod
    def of(
        cls, settings: BoostSettings, n_rows: int, n_leavers: int, widths: np.ndarray
    ) -> "_Fit":
        if settings.leaver_weight is None:
            weights = ClassWeights.balanced(n_rows, n_leavers)
        else:
            weights = ClassWeights(leaver=settings.leaver_weight)
        # Use a pseudocount of 0.5 for a missing class to keep the log odds finite.
        odds = (
            weights.leaver
            * max(n_leavers, 0.5)
            / (weights.stayer * max(n_rows - n_leavers, 0.5))
        )
        return cls(settings, tuple(weights), math.log(odds), widths)

    def sapling(self, round_idx: int) -> TreeBuilder:
        settings = self.settings
        tree_settings = TreeSettings(
            settings.max_depth,
            settings.max_leaves,
            settings.min_leaf_rows,
            self._saving,
            self._step,
        )
        return TreeBuilder(
            HistogramLayout(
                settings.features_of(round_idx, len(self.widths)), self.widths
            ),
            tree_settings,
        )

    def _pull_and_curvature(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the L1-thresholded magnitude of the gradient sum and the L2-regularized Hessian sum."""
        scale = _FIXED_POINT_SCALE / max(self.weights)
        abs_gradient = np.maximum(np.abs(stats[1]) - scale * self.settings.l1, 0)
        return abs_gradient, stats[2] + scale * max(self.settings.l2, _MIN_HESSIAN)

    def _step(self, stats: np.ndarray) -> np.ndarray:
        abs_gradient, hessian = self._pull_and_curvature(stats)
        return -self.settings.rate * np.sign(stats[1]) * abs_gradient / hessian

    def _saving(self, stats: np.ndarray) -> np.ndarray:
        """Return a score proportional to the loss reduction of a full Newton step."""
        abs_gradient, hessian = self._pull_and_curvature(stats)
        return abs_gradient * abs_gradient / hessian


def boost(
    binned: BinnedRows, models: Sequence[BoostSettings]
) -> dict[int, list[TreeEnsemble]]:
    """Fit every model on every training set. The ensembles predict the log odds of churn."""
    planned_models = _plan_fits(models)
    fits = {
        (set_id, model_id): _Fit.of(settings, *counts, binned.bins[set_id].widths)
        for set_id, counts in binned.class_counts.items()
        for model_id, settings in enumerate(planned_models)
    }
    n_leaves = max(settings.n_leaves for settings in planned_models)
    trees = train_all(
        binned, partial(_boost_batch, fits), len(planned_models), n_leaves
    )
    model_ids = {
        _family_key(settings): model_id
        for model_id, settings in enumerate(planned_models)
    }
    return {
        set_id: [
            binned.to_ensemble(
                set_id, trees[set_id, model_ids[_family_key(model)]][: model.rounds]
            )
            for model in models
        ]
        for set_id in binned.class_counts
    }


def fit_boosted(
    rows: DataFrame,
    features: Sequence[str],
    models: Sequence[BoostSettings],
    compact: bool = False,
) -> list[TreeEnsemble]:
    """Fit several boosted models on the same rows. Features may be null. For `compact`, see `BinnedRows.of`."""
    with BinnedRows.of(rows, features, compact=compact) as binned:
        return boost(binned, models)[0]


def _family_key(settings: BoostSettings) -> BoostSettings:
    """Return a key shared by models that differ only in `rounds`. Shorter ones are prefixes of the longest."""
    return replace(settings, rounds=1)


def _plan_fits(models: Sequence[BoostSettings]) -> list[BoostSettings]:
    """Return the model with the most rounds in each family, in descending order of cost.

    This order avoids stragglers and lets models of similar cost share passes.
    """
    longest_by_family = {
        _family_key(model): model
        for model in sorted(models, key=lambda model: model.rounds)
    }
    return sorted(
        longest_by_family.values(),
        key=lambda model: -model.rounds * math.log2(model.n_leaves),
    )


def _boost_batch(
    fits: Mapping[FitKey, _Fit], rows: TrainingRows, keys: list[FitKey]
) -> dict[FitKey, list[np.ndarray]]:
    """Train a batch of fits, adding each prior to its first tree. Blocks store each fit's running log odds."""
    trees = {key: [] for key in keys}
    gradient_fn = partial(_compute_gradients, {key: fits[key].weights for key in keys})
    rows.update(partial(_init_log_odds, {key: fits[key].prior for key in keys}))
    for round_idx in range(max(fits[key].settings.rounds for key in keys)):
        builders = {
            key: fits[key].sapling(round_idx)
            for key in keys
            if round_idx < fits[key].settings.rounds
        }
        if round_idx:
            rows.update(
                partial(_update_log_odds, {key: trees[key][-1] for key in builders})
            )
        for key, tree in grow_trees(rows, builders, gradient_fn).items():
            trees[key].append(tree)
    for key in keys:
        trees[key][0]["value"] += fits[key].prior
    return trees


def _init_log_odds(priors: Mapping[FitKey, float], block: tuple) -> tuple:
    set_id, bins, labels, _ = block
    return (
        set_id,
        bins,
        labels,
        {key: np.full(len(labels), priors[key]) for key in priors if key[0] == set_id},
    )


def _update_log_odds(trees: Mapping[FitKey, np.ndarray], block: tuple) -> tuple:
    set_id, bins, labels, log_odds = block
    set_trees = {key: tree for key, tree in trees.items() if key[0] == set_id}
    new_log_odds = {
        key: log_odds[key] + tree["value"].take(find_leaf_indices(tree, bins))
        for key, tree in set_trees.items()
    }
    return set_id, bins, labels, new_log_odds


def _compute_gradients(
    class_weights: Mapping[FitKey, tuple],
    key: FitKey,
    block: tuple,
    rows: np.ndarray | slice,
) -> np.ndarray:
    _, _, labels, log_odds = block
    labels = labels[rows]
    probability = 0.5 + 0.5 * np.tanh(log_odds[key][rows] * 0.5)
    weight = (
        np.array(class_weights[key]) * _FIXED_POINT_SCALE / max(class_weights[key])
    ).take(labels)
    gradient = probability - labels
    gradient *= weight
    hessian = np.multiply(weight, probability, out=weight)
    hessian *= np.subtract(1, probability, out=probability)
    return pack_stats(np.rint(gradient, out=gradient), np.rint(hessian, out=hessian))

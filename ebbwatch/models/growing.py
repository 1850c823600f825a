"""Level-wise tree construction from histograms of binned rows.

During training, thresholds are bin indices. All aggregated statistics are integers, so the totals and
the resulting trees do not depend on row order, partitioning or task retries. This also allows exact
histogram subtraction: a pass aggregates only the smaller child of each split, and the sibling's
histogram is the parent's minus that child's.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from ebbwatch.models.blocks import BLOCK_ROWS, take_unchecked, row_slices
from ebbwatch.models.ensemble import LEAF, NODE_DTYPE
from ebbwatch.models.passes import StatsFunction, FitKey, TrainingRows, Histograms

_COUNT_BITS = BLOCK_ROWS.bit_length()
_ROUNDING_TOLERANCE = 1e-11
_BYTE_VALUES = 256


class HistogramLayout:
    """Layout of a histogram's last axis, which concatenates the bins of the selected features."""

    def __init__(self, features: np.ndarray, all_widths: np.ndarray) -> None:
        self.features = features
        self.widths = all_widths[features]
        self.starts = self.widths.cumsum() - self.widths
        self.slots = np.arange(len(features)).repeat(self.widths)
        self.bins = np.arange(len(self.slots)) - self.starts[self.slots]


class Splits(NamedTuple):
    """The best split of each node. `left` and `total` hold the statistics of the left child and the node."""

    gain: np.ndarray
    last_left_cell: np.ndarray
    null_left: np.ndarray
    left: np.ndarray
    total: np.ndarray


@dataclass(frozen=True)
class TreeSettings:
    """Tree size limits and the functions that compute a node's quality and value from its statistics.

    `tried` maps row counts by node and cell to a mask of the cells after which a split is evaluated.
    """

    max_depth: int
    max_leaves: int
    min_leaf_rows: int
    quality: Callable[[np.ndarray], np.ndarray]
    value: Callable[[np.ndarray], np.ndarray]
    tried: Callable[[np.ndarray], np.ndarray] | None = None


class TreeBuilder:
    """Builds a tree level by level. `counted` lists the nodes that need histograms, and is empty when done."""

    def __init__(self, layout: HistogramLayout, settings: TreeSettings) -> None:
        self.cells, self.rules = layout, settings
        self.tree = np.zeros(1, NODE_DTYPE)
        self.tree["feature"] = LEAF
        self.counted = self._open = np.array([0])
        self._parent_sums = None

    def add_level(self, histogram: np.ndarray) -> None:
        """Split the frontier nodes with positive gain, highest gain first, up to the leaf limit."""
        settings, n_nodes = self.rules, len(self.tree)
        if n_nodes > 1:
            histogram = np.concatenate(
                [histogram, self._parent_sums - histogram], axis=1
            )
        split_mask = settings.tried(histogram[0]) if settings.tried else True
        splits = find_best_splits(
            histogram, self.cells, settings.quality, settings.min_leaf_rows, split_mask
        )
        if n_nodes == 1:
            self.tree["cover"], self.tree["value"] = splits.total[0], settings.value(
                splits.total
            )

        max_splits = settings.max_leaves - (n_nodes + 1) // 2
        order = np.argsort(-splits.gain, kind="stable")[
            : min(np.count_nonzero(splits.gain > 0), max_splits)
        ]
        left, right = self._split(
            self._open[order], Splits(*[field[..., order] for field in splits])
        )

        cover = self.tree["cover"]
        smaller, larger = np.where(
            cover[left] <= cover[right], [left, right], [right, left]
        )
        can_split = (cover[larger] >= 2 * settings.min_leaf_rows) & (
            self.tree["depth"][left] < settings.max_depth
        )
        can_split &= len(order) < max_splits
        self.counted, self._parent_sums = (
            smaller[can_split],
            histogram[:, order[can_split]],
        )
        self._open = np.concatenate([self.counted, larger[can_split]])

    def _split(self, parents: np.ndarray, splits: Splits) -> np.ndarray:
        """Add two children to each parent and return the left and right child indices."""
        child_idx = len(self.tree) + np.arange(2 * len(parents))
        tree = np.zeros(len(self.tree) + len(child_idx), NODE_DTYPE)
        tree[: len(self.tree)] = self.tree
        tree["feature"][parents] = self.cells.features[
            self.cells.slots[splits.last_left_cell]
        ]
        tree["threshold"][parents] = self.cells.bins[splits.last_left_cell]
        tree["null_left"][parents] = splits.null_left
        tree["left"][parents], tree["right"][parents] = child_idx_by_side = (
            child_idx.reshape(2, len(parents))
        )

        stats = np.concatenate([splits.left, splits.total - splits.left], axis=1)
        children = tree[len(self.tree) :]
        children["feature"], children["cover"], children["value"] = (
            LEAF,
            stats[0],
            self.rules.value(stats),
        )
        children["left"] = children["right"] = child_idx
        children["depth"] = self.tree["depth"].max() + 1
        self.tree = tree
        return child_idx_by_side


def grow_trees(
    rows: TrainingRows, builders: Mapping[FitKey, TreeBuilder], amounts: StatsFunction
) -> dict[FitKey, np.ndarray]:
    """Grow all trees to completion, using one shared pass per level."""
    amounts = rows.remembering(amounts)
    while requests := {
        key: (
            builder.tree,
            builder.counted,
            builder.cells.features,
            builder.cells.widths,
        )
        for key, builder in builders.items()
        if len(builder.counted)
    }:
        for key, histogram in rows.total(
            partial(_build_histograms, requests, amounts)
        ).items():
            builders[key].add_level(histogram)
    return {key: builder.tree for key, builder in builders.items()}


def find_leaf_indices(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the node index of the leaf that each binned row reaches."""
    return _find_leaf_codes(tree, bins, np.arange(len(tree)))


def _find_leaf_codes(
    tree: np.ndarray, bins: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Return the code of each binned row's leaf. Codes must not exceed the number of nodes.

    When codes fit in a byte, evaluating every split on all rows is several times faster than per-row traversal.
    """
    if len(tree) >= _BYTE_VALUES:
        return codes.take(_traverse_tree(tree, bins))
    nodes = tree[["feature", "threshold", "null_left", "left", "right"]].tolist()
    get_column = cache(
        lambda feature, shift: bins[feature] - shift if shift else bins[feature]
    )
    return np.broadcast_to(
        _subtree_leaf_codes(0, nodes, codes.astype(np.uint8), get_column), bins.shape[1]
    )


def _subtree_leaf_codes(
    node_idx: int, nodes: list[tuple], codes: np.ndarray, get_column: Callable
) -> np.ndarray:
    """Return each row's leaf code in this subtree. Any uint8 wraparound in code differences cancels out."""
    feature, threshold, null_left, left, right = nodes[node_idx]
    if feature == LEAF:
        return codes[node_idx]
    left_codes = _subtree_leaf_codes(left, nodes, codes, get_column)
    right_codes = _subtree_leaf_codes(right, nodes, codes, get_column)
    shift = int(not null_left)
    leaf_codes = (get_column(feature, shift) > int(threshold) - shift).view(np.uint8)
    leaf_codes *= np.subtract(right_codes, left_codes)
    leaf_codes += left_codes
    return leaf_codes


def _traverse_tree(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    n_rows = bins.shape[1]
    # Where nulls go right, subtracting one wraps the null bin around to the dtype's maximum.
    shift = (~tree["null_left"]).astype(bins.dtype)
    threshold = tree["threshold"].astype(bins.dtype) - shift
    offsets = np.maximum(tree["feature"], 0) * np.intp(n_rows)
    children = np.stack([tree["left"], tree["right"]], axis=1).ravel().astype(np.intp)
    flat_bins = bins.ravel()
    row_idx = np.arange(n_rows)
    node_idx = np.zeros(1, np.intp)
    for _ in range(tree["depth"][-1]):
        node_idx = children.take(
            2 * node_idx
            + (
                flat_bins.take(offsets.take(node_idx) + row_idx) - shift.take(node_idx)
                > threshold.take(node_idx)
            )
        )
    return np.broadcast_to(node_idx, n_rows)


def pack_stats(
    signed: np.ndarray, unsigned: np.ndarray | float, counts: np.ndarray | bool = True
) -> np.ndarray:
    """Pack each row's count and two integer statistics into a complex number, so one sum aggregates all three.

    Sums of BLOCK_ROWS rows stay exact while `unsigned` is below 2^22 and `signed` within 2^37.
    """
    packed = np.empty(len(signed), complex)
    packed.real = signed
    np.add(unsigned * 2.0**_COUNT_BITS, counts, out=packed.imag)
    return packed


def find_best_splits(
    histogram: np.ndarray,
    layout: HistogramLayout,
    quality_fn: Callable[[np.ndarray], np.ndarray],
    min_leaf_rows: int,
    split_mask: np.ndarray | bool = True,
) -> Splits:
    """Find, for each node of a histogram, the split that maximizes `quality_fn` summed over both children.

    Candidate splits follow non-empty bins; `split_mask` can restrict them by node and cell. Nulls are
    evaluated on both sides. If a node has none, they default to the larger child.
    """
    n_stats, n_nodes, n_cells = histogram.shape
    total = histogram[..., : layout.widths[0]].sum(axis=-1)
    null_stats = histogram[..., layout.starts]
    # Every feature's bins add up to the total, so subtracting it resets the cumulative sum at each feature.
    cumulative = histogram.copy()
    cumulative[..., layout.starts[1:]] -= total[..., None]
    cumulative.cumsum(axis=-1, out=cumulative)
    candidates = (histogram[0] > 0) & (layout.bins > 0) & split_mask

    split_quality = np.full((n_nodes * n_cells, 2), -np.inf)
    n_nulls = null_stats[0].repeat(layout.widths, axis=1)
    for null_left, n_left, allowed in (
        (0, cumulative[0] - n_nulls, n_nulls > 0),
        (1, cumulative[0], True),
    ):
        has_min_rows = (n_left >= min_leaf_rows) & (
            n_left <= total[0][:, None] - min_leaf_rows
        )
        flat_idx = np.flatnonzero(candidates & allowed & has_min_rows)
        node = flat_idx // n_cells
        left = cumulative.reshape(n_stats, -1).take(flat_idx, axis=1)
        if not null_left:
            left -= null_stats.reshape(n_stats, -1).take(
                node * len(layout.widths) + layout.slots[flat_idx % n_cells], axis=1
            )
        split_quality[flat_idx, null_left] = quality_fn(left) + quality_fn(
            total.take(node, axis=1) - left
        )

    split_quality = split_quality.reshape(n_nodes, -1)
    nodes = np.arange(n_nodes)
    parent_quality = quality_fn(total)
    best = split_quality.argmax(axis=1)
    cell, null_left = np.divmod(best, 2)
    best_null_stats = null_stats[:, nodes, layout.slots[cell]]
    left = cumulative[:, nodes, cell] - best_null_stats * (1 - null_left)
    return Splits(
        gain=split_quality[nodes, best]
        - parent_quality
        - _ROUNDING_TOLERANCE * np.abs(parent_quality),
        last_left_cell=cell,
        null_left=np.where(
            best_null_stats[0] > 0, null_left == 1, 2 * left[0] >= total[0]
        ),
        left=left,
        total=total,
    )


def _build_histograms(
    wanted: Mapping[FitKey, tuple], amounts: StatsFunction, block: tuple
) -> Histograms:
    """Build a block's histogram for each tree of its training set.

    The axes are statistic (count, signed, unsigned), node and cell.
    """
    (set_id, bins, *_), histograms = block, {}
    for key, (tree, nodes, features, widths) in wanted.items():
        if key[0] != set_id:
            continue
        bundles = _bundle_features(dict(zip(features.tolist(), widths.tolist())))
        columns = [_encode_joint_bins(bins, bundle) for bundle in bundles]
        *offsets, n_cells = np.cumsum(
            [0, *[math.prod(bundle.values()) for bundle in bundles]]
        )
        sums = np.zeros((3, len(nodes) * n_cells), np.int64)
        for rows, leaf_positions in _iter_leaf_rows(tree, nodes, bins):
            packed = np.zeros(sums.shape[1], complex)
            row_stats = amounts(key, block, rows)
            row_offsets = np.multiply(
                leaf_positions,
                n_cells,
                dtype=np.min_scalar_type(len(packed)),
                casting="unsafe",
            )
            for column, offset in zip(columns, offsets):
                np.add.at(
                    packed[offset:],
                    (row_offsets + take_unchecked(column, rows)).astype(np.intp),
                    row_stats,
                )
            counts_and_unsigned = packed.imag.astype(np.int64)
            sums[0] += counts_and_unsigned & (2**_COUNT_BITS - 1)
            sums[1] += packed.real.astype(np.int64)
            sums[2] += counts_and_unsigned >> _COUNT_BITS
        joint_histograms = np.split(
            sums.reshape(3, len(nodes), -1), offsets[1:], axis=-1
        )
        by_feature = dict(
            item
            for pair in zip(bundles, joint_histograms)
            for item in _unbundle_histograms(*pair)
        )
        histograms[key] = np.concatenate(
            [by_feature[feature] for feature in features], axis=-1
        )
    return histograms


def _iter_leaf_rows(
    tree: np.ndarray, nodes: np.ndarray, bins: np.ndarray
) -> Iterator[tuple]:
    """Yield the rows in the given leaves and their leaf positions in `nodes`, in batches that sum exactly."""
    if len(tree) == 1:
        yield from ((batch, 0) for batch in row_slices(bins.shape[1]))
        return
    codes = np.zeros(len(tree), np.intp)
    codes[nodes] = 1 + np.arange(len(nodes))
    leaf_codes = _find_leaf_codes(tree, bins, codes)
    row_idx = np.flatnonzero(leaf_codes > 0)
    for batch in row_slices(len(row_idx)):
        yield row_idx[batch], take_unchecked(leaf_codes, row_idx[batch]) - 1


def _bundle_features(widths: Mapping[int, int]) -> list[dict[int, int]]:
    """Group features into {feature: width} bundles, so those with few bins share a byte and one aggregation."""
    bundles = []
    for feature in sorted(widths, key=widths.get, reverse=True):
        candidates = [
            bundle
            for bundle in bundles
            if math.prod(bundle.values()) * widths[feature] <= _BYTE_VALUES
        ]
        if candidates:
            candidates[0][feature] = widths[feature]
        else:
            bundles.append({feature: widths[feature]})
    return bundles


def _encode_joint_bins(bins: np.ndarray, bundle: Mapping[int, int]) -> np.ndarray:
    """Encode each row's bins for a bundle as one mixed-radix integer."""
    first, *others = bundle
    joint_bins = bins[first]
    for feature in others:
        joint_bins = joint_bins * bundle[feature] + bins[feature]
    return joint_bins


def _unbundle_histograms(
    bundle: Mapping[int, int], histogram: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each feature and its marginal histogram from the bundle's joint histogram."""
    *leading, last = bundle
    for feature in leading:
        histogram = histogram.reshape(*histogram.shape[:2], bundle[feature], -1)
        yield feature, histogram.sum(axis=3)
        histogram = histogram.sum(axis=2)
    yield last, histogram

"""Feature binning for tree models, which replaces each training value with its bin index."""

# Annotations are serialized with tasks. Defer their evaluation so that Python workers don't import pandas.
from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.vectors import feature_array
from ebbwatch.models.blocks import to_numpy_blocks
from ebbwatch.models.ensemble import LEAF, TreeEnsemble
from ebbwatch.operators.quantiles import compute_fine_buckets
from ebbwatch.schema import KEY, LABEL

# Maximum number of bins per feature, excluding bin 0, which is reserved for nulls.
MAX_BINS_SETTING = "spark.ebbwatch.maxBins"
DEFAULT_MAX_BINS = 255

# Target rows per training set partition (about 7 MB after binning). Once there is one partition
# per core, partitions grow to several times this size before more are added.
PARTITION_ROWS_SETTING = "spark.ebbwatch.trainingRowsPerPartition"
DEFAULT_PARTITION_ROWS = 2**18
_MAX_PARTITION_GROWTH = 8

# Binning shrinks rows to about an eighth of their size, so this many blocks are merged into one.
_BLOCKS_PER_MERGE = 8

_TRAINING_SET_COLUMN = "_training_set"


@dataclass(frozen=True)
class Bins:
    """The minimum value and upper edge of each bin in one training set, concatenated across features."""

    widths: np.ndarray
    lows: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, buckets: Sequence[pd.DataFrame | None], max_bins: int) -> "Bins":
        """Build bins from each feature's sorted value buckets, where None denotes an all-null feature."""
        lows, edges = zip(
            *[
                _compute_bin_bounds(feature_buckets, max_bins)
                for feature_buckets in buckets
            ]
        )
        return cls(
            np.array([len(feature_lows) for feature_lows in lows]),
            np.concatenate(lows),
            np.concatenate(edges),
        )

    def places(self, features: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Convert (feature, bin) pairs to flat indices into `lows` and `edges`."""
        return (self.widths.cumsum() - self.widths)[features] + bins

    def numbers(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value in a features-by-rows matrix."""
        edges = np.split(self.edges, self.widths.cumsum()[:-1])
        indices = 1 + np.stack(
            [
                np.searchsorted(feature_edges[1:], row)
                for feature_edges, row in zip(edges, values)
            ]
        )
        return np.where(np.isnan(values), 0, indices).astype(
            np.min_scalar_type(self.widths.max() - 1)
        )


@dataclass(frozen=True)
class BinnedRows:
    """One or more binned training sets, cached on the executors in separate partitions.

    Each element of `blocks` is (set id, features-by-rows bin indices, labels, hashed keys). When used
    as a context manager, it unpersists the blocks on exit.
    """

    spark: SparkSession
    blocks: RDD
    features: Sequence[str]
    bins: dict[int, Bins]
    class_counts: dict[int, tuple[int, int]]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        sets: str | None = None,
        compact: bool = False,
    ) -> "BinnedRows":
        """Bin the rows. `sets` names the training set id column; if omitted, all rows form one set.

        With `compact`, partitions are filled to their maximum size instead of spreading rows across all
        cores. This suits hyperparameter searches, which run enough fits to keep the cores busy.
        """
        spark = df.sparkSession
        # Keep 53 bits of the hash, since it is sent to the tasks as a double and must stay exact.
        hashed_key = F.shiftrightunsigned(F.xxhash64(KEY), 11).alias(KEY)
        df = df.select(
            (F.col(sets) if sets else F.lit(0)).alias(_TRAINING_SET_COLUMN),
            LABEL,
            hashed_key,
            *features,
        )
        class_counts, bins = _compute_counts_and_bins(df, features)
        matrices = to_numpy_blocks(
            _repartition_by_training_set(df, class_counts, compact), df.columns
        )
        blocks = matrices.mapPartitions(partial(_merge_binned_blocks, bins))
        return cls(
            spark,
            blocks.persist(StorageLevel.MEMORY_AND_DISK),
            features,
            bins,
            class_counts,
        )

    def __enter__(self) -> "BinnedRows":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.unpersist()

    def to_ensemble(self, set_id: int, trees: Iterable[np.ndarray]) -> TreeEnsemble:
        """Build an ensemble from fitted trees, converting split thresholds from bin indices to feature values."""
        converted_trees = [tree.copy() for tree in trees]
        bins = self.bins[set_id]
        for tree in converted_trees:
            is_split = tree["feature"] != LEAF
            edge_indices = bins.places(
                tree["feature"][is_split], tree["threshold"][is_split].astype(int)
            )
            tree["threshold"][is_split] = bins.edges[edge_indices]
        return TreeEnsemble(self.features, converted_trees)


def _compute_counts_and_bins(
    df: DataFrame, features: Sequence[str]
) -> tuple[dict, dict]:
    """Compute the (total, positive) row counts and the bins for each training set."""
    max_bins = int(df.sparkSession.conf.get(MAX_BINS_SETTING, str(DEFAULT_MAX_BINS)))
    exploded = F.posexplode(feature_array([*features, LABEL])).alias(
        "position", "value"
    )
    buckets = compute_fine_buckets(
        df.select(_TRAINING_SET_COLUMN, exploded).where("value is not null"),
        [_TRAINING_SET_COLUMN, "position"],
        max_bins,
    )
    if not buckets:
        raise ValueError("there are no rows to train on")

    class_counts, bins = {}, {}
    for set_id in sorted({int(set_id) for set_id, _ in buckets}):
        label_buckets = buckets[set_id, len(features)]
        class_counts[set_id] = int(label_buckets.n.sum()), int(
            label_buckets.n[label_buckets.low == 1].sum()
        )
        bins[set_id] = Bins.of(
            [buckets.get((set_id, position)) for position in range(len(features))],
            max_bins,
        )
    return class_counts, bins


def _compute_bin_bounds(
    buckets: pd.DataFrame | None, max_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one feature's bin bounds. Edges are midpoints between values, so splits are robust to rounding."""
    if buckets is None:
        return np.array([np.nan]), np.array([np.nan])
    counts, lows, highs = (
        buckets[column].to_numpy() for column in ("n", "low", "high")
    )
    ends = _select_bin_ends(counts, lows[1:] / 2 - highs[:-1] / 2, max_bins)
    left_max, right_min = highs[ends], lows[ends + 1]
    midpoints = left_max / 2 + right_min / 2
    edges = np.where(midpoints < right_min, midpoints, left_max)
    return np.r_[np.nan, lows[0], right_min], np.r_[np.nan, edges, np.finfo(float).max]


def _select_bin_ends(counts: np.ndarray, gaps: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the indices of the buckets followed by a bin edge, using one bin per bucket if `max_bins` allows.

    Otherwise, place edges on both sides of frequent values and at the widest gaps, to isolate outliers and
    rare values next to a frequent one. The remaining values are split into equal-frequency bins.
    """
    if len(counts) <= max_bins:
        return np.arange(len(gaps))
    top_buckets = np.argsort(-counts, kind="stable")[: max_bins // 4]
    frequent = top_buckets[counts[top_buckets] * max_bins >= counts.sum()]
    fixed_ends = np.unique(
        np.r_[
            frequent - 1, frequent, np.argsort(-gaps, kind="stable")[: max_bins // 16]
        ]
    )
    cumulative_counts = np.where(
        np.isin(np.arange(len(counts)), frequent), 0, counts
    ).cumsum()
    n_quantiles = max_bins - len(fixed_ends)
    quantile_ends = np.searchsorted(
        cumulative_counts,
        cumulative_counts[-1] * np.arange(1, n_quantiles) / n_quantiles,
    )
    return np.intersect1d(np.r_[fixed_ends, quantile_ends], np.arange(len(gaps)))


def _repartition_by_training_set(
    df: DataFrame, class_counts: dict[int, tuple[int, int]], compact: bool
) -> DataFrame:
    partition_rows = int(
        df.sparkSession.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS))
    )
    cores = 1 if compact else df.sparkSession.sparkContext.defaultParallelism
    target_counts = [n_rows / partition_rows for n_rows, _ in class_counts.values()]
    partition_counts = [
        math.ceil(max(min(target, cores), target / _MAX_PARTITION_GROWTH))
        for target in target_counts
    ]
    partition_ids = [
        F.when(
            F.col(_TRAINING_SET_COLUMN) == set_id,
            end - n_partitions + F.col(KEY) % n_partitions,
        )
        for set_id, n_partitions, end in zip(
            class_counts, partition_counts, accumulate(partition_counts)
        )
    ]
    return df.repartitionById(
        sum(partition_counts), F.coalesce(*partition_ids).cast("int")
    )


def _merge_binned_blocks(
    bins: dict[int, Bins], matrices: Iterable[np.ndarray]
) -> Iterator[tuple]:
    blocks = map(partial(_bin_matrix, bins), matrices)
    while batch := list(islice(blocks, _BLOCKS_PER_MERGE)):
        set_ids, *fields = zip(*batch)
        yield set_ids[0], *[np.concatenate(field, axis=-1) for field in fields]


def _bin_matrix(bins: dict[int, Bins], matrix: np.ndarray) -> tuple:
    set_id = int(matrix[0, 0])
    return (
        set_id,
        bins[set_id].numbers(matrix[3:]),
        matrix[1] == 1,
        matrix[2].astype(np.uint64),
    )

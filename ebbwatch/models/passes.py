"""Task-local and distributed training passes over binned rows for tree models.

A model accesses its rows only through `total`, which aggregates per-block histograms, and `update`,
which transforms every block. With multiple partitions, each `total` is a Spark aggregation.
A training set that fits in one partition needs no distributed aggregation, so the same training
code runs inside a task, and Spark trains the sets and models in parallel. Both modes produce
identical trees.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from functools import partial, reduce
from typing import Protocol

import numpy as np
from pyspark import RDD, StorageLevel

from ebbwatch.models.binning import BinnedRows
from ebbwatch.models.blocks import FAN_IN, take_unchecked, row_slices
from ebbwatch.sources.scratch import get_checkpoint_dir

# (training set ID, model or tree ID)
FitKey = tuple[int, int]
Histograms = dict[FitKey, np.ndarray]

# Computes the packed statistics of selected rows of a block, for the tree with the given key.
StatsFunction = Callable[[FitKey, tuple, np.ndarray | slice], np.ndarray]

# Models share an aggregation as long as their histograms total at most this many cells (about 12 MB).
_CELLS_PER_PASS = 2**19

# A pass collects at most this many partial aggregates to the driver, regardless of partition count.
# If there are more, they are first merged on the executors, which requires a shuffle.
_MAX_COLLECTED = 4

# Losing an executor requires recomputing at most this many updates.
_UPDATES_PER_CHECKPOINT = 25

_TASKS_PER_CORE = 16


class TrainingRows(Protocol):
    """Common interface for task-local and distributed blocks of training rows."""

    def total(self, histogram_fn: Callable[[tuple], Histograms]) -> Histograms:
        """Apply `histogram_fn` to each block and sum the results by key."""

    def update(self, transform_fn: Callable[[tuple], tuple]) -> None:
        """Replace each block with the result of applying `transform_fn` to it."""

    def remembering(self, stats_fn: StatsFunction) -> StatsFunction:
        """Return `stats_fn`, memoized if block objects outlive a pass. Valid only until the next update."""


class PartitionRows:
    """The blocks of a single bounded-size partition, held in the task that reads it."""

    def __init__(self, blocks: Sequence[tuple]) -> None:
        self.blocks = blocks

    def total(self, histogram_fn: Callable[[tuple], Histograms]) -> Histograms:
        return reduce(_merge_histograms, map(histogram_fn, self.blocks))

    def update(self, transform_fn: Callable[[tuple], tuple]) -> None:
        self.blocks = [transform_fn(block) for block in self.blocks]

    def remembering(self, stats_fn: StatsFunction) -> StatsFunction:
        stats_cache = {}

        def get_cached_stats(
            key: FitKey, block: tuple, rows: np.ndarray | slice
        ) -> np.ndarray:
            if (key, id(block)) not in stats_cache:
                batches = row_slices(block[1].shape[1])
                stats_cache[key, id(block)] = np.concatenate(
                    [stats_fn(key, block, batch) for batch in batches]
                )
            return take_unchecked(stats_cache[key, id(block)], rows)

        return get_cached_stats


class ClusterRows:
    """The blocks of all partitions, as an RDD. Updates are cached and periodically checkpointed."""

    def __init__(self, blocks: RDD) -> None:
        self.blocks = blocks
        self._cached: list[RDD] = []
        self._n_updates = 0

    def total(self, histogram_fn: Callable[[tuple], Histograms]) -> Histograms:
        partials = self.blocks.map(histogram_fn).mapPartitions(_reduce_histograms)
        while partials.getNumPartitions() > _MAX_COLLECTED:
            keyed_rdd = partials.mapPartitionsWithIndex(
                lambda index, partition: ((index, sums) for sums in partition)
            )
            shuffled_rdd = keyed_rdd.partitionBy(
                math.ceil(partials.getNumPartitions() / FAN_IN)
            )
            partials = shuffled_rdd.values().mapPartitions(_reduce_histograms)
        (sums,) = _reduce_histograms(
            map(_decompress_histograms, partials.map(_compress_histograms).collect())
        )
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return sums

    def update(self, transform_fn: Callable[[tuple], tuple]) -> None:
        self.blocks = self.blocks.map(transform_fn).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._cached.append(self.blocks)
        self._n_updates += 1
        if self._n_updates % _UPDATES_PER_CHECKPOINT == 0:
            self.blocks.checkpoint()

    def remembering(self, stats_fn: StatsFunction) -> StatsFunction:
        return stats_fn

    def close(self) -> None:
        for blocks in self._cached:
            blocks.unpersist()


def train_all(
    binned: BinnedRows,
    train: Callable[[TrainingRows, list[FitKey]], dict],
    n_models: int,
    n_leaves: int,
) -> dict:
    """Run `train` for every training set and model, and merge the results. Trees have at most `n_leaves` leaves."""
    if binned.blocks.getNumPartitions() == len(binned.bins):
        return _train_in_parallel(binned, train, n_models)

    # Fail fast if no checkpoint directory is set, rather than after many passes.
    get_checkpoint_dir(binned.spark)
    n_cells = math.ceil(n_leaves / 4) * max(
        bins.widths.sum() for bins in binned.bins.values()
    )
    keys = [
        (set_id, model_id) for model_id in range(n_models) for set_id in binned.bins
    ]
    results = {}
    fits_per_pass = max(1, _CELLS_PER_PASS // n_cells)
    for start in range(0, len(keys), fits_per_pass):
        with closing(ClusterRows(binned.blocks)) as rows:
            results |= train(rows, keys[start : start + fits_per_pass])
    return results


def _train_in_parallel(
    binned: BinnedRows,
    train: Callable[[TrainingRows, list[FitKey]], dict],
    n_models: int,
) -> dict:
    def train_partition(model_ids: range, blocks: Iterable[tuple]) -> Iterator[tuple]:
        blocks = list(blocks)
        for model_id in model_ids:
            yield from train(PartitionRows(blocks), [(blocks[0][0], model_id)]).items()

    sc = binned.spark.sparkContext
    n_groups = min(
        n_models, math.ceil(_TASKS_PER_CORE * sc.defaultParallelism / len(binned.bins))
    )
    train_fns = [
        partial(train_partition, range(start, n_models, n_groups))
        for start in range(n_groups)
    ]
    return sc.union(
        [binned.blocks.mapPartitions(train_fn) for train_fn in train_fns]
    ).collectAsMap()


def _merge_histograms(first: Histograms, second: Histograms) -> Histograms:
    return first | {
        key: first[key] + sums if key in first else sums for key, sums in second.items()
    }


def _reduce_histograms(partials: Iterable[Histograms]) -> list[Histograms]:
    return [reduce(_merge_histograms, partials, {})]


def _compress_histograms(sums: Histograms) -> dict[FitKey, tuple]:
    """Compress histograms using zigzag encoding, byte shuffling and zlib run-length encoding.

    Most sums are small, so with the sign in the lowest bit, their high bytes form long runs of zeros.
    """
    compressed = {}
    for key, histogram in sums.items():
        zigzag = ((histogram << 1) ^ (histogram >> 63)).ravel()
        compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
        byte_planes = zigzag.view(np.uint8).reshape(-1, zigzag.itemsize).T.tobytes()
        compressed[key] = (
            histogram.shape,
            compressor.compress(byte_planes) + compressor.flush(),
        )
    return compressed


def _decompress_histograms(compressed: dict[FitKey, tuple]) -> Histograms:
    histograms = {}
    for key, (shape, payload) in compressed.items():
        byte_planes = np.frombuffer(zlib.decompress(payload), np.uint8).reshape(
            -1, math.prod(shape)
        )
        zigzag = np.stack(byte_planes, axis=1).view(np.int64).reshape(shape)
        histograms[key] = (zigzag >> 1) ^ -(zigzag & 1)
    return histograms

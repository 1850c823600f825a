"""Exact quantiles without sorting or shuffling the values.

The first scan builds a histogram with logarithmic buckets to locate each target rank. Later scans
subdivide only the target buckets, until each contains one distinct value. Each scan narrows the
search about a thousandfold. Only bucket aggregates are shuffled, whereas Spark's built-in
`percentile` collects all of a column's distinct values in a single task.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.sources.tables import create_local_table

# The range of doubles bounds the first scan's bucket count; typical columns use about a thousand.
_BUCKETS_PER_OCTAVE = 64
_OCTAVES_BELOW_ONE = 1100

# Bucket limit per refinement scan. The minimum number of sub-buckets per bucket takes precedence.
_BUCKET_BUDGET = 2**15
_MIN_SUB_BUCKETS = 16

_BUCKET_COLUMNS = ["coarse", "n", "low", "high"]


@dataclass(frozen=True)
class ValueSummary:
    """Mean, sum of squared deviations and sorted histogram buckets (`n`, `low`, `high`) of a series."""

    mean: float
    squares: float
    buckets: pd.DataFrame

    @property
    def n(self) -> int:
        """The number of values."""
        return int(self.buckets.n.sum())

    @property
    def extremes(self) -> tuple[float, float]:
        """The minimum and maximum values."""
        return self.buckets.low.iloc[0], self.buckets.high.iloc[-1]

    @property
    def std(self) -> float | None:
        """The sample standard deviation, or None if there are fewer than two values."""
        return math.sqrt(self.squares / (self.n - 1)) if self.n > 1 else None

    def around(self, probabilities: Sequence[float]) -> pd.DataFrame:
        """Return the buckets of the two values that bracket each quantile, in request order."""
        positions = np.array(probabilities) * (self.n - 1)
        ranks = np.column_stack([np.floor(positions), np.ceil(positions)]).ravel()
        return self.buckets.iloc[
            self.buckets.n.to_numpy().cumsum().searchsorted(ranks, side="right")
        ]

    def quantile(self, share: float) -> float:
        """Interpolate linearly at share * (n - 1). `share` must have been passed to `summarise_values`."""
        lower, upper = self.around([share]).high
        return lower + share * (self.n - 1) % 1 * (upper - lower)

    def band_starts(self, n_bands: int) -> list[float]:
        """Return the lower bound of each quantile band after the first, assigning ties by midrank.

        The summary must have been computed for the quantiles 1 / n_bands, 2 / n_bands and so on.
        """
        counts = self.buckets.n.to_numpy()
        lower_bounds = []
        cumulative_counts = counts.cumsum()
        for band in range(1, n_bands):
            idx = cumulative_counts.searchsorted(band * self.n // n_bands, side="right")
            value = float(self.buckets.high.iloc[idx])
            in_band = (
                n_bands * (2 * cumulative_counts[idx] - counts[idx])
                >= 2 * band * self.n
            )
            lower_bounds.append(value if in_band else math.nextafter(value, math.inf))
        return lower_bounds


def summarise_values(
    values: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> dict[tuple, ValueSummary]:
    """Summarise the `value` column per series, resolving the given quantiles exactly.

    Values must be finite. The `by` columns identify each series and must have low cardinality,
    such as column names, cohorts or models.
    """
    return _refine_buckets(
        values, by, lambda summary: summary.around(probabilities).drop_duplicates()
    )


def compute_fine_buckets(
    values: DataFrame, by: Sequence[str], n_bins: int
) -> dict[tuple, pd.DataFrame]:
    """Compute sorted buckets (`n`, `low`, `high`) per series, fine enough to merge into `n_bins` bins.

    Each bucket contains one distinct value or at most half the rows of an equal-frequency bin.
    With at most `n_bins` distinct values, each value gets its own bucket.
    """

    def select_buckets(summary: ValueSummary) -> pd.DataFrame:
        buckets = summary.buckets
        return (
            buckets
            if len(buckets) <= n_bins
            else buckets[2 * n_bins * buckets.n > summary.n]
        )

    return {
        key: summary.buckets
        for key, summary in _refine_buckets(values, by, select_buckets).items()
    }


def _refine_buckets(
    values: DataFrame,
    by: Sequence[str],
    select_buckets: Callable[[ValueSummary], pd.DataFrame],
) -> dict[tuple, ValueSummary]:
    """Subdivide the buckets returned by `select_buckets` until each contains one distinct value."""
    magnitude = f"(log2(abs(value)) + {_OCTAVES_BELOW_ONE}) * {_BUCKETS_PER_OCTAVE}"
    bucket_id = F.expr(f"coalesce(floor(sign(value) * {magnitude}), 0)")
    # Adding zero normalises -0.0 to 0.0, so bucket bounds do not depend on row order.
    bucketed_df = values.select(
        *by, (F.col("value") + 0.0).alias("value"), bucket_id.alias("coarse")
    )
    moments = F.avg("value").alias("centre"), F.var_pop("value").alias("variance")
    summaries = {
        key: _combine_bucket_stats(stats)
        for key, stats in _aggregate_buckets(bucketed_df, by, [], *moments).items()
    }
    while True:
        pending_buckets = {}
        for key, summary in summaries.items():
            candidates = select_buckets(summary)
            pending_buckets[key] = candidates[candidates.low < candidates.high]
        if all(buckets.empty for buckets in pending_buckets.values()):
            return summaries
        for key, sub_buckets in _subdivide_buckets(
            bucketed_df, by, pending_buckets
        ).items():
            summary = summaries[key]
            refined_buckets = pd.concat(
                [summary.buckets.drop(pending_buckets[key].index), sub_buckets]
            )
            summaries[key] = ValueSummary(
                summary.mean, summary.squares, _sort_buckets(refined_buckets)
            )


def _aggregate_buckets(
    bucketed_df: DataFrame,
    by: Sequence[str],
    extra_keys: Sequence[Column],
    *extra_aggs: Column,
) -> dict[tuple, pd.DataFrame]:
    base_aggs = (
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    stats = (
        bucketed_df.groupBy(*by, "coarse", *extra_keys)
        .agg(*base_aggs, *extra_aggs)
        .toArrow()
        .to_pandas()
    )
    return dict(iter(stats.groupby(list(by))))


def _subdivide_buckets(
    bucketed_df: DataFrame,
    by: Sequence[str],
    pending_buckets: dict[tuple, pd.DataFrame],
) -> dict[tuple, pd.DataFrame]:
    """Split each pending bucket into equal-width sub-buckets, or by distinct value if small enough."""
    rows = [
        (*key, *row)
        for key, buckets in pending_buckets.items()
        for row in buckets.itertuples(index=False)
    ]
    key_ddl = bucketed_df.select(*by, "coarse").schema.toDDL()
    bounds_df = create_local_table(
        bucketed_df.sparkSession,
        rows,
        f"{key_ddl}, size bigint, start double, stop double",
    )
    n_sub_buckets = max(_MIN_SUB_BUCKETS, _BUCKET_BUDGET // len(rows))
    sub_bucket = F.expr(
        f"if(size <= {n_sub_buckets}, value, floor((value - start) / (stop - start) * {n_sub_buckets}))"
    )
    # This filter is implied by the join, but discards most values at a fraction of its cost.
    candidates_df = bucketed_df.where(
        f"coarse in ({', '.join({str(row[len(by)]) for row in rows})})"
    )
    matched_df = candidates_df.join(F.broadcast(bounds_df), [*by, "coarse"]).where(
        "value between start and stop"
    )
    return _aggregate_buckets(matched_df, by, [F.col("start"), sub_bucket])


def _combine_bucket_stats(buckets: pd.DataFrame) -> ValueSummary:
    if not np.isfinite(buckets[["low", "high"]]).all(axis=None):
        raise ValueError("quantiles need finite values")
    is_constant = buckets.low == buckets.high
    means = buckets.centre.mask(is_constant, buckets.low)
    variances = buckets.variance.mask(is_constant, 0.0)
    mean = math.fsum(buckets.n / buckets.n.sum() * means)
    return ValueSummary(
        mean,
        math.fsum(buckets.n * (variances + (means - mean) ** 2)),
        _sort_buckets(buckets),
    )


def _sort_buckets(buckets: pd.DataFrame) -> pd.DataFrame:
    return buckets[_BUCKET_COLUMNS].sort_values("low", ignore_index=True)

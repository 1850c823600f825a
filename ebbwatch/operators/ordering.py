"""Running totals and ranks that scale to large or skewed groups.

A plain window processes each group in a single task. Here the sort order is partitioned into slices,
a window runs within each slice, and each slice is offset by the totals of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbwatch.sources.scratch import materialize

_SLICE = "_slice"
_GROUP = "_group"
_WHOLE = "_whole"


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Add `<name>_before` and `<name>_total` columns for each measure.

    `<name>_before` sums the preceding rows in the group and `<name>_total` sums the entire group.
    `order_by` must be unique within a group.

    By default, slices come from range partitioning, checkpointed because its boundaries are sampled.
    With only a few groups, callers can skip that step by passing `slices`, an evenly distributed
    expression that is non-decreasing along `order_by`. The input is then read twice.
    """
    if not by:
        totals_df = with_running_totals(
            df.withColumn(_WHOLE, F.lit(0)), order_by, measures, [_WHOLE], slices
        )
        return totals_df.drop(_WHOLE)
    if slices is None:
        sliced_df = materialize(
            df.repartitionByRange(*by, *order_by).withColumn(
                _SLICE, F.spark_partition_id()
            )
        )
        n_slices = sliced_df.rdd.getNumPartitions()
        if n_slices <= 1:
            return _with_slice_totals(sliced_df, order_by, measures, by).drop(_SLICE)
        # Hash partitioning would assign several slices to one task and leave other tasks idle.
        partitioned_df = sliced_df.repartitionById(n_slices, _SLICE)
    else:
        sliced_df = partitioned_df = df.withColumn(_SLICE, slices)

    offsets_df = _compute_slice_offsets(sliced_df, measures, by)
    adjusted_cols = {}
    for name in measures:
        adjusted_cols[f"{name}_before"] = F.col(f"{name}_before") + F.zeroifnull(
            f"_earlier_{name}"
        )
        adjusted_cols[f"{name}_total"] = F.coalesce(f"_all_{name}", f"{name}_total")
    return (
        _with_slice_totals(partitioned_df, order_by, measures, by)
        .withColumn(_GROUP, F.struct(*by))
        .join(F.broadcast(offsets_df), [_GROUP, _SLICE], "left")
        .withColumns(adjusted_cols)
        .drop(*offsets_df.columns)
    )


def with_rank(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    first: int = 1,
    slices: Column | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each group, in sort order and starting at `first`."""
    counted_df = with_running_totals(df, order_by, {"_rows": F.lit(1)}, by, slices)
    ranked_df = counted_df.withColumn(rank_col, F.col("_rows_before") + first)
    return ranked_df.drop("_rows_before", "_rows_total")


def sorted_with_rank(
    df: DataFrame, rank_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort globally and add a 1-based rank with one shuffle. The result is cheap to reuse."""
    sliced_df = df.orderBy(*order_by).withColumns(
        {_SLICE: F.spark_partition_id(), rank_col: F.monotonically_increasing_id()}
    )
    sliced_df = materialize(sliced_df)
    rows_before = F.sum("n").over(Window.orderBy(_SLICE)) - F.col("n")
    offsets_df = (
        sliced_df.groupBy(_SLICE)
        .agg(F.count("*").alias("n"), F.min(rank_col).alias("first"))
        .select(_SLICE, (rows_before + 1 - F.col("first")).alias("_shift"))
    )
    ranked_df = sliced_df.join(F.broadcast(offsets_df), _SLICE).withColumn(
        rank_col, F.col(rank_col) + F.col("_shift")
    )
    return ranked_df.drop(*offsets_df.columns)


def top_n_rows(
    df: DataFrame, order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows in sort order, with a 1-based rank in `rank_col`."""
    entry = F.struct(
        F.struct(*order_by).alias("place"), F.struct(*df.columns).alias("record")
    )
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries"))
        .select((F.col("pos") + 1).alias(rank_col), "col.record.*")
    )


def row_at(df: DataFrame, order_by: Sequence[str], position: int) -> DataFrame:
    """Return the row at a 1-based position, or an empty DataFrame if there are too few rows."""
    ranked_df = top_n_rows(df, order_by, position, "_position")
    return ranked_df.filter(F.col("_position") == position).drop("_position")


def _with_slice_totals(
    sliced_df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    by: Sequence[str],
) -> DataFrame:
    preceding_frame, full_frame = _window_frames(
        Window.partitionBy(_SLICE, *by).orderBy(*order_by)
    )
    totals = {}
    for name, measure in measures.items():
        totals[f"{name}_before"] = F.coalesce(
            F.sum(measure).over(preceding_frame), F.lit(0)
        )
        totals[f"{name}_total"] = F.sum(measure).over(full_frame)
    return sliced_df.withColumns(totals)


def _compute_slice_offsets(
    sliced_df: DataFrame, measures: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Compute preceding-slice and overall totals for groups that span multiple slices.

    Only the first and last group in a range partition can span slices, so the result grows with the
    number of slices, not groups. Group keys are packed into a struct to make the join null-safe.
    """
    preceding_frame, full_frame = _window_frames(
        Window.partitionBy(_GROUP).orderBy(_SLICE)
    )
    return (
        sliced_df.groupBy(F.struct(*by).alias(_GROUP), _SLICE)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            _GROUP,
            _SLICE,
            F.count("*").over(full_frame).alias("_n_slices"),
            *[
                F.sum(name).over(preceding_frame).alias(f"_earlier_{name}")
                for name in measures
            ],
            *[F.sum(name).over(full_frame).alias(f"_all_{name}") for name in measures],
        )
        .filter(F.col("_n_slices") > 1)
    )


def _window_frames(window: WindowSpec) -> tuple[WindowSpec, WindowSpec]:
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    return window.rowsBetween(first, -1), window.rowsBetween(first, last)

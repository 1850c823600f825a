"""Data drift metrics comparing incoming customer records with the training snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.ordering import with_running_totals
from ebbwatch.operators.reshaping import union_with_source, fill_missing_keys
from ebbwatch.sources.scratch import materialize

_SIDES = ("train", "feed")


def attribute_drift(
    train_df: DataFrame,
    feed_df: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> DataFrame:
    """Compute an exact distribution distance from 0 to 1 per attribute, ignoring nulls.

    Uses the Kolmogorov-Smirnov distance for numeric attributes and the total variation distance for
    categorical ones. The distance is null if either dataset has no non-null values.
    """
    columns = [*numeric_columns, *categorical_columns]
    combined_df = union_with_source(
        "side", {"train": train_df.select(columns), "feed": feed_df.select(columns)}
    )
    attribute_structs = [
        F.struct(
            F.lit(column).alias("attribute"),
            (F.col(column) if column in numeric_columns else F.lit(None))
            .cast("double")
            .alias("number"),
            (F.lit(None) if column in numeric_columns else F.col(column))
            .cast("string")
            .alias("level"),
        )
        for column in columns
    ]
    counts_df = materialize(
        combined_df.select("side", F.inline(F.array(*attribute_structs)))
        .filter("number is not null or level is not null")
        .groupBy("attribute", "number", "level")
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in _SIDES])
    )
    is_numeric = F.col("number").isNotNull()
    drift_df = _ks_distances(counts_df.filter(is_numeric)).union(
        _total_variation_distances(counts_df.filter(~is_numeric))
    )
    return fill_missing_keys(
        drift_df, "attribute", columns, zeros=["n_train", "n_feed"]
    )


def _ks_distances(counts_df: DataFrame) -> DataFrame:
    cumulative_df = with_running_totals(
        counts_df, ["number"], {side: F.col(side) for side in _SIDES}, ["attribute"]
    )
    train_cdf, feed_cdf = (
        F.expr(f"try_divide({side}_before + {side}, {side}_total)") for side in _SIDES
    )
    return _summarise(cumulative_df, F.max(F.abs(train_cdf - feed_cdf)))


def _total_variation_distances(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy("attribute").agg(
        *[F.sum(side).alias(f"{side}_total") for side in _SIDES]
    )
    train_pmf, feed_pmf = (F.try_divide(side, f"{side}_total") for side in _SIDES)
    return _summarise(
        counts_df.join(F.broadcast(totals_df), "attribute"),
        F.sum(F.abs(train_pmf - feed_pmf)) / 2,
    )


def _summarise(counts_df: DataFrame, distance: Column) -> DataFrame:
    sample_sizes = [F.sum(side).alias(f"n_{side}") for side in _SIDES]
    return counts_df.groupBy("attribute").agg(*sample_sizes, distance.alias("distance"))

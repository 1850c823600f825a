"""Null injection and missing value imputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import indicator
from ebbwatch.functions.draws import normal_draw, uniform_draw
from ebbwatch.schema import KEY


def inject_random_nulls(
    df: DataFrame, null_fractions: Mapping[str, float]
) -> DataFrame:
    """Deterministically set a fraction of each given column to null; `n_blanked` counts new nulls per row."""
    masked_columns = {
        column: F.when(uniform_draw(KEY, column) >= fraction, F.col(column))
        for column, fraction in null_fractions.items()
    }
    return df.withColumns(
        {**masked_columns, "n_blanked": _count_null_changes(masked_columns)}
    )


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column, ignoring nulls."""
    return dict(zip(columns, df.agg(*map(F.avg, columns)).first())) if columns else {}


def impute_missing(
    df: DataFrame,
    with_mean: Sequence[str] = (),
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Impute nulls with the column mean or a constant; `n_imputed` counts imputed values per row."""
    means = column_means(df, with_mean)
    fill_values = {column: F.lit(mean).cast("double") for column, mean in means.items()}
    fill_values |= {column: F.lit(value) for column, value in (constants or {}).items()}
    imputed_columns = {
        column: F.coalesce(column, fill_value)
        for column, fill_value in fill_values.items()
    }
    return df.withColumns(
        {**imputed_columns, "n_imputed": _count_null_changes(imputed_columns)}
    )


def impute_around_mean(df: DataFrame, column: str, stddev: float) -> DataFrame:
    """Impute nulls with the mean plus deterministic Gaussian noise to avoid a spike at the mean.

    Samples are cast to the column's type, so they are truncated toward zero for integer columns.
    """
    mean = F.lit(column_means(df, [column])[column]).cast("double")
    sample = mean + stddev * normal_draw(KEY, f"fill|{column}")
    return df.withColumn(
        column, F.coalesce(column, sample.cast(df.schema[column].dataType))
    )


def _count_null_changes(replacements: Mapping[str, Column]) -> Column:
    changes = [
        F.isnull(column) != F.isnull(value) for column, value in replacements.items()
    ]
    return sum(map(indicator, changes), F.lit(0))

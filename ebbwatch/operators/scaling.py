"""Mean imputation and standardisation of numeric features using training set statistics."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import double_literal, quoted
from ebbwatch.operators.profiling import numeric_columns
from ebbwatch.sources.tables import create_local_table


class FeatureStats(NamedTuple):
    """A feature's null count, mean and population std. The last two are None without non-null values."""

    n_null: int
    mean: float | None
    std: float | None


@dataclass(frozen=True)
class Scaler:
    """Standardises features using the population standard deviation and ignores nulls.

    Spark ML's StandardScaler does neither.
    """

    stats: dict[str, FeatureStats]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str] | None = None) -> "Scaler":
        """Compute statistics for the given columns (default: all numeric) in one aggregation."""
        columns = numeric_columns(train_df) if columns is None else columns
        features_df = train_df.selectExpr(
            *[f"cast({quoted(column)} as double)" for column in columns]
        )
        stats_df = (
            features_df.unpivot([], None, "feature", "value")
            .groupBy("feature")
            .agg(
                F.expr("count_if(value is null) as n_null"),
                F.expr("if(min(value) = max(value), min(value), avg(value)) as mean"),
                F.expr("if(min(value) = max(value), 0, stddev_pop(value)) as std"),
            )
        )
        stats = cls.from_table(stats_df).stats
        return cls(
            {
                column: stats.get(column, FeatureStats(0, None, None))
                for column in columns
            }
        )

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> "Scaler":
        """Restore a scaler from the output of `to_table`."""
        rows = stats_df.select("feature", *FeatureStats._fields).collect()
        return cls({feature: FeatureStats(*stats) for feature, *stats in rows})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        rows = [(feature, *stats) for feature, stats in self.stats.items()]
        return create_local_table(
            spark, rows, "feature string, n_null bigint, mean double, std double"
        )

    def rounded(self) -> "Scaler":
        """Return a copy with means and standard deviations rounded half-to-even to two decimals."""

        def round_stat(value: float | None) -> float | None:
            return None if value is None else round(value * 100) / 100

        return Scaler(
            {
                feature: FeatureStats(n_null, round_stat(mean), round_stat(std))
                for feature, (n_null, mean, std) in self.stats.items()
            }
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls with the training mean, or 0 if the feature had no non-null training values."""
        return df.withColumns(
            {feature: self._filled(feature) for feature in self.stats}
        )

    def scale(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        if_constant: float | None = 0.0,
    ) -> DataFrame:
        """Standardise values as (value - mean) / std, using `if_constant` when std is zero or None."""
        columns = self.stats if columns is None else columns
        return df.withColumns(
            {column: self._scaled(column, if_constant) for column in columns}
        )

    def _filled(self, feature: str) -> Column:
        mean = double_literal(self.stats[feature].mean or 0.0)
        return F.expr(f"coalesce(cast({quoted(feature)} as double), {mean})")

    def _scaled(self, feature: str, if_constant: float | None) -> Column:
        _, mean, std = self.stats[feature]
        if not std:
            return F.expr(double_literal(if_constant))
        return F.expr(
            f"({quoted(feature)} - {double_literal(mean)}) / {double_literal(std)}"
        )

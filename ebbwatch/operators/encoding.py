"""Label, one-hot, frequency and target encodings for string columns.

Fitted levels are stored in lookup tables and applied with joins, so cardinality is not limited.
Strings are matched exactly, and levels are ordered by code point.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import indicator
from ebbwatch.operators.lookup import Lookup, estimate_table_bytes
from ebbwatch.operators.ordering import with_rank
from ebbwatch.operators.reshaping import stack_columns
from ebbwatch.operators.splitting import N_FOLDS
from ebbwatch.schema import LABEL
from ebbwatch.sources.scratch import materialize

UNSEEN = -1


@dataclass(frozen=True)
class LabelEncoding:
    """A mapping from a column's distinct training values to zero-based indices."""

    codes: Lookup
    n_levels: int

    @classmethod
    def fit(cls, train_df: DataFrame, column: str) -> "LabelEncoding":
        """Fit a label encoding for one column."""
        return cls.fit_all(train_df, [column])[column]

    @classmethod
    def fit_all(
        cls, train_df: DataFrame, columns: Sequence[str]
    ) -> dict[str, "LabelEncoding"]:
        """Fit label encodings for several columns in one scan."""
        levels_df = stack_columns(
            train_df, columns, value="level", as_type="string"
        ).distinct()
        codes_df = materialize(
            with_rank(levels_df, "_code", ["level"], by=["column_name"], first=0)
        )
        stats = (
            codes_df.groupBy("column_name")
            .agg(F.count("*"), estimate_table_bytes("level", 1))
            .collect()
        )
        stats_by_column = {
            name: (n_levels, size_bytes) for name, n_levels, size_bytes in stats
        }

        def build_encoding(column: str) -> "LabelEncoding":
            n_levels, size_bytes = stats_by_column.get(column, (0, 0))
            column_codes_df = codes_df.filter(F.col("column_name") == column)
            lookup_df = column_codes_df.select(F.col("level").alias(column), "_code")
            return cls(Lookup(lookup_df, column, size_bytes), n_levels)

        return {column: build_encoding(column) for column in columns}

    @classmethod
    def from_levels(cls, levels_df: DataFrame, column: str) -> "LabelEncoding":
        """Restore an encoding from the DataFrame returned by `levels`."""
        n_levels, size_bytes = levels_df.agg(
            F.count("*"), estimate_table_bytes("level", 1)
        ).first()
        return cls(
            Lookup(levels_df.toDF(column, "_code"), column, size_bytes), n_levels
        )

    def levels(self) -> DataFrame:
        """Return the levels and their indices."""
        return self.codes.table.toDF("level", "position")

    def position_of(self, level: str) -> int | None:
        """Return the index of a level, or None if it was not seen in training."""
        row = self.levels().filter(F.col("level") == level).first()
        return None if row is None else row["position"]

    def encode(self, df: DataFrame, output: str) -> DataFrame:
        """Add the label-encoded column `output`; null and unseen values are encoded as -1."""
        joined_df = self.codes.attach(df)
        return joined_df.withColumn(output, F.coalesce("_code", F.lit(UNSEEN))).drop(
            "_code"
        )

    def one_hot(self, code_column: str, without: int | None = None) -> Column:
        """Return a one-hot array for a label-encoded column, optionally dropping the index `without`."""
        indices = F.sequence(F.lit(UNSEEN), F.lit(self.n_levels - 1))
        excluded_indices = [UNSEEN] if without is None else [UNSEEN, without]
        output_indices = F.array_except(indices, F.lit(excluded_indices))
        return F.transform(
            output_indices, lambda index: indicator(index == F.col(code_column))
        )


@dataclass(frozen=True)
class TargetEncoding:
    """A target encoding based on the training row and churn counts for each level of a column.

    `counts` also includes a row for null. It never matches in a join, but allows the totals to be
    recomputed from the table alone.
    """

    counts: Lookup
    n_rows: int
    n_leavers: int

    @classmethod
    def fit(cls, train_df: DataFrame, column: str) -> "TargetEncoding":
        """Fit the encoding by counting training rows and churners per level."""
        return cls.from_counts(
            materialize(count_outcomes_by_level(train_df, column)), column
        )

    @classmethod
    def from_counts(cls, counts_df: DataFrame, column: str) -> "TargetEncoding":
        """Build an encoding from a stored table with the given column, `level_rows` and `level_leavers`."""
        totals = [F.zeroifnull(F.sum(name)) for name in ("level_rows", "level_leavers")]
        n_rows, n_churners, size_bytes = counts_df.agg(
            *totals, estimate_table_bytes(column, 2)
        ).first()
        return cls(Lookup(counts_df, column, size_bytes), n_rows, n_churners)

    @property
    def table(self) -> DataFrame:
        """The fitted counts, in the schema expected by `from_counts`."""
        return self.counts.table

    def frequency(self) -> Column:
        """Return an expression for `encode`: the level's training row count, or 0 if null or unseen."""
        return F.zeroifnull("level_rows")

    def rate(self, trained_on: Column | bool = False) -> Column:
        """Return an expression for `encode`: the level's churn rate, falling back to the global rate.

        `trained_on` flags rows used in the fit; both rates are leave-one-out for those rows.
        """
        level_counts = self.frequency(), F.zeroifnull("level_leavers")
        return _churn_rate(
            level_counts, (F.lit(self.n_rows), F.lit(self.n_leavers)), trained_on
        )

    def encode(
        self, df: DataFrame, is_training_data: bool = False, **outputs: Column
    ) -> DataFrame:
        """Join the level counts once and add the named frequency and rate columns."""
        key_fraction = (
            F.col("level_rows") / max(1, self.n_rows) if is_training_data else None
        )
        return (
            self.counts.attach(df, key_fraction)
            .withColumns(outputs)
            .drop("level_rows", "level_leavers")
        )


def count_outcomes_by_level(customers_df: DataFrame, column: str) -> DataFrame:
    """Count rows and churners per level, including null. Also supports streaming DataFrames."""
    return customers_df.groupBy(column).agg(
        F.count("*").alias("level_rows"), F.sum(LABEL).alias("level_leavers")
    )


def encode_per_fold(
    customers_df: DataFrame, column: str, output: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Target-encode a column for each cross-validation round, using only that round's training rows.

    The input must have a `fold` column. Each customer appears once per `round_no`, with `held_out`
    true where `round_no` equals `fold`. All rounds share one aggregation and one lookup join.
    """
    folds = range(n_folds)
    row_counts_sql = ", ".join(f"count_if(fold != {fold})" for fold in folds)
    churn_counts_sql = ", ".join(
        f"count_if(fold != {fold} and {LABEL} = 1)" for fold in folds
    )
    counts_df = materialize(
        customers_df.groupBy(column).agg(
            F.expr(f"array({row_counts_sql}) as level_rows"),
            F.expr(f"array({churn_counts_sql}) as level_leavers"),
        )
    )
    totals = [
        F.array(*[F.zeroifnull(F.sum(F.col(name)[fold])) for fold in folds])
        for name in ("level_rows", "level_leavers")
    ]
    n_rows, n_churners, size_bytes = counts_df.agg(
        *totals, estimate_table_bytes(column, 2 * n_folds + 4)
    ).first()

    round_no = F.col("round_no")
    level_counts = [
        F.zeroifnull(F.col(name)[round_no]) for name in ("level_rows", "level_leavers")
    ]
    global_counts = F.lit(n_rows)[round_no], F.lit(n_churners)[round_no]
    return (
        Lookup(counts_df, column, size_bytes)
        .attach(customers_df)
        .withColumn("round_no", F.explode(F.lit(list(folds))))
        .withColumn("held_out", F.col("fold") == round_no)
        .withColumn(
            output, _churn_rate(level_counts, global_counts, ~F.col("held_out"))
        )
        .drop("level_rows", "level_leavers")
    )


def _churn_rate(
    level_counts: Sequence[Column],
    global_counts: Sequence[Column],
    trained_on: Column | bool,
) -> Column:
    """Compute the level's churn rate, falling back to the global rate."""
    excluded_rows = excluded_churners = 0
    if trained_on is not False:
        excluded_rows = indicator(F.lit(trained_on))
        excluded_churners = F.when(F.lit(trained_on), F.col(LABEL)).otherwise(0)

    def compute_rate(n_rows: Column, n_churners: Column) -> Column:
        return F.try_divide(n_churners - excluded_churners, n_rows - excluded_rows)

    return F.when(
        level_counts[0] > excluded_rows, compute_rate(*level_counts)
    ).otherwise(compute_rate(*global_counts))

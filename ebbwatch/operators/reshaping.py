"""Reshaping helpers for processing multiple columns or overlapping row groups in one scan."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import quoted
from ebbwatch.sources.tables import create_local_table


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    *,
    name: str = "column_name",
    value: str = "value",
    as_type: str = "double",
) -> DataFrame:
    """Unpivot the given columns into (column name, value) rows, dropping null values."""
    value_exprs = [
        f"cast({quoted(column)} as {as_type}) as {quoted(column)}" for column in columns
    ]
    id_aliases = {f"_kept_{column}": column for column in id_cols}
    id_exprs = [
        f"{quoted(column)} as {quoted(alias)}" for alias, column in id_aliases.items()
    ]
    return (
        df.selectExpr(*id_exprs, *value_exprs)
        .unpivot(list(id_aliases), None, name, value)
        .withColumnsRenamed(id_aliases)
        .filter(F.col(value).isNotNull())
    )


def explode_groups(df: DataFrame, name: str, groups: Mapping[str, Column]) -> DataFrame:
    """Repeat each row once for every named group whose condition it meets."""
    memberships = [F.when(condition, group) for group, condition in groups.items()]
    return df.withColumn(name, F.explode(F.array(*memberships))).filter(
        F.col(name).isNotNull()
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(name: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        [df.select(F.lit(source).alias(name), "*") for source, df in dfs.items()]
    )


def fill_missing_keys(
    summary_df: DataFrame, key_col: str, expected_keys: Sequence, zeros: Sequence[str]
) -> DataFrame:
    """Return a summary row for each expected key, filling nulls in the `zeros` columns with 0."""
    key_type = summary_df.schema[key_col].dataType.simpleString()
    keys_df = create_local_table(
        summary_df.sparkSession, zip(expected_keys), f"{key_col} {key_type}"
    )
    return keys_df.join(summary_df, key_col, "left").fillna(0, subset=list(zeros))

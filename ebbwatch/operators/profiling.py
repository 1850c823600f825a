"""Data profiling: column statistics, value frequencies and churn rates by feature level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StringType, StructField

from ebbwatch.functions.arithmetic import quoted
from ebbwatch.operators.distributions import QUARTILES, column_distribution
from ebbwatch.operators.ordering import with_running_totals, with_rank
from ebbwatch.operators.reshaping import stack_columns, fill_missing_keys
from ebbwatch.schema import LABEL
from ebbwatch.sources.tables import create_local_table

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def null_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null count and null rate of each given column."""
    null_counts = F.array(
        *[F.expr(f"count_if({quoted(column)} is null)") for column in columns]
    )
    return (
        df.agg(F.count("*").alias("n_rows"), null_counts.alias("nulls"))
        .select("n_rows", F.explode(F.map_from_arrays(F.lit(list(columns)), "nulls")))
        .selectExpr(
            "key as column_name",
            "value as n_null",
            "try_divide(value, n_rows) null_share",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and exact non-null, null and distinct counts in one scan.

    Values are unpivoted into one field per data type, so they are compared without casting to string.
    """
    dtypes = dict(df.dtypes)
    distinct_types = list(dict.fromkeys(dtypes.values()))

    def build_struct(position: int, column: str) -> str:
        value_exprs = [
            f"cast({quoted(column) if dtypes[column] == dtype else 'null'} as {dtype}) as slot_{i}"
            for i, dtype in enumerate(distinct_types)
        ]
        not_null_expr = f"{quoted(column)} is not null as filled"
        return (
            f"struct({position} as position, {not_null_expr}, {', '.join(value_exprs)})"
        )

    unpivoted_df = df.selectExpr(
        f"inline(array({', '.join(build_struct(*item) for item in enumerate(dtypes))}))"
    )
    counts_df = (
        unpivoted_df.groupBy(unpivoted_df.columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("filled"), F.col("count"))).alias("n_filled"),
            F.count_if("filled").alias("n_distinct"),
        )
    )
    schema_df = create_local_table(
        df.sparkSession,
        [(position, *column) for position, column in enumerate(dtypes.items())],
        "position int, column_name string, data_type string",
    )
    return (
        schema_df.join(counts_df, "position", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            "data_type",
            "n_rows",
            "n_filled",
            "n_rows - n_filled as n_null",
            "try_divide(n_rows - n_filled, n_rows) as null_share",
            "n_distinct",
        )
    )


def sketch_columns(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count and quartiles in one scan, without shuffling rows."""
    numeric_cols = numeric_columns(df)
    probabilities = ", ".join(map(str, QUARTILES.values()))

    def build_sketches(column: str) -> Column:
        name = quoted(column)
        # Hashing first makes the sketch accept doubles and count the empty string.
        hashed = f"if({name} is null, null, xxhash64({name}))"
        quartiles = (
            f"percentile_approx({name}, array({probabilities}), {_QUANTILE_ACCURACY})"
            if column in numeric_cols
            else "null"
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.expr(f"count({name}) as n_filled"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg({hashed}, {_SKETCH_BITS})) as n_distinct"
            ),
            F.expr(f"cast({quartiles} as array<double>) as quartiles"),
        )

    return (
        df.agg(F.array(*map(build_sketches, df.columns)).alias("columns"))
        .select(F.inline("columns"))
        .withColumns({name: F.get("quartiles", i) for i, name in enumerate(QUARTILES)})
        .drop("quartiles")
    )


def describe_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    summary_df = column_distribution(df, columns).summary
    return fill_missing_keys(summary_df, "column_name", columns, zeros=["n"])


def describe_text(df: DataFrame) -> DataFrame:
    """Compute each string column's count, distinct count and mode (the smallest value on ties)."""
    columns = text_columns(df)
    most_frequent = F.min(F.struct((-F.col("n")).alias("rarity"), "level"))
    summary_df = (
        level_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_distinct"),
            most_frequent["level"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )
    return fill_missing_keys(
        summary_df, "column_name", columns, zeros=["n", "n_distinct"]
    )


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value, cast to string, in each column."""
    levels_df = stack_columns(df, columns, value="level", as_type="string")
    return levels_df.groupBy("column_name", "level").agg(F.count("*").alias("n"))


def level_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's values with their count, relative frequency and rank by descending count."""
    counts_df = level_counts(df, columns)
    measures = {"n": F.col("n"), "levels": F.lit(1)}
    return with_running_totals(
        counts_df, [F.desc("n"), "level"], measures, ["column_name"]
    ).selectExpr(
        "column_name",
        "level",
        "n",
        "n / n_total as share",
        "levels_before + 1 as level_rank",
    )


def churn_by_level(customers_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute customer count, churner count and churn rate for each non-null value of each feature."""
    return (
        stack_columns(
            customers_df,
            features,
            [LABEL],
            name="feature",
            value="level",
            as_type="string",
        )
        .groupBy("feature", "level")
        .agg(
            F.count("*").alias("n"),
            F.sum(LABEL).alias("n_leavers"),
            F.avg(LABEL).alias("churn_rate"),
        )
    )


def rank_levels_by_size(customers_df: DataFrame, column: str) -> DataFrame:
    """Rank a column's non-null values by customer count, including the churn rate of each."""
    counts_df = (
        customers_df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n_customers"), F.avg(LABEL).alias("churn_rate"))
    )
    return with_rank(counts_df, "size_rank", [F.desc("n_customers"), column])


def transpose_head(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """Transpose the first `n` rows into one row per column, with its values as a string array."""
    cells = F.array(*map(_cast_to_string, df.schema)).alias("cells")
    head_df = df.orderBy(*order_by).limit(n)
    return (
        head_df.agg(
            F.sort_array(F.collect_list(F.struct(*order_by, cells))).alias("head")
        )
        .select(
            "head", F.posexplode(F.lit(df.columns)).alias("position", "column_name")
        )
        .selectExpr(
            "column_name",
            "position + 1 as column_position",
            "transform(head, record -> record.cells[position]) as cells",
        )
    )


def _cast_to_string(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, FractionalType):
        return F.when(
            value.isNotNull(), F.format_string("%.2f", F.round(value.cast("double"), 2))
        )
    return value.cast("string")

"""Helpers for reading the bank's Parquet tables and creating small DataFrames of fitted parameters."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.schema import TABLE_TYPES, to_ddl


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's Parquet path under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the schema declared for `table_name`."""
    return spark.read.schema(to_ddl(TABLE_TYPES[table_name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the bank's tables from `data_dir`."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with too few partitions so expensive per-row work uses every core.

    A DataFrame with at least `defaultParallelism` partitions is returned unchanged, which avoids
    shuffling large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame (coefficients, labels, settings) that needs no Spark task to read."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema), schema)

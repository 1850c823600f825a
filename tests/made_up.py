"""Synthetic test data. All customers, names and files are fictitious."""

import random
import shutil
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.schema import KEY, LABEL, TABLE_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_SURNAMES = [
    None,
    "",
    " ",
    "NA",
    "ash",
    "Ash ",
    " Ash",
    "Ash, Jr.",
    'Ash "the Elder"',
    "back\\slash",
    "Ren\u00e9",
    "Rene\u0301",
    "x" * 3000,
    "\uff21sh",
    "\U00020bb7",
]

VALID_CSV_LINE = "1,15,Ash,600,France,Male,40,3,10.50,1,1,0,999.99,1"


def make_arrow_table(table_name: str, records: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named bank table's schema, filling missing columns with null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(records), schema)


def make_dataframe(
    spark: SparkSession, table_name: str, records: Sequence[dict]
) -> DataFrame:
    """Build a DataFrame with the named bank table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, records))


def make_feature_dataframe(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> tuple[DataFrame, list[str]]:
    """Return a labelled DataFrame and its feature names from an (n_rows, n_features) matrix. NaN becomes null."""
    feature_names = [f"x{i}" for i in range(features.shape[1])]
    columns = {
        name: pa.array(column, from_pandas=True)
        for name, column in zip(feature_names, features.T)
    }
    table = pa.table(
        {KEY: np.arange(len(features)), LABEL: labels.astype(np.int32), **columns}
    )
    return spark.createDataFrame(table), feature_names


def make_classification_data(
    n_rows: int, n_features: int = 4, null_share: float = 0.0, seed: int = 0
) -> tuple:
    """Generate low-cardinality features and binary labels that depend on the first three features."""
    rng = np.random.default_rng(seed)
    features = np.round(rng.normal(size=(n_rows, n_features)) * 3) / 3
    log_odds = 1.5 * features[:, 0] - features[:, 1] * features[:, 2] - 1
    labels = rng.random(n_rows) < 1 / (1 + np.exp(-log_odds))
    features[rng.random(features.shape) < null_share] = np.nan
    return features, labels.astype(int)

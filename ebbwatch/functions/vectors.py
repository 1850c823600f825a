"""Assemble feature columns into a single array or vector column."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import quoted


def feature_array(feature_cols: Sequence[str]) -> Column:
    """Assemble the feature columns, in order, into an array of doubles."""
    return F.expr(
        f"cast(array({', '.join(map(quoted, feature_cols))}) as array<double>)"
    )


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble the feature columns, in order, into a Spark ML vector. Values must be non-null."""
    return array_to_vector(feature_array(feature_cols))

"""Batch scoring and feature attribution with a saved model. Input records do not need labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.models.attribution import base_value, explain_rows
from ebbwatch.models.scorer import ChurnScorer
from ebbwatch.schema import KEY
from ebbwatch.sources.store import ResultStore
from ebbwatch.sources.tables import ensure_parallelism

_SCORE_COLUMNS = ("probability", "prediction")


def score_customers(
    scorer: ChurnScorer, customers_df: DataFrame, store: ResultStore
) -> DataFrame:
    """Write and return `scores`: every input row with its `probability` and `prediction`."""
    customers_df = customers_df.drop(*_SCORE_COLUMNS)
    return store.write(
        "scores",
        scorer.score(customers_df).select(*customers_df.columns, *_SCORE_COLUMNS),
    )


def explain_customers(
    scorer: ChurnScorer, customers_df: DataFrame, store: ResultStore
) -> DataFrame:
    """Write and return `contributions`: each feature's value and score contribution per customer.

    The base value and a customer's contributions sum to the log odds of their churn probability.
    """
    contributions_df = explain_rows(
        scorer.score(ensure_parallelism(customers_df)),
        scorer.ensemble,
        [KEY, *_SCORE_COLUMNS],
    )
    base_value_col = F.lit(base_value(scorer.ensemble)).alias("base_value")
    columns = (
        KEY,
        "feature",
        "feature_value",
        "contribution",
        base_value_col,
        *_SCORE_COLUMNS,
    )
    return store.write("contributions", contributions_df.select(*columns))

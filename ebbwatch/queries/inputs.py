"""Input loaders shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.models.scorer import ChurnScorer
from ebbwatch.operators.evaluation import with_outcomes
from ebbwatch.schema import DEPLOYED_SCORE_COLUMN
from ebbwatch.sources.tables import read_table


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled customer snapshot used for training."""
    return read_table(spark, data_dir, "bank_customers")


def load_holdout_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holdout set, a later labelled snapshot of customers not in the training set."""
    return read_table(spark, data_dir, "holdout_customers")


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unlabelled customer updates, including duplicates from redelivery."""
    return read_table(spark, data_dir, "customer_feed")


def load_scored_customers(
    spark: SparkSession,
    data_dir: str,
    required_scores: Sequence[str] = (DEPLOYED_SCORE_COLUMN,),
) -> DataFrame:
    """Join customers to their logged scores, keeping rows where all `required_scores` are non-null."""
    return with_outcomes(
        read_table(spark, data_dir, "past_scores"),
        load_customers(spark, data_dir),
        required_scores,
    )


def load_deployed_scorer(spark: SparkSession, data_dir: str) -> ChurnScorer:
    """Load the deployed model, fitting its surname target encoding on the training snapshot."""
    return ChurnScorer.from_nodes(
        read_table(spark, data_dir, "saved_trees"), load_customers(spark, data_dir)
    )

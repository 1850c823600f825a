"""Sampling, splitting and imputation queries for the customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators import imputation, splitting
from ebbwatch.operators.profiling import null_shares
from ebbwatch.operators.reshaping import union_with_source
from ebbwatch.queries.inputs import load_customers, load_scored_customers
from ebbwatch.schema import ATTRIBUTES, KEY, LABEL, DEPLOYED_SCORE_COLUMN
from ebbwatch.sources.store import ResultStore

# Fraction of each column's values set to null to test imputation.
NULL_INJECTION_RATES = {"age": 0.1, "geography": 0.3, "has_cr_card": 0.05}
FILL_CONSTANTS = {"geography": "UNK", "has_cr_card": 0}
IMPUTED_AGE_STDDEV = 3.0


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 10% random sample of customers."""
    return splitting.bernoulli_sample(load_customers(spark, data_dir), 0.1).drop(
        "row_no"
    )


def sample_fixed_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of ten scored customers for manual inspection."""
    sampled_scores_df = splitting.sample_rows(
        load_scored_customers(spark, data_dir).select(KEY, DEPLOYED_SCORE_COLUMN), 10
    )
    sample_df = load_customers(spark, data_dir).join(
        F.broadcast(sampled_scores_df), KEY
    )
    return sample_df.select(KEY, "draw_no", *ATTRIBUTES, LABEL, DEPLOYED_SCORE_COLUMN)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and churn rate of the train, validation and test splits."""
    return splitting.split_summary(
        splitting.with_split(load_customers(spark, data_dir))
    )


def split_exact_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to train, validation and test splits of exactly the target sizes."""
    return splitting.with_exact_split(load_customers(spark, data_dir)).select(
        KEY, "split", LABEL
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five folds, stratified by label."""
    return splitting.with_fold(load_customers(spark, data_dir).select(KEY, LABEL))


def inject_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a reproducible random subset of age, geography and credit card flag values to null."""
    with_nulls_df = imputation.inject_random_nulls(
        load_customers(spark, data_dir), NULL_INJECTION_RATES
    )
    return with_nulls_df.select(KEY, *NULL_INJECTION_RATES, "n_blanked")


def impute_mean_and_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age with the mean, geography with 'UNK' and the credit card flag with 0.

    Also writes the null rates before and after imputation to a scratch store.
    """
    columns = ["age", *FILL_CONSTANTS]
    input_df = load_customers(spark, data_dir).select(KEY, *columns)
    imputed_df = imputation.impute_missing(
        input_df, with_mean=["age"], constants=FILL_CONSTANTS
    )
    null_rates = {
        "before": null_shares(input_df, columns),
        "after": null_shares(imputed_df, columns),
    }
    ResultStore.scratch(spark, "imputation").write(
        "null_shares", union_with_source("stage", null_rates)
    )
    return imputed_df


def impute_age_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with random values around the mean.

    Also writes the age distribution before and after imputation to a scratch store.
    """
    input_df = load_customers(spark, data_dir).selectExpr(
        KEY, "age as given_age", "age is null as imputed", "age"
    )
    imputed_df = imputation.impute_around_mean(input_df, "age", IMPUTED_AGE_STDDEV)
    age_counts_df = imputed_df.groupBy("age").agg(
        F.count("given_age").alias("n_before"), F.count("age").alias("n_after")
    )
    ResultStore.scratch(spark, "imputation").write("age_distribution", age_counts_df)
    return imputed_df

"""Data profiling queries for the customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import sqrt_or_null
from ebbwatch.operators import distributions, profiling
from ebbwatch.operators.correlation import all_correlations
from ebbwatch.operators.drift import attribute_drift
from ebbwatch.operators.features import FeatureBuilder, country_indicators
from ebbwatch.operators.reshaping import stack_columns
from ebbwatch.operators.updates import deduplicate_updates
from ebbwatch.operators.weighting import class_balance
from ebbwatch.plans.exploration import VIOLIN_COLUMNS
from ebbwatch.queries.inputs import load_customers, load_feed
from ebbwatch.schema import (
    FLAG_ATTRIBUTES,
    KEY,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_ATTRIBUTES,
    TEXT_ATTRIBUTES,
)
from ebbwatch.sources.extracts import check_lines, file_report
from ebbwatch.sources.tables import read_table, ensure_parallelism


def validate_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted lines, rejected lines by reason, and distinct customers per extract file."""
    return file_report(
        check_lines(ensure_parallelism(read_table(spark, data_dir, "extract_lines")))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and exact non-null, null and distinct counts."""
    return profiling.profile_columns(load_customers(spark, data_dir))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate, sketch-based profile for when exact profiling is too expensive."""
    return profiling.sketch_columns(load_customers(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's count, mean, standard deviation, min, max and exact quartiles."""
    columns = [*NUMERIC_ATTRIBUTES, *FLAG_ATTRIBUTES, LABEL]
    return profiling.describe_numbers(load_customers(spark, data_dir), columns)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string column's count, distinct count and most frequent value."""
    return profiling.describe_text(load_customers(spark, data_dir))


def surname_churn_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all surnames by customer count and report their churn rates."""
    return profiling.rank_levels_by_size(load_customers(spark, data_dir), "surname")


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts, proportions and ranks for each categorical or ordinal column."""
    columns = [
        "geography",
        "gender",
        "tenure",
        "num_of_products",
        *FLAG_ATTRIBUTES,
        LABEL,
    ]
    return profiling.level_shares(load_customers(spark, data_dir), columns)


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates by gender, activity status, number of products and country."""
    features = [
        "gender",
        "is_active_member",
        "num_of_products",
        "country_germany",
        "country_france",
    ]
    return profiling.churn_by_level(
        load_customers(spark, data_dir).withColumns(country_indicators()), features
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among all model features and the churn label."""
    train_df = load_customers(spark, data_dir)
    features_df = FeatureBuilder.fit(train_df).build(train_df, trained_on=True)
    return all_correlations(features_df, [*MODEL_FEATURES, LABEL])


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights and the ratio of retained to churned customers."""
    return class_balance(load_customers(spark, data_dir))


def preview_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a transposed preview of the first ten customers in the export."""
    return profiling.transpose_head(load_customers(spark, data_dir), ["row_no", KEY])


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric attribute, overall and by churn label."""
    return distributions.cohort_distribution(
        load_customers(spark, data_dir), NUMERIC_ATTRIBUTES
    ).box_plots()


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer values outside each numeric attribute's IQR fences."""
    return distributions.outliers(
        load_customers(spark, data_dir), NUMERIC_ATTRIBUTES, KEY
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each numeric attribute."""
    return distributions.equal_width_histograms(
        load_customers(spark, data_dir), NUMERIC_ATTRIBUTES
    )


def salary_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of raw, square-root and log-transformed salary."""
    salary = F.col("estimated_salary")
    transforms = {
        "raw": salary,
        "sqrt": sqrt_or_null(salary),
        "log": F.log10(1 + salary),
    }
    long_df = stack_columns(
        load_customers(spark, data_dir).withColumns(transforms),
        list(transforms),
        name="curve",
    )
    density_df = distributions.Distribution.of(long_df, ["curve"]).densities(
        n_points=200, margin=3
    )
    return density_df.select("curve", "point_no", "x", "bandwidth", "density")


def violin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves and quartiles of tenure, age and balance, overall and by churn label."""
    return distributions.cohort_distribution(
        load_customers(spark, data_dir), VIOLIN_COLUMNS
    ).violins()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each attribute's distribution drift between the training snapshot and the feed."""
    updates_df = deduplicate_updates(load_feed(spark, data_dir))
    categorical_columns = [*TEXT_ATTRIBUTES, *FLAG_ATTRIBUTES]
    return attribute_drift(
        load_customers(spark, data_dir),
        updates_df,
        NUMERIC_ATTRIBUTES,
        categorical_columns,
    )

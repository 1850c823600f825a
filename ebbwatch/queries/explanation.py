"""Feature attribution queries that explain model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.models import attribution
from ebbwatch.models.linear import fit_logistic
from ebbwatch.operators.features import TrainingSet
from ebbwatch.operators.imputation import column_means
from ebbwatch.operators.ordering import row_at
from ebbwatch.operators.reshaping import stack_columns
from ebbwatch.queries.inputs import (
    load_customers,
    load_deployed_scorer,
    load_holdout_customers,
)
from ebbwatch.schema import KEY, REPORT_THRESHOLD, MODEL_FEATURES
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.tables import ensure_parallelism


def score_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each holdout customer's log odds into a base value and exact per-feature contributions."""
    scorer = load_deployed_scorer(spark, data_dir)
    features_df = scorer.builder.build(
        ensure_parallelism(load_holdout_customers(spark, data_dir))
    )
    return attribution.decompose_scores(features_df, scorer.ensemble, [KEY])


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute contribution across all customers."""
    scorer = load_deployed_scorer(spark, data_dir)
    features_df = scorer.builder.build(
        ensure_parallelism(load_customers(spark, data_dir))
    )
    return attribution.rank_features(features_df, scorer.ensemble)


def attribution_by_feature_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how each feature's contribution to the deployed model's score varies with its value."""
    scorer = load_deployed_scorer(spark, data_dir)
    features_df = materialize(
        scorer.builder.build(
            ensure_parallelism(load_customers(spark, data_dir))
        ).select(*MODEL_FEATURES)
    )
    return attribution.contributions_by_value(features_df, scorer.ensemble)


def explain_one_customer(
    spark: SparkSession, data_dir: str, position: int = 8
) -> DataFrame:
    """Return per-feature score contributions for the customer at `position` in the export."""
    scorer = load_deployed_scorer(spark, data_dir)
    scored_df = scorer.score(
        row_at(load_customers(spark, data_dir), ["row_no", KEY], position)
    )
    base_value = F.lit(attribution.base_value(scorer.ensemble)).alias("base_value")
    contributions_df = attribution.explain_rows(
        scored_df, scorer.ensemble, [KEY, "probability"]
    )
    return contributions_df.select(
        "feature", KEY, "feature_value", "contribution", base_value, "probability"
    )


def high_churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase the score of each high-risk holdout customer."""
    scorer = load_deployed_scorer(spark, data_dir)
    high_risk_df = scorer.score(
        ensure_parallelism(load_holdout_customers(spark, data_dir))
    ).filter(F.col("probability") > REPORT_THRESHOLD)
    reasons_df = attribution.strongest_reasons(
        high_risk_df, scorer.ensemble, [KEY, "probability"]
    )
    return reasons_df.select(
        KEY, "reason_no", "feature", "feature_value", "contribution", "probability"
    )


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the logistic baseline's holdout log odds into a base value and per-feature contributions."""
    training_set = TrainingSet.of(load_customers(spark, data_dir))
    train_df = training_set.standardised()
    model = fit_logistic(train_df, MODEL_FEATURES, training_set.class_weights)
    means = column_means(train_df, MODEL_FEATURES)
    terms = {
        **model.contributions(means),
        attribution.BASE: F.lit(model.margin_at(means)),
    }
    contributions_df = training_set.standardised(
        load_holdout_customers(spark, data_dir)
    ).withColumns(terms)
    return stack_columns(
        contributions_df, list(terms), [KEY], name="feature", value="contribution"
    )

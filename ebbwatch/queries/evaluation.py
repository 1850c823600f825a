"""Queries that evaluate logged model scores against observed churn."""

from pyspark.sql import Column, DataFrame, SparkSession

from ebbwatch.functions.metrics import CONFUSION_CELLS, metric_columns, predict_above
from ebbwatch.operators import errors, evaluation
from ebbwatch.operators.distributions import Distribution
from ebbwatch.operators.reshaping import fill_missing_keys
from ebbwatch.plans import ensembles
from ebbwatch.queries.inputs import load_scored_customers
from ebbwatch.schema import (
    ATTRIBUTES,
    DECISION_THRESHOLD,
    KEY,
    LABEL,
    LOGGED_SCORES,
    NUMERIC_ATTRIBUTES,
    DEPLOYED_SCORE_COLUMN,
)
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.store import ResultStore
from ebbwatch.sources.tables import read_table


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, recall, F1 and balanced accuracy per logged model at the decision threshold."""
    predictions = {
        model: predict_above(score, DECISION_THRESHOLD)
        for model, score in LOGGED_SCORES.items()
    }
    counts_df = evaluation.compare_predictions(
        load_scored_customers(spark, data_dir, ()), "model", predictions
    )
    return counts_df.select("*", *metric_columns("recall", "f1", "hard_auc"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deployed model's per-class precision, recall and F1, with averages and accuracy."""
    prediction = predict_above(DEPLOYED_SCORE_COLUMN, DECISION_THRESHOLD)
    counts_df = evaluation.confusion_counts(
        load_scored_customers(spark, data_dir), prediction
    )
    return evaluation.per_class_report(counts_df)


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each logged model."""
    metrics_df = evaluation.evaluate_at_decision_threshold(
        _probabilities_by_model(spark, data_dir), ["model"]
    )
    all_models_df = fill_missing_keys(
        metrics_df, "model", list(LOGGED_SCORES), CONFUSION_CELLS
    )
    return all_models_df.selectExpr(
        "model", "tp + fn as n_leavers", "fp + tn as n_stayers", "roc_auc"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model at five thresholds from 0.40 to 0.60."""
    return evaluation.sweep_thresholds(
        load_scored_customers(spark, data_dir), DEPLOYED_SCORE_COLUMN
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model at every threshold, flagging the best and any that meet the metric targets."""
    return evaluation.evaluate_all_thresholds(
        load_scored_customers(spark, data_dir), DEPLOYED_SCORE_COLUMN
    )


def score_spread_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each logged model's probabilities by churn label."""
    # Logged scores have few decimals and can fall exactly on an IQR fence; the tolerance keeps them inliers.
    return _score_distribution(spark, data_dir).box_plots(slack=1e-9)


def score_violins_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves of each logged model's probabilities by churn label."""
    return _score_distribution(spark, data_dir).violins()


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's calibration curve to show the bias introduced by class weighting."""
    return evaluation.calibration_curve(
        _probabilities_by_model(spark, data_dir), "probability", ["model"]
    )


def retention_campaign_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: churners reached by contacting the top 5%, 10% and so on by score."""
    return evaluation.campaign_gains(
        load_scored_customers(spark, data_dir), DEPLOYED_SCORE_COLUMN
    )


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the logged models' probabilities."""
    return ensembles.variant_correlations(read_table(spark, data_dir, "past_scores"))


def weighted_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a weighted average of two logged models with the deployed model on the same customers."""
    return ensembles.compare_with_average(
        load_scored_customers(spark, data_dir, [*LOGGED_SCORES.values()])
    )


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score validation customers with a logistic regression stacked on two logged models' probabilities."""
    scored_df = load_scored_customers(
        spark, data_dir, list(ensembles.AVERAGING_WEIGHTS)
    )
    return ensembles.stack_logged_scores(
        scored_df, ResultStore.scratch(spark, "stacking")
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate and the deployed model's metrics by country and gender."""
    scored_df = load_scored_customers(spark, data_dir)
    return evaluation.evaluate_segments(
        scored_df, ["geography", "gender"], DEPLOYED_SCORE_COLUMN, DECISION_THRESHOLD
    )


def misclassified_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's false negatives and false positives."""
    misclassified_df = errors.wrong_predictions(
        load_scored_customers(spark, data_dir), _predicted_class()
    )
    return misclassified_df.select(
        KEY, "error_type", DEPLOYED_SCORE_COLUMN, *ATTRIBUTES
    )


def error_segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distributions of product count and activity status, overall and by error type."""
    return errors.level_mix(load_scored_customers(spark, data_dir), _predicted_class())


def age_pocket_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted churn for all customers and for the cohort aged 43 to 52."""
    return errors.age_pocket_mix(
        load_scored_customers(spark, data_dir), _predicted_class()
    )


def error_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distributions of score, age and balance, overall and by error type."""
    columns = [DEPLOYED_SCORE_COLUMN, "age", "balance"]
    return errors.value_spread(
        load_scored_customers(spark, data_dir), _predicted_class(), columns
    )


def feature_prediction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric attribute with the predicted class and the churn label."""
    scored_df = load_scored_customers(spark, data_dir)
    return errors.prediction_correlations(
        scored_df, _predicted_class(), NUMERIC_ATTRIBUTES
    )


def _predicted_class() -> Column:
    return predict_above(DEPLOYED_SCORE_COLUMN, 0.5)


def _probabilities_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.stack_scores(
        load_scored_customers(spark, data_dir, ()), LOGGED_SCORES, [LABEL]
    )


def _score_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    scored_df = materialize(
        load_scored_customers(spark, data_dir, ()).select(
            LABEL, *LOGGED_SCORES.values()
        )
    )
    unpivoted_df = evaluation.stack_scores(scored_df, LOGGED_SCORES, [LABEL])
    return Distribution.of(
        unpivoted_df.withColumnRenamed("probability", "value"), ["model", LABEL]
    )

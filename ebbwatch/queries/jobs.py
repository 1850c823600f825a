"""Jobs that run on the bank's tables, each writing to a new scratch directory on shared cluster storage.

To set the output location, call the functions in `ebbwatch.plans` or use the CLI.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.models.scorer import ChurnScorer
from ebbwatch.plans import merging, retraining, serving, tuning
from ebbwatch.plans.baselines import compare_baselines
from ebbwatch.plans.ensembles import experiment_with_ensembles
from ebbwatch.plans.error_analysis import train_and_analyse_errors
from ebbwatch.plans.exploration import explore
from ebbwatch.plans.feature_engineering import engineer_features
from ebbwatch.plans.final_model import (
    FINAL_SETTINGS,
    build_final_model,
    rehearse_deployment,
)
from ebbwatch.plans.preparation import prepare_tables
from ebbwatch.plans.promotion import ModelVersions, retrain_and_promote
from ebbwatch.plans.reporting import report_likely_churners
from ebbwatch.plans.spot_check import spot_check
from ebbwatch.queries.inputs import (
    load_customers,
    load_deployed_scorer,
    load_feed,
    load_holdout_customers,
)
from ebbwatch.sources.store import ResultStore


def churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank likely churners with the deployed model and write the list as CSV."""
    scorer = load_deployed_scorer(spark, data_dir)
    store = ResultStore.scratch(spark, "report")
    return report_likely_churners(scorer, load_customers(spark, data_dir), store)


def eda_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exploratory data analysis and return the summary statistics."""
    return explore(
        load_customers(spark, data_dir), ResultStore.scratch(spark, "exploration")
    )


def prepare_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoded train, validation and test tables and return their rows."""
    return prepare_tables(
        load_customers(spark, data_dir), ResultStore.scratch(spark, "tables")
    )


def feature_engineering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's training statistics and its rank in both feature elimination runs."""
    return engineer_features(
        load_customers(spark, data_dir), ResultStore.scratch(spark, "features")
    )


def baseline_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three baseline models on the training and validation sets."""
    return compare_baselines(
        load_customers(spark, data_dir), ResultStore.scratch(spark, "baselines")
    )


def spot_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated recall and F1 for fifteen classifiers."""
    return spot_check(
        load_customers(spark, data_dir), ResultStore.scratch(spark, "spot-check")
    )


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank twenty random hyperparameter combinations for the booster by cross-validated F1."""
    return tuning.search_at_random(
        load_customers(spark, data_dir), ResultStore.scratch(spark, "random-search")
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank eighteen combinations of feature fraction and leaf regularisation by cross-validated F1."""
    results_df = tuning.search_grid(
        load_customers(spark, data_dir), ResultStore.scratch(spark, "grid-search")
    )
    return results_df.select(
        *tuning.GRID_SPACE, "n_scored", "fold_f1", "mean_f1", "std_f1", "f1_rank"
    )


def ensemble_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three class-weighting variants and their averaged and stacked ensembles on the validation set."""
    return experiment_with_ensembles(
        load_customers(spark, data_dir), ResultStore.scratch(spark, "ensembles")
    )


def final_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the final model and score the validation set."""
    return build_final_model(
        load_customers(spark, data_dir), ResultStore.scratch(spark, "final-model")
    )


def train_reload_and_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then use it to score and list the test customers."""
    return rehearse_deployment(
        load_customers(spark, data_dir), ResultStore.scratch(spark, "rehearsal")
    )


def error_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the final model's validation errors by cohort and numeric column."""
    return train_and_analyse_errors(
        load_customers(spark, data_dir), ResultStore.scratch(spark, "errors")
    )


def tune_for_metric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate eight variants of the final model and identify the best for each of F1, recall and precision."""
    results_df = tuning.tune_for_metrics(
        load_customers(spark, data_dir), ResultStore.scratch(spark, "tuning")
    )
    return results_df.drop(*(tuning.RANDOM_SPACE.keys() - tuning.METRIC_SPACE.keys()))


def score_and_explain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the snapshot, save and reload it, then return holdout scores broken down by feature."""
    store = ResultStore.scratch(spark, "serving")
    ChurnScorer.train(load_customers(spark, data_dir), FINAL_SETTINGS).save(
        store.section("model")
    )
    scorer = ChurnScorer.load(store.section("model"))
    holdout_df = load_holdout_customers(spark, data_dir)
    serving.score_customers(scorer, holdout_df, store)
    return serving.explain_customers(scorer, holdout_df, store)


def retrain_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed and retrained models on the holdout set and report which is active afterwards."""
    registry = ModelVersions(ResultStore.scratch(spark, "promotion"))
    registry.put_into_use(registry.add(load_deployed_scorer(spark, data_dir)))
    return retrain_and_promote(
        load_customers(spark, data_dir),
        load_holdout_customers(spark, data_dir),
        registry,
    )


def incremental_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression coefficients before and after adding the labelled holdout customers."""
    train_df = load_customers(spark, data_dir)
    store = ResultStore.scratch(spark, "retraining")
    before_df = retraining.train_first_version(train_df, store)
    after_df = retraining.train_next_version(
        train_df, load_holdout_customers(spark, data_dir), store
    )
    return before_df.toDF("term", "coefficient_before").join(
        after_df.toDF("term", "coefficient_after"), "term"
    )


def merge_feed_into_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a stored copy of the customer snapshot and return the result."""
    store = ResultStore.scratch(spark, "merge")
    merging.store_snapshot(load_customers(spark, data_dir), store)
    return merging.merge_feed(load_feed(spark, data_dir), store).drop("last_as_of")

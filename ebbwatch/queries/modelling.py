"""Queries that fit models on the customer snapshot and score holdout customers."""

from dataclasses import replace

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import sigmoid
from ebbwatch.functions.metrics import predict_above
from ebbwatch.models.boosting import fit_boosted
from ebbwatch.models.boundaries import linear_decision_regions, tree_decision_regions
from ebbwatch.models.components import COMPONENT_COLUMNS, PrincipalComponents
from ebbwatch.models.decision_tree import BASELINE_TREE, DecisionTree
from ebbwatch.models.ensemble import score_ensembles
from ebbwatch.models.forests import (
    EXTRA_TREES,
    RANDOM_FOREST,
    ForestSettings,
    fit_forest,
)
from ebbwatch.models.linear import fit_linear_svm, fit_logistic
from ebbwatch.models.naive_bayes import NaiveBayes
from ebbwatch.models.neighbours import (
    APPROXIMATE_REACH,
    NEIGHBOUR_COUNTS,
    NeighbourIndex,
    vote,
)
from ebbwatch.models.selection import select_by_logistic, select_by_tree
from ebbwatch.models.spark_ml import ChurnClassifier, churn_probability
from ebbwatch.operators.features import FeatureBuilder, TrainingSet
from ebbwatch.operators.reshaping import stack_columns
from ebbwatch.operators.weighting import ClassWeights
from ebbwatch.plans.final_model import RECALL_SETTINGS
from ebbwatch.plans.spot_check import FAST_BOOSTING, SLOW_BOOSTING
from ebbwatch.queries.inputs import load_customers, load_holdout_customers
from ebbwatch.schema import KEY, LABEL, MODEL_FEATURES
from ebbwatch.sources.store import ResultStore
from ebbwatch.sources.tables import ensure_parallelism

SHORT_BOOSTING_SETTINGS = {
    "fast": FAST_BOOSTING,
    "slow": SLOW_BOOSTING,
    "recall": RECALL_SETTINGS,
}


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two principal components and their explained variance ratios."""
    train_df = TrainingSet.of(load_customers(spark, data_dir)).standardised()
    return PrincipalComponents.fit(train_df, MODEL_FEATURES).to_table(spark)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer onto the first two principal components."""
    train_df = TrainingSet.of(load_customers(spark, data_dir)).standardised()
    return (
        PrincipalComponents.fit(train_df, MODEL_FEATURES)
        .project(train_df)
        .select(KEY, LABEL, *COMPONENT_COLUMNS)
    )


def rfe_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by recursive feature elimination with logistic regression."""
    train_df = TrainingSet.of(load_customers(spark, data_dir)).filled()
    return (
        select_by_logistic(train_df, MODEL_FEATURES).to_table(spark).drop("importance")
    )


def rfe_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by tree-based recursive feature elimination, with importances for those selected."""
    train_df = TrainingSet.of(load_customers(spark, data_dir)).filled()
    return select_by_tree(train_df, MODEL_FEATURES).to_table(spark)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic baseline's coefficient for each standardised feature."""
    training = TrainingSet.of(load_customers(spark, data_dir))
    return fit_logistic(
        training.standardised(), MODEL_FEATURES, training.class_weights
    ).to_table(spark)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout customers with class-weighted logistic regression."""
    training = TrainingSet.of(load_customers(spark, data_dir))
    model = fit_logistic(
        training.standardised(), MODEL_FEATURES, training.class_weights
    )
    return _score_rows(
        training.standardised(load_holdout_customers(spark, data_dir)),
        model.probability(),
    )


def linear_svm_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify holdout customers with a class-weighted linear SVM."""
    training = TrainingSet.of(load_customers(spark, data_dir))
    model = fit_linear_svm(
        training.standardised(), MODEL_FEATURES, training.class_weights
    )
    ResultStore.scratch(spark, "svm").write("coefficients", model.to_table(spark))
    holdout_df = training.standardised(load_holdout_customers(spark, data_dir))
    return holdout_df.select(KEY, LABEL, model.margin().alias("margin")).select(
        "*", predict_above("margin", 0.0)
    )


def decision_tree_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout customers with a class-weighted decision tree of depth four."""
    training = TrainingSet.of(load_customers(spark, data_dir))
    tree = DecisionTree.fit(training.filled(), MODEL_FEATURES)
    ResultStore.scratch(spark, "tree").write(
        "importances", tree.importance_table(spark)
    )
    return _score_rows(
        training.filled(load_holdout_customers(spark, data_dir)), tree.probability()
    )


def tree_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree of depth three and return its rules as a table."""
    train_df = TrainingSet.of(load_customers(spark, data_dir)).filled()
    return DecisionTree.fit(
        train_df, MODEL_FEATURES, replace(BASELINE_TREE, max_depth=3)
    ).rule_table(spark)


def linear_decision_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both linear baselines' predictions on a grid over the first two principal components."""
    training = TrainingSet.of(load_customers(spark, data_dir))
    df = training.standardised()
    return linear_decision_regions(
        PrincipalComponents.fit(df, MODEL_FEATURES).project(df), training.class_weights
    )


def tree_decision_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree baseline's decision regions on a 2D PCA grid of its unscaled selected features."""
    train_df = TrainingSet.of(load_customers(spark, data_dir)).filled()
    selected_features = select_by_tree(train_df, MODEL_FEATURES).kept
    return tree_decision_regions(
        PrincipalComponents.fit(train_df, selected_features).project(train_df)
    )


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout customers with a class-weighted random forest."""
    return _forest_scores(spark, data_dir, RANDOM_FOREST)


def extra_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout customers with class-weighted extremely randomised trees."""
    return _forest_scores(spark, data_dir, EXTRA_TREES)


def boosted_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout customers with fast-learning, slow-learning and recall-oriented boosted trees."""
    train_df = load_customers(spark, data_dir)
    builder = FeatureBuilder.fit(train_df, rounded=True)
    models = fit_boosted(
        builder.training_rows(train_df),
        MODEL_FEATURES,
        [*SHORT_BOOSTING_SETTINGS.values()],
    )
    scores_by_model = F.map_from_arrays(F.lit(list(SHORT_BOOSTING_SETTINGS)), "scores")
    return (
        builder.build(load_holdout_customers(spark, data_dir))
        .withColumn("scores", score_ensembles(models))
        .select(KEY, LABEL, F.explode(scores_by_model).alias("model", "log_odds"))
        .select("model", KEY, LABEL, sigmoid(F.col("log_odds")).alias("probability"))
        .select("*", predict_above("probability", 0.5))
    )


def auto_encoded_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout customers with a Spark ML random forest on automatically encoded features."""
    train_df = load_customers(spark, data_dir)
    weights = ClassWeights.balanced(*train_df.agg(F.count("*"), F.sum(LABEL)).first())
    forest = RandomForestClassifier(
        numTrees=21, maxDepth=6, impurity="entropy", weightCol="weight", seed=42
    )
    model = ChurnClassifier(forest).fit(train_df.withColumn("weight", weights.column()))
    return _score_rows(
        model.transform(load_holdout_customers(spark, data_dir)), churn_probability()
    )


def gaussian_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log odds for holdout customers with Gaussian naive Bayes."""
    model, holdout_df = _fit_naive_bayes(spark, data_dir)
    return holdout_df.select(KEY, model.gaussian().alias("log_odds")).select(
        "*", predict_above("log_odds", 0.0)
    )


def count_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log odds for holdout customers with multinomial and complement naive Bayes."""
    model, holdout_df = _fit_naive_bayes(spark, data_dir)
    variants = {"multinomial": model.multinomial(), "complement": model.complement()}
    long_df = stack_columns(
        holdout_df.withColumns(variants),
        list(variants),
        [KEY],
        name="model",
        value="log_odds",
    )
    return long_df.select("model", KEY, "log_odds", predict_above("log_odds", 0.0))


def bernoulli_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log odds for holdout customers with Bernoulli naive Bayes."""
    model, holdout_df = _fit_naive_bayes(spark, data_dir)
    return holdout_df.select(KEY, model.bernoulli().alias("log_odds")).select(
        "*", predict_above("log_odds", 0.0)
    )


def nearest_neighbour_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify holdout customers by k-nearest neighbours, for k = 3, 5 and 11."""
    return vote(_find_neighbours(spark, data_dir, reach=1.0))


def approx_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each holdout customer's 11 approximate nearest neighbours in the training set."""
    return _find_neighbours(spark, data_dir, APPROXIMATE_REACH)


def _score_rows(df: DataFrame, probability: Column) -> DataFrame:
    scored_df = df.select(KEY, LABEL, probability.alias("probability"))
    return scored_df.select("*", predict_above("probability", 0.5))


def _forest_scores(
    spark: SparkSession, data_dir: str, settings: ForestSettings
) -> DataFrame:
    train_df = load_customers(spark, data_dir)
    builder = FeatureBuilder.fit(train_df, rounded=True)
    forest = fit_forest(builder.training_rows(train_df), MODEL_FEATURES, settings)
    return _score_rows(
        builder.build(load_holdout_customers(spark, data_dir)),
        F.least(forest.score(), F.lit(1.0)),
    )


def _fit_naive_bayes(
    spark: SparkSession, data_dir: str
) -> tuple[NaiveBayes, DataFrame]:
    training = TrainingSet.of(load_customers(spark, data_dir))
    return NaiveBayes.fit(training.filled(), MODEL_FEATURES), training.filled(
        load_holdout_customers(spark, data_dir)
    )


def _find_neighbours(spark: SparkSession, data_dir: str, reach: float) -> DataFrame:
    training = TrainingSet.of(load_customers(spark, data_dir))
    index = NeighbourIndex.build(
        training.for_distances(), MODEL_FEATURES, max(NEIGHBOUR_COUNTS)
    )
    return index.search(
        training.for_distances(
            ensure_parallelism(load_holdout_customers(spark, data_dir))
        ),
        reach,
    )

"""Evaluate models that have no closed-form solution on holdout customers."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from ebbwatch.models.spark_ml import (
    ChurnClassifier,
    ChurnClassifierModel,
    churn_probability,
)
from ebbwatch.queries import modelling
from ebbwatch.schema import KEY, LABEL
from ebbwatch.sources.tables import read_table
from tests.brute_force import roc_area


@pytest.mark.parametrize(
    ("analysis", "least_area"),
    [
        (modelling.linear_svm_baseline, 0.68),
        (modelling.decision_tree_baseline, 0.77),
        (modelling.random_forest_scores, 0.79),
        (modelling.extra_trees_scores, 0.79),
        (modelling.boosted_trees_scores, 0.79),
        (modelling.auto_encoded_classifier_scores, 0.78),
    ],
)
def test_holdout_roc_auc_meets_minimum(spark, medium_dir, analysis, least_area):
    scores = analysis(spark, medium_dir).toPandas()
    score_col, threshold = (
        ("margin", 0.0) if "margin" in scores else ("probability", 0.5)
    )
    assert (scores.prediction == (scores[score_col] > threshold)).all()
    for _, group in scores.groupby("model" if "model" in scores else lambda _: "only"):
        assert (
            group[KEY].nunique()
            == len(group)
            == read_table(spark, medium_dir, "holdout_customers").count()
        )
        assert roc_area(group[score_col], group[LABEL]) >= least_area


def test_tree_rfe_ranks_age_and_products_highest(spark, medium_dir):
    ranking = modelling.rfe_tree(spark, medium_dir).toPandas().set_index("feature")
    assert set(ranking.importance.nlargest(2).index) == {"age", "num_of_products"}
    assert ranking.importance.sum() == pytest.approx(1)
    assert (
        ranking.importance.notna() == ranking.kept
    ).all() and ranking.kept.sum() == 10


def test_tree_decision_regions_include_both_classes(spark, medium_dir):
    regions = modelling.tree_decision_boundary(spark, medium_dir).collect()
    assert {region.tree_class for region in regions} == {0, 1}


def test_spark_ml_wrapper_supports_tuning_and_persistence(customers, store):
    logistic = LogisticRegression(maxIter=10, elasticNetParam=1.0)
    cv_model = CrossValidator(
        estimator=ChurnClassifier(logistic, scale=True),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(logistic.regParam, [100.0, 0.001])
        .build(),
        evaluator=BinaryClassificationEvaluator(labelCol=LABEL),
        numFolds=2,
        seed=1,
    ).fit(customers)
    assert cv_model.avgMetrics[0] == 0.5 and cv_model.avgMetrics[1] > 0.6
    assert not {KEY, "row_no", LABEL} & set(cv_model.bestModel.scaler.stats)

    def score_customers(model):
        return dict(
            model.transform(customers.drop(LABEL))
            .select(KEY, churn_probability())
            .collect()
        )

    cv_model.bestModel.save(store)
    assert score_customers(ChurnClassifierModel.load(store)) == score_customers(
        cv_model.bestModel
    )

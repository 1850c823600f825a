import numpy as np
import pandas as pd
import pytest

from ebbwatch.functions.vectors import feature_vector
from ebbwatch.queries import modelling
from ebbwatch.schema import LABEL, MODEL_FEATURES
from tests.brute_force import (
    balanced_weights,
    features_by_sql,
    fit_logistic_newton,
    split_features_and_labels,
    standardised_by_sql,
)

TERMS = [*MODEL_FEATURES, "intercept"]


def get_coefficients_and_intercept(model):
    return np.array([*model.coefficients.values(), model.intercept])


def fit_with_spark_ml(estimator, df, feature_names, weights, total_weight):
    train_df = df.select(
        feature_vector(feature_names).alias("features"),
        LABEL,
        weights.column().alias("weight"),
    )
    estimator.setParams(
        labelCol=LABEL,
        weightCol="weight",
        regParam=1 / total_weight,
        standardization=False,
    )
    model = estimator.fit(train_df.coalesce(1))
    return np.array([*model.coefficients, model.intercept])


def test_logistic_rfe_ranking_matches_reference(spark, small_dir):
    train = features_by_sql(small_dir, "bank_customers", own="1")
    train = train.fillna(train.mean())
    expected = dict.fromkeys(MODEL_FEATURES, 1)
    for rank in range(8, 1, -1):
        weakest_feature = train.columns[
            np.abs(fit_logistic_newton(*split_features_and_labels(train))[:-1]).argmin()
        ]
        train, expected[weakest_feature] = train.drop(columns=weakest_feature), rank
    rows = modelling.rfe_logistic(spark, small_dir).collect()
    assert {row.feature: row.ranking for row in rows} == expected
    assert all(row.kept == (row.ranking == 1) for row in rows)


def compute_principal_components(features):
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(features.T))
    components = eigenvectors[:, [-1, -2]]
    signs = np.sign(components[np.abs(components).argmax(axis=0), [0, 1]])
    return components * signs, eigenvalues[[-1, -2]] / eigenvalues.sum()


def test_linear_decision_boundary_covers_pca_plane_and_matches_reference(
    spark, small_dir
):
    features, labels = split_features_and_labels(standardised_by_sql(small_dir)[0])
    projected = (features - features.mean(axis=0)) @ compute_principal_components(
        features
    )[0]
    coefficients = fit_logistic_newton(projected, labels, balanced_weights(labels))
    x_grid, y_grid = (
        np.arange(axis.min() - 1, axis.max() + 1, 0.1) for axis in projected.T
    )

    mesh = (
        modelling.linear_decision_boundary(spark, small_dir)
        .orderBy("i", "j")
        .toPandas()
    )
    assert mesh.x.to_numpy() == pytest.approx(np.repeat(x_grid, len(y_grid)))
    assert mesh.y.to_numpy() == pytest.approx(np.tile(y_grid, len(x_grid)))
    assert (
        mesh.logistic_class
        == (mesh[["x", "y"]] @ coefficients[:-1] + coefficients[-1] > 0)
    ).all()
    assert (
        np.abs(np.diff(mesh.svm_class.to_numpy().reshape(len(x_grid), -1))).sum(axis=1)
        <= 1
    ).all()

"""Simple, unoptimised reference implementations used to verify the library's results."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from ebbwatch.models.ensemble import LEAF
from ebbwatch.queries.inputs_sql import model_features
from ebbwatch.schema import CONTINUOUS_FEATURES, KEY, LABEL, MODEL_FEATURES
from tests.comparison import run_sql


def features_by_sql(data_dir: str, table: str, own: str = "0") -> pd.DataFrame:
    """Compute a table's model features and label in DuckDB, indexed by customer."""
    df = run_sql(
        f"select * from {model_features(table, own)} order by {KEY}", data_dir
    ).to_pandas()
    return df.set_index(KEY)[[*MODEL_FEATURES, LABEL]].astype(float)


def standardised_by_sql(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the training and holdout sets with nulls mean-imputed and continuous features standardised."""
    train = features_by_sql(data_dir, "bank_customers", own="1")
    holdout = features_by_sql(data_dir, "holdout_customers")
    mean = train.mean()
    std = train.std(ddof=0).replace(0, np.nan)
    scaled_columns = list(CONTINUOUS_FEATURES)

    def impute_and_scale(df: pd.DataFrame) -> pd.DataFrame:
        df = df.fillna(mean)
        df[scaled_columns] = ((df - mean) / std)[scaled_columns]
        return df.fillna(0)

    return impute_and_scale(train), impute_and_scale(holdout)


def split_features_and_labels(df: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and the label vector."""
    return df.drop(columns=LABEL).to_numpy(), df[LABEL].to_numpy().astype(int)


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    """Return sample weights: the majority class count divided by the count of each row's class."""
    counts = np.bincount(labels)
    return (counts.max() / counts)[labels]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Fit L2-regularised logistic regression by damped Newton steps. Return the coefficients, intercept last."""
    scale = np.append(np.maximum(np.abs(features).max(axis=0), 1), 1)
    design = np.column_stack([features, np.ones(len(features))]) / scale
    penalty = np.append(np.ones(features.shape[1]), 0) / scale**2
    coefficients = np.zeros(len(scale))
    for _ in range(200):
        probabilities = sigmoid(design @ coefficients)
        gradient = (
            design.T @ (weights * (probabilities - labels)) + penalty * coefficients
        )
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities))
        ) @ design + np.diag(penalty)
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    return coefficients / scale


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return float((np.sign(score_diffs).mean() + 1) / 2)


def rows_by_node(tree: np.ndarray, features: np.ndarray) -> dict[int, np.ndarray]:
    """Map each node ID to a boolean mask of the rows that reach it."""
    masks = {0: np.ones(len(features), bool)}
    for node_id in np.argsort(tree["depth"]):
        node = tree[node_id]
        if node["feature"] != LEAF:
            column = features[:, node["feature"]]
            goes_left = np.where(
                np.isnan(column), node["null_left"], column <= node["threshold"]
            )
            masks[node["left"]], masks[node["right"]] = (
                masks[node_id] & goes_left,
                masks[node_id] & ~goes_left,
            )
    return masks


def tree_scores(trees: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    scores = np.zeros(len(features))
    for tree in trees:
        for node_id, row_mask in rows_by_node(tree, features).items():
            if tree["feature"][node_id] == LEAF:
                scores[row_mask] += tree["value"][node_id]
    return scores


def all_splits(
    features: np.ndarray, row_mask: np.ndarray, min_rows: int
) -> Iterator[tuple]:
    """Yield the left and right row masks of every valid split, trying nulls on each side."""
    for column in features.T:
        for threshold in np.unique(column[row_mask & ~np.isnan(column)]):
            for null_left in (False, True):
                goes_left = np.where(np.isnan(column), null_left, column <= threshold)
                left = row_mask & goes_left
                right = row_mask & ~goes_left
                if min(left.sum(), right.sum()) >= min_rows:
                    yield left, right

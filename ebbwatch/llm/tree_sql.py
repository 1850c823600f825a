"""Fit Spark ML tree ensembles and compile them to SQL expressions over `candidate.features`.

The SQL scores candidates directly within each document's array, which avoids exploding and regrouping rows.
"""

import re
from collections.abc import Iterator

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import double_literal
from ebbwatch.sources.scratch import materialize

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def fit_forest_sql(examples: DataFrame, max_examples: int, **params) -> str:
    """Fit a random forest on `features` and a boolean `label`, and return SQL for the positive vote fraction."""
    trees = (
        RandomForestClassifier(**params)
        .fit(_sample_training_rows(examples, max_examples))
        .trees
    )
    return f"({' + '.join(map(_tree_sql, trees))}) / {len(trees)}"


def fit_boosted_sql(examples: DataFrame, max_examples: int, **params) -> str:
    """Fit boosted trees on `features` and a boolean `label`, and return SQL for the positive class probability."""
    model = GBTClassifier(**params).fit(_sample_training_rows(examples, max_examples))
    terms = [
        f"{double_literal(weight)} * {_tree_sql(tree)}"
        for weight, tree in zip(model.treeWeights, model.trees)
    ]
    return f"1 / (1 + exp(-2 * ({' + '.join(terms)})))"


def score_candidates(candidates: str, score_sql: str) -> Column:
    """Return the `start`, `end`, `kind` and `score` of each candidate in an array column."""
    fields = f"candidate.start as start, candidate.end as end, candidate.kind as kind, {score_sql} as score"
    return F.expr(f"transform({candidates}, candidate -> struct({fields}))")


def _sample_training_rows(examples: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` rows in hash order so that training is deterministic."""
    non_null = examples.filter("label is not null and features is not null")
    sampled = non_null.orderBy(F.xxhash64(*examples.columns)).limit(max_examples)
    train_df = materialize(
        sampled.select(
            array_to_vector("features").alias("features"), F.col("label").cast("double")
        )
    )
    if train_df.select("label").distinct().count() < 2:
        raise ValueError("training needs both true and false examples")
    return train_df


def _tree_sql(tree) -> str:
    return _branch_sql(_NODE_PATTERN.finditer(tree.toDebugString))


def _branch_sql(nodes: Iterator[re.Match]) -> str:
    feature, threshold, prediction = next(nodes).groups()
    if prediction:
        return double_literal(prediction)
    left_sql = _branch_sql(nodes)
    right_sql = _branch_sql(nodes)
    return f"if(candidate.features[{feature}] <= {double_literal(threshold)}, {left_sql}, {right_sql})"

import numpy as np
import pandas as pd
import pytest

from ebbwatch.functions.metrics import (
    metric_columns,
    predict_above,
    predict_at_or_above,
)
from ebbwatch.operators import evaluation, profiling
from ebbwatch.operators.splitting import split_summary, with_split
from ebbwatch.queries.profiling import approx_profile
from ebbwatch.schema import LABEL
from tests.brute_force import roc_area


def test_single_value_has_null_stddev(customers):
    (row,) = profiling.describe_numbers(customers.limit(1), ["row_no"]).collect()
    assert (
        row.std is None
        and row.min_value == row.q1 == row.median == row.q3 == row.max_value
    )


@pytest.mark.usefixtures("many_partitions")
def test_roc_auc_matches_pairwise_reference(spark):
    rng = np.random.default_rng(1)
    scores = pd.DataFrame({"probability": rng.integers(0, 20, 400) / 20})
    scores[LABEL] = (rng.random(400) < scores.probability).astype(int)
    metrics = evaluation.evaluate_at_decision_threshold(
        spark.createDataFrame(scores)
    ).first()
    assert metrics.roc_auc == pytest.approx(roc_area(scores.probability, scores[LABEL]))


def test_all_negative_labels_give_null_auc_and_zero_recall(spark):
    negatives_df = spark.createDataFrame(
        [(0, 0.2), (0, 0.9)], f"{LABEL} int, probability double"
    )
    metrics_df = evaluation.evaluate_at_decision_threshold(negatives_df).select(
        "roc_auc", *metric_columns("hard_auc", "recall", "f1")
    )
    assert tuple(metrics_df.first()) == (None, None, 0, 0)


def test_score_at_threshold_is_positive_only_when_inclusive(spark):
    df = spark.createDataFrame([(0.45,)], "p double")
    assert tuple(
        df.select(predict_above("p", 0.45), predict_at_or_above("p", 0.45)).first()
    ) == (0, 1)

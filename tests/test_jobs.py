import csv
import os
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from ebbwatch.models.boosting import BoostSettings
from ebbwatch.operators.splitting import in_split, with_fold, with_split
from ebbwatch.plans import retraining
from ebbwatch.plans.reporting import REPORT_TABLE
from ebbwatch.queries import inputs
from ebbwatch.schema import LABEL
from tests.brute_force import roc_area

FAST_SETTINGS = BoostSettings(rounds=6, max_depth=3, leaver_weight=3.0)


@pytest.fixture
def many_customers(spark, medium_dir):
    return inputs.load_customers(spark, medium_dir)


def flip_holdout_labels(customers):
    label = F.when(in_split("train"), F.col(LABEL)).otherwise(1 - F.col(LABEL))
    return with_split(customers).withColumn(LABEL, label).drop("split")


def read_list(store):
    rows = []
    for part_path in sorted(Path(store.path(REPORT_TABLE)).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def compute_f1(scores):
    predicted_positive = scores.probability > 0.5
    return (
        2
        * scores[LABEL][predicted_positive].sum()
        / (predicted_positive.sum() + scores[LABEL].sum())
    )


def assert_counts_consistent(results):
    assert (results.tp + results.fp + results.fn + results.tn == results.n_rows).all()
    assert (results.tp + results.fn == results.n_leavers).all()


def test_retraining_adds_version_without_overwriting_first(
    spark, customers, small_dir, store
):
    initial_coefficients = retraining.train_first_version(customers, store)
    retraining.train_next_version(
        customers, inputs.load_holdout_customers(spark, small_dir), store
    )
    initial_model, latest_model = (
        retraining.LogisticScorer.load(store, version).model for version in (1, None)
    )
    assert (
        initial_model.intercept
        == dict(initial_coefficients.collect())["intercept"]
        != latest_model.intercept
    )
    with pytest.raises(FileExistsError):
        retraining.train_first_version(customers, store)

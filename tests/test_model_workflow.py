"""Tests for the model lifecycle: tuning, error analysis, serving and promotion."""

from dataclasses import replace

import numpy as np
import pytest
from ebbwatch.models.boosting import BoostSettings
from ebbwatch.models.scorer import ChurnScorer
from ebbwatch.operators.splitting import with_fold, with_split
from ebbwatch.plans.promotion import ModelVersions, retrain_and_promote
from ebbwatch.queries import inputs
from ebbwatch.schema import LABEL

FAST_SETTINGS = BoostSettings(rounds=12, max_depth=3, leaver_weight=3.0)
UNDERFIT_SETTINGS = BoostSettings(rounds=1, max_depth=1, leaver_weight=0.1)


def compute_metrics_at_threshold(scores, threshold):
    flagged = scores.probability > threshold
    tp = scores[LABEL][flagged].sum()
    n_flagged = flagged.sum()
    n_churners = scores[LABEL].sum()
    return {
        "f1": 2 * tp / (n_flagged + n_churners),
        "recall": tp / n_churners,
        "precision": tp / max(1, n_flagged),
    }


def test_promotion_requires_strict_improvement_and_keeps_current_model_on_failure(
    spark, customers, small_dir, store, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    registry = ModelVersions(store)
    holdout_df = inputs.load_holdout_customers(spark, small_dir)
    registry.put_into_use(registry.add(ChurnScorer.train(customers, UNDERFIT_SETTINGS)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ModelVersions, "put_into_use", raise_interrupted)
        retrain_and_promote(customers, holdout_df, registry, FAST_SETTINGS)
    assert len(registry.in_use().ensemble.trees) == UNDERFIT_SETTINGS.rounds

    for settings, promoted in (
        (FAST_SETTINGS, True),
        (FAST_SETTINGS, False),
        (UNDERFIT_SETTINGS, False),
    ):
        pdf = retrain_and_promote(customers, holdout_df, registry, settings).toPandas()
        assert len(pdf) == holdout_df.count() and (pdf.promoted == promoted).all()
        assert pdf.live_probability.equals(
            pdf.retrained_probability if promoted else pdf.deployed_probability
        )
        for metrics in store.read("quality").collect():
            expected = compute_metrics_at_threshold(
                pdf.assign(probability=pdf[f"{metrics.model}_probability"]), 0.45
            )
            assert (
                pdf[f"{metrics.model}_f1"][0]
                == metrics.f1
                == pytest.approx(expected["f1"])
            )
            assert metrics.recall_above_goal == (expected["recall"] > 0.7)
    assert len(registry.in_use().ensemble.trees) == FAST_SETTINGS.rounds

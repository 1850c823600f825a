"""Tests for the contents of the auxiliary tables that jobs write alongside their results."""

import numpy as np
import pytest
from pyspark.testing import assertDataFrameEqual

from ebbwatch.operators.splitting import in_split, with_split
from ebbwatch.queries import evaluation, jobs, modelling, preparation, profiling
from ebbwatch.schema import LABEL
from ebbwatch.sources.store import ResultStore


@pytest.fixture(autouse=True)
def jobs_write_to_the_store(store, monkeypatch):
    monkeypatch.setattr(ResultStore, "scratch", lambda spark, purpose: store)


def test_eda_job_writes_data_for_every_plot(spark, small_dir, store):
    jobs.eda_job(spark, small_dir)
    analyses = {
        "box_plots": profiling.boxplot_stats,
        "violins": profiling.violin_stats,
        "histograms": profiling.histograms,
    }
    for table_name, analysis in analyses.items():
        expected_df = analysis(spark, small_dir)
        assertDataFrameEqual(
            store.read(table_name).select(expected_df.columns), expected_df
        )
    curve = store.read("salary_density").orderBy("point_no").toPandas()
    assert len(curve) == 200 and np.trapezoid(curve.density, curve.x) == pytest.approx(
        1, abs=0.01
    )


def test_imputation_writes_before_and_after_statistics(
    spark, small_dir, customers, store
):
    ages = customers.toPandas().age
    preparation.impute_mean_and_constants(spark, small_dir)
    null_rates = {
        (stage, column): rate
        for stage, column, *_, rate in store.read("null_shares").collect()
    }
    assert null_rates["before", "age"] == pytest.approx(ages.isna().mean()) != 0
    assert [rate for (stage, _), rate in null_rates.items() if stage == "after"] == [
        0,
        0,
        0,
    ]

    imputed_ages = preparation.impute_age_random(spark, small_dir).toPandas().age
    report = store.read("age_distribution").toPandas().set_index("age")
    assert (
        report.n_before[report.n_before > 0].to_dict() == ages.value_counts().to_dict()
    )
    assert report.n_after.to_dict() == imputed_ages.value_counts().to_dict()


def test_stacked_ensemble_metrics_match_predictions(spark, small_dir, store):
    val_pdf = evaluation.stacked_ensemble(spark, small_dir).toPandas()
    metrics = store.read("val_metrics").first()
    tp = (val_pdf.prediction * val_pdf[LABEL]).sum()
    assert (metrics.tp, metrics.fp, metrics.fn) == (
        tp,
        val_pdf.prediction.sum() - tp,
        val_pdf[LABEL].sum() - tp,
    )
    assert metrics.recall == pytest.approx(tp / val_pdf[LABEL].sum())


def test_tree_importances_are_written_in_descending_order(spark, small_dir, store):
    modelling.decision_tree_baseline(spark, small_dir)
    importances_df = store.read("importances").select(
        "_metadata.file_name", "_metadata.row_index", "importance"
    )
    importances = [row.importance for row in sorted(importances_df.collect())]
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)


def test_written_correlations_are_computed_on_train_split(
    spark, small_dir, customers, store
):
    train_pdf = with_split(customers).where(in_split("train")).toPandas()
    expected = (train_pdf.tenure / (train_pdf.age + 1e-6)).corr(train_pdf[LABEL])
    jobs.feature_engineering_job(spark, small_dir)
    correlations = {
        row[:2]: row.correlation for row in store.read("derived_correlations").collect()
    }
    assert correlations["tenure_age_ratio", LABEL] == pytest.approx(expected)

"""Tests for the physical plan properties that determine whether an analysis scales to large tables."""

import re

import pytest

from ebbwatch.cli import ANALYSES


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name):
        ANALYSES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["sample_fraction", "inject_missing_values", "split_exact_sizes"]
)
def test_row_wise_analyses_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "stratified_folds",
        "surname_churn_stats",
        "roc_area",
        "violin_stats",
        "nearest_neighbour_vote",
    ],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(plan_of, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|BroadcastNestedLoopJoin", plan_of(name)
    )


def test_threshold_sweep_scans_each_table_once_with_column_pruning_and_filter_pushdown(
    plan_of,
):
    plan = plan_of("threshold_sweep")
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "customer_id:bigint,exited:int",
        "customer_id:bigint,p_partial:double",
    ]
    assert "IsNotNull(p_partial)" in plan


def test_fixed_size_sample_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("sample_fixed_size")


def test_high_churn_reasons_evaluates_scoring_and_explanation_udfs_once_each(plan_of):
    assert (
        len(re.findall(r"\(\d+\) ArrowEvalPython", plan_of("high_churn_reasons"))) == 2
    )

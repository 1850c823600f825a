import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ebbwatch.models.binning import MAX_BINS_SETTING, BinnedRows
from ebbwatch.models.ensemble import TreeEnsemble
from ebbwatch.sources.tables import read_table
from tests.made_up import make_feature_dataframe, make_classification_data


def compute_weighted_entropy(rows, labels, weights):
    class_weights = np.bincount(labels[rows], weights[rows])
    return -sum(
        weight * np.log2(weight / class_weights.sum())
        for weight in class_weights
        if weight
    )


def test_binning_separates_distinct_values_within_max_bins_and_isolates_outliers(
    spark, configure
):
    narrow = 1e6 + np.arange(3000.0) % 255
    wide = np.append(0, 350 + np.arange(2999.0) % 600)
    df, feature_cols = make_feature_dataframe(
        spark, np.column_stack([narrow, wide, wide * np.nan]), np.arange(3000) % 2
    )
    with BinnedRows.of(df, feature_cols) as binned:
        bin_indices = binned.bins[0].numbers(np.stack([narrow, wide, wide * np.nan]))
    assert (
        bin_indices[0].tolist() == (1 + narrow - 1e6).tolist()
        and not bin_indices[2].any()
    )
    assert 230 < bin_indices[1].max() <= 255 and (bin_indices[1] == 1).sum() == 1
    configure(MAX_BINS_SETTING, "1000")
    with BinnedRows.of(df, feature_cols) as binned:
        assert binned.bins[0].widths.tolist() == [256, 602, 1]


def test_pickled_bins_do_not_depend_on_pandas(spark):
    with BinnedRows.of(
        *make_feature_dataframe(spark, *make_classification_data(100))
    ) as binned:
        assert b"pandas" not in cloudpickle.dumps(binned.bins)


def test_ensemble_round_trips_through_node_table(spark, small_dir):
    original = TreeEnsemble.from_table(read_table(spark, small_dir, "saved_trees"))
    restored = TreeEnsemble.from_table(
        original.to_table(spark).orderBy(F.desc("node_id"))
    )
    assert [tree.tolist() for tree in restored.trees] == [
        tree.tolist() for tree in original.trees
    ]


def test_rejects_node_table_with_unknown_feature_or_missing_child(spark, small_dir):
    nodes_df = read_table(spark, small_dir, "saved_trees")
    with pytest.raises(ValueError, match="shoe_size"):
        TreeEnsemble.from_table(nodes_df.replace("tenure", "shoe_size", "feature"))
    with pytest.raises(ValueError, match="child"):
        TreeEnsemble.from_table(nodes_df.where("node_depth != 2"))

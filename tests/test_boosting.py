import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from ebbwatch.models import boosting
from ebbwatch.models.binning import PARTITION_ROWS_SETTING, BinnedRows
from ebbwatch.models.blocks import FAN_IN
from ebbwatch.models.boosting import BoostSettings, boost, fit_boosted
from ebbwatch.models.ensemble import LEAF
from ebbwatch.models.passes import ClusterRows
from ebbwatch.schema import KEY
from tests.brute_force import all_splits, rows_by_node, sigmoid, tree_scores
from tests.made_up import make_feature_dataframe, make_classification_data

SETTINGS = BoostSettings(
    rounds=60, max_depth=3, min_leaf_rows=10, l1=0.5, l2=2.0, leaver_weight=3.0
)
VALUES, LABELS = make_classification_data(800, null_share=0.1)
WEIGHTS = 1.0 + 2 * LABELS
PRIOR = np.log(3 * LABELS.sum() / (1 - LABELS).sum())


@pytest.fixture(scope="module")
def training(spark):
    return make_feature_dataframe(spark, VALUES, LABELS)


@pytest.fixture
def rounds_grown(monkeypatch):
    """Record the number of boosting rounds in each fit submitted to the cluster, in order."""
    original_train_all = boosting.train_all
    round_counts = []

    def train_all_spy(binned, train, *sizes):
        trees = original_train_all(binned, train, *sizes)
        round_counts.extend(len(trees[key]) for key in sorted(trees))
        return trees

    monkeypatch.setattr(boosting, "train_all", train_all_spy)
    return round_counts


def compute_newton_step(settings, mask, log_odds):
    """Return the regularised Newton step for the selected rows and its gain (twice the loss reduction)."""
    probabilities = sigmoid(log_odds[mask])
    gradient = WEIGHTS[mask] @ (probabilities - LABELS[mask])
    thresholded_neg_gradient = -np.sign(gradient) * max(abs(gradient) - settings.l1, 0)
    step = thresholded_neg_gradient / (
        WEIGHTS[mask] @ (probabilities * (1 - probabilities)) + settings.l2
    )
    return step, step * thresholded_neg_gradient


def stages(model):
    """Yield each tree, excluding the prior, with the log odds accumulated before that round."""
    trees = [tree.copy() for tree in model.trees]
    log_odds = np.full(len(LABELS), PRIOR)
    trees[0]["value"] -= PRIOR
    for tree in trees:
        yield tree, log_odds
        log_odds = log_odds + tree_scores([tree], VALUES)


def as_bytes(model):
    return [tree.tobytes() for tree in model.trees]


@pytest.mark.parametrize("settings", [replace(SETTINGS, feature_share=1.0)])
def test_splits_and_leaves_are_optimal_given_previous_trees(training, settings):
    (model,) = fit_boosted(*training, [settings])
    assert len(model.trees) == settings.rounds
    for round_idx, (tree, log_odds) in enumerate(stages(model)):
        masks, sampled_features = (
            rows_by_node(tree, VALUES),
            VALUES[:, settings.features_of(round_idx, VALUES.shape[1])],
        )
        for node_idx, node in enumerate(tree):
            assert node["cover"] == masks[node_idx].sum() >= settings.min_leaf_rows
            step, node_gain = compute_newton_step(settings, masks[node_idx], log_odds)
            candidate_splits = all_splits(
                sampled_features, masks[node_idx], settings.min_leaf_rows
            )
            best_gain = max(
                (
                    sum(
                        compute_newton_step(settings, mask, log_odds)[1]
                        for mask in split
                    )
                    for split in candidate_splits
                ),
                default=0,
            )
            if node["feature"] == LEAF:
                assert node["value"] == pytest.approx(settings.rate * step, abs=1e-6)
                assert (
                    node["depth"] == settings.max_depth or best_gain <= node_gain + 1e-4
                )
            else:
                actual_gain = sum(
                    compute_newton_step(settings, masks[node[side]], log_odds)[1]
                    for side in ("left", "right")
                )
                assert actual_gain == pytest.approx(best_gain, rel=1e-5)


def test_cover_is_correct_for_trees_with_over_256_nodes(spark):
    features, labels = make_classification_data(4000, null_share=0.1)
    settings = BoostSettings(
        rounds=2,
        max_depth=12,
        max_leaves=400,
        min_leaf_rows=1,
        feature_share=1.0,
        l2=0.0,
    )
    (model,) = fit_boosted(*make_feature_dataframe(spark, features, labels), [settings])
    for tree in model.trees:
        assert len(tree) > 256
        assert all(
            tree["cover"][node_idx] == mask.sum()
            for node_idx, mask in rows_by_node(tree, features).items()
        )


def test_trees_respect_max_leaves_and_feature_share(training):
    settings = replace(
        SETTINGS, rounds=12, max_depth=9, max_leaves=7, feature_share=0.5
    )
    (model,) = fit_boosted(*training, [settings])
    assert {(tree["feature"] == LEAF).sum() for tree in model.trees} == {7}
    assert all(len(set(tree["feature"]) - {LEAF}) <= 2 for tree in model.trees)


def test_partition_count_scales_with_row_count_without_cap(training, configure):
    (df, feature_names), n_partitions = training, []
    configure(PARTITION_ROWS_SETTING, "2")
    for n_rows in (4, 40, 400, 800):
        with BinnedRows.of(df.limit(n_rows), feature_names) as binned:
            n_partitions.append(binned.blocks.getNumPartitions())
    assert (
        n_partitions == sorted(set(n_partitions))
        and n_partitions[0] == 2
        and n_partitions[-1] > FAN_IN
    )


def test_batched_training_matches_separate_training(training, configure):
    df, feature_names = training
    configs = [
        replace(SETTINGS, rounds=25),
        replace(SETTINGS, rounds=4, leaver_weight=None),
    ]
    separate_models = fit_boosted(
        df.where(F.col(KEY) % 2 == 1),
        feature_names,
        [replace(SETTINGS, rounds=14), configs[1]],
    )
    configure(PARTITION_ROWS_SETTING, "100")
    with BinnedRows.of(
        df.withColumn("half", F.col(KEY) % 2), feature_names, sets="half"
    ) as binned:
        batched_models = boost(binned, configs)
    assert as_bytes(batched_models[1][0].first(14)) == as_bytes(separate_models[0])
    assert (
        as_bytes(batched_models[1][1])
        == as_bytes(separate_models[1])
        != as_bytes(batched_models[0][1])
    )


def test_schedules_longest_fits_first_and_returns_models_in_input_order(
    training, rounds_grown
):
    models = fit_boosted(
        *training, [replace(SETTINGS, rounds=n, seed=n) for n in (2, 9, 5)]
    )
    assert rounds_grown == [9, 5, 2] and [len(model.trees) for model in models] == [
        2,
        9,
        5,
    ]


def test_models_differing_only_in_rounds_share_trees(training, rounds_grown):
    configs = [
        replace(SETTINGS, rounds=3),
        replace(SETTINGS, rounds=8),
        replace(SETTINGS, rounds=3, l2=9.0),
    ]
    batched_models = fit_boosted(*training, configs)
    assert rounds_grown == [8, 3]
    assert list(map(as_bytes, batched_models)) == [
        as_bytes(fit_boosted(*training, [config])[0]) for config in configs
    ]


@pytest.mark.parametrize("n_partitions", [3, 12, FAN_IN + 8])
def test_aggregation_collects_under_two_histograms_for_any_partition_count(
    spark, monkeypatch, n_partitions
):
    histogram = np.random.default_rng(0).integers(-(2**20), 2**20, (3, 4, 500))
    histogram[0, 0, :2] = 2**55, -(2**55)
    original_collect, result_sizes = RDD.collect, []

    def collect_spy(rdd):
        collected = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(collected)))
        return collected

    monkeypatch.setattr(RDD, "collect", collect_spy)
    rows = ClusterRows(
        spark.sparkContext.parallelize(range(n_partitions - 1), n_partitions)
    )
    sums = rows.total(lambda block: {(0, 0): histogram})
    assert sums[0, 0].tolist() == ((n_partitions - 1) * histogram).tolist()
    assert 0 < sum(result_sizes) < 2 * histogram.nbytes


def test_cache_eviction_does_not_change_model(spark, training, configure, monkeypatch):
    settings = replace(SETTINGS, rounds=40, max_depth=2)
    (baseline,) = fit_boosted(*training, [settings])
    original_total, block_rdds = ClusterRows.total, []

    def total_with_cache_eviction(rows, measure):
        block_rdds.append(rows.blocks)
        if len(block_rdds) % 30 == 0:
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        return original_total(rows, measure)

    configure(PARTITION_ROWS_SETTING, "400")
    monkeypatch.setattr(ClusterRows, "total", total_with_cache_eviction)
    assert as_bytes(fit_boosted(*training, [settings])[0]) == as_bytes(baseline)
    assert any(rdd.isCheckpointed() for rdd in block_rdds)


def test_training_unpersists_rdds_and_scores_match_reference(
    spark, training, configure
):
    df, feature_names = training
    configure(PARTITION_ROWS_SETTING, "400")
    n_cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    (model,) = fit_boosted(df, feature_names, [replace(SETTINGS, rounds=30)])
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached
    scores = df.withColumn("score", model.score()).orderBy(KEY).toPandas().score
    assert scores.tolist() == tree_scores(model.trees, VALUES).tolist()


@pytest.mark.parametrize(
    "mistake", [{"rounds": 0}, {"rate": 0.0}, {"feature_share": 1.5}, {"l1": -1.0}]
)
def test_rejects_invalid_settings(mistake):
    with pytest.raises(ValueError):
        replace(SETTINGS, **mistake)

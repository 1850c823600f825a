"""Small test cases with expected values calculated by hand, independently of the SQL statements."""

import pytest

from ebbwatch.operators import evaluation
from ebbwatch.operators.drift import attribute_drift
from ebbwatch.operators.features import FeatureBuilder
from ebbwatch.schema import KEY, LABEL, MODEL_FEATURES
from ebbwatch.sources.tables import create_local_table
from tests.made_up import make_dataframe


@pytest.fixture
def scored(spark):
    rows = [(0.1, 0, "a"), (0.4, 1, "a"), (0.4, 0, "a"), (0.8, 1, "a"), (1.0, 1, None)]
    return create_local_table(spark, rows, f"p double, {LABEL} int, segment string")


def assert_rows_approx_equal(result_df, expected):
    actual = result_df.orderBy(result_df.columns).collect()
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


def test_builds_all_model_features(spark):
    full_record = {
        **{
            "surname": "A",
            "credit_score": 600,
            "geography": "Spain",
            "gender": "Male",
            "age": 25,
            "tenure": 5,
        },
        **{
            "balance": 300.0,
            "num_of_products": 2,
            "has_cr_card": 1,
            "is_active_member": 0,
        },
        **{"estimated_salary": 1200.0, LABEL: 1},
    }
    partial_records = [
        {"surname": "A", "age": -1, LABEL: 0},
        {"surname": "A", LABEL: 1},
        {"surname": "a", LABEL: 0},
    ]
    df = make_dataframe(
        spark,
        "bank_customers",
        [{KEY: i, **row} for i, row in enumerate([full_record, *partial_records])],
    )
    builder = FeatureBuilder.fit(df)
    feature_rows = builder.build(df).orderBy(KEY).select(*MODEL_FEATURES).collect()
    assert feature_rows[0][:11] == pytest.approx(
        (600, 25, 5, 300, 2, 1200, 2 / 3, 150, 0.25, 0.2, 10 / 3)
    )
    assert feature_rows[0][11:] == (1, 1, 0, 0, 0, 1)
    assert feature_rows[1][7:] == (None, None, None, None, -1, None, None, 0, 0, 0)
    leave_one_out_rows = builder.training_rows(df).orderBy(KEY).collect()
    assert [row.surname_enc for row in leave_one_out_rows] == pytest.approx(
        [1 / 2, 1, 1 / 2, 2 / 3]
    )


def test_precision_and_recall_at_every_threshold(scored):
    assert_rows_approx_equal(
        evaluation.evaluate_all_thresholds(scored, "p"),
        [
            (0.1, 3, 1, 0, 3 / 4, 1, 6 / 7, True, True),
            (0.4, 2, 0, 1, 1, 2 / 3, 4 / 5, False, False),
            (0.8, 1, 0, 2, 1, 1 / 3, 1 / 2, False, False),
            (1.0, 0, 0, 3, 0, 0, 0, False, False),
        ],
    )


def test_metrics_by_segment(scored):
    expected = [("UNK", 1, 1, 1, 1, 1, None), ("a", 4, 1 / 2, 1 / 4, 1, 1 / 2, 3.5 / 4)]
    assert_rows_approx_equal(
        evaluation.evaluate_segments(scored, ["segment"], "p", 0.45), expected
    )


def test_calibration_curve(scored):
    assert_rows_approx_equal(
        evaluation.calibration_curve(scored, "p", n_bands=2),
        [(0, 3, 0.3, 1 / 3), (1, 2, 0.9, 1)],
    )


def test_campaigns_do_not_split_tied_customers(scored):
    expected = [
        (10, None, 0, 0, None, None),
        (60, 0.8, 2, 2, 2 / 3, 5 / 3),
        (80, 0.4, 4, 3, 1, 5 / 4),
    ]
    assert_rows_approx_equal(
        evaluation.campaign_gains(scored, "p", [10, 60, 80]), expected
    )


def test_drift_distances(spark):
    train_df = create_local_table(
        spark, [(1, "a"), (2, "a"), (3, "b"), (4, "b")], "x int, y string"
    )
    feed_df = create_local_table(
        spark, [(3, "a"), (5, "c"), (None, "c")], "x int, y string"
    )
    drift_df = attribute_drift(train_df, feed_df, ["x"], ["y"]).select(
        "attribute", "n_train", "n_feed", "distance"
    )
    assert_rows_approx_equal(drift_df, [("x", 4, 2, 1 / 2), ("y", 4, 3, 2 / 3)])

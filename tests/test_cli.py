import pytest

from ebbwatch.cli import main
from ebbwatch.models.boosting import BoostSettings
from ebbwatch.models.scorer import ChurnScorer
from ebbwatch.plans.reporting import REPORT_TABLE
from ebbwatch.sources.tables import table_path


def test_report_accepts_node_table_or_saved_model(customers, small_dir, store):
    snapshot_path = table_path(small_dir, "bank_customers")
    common_args = ["report", "--input", snapshot_path, "--output", store.root]
    main(
        [
            *common_args,
            "--model",
            table_path(small_dir, "saved_trees"),
            "--snapshot",
            snapshot_path,
        ]
    )
    ChurnScorer.train(customers, BoostSettings(rounds=3)).save(store.section("model"))
    main([*common_args, "--model", store.section("model").root, "--threshold", "0.5"])
    assert store.latest_version(REPORT_TABLE) == 2


def test_report_with_node_table_requires_snapshot(small_dir, store):
    snapshot_path = table_path(small_dir, "bank_customers")
    nodes_path = table_path(small_dir, "saved_trees")
    with pytest.raises(SystemExit, match="--snapshot"):
        main(
            [
                "report",
                "--input",
                snapshot_path,
                "--output",
                store.root,
                "--model",
                nodes_path,
            ]
        )


def test_analyse_writes_and_prints_result(small_dir, store, capsys):
    main(["analyse", "split_balance", "--input", small_dir, "--output", store.root])
    assert store.read("split_balance").count() == 3
    assert "churn_rate" in capsys.readouterr().out


def test_retrain_creates_initial_version_if_missing(small_dir, store):
    snapshot_path = table_path(small_dir, "bank_customers")
    new_customers_path = table_path(small_dir, "holdout_customers")
    main(
        [
            "retrain",
            "--snapshot",
            snapshot_path,
            "--input",
            new_customers_path,
            "--output",
            store.root,
        ]
    )
    assert store.latest_version("coefficients") == 2

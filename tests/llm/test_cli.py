import pytest

from ebbwatch.llm.cli import main
from ebbwatch.llm.queries import read_corpus_table
from ebbwatch.sources.tables import table_path


def test_output_table_is_named_after_operator(spark, small_dir, store):
    main(["fingerprints", "--input", small_dir, "--output", store.root])
    assert (
        store.read("fingerprints").count()
        == read_corpus_table(spark, small_dir).count()
    )


def test_saved_model_reproduces_scores_on_unlabelled_input(
    spark, small_dir, store, tmp_path
):
    unlabelled_dir = str(tmp_path / "unlabelled")
    inference_store = store.section("later")
    read_corpus_table(spark, small_dir).write.parquet(
        table_path(unlabelled_dir, "documents")
    )
    main(["quality", "--input", small_dir, "--output", store.root])
    main(
        [
            "quality",
            "--input",
            unlabelled_dir,
            "--output",
            inference_store.root,
            "--model",
            store.root,
        ]
    )
    assert sorted(inference_store.read("quality").collect()) == sorted(
        store.read("quality").collect()
    )


def test_rejects_model_option_for_operator_without_model(small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "urls",
                "--input",
                small_dir,
                "--output",
                str(tmp_path),
                "--model",
                str(tmp_path),
            ]
        )
    assert "urls uses no model" in capsys.readouterr().err

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import queries
from ebbwatch.llm.quality import (
    QualityModel,
    QualitySettings,
    fit_linear_svm,
    ngram_features,
)
from ebbwatch.llm.sparse import SampleLimits, SparseRows, collect_labelled_sample
from ebbwatch.llm.toxicity import ToxicityModel, fit_ordinal_regression, word_features
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents, generate_text


def dense_to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    n_rows, n_columns = matrix.shape
    return SparseRows(
        np.tile(np.arange(n_columns), n_rows),
        matrix.ravel(),
        np.arange(n_rows + 1) * n_columns,
    )


def generate_toxic_text(rng: random.Random, grade: int) -> str:
    """Generate synthetic text whose proportion of insults increases with the toxicity grade."""
    words = generate_text(rng, 100, 300).split()
    for index in rng.sample(range(100), (0, 3, 10, 25)[grade]):
        words[index] = rng.choice(["Dolt!", "oaf", "nitwit,", "buffoon"])
    return " ".join(words)


def holdout_confusion_counts(
    spark, scored, data_dir: str, prediction_expr, label_expr
) -> dict:
    labelled = (
        scored.filter("held_out")
        .alias("scored")
        .join(
            queries.read_corpus_table(spark, data_dir, "labels").alias("labels"),
            "doc_id",
        )
    )
    counts = (
        labelled.groupBy(F.expr(prediction_expr), F.expr(label_expr)).count().collect()
    )
    return {(a, b): 0 for a in (False, True) for b in (False, True)} | {
        (a, b): n for a, b, n in counts
    }


def test_quality_on_held_out_labels(spark, medium_dir):
    scored = queries.quality_scores(spark, medium_dir)
    counts = holdout_confusion_counts(
        spark, scored, medium_dir, "predicted = 1", "quality = 1"
    )
    assert counts[False, True] <= 0.02 * counts[True, True]
    assert counts[False, False] >= 4 * counts[True, False]


def test_toxicity_on_held_out_labels(spark, large_dir):
    graded = queries.toxicity_grades(spark, large_dir)
    counts = holdout_confusion_counts(
        spark, graded, large_dir, "scored.toxic", "labels.toxic = 1"
    )
    assert counts[True, False] <= 0.01 * counts[False, False]
    assert counts[True, True] >= 0.85 * (counts[True, True] + counts[False, True])


def test_svm_dual_descent_converges_to_primal_optimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 3))
    labels = np.sign(features @ [1, -2, 0] + 0.5 + rng.normal(size=200))
    weights, bias = fit_linear_svm(
        dense_to_sparse_rows(features),
        labels > 0,
        np.arange(200),
        QualitySettings(cost=0.5, tolerance=1e-5),
    )

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 0.5
            * np.maximum(0, 1 - labels * (features @ params[:3] + params[3])).sum()
        )

    solution = np.append(weights[:3], bias)
    assert all(
        objective(solution) <= objective(solution + delta) + 1e-4
        for delta in rng.normal(0, 0.02, (500, 4))
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_linear_svm(
            dense_to_sparse_rows(features),
            labels > 0,
            np.arange(200),
            QualitySettings(max_epochs=1),
        )


def test_ordinal_regression_recovers_known_parameters():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(20_000, 2))
    grades = np.searchsorted(
        [-1, 0.5, 3], features @ [2, -1] + rng.logistic(size=20_000)
    )
    weights, thresholds = fit_ordinal_regression(
        dense_to_sparse_rows(features), grades, 1e-3
    )
    assert [*weights[:2], *thresholds] == pytest.approx([2, -1, -1, 0.5, 3], abs=0.07)


def test_predicted_severity_matches_held_out_grades(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_toxic_text(rng, doc_id % 4), doc_id % 4)
        for doc_id in range(600)
    ]
    docs = create_documents(spark, rows, "doc_id long, text string, grade int")
    model = ToxicityModel.train(docs, docs.filter("doc_id < 400"))
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    predictions = model.grade(docs.filter("doc_id >= 400")).collect()
    assert (
        np.mean([abs(row.expected_severity - row.doc_id % 4) for row in predictions])
        < 0.1
    )
    assert all(row.toxic == (row.doc_id % 4 > 0) for row in predictions)

    edge_cases = [
        (None, text) for text in [*EDGE_CASE_TEXTS * 2, generate_text(rng, 200_000)]
    ]
    assert [
        row.grade for row in model.grade(create_documents(spark, edge_cases)).collect()
    ] == [0] * len(edge_cases)


@pytest.mark.parametrize("featurize", [ngram_features, word_features])
def test_features_are_independent_of_batching(featurize):
    texts = pa.array(["a a", "a", "A a", "", "b!! B", *EDGE_CASE_TEXTS[1:], "end end"])
    batched = featurize(texts)
    for index in range(len(texts)):
        single = featurize(texts.slice(index, 1))
        row_slice = slice(*batched.bounds[index : index + 2])
        assert single.columns.tolist() == batched.columns[row_slice].tolist()
        assert single.values.tolist() == batched.values[row_slice].tolist()


def test_sample_respects_limits_and_ignores_partitioning_and_duplicates(spark):
    rows = [(doc_id, f"text {doc_id:03d}", doc_id % 2) for doc_id in range(100)] + [
        (None, "x", 1),
        (200, "y", None),
    ]
    docs = create_documents(spark, rows, "doc_id long, text string, label int")
    features, labels = collect_labelled_sample(
        docs, docs, word_features, SampleLimits(max_documents=30)
    )
    duplicated = docs.union(docs).repartition(7)
    subset, subset_labels = collect_labelled_sample(
        duplicated, duplicated, word_features, SampleLimits(max_bytes=8 * 20)
    )
    assert len(features) == 30 and subset_labels.tolist() == labels[:20].tolist()
    assert subset.columns.tolist() == features.columns[: features.bounds[20]].tolist()


@pytest.mark.parametrize("n_rows", [0, len(EDGE_CASE_TEXTS)])
def test_models_trained_without_bad_examples_accept_all_documents(spark, n_rows):
    rows = [(doc_id, text, 1, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    docs = create_documents(
        spark, rows, "doc_id long, text string, quality int, toxic int"
    )
    train_docs = docs.filter(F.col("doc_id") < n_rows)
    quality = QualityModel.train(train_docs, train_docs)
    toxicity = ToxicityModel.train_on_flags(train_docs, train_docs)
    assert sorted(quality.keep_good(docs).collect()) == sorted(docs.collect())
    assert not any(row.toxic for row in toxicity.grade(docs).collect())
    assert (
        quality.keep_good(train_docs).count()
        == toxicity.grade(train_docs).count()
        == n_rows
    )

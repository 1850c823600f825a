"""Predictions, confusion matrix counts and classification metrics. Churn is the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.schema import LABEL

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")

# SQL expressions over the confusion matrix counts. 0/0 evaluates to 0, except for hard_auc (the
# ROC AUC of the binary predictions), which is null unless both classes are present.
_METRIC_EXPRESSIONS = {
    "n_rows": "tp + fp + fn + tn",
    "n_leavers": "tp + fn",
    "accuracy": "coalesce(try_divide(tp + tn, tp + fp + fn + tn), 0)",
    "precision_score": "coalesce(try_divide(tp, tp + fp), 0)",
    "recall": "coalesce(try_divide(tp, tp + fn), 0)",
    "specificity": "coalesce(try_divide(tn, tn + fp), 0)",
    "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)",
    "hard_auc": "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2",
}


def predict_above(score_col: str, threshold: float | Column) -> Column:
    """Predict 1 if the score is strictly above the threshold, otherwise 0."""
    return (F.col(score_col) > threshold).cast("int").alias("prediction")


def predict_at_or_above(score_col: str, threshold: float | Column) -> Column:
    """Predict 1 if the score is at or above the threshold, otherwise 0."""
    return (F.col(score_col) >= threshold).cast("int").alias("prediction")


def confusion_aggregates(prediction: Column, label_col: str = LABEL) -> list[Column]:
    """Return aggregate expressions for the four confusion matrix counts."""
    predicted_pos = prediction == 1
    actual_pos = F.col(label_col) == 1
    cells = (
        predicted_pos & actual_pos,
        predicted_pos & ~actual_pos,
        ~predicted_pos & actual_pos,
        ~predicted_pos & ~actual_pos,
    )
    return [F.count_if(cell).alias(name) for name, cell in zip(CONFUSION_CELLS, cells)]


def metric_column(name: str) -> Column:
    """Return an expression that computes the named metric from the tp, fp, fn and tn columns."""
    return F.expr(_METRIC_EXPRESSIONS[name])


def metric_columns(*names: str) -> list[Column]:
    """Return one expression per metric, aliased to the metric name."""
    return [metric_column(name).alias(name) for name in names]

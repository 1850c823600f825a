"""Evaluation of model scores and predictions against observed churn labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import quoted, divide_or_zero
from ebbwatch.functions.metrics import (
    confusion_aggregates,
    metric_column,
    metric_columns,
    predict_above,
)
from ebbwatch.operators.ordering import with_running_totals
from ebbwatch.operators.reshaping import fill_missing_keys
from ebbwatch.schema import DECISION_THRESHOLD, KEY, LABEL
from ebbwatch.sources.scratch import materialize

# Precision, recall and F1 should each exceed this for a model to be worth acting on.
QUALITY_TARGET = 0.7
SWEEP_PERCENTS = (40, 45, 50, 55, 60)


def with_outcomes(
    scores_df: DataFrame, customers_df: DataFrame, filled: Sequence[str] = ()
) -> DataFrame:
    """Inner-join logged scores to customers, dropping scores with a null in any `filled` column."""
    for column in filled:
        scores_df = scores_df.filter(F.col(column).isNotNull())
    return scores_df.join(customers_df, KEY)


def stack_scores(
    df: DataFrame, score_columns: Mapping[str, str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot per-model score columns into `model` and `probability`, dropping null scores."""
    model_columns = [
        F.col(column).alias(model) for model, column in score_columns.items()
    ]
    long_df = df.select(*id_columns, *model_columns).unpivot(
        list(id_columns), None, "model", "probability"
    )
    return long_df.filter(F.col("probability").isNotNull())


def confusion_counts(
    df: DataFrame, prediction: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion matrix counts (tp, fp, fn, tn) per group."""
    return df.groupBy(*by).agg(*confusion_aggregates(prediction))


def compare_predictions(
    df: DataFrame,
    variant_column: str,
    predictions: Mapping[object, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts for several predictions in one pass, ignoring null predictions."""
    count_structs = [
        F.struct(
            F.lit(variant).alias(variant_column), *confusion_aggregates(prediction)
        )
        for variant, prediction in predictions.items()
    ]
    counts_df = df.groupBy(*by).agg(F.array(*count_structs).alias("entries"))
    return counts_df.select(*by, F.inline("entries"))


def sweep_thresholds(
    df: DataFrame, score_column: str, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute confusion counts and metrics at each threshold, given as a percentage."""
    predictions = {
        percent: predict_above(score_column, percent / 100) for percent in percents
    }
    counts_df = compare_predictions(df, "threshold_pct", predictions)
    return counts_df.select(
        "*", *metric_columns("accuracy", "precision_score", "recall", "f1")
    )


def per_class_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class, macro-averaged and weighted precision, recall and F1 from confusion counts."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    n_negatives, n_positives = tn + fp, tp + fn

    def compute_metrics(
        n_correct: Column, n_predicted: Column, support: Column
    ) -> dict[str, Column]:
        return {
            "precision_score": divide_or_zero(n_correct, n_predicted),
            "recall": divide_or_zero(n_correct, support),
            "f1": divide_or_zero(2 * n_correct, n_predicted + support),
        }

    neg_metrics = compute_metrics(tn, tn + fn, n_negatives)
    pos_metrics = compute_metrics(tp, tp + fp, n_positives)

    def average_metrics(neg_weight: Column, pos_weight: Column) -> dict[str, Column]:
        total_weight = neg_weight + pos_weight
        return {
            name: divide_or_zero(
                neg_weight * value + pos_weight * pos_metrics[name], total_weight
            )
            for name, value in neg_metrics.items()
        }

    def build_entry(name: str, metrics: dict[str, Column], support: Column) -> Column:
        fields = [value.alias(field) for field, value in metrics.items()]
        return F.struct(F.lit(name).alias("entry"), *fields, support.alias("support"))

    entries = F.array(
        build_entry("0", neg_metrics, n_negatives),
        build_entry("1", pos_metrics, n_positives),
        build_entry(
            "macro", average_metrics(F.lit(1), F.lit(1)), n_negatives + n_positives
        ),
        build_entry(
            "weighted",
            average_metrics(n_negatives, n_positives),
            n_negatives + n_positives,
        ),
    )
    return counts_df.select(*by, F.inline(entries), *metric_columns("accuracy"))


def count_outcomes_by_score(
    df: DataFrame, score_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count churners and non-churners at each distinct score, below it (`_before`) and per group (`_total`)."""
    counts_df = (
        df.filter(F.col(score_column).isNotNull())
        .groupBy(*by, score_column)
        .agg(F.sum(LABEL).alias("leavers"), F.sum(1 - F.col(LABEL)).alias("stayers"))
    )
    count_columns = {"leavers": F.col("leavers"), "stayers": F.col("stayers")}
    return with_running_totals(counts_df, [score_column], count_columns, by)


def evaluate_scores(
    df: DataFrame, score_column: str, prediction: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and exact ROC AUC per group; `prediction` must depend only on the score.

    AUC is the fraction of churner/non-churner pairs in which the churner scores higher, with ties
    counting as half. It uses cumulative counts over distinct scores, avoiding a cross join.
    """
    is_predicted_positive = prediction == 1

    def sum_where(column: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(column))))

    concordant_pairs_sql = "sum(leavers * (stayers_before + stayers / 2))"
    total_pairs_sql = "cast(sum(leavers) as double) * sum(stayers)"
    return (
        count_outcomes_by_score(df, score_column, by)
        .groupBy(*by)
        .agg(
            sum_where("leavers", is_predicted_positive).alias("tp"),
            sum_where("stayers", is_predicted_positive).alias("fp"),
            sum_where("leavers", ~is_predicted_positive).alias("fn"),
            sum_where("stayers", ~is_predicted_positive).alias("tn"),
            F.expr(f"try_divide({concordant_pairs_sql}, {total_pairs_sql})").alias(
                "roc_auc"
            ),
        )
    )


def evaluate_at_decision_threshold(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Run `evaluate_scores` on the `probability` column at the bank's decision threshold."""
    prediction = predict_above("probability", DECISION_THRESHOLD)
    return evaluate_scores(scored_df, "probability", prediction, by)


def evaluate_all_thresholds(
    df: DataFrame, score_column: str, quality_target: float = QUALITY_TARGET
) -> DataFrame:
    """Compute precision, recall and F1 using each distinct score as an exclusive threshold.

    `is_best` flags the row with the highest F1, breaking ties by the lowest threshold.
    """
    curve_df = materialize(
        count_outcomes_by_score(df, score_column)
        .select(
            F.col(score_column).alias("threshold"),
            F.expr("leavers_total - leavers_before - leavers as tp"),
            F.expr("stayers_total - stayers_before - stayers as fp"),
            F.expr("leavers_before + leavers as fn"),
        )
        .select("*", *metric_columns("precision_score", "recall", "f1"))
    )
    best_row = curve_df.orderBy(F.desc("f1"), "threshold").first()
    return curve_df.withColumns(
        {
            "meets_goal": F.least("precision_score", "recall", "f1") > quality_target,
            "is_best": F.col("threshold") == (best_row and best_row["threshold"]),
        }
    )


def campaign_gains(
    df: DataFrame, score_column: str, percents: Sequence[int] = range(5, 101, 5)
) -> DataFrame:
    """Compute cumulative gains: churners reached by contacting each top percentage of customers by score.

    Customers with tied scores are contacted together, so the cutoff is the lowest score that stays
    within budget. `lift` is the churn rate among contacted customers divided by the overall rate.
    """
    reach_df = count_outcomes_by_score(df, score_column).selectExpr(
        f"{quoted(score_column)} as score",
        "leavers_total - leavers_before as reached",
        "leavers_total - leavers_before + stayers_total - stayers_before as contacted",
        "leavers_total",
        "leavers_total + stayers_total as n_total",
    )
    gains_df = (
        reach_df.withColumn("budget_pct", F.explode(F.lit(list(percents))))
        .filter("100 * contacted <= budget_pct * n_total")
        .groupBy("budget_pct")
        .agg(
            F.min("score").alias("lowest_score"),
            F.max("contacted").alias("n_contacted"),
            F.max("reached").alias("n_leavers_reached"),
            F.expr("try_divide(max(reached), max(leavers_total))").alias(
                "leaver_share"
            ),
            F.expr("max(contacted) / max(n_total)").alias("contacted_share"),
        )
        .withColumn("lift", F.col("leaver_share") / F.col("contacted_share"))
        .drop("contacted_share")
    )
    return fill_missing_keys(
        gains_df, "budget_pct", percents, zeros=["n_contacted", "n_leavers_reached"]
    )


def calibration_curve(
    df: DataFrame, score_column: str, by: Sequence[str] = (), n_bands: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed churn rate in equal-width probability bins."""
    bin_index = F.least(
        F.floor(F.col(score_column) * n_bands), F.lit(n_bands - 1)
    ).cast("int")
    return (
        df.filter(F.col(score_column).isNotNull())
        .groupBy(*by, bin_index.alias("band"))
        .agg(
            F.count("*").alias("n"),
            F.avg(score_column).alias("mean_probability"),
            F.avg(LABEL).alias("churn_rate"),
        )
    )


def evaluate_segments(
    df: DataFrame, segment_columns: Sequence[str], score_column: str, threshold: float
) -> DataFrame:
    """Compute churn rate and model metrics grouped by the string segment columns; nulls become 'UNK'."""
    filled_df = df.fillna("UNK", subset=list(segment_columns))
    n_rows = metric_column("n_rows")
    return evaluate_scores(
        filled_df, score_column, predict_above(score_column, threshold), segment_columns
    ).select(
        *segment_columns,
        n_rows.alias("n"),
        (metric_column("n_leavers") / n_rows).alias("churn_rate"),
        ((F.col("tp") + F.col("fp")) / n_rows).alias("predicted_rate"),
        *metric_columns("precision_score", "recall"),
        "roc_auc",
    )

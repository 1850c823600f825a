"""Production model monitoring: daily performance metrics and weekly feature drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions.metrics import metric_columns, predict_above
from ebbwatch.operators.evaluation import confusion_counts, with_outcomes
from ebbwatch.operators.scaling import Scaler
from ebbwatch.operators.updates import deduplicate_updates
from ebbwatch.schema import (
    DECISION_THRESHOLD,
    KEY,
    LABEL,
    NUMERIC_ATTRIBUTES,
    DEPLOYED_SCORE_COLUMN,
)
from ebbwatch.sources.scratch import materialize_bucketed
from ebbwatch.sources.store import ResultStore
from ebbwatch.streaming.running import start
from ebbwatch.streaming.tables import StreamedTable


def daily_metrics(store: ResultStore) -> StreamedTable:
    """Return the table of confusion counts and classification metrics per scoring day."""
    schema = (
        "score_day date, tp bigint, fp bigint, fn bigint, tn bigint, "
        "precision_score double, recall double, f1 double"
    )
    return StreamedTable(store.section("daily_metrics"), schema, ["score_day"])


def weekly_drift(store: ResultStore) -> StreamedTable:
    """Return the table of non-null and null counts, mean and shift from training per week and attribute."""
    schema = "week_start date, attribute string, n_filled bigint, n_null bigint, mean double, shift double"
    return StreamedTable(
        store.section("weekly_drift"), schema, ["week_start", "attribute"]
    )


def track_daily_metrics(
    scores: DataFrame,
    customers: DataFrame,
    store: ResultStore,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start a query that updates `daily_metrics` by joining streamed scores to customer labels.

    The labels are materialized once as a bucketed table, so each micro-batch shuffles only its scores.
    """
    labels = materialize_bucketed(customers.select(KEY, LABEL), KEY)
    labelled_scores = with_outcomes(
        scores, labels, filled=["scored_at", DEPLOYED_SCORE_COLUMN]
    )
    dated_scores = labelled_scores.withColumn(
        "score_day", F.col("scored_at").cast("date")
    )
    counts = confusion_counts(
        dated_scores,
        predict_above(DEPLOYED_SCORE_COLUMN, DECISION_THRESHOLD),
        ["score_day"],
    )
    metrics = counts.select("*", *metric_columns("precision_score", "recall", "f1"))
    return [start(metrics, daily_metrics(store).write, store, "daily_metrics", every)]


def track_weekly_drift(
    feed: DataFrame, snapshot: DataFrame, store: ResultStore, every: str | None = None
) -> list[StreamingQuery]:
    """Start a query that updates `weekly_drift`. Shifts are in standard deviations of the training snapshot."""
    training_stats = Scaler.fit(snapshot, NUMERIC_ATTRIBUTES).stats
    dated_updates = feed.filter(F.col("as_of").isNotNull()).select(
        "update_id",
        F.trunc(F.col("as_of").cast("date"), "week").alias("week_start"),
        *[F.col(attribute).cast("double") for attribute in NUMERIC_ATTRIBUTES],
    )
    shift_exprs = [
        F.when(
            F.col("attribute") == attribute,
            F.try_divide(F.col("mean") - mean, F.lit(std)),
        )
        for attribute, (_, mean, std) in training_stats.items()
    ]
    drift_stats = (
        deduplicate_updates(dated_updates)
        .unpivot("week_start", list(NUMERIC_ATTRIBUTES), "attribute", "value")
        .groupBy("week_start", "attribute")
        .agg(
            F.count("value").alias("n_filled"),
            F.count_if(F.isnull("value")).alias("n_null"),
            F.avg("value").alias("mean"),
        )
        .withColumn("shift", F.coalesce(*shift_exprs))
    )
    return [start(drift_stats, weekly_drift(store).write, store, "weekly_drift", every)]

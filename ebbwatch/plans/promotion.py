"""Model promotion: deploy a retrained model only if it performs better on an out-of-time holdout."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.metrics import metric_column, metric_columns, predict_above
from ebbwatch.models.boosting import BoostSettings
from ebbwatch.models.scorer import ChurnScorer
from ebbwatch.operators.evaluation import QUALITY_TARGET, compare_predictions
from ebbwatch.plans.final_model import FINAL_SETTINGS
from ebbwatch.schema import DECISION_THRESHOLD, KEY, LABEL
from ebbwatch.sources.store import ResultStore
from ebbwatch.sources.tables import create_local_table

_ACTIVE_VERSION = "in_use"
_EVALUATION_METRICS = ("precision_score", "recall", "f1")


@dataclass(frozen=True)
class ModelVersions:
    """Versioned scorers, each with its own encodings, and a pointer to the active version.

    The pointer is replaced atomically after the version it references has been saved, so the
    active model remains loadable if a job fails at any point.
    """

    store: ResultStore

    def has_one_in_use(self) -> bool:
        """Return whether an active version exists."""
        return _ACTIVE_VERSION in self.store.names() and self.store.has(_ACTIVE_VERSION)

    def add(self, scorer: ChurnScorer) -> int:
        """Register a scorer as a new version and return its version number."""
        return scorer.save(self.store.section("versions"))

    def put_into_use(self, version: int) -> None:
        """Set the active version. Pass an earlier version to roll back a promotion."""
        self.store.write(
            _ACTIVE_VERSION,
            create_local_table(self.store.spark, [(version,)], "version int"),
        )

    def in_use(self) -> ChurnScorer:
        """Load the active version."""
        return ChurnScorer.load(
            self.store.section("versions"),
            self.store.read(_ACTIVE_VERSION).first().version,
        )


def retrain_and_promote(
    train_df: DataFrame,
    holdout_df: DataFrame,
    registry: ModelVersions,
    settings: BoostSettings = FINAL_SETTINGS,
) -> DataFrame:
    """Train a new version and promote it if its holdout F1 is strictly higher than the deployed model's.

    Writes both models' metrics, checked against the bank's target, to `quality`. Returns each holdout
    customer's probability from both models and from the resulting active model, along with both F1
    scores and the promotion decision.
    """
    scorers = {
        "deployed": registry.in_use(),
        "retrained": ChurnScorer.train(train_df, settings),
    }
    new_version = registry.add(scorers["retrained"])
    for name, scorer in scorers.items():
        holdout_df = _with_probability(holdout_df, scorer, name)
    comparison_df = registry.store.write("comparison", holdout_df)

    predictions = {
        name: predict_above(f"{name}_probability", DECISION_THRESHOLD)
        for name in scorers
    }
    quality_checks = [
        (metric_column(name) > QUALITY_TARGET).alias(f"{name}_above_goal")
        for name in _EVALUATION_METRICS
    ]
    metrics_df = compare_predictions(comparison_df, "model", predictions).select(
        "*", *metric_columns(*_EVALUATION_METRICS), *quality_checks
    )
    f1_scores = dict(
        registry.store.write("quality", metrics_df).select("model", "f1").collect()
    )
    promoted = f1_scores["retrained"] > f1_scores["deployed"]
    if promoted:
        registry.put_into_use(new_version)

    return _with_probability(comparison_df, registry.in_use(), "live").select(
        KEY,
        LABEL,
        *[f"{name}_probability" for name in scorers],
        *[F.lit(f1_scores[name]).alias(f"{name}_f1") for name in scorers],
        F.lit(promoted).alias("promoted"),
        "live_probability",
    )


def _with_probability(df: DataFrame, scorer: ChurnScorer, model_name: str) -> DataFrame:
    return scorer.score(df).select(
        *df.columns, F.col("probability").alias(f"{model_name}_probability")
    )

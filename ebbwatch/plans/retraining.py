"""Warm-start retraining of the logistic model as newly labelled customers arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbwatch.models.linear import LinearModel, fit_logistic
from ebbwatch.operators.encoding import TargetEncoding
from ebbwatch.operators.features import FeatureBuilder, TrainingSet, standardised
from ebbwatch.operators.scaling import Scaler
from ebbwatch.schema import LABEL, MODEL_FEATURES
from ebbwatch.sources.store import ResultStore


@dataclass(frozen=True)
class LogisticScorer:
    """A logistic regression with the surname target encoding and scaler from its initial training."""

    builder: FeatureBuilder
    scaler: Scaler
    model: LinearModel

    @classmethod
    def load(cls, store: ResultStore, version: int | None = None) -> "LogisticScorer":
        """Load a model version, defaulting to the latest."""
        builder = FeatureBuilder(
            TargetEncoding.from_counts(store.read("surnames"), "surname")
        )
        model = LinearModel.from_table(store.read("coefficients", version))
        return cls(builder, Scaler.from_table(store.read("scaler")), model)

    def prepare(self, customers_df: DataFrame, trained_on: bool = False) -> DataFrame:
        """Build and standardise the model's input features."""
        return standardised(self.scaler, self.builder.build(customers_df, trained_on))


def has_model(store: ResultStore) -> bool:
    """Return whether an initial model version has been fully saved."""
    return store.has("coefficients")


def train_first_version(customers_df: DataFrame, store: ResultStore) -> DataFrame:
    """Fit and save the model with its encodings and scaler, and return its coefficients."""
    if has_model(store):
        raise FileExistsError(
            f"{store.root} already holds a model; update it or use a new folder"
        )
    training_set = TrainingSet.of(customers_df)
    model = fit_logistic(
        training_set.standardised(), MODEL_FEATURES, training_set.class_weights
    )
    scaler_df = training_set.scaler.to_table(store.spark)
    store.write_all(
        {"surnames": training_set.builder.surnames.table, "scaler": scaler_df}
    )
    return store.write("coefficients", model.to_table(store.spark))


def train_next_version(
    original_df: DataFrame, new_df: DataFrame, store: ResultStore
) -> DataFrame:
    """Warm-start from the latest saved coefficients and save the result as a new version.

    `original_df` is the initial training data and `new_df` contains all customers labelled since.
    The surname encoding, scaler and class weights are frozen, so coefficients remain comparable.
    The result matches training from scratch on all rows, but takes fewer passes.
    """
    scorer = LogisticScorer.load(store)
    columns = [*MODEL_FEATURES, LABEL]
    original_features_df = scorer.prepare(original_df, trained_on=True).select(columns)
    train_df = original_features_df.unionByName(scorer.prepare(new_df).select(columns))
    model = fit_logistic(
        train_df, MODEL_FEATURES, scorer.builder.class_weights, start=scorer.model
    )
    return store.write("coefficients", model.to_table(store.spark))

"""Feature engineering for the 17 model features derived from customer attributes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import indicator, sqrt_or_null, round_two_decimals
from ebbwatch.operators.encoding import UNSEEN, TargetEncoding, encode_per_fold
from ebbwatch.operators.scaling import Scaler
from ebbwatch.operators.splitting import N_FOLDS, with_fold
from ebbwatch.operators.weighting import ClassWeights
from ebbwatch.schema import (
    ATTRIBUTES,
    CONTINUOUS_FEATURES,
    COUNTRY_FEATURES,
    DISTANCE_SCALED_FEATURES,
    KEY,
    LABEL,
    MODEL_FEATURES,
)
from ebbwatch.sources.scratch import materialize

# Added to denominators so that a zero product count, salary or age gives a large ratio instead of null.
EPSILON = 1e-6

RATIOS = {
    "bal_per_product": ("balance", "num_of_products"),
    "bal_by_est_salary": ("balance", "estimated_salary"),
    "tenure_age_ratio": ("tenure", "age"),
}


def country_indicators() -> dict[str, Column]:
    """Return one-hot indicators for the three countries the bank serves."""
    return {
        feature: indicator(F.col("geography") == country)
        for feature, country in COUNTRY_FEATURES.items()
    }


def derived_features(surname_rate: Column) -> dict[str, Column]:
    """Return the three ratio features and the age-by-surname interaction, null where undefined."""
    ratios = {
        feature: F.try_divide(numerator, F.col(denominator) + EPSILON)
        for feature, (numerator, denominator) in RATIOS.items()
    }
    return {**ratios, "age_surname_enc": sqrt_or_null(F.col("age")) * surname_rate}


def with_model_features(df: DataFrame, rounded: bool = False) -> DataFrame:
    """Add the remaining model features to a DataFrame with customer attributes and `surname_enc`."""
    surname_rate = (
        round_two_decimals(F.col("surname_enc")) if rounded else F.col("surname_enc")
    )
    gender = F.col("gender")
    return df.withColumns(
        {
            "surname_enc": surname_rate,
            **derived_features(surname_rate),
            "gender_code": F.when(gender == "Female", 0)
            .when(gender == "Male", 1)
            .otherwise(UNSEEN),
            **country_indicators(),
        }
    )


@dataclass(frozen=True)
class FeatureBuilder:
    """A fitted transformer that adds the model features to customer records.

    `rounded` rounds surname churn rates to two decimals. High-capacity models need this to limit target
    leakage: the unrounded leave-one-out rate of a common surname takes two values that reveal the label.
    """

    surnames: TargetEncoding
    rounded: bool = False

    @classmethod
    def fit(cls, train_df: DataFrame, rounded: bool = False) -> "FeatureBuilder":
        """Fit the surname target encoding on the training data."""
        return cls(TargetEncoding.fit(train_df, "surname"), rounded)

    @property
    def class_weights(self) -> ClassWeights:
        """Balanced class weights for the training data."""
        return ClassWeights.balanced(self.surnames.n_rows, self.surnames.n_leavers)

    @property
    def is_broadcast(self) -> bool:
        """Whether the surname lookup is broadcast, so adding features needs no shuffle."""
        return self.surnames.counts.is_broadcast

    def build(self, df: DataFrame, trained_on: Column | bool = False) -> DataFrame:
        """Add the model features, using leave-one-out encoding for rows flagged by `trained_on`."""
        encoded_df = self.surnames.encode(
            df, trained_on is True, surname_enc=self.surnames.rate(trained_on)
        )
        return with_model_features(encoded_df, self.rounded)

    def training_rows(self, train_df: DataFrame) -> DataFrame:
        """Return the key, label and features of the data used in `fit`, ready for repeated reads.

        Features are cheap to recompute with a broadcast join, so the result is materialized only
        when the lookup needs a shuffle.
        """
        features_df = self.build(train_df, trained_on=True).select(
            KEY, LABEL, *MODEL_FEATURES
        )
        return features_df if self.is_broadcast else materialize(features_df)


@dataclass(frozen=True)
class TrainingSet:
    """Training features, with the fitted builder and scaler needed to preprocess new data."""

    builder: FeatureBuilder
    scaler: Scaler
    rows: DataFrame

    @classmethod
    def of(cls, customers_df: DataFrame, rounded: bool = False) -> "TrainingSet":
        """Build a training set by fitting the surname target encoding and then the scaler."""
        builder = FeatureBuilder.fit(customers_df, rounded)
        features_df = builder.training_rows(customers_df)
        return cls(builder, Scaler.fit(features_df, MODEL_FEATURES), features_df)

    @property
    def class_weights(self) -> ClassWeights:
        """Balanced class weights for the training data."""
        return self.builder.class_weights

    def filled(self, df: DataFrame | None = None) -> DataFrame:
        """Return imputed, unscaled features for `df` (default: the training data)."""
        return self.scaler.fill(self._features(df))

    def standardised(self, df: DataFrame | None = None) -> DataFrame:
        """Return features for `df` (default: the training data), standardised for linear models."""
        return standardised(self.scaler, self._features(df))

    def for_distances(self, df: DataFrame | None = None) -> DataFrame:
        """Return features for `df` (default: the training data), scaled for nearest-neighbour search."""
        return for_distances(self.scaler, self._features(df))

    def _features(self, df: DataFrame | None) -> DataFrame:
        return self.rows if df is None else self.builder.build(df)


def standardised(scaler: Scaler, features_df: DataFrame) -> DataFrame:
    """Impute nulls with training means and standardise the continuous features."""
    return scaler.scale(scaler.fill(features_df), CONTINUOUS_FEATURES)


def for_distances(scaler: Scaler, features_df: DataFrame) -> DataFrame:
    """Impute nulls with training means and scale wide-range features using rounded statistics."""
    return scaler.rounded().scale(scaler.fill(features_df), DISTANCE_SCALED_FEATURES)


def build_features_per_fold(
    customers_df: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return one row per customer and cross-validation `round_no`, with features fitted for that round."""
    folds_df = materialize(
        with_fold(customers_df.select(KEY, LABEL, *ATTRIBUTES), n_folds)
    )
    encoded_df = encode_per_fold(folds_df, "surname", "surname_enc", n_folds)
    features_df = with_model_features(encoded_df, rounded=True)
    return features_df.select("round_no", "held_out", KEY, LABEL, *MODEL_FEATURES)

"""Categorical encoding, feature derivation and scaling queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import round_two_decimals
from ebbwatch.functions.vectors import feature_array
from ebbwatch.operators.auto_encoding import AutoEncoder, plan_encodings
from ebbwatch.operators.correlation import pair_correlations
from ebbwatch.operators.encoding import LabelEncoding, TargetEncoding, encode_per_fold
from ebbwatch.operators.features import FeatureBuilder, TrainingSet, derived_features
from ebbwatch.operators.reshaping import union_with_source
from ebbwatch.operators.scaling import Scaler
from ebbwatch.operators.splitting import with_fold
from ebbwatch.operators.updates import deduplicate_updates
from ebbwatch.queries.inputs import load_customers, load_feed, load_holdout_customers
from ebbwatch.schema import (
    DERIVED_FEATURES,
    DISTANCE_SCALED_FEATURES,
    KEY,
    LABEL,
    MODEL_FEATURES,
)
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.store import ResultStore


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode holdout gender, geography and surname using encodings fitted on the training set."""
    columns = ["gender", "geography", "surname"]
    holdout_df = load_holdout_customers(spark, data_dir).select(KEY, *columns)
    for column, encoding in LabelEncoding.fit_all(
        load_customers(spark, data_dir), columns
    ).items():
        holdout_df = encoding.encode(holdout_df, f"{column}_code").drop(column)
    return holdout_df


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode holdout geography three ways: all levels, last level dropped and France dropped."""
    encoding = LabelEncoding.fit(load_customers(spark, data_dir), "geography")
    ResultStore.scratch(spark, "one-hot").write("levels", encoding.levels())
    return encoding.encode(load_holdout_customers(spark, data_dir), "code").select(
        KEY,
        encoding.one_hot("code").alias("all_levels"),
        encoding.one_hot("code", without=encoding.n_levels - 1).alias("without_last"),
        encoding.one_hot("code", without=encoding.position_of("France")).alias(
            "without_france"
        ),
    )


def target_and_frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode holdout surnames with their frequency and churn rate in the training set."""
    encoding = TargetEncoding.fit(load_customers(spark, data_dir), "surname")
    holdout_df = load_holdout_customers(spark, data_dir)
    encoded_df = encoding.encode(
        holdout_df, surname_freq=encoding.frequency(), surname_mean=encoding.rate()
    )
    rounded_rate = round_two_decimals(F.col("surname_mean")).alias(
        "surname_mean_rounded"
    )
    return encoded_df.select(KEY, "surname_freq", "surname_mean", rounded_rate)


def leave_one_out_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode training surnames, excluding each customer's own label from the churn rate."""
    train_df = load_customers(spark, data_dir)
    encoding = TargetEncoding.fit(train_df, "surname")
    rate = encoding.rate(trained_on=True)
    encoded_df = encoding.encode(
        train_df, surname_freq=encoding.frequency(), surname_enc=rate
    )
    rounded_rate = round_two_decimals(F.col("surname_enc")).alias("surname_enc_rounded")
    return encoded_df.select(KEY, "surname_freq", "surname_enc", rounded_rate)


def target_encoding_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage by correlating plain and leave-one-out surname encodings with the label."""
    train_df = load_customers(spark, data_dir)
    encoding = TargetEncoding.fit(train_df, "surname")
    encoded_df = encoding.encode(
        train_df, plain=encoding.rate(), leave_one_out=encoding.rate(trained_on=True)
    )
    pairs = [("plain", LABEL), ("leave_one_out", LABEL), ("plain", "leave_one_out")]
    return pair_correlations(encoded_df, pairs).selectExpr(
        "a as series_a", "b as series_b", "correlation"
    )


def per_fold_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode surnames for each cross-validation round, excluding that round's held-out labels."""
    folds_df = materialize(
        with_fold(load_customers(spark, data_dir).select(KEY, LABEL, "surname"))
    )
    encoded_df = encode_per_fold(folds_df, "surname", "rate")
    return encoded_df.select(
        KEY,
        "round_no",
        "held_out",
        round_two_decimals(F.col("rate")).alias("surname_enc"),
    )


def encoder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select an encoding for each categorical column based on its cardinality."""
    return plan_encodings(load_customers(spark, data_dir))


def auto_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training set with a fitted `AutoEncoder` and the holdout set with its reloaded copy."""
    train_df = load_customers(spark, data_dir)
    store = ResultStore.scratch(spark, "encoder")
    encoder = AutoEncoder.fit(train_df)
    encoder.save(store)
    sources = {
        "train": encoder.to_rows(train_df, [KEY], trained_on=True),
        "holdout": AutoEncoder.load(store).to_rows(
            load_holdout_customers(spark, data_dir), [KEY]
        ),
    }
    return union_with_source("source", sources)


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive three ratio features and the age-by-surname interaction for each deduplicated feed update."""
    surname_encoding = TargetEncoding.fit(load_customers(spark, data_dir), "surname")
    input_columns = [
        "surname",
        "age",
        "tenure",
        "balance",
        "num_of_products",
        "estimated_salary",
    ]
    updates_df = deduplicate_updates(
        load_feed(spark, data_dir).select("update_id", KEY, *input_columns)
    )
    features_df = surname_encoding.encode(
        updates_df, **derived_features(surname_encoding.rate())
    )
    return features_df.select("update_id", KEY, *DERIVED_FEATURES)


def standard_scale_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a standardised feature vector for each training and holdout customer."""
    training_set = TrainingSet.of(load_customers(spark, data_dir))
    ResultStore.scratch(spark, "scaling").write(
        "scaler", training_set.scaler.to_table(spark)
    )
    vector = feature_array(MODEL_FEATURES).alias("features")
    sources = {
        "train": training_set.standardised().select(KEY, vector),
        "holdout": training_set.standardised(
            load_holdout_customers(spark, data_dir)
        ).select(KEY, vector),
    }
    return union_with_source("source", sources)


def scale_selected_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale eight holdout features using training statistics rounded to two decimals."""
    train_df = load_customers(spark, data_dir)
    builder = FeatureBuilder.fit(train_df)
    scaler = Scaler.fit(
        builder.build(train_df, trained_on=True), DISTANCE_SCALED_FEATURES
    ).rounded()
    scaled_df = scaler.scale(
        builder.build(load_holdout_customers(spark, data_dir)), if_constant=None
    )
    return scaled_df.select(KEY, *DISTANCE_SCALED_FEATURES, "tenure", "num_of_products")

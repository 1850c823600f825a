import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import round_two_decimals
from ebbwatch.operators import splitting
from ebbwatch.operators.auto_encoding import AutoEncoder, plan_encodings
from ebbwatch.operators.encoding import LabelEncoding, TargetEncoding
from ebbwatch.operators.features import build_features_per_fold
from ebbwatch.operators.imputation import impute_around_mean, impute_missing
from ebbwatch.operators.scaling import Scaler
from ebbwatch.queries.preparation import impute_age_random
from ebbwatch.schema import KEY, LABEL
from tests.made_up import make_dataframe


def make_sequential_customers(spark, n):
    return spark.range(n).selectExpr(f"id as {KEY}", f"int(id % 5 = 0) as {LABEL}")


@pytest.mark.parametrize(
    ("n", "sizes"),
    [
        (0, {}),
        (1, {"test": 1}),
        (11, {"test": 2, "val": 2, "train": 7}),
        (10_000, {"test": 1000, "val": 1080, "train": 7920}),
        (300_001, {"test": 30_001, "val": 32_400, "train": 237_600}),
    ],
)
def test_exact_split_sizes(spark, n, sizes):
    assert (
        dict(
            splitting.with_exact_split(make_sequential_customers(spark, n))
            .groupBy("split")
            .count()
            .collect()
        )
        == sizes
    )


def test_split_assignment_is_stable_when_customers_are_added(spark):
    original_rows = splitting.with_split(
        make_sequential_customers(spark, 200)
    ).collect()
    assert set(original_rows) < set(
        splitting.with_split(make_sequential_customers(spark, 400)).collect()
    )


def test_rounds_half_to_even(spark):
    rounded_df = spark.range(1).select(
        [round_two_decimals(F.lit(value)) for value in (0.125, 0.375, -0.125)]
    )
    assert tuple(rounded_df.first()) == (0.12, 0.38, -0.12)


def test_imputed_ages_are_normally_distributed_and_independent_of_row_order(spark):
    df = make_sequential_customers(spark, 20_000).withColumn(
        "age", F.when(F.col(LABEL) == 1, 40)
    )
    imputed_df = impute_around_mean(df, "age", 3.0)
    mean, stddev = (
        imputed_df.filter(F.col(LABEL) == 0).agg(F.avg("age"), F.stddev("age")).first()
    )
    assert mean == pytest.approx(39.5, abs=12 / math.sqrt(16_000))
    assert stddev == pytest.approx(3, abs=0.1)
    assert sorted(imputed_df.collect()) == sorted(
        impute_around_mean(df.repartition(3), "age", 3.0).collect()
    )


def test_imputation_leaves_all_null_column_unchanged(spark):
    df = make_sequential_customers(spark, 3).withColumn("age", F.lit(None).cast("int"))
    assert {
        (row.age, row.n_imputed) for row in impute_missing(df, ["age"]).collect()
    } == {(None, 0)}
    assert {row.age for row in impute_around_mean(df, "age", 3.0).collect()} == {None}


def test_target_encoding_does_not_leak_own_label(spark):
    def target_encode(labels):
        surnames = ["Ash", "Ash", "Ash", "Elm", None, None]
        records = [
            {KEY: i, "surname": surnames[i], LABEL: label}
            for i, label in enumerate(labels)
        ]
        train_df = make_dataframe(spark, "bank_customers", records)
        encoding = TargetEncoding.fit(train_df, "surname")
        encoded_df = encoding.encode(train_df, rate=encoding.rate(trained_on=True))
        return [row.rate for row in encoded_df.orderBy(KEY).collect()]

    labels = [1, 0, 1, 1, 0, 0]
    assert target_encode(labels) == [0.5, 1.0, 0.5, 0.4, 0.6, 0.6]
    for i in (0, 3, 4):
        assert (
            target_encode([*labels[:i], 1 - labels[i], *labels[i + 1 :]])[i]
            == target_encode(labels)[i]
        )
    assert target_encode([1]) == [None]


def test_every_customer_is_held_out_exactly_once(customers):
    counts_df = (
        build_features_per_fold(customers)
        .groupBy(KEY)
        .agg(F.count("*"), F.count_if("held_out"))
    )
    assert {tuple(row[1:]) for row in counts_df.collect()} == {(5, 1)}


def test_one_hot_encoding_of_all_null_column_is_empty(spark):
    df = make_dataframe(spark, "bank_customers", [{KEY: 1}])
    encoding = LabelEncoding.fit(df, "geography")
    one_hot_cols = encoding.one_hot("code"), encoding.one_hot(
        "code", without=encoding.n_levels - 1
    )
    assert tuple(encoding.encode(df, "code").select("code", *one_hot_cols).first()) == (
        -1,
        [],
        [],
    )


@pytest.fixture
def by_level_count(spark):
    return make_sequential_customers(spark, 44).selectExpr(
        "*", *[f"string({KEY} % {n}) as of_{n}" for n in (2, 3, 10, 11)]
    )


def test_cardinality_determines_encoding(by_level_count):
    assert sorted(map(tuple, plan_encodings(by_level_count).collect())) == [
        ("of_10", 10, "one_hot", 10, 9),
        ("of_11", 11, "target", 1, 1),
        ("of_2", 2, "label", 1, 1),
        ("of_3", 3, "one_hot", 3, 2),
    ]


def test_column_overrides_replace_default_encoding(by_level_count):
    plan_df = plan_encodings(
        by_level_count, ["of_3"], {"target": ["of_2"], "label": ["of_11"]}
    )
    assert {row.column_name: row.encoding for row in plan_df.collect()} == {
        "of_2": "target",
        "of_3": "one_hot",
        "of_11": "label",
    }


@pytest.mark.parametrize(
    "overrides",
    [
        {"label": ["absent"]},
        {"hashing": ["of_2"]},
        {"label": ["of_2"], "target": ["of_2"]},
    ],
)
def test_rejects_invalid_overrides(by_level_count, overrides):
    with pytest.raises(ValueError):
        plan_encodings(by_level_count, overrides=overrides)


def test_categories_differing_only_in_case_get_distinct_columns(spark, store):
    records = [(1, "France"), (0, "france"), (0, "a.b"), (1, None)]
    df = spark.createDataFrame(records, f"{LABEL} int, land string")
    AutoEncoder.fit(df).save(store)
    encoder = AutoEncoder.load(store)
    encoded_df = encoder.to_columns(df)
    assert encoded_df.columns == [LABEL, "land_France", "land_a_b", "land_france_2"]
    assert [row[1:] for row in encoded_df.collect()] == [
        (1, 0, 0),
        (0, 0, 1),
        (0, 1, 0),
        (0, 0, 0),
    ]
    assert encoder.to_columns(df, drop_last=True).columns == encoded_df.columns[:-1]


def test_scaler_uses_population_stddev_and_handles_zero_or_null_stddev(spark):
    df = spark.createDataFrame(
        [(1.0, 0.1, 0.001, None), (3.0, 0.1, 0.002, None), (None, 0.1, 0.003, None)],
        "wide double, flat double, narrow double, empty double",
    )
    scaler = Scaler.from_table(Scaler.fit(df).to_table(spark))
    scaled = np.array(scaler.scale(scaler.fill(df)).collect())
    assert scaled[:, [0, 1, 3]].tolist() == [[-1, 0, 0], [1, 0, 0], [0, 0, 0]]
    assert tuple(scaler.rounded().scale(df, if_constant=None).first()) == (
        -1.0,
        None,
        None,
        None,
    )

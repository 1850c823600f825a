import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbwatch.operators.ordering import row_at, with_running_totals, with_rank


@pytest.fixture
def skewed(spark, many_partitions):
    """Return a skewed DataFrame with one hot key, some null keys and a few single-row groups."""
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + [None, f"g{i}"]), i, rng.randrange(9))
        for i in range(600)
    ]
    return spark.createDataFrame(rows, "team string, id int, amount int")


def test_running_totals_match_window_function(skewed):
    order_by = [F.desc("amount"), F.col("id")]
    window = Window.partitionBy("team")
    expected_df = skewed.select(
        "*",
        F.sum("amount").over(window.orderBy(*order_by)) - F.col("amount"),
        F.sum("amount").over(window),
    )
    actual_df = with_running_totals(
        skewed, order_by, {"amount": F.col("amount")}, ["team"]
    )
    assert actual_df.columns == [
        "team",
        "id",
        "amount",
        "amount_before",
        "amount_total",
    ]
    assert actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


@pytest.mark.parametrize("own_slices", [False, True])
def test_ranks_have_no_gaps(skewed, own_slices):
    bucket_col = F.floor(F.col("id") / 50) if own_slices else None
    ranked = with_rank(skewed, "place", ["id"], first=0, slices=bucket_col).collect()
    assert sorted((row.id, row.place) for row in ranked) == [(i, i) for i in range(600)]


def test_ranking_empty_input_returns_no_rows(skewed):
    assert with_rank(skewed.filter("id < 0"), "place", ["id"]).collect() == []


def test_out_of_range_position_returns_no_rows(spark):
    assert row_at(spark.range(7), ["id"], 8).collect() == []
    assert row_at(spark.range(9), ["id"], 8).collect() == [(7,)]

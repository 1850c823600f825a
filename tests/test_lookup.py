import pytest
from pyspark.sql import functions as F

from ebbwatch.operators.lookup import Lookup

N_ROWS = 48_000


@pytest.fixture
def lookup(spark):
    return Lookup.of(
        spark.range(20_000).selectExpr("concat('k', id) as name", "id * 2 as doubled"),
        "name",
    )


def make_skewed_dataframe(spark, hot_key):
    key_col = F.when(F.col("id") % 3 == 0, F.lit(hot_key).cast("string")).otherwise(
        F.concat(F.lit("k"), "id")
    )
    return spark.range(0, N_ROWS, numPartitions=16).withColumn("name", key_col)


def test_small_lookup_uses_broadcast_join(spark, lookup, capsys):
    lookup.attach(make_skewed_dataframe(spark, "k1")).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_size_estimate_includes_key_length(spark):
    df = spark.range(10).selectExpr("repeat(string(id), 5000) as name", "id")
    assert Lookup.of(df, "name").size_bytes > 50_000


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("hot_key", ["k1", "unknown", None])
def test_large_lookup_join_spreads_hot_key_across_partitions(spark, lookup, hot_key):
    joined_df = lookup.attach(make_skewed_dataframe(spark, hot_key)).withColumn(
        "task", F.spark_partition_id()
    )
    rows = joined_df.collect()
    expected_by_key = {f"k{i}": 2 * i for i in range(20_000)}
    assert sorted(row.id for row in rows) == list(range(N_ROWS))
    assert all(row.doubled == expected_by_key.get(row.name) for row in rows)
    assert len({row.task for row in rows if row.name == hot_key}) > 3


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("hot_key", ["k1", None])
def test_detects_hot_keys_from_precomputed_counts(spark, hot_key):
    df = make_skewed_dataframe(spark, hot_key)
    joined_df = Lookup.of(df.groupBy("name").count(), "name").attach(
        df, share=F.col("count") / N_ROWS
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert (
        len(rows) == N_ROWS
        and len({row.task for row in rows if row.name == hot_key}) > 3
    )

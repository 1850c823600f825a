"""Deterministic sampling, train/validation/test splits and cross-validation folds."""

import math
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.draws import draw_below, shuffle_key
from ebbwatch.operators.ordering import top_n_rows, with_rank
from ebbwatch.schema import KEY, LABEL
from ebbwatch.session import shuffle_partitions

SEED = 42
N_FOLDS = 5
SPLITS = ("train", "val", "test")

# Hold out 10% of customers for testing and 12% of the remainder for validation.
TEST_PERCENT = 10
VAL_PERCENT = 12

# Cap at 65,536 slices to limit the number of per-slice counts collected or broadcast.
_MAX_SLICE_DIGITS = 4


def bernoulli_sample(
    df: DataFrame, fraction: float, seed: str | int = "sample"
) -> DataFrame:
    """Sample each row independently with probability `fraction`."""
    return df.filter(draw_below(KEY, seed, fraction))


def sample_rows(df: DataFrame, n: int, seed: str | int = SEED) -> DataFrame:
    """Sample exactly `n` rows (or all rows, if there are fewer), numbered by `draw_no`."""
    hashed_df = df.withColumn("_digest", shuffle_key(KEY, seed))
    return top_n_rows(hashed_df, ["_digest", KEY], n, "draw_no").drop("_digest")


def with_split(customers_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign each customer a `split` independently. Sizes are approximate; no shuffle is needed."""
    test_cutoff = TEST_PERCENT / 100
    val_cutoff = (100 * TEST_PERCENT + (100 - TEST_PERCENT) * VAL_PERCENT) / 10_000
    holdout_split = F.when(draw_below(KEY, seed, test_cutoff), "test").otherwise("val")
    return customers_df.withColumn(
        "split",
        F.when(draw_below(KEY, seed, val_cutoff), holdout_split).otherwise("train"),
    )


def in_split(*names: str) -> Column:
    """Return a predicate matching rows in any of the named splits."""
    return F.col("split").isin(*names)


def split_summary(customers_df: DataFrame) -> DataFrame:
    """Compute the size and churn rate of all three splits, including empty ones."""
    split_stats = [
        F.struct(
            F.lit(name).alias("split"),
            F.count_if(in_split(name)).alias("n_rows"),
            F.count_if(in_split(name) & (F.col(LABEL) == 1)).alias("n_leavers"),
        )
        for name in SPLITS
    ]
    return (
        customers_df.agg(
            F.count("*").alias("n_all"), F.array(*split_stats).alias("entries")
        )
        .select("n_all", F.inline("entries"))
        .selectExpr(
            "split",
            "n_rows",
            "try_divide(n_rows, n_all) as row_share",
            "n_leavers",
            "try_divide(n_leavers, n_rows) as churn_rate",
        )
    )


def with_exact_split(customers_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a `split` column with exact split sizes, rounding the test and validation sizes up.

    To avoid a global sort, row counts per slice of the hash order identify the slices containing
    the last test row and the last validation row. Only those slices are ranked; all other rows are
    assigned by comparing their sort keys with the two boundary keys.
    """
    hashed_df = _with_shuffle_key(customers_df, seed).withColumn(
        "_place", F.struct("_digest", KEY)
    )
    slice_counts = (
        hashed_df.groupBy("_slice").count().toArrow().sort_by("_slice").to_pydict()
    )
    offsets = [0, *accumulate(slice_counts["count"])]
    if offsets[-1] == 0:
        return customers_df.withColumn("split", F.lit("train"))
    n_test = -(-offsets[-1] * TEST_PERCENT // 100)
    n_val = -(-(offsets[-1] - n_test) * VAL_PERCENT // 100)

    def locate_rank(rank: int) -> tuple[str, int]:
        slice_idx = bisect_left(offsets, rank) - 1
        return slice_counts["_slice"][slice_idx], rank - offsets[slice_idx]

    test_boundary = locate_rank(n_test)
    val_boundary = locate_rank(n_test + n_val)
    candidates_df = (
        hashed_df.filter(F.col("_slice").isin(test_boundary[0], val_boundary[0]))
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy("_slice").orderBy("_place"))
        )
        .filter(F.col("_rank").isin(test_boundary[1], val_boundary[1]))
        .select("_slice", "_rank", "_place.*")
    )
    boundary_keys = {
        (slice_id, rank): F.struct(
            F.lit(digest).alias("_digest"), F.lit(key).alias(KEY)
        )
        for slice_id, rank, digest, key in candidates_df.collect()
    }
    sort_key = F.col("_place")
    split = (
        F.when(sort_key > boundary_keys[val_boundary], "train")
        .when(sort_key > boundary_keys[test_boundary], "val")
        .otherwise("test")
    )
    return hashed_df.withColumn("split", split).drop("_digest", "_slice", "_place")


def with_fold(
    customers_df: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a stratified `fold` column, assigning each class's rows round-robin in hash order."""
    hashed_df = _with_shuffle_key(customers_df, seed)
    ranked_df = with_rank(
        hashed_df, "fold", ["_digest", KEY], by=[LABEL], first=0, slices=F.col("_slice")
    )
    return ranked_df.withColumn("fold", (F.col("fold") % n_folds).cast("int")).drop(
        "_digest", "_slice"
    )


def _with_shuffle_key(df: DataFrame, seed: int) -> DataFrame:
    """Add the shuffle key and use its prefix as a slice ID, giving several uniform slices per partition."""
    n_digits = min(
        _MAX_SLICE_DIGITS,
        1 + math.ceil(math.log(shuffle_partitions(df.sparkSession), 16)),
    )
    hashed_df = df.withColumn("_digest", shuffle_key(KEY, seed))
    return hashed_df.withColumn("_slice", F.substring("_digest", 1, n_digits))

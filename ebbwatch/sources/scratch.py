"""Intermediate results, persisted to shared storage so they survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.session import shuffle_partitions

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if unset.

    Local sessions without one fall back to a subdirectory of the warehouse directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ebbwatch-scratch"
        )
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ebbwatch/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_bucketed(df: DataFrame, join_key: str) -> DataFrame:
    """Write a DataFrame bucketed and sorted by `join_key` so joins on that key do not reshuffle it."""
    spark = df.sparkSession
    table_name = f"ebbwatch_{uuid.uuid4().hex}"
    n_buckets = shuffle_partitions(spark)
    writer = (
        df.repartition(n_buckets, join_key)
        .write.bucketBy(n_buckets, join_key)
        .sortBy(join_key)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark, "buckets")
    )
    bucketed_df = spark.table(table_name)
    # The DataFrame retains the bucket spec, and dropping an external table does not delete its files.
    spark.sql(f"drop table {table_name}")
    return bucketed_df

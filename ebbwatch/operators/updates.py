"""Deduplication, validation and upserts for the customer update feed."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.schema import ATTRIBUTES, KEY, LABEL


def deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Remove duplicate updates. Rows that share an update_id are redeliveries of the same record."""
    if not updates_df.isStreaming:
        return updates_df.distinct()

    # Streaming state stores only IDs. Spark would shuffle every duplicate, so deduplicate locally first.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["update_id"].to_numpy(), return_index=True)[1]
            )

    return updates_df.mapInArrow(deduplicate_batches, updates_df.schema).dropDuplicates(
        ["update_id"]
    )


def is_valid_update() -> Column:
    """Return a predicate matching updates with a non-null customer ID and `as_of` timestamp."""
    return F.col(KEY).isNotNull() & F.col("as_of").isNotNull()


def get_invalid_updates(updates_df: DataFrame) -> DataFrame:
    """Return the deduplicated invalid updates with a rejection `reason`."""
    reason = F.when(F.col(KEY).isNull(), "no_customer_id").otherwise("no_as_of")
    return deduplicate_updates(updates_df.filter(~is_valid_update())).withColumn(
        "reason", reason
    )


def get_latest_updates(
    updates_df: DataFrame, columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return each customer's latest valid update by as_of, breaking ties by highest update_id.

    Uses an aggregation rather than a window, so skewed keys are partially aggregated within each
    task and streaming DataFrames are supported.
    """
    latest = F.max(F.struct("as_of", "update_id", *columns)).alias("latest")
    return (
        updates_df.filter(is_valid_update())
        .groupBy(KEY)
        .agg(latest)
        .select(KEY, "latest.*")
    )


def as_merge_target(snapshot_df: DataFrame) -> DataFrame:
    """Convert a customer snapshot to the target schema that `upsert` accepts and returns."""
    return snapshot_df.select(
        KEY,
        F.lit("kept").alias("action"),
        F.lit(None).cast("bigint").alias("last_update_id"),
        F.lit(None).cast("timestamp_ntz").alias("last_as_of"),
        *ATTRIBUTES,
        LABEL,
    )


def upsert(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert each customer's latest update, unless the target row is at least as recent.

    `action` records the outcome of this merge for each row: 'inserted', 'updated' or 'kept'.
    """
    source_df = get_latest_updates(updates_df).select(
        KEY,
        F.struct(
            F.col("update_id").alias("last_update_id"),
            F.col("as_of").alias("last_as_of"),
            *ATTRIBUTES,
        ).alias("incoming"),
    )
    existing_record = F.struct("last_update_id", "last_as_of", *ATTRIBUTES)
    # Nulls sort first in struct comparisons, so any update is newer than a row that was never updated.
    is_newer = F.struct("incoming.last_as_of", "incoming.last_update_id") > F.struct(
        "last_as_of", "last_update_id"
    )
    action = (
        F.when(F.col("action").isNull(), "inserted")
        .when(is_newer, "updated")
        .otherwise("kept")
    )
    merged_record = F.when(is_newer, F.col("incoming")).otherwise(existing_record)
    return (
        target_df.join(source_df, KEY, "full")
        .select(KEY, action.alias("action"), merged_record.alias("current"), LABEL)
        .select(KEY, "action", "current.*", LABEL)
    )

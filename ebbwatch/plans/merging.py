"""Incremental merge of the update feed into the stored customer table."""

from pyspark.sql import DataFrame

from ebbwatch.operators.updates import as_merge_target, get_invalid_updates, upsert
from ebbwatch.sources.store import ResultStore

TARGET_TABLE = "customers"


def store_snapshot(snapshot_df: DataFrame, store: ResultStore) -> None:
    """Write a customer snapshot as the merge target table."""
    store.write(TARGET_TABLE, as_merge_target(snapshot_df))


def merge_feed(updates_df: DataFrame, store: ResultStore) -> DataFrame:
    """Upsert each customer's latest update into the target table and return the result.

    Updates missing a customer ID or timestamp are written to `quarantine`. Replayed or stale updates
    leave attributes unchanged. Readers see the previous version until the merged one is committed.
    """
    merged_df = upsert(store.read(TARGET_TABLE), updates_df)
    return store.write_all(
        {TARGET_TABLE: merged_df, "quarantine": get_invalid_updates(updates_df)}
    )[TARGET_TABLE]

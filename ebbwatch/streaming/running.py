"""Helpers for reading file streams and for starting and awaiting streaming queries."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.schema import TABLE_TYPES, to_ddl
from ebbwatch.sources.store import ResultStore

# Records can arrive arbitrarily late, so state is never evicted. RocksDB keeps it on disk rather than on
# the heap, and each micro-batch checkpoints only its changelog. Values set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the declared schema of the given bank table."""
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[table_name]))
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        source_dir
    )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    store: ResultStore,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows to `write_batch`.

    With a trigger interval such as '5 minutes', the query runs until stopped. Without one, it
    processes the files currently available and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _temporary_defaults(store.spark, STATE_SETTINGS):
        return (
            stream_df.writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                store.section("checkpoints").section(checkpoint_name).root,
            )
            .foreachBatch(write_batch)
            .trigger(**trigger)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query retains the config it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Persistent tables updated incrementally by streaming micro-batches."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.sources.store import ResultStore
from ebbwatch.sources.tables import create_local_table

_BATCH = "_batch"
_ROWS = "rows"
_MAX_BATCHES = 2**30


@dataclass(frozen=True)
class StreamedTable:
    """A merge-on-read table with one part per micro-batch, so each batch writes only its changes.

    Without `keys`, the table is append-only. With `keys`, the latest row per key is used, and it
    acts as a tombstone if it fails the SQL predicate `alive`. Writes are idempotent: a batch
    replayed after a restart overwrites its own part, so rows are neither lost nor duplicated.

    Parts are stored in a directory tree with `fan_in` children per directory, and a full directory
    is compacted into one part. Both the number of directories a read lists or opens and the number
    of times a row is rewritten therefore grow logarithmically with the number of batches.
    """

    store: ResultStore
    schema: str
    keys: Sequence[str] = ()
    alive: str = "true"
    fan_in: int = 16

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, dropping columns not in the schema, and compact any directories it fills."""
        df = batch_df.to(StructType.fromDDL(self.schema)).withColumn(
            _BATCH, F.lit(batch_id).cast("bigint")
        )
        self._folder(batch_id, height=0).write(_ROWS, df)
        height = 1
        while (batch_id + 1) % self.fan_in**height == 0:
            compaction_dir = self._folder(batch_id, height)
            compaction_dir.write(_ROWS, self._merged(compaction_dir).hint("rebalance"))
            height += 1

    def read(self) -> DataFrame:
        """Return the current table contents, reflecting only fully written batches."""
        return self._merged(self.store).filter(self.alive).drop(_BATCH)

    def _folder(self, batch_id: int, height: int) -> ResultStore:
        """Return the directory `height` levels above the batch's own. Each is named after its first batch ID."""
        tree_depth = math.ceil(math.log(_MAX_BATCHES, self.fan_in))
        spans = [self.fan_in**level for level in reversed(range(height, tree_depth))]
        return self.store.section(
            "/".join(str(batch_id // span * span) for span in spans)
        )

    def _merged(self, directory: ResultStore) -> DataFrame:
        """Merge the parts under a directory. With `keys`, keep the latest row per key, including tombstones."""
        spark = self.store.spark
        paths = _list_part_paths(directory)
        schema = f"{self.schema}, {_BATCH} bigint"
        df = (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_table(spark, [], schema)
        )
        if not self.keys:
            return df
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(F.struct("*"), _BATCH).alias("newest"))
            .select("newest.*")
        )


def _list_part_paths(directory: ResultStore) -> list[str]:
    paths = []
    for child in [
        directory.section(name) for name in directory.names() if name != _ROWS
    ]:
        paths += [child.path(_ROWS)] if child.has(_ROWS) else _list_part_paths(child)
    return paths

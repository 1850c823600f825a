"""Left joins against fitted lookup tables that may be too large to broadcast."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import quoted
from ebbwatch.session import shuffle_partitions
from ebbwatch.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.ebbwatch.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# A key is hot if it exceeds this fraction of rows, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.0005

_ROW_OVERHEAD_BYTES = 32
_SALT = "_salt"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum estimated table size, in bytes, for a broadcast join."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_table_bytes(key_column: str, n_value_columns: int) -> Column:
    """Return an aggregate estimating the in-memory size of a table with a key and numeric value columns."""
    key_bytes = F.zeroifnull(F.octet_length(F.col(key_column).cast("string")))
    return F.zeroifnull(F.sum(key_bytes + (_ROW_OVERHEAD_BYTES + 8 * n_value_columns)))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row of numeric values per join key, and its estimated size."""

    table: DataFrame
    key: str
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, join_key: str) -> "Lookup":
        """Create a lookup by materializing the DataFrame and estimating its size."""
        df = materialize(df)
        return cls(
            df,
            join_key,
            df.agg(estimate_table_bytes(join_key, len(df.columns) - 1)).first()[0],
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= broadcast_limit(self.table.sparkSession)

    def attach(self, df: DataFrame, share: Column | None = None) -> DataFrame:
        """Left-join the lookup table to `df`; the added columns are null for null or unmatched keys.

        `share` is an optional expression on the lookup table giving each key's fraction of the rows
        in `df`. Passing it avoids scanning `df` for hot keys.
        """
        if self.is_broadcast:
            joined_df = df.join(F.broadcast(self.table), self.key, "left")
        else:
            joined_df = self._salted_join(df, share)
        return joined_df.select(*df.columns, *self.table.drop(self.key).columns)

    def _salted_join(self, df: DataFrame, share: Column | None) -> DataFrame:
        """Run a shuffle join, salting hot keys (including null) across partitions to reduce skew."""
        n_salts = shuffle_partitions(df.sparkSession)
        key_hash_sql = f"xxhash64({quoted(self.key)})"
        if share is None:
            (hot_hashes,) = (
                df.selectExpr(f"{key_hash_sql} as key")
                .freqItems(["key"], HOT_KEY_FRACTION)
                .first()
            )
        else:
            hot_hashes = [
                h
                for (h,) in self.table.filter(share > HOT_KEY_FRACTION)
                .selectExpr(key_hash_sql)
                .collect()
            ]
        is_hot_key = F.expr(
            f"{key_hash_sql} in ({', '.join(map(str, hot_hashes))})"
            if hot_hashes
            else "false"
        )

        salted_df = df.withColumn(
            _SALT, F.when(is_hot_key, F.spark_partition_id() % n_salts).otherwise(0)
        )
        max_salt = F.when(is_hot_key, n_salts - 1).otherwise(0)
        replicated_lookup_df = self.table.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), max_salt))
        )
        return salted_df.join(replicated_lookup_df, [self.key, _SALT], "left")

"""Versioned storage for result tables, with atomic overwrites."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ebbwatch.session import run_concurrently
from ebbwatch.sources.scratch import new_scratch_path
from ebbwatch.sources.tables import create_local_table

_VERSION_PATTERN = re.compile(r"v(\d+)")
_RUN = "run"

# RFC 4180 quoting. Leading and trailing whitespace is preserved. Nulls are written as empty
# fields and empty strings as "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ResultStore:
    """Versioned tables under a root directory, on any file system that Spark can write to.

    Each write creates a new version directory, such as `<root>/<name>/v000001`, and is committed
    once Spark writes the `_SUCCESS` marker. Readers get the latest committed version, so a failed
    job leaves the previous version readable, and a table can be overwritten from its own contents.
    The store never deletes data; old versions are left to the storage retention policy.
    Assumes a single writer per table.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "ResultStore":
        """Create an empty store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, prefix))

    def section(self, name: str) -> "ResultStore":
        """Return a store rooted at the given subdirectory."""
        return ResultStore(self.spark, f"{self.root.rstrip('/')}/{name}")

    def names(self) -> list[str]:
        """List the entries directly under the root."""
        fs, root = self._locate(self.root)
        entries = fs.listStatus(root) if fs.exists(root) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def latest_version(self, name: str) -> int | None:
        """Return a table's latest committed version, or None if there is none."""
        for version in sorted(self._started_versions(name), reverse=True):
            fs, success_marker = self._locate(f"{self.path(name, version)}/_SUCCESS")
            if fs.exists(success_marker):
                return version
        return None

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self.latest_version(name) is not None

    def path(self, name: str, version: int | None = None) -> str:
        """Return the directory of a table version, defaulting to the latest committed one."""
        version = version or self.latest_version(name)
        if version is None:
            raise FileNotFoundError(f"no complete table {name!r} under {self.root}")
        return f"{self.section(name).root}/v{version:06d}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a Parquet table."""
        return self.spark.read.parquet(self.path(name, version))

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a new version of a Parquet table and return a DataFrame that reads from it."""
        path = self._next_path(name)
        _writer_with_success_marker(df).parquet(path, partitionBy=partition_by)
        written_df = self.spark.read.schema(df.schema).parquet(path)
        return written_df.select(df.columns) if partition_by else written_df

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write a new version of a CSV table and return its path. Part file names sort in row order."""
        path = self._next_path(name)
        _writer_with_success_marker(df).options(**CSV_OPTIONS).csv(path)
        return path

    def claim(self, input_paths: Sequence[str], settings: object) -> None:
        """Record a run's fingerprint, or raise ValueError if it resumes with different inputs or settings.

        Input paths may be files or directories. Files are compared by path, size and modification
        time. Settings are compared by their `repr`.
        """
        files_df = self.spark.read.load(
            list(input_paths), format="binaryFile", recursiveFileLookup=True
        )
        file_stats = files_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        fingerprint = hashlib.sha256(
            repr((tuple(file_stats), settings)).encode()
        ).hexdigest()
        if not self.has(_RUN):
            run_metadata = [(list(input_paths), fingerprint)]
            self.write(
                _RUN,
                create_local_table(
                    self.spark, run_metadata, "inputs array<string>, fingerprint string"
                ),
            )
        elif self.read(_RUN).first().fingerprint != fingerprint:
            raise ValueError(
                f"{self.root} holds a run on other files or settings; use a new output folder"
            )

    def _next_path(self, name: str) -> str:
        return self.path(name, max(self._started_versions(name), default=0) + 1)

    def _started_versions(self, name: str) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, self.section(name).names())
        return [int(match[1]) for match in matches if match]

    def _locate(self, path: str):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


def _writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)

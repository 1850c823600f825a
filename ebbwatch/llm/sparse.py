"""Hashed text features and size-limited sampling of labelled data for training text classifiers."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.frames import with_join_hint, select_texts
from ebbwatch.llm.slices import map_slices
from ebbwatch.sources.scratch import materialize

FEATURE_BITS = 20
N_FEATURES = 2**FEATURE_BITS

_N_FOLDS = 5


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format.

    Row `i` is the slice `bounds[i]:bounds[i + 1]` of `columns` and `values`. Column indices are unique
    within a row.
    """

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def tally(
        cls,
        occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
        n_rows: int,
        column_mask: np.ndarray | None = None,
    ) -> "SparseRows":
        """Build a count matrix from row indices and 64-bit feature hashes, optionally filtered by `column_mask`."""
        keys = []
        for rows, hashes in occurrences:
            columns = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
            selected = (
                slice(None)
                if column_mask is None
                else np.flatnonzero(column_mask[columns])
            )
            keys.append(rows[selected] << FEATURE_BITS | columns[selected])
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts]
        bounds = np.searchsorted(keys, np.arange(n_rows + 1) << FEATURE_BITS)
        return cls(
            (keys % N_FEATURES).astype(np.int32), counts.astype(np.float32), bounds
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.bounds))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        sums = np.zeros(len(self))
        non_empty = np.diff(self.bounds) > 0
        sums[non_empty] = np.add.reduceat(
            entry_values, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return sums

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a vector of per-column weights."""
        products = weights[self.columns]
        products *= self.values
        return self.row_sums(products)

    def only_rows(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows selected by a boolean mask."""
        mask = self.per_entry(row_mask)
        return SparseRows(
            self.columns[mask],
            self.values[mask],
            np.append(0, np.diff(self.bounds)[row_mask].cumsum()),
        )

    def scaled(self, factors: np.ndarray) -> "SparseRows":
        """Scale each column by its factor, dropping the entries of columns whose factor is 0."""
        mask = (factors != 0)[self.columns]
        columns = self.columns[mask]
        values = factors.astype(np.float32)[columns]
        values *= self.values[mask]
        row_lengths = [
            np.count_nonzero(mask[start:end]) for start, end in pairwise(self.bounds)
        ]
        return SparseRows(columns, values, np.cumsum([0, *row_lengths]))

    def rows_with(self, row_mask: np.ndarray) -> np.ndarray:
        """Return each column's document frequency among the rows selected by `row_mask`."""
        counts = np.zeros(N_FEATURES, np.int32)
        for row in np.flatnonzero(row_mask):
            counts[self.columns[self.bounds[row] : self.bounds[row + 1]]] += 1
        return counts


Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the document count and total text size of a classifier's training sample.

    Documents are sampled in order of their hashed ids and are never truncated.
    """

    max_documents: int = 10_000
    max_bytes: int = 32 * 2**20


def is_held_out(id_column: str = "doc_id") -> Column:
    """Flag the 20% of documents held out for classifier evaluation."""
    return F.coalesce(
        F.crc32(F.col(id_column).cast("string")) % _N_FOLDS == 0, F.lit(False)
    )


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Featurizer,
    limits: SampleLimits,
    indicators: bool = False,
) -> tuple[SparseRows, np.ndarray]:
    """Collect the features and labels of a size-limited sample to the driver.

    `labels` has a `doc_id` and an integer `label`. Null labels and ids are skipped. Duplicate ids keep
    the highest label and one of their texts. The sample and its order do not depend on partitioning.
    With `indicators`, every feature value is 1, so the values do not need to be collected.
    """
    return _collect_features(
        _sample_documents(select_texts(docs), labels, limits), featurize, indicators
    )


def _sample_documents(
    texts: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    doc_labels = (
        labels.filter("label is not null")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels = (
        doc_labels.join(texts, "doc_id", "semi")
        .orderBy(*sort_keys)
        .limit(limits.max_documents)
    )
    content_hash = F.xxhash64("text").alias("content")
    doc_sizes = (
        texts.join(with_join_hint(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(
            F.max(content_hash).alias("content"),
            F.max(F.octet_length("text")).alias("bytes"),
        )
        .filter(F.col("bytes") <= limits.max_bytes)
    )
    selected_docs = doc_sizes.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(*sort_keys))
    )
    selected_docs = materialize(
        selected_docs.filter(F.col("bytes") <= limits.max_bytes)
    )
    sample = texts.join(F.broadcast(selected_docs), "doc_id").filter(
        content_hash == F.col("content")
    )
    return materialize(
        sample.dropDuplicates(["doc_id"]).select("doc_id", "label", "text")
    ).orderBy(*sort_keys)


def _collect_features(
    sample: DataFrame, featurize: Featurizer, indicators: bool
) -> tuple[SparseRows, np.ndarray]:
    fields = {"columns": "int"} if indicators else {"columns": "int", "values": "float"}

    def featurize_batch(batch: pa.RecordBatch) -> tuple:
        features = featurize(batch["text"])
        return batch["label"], *[
            pa.ListArray.from_arrays(features.bounds, getattr(features, name))
            for name in fields
        ]

    schema = ", ".join(
        ["label int", *[f"{name} array<{dtype}>" for name, dtype in fields.items()]]
    )
    table = map_slices(sample, featurize_batch, schema).toArrow()
    columns = _flatten_lists(table["columns"], np.int32)
    values = (
        np.broadcast_to(np.float32(1), len(columns))
        if indicators
        else _flatten_lists(table["values"], np.float32)
    )
    bounds = np.append(0, pc.list_value_length(table["columns"]).to_numpy().cumsum())
    return SparseRows(columns, values, bounds), table["label"].to_numpy().copy()


def _flatten_lists(lists: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, dtype), *[chunk.flatten().to_numpy() for chunk in lists.chunks]]
    )

"""Training data stored as NumPy blocks on the executors for iterative model fitting.

This is the only place where the library converts DataFrames to RDDs. A pass over cached blocks needs
no query planning or conversion, which halves the cost of each of the hundreds of boosting passes.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from ebbwatch.functions.arithmetic import quoted

BLOCK_ROWS = 2**15

# Maximum number of partial results that a single task or the driver merges per aggregation.
FAN_IN = 32


def to_numpy_blocks(df: DataFrame, columns: Sequence[str]) -> RDD:
    """Convert a DataFrame to columns-by-rows float64 matrices of at most BLOCK_ROWS rows. Nulls become NaN."""
    n_columns = len(columns)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((n_columns, 0))
        for batch in batches:
            buffer = np.hstack(
                [
                    buffer,
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns],
                ]
            )
            while buffer.shape[1] >= BLOCK_ROWS:
                block, buffer = np.hsplit(buffer, [BLOCK_ROWS])
                yield pa.record_batch({"block": [block.tobytes()]})
        if buffer.size:
            yield pa.record_batch({"block": [buffer.tobytes()]})

    doubles_df = df.selectExpr(
        *[f"cast({quoted(column)} as double)" for column in columns]
    )
    packed_df = doubles_df.mapInArrow(pack_blocks, "block binary")
    return packed_df.rdd.map(
        lambda row: np.frombuffer(row.block).reshape(n_columns, -1)
    )


def row_slices(n_rows: int) -> list[slice]:
    """Split `n_rows` rows into consecutive slices of at most BLOCK_ROWS."""
    return [slice(start, start + BLOCK_ROWS) for start in range(0, n_rows, BLOCK_ROWS)]


def take_unchecked(values: np.ndarray, indices: np.ndarray | slice) -> np.ndarray:
    """Select values without the cost of bounds checking. The indices must be in range."""
    return (
        values[indices]
        if isinstance(indices, slice)
        else values.take(indices, mode="wrap")
    )


def aggregation_depth(partials: RDD) -> int:
    """Return the tree aggregation depth needed for the RDD's partition count."""
    return max(1, math.ceil(math.log(max(partials.getNumPartitions(), 1), FAN_IN)))


def tree_sum(partials: RDD, zero: np.ndarray) -> np.ndarray:
    """Sum arrays of the same shape with a tree aggregation whose depth depends on the partition count."""
    return partials.treeAggregate(zero, np.add, np.add, aggregation_depth(partials))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)

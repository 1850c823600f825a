"""Apply Python functions to text columns in Arrow batch slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.frames import text_or_empty
from ebbwatch.sources.tables import arrow_schema

# Approximate amount of text per slice. A single longer text is never split.
SLICE_BYTES = 2**20

# Spark's default batches are up to 64 MB, and several copies are held in memory across the JVM and Python.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES

_ROW_OVERHEAD_BYTES = 32


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `func`, which maps a record batch to output columns, to small slices to limit memory use."""
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                yield pa.record_batch(list(func(batch_slice)), schema=output_schema)

    return df.mapInArrow(map_batches, schema)


def map_text_column(text_col: str, func: Callable[[pa.Array], np.ndarray]) -> Column:
    """Apply `func` to small slices of a text column, returning one double per row."""
    _limit_arrow_batch_size(SparkSession.active())

    def map_texts(texts: pa.Array) -> pa.Array:
        results = [
            func(batch_slice[0])
            for batch_slice in _iter_slices(pa.record_batch([texts], names=["text"]))
        ]
        return pa.array(np.concatenate([[], *results]))

    # Marked nondeterministic only to stop Spark re-evaluating the UDF for each reference to its result.
    return F.arrow_udf(map_texts, "double").asNondeterministic()(
        text_or_empty(text_col)
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _iter_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(batch.num_rows, _ROW_OVERHEAD_BYTES)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // SLICE_BYTES, prepend=-1))
    for start, length in zip(starts, np.diff(starts, append=batch.num_rows)):
        yield batch.slice(start, length)

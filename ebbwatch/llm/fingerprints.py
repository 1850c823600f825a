"""Document fingerprints for estimating similarity without storing the original text.

A fingerprint is a Base64-encoded similarity digest. All operations are row-wise with no shuffle, so
duplicate rows and null ids need no special handling. Null text is treated as an empty string, which
has an empty fingerprint.
"""

from base64 import b64decode, b64encode
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import quoted
from ebbwatch.llm.digests import FILTER_BITS, digest_texts, likeness
from ebbwatch.llm.frames import text_or_empty
from ebbwatch.llm.slices import map_slices


def fingerprint_texts(
    df: DataFrame,
    fingerprint_cols: Mapping[str, str] | None = None,
    similarity_cols: Mapping[str, tuple[str, str]] | None = None,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_cols` along with text fingerprints and similarity scores from 0 to 1.

    `fingerprint_cols` maps each output column to a text column (by default, `fingerprint` to `text`).
    `similarity_cols` maps each output column to a pair of text columns to compare. Duplicate texts
    within a batch, across rows or columns, are hashed only once.
    """
    fingerprint_cols, similarity_cols = (
        {"fingerprint": "text"} if fingerprint_cols is None else dict(fingerprint_cols)
    ), dict(similarity_cols or {})
    text_cols = list(
        dict.fromkeys(
            [
                *fingerprint_cols.values(),
                *(name for pair in similarity_cols.values() for name in pair),
            ]
        )
    )

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        encoded = (
            pa.concat_arrays(batch.columns[len(keep_cols) :])
            .cast(pa.binary())
            .dictionary_encode()
        )
        digests = digest_texts(encoded.dictionary.to_pylist())
        digest_indices = encoded.indices.to_numpy().reshape(len(text_cols), -1)
        digests_by_col = {
            name: [digests[i] for i in indices]
            for name, indices in zip(text_cols, digest_indices)
        }
        return [
            *batch.columns[: len(keep_cols)],
            *[
                [b64encode(digest.tobytes()) for digest in digests_by_col[name]]
                for name in fingerprint_cols.values()
            ],
            *[
                list(map(likeness, digests_by_col[left], digests_by_col[right]))
                for left, right in similarity_cols.values()
            ],
        ]

    schema_fields = [
        *[f"{quoted(name)} {dtype}" for name, dtype in df.select(*keep_cols).dtypes],
        *[f"{quoted(name)} string" for name in fingerprint_cols],
        *[f"{quoted(name)} double" for name in similarity_cols],
    ]
    inputs = df.select(*keep_cols, *map(text_or_empty, text_cols))
    inputs = inputs.toDF(*[f"input_{i}" for i in range(len(inputs.columns))])
    return map_slices(inputs, fingerprint_batch, ", ".join(schema_fields))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the similarity of two fingerprint columns, treating nulls as empty fingerprints."""

    def compute_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    likeness,
                    _decode_fingerprints(left_batch),
                    _decode_fingerprints(right_batch),
                )
            ),
            pa.float64(),
        )

    return F.arrow_udf(compute_similarity, "double")(left, right)


def _decode_fingerprints(fingerprints: pa.Array) -> list[np.ndarray]:
    decoded = map(b64decode, fingerprints.fill_null("").to_pylist())
    return [
        np.frombuffer(digest, np.uint8).reshape(-1, FILTER_BITS // 8)
        for digest in decoded
    ]

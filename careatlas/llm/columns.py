"""Column helpers for applying Arrow UDFs to text and passing input rows through operators as a struct."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate input size per kernel call. Bounds kernel memory regardless of Spark's batch size.
SLICE_BYTES = 4 * 1024 * 1024

# Every running task copies each batch off-heap several times to send it to Python, so Spark's 64 MB default is costly.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already has an explicit limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def null_to_empty(text: Column | str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes. Nulls become empty byte strings."""
    return null_to_empty(text).cast("binary")


def decode_utf8(texts: list[bytes]) -> list[str]:
    """Decode UTF-8 texts. Invalid sequences, which Spark tolerates, become the replacement character."""
    return [text.decode(errors="replace") for text in texts]


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Yield one or more lists of whole texts, in order. Each list exceeds ``slice_bytes`` by at most one text."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:end].to_pylist()


def apply_text_kernel(
    kernel: Callable[[list[bytes]], pa.Array],
    text: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF.

    The kernel receives slices of UTF-8 texts and must return one value per text. Nulls are passed as empty texts.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in slices(texts, slice_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_slices, return_type)(encode_utf8(text))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct alongside ``columns``, avoiding name clashes with working columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo :func:`pack_rows` and append ``result_cols``, replacing any input columns with the same names."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )

"""Text columns of Arrow batches as numpy byte buffers, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each row starts (one more for the end); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, starts, data = column.buffers()
    if not len(column) or starts is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def texts(column: pa.Array) -> Iterator[bytes]:
    """Each row's UTF-8 bytes; null is empty."""
    for value in column:
        yield value.as_buffer().to_pybytes() if value.is_valid else b""


def id_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Only the two columns an operator reads, whatever else the table holds."""
    return docs.select(docs[key].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))


def parts_for(docs: DataFrame, size: Column, per_part: int) -> int:
    """How many parts hold the summed size of all rows at ``per_part`` each."""
    total = docs.agg(F.sum(size)).first()[0] or 0
    return max(1, -(-int(total) // per_part))

"""Packing of tokenized documents into fixed-length training windows.

Full windows are cut from long documents. What is left of each document goes
into the partly filled window that keeps the squared counts of windows per
fill level smallest, which steers towards windows that can still be completed.
Windows still open at the end are laid end to end and cut anew, so each task
pads at most one window.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.llm.arrowtext import id_and_text, texts
from recallflow.llm.subwords import WordIds, tokenizer_json
from recallflow.sources.tables import read_table

WINDOW = 2048
END_OF_DOCUMENT = 1
OPEN_WINDOWS = 4096
SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)

# A stretch of one document: doc_id, start, ids, the document's tokens.
Piece = tuple[int | None, int, bytes, int]


class Packer:
    """Places document ends online, tracking how many open windows stand at each fill level."""

    def __init__(self, window: int = WINDOW, first_id: int = 0, open_windows: int = OPEN_WINDOWS):
        self.window, self.next_id, self.open_windows = window, first_id, open_windows
        self.levels = np.zeros(window + 1, np.int64)
        self.waiting: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def add(self, doc: int | None, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // 4
        whole = total - total % self.window
        for start in range(0, whole, self.window):
            yield from self._close([(doc, start, ids[4 * start : 4 * (start + self.window)], total)])
        if whole < total:
            yield from self._place((doc, whole, ids[4 * whole :], total))

    def _place(self, piece: Piece) -> Iterator[tuple]:
        size = len(piece[2]) // 4
        room = self.window - size
        # Change of the sum of squares if a window moves from each level up by the size.
        change = 2 * (self.levels[size:] - self.levels[: room + 1]) + 2
        change[0] = 2 * self.levels[size] + 1
        change[room] = 1 - 2 * self.levels[room]
        change[1:][self.levels[1 : room + 1] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(change))
        held = self.waiting[level].pop() if level else []
        held.append(piece)
        self.levels[level] -= level > 0
        if level + size == self.window:
            yield from self._close(held)
            return
        self.waiting[level + size].append(held)
        self.levels[level + size] += 1
        if self.levels.sum() > self.open_windows:
            yield from self.finish()

    def finish(self) -> Iterator[tuple]:
        """Lay the open windows end to end and cut them anew; the last one may stay short."""
        held, filled = [], 0
        for level in range(self.window, 0, -1):
            for doc, start, ids, total in (p for pieces in self.waiting[level] for p in pieces):
                while ids:
                    part = ids[: 4 * (self.window - filled)]
                    held.append((doc, start, part, total))
                    filled, start, ids = filled + len(part) // 4, start + len(part) // 4, ids[len(part) :]
                    if filled == self.window:
                        yield from self._close(held)
                        held, filled = [], 0
            self.waiting[level] = []
        self.levels[:] = 0
        if held:
            yield from self._close(held)

    def _close(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids) // 4, ids, total, self.next_id, offset
            offset += len(ids) // 4
        self.next_id += 1


def pack_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None, window: int = WINDOW
) -> DataFrame:
    """Cut and place all documents' tokens into sequences of at most ``window`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, token_ids (little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset in the sequence. Every document ends with an end token, so an
    empty or null text gives one piece of one token. Repeated rows and null keys
    are packed like any other row; other columns are ignored; an empty table
    gives no rows. A document of any length only fills more windows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = struct.pack("<I", END_OF_DOCUMENT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(definition.value)
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc, data in zip(batch["doc_id"].to_pylist(), texts(batch["text"]), strict=True):
                for row in packer.add(doc, encoder.text(data) + end):
                    rows.append(row)
                    held += row[2]
                if held > 1 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
        rows.extend(packer.finish())
        if rows:
            yield _batch(rows)

    fields = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return id_and_text(docs, key, text).mapInArrow(run, fields)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), SCHEMA, strict=True)], schema=SCHEMA
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every stretch of every document lies in the packed training sequences, with a checksum of its tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

"""Finding which fingerprints occur more than once in a corpus, without moving a row per fingerprint.

Documents are dealt into blocks of bounded size. Each block asks about its own
fingerprints: they are sorted, cut by value into parts and sent as packed
arrays. A part holds every block's fingerprints of one value range, finds those
asked about more than once and answers each block with the ones it holds. A
fingerprint that fills a third of the corpus is still asked about at most twice
by each block. The numbers of blocks and parts follow from the corpus' size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallflow.llm.arrowtext import id_and_text, parts_for, row_slices, text_buffers

BLOCK_BYTES = 8 << 20
PART_BYTES = 16 << 20
ASKED = "part long, block long, asked binary"


@dataclass
class Corpus:
    """Documents with their block number, and how many bits of a fingerprint name its part."""

    rows: DataFrame
    part_bits: int
    whole_rows: DataFrame | None = None

    def ask(self, keys: Callable[[pa.Table], Iterator[np.ndarray]], width: int = 8) -> DataFrame:
        """Send each block's fingerprints to the parts; see :meth:`answers`."""
        bits = self.part_bits

        def run(table: pa.Table) -> pa.Table:
            return questions(table["block"][0].as_py(), keys(table), bits, width)

        return self.rows.groupBy("block").applyInArrow(run, ASKED)

    def ask_again(self, answers: DataFrame, keys: Callable, width: int = 8) -> DataFrame:
        """As :meth:`ask`, where ``keys`` also gets the block's answers so far; blocks without any stay silent."""
        bits = self.part_bits

        def run(table: pa.Table, known: pa.Table) -> pa.Table:
            if not table.num_rows or not known.num_rows:
                return questions(0, iter(()), bits, width)
            return questions(table["block"][0].as_py(), keys(table, known), bits, width)

        return self.rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, ASKED)

    def finish(self, answers: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str | StructType) -> DataFrame:
        """The result of each block from its documents and its last answers."""

        def both(table: pa.Table, known: pa.Table) -> pa.Table:
            return run(table, known)

        rows = self.whole_rows or self.rows
        return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(both, schema)


def in_blocks(
    docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES, part_bytes: int = PART_BYTES, whole_rows: bool = False
) -> Corpus:
    """Deal the documents into blocks; with ``whole_rows`` the last step also gets each row's other columns as ``source``."""
    rows = id_and_text(docs, key, text)
    blocks = parts_for(rows, F.octet_length("text") + 16, block_bytes)
    bits = max(1, (-(-blocks * block_bytes // part_bytes)).bit_length())
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    if not whole_rows:
        return Corpus(rows.select("*", block), bits)
    others = F.struct(*[docs[c] for c in docs.columns if c != text]).alias("source")
    carried = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"), others)
    return Corpus(rows.select("*", block), bits, carried.select("*", block))


def slices(table: pa.Table) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The block's texts in slices: first and last row, bytes, and each row's start among them."""
    data, offsets = text_buffers(table["text"])
    for first, last in row_slices(offsets):
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def pack(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on: sorted or small numbers then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(packed: pa.Scalar, kind: str) -> np.ndarray:
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def tail(keys: np.ndarray, bits: int, width: int) -> np.ndarray:
    """What is stored of a fingerprint within its part: its next 32 bits, or all of it."""
    return (keys << np.uint64(bits) >> np.uint64(32)).astype("<u4") if width == 4 else keys.astype("<u8")


def questions(block: int, keys: Iterator[np.ndarray], bits: int, width: int) -> pa.Table:
    found = list(keys)
    values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
    values = np.repeat(values, np.minimum(counts, 2))
    parts = (values >> np.uint64(64 - bits)).astype(np.int64)
    names, starts = np.unique(parts, return_index=True)
    packed = [pack(x) for x in np.split(tail(values, bits, width), starts[1:])] if len(names) else []
    return pa.table(
        {"part": pa.array(names), "block": pa.array(np.full(len(names), block)), "asked": pa.array(packed, pa.binary())}
    )


def answers(asked: DataFrame, width: int = 8) -> DataFrame:
    """For each block, the fingerprints it asked about that were asked about more than once in all."""
    kind = f"<u{width}"

    def run(table: pa.Table) -> pa.Table:
        sent = [unpack(x, kind) for x in table["asked"]]
        together = np.sort(np.concatenate(sent))
        shared = np.unique(together[1:][together[1:] == together[:-1]])
        back = [pack(x[member(x, shared)]) for x in sent]
        part = pa.array(np.full(len(back), table["part"][0].as_py()))
        out = pa.table({"block": table["block"], "part": part, "shared": pa.array(back, pa.binary())})
        return out.filter(pa.array([bool(x) for x in back], pa.bool_()))

    return asked.groupBy("part").applyInArrow(run, "block long, part long, shared binary")


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted known ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    at = np.searchsorted(known, values)
    at[at == len(known)] = 0
    return known[at] == values


class Shared:
    """The answers of one block, to look fingerprints up in."""

    def __init__(self, known: pa.Table, bits: int, width: int):
        self.bits, self.width = bits, width
        order = np.argsort(known["part"].to_numpy()) if known.num_rows else []
        packed = known["shared"]
        chosen = [unpack(packed[int(i)], f"<u{width}") for i in order]
        if width == 4:
            chosen = [x.astype(np.uint64) | np.uint64(known["part"][int(i)].as_py() << 32) for x, i in zip(chosen, order, strict=True)]
        self.values = np.unique(np.concatenate([np.zeros(0, np.uint64), *chosen]))

    def has(self, keys: np.ndarray) -> np.ndarray:
        if self.width == 4:
            top = keys >> np.uint64(64 - self.bits) << np.uint64(32)
            keys = top | (keys << np.uint64(self.bits) >> np.uint64(32))
        return member(keys, self.values)

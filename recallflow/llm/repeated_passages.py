"""Removal of word passages that occur more than once in a corpus.

Passages are found by difference-cover anchors. Only word positions whose
number, modulo a period, lies in a difference cover are hashed, together with
the words that follow. Wherever two passages agree over the full length, some
anchor falls on the same place in both. Passages with an anchor that occurs
elsewhere are then extended: the whole passage is hashed and looked up, which
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallflow.llm.arrowtext import texts
from recallflow.llm.blocks import Shared, answers, in_blocks, slices
from recallflow.llm.hashing import Sums, words
from recallflow.sources.tables import read_table

PASSAGE_WORDS = 35
# Perfect difference sets: every distance modulo the period lies between two members.
COVERS = {1: (0,), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def cover_for(length: int) -> tuple[int, np.ndarray]:
    """The longest period that leaves anchors of two fifths of the passage, and which remainders it covers."""
    period = max(p for p in COVERS if p == 1 or length - p + 1 >= 0.4 * length)
    covered = np.zeros(period, bool)
    covered[list(COVERS[period])] = True
    return period, covered


class Passages:
    """The passages and anchors of some rows of text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        hashes, self.first = words(data, offsets)
        self.length, self.count = length, len(hashes)
        self.sums = Sums(hashes)
        sizes = np.diff(self.first)
        self.place = np.arange(self.count) - np.repeat(self.first[:-1], sizes)
        self.left = np.repeat(sizes, sizes) - self.place

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of the anchors and their fingerprints."""
        period, covered = cover_for(self.length)
        span = self.length - period + 1
        at = np.flatnonzero(covered[self.place % period] & (self.left >= span))
        return at, self.sums.stretches(at, at + span)

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers where a passage starts and the passages' fingerprints."""
        at = np.flatnonzero(self.left >= self.length)
        return at, self.sums.stretches(at, at + self.length)

    def suspects(self, shared: Shared) -> np.ndarray:
        """Fingerprints of the passages with an anchor that occurs elsewhere."""
        period, _ = cover_for(self.length)
        at, keys = self.anchors()
        hits = np.zeros(self.count + 1, np.int64)
        hits[at[shared.has(keys)] + 1] = 1
        hits = np.cumsum(hits)
        starts = np.flatnonzero(self.left >= self.length)
        starts = starts[hits[starts + period] > hits[starts]]
        return self.sums.stretches(starts, starts + self.length)

    def covered(self, shared: Shared) -> np.ndarray:
        """Which words lie in a passage that occurs elsewhere."""
        at, keys = self.whole()
        at = at[shared.has(keys)]
        depth = np.zeros(self.count + 1, np.int64)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + self.length, -1)
        return np.cumsum(depth[:-1]) > 0


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = PASSAGE_WORDS,
    plain: bool = True, whole_rows: bool = False, **sizes: int,
) -> DataFrame:
    """Each document without the words of passages that also start anywhere else: doc_id, n_words, n_removed, text.

    A passage is ``length`` successive words of one document, compared as they
    are; all its places lose it, and places are judged on the input. ``text``
    holds the kept words joined by one space; with ``plain=False`` a document
    that loses nothing keeps its text as it was. Null and empty texts have no
    words. Repeated rows repeat each other's passages. Null keys are allowed;
    other columns are ignored; an empty table gives no rows. Passages count as
    equal when their 64-bit fingerprints are. With ``whole_rows`` the columns
    beside the text come back too, in the struct ``source``.
    """
    corpus = in_blocks(docs, key, text, whole_rows=whole_rows, **sizes)
    bits = corpus.part_bits

    def anchors(table: pa.Table) -> Iterator[np.ndarray]:
        for _, _, data, offsets in slices(table):
            yield Passages(data, offsets, length).anchors()[1]

    def suspects(table: pa.Table, known: pa.Table) -> Iterator[np.ndarray]:
        shared = Shared(known, bits, 4)
        for _, _, data, offsets in slices(table):
            yield Passages(data, offsets, length).suspects(shared)

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        shared = Shared(known, bits, 8)
        counts, removed, kept = [], [], []
        for first, last, data, offsets in slices(table):
            found = Passages(data, offsets, length)
            gone = found.covered(shared) if len(shared.values) else np.zeros(found.count, bool)
            lost = np.concatenate([[0], np.cumsum(gone)])
            lost = lost[found.first[1:]] - lost[found.first[:-1]]
            counts.append(np.diff(found.first))
            removed.append(lost)
            for row, source in enumerate(texts(table["text"][first:last])):
                if lost[row]:
                    source = b" ".join(compress(source.split(), ~gone[found.first[row] : found.first[row + 1]]))
                elif plain:
                    source = b" ".join(source.split())
                kept.append(source)
        sizes_ = [np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (counts, removed)]
        out = {"doc_id": table["doc_id"], "n_words": sizes_[0], "n_removed": sizes_[1], "text": pa.array(kept, pa.binary()).cast(pa.string())}
        return pa.table(out | {"source": table["source"]} if whole_rows else out)

    near = answers(corpus.ask(anchors, 4), 4)
    repeated = answers(corpus.ask_again(near, suspects))
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, text string")
    if whole_rows:
        schema.add(corpus.whole_rows.schema["source"])
    return corpus.finish(repeated, cut, schema)


def strip_corpus_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeated passages cost it and a digest of what stays."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

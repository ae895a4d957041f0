"""Removal of byte strings that an earlier document already holds, by fingerprints of windows.

A window is a string of the wanted length at any place of a text. Windows are
equal when their fingerprints are; these come straight from running sums over
the text. Sorting one fingerprint for every place, as prefix doubling does with
ranks, would move several times the corpus, so three steps narrow them down:

1. Each window is represented by the smallest fingerprint of half the length
   inside it. Equal windows agree on it, and neighbouring windows share it, so
   about one place in thirteen is sorted.
2. Windows in a row with the same, repeated representative form one stretch,
   fingerprinted as a whole. The earliest document with the same stretch settles
   all its windows. Stretches are dealt by their own fingerprint, so a phrase
   with many surroundings is spread over all parts.
3. Where different stretches have one representative, the windows of their
   earliest documents are compared one by one.

Below, a rank is a fingerprint by which places are sorted and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.llm.blocks import Shared, answers, in_blocks, member, pack, slices, unpack
from recallflow.llm.hashing import Sums, mixed
from recallflow.sources.tables import read_table

LENGTH = 50
# Questions: who has the same stretch, whose representative has several stretches, who has the same window.
WHOLE, MIXED, SINGLE = range(3)
ASKED = "kind long, part long, block long, ranks binary, values binary"
ANSWERED = "block long, kind long, ranks binary, owners binary"
NO_KEYS = np.zeros(0, np.uint64)
NO_IDS = np.zeros(0, np.int64)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    reach = 1
    wanted = len(values) - width + 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:wanted], values[width - reach : width - reach + wanted])


class Windows:
    """The windows of some rows of text, and the stretches they form."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, owners: np.ndarray, length: int):
        self.length, self.sums = length, Sums(data)
        half = length // 2
        sizes = np.diff(offsets)
        room = np.maximum(sizes - length + 1, 0)
        # Where each row's windows start, and the row they belong to.
        self.row = np.repeat(np.arange(len(sizes)), room)
        self.at = np.arange(len(self.row)) + np.repeat(offsets[:-1] - np.cumsum(room) + room, room)
        self.owner = owners[self.row]
        if len(self.at):
            least = sliding_min(self.sums.runs(half), length - half + 1)[self.at]
        else:
            least = NO_KEYS
        fresh = np.ones(len(self.at), bool)
        fresh[1:] = (least[1:] != least[:-1]) | (self.row[1:] != self.row[:-1])
        self.first = np.flatnonzero(fresh)
        # Each stretch's representative. The smallest fingerprints are all low; mixed again, they fill all parts evenly.
        self.representatives = mixed(least[self.first])
        self.last = np.append(self.first[1:], len(self.at)) - 1

    @property
    def least(self) -> np.ndarray:
        """Each window's representative, that of its stretch."""
        return np.repeat(self.representatives, self.last - self.first + 1)

    def stretches(self, chosen: np.ndarray) -> np.ndarray:
        return self.sums.stretches(self.at[self.first[chosen]], self.at[self.last[chosen]] + self.length)

    def members(self, chosen: np.ndarray) -> np.ndarray:
        """The windows of the chosen stretches."""
        flags = np.zeros(len(self.at) + 1, np.int64)
        flags[self.first[chosen]] += 1
        flags[self.last[chosen] + 1] -= 1
        return np.flatnonzero(np.cumsum(flags[:-1]))

    def ranks(self, windows: np.ndarray) -> np.ndarray:
        return self.sums.stretches(self.at[windows], self.at[windows] + self.length)


def two_least(ranks: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted by rank, with the two smallest different values of each."""
    order = np.lexsort((values, ranks))
    ranks, values = ranks[order], values[order]
    fresh = np.append(True, (ranks[1:] != ranks[:-1]) | (values[1:] != values[:-1]))[: len(order)]
    ranks, values = ranks[fresh], values[fresh]
    third = np.zeros(len(ranks), bool)
    third[2:] = ranks[2:] == ranks[:-2]
    return ranks[~third], values[~third]


def about_stretches(found: Windows, chosen: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """What to ask about stretches: which documents have the same one, and which stretches have the same representative."""
    first, ranks = found.first[chosen], found.stretches(chosen)
    return [(WHOLE, ranks, found.owner[first]), (MIXED, found.representatives[chosen], ranks.view(np.int64))]


def questions(block: int, found: list[tuple[int, np.ndarray, np.ndarray]], bits: int) -> pa.Table:
    """A block's ranks for the parts, each with at most two of its values."""
    tables = []
    for kind in {x[0] for x in found} or {WHOLE}:
        mine = [x for x in found if x[0] == kind]
        ranks, values = two_least(np.concatenate([NO_KEYS, *(x[1] for x in mine)]), np.concatenate([NO_IDS, *(x[2] for x in mine)]))
        parts, starts = np.unique((ranks >> np.uint64(64 - bits)).astype(np.int64), return_index=True)
        packed = [pa.array([pack(x) for x in np.split(c, starts[1:])][: len(parts)], pa.binary()) for c in (ranks, values)]
        same = [pa.array(np.full(len(parts), x, np.int64)) for x in (kind, block)]
        tables.append(pa.table([same[0], pa.array(parts), same[1], *packed], ["kind", "part", "block", "ranks", "values"]))
    return pa.concat_tables(tables)


def _several(table: pa.Table) -> pa.Table:
    """Each block's ranks that have several values in all blocks, with the smallest one where it is a document."""
    sent = [unpack(x, "<u8") for x in table["ranks"]]
    ranks, values = two_least(np.concatenate(sent), np.concatenate([unpack(x, "<i8") for x in table["values"]]))
    first = np.flatnonzero(np.append(ranks[1:] == ranks[:-1], False))
    ranks, values = ranks[first], values[first]
    chosen = [np.flatnonzero(member(ranks, np.unique(x))) for x in sent]
    owners = [None if table["kind"][0].as_py() == MIXED else pack(values[x]) for x in chosen]
    columns = [pa.array([pack(ranks[x]) for x in chosen], pa.binary()), pa.array(owners, pa.binary())]
    out = pa.table([table["block"], table["kind"], *columns], ["block", "kind", "ranks", "owners"])
    return out.filter(pa.array([bool(len(x)) for x in chosen], pa.bool_()))


class Earliest:
    """The answers of one block: the earliest document for a rank, and the representatives of several stretches."""

    def __init__(self, known: pa.Table, kind: int):
        kinds = known["kind"].to_numpy() if known.num_rows else NO_IDS
        mine, mixed = known.filter(pa.array(kinds == kind)), known.filter(pa.array(kinds == MIXED))
        ranks = np.concatenate([NO_KEYS, *(unpack(x, "<u8") for x in mine["ranks"])])
        order = np.argsort(ranks, kind="stable")
        self.ranks = ranks[order]
        self.owners = np.concatenate([NO_IDS, *(unpack(x, "<i8") for x in mine["owners"])])[order]
        self.mixed = np.sort(np.concatenate([NO_KEYS, *(unpack(x, "<u8") for x in mixed["ranks"])]))

    def look_up(self, ranks: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The earliest document for each rank; its own document if nothing is known."""
        if not len(self.ranks):
            return own
        at = np.searchsorted(self.ranks, ranks)
        at[at == len(self.ranks)] = 0
        return np.where(self.ranks[at] == ranks, self.owners[at], own)


def remove_repeated_substrings(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, **sizes: int
) -> DataFrame:
    """Each document without the bytes of strings that start in a document with a smaller id.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept (the other bytes). Strings are ``length`` bytes of UTF-8, never cross
    documents, may overlap and are judged on the input. A null text is empty.
    Rows that repeat an id are parts of one document and keep what they share;
    null ids count as one document before all others. Other columns are ignored;
    an empty table gives no rows. Strings count as equal when their 64-bit
    fingerprints are.
    """
    corpus = in_blocks(docs, key, text, **sizes)
    bits = corpus.part_bits

    def windows(table: pa.Table) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Windows]]:
        ids = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        for first, last, data, offsets in slices(table):
            yield first, last, data, offsets, Windows(data, offsets, ids[first:last], length)

    def half(table: pa.Table) -> Iterator[np.ndarray]:
        for *_, found in windows(table):
            ranks, owners = found.representatives, found.owner[found.first]
            order = np.lexsort((owners, ranks))
            ranks, owners = ranks[order], owners[order]
            fresh = np.append(True, (ranks[1:] != ranks[:-1]) | (owners[1:] != owners[:-1]))[: len(ranks)]
            yield ranks[fresh]

    def stretches(table: pa.Table, known: pa.Table) -> pa.Table:
        found_all = []
        shared = Shared(known, bits, 4)
        for *_, found in windows(table) if known.num_rows and table.num_rows else ():
            chosen = np.flatnonzero(shared.has(found.representatives))
            found_all += about_stretches(found, chosen)
        return questions(table["block"][0].as_py() if table.num_rows else 0, found_all, bits)

    def settle(found: Windows, earliest: Earliest) -> tuple[np.ndarray, np.ndarray]:
        """Stretches that an earlier document holds, and those whose windows must be ranked one by one."""
        every = np.arange(len(found.first))
        own = found.owner[found.first]
        owner = earliest.look_up(found.stretches(every), own)
        return every[owner < own], every[member(found.representatives, earliest.mixed) & (owner == own)]

    def single(table: pa.Table, known: pa.Table) -> pa.Table:
        found_all = []
        earliest = Earliest(known, WHOLE)
        for *_, found in windows(table) if known.num_rows and table.num_rows else ():
            chosen = found.members(settle(found, earliest)[1])
            found_all.append((SINGLE, found.ranks(chosen), found.owner[chosen]))
        return questions(table["block"][0].as_py() if table.num_rows else 0, found_all, bits)

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        whole, alone = Earliest(known, WHOLE), Earliest(known, SINGLE)
        sizes_, removed, spans, kept = [], [], [], []
        for _, _, data, offsets, found in windows(table):
            gone, open_ = settle(found, whole)
            windows_ = found.members(open_)
            owner = alone.look_up(found.ranks(windows_), found.owner[windows_])
            windows_ = np.concatenate([found.members(gone), windows_[owner < found.owner[windows_]]])
            depth = np.zeros(len(data) + 1, np.int64)
            starts = found.at[windows_]
            depth[: len(data)] += np.bincount(starts, minlength=len(data))
            depth -= np.bincount(starts + length, minlength=len(data) + 1)
            lost = np.cumsum(depth[:-1]) > 0
            opens = lost.copy()
            opens[1:] &= ~lost[:-1]
            inner = offsets[:-1][offsets[:-1] < offsets[1:]]
            opens[inner] = lost[inner]
            for counted, out in ((lost, removed), (opens, spans)):
                total = np.append(0, np.cumsum(counted))
                out.append(total[offsets[1:]] - total[offsets[:-1]])
            left = data[~lost].tobytes()
            ends = offsets[1:] - np.append(0, np.cumsum(lost))[offsets[1:]]
            kept += [left[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
            sizes_.append(np.diff(offsets))
        counts = [np.concatenate([NO_IDS, *x]) for x in (sizes_, removed, spans)]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        return pa.table([table["doc_id"], *map(pa.array, counts), pa.array(kept, pa.binary())], names)

    def again(known: DataFrame, run) -> DataFrame:
        asked = corpus.rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(run, ASKED)
        return asked.groupBy("kind", "part").applyInArrow(_several, ANSWERED)

    repeated = answers(corpus.ask(half, 4), 4)
    whole = again(repeated, stretches)
    alone = again(whole, single)
    return corpus.finish(whole.unionByName(alone), cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def strip_corpus_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many bytes earlier documents already hold and a digest of what stays."""
    kept = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Similarity join of documents by blocked products of their n-gram incidence.

Two documents link when their sets of word n-grams overlap enough (Jaccard).
The overlaps are a sparse matrix product: documents by n-grams, times its
transpose. It is cut to blocks that can hold a link:

* Documents with the same set are one row of the matrix.
* A link needs a common n-gram among the rarest few of each document; how few
  follows from the set's size. Counting all n-grams of the corpus first keeps
  frequent passages out of these.
* Documents that share such an n-gram meet in a block. There the product adds up
  overlaps, and pairs whose sizes alone rule a link out are not multiplied.

A block returns only as many links as connect its linked documents. Where very
many documents share an n-gram, each is first compared with the same few, the
pivots. Most are connected with one of them and so with each other; only the
rest are then compared with all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.llm.arrowtext import parts_for
from recallflow.llm.blocks import in_blocks, pack, slices, tail, unpack
from recallflow.llm.components import connected_components
from recallflow.llm.hashing import Sums, mixed, words
from recallflow.sources.tables import read_table

NGRAM = 4
PERCENT = 85
BLOCK_ROWS = 512
# A document takes one more row's room in a block for so many n-grams.
ROW_SHINGLES = 4096
PIVOTS = 8
COLUMNS = 4096
PER_BLOCK = 16
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every row's distinct n-grams, row after row in order of fingerprint, and where each row's start.

    A row of fewer than ``n`` words has its whole sequence as its only one.
    """
    hashes, first = words(LOWER[data], offsets)
    sizes = np.diff(first)
    grams = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    row = np.repeat(np.arange(len(sizes)), grams)
    starts = np.arange(len(row)) + np.repeat(first[:-1] - np.cumsum(grams) + grams, grams)
    keys = Sums(hashes).stretches(starts, np.minimum(starts + n, first[1:][row]))
    order = np.lexsort((keys, row))
    keys, row = keys[order], row[order]
    fresh = np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))[: len(keys)]
    return keys[fresh], np.searchsorted(row[fresh], np.arange(len(sizes) + 1))


def _count_questions(block: int, found: list[np.ndarray], bits: int) -> pa.Table:
    values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
    values = np.repeat(values, np.minimum(counts, PER_BLOCK))
    parts, starts = np.unique((values >> np.uint64(64 - bits)).astype(np.int64), return_index=True)
    packed = [pack(x) for x in np.split(tail(values, bits, 4), starts[1:])][: len(parts)]
    return pa.table({"part": pa.array(parts), "block": np.full(len(parts), block, np.int64), "asked": pa.array(packed, pa.binary())})


def _counts(table: pa.Table) -> pa.Table:
    """For each block, its n-grams that occur more than once and how often, as a power of two in quarter steps."""
    sent = [unpack(x, "<u4") for x in table["asked"]]
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    values, rank = values[counts > 1], np.minimum(4 * np.log2(counts[counts > 1]), 255).astype(np.uint8)
    keys, ranks = [], []
    for asked in sent:
        mine = np.unique(asked)
        at = np.searchsorted(values, mine)
        at = at[(at < len(values)) & (values[np.minimum(at, len(values) - 1)] == mine)] if len(values) else at[:0]
        keys.append(pack(values[at]))
        ranks.append(rank[at].tobytes())
    packed = [pa.array(x, pa.binary()) for x in (keys, ranks)]
    return pa.table([table["block"], table["part"], *packed], ["block", "part", "keys", "ranks"])


class Frequencies:
    """How common each n-gram of a block is; 0 for one that no other document has."""

    def __init__(self, known: pa.Table, bits: int):
        self.bits = bits
        keys, ranks = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)]
        for part, key, rank in zip(known["part"].to_pylist(), known["keys"], known["ranks"], strict=True):
            keys.append(unpack(key, "<u4").astype(np.uint64) | np.uint64(part << 32))
            ranks.append(np.frombuffer(rank.as_buffer(), np.uint8))
        self.keys, self.ranks = np.concatenate(keys), np.concatenate(ranks)
        order = np.argsort(self.keys)
        self.keys, self.ranks = self.keys[order], self.ranks[order]

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.uint8)
        short = keys >> np.uint64(64 - self.bits) << np.uint64(32) | (keys << np.uint64(self.bits) >> np.uint64(32))
        at = np.searchsorted(self.keys, short)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == short, self.ranks[at], 0)


def linked(sizes: np.ndarray, keys: np.ndarray, owners: np.ndarray, percent: int) -> np.ndarray:
    """For documents in order of set size, the first document each one is connected to by links.

    ``keys`` are all n-grams of the block and ``owners`` the document of each.
    """
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    column = np.cumsum(np.append(0, keys[1:] != keys[:-1]))
    common = np.bincount(column)[column] > 1
    owners, column = owners[common], np.unique(column[common], return_inverse=True)[1]
    n = len(sizes)
    overlap = np.zeros((n, n), np.float32)
    # Documents of size s link only with sizes up to s * 100 / percent.
    reach = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        incidence = np.zeros((n, COLUMNS), np.float32)
        incidence[owners[a:b], column[a:b] - at] = 1
        for row in range(0, n, 128):
            last = int(reach[min(row + 128, n) - 1])
            overlap[row : row + 128, row:last] += incidence[row : row + 128] @ incidence[row:last].T
    overlap = np.maximum(overlap, overlap.T).astype(np.int64)
    link = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    np.fill_diagonal(link, True)
    label = np.arange(n)
    while True:
        lower = np.where(link, label, n).min(1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _links(percent: int):
    """Each row of a tile with the first row that links lead to, and the pivots that they lead to."""

    def run(table: pa.Table) -> pa.Table:
        names = ["hub", "i", "j"]
        table = table.sort_by([(c, "ascending") for c in [*names, "n_shingles", "rep"]])
        tile = np.stack([table[c].to_numpy() for c in names])
        starts = np.flatnonzero(np.append(True, (tile[:, 1:] != tile[:, :-1]).any(0)))
        reps, sizes = table["rep"].to_numpy(), table["n_shingles"].to_numpy()
        pivot, group = table["pivot"].to_numpy(), reps.copy()
        near, counts = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for first, last in zip(starts, np.append(starts[1:], table.num_rows), strict=True):
            keys = np.concatenate([np.frombuffer(x.as_buffer(), "<u8") for x in table["shingles"][first:last]])
            size, rep = sizes[first:last], reps[first:last]
            label = linked(size, keys, np.repeat(np.arange(last - first), size), percent)
            group[first:last] = rep[label]
            pivots = np.flatnonzero(pivot[first:last])
            reached = label[:, None] == label[pivots]
            near.append(rep[pivots[np.nonzero(reached)[1]]])
            counts.append(reached.sum(1))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), pa.array(np.concatenate(near)))
        out = pa.table([table["hub"], pa.array(reps), pa.array(group), lists], ["hub", "a", "b", "near"])
        # Without pivots only the links count.
        return out.filter(pa.array((reps != group) | (np.concatenate(counts)[1:] > 0) | table["large"].to_numpy()))

    return run


def similar_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = NGRAM, percent: int = PERCENT, **sizes: int
) -> DataFrame:
    """The group of similar documents each one belongs to: doc_id, n_shingles, component_id.

    Documents link when 100 times the size of their n-gram sets' intersection
    is at least ``percent`` times that of their union. ``component_id`` is the
    smallest doc_id that links lead to, its own included. Words are separated by
    white space and compared after lower-casing A-Z. A text without words, or
    null, has an empty set and links with nothing. Repeated rows come back as
    often as they came; different texts of one id are one document, which each
    of them can link. A row with a null id is compared with nothing and gets
    a null group. Other columns are ignored; an empty table gives no rows.
    N-grams count as equal when their 64-bit fingerprints are.
    """
    corpus = in_blocks(docs, key, text, **sizes)
    bits = corpus.part_bits

    def count(table: pa.Table) -> pa.Table:
        found = [ngram_sets(data, offsets, n)[0] for _, _, data, offsets in slices(table)]
        return _count_questions(table["block"][0].as_py(), found, bits)

    def describe(table: pa.Table, known: pa.Table) -> pa.Table:
        frequent = Frequencies(known, bits)
        counts, names, rare, whole = [], [], [], []
        for _, _, data, offsets in slices(table):
            keys, first = ngram_sets(data, offsets, n)
            size = np.diff(first)
            totals = np.append(np.uint64(0), np.cumsum(mixed(keys)))
            row = np.repeat(np.arange(len(size)), size)
            rank = frequent.of(keys)
            order = np.lexsort((keys, rank, row))
            place = np.arange(len(keys)) - first[:-1][row]
            # A link leaves at most this many of a set's n-grams unshared, so one of the first few is common.
            few = size + (-percent * size // 100) + 1
            chosen = order[(place < few[row]) & (rank[order] > 0)]
            ends = np.searchsorted(row[chosen], np.arange(len(size) + 1))
            counts.append(size)
            names.append((totals[first[1:]] - totals[first[:-1]]).astype(np.int64))
            for r in range(len(size)):
                mine = keys[chosen[ends[r] : ends[r + 1]]]
                rare.append(mine.view(np.int64))
                whole.append(keys[first[r] : first[r + 1]].tobytes() if len(mine) else None)
        starts = np.cumsum([0, *map(len, rare)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate([np.zeros(0, np.int64), *rare])))
        columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (counts, names)]
        names_ = ["doc_id", "n_shingles", "set_id", "rare", "shingles"]
        return pa.table([table["doc_id"], *map(pa.array, columns), lists, pa.array(whole, pa.binary())], names_)

    asked = corpus.rows.groupBy("block").applyInArrow(count, "part long, block long, asked binary")
    known = asked.groupBy("part").applyInArrow(_counts, "block long, part long, keys binary, ranks binary")
    schema = "doc_id long, n_shingles long, set_id long, rare array<long>, shingles binary"
    described = corpus.finish(known, describe, schema).checkpoint()

    same = ["n_shingles", "set_id"]
    reps = described.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep"))
    chosen = reps.select(F.col("rep").alias("doc_id"))
    rows = described.where("shingles is not null").join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id", *same])
    rows = rows.withColumnRenamed("doc_id", "rep")
    # Every document that holds a rare n-gram meets the others in the block of the smallest one, its hub.
    held = rows.select("rep", "n_shingles", F.explode("rare").alias("gram"))
    hubs = held.groupBy("gram").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    room = (1 + F.col("n_shingles") / ROW_SHINGLES).alias("room")
    meets = held.join(hubs, "gram").groupBy("rep", "hub").agg(F.max(room).alias("room")).checkpoint()

    first = _multiplied(_first_tiles(meets), rows, percent).checkpoint()
    links = first.select("a", "b")
    apart = _apart(meets, first).checkpoint()
    if not apart.where("not near").isEmpty():
        tiles = _tiles_apart(apart).checkpoint()
        again = described.where("shingles is not null").withColumnRenamed("doc_id", "rep")
        again = again.join(tiles.select("rep").distinct(), "rep", "left_semi").dropDuplicates(["rep", *same])
        links = links.unionByName(_multiplied(tiles, again, percent).select("a", "b"))
    return _grouped(described, reps, links)


def _multiplied(tiles: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    whole = tiles.join(rows.select("rep", "n_shingles", "shingles"), "rep")
    return whole.groupBy("bundle").applyInArrow(_links(percent), "hub long, a long, b long, near array<long>")


def _first_tiles(meets: DataFrame) -> DataFrame:
    """Small hubs whole, several in a bundle; large ones cut into blocks that all hold the same few documents, the pivots.

    Near copies of one text so find their group in a single pass, however many they are.
    """
    bundles = parts_for(meets, F.col("room"), 4 * BLOCK_ROWS)
    # Pivots are drawn by hash, so a group that fills much of the hub very likely has one.
    pivots = F.array_distinct(F.array(*[F.min_by("rep", F.xxhash64("rep", F.lit(k))) for k in range(PIVOTS)]))
    members = meets.groupBy("hub").agg(F.ceil(F.sum("room") / (2 * BLOCK_ROWS)).alias("cuts"), pivots.alias("pivots"))
    tiles = meets.join(members, "hub").withColumn("large", F.col("cuts") > 1)
    tiles = tiles.withColumn("pivot", F.expr("large and array_contains(pivots, rep)"))
    own = F.pmod(F.xxhash64("rep"), F.col("cuts"))
    tiles = tiles.withColumn("i", F.explode(F.when(F.col("pivot"), F.expr("sequence(0, cuts - 1)")).otherwise(F.array(own))))
    bundle = F.when(F.col("large"), F.xxhash64("hub", "i")).otherwise(F.pmod(F.xxhash64("hub"), F.lit(bundles)))
    return tiles.select("rep", "hub", "i", F.col("i").alias("j"), "large", "pivot", bundle.alias("bundle"))


def _apart(meets: DataFrame, first: DataFrame) -> DataFrame:
    """The members of large hubs, and whether links connect them with the pivot that most members are connected with."""
    reached = first.select("hub", F.explode("near").alias("pivot")).groupBy("hub", "pivot").count()
    best = reached.groupBy("hub").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot"))
    near = first.join(best, "hub").groupBy("hub", F.col("a").alias("rep")).agg(F.max(F.expr("array_contains(near, pivot)")).alias("near"))
    return meets.join(near, ["hub", "rep"])


def _tiles_apart(members: DataFrame) -> DataFrame:
    """Pairs of blocks in which the documents not connected with the pivot meet each other and all the rest.

    Those connected with it are one group already and need no comparison among themselves.
    """
    cuts = [F.ceil(F.sum(F.when(c, F.col("room"))) / BLOCK_ROWS).alias(n) for c, n in ((~F.col("near"), "apart"), (F.col("near"), "rest"))]
    tiles = members.join(members.groupBy("hub").agg(*cuts).where("apart > 0"), "hub")
    place = F.xxhash64("rep")
    own = F.when(F.col("near"), F.col("apart") + F.pmod(place, F.col("rest"))).otherwise(F.pmod(place, F.col("apart")))
    tiles = tiles.withColumn("own", own)
    tiles = tiles.withColumn("other", F.explode(F.expr("sequence(0, if(near, apart, apart + rest) - 1)"))).where("own <> other")
    i, j = F.least("own", "other"), F.greatest("own", "other")
    no = [F.lit(False).alias(c) for c in ("large", "pivot")]
    return tiles.select("rep", "hub", i.alias("i"), j.alias("j"), *no, F.xxhash64("hub", i, j).alias("bundle"))


def _grouped(described: DataFrame, reps: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links).withColumnRenamed("node", "rep")
    named = reps.join(found, "rep", "left").select("n_shingles", "set_id", F.coalesce("component", "rep").alias("group"))
    joined = described.select("doc_id", "n_shingles", "set_id").join(named, ["n_shingles", "set_id"], "left")
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return joined.select("doc_id", "n_shingles", group.alias("component_id"))


def link_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the size of its n-gram set and the group of near copies it belongs to."""
    return similar_groups(read_table(spark, data_dir, "documents"))

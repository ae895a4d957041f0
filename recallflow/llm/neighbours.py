"""Exact nearest neighbours by a block matrix join over int8 tiles.

Unit vectors are rounded to eight bits with one scale each. A tile of queries
times a block of candidates gives approximate cosines, and the rounding errors'
lengths bound how far each can be off. Only pairs that may still be among the
nearest are computed again in double precision from the original vectors. Each
task keeps every query's nearest so far; a last step merges them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallflow.llm.arrowtext import parts_for
from recallflow.sources.tables import read_table

NEAREST = 5
TILE_QUERIES = 1024
BLOCK_ROWS = 4096
SLOT_ROWS = 8192
SUM_LIMIT = 1 << 24


class Int8Rows:
    """Unit vectors as whole numbers up to 127 with a scale and an error length per row."""

    def __init__(self, vectors: np.ndarray):
        self.original = vectors
        self.norms = np.sqrt((vectors * vectors).sum(1))
        unit = vectors / self.norms[:, None]
        self.scale = np.abs(unit).max(1) / 127
        whole = np.rint(unit / self.scale[:, None])
        self.error = np.sqrt(((unit - whole * self.scale[:, None]) ** 2).sum(1)) + 1e-12
        self.whole = whole.astype(np.int8)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All dot products of int8 rows; float32 holds the sums exactly in runs of bounded width."""
    width = SUM_LIMIT // (127 * 127)
    out = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], width):
        out += a[:, at : at + width].astype(np.float32) @ b[:, at : at + width].astype(np.float32).T
    return out


def tile_nearest(
    queries: Int8Rows, query_ids: np.ndarray, rows: Int8Rows, row_ids: np.ndarray, k: int, floor: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the candidates of the block that can reach its k nearest, with exact cosines.

    ``floor`` is a cosine that k candidates of earlier blocks reach already.
    """
    near = product(queries.whole, rows.whole) * queries.scale[:, None] * rows.scale
    # |a.b - a'.b'| <= |a - a'| |b| + |a'| |b - b'|, and |a'| <= 1 + |a - a'|.
    slack = queries.error[:, None] + (1 + queries.error[:, None]) * rows.error
    near[query_ids[:, None] == row_ids] = -np.inf
    low = near - slack
    if k < len(row_ids):
        floor = np.maximum(floor, np.partition(low, len(row_ids) - k, axis=1)[:, len(row_ids) - k])
    for q in range(len(query_ids)):
        kept = np.flatnonzero((near[q] + slack[q] >= floor[q]) & (row_ids != query_ids[q]))
        if len(kept):
            dots = (rows.original[kept] * queries.original[q]).sum(1)
            yield q, row_ids[kept], dots / (rows.norms[kept] * queries.norms[q])


def _packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one slot and width: their ids and float64 values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, slots = batch["vec_id"].to_numpy(), batch["slot"].to_numpy()
            widths = np.diff(batch["vector"].offsets.to_numpy())
            values = batch["vector"].flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(widths) - widths
            for slot, width in np.unique(np.stack([slots, widths]), axis=1).T.tolist():
                alike = np.flatnonzero((slots == slot) & (widths == width))
                for at in range(0, len(alike), rows):
                    part = alike[at : at + rows]
                    block = values[starts[part][:, None] + np.arange(width)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([slot]), pa.array([width]), pa.array([ids[part].tobytes()]), pa.array([block.tobytes()])],
                        ["slot", "width", f"{name}_ids", f"{name}_values"],
                    )

    return vectors.mapInArrow(run, f"slot long, width long, {name}_ids binary, {name}_values binary")


def usable(column: Column) -> Column:
    """Whether a vector can be compared: not null, all components finite, not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def nearest(
    queries: DataFrame, candidates: DataFrame, k: int = NEAREST, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Each query's ``k`` nearest candidates by cosine: query_id, rank (from 1), vec_id, score.

    A candidate with the query's own id is left out; ties go to the smaller id.
    Vectors that are null or zero, hold null or non-finite components or have
    another width than the query take no part, nor do null ids. Of rows that
    repeat an id, each counts as one candidate. Other columns are ignored.
    Empty tables give no rows. Blocks of queries meet blocks of candidates, so
    memory depends on the block sizes alone.
    """

    def plain(table: DataFrame) -> DataFrame:
        columns = table.select(table[key].cast("long").alias("vec_id"), table[vector].cast("array<double>").alias("vector"))
        return columns.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))

    # Candidates are dealt over slots; every block of queries visits each slot once.
    slots = parts_for(candidates, F.lit(1), SLOT_ROWS)
    slot = F.pmod(F.xxhash64("vec_id"), F.lit(slots))
    right = _packed(plain(candidates).withColumn("slot", slot).repartition(slots, "slot"), BLOCK_ROWS, "row")
    left = _packed(plain(queries).withColumn("slot", F.lit(0).cast("long")), TILE_QUERIES, "query")
    left = left.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for width, query_ids, query_values, row_ids, row_values in zip(
                *(batch[c].to_pylist() for c in ("width", "query_ids", "query_values", "row_ids", "row_values")), strict=True
            ):
                ids, others = np.frombuffer(query_ids, np.int64), np.frombuffer(row_ids, np.int64)
                asked = Int8Rows(np.frombuffer(query_values).reshape(-1, width))
                block = Int8Rows(np.frombuffer(row_values).reshape(-1, width))
                floor = np.array([heaps[i][0][0] if len(heaps.get(i, ())) == k else -np.inf for i in ids.tolist()])
                for q, near, scores in tile_nearest(asked, ids, block, others, k, floor - 1e-12):
                    heap = heaps.setdefault(int(ids[q]), [])
                    order = np.lexsort((near, -scores))[:k]
                    for entry in zip(scores[order].tolist(), (-near[order]).tolist(), strict=True):
                        if len(heap) < k:
                            heapq.heappush(heap, entry)
                        elif entry > heap[0]:
                            heapq.heapreplace(heap, entry)
        if heaps:
            found = [(q, -i, s) for q, heap in heaps.items() for s, i in heap]
            names = ["query_id", "vec_id", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)

    tiles = right.join(left, ["slot", "width"]).select("width", "query_ids", "query_values", "row_ids", "row_values")
    found = tiles.mapInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors)

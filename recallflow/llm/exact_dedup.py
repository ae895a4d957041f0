"""Exact de-duplication of documents by composable polynomial fingerprints.

A text is hashed in chunks; chunk hashes combine by shifting the left one over
the right one's length, so a very long document never needs one long hash run.
Documents with equal fingerprints are then compared chunk by chunk. Only texts
that agree in every chunk count as copies, so a fingerprint collision splits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.llm.arrowtext import id_and_text, texts
from recallflow.session import shared_root
from recallflow.sources.tables import read_table

CHUNK_BYTES = 1 << 14
PRIME = (1 << 31) - 1
BASES = (1_000_003, 771_209_517)


class Fingerprint:
    """Polynomial hashes modulo a prime, one per base, that join by length."""

    def __init__(self, bases: tuple[int, ...] = BASES, prime: int = PRIME, chunk_bytes: int = CHUNK_BYTES):
        self.bases, self.prime, self.chunk_bytes = bases, prime, chunk_bytes
        self.powers = []
        for base in bases:
            row = [1]
            for _ in range(chunk_bytes):
                row.append(row[-1] * base % prime)
            self.powers.append(np.array(row[::-1], np.uint64))

    def chunk(self, data: np.ndarray) -> tuple[int, ...]:
        values = data.astype(np.uint64) + np.uint64(1)
        return tuple(int(np.dot(values, row[len(row) - len(data) :]) % self.prime) for row in self.powers)

    def join(self, left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
        """The hash of two neighbouring stretches from their own hashes."""
        return tuple(
            (a * pow(base, right_length, self.prime) + b) % self.prime
            for a, b, base in zip(left, right, self.bases, strict=True)
        )

    def text(self, data: bytes) -> int:
        whole, total = np.frombuffer(data, np.uint8), (0,) * len(self.bases)
        for at in range(0, len(whole), self.chunk_bytes):
            part = whole[at : at + self.chunk_bytes]
            total = self.join(total, self.chunk(part), len(part))
        packed = 0
        for value in total:
            packed = packed << 31 | value
        return packed


def _fingerprints(docs: DataFrame, options: dict) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Fingerprint(**options)
        for batch in batches:
            sizes, prints, digests = [], [], []
            for text in texts(batch["text"]):
                lowered = text.lower()
                sizes.append(len(lowered))
                prints.append(hasher.text(lowered))
                digests.append(hashlib.sha256(lowered).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "fingerprint", "text_sha256"],
            )

    return docs.mapInArrow(run, "doc_id long, n_bytes long, fingerprint long, text_sha256 string")


def _chunks(members: DataFrame, options: dict) -> DataFrame:
    """One row per chunk of each normalised text; a row whose fingerprint belongs to another text of its id has none."""
    chunk_bytes = options.get("chunk_bytes", CHUNK_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Fingerprint(**options)
        for batch in batches:
            ids, sizes, prints = (batch[c].to_pylist() for c in ("doc_id", "n_bytes", "fingerprint"))
            rows: list[tuple] = []
            held = 0
            for i, text in enumerate(texts(batch["text"])):
                lowered = text.lower()
                if len(lowered) != sizes[i] or hasher.text(lowered) != prints[i]:
                    continue
                for at in range(0, len(lowered), chunk_bytes):
                    rows.append((ids[i], sizes[i], prints[i], at // chunk_bytes, lowered[at : at + chunk_bytes]))
                    held += chunk_bytes
                if held > 1 << 24:
                    yield _chunk_batch(rows)
                    rows, held = [], 0
            if rows:
                yield _chunk_batch(rows)

    return members.mapInArrow(run, "doc_id long, n_bytes long, fingerprint long, chunk_no long, chunk binary")


def _chunk_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "n_bytes", "fingerprint", "chunk_no", "chunk"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The group of equal texts each document belongs to.

    Texts are equal when they agree after lower-casing A-Z. Returns one row per
    input row: doc_id, keep_id (the largest doc_id of the group), group_size,
    kept, text_sha256 (of the lower-cased text). A null text counts as empty;
    empty texts are copies of each other. Repeated rows each count towards
    group_size and share their fate; different texts of one id are judged
    apart. A row with a null key is never chosen to
    stay unless its whole group has null keys. Other columns are ignored; an
    empty table gives no rows. ``options`` go to :class:`Fingerprint`.
    """
    shared_root(docs.sparkSession)
    rows = id_and_text(docs, key, text)
    prints = _fingerprints(rows, options).checkpoint()
    group = ["n_bytes", "fingerprint"]
    suspects = prints.groupBy(*group).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = rows.join(prints.join(suspects, group).select("doc_id", *group).distinct(), "doc_id")
    chunks = _chunks(members, options)
    # Equal chunks meet in the partial aggregation of each task, so a large group sends one row per task and chunk.
    variants = chunks.groupBy(*group, "chunk_no", "chunk").agg(F.min("doc_id").alias("variant"))
    collided = variants.groupBy(*group, "chunk_no").count().where("count > 1").select(*group).distinct().checkpoint()
    if collided.isEmpty():
        prints = prints.withColumn("variant", F.lit(None).cast("string"))
    else:
        apart = chunks.join(collided, group).join(variants, [*group, "chunk_no", "chunk"])
        classes = apart.groupBy("doc_id", *group).agg(
            F.sort_array(F.collect_set(F.struct("chunk_no", "variant"))).cast("string").alias("variant")
        )
        prints = prints.join(classes, ["doc_id", *group], "left")
    prints = prints.withColumn("variant", F.coalesce("variant", F.lit("")))
    group = [*group, "variant"]
    groups = prints.groupBy(*group).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return prints.join(groups, group).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts the one with the largest doc_id stays.

    Repeated rows leave one. Rows that share an id but not the text all stay; a
    text that only rows without an id hold leaves one of them.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    row = {"_kept_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))}
    text = F.sha2(F.translate(F.coalesce("text", F.lit("")), letters, letters.lower()), 256)
    kept = exact_copies(docs).where("kept").withColumns(row).select("_kept_id", F.col("text_sha256").alias("_kept_text"))
    same = ["_kept_id", "_kept_text"]
    return docs.withColumns({**row, "_kept_text": text}).join(kept, same, "left_semi").dropDuplicates(same).select(docs.columns)


def corpus_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document of the corpus, whether an equal text makes it redundant."""
    return exact_copies(read_table(spark, data_dir, "documents"))

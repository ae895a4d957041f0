"""BPE encoding with reuse of content-defined chunks, and decoding.

A rolling hash over the last bytes decides where a text is cut, so documents
that share a passage share its chunks, and each chunk is encoded once. A cut
may fall inside a word. The ids kept for a chunk cover only what lies between
its first and last white space; at each join the two loose ends are glued and
encoded again, reaching over further chunks until white space bounds them on
both sides and the ids agree with those of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from recallflow.llm.arrowtext import id_and_text, texts
from recallflow.llm.subwords import WordIds, tokenizer_json
from recallflow.sources.tables import read_table

CHUNK_BITS = 11
CACHED_CHUNKS = 8_000
BATCH_IDS = 1 << 21
SPACE = b" \t\n\r\x0b\x0c"
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def cuts(data: bytes, bits: int = CHUNK_BITS) -> list[int]:
    """Where the hash of the eight bytes before a place has ``bits`` leading zeros."""
    if len(data) < 8:
        return []
    last_eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    return (np.flatnonzero(last_eight * FACTOR >> np.uint64(64 - bits) == 0) + 8).tolist()


class ChunkEncoder:
    """Encodes texts chunk by chunk; see the module's description."""

    def __init__(self, definition: str, bits: int = CHUNK_BITS, capacity: int = CACHED_CHUNKS):
        self.words, self.bits, self.capacity = WordIds(definition), bits, capacity
        self.chunks: dict[bytes, tuple[int, int, bytes]] = {}

    def _chunk(self, chunk: bytes) -> tuple[int, int, bytes]:
        """The ids between the first and last white space, and where these lie; -1 if there is none."""
        key = blake2b(chunk, digest_size=16).digest()
        if (known := self.chunks.get(key)) is None:
            first = len(chunk.split(None, 1)[0]) if chunk[:1] not in SPACE and chunk.strip() else 0
            last = max(chunk.rfind(c) for c in (SPACE[i : i + 1] for i in range(len(SPACE))))
            known = (first, last, self.words.text(chunk[first:last])) if last >= 0 else (-1, -1, b"")
            if len(self.chunks) >= self.capacity:
                self.chunks.clear()
            self.chunks[key] = known
        return known

    def encode(self, data: bytes) -> bytes:
        out, loose, start = [], [], 0
        for end in [*cuts(data, self.bits), len(data)]:
            chunk = data[start:end]
            start = end
            first, last, ids = self._chunk(chunk)
            if first < 0:
                loose.append(chunk)
                continue
            out += self.words.text(b"".join([*loose, chunk[:first]])), ids
            loose = [chunk[last + 1 :]]
        out.append(self.words.text(b"".join(loose)))
        return b"".join(out)


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Each document's token ids: doc_id, ids.

    The ids equal those of encoding the whole text at once without special
    tokens added. A null or empty text gives an empty list. Repeated rows and
    null keys are encoded like any other row, in the table's order; other
    columns are ignored; an empty table gives no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(definition.value)
        for batch in batches:
            first, ids, held = 0, [], 0
            for row, data in enumerate(texts(batch["text"]), 1):
                ids.append(encoder.encode(data))
                held += len(ids[-1]) // 4
                if held > BATCH_IDS or row == batch.num_rows:
                    starts = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                    yield pa.RecordBatch.from_arrays([batch["doc_id"][first:row], lists], ["doc_id", "ids"])
                    first, ids, held = row, [], 0

    return id_and_text(docs, key, text).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Adds ``decoded``, the text that the tokenizer gives back for ``ids``, special tokens included.

    This vocabulary's definition names no decoder: tokens are joined by one
    space and keep their end-of-word marks. Null or empty ids give an empty text.
    """
    definition = encoded.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_str(definition.value)
        size = vocabulary.get_vocab_size(with_added_tokens=True)
        tokens = [vocabulary.id_to_token(i) or "" for i in range(size)]
        for batch in batches:
            first, out, held = 0, [], 0
            for row, ids in enumerate(batch["ids"], 1):
                values = ids.values.to_numpy().tolist() if ids.is_valid else []
                out.append(" ".join(map(tokens.__getitem__, values)))
                held += len(values)
                if held > BATCH_IDS or row == batch.num_rows:
                    part = batch.slice(first, row - first)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.string())], [*part.schema.names, "decoded"])
                    first, out, held = row, [], 0

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    coded = decode(encode(read_table(spark, data_dir, "documents")))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes deep with the
counts of the bytes that followed. A text's score under a language is its code
length: the longest known context predicts the next byte, and a byte it has
not seen costs an escape to the next shorter one. The counts are frozen after
training, so the cost of every byte in every context is worked out once and
kept as a table; scoring is then two look-ups per byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallflow.llm.arrowtext import id_and_text, row_slices, text_buffers
from recallflow.sources.tables import read_table

UNKNOWN = "und"
TRAINING_ROWS = 300
TRAINING_BYTES = 100_000
LANGUAGE_BYTES = 3_000_000
# A text is foreign to all languages if plain bytes (8 bits each) are shorter than its best code by more than this many bits.
FOREIGN_BITS = 64
WORDLIKE = re.compile(r"[^\W\d_]")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class ContextTrees:
    """Code lengths in bits: ``cost[node, symbol, language]`` and the node of each three-symbol context."""

    languages: list[str]
    symbols: np.ndarray
    nodes: np.ndarray
    cost: np.ndarray

    def code_lengths(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Total code length of each non-empty text in each language."""
        width = len(self.nodes)
        now = self.symbols[data].astype(np.int64)
        context = np.zeros(len(now), np.int64)
        blank = int(self.symbols[32])
        inside = np.arange(len(now)) - np.repeat(starts, np.diff([*starts, len(now)]))
        for back in (3, 2, 1):
            before = np.full(len(now), blank)
            before[back:] = now[:-back]
            before[inside < back] = blank
            context = context * width + before
        rows = self.nodes.reshape(-1)[context].astype(np.int64) * width + now
        return np.add.reduceat(self.cost.reshape(-1, len(self.languages))[rows], starts, axis=0, dtype=np.float64)


def _escaped(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities in contexts with these counts; unseen symbols escape to the shorter context's."""
    total, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
    spread = np.maximum(total + kinds, 1)
    return np.where(counts > 0, counts / spread, np.where(total > 0, kinds / spread, 1.0) * shorter)


def grow_trees(samples: dict[str, list[bytes]]) -> ContextTrees:
    """Context trees of every language from its sample texts; without any, a model that knows no language."""
    languages = sorted(samples)
    if not languages:
        return ContextTrees([], np.zeros(256, np.uint8), np.zeros((1, 1, 1), np.int32), np.zeros((1, 1, 0), np.float32))
    joined = {k: LOWER[np.frombuffer(b"   ".join([b"", *samples[k], b""]), np.uint8)] for k in languages}
    known = np.unique(np.concatenate([*joined.values(), np.array([32], np.uint8)]))
    width = len(known) + 1
    symbols = np.full(256, width - 1, np.uint8)
    symbols[known] = np.arange(width - 1)
    symbols = symbols[LOWER]
    deep = {}
    for name, data in joined.items():
        s = symbols[data].astype(np.int64)
        deep[name] = ((s[:-3] * width + s[1:-2]) * width + s[2:-1]) * width + s[3:]
    contexts = np.unique(np.concatenate(list(deep.values())) // width)
    pairs = width * width
    # Nodes: one for each two-symbol context, then one for each three-symbol context that any sample holds.
    nodes = np.tile(np.arange(pairs, dtype=np.int32), width)
    nodes[contexts] = pairs + np.arange(len(contexts), dtype=np.int32)
    cost = np.empty((pairs + len(contexts), width, len(languages)), np.float32)
    for at, name in enumerate(languages):
        grams = deep[name]
        three = np.bincount(grams % width**3, minlength=width**3).reshape(pairs, width)
        two = three.reshape(width, width, width).sum(0)
        one = _escaped(two.sum(0), np.full(width, 1 / 256))
        two = _escaped(two, one[None, :])
        three = _escaped(three, np.tile(two, (width, 1)))
        row = np.searchsorted(contexts, grams // width)
        four = np.bincount(row * width + grams % width, minlength=len(contexts) * width).reshape(-1, width)
        cost[:pairs, :, at] = -np.log2(three)
        cost[pairs:, :, at] = -np.log2(_escaped(four, three[contexts % pairs]))
    return ContextTrees(languages, symbols, nodes.reshape(width, width, width), cost)


def train(
    docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
    rows: int = TRAINING_ROWS, longest: int = TRAINING_BYTES, total: int = LANGUAGE_BYTES,
) -> ContextTrees:
    """Fit on at most ``rows`` whole labelled texts of each language that hold at most ``total`` bytes together.

    Texts of at most ``longest`` bytes come first, then the shortest of the
    others, so a language that has only long texts is learned too: from one text
    at least, whatever its size. Rows without id, text or label take no part. If
    none is left, the model knows no language.
    """
    fit = docs.select(docs[key].alias("id"), docs[text].alias("text"), docs[label].alias("label"))
    fit = fit.where("id is not null and label is not null and octet_length(text) > 0").withColumn("size", F.octet_length("text"))
    # Texts within the bound come first, in the order of their hashes; longer ones follow by size.
    order = Window.partitionBy("label").orderBy(F.greatest("size", F.lit(longest)), F.xxhash64("id"), "id")
    chosen = fit.select("id", "label", "size").withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows)
    chosen = chosen.withColumn("sum", F.sum("size").over(Window.partitionBy("label").orderBy("n")))
    chosen = chosen.where((F.col("n") == 1) | (F.col("sum") <= total)).select("id", "label", "size")
    # At most ``rows`` ids for each language.
    fit = fit.join(F.broadcast(chosen), ["id", "label", "size"], "left_semi")
    samples: dict[str, list[bytes]] = {}
    for row in fit.orderBy("label", "id", "text").toLocalIterator():
        samples.setdefault(row["label"], []).append(row["text"].encode())
    return grow_trees(samples)


def identify(docs: DataFrame, trees: ContextTrees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's language: doc_id, lang_pred, score.

    ``score`` is the share of the predicted language when every language's
    code length is read as a probability. A text that is null or has no letter
    is ``und`` with score 0, and so is every text if no language was learned. Ties go to the language first in the alphabet.
    Repeated rows and null keys are scored like any other row; other columns
    are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score, _ = scored(batch["text"], shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return id_and_text(docs, key, text).mapInArrow(run, "doc_id long, lang_pred string, score double")


def drop_unidentified(
    docs: DataFrame, trees: ContextTrees, text: str = "text", label: str | None = None, wanted: list[str] | None = None
) -> DataFrame:
    """The table without the texts whose language is unknown or not ``wanted``; all columns stay.

    Unknown is the language of a text that is null or has no letter, and of one
    that no learned language codes about as short as its plain bytes, as it
    is in another language or script. A few foreign words are too little to tell.
    Without ``wanted``, every learned language is. Where the column ``label`` is
    null, it takes the predicted language. A model that knows no language cannot
    reject one, so then every text with a letter stays, with its label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch[text].cast(pa.string())
            if not shared.value.languages:
                yield batch.filter(pa.array([x.is_valid and _has_letter(x.as_py()) for x in column], pa.bool_()))
                continue
            names, _, excess = scored(column, shared.value)
            kept = (names != UNKNOWN) & (excess <= FOREIGN_BITS)
            if wanted is not None:
                kept &= np.isin(names.astype(str), wanted)
            if label:
                at = batch.schema.get_field_index(label)
                filled = pc.coalesce(batch[label], pa.array(names, pa.string()).cast(batch[label].type))
                batch = batch.set_column(at, batch.schema.field(at), filled)
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def scored(column: pa.Array, model: ContextTrees) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The language and score of each text of a column, and by how many bits its code exceeds its plain bytes."""
    names = np.array([*model.languages, UNKNOWN], object)
    if not model.languages:
        return np.repeat(names, len(column)), np.zeros(len(column)), np.zeros(len(column))
    limit = max(1 << 14, (1 << 21) // len(model.languages))
    data, offsets = text_buffers(column)
    best, score, excess = np.full(len(column), len(names) - 1), np.zeros(len(column)), np.zeros(len(column))
    for first, last in row_slices(offsets, limit):
        filled = first + np.flatnonzero(np.diff(offsets[first : last + 1]))
        if not len(filled):
            continue
        part = data[offsets[first] : offsets[last]]
        bits = _in_steps(model, part, offsets[filled] - offsets[first], limit)
        least = bits.min(1, keepdims=True)
        best[filled] = bits.argmin(1)
        excess[filled] = least[:, 0] - 8 * np.diff(offsets)[filled]
        score[filled] = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(1)
    for row, value in enumerate(column):
        if not value.is_valid or not _has_letter(value.as_py()):
            best[row], score[row] = len(names) - 1, 0
    return names[best], score, excess


def _in_steps(model: ContextTrees, data: np.ndarray, starts: np.ndarray, limit: int) -> np.ndarray:
    """Code lengths; one very long text is scored in steps that overlap by its context."""
    if len(starts) > 1 or len(data) <= 2 * limit:
        return model.code_lengths(data, starts)
    total = np.zeros((1, len(model.languages)))
    for at in range(0, len(data), limit):
        ahead = min(at, 3)
        part = data[at - ahead : at + limit]
        total += model.code_lengths(part, np.zeros(1, np.int64))
        if ahead:
            total -= model.code_lengths(part[:ahead], np.zeros(1, np.int64))
    return total


def _has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in WORDLIKE.finditer(text))


def held_out(key: str) -> Column:
    """Whether a document is kept out of training: a quarter, by the checksum of its id."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def identify_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by context trees trained on three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    trees = train(docs.where(~held_out("doc_id")))
    return identify(docs, trees).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")

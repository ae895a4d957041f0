"""Main text of web pages by a recurrent labeller of text blocks.

A page is a sequence of text blocks. Each is described by its tag path and its
words, both hashed into short vectors. A bidirectional LSTM reads the sequence
both ways, so what it says about one block rests on the whole page. It learns
from made-up pages whose article is known.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.llm.hashing import words
from recallflow.llm.page_blocks import ARTICLE_MARK, Block, made_up_page, read_blocks
from recallflow.sources.tables import read_table

PATH_SLOTS, WORD_SLOTS, HIDDEN = 512, 32, 16
TRAINING_PAGES, STEPS, PAGES_A_STEP = 5000, 700, 48
CELLS = 60_000


def describe(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed path, hashed words, and length, share of links and closing punctuation."""
    out = np.zeros((len(blocks), PATH_SLOTS + WORD_SLOTS + 3), np.float32)
    for row, block in enumerate(blocks):
        out[row, [_slot(name) for name in block.path]] = 1
        out[row, -3:] = np.log1p(len(block.text)) / 4, min(1, block.linked / len(block.text)), block.text[-1] in ".!?"
    texts = [b.text.lower().encode() for b in blocks]
    offsets = np.cumsum([0, *map(len, texts)])
    hashes, first = words(np.frombuffer(b"".join(texts), np.uint8), offsets)
    sizes = np.diff(first)
    slots = np.repeat(np.arange(len(blocks)), sizes) * WORD_SLOTS + (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
    counts = np.bincount(slots, minlength=len(blocks) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
    out[:, PATH_SLOTS:-3] = counts / np.maximum(sizes, 1)[:, None]
    return out


@lru_cache(maxsize=100_000)
def _slot(name: str) -> int:
    return crc32(name.encode()) % PATH_SLOTS


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side by position, and which cells are blocks."""
    length = max(map(len, pages))
    cells = np.zeros((length, len(pages), pages[0].shape[1]), np.float32)
    real = np.zeros((length, len(pages), 1), np.float32)
    for i, page in enumerate(pages):
        cells[: len(page), i], real[: len(page), i] = page, 1
    return cells, real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class BlockLabeller:
    """A bidirectional LSTM with one output per block: the log odds that it belongs to the article."""

    def __init__(self, width: int, seed: int):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"out": draw(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            gates = np.zeros(4 * HIDDEN, np.float32)
            gates[HIDDEN : 2 * HIDDEN] = 1
            # From zero, so that names that no training page has say nothing.
            self.weights |= {f"{way}_in": np.zeros((width, 4 * HIDDEN), np.float32), f"{way}_state": draw(HIDDEN, 4 * HIDDEN), f"{way}_bias": gates}

    def _read(self, way: str, cells: np.ndarray, real: np.ndarray) -> list[tuple]:
        drive = cells @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        state = memory = np.zeros((cells.shape[1], HIDDEN), np.float32)
        kept = []
        for t in range(len(cells)):
            z = drive[t] + state @ self.weights[f"{way}_state"]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            enter, stay, show = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            before, was = memory, state
            memory = (stay * memory + enter * new) * real[t]
            bent = np.tanh(memory)
            state = show * bent
            kept.append((state, was, before, enter, stay, show, new, bent))
        return kept

    def log_odds(self, cells: np.ndarray, real: np.ndarray) -> np.ndarray:
        ahead = np.stack([k[0] for k in self._read("ahead", cells, real)])
        back = np.stack([k[0] for k in self._read("back", cells[::-1], real[::-1])][::-1])
        return (np.concatenate([ahead, back], 2) @ self.weights["out"] + self.weights["bias"])[:, :, 0]

    def gradients(self, cells: np.ndarray, real: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the real blocks, by back-propagation through the page."""
        ways = {"ahead": (cells, real), "back": (cells[::-1], real[::-1])}
        kept = {way: self._read(way, *given) for way, given in ways.items()}
        states = np.concatenate([np.stack([k[0] for k in kept["ahead"]]), np.stack([k[0] for k in kept["back"]][::-1])], 2)
        odds = states @ self.weights["out"] + self.weights["bias"]
        error = (_sigmoid(odds) - wanted[:, :, None]) * real / real.sum()
        out = {"out": np.einsum("tbh,tbo->ho", states, error), "bias": error.sum((0, 1))}
        pull = error @ self.weights["out"].T
        for way, part in (("ahead", pull[:, :, :HIDDEN]), ("back", pull[::-1, :, HIDDEN:])):
            given, exists = ways[way]
            slopes = np.zeros((*given.shape[:2], 4 * HIDDEN), np.float32)
            to_state = to_memory = np.zeros(part.shape[1:], np.float32)
            carried = np.zeros_like(self.weights[f"{way}_state"])
            for t in range(len(given) - 1, -1, -1):
                _, was, before, enter, stay, show, new, bent = kept[way][t]
                to_state = to_state + part[t]
                to_memory = (to_memory + to_state * show * (1 - bent * bent)) * exists[t]
                slopes[t] = np.concatenate(
                    [to_memory * new * enter * (1 - enter), to_memory * before * stay * (1 - stay),
                     to_state * bent * show * (1 - show), to_memory * enter * (1 - new * new)], 1,
                )
                carried += was.T @ slopes[t]
                to_state, to_memory = slopes[t] @ self.weights[f"{way}_state"].T, to_memory * stay
            flat = slopes.reshape(-1, 4 * HIDDEN)
            out |= {f"{way}_in": given.reshape(-1, given.shape[2]).T @ flat, f"{way}_state": carried, f"{way}_bias": flat.sum(0)}
        return out


@lru_cache(maxsize=1)
def trained_labeller(seed: int = 7) -> BlockLabeller:
    """A labeller fitted to made-up pages; the same seed gives the same one."""
    rng = random.Random(seed)
    pages = []
    for _ in range(TRAINING_PAGES):
        blocks = read_blocks(made_up_page(rng))
        wanted = np.array([ARTICLE_MARK in b.text for b in blocks], np.float32)
        for block in blocks:
            block.text = block.text.replace(ARTICLE_MARK, "") or "."
        pages.append((describe(blocks), wanted))
    labeller = BlockLabeller(pages[0][0].shape[1], seed)
    mean = {k: np.zeros_like(v) for k, v in labeller.weights.items()}
    square = {k: np.zeros_like(v) for k, v in labeller.weights.items()}
    for step in range(1, STEPS + 1):
        chosen = rng.sample(pages, PAGES_A_STEP)
        cells, real = padded([p for p, _ in chosen])
        wanted = padded([w[:, None] for _, w in chosen])[0][:, :, 0]
        rate = 0.02 * (1 - step / (STEPS + 1)) + 0.001
        for k, slope in labeller.gradients(cells, real, wanted).items():
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope * slope
            labeller.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return labeller


def main_texts(pages: list[str], labeller: BlockLabeller) -> list[str]:
    """The article of each page: its blocks in order, joined by line ends."""
    blocks = [read_blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    while order:
        width = max(1, CELLS // 8 // len(blocks[order[-1]]))
        group, order = order[-width:], order[:-width]
        rows = describe([b for i in group for b in blocks[i]])
        cells, real = padded(np.split(rows, np.cumsum([len(blocks[i]) for i in group])[:-1]))
        odds = labeller.log_odds(cells, real)
        for column, i in enumerate(group):
            out[i] = "\n".join(b.text for b, o in zip(blocks[i], odds[:, column], strict=False) if o > 0)
    return out


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """Each page's article without what surrounds it: page_id, url, text.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments,
    scripts and styles go. A null or empty page, or one without an article,
    gives an empty text. Repeated rows and null keys are read like any other;
    other columns are ignored; an empty table gives no rows.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller or trained_labeller())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = main_texts([x or "" for x in part["html"].to_pylist()], shared.value)
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    columns = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html")
    return columns.mapInArrow(run, "page_id long, url string, text string")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page and its length."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))

r"""Chat formatting that is checked by reading the result back.

A turn is written as ``### role: text``, a line end and ``</turn>``. Every turn
is parsed again as soon as it is written. If the parser does not give back the
same role and text, or the text holds a bare control string that could be taken
for a turn mark, its control strings get a backslash and the turn is tried
again. The parser takes one backslash off a control string, so
``\### `` in a source text comes back as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

OPEN, CLOSE = "### ", "\n</turn>\n"
CONTROL = re.compile(r"(\\*)(### |</turn>)")
BARE = re.compile(r"(?<!\\)(?:### |</turn>)")
ESCAPED = re.compile(r"\\(\\*)(### |</turn>)")
TURN = re.compile(r"### ([^:\n]*): (.*?)\n</turn>\n", re.DOTALL)
TRAINED_ROLES = ("assistant",)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted text: role, text, and where the text lies in it. Raises on anything else."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unquote(found[1]), ESCAPED.sub(r"\1\2", found[2]), found.start(2), found.end(2)))
        at = found.end()
    return turns


def write_turn(role: str, text: str) -> str:
    """The formatted turn; conflicting content is escaped until the turn reads back unchanged."""
    name = quote(role, safe=" ")
    for body in (text, CONTROL.sub(r"\\\1\2", text)):
        formatted = f"{OPEN}{name}: {body}{CLOSE}"
        try:
            if [turn[:2] for turn in parse(formatted)] == [(role, text)] and not BARE.search(body):
                return formatted
        except ValueError:
            continue
    raise ValueError("the turn does not survive formatting")


def format_turns(turns: DataFrame, trained_roles: tuple[str, ...] = TRAINED_ROLES) -> DataFrame:
    """Each turn in the template: conv_id, turn, formatted, loss_start, loss_end.

    A conversation's text is its turns' ``formatted`` in order of turn, then
    of ``formatted``. The loss span, in characters of ``formatted``, covers the
    text of turns by ``trained_roles`` and is empty for the others. Null role
    and null text count as empty; repeated rows are formatted each; null keys
    form a conversation of their own; other columns are ignored; an empty table
    gives no rows. Turns are independent, so a conversation can have any length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, starts, ends = [], [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
                out.append(write_turn(role or "", text or ""))
                start = len(OPEN) + len(quote(role or "", safe=" ")) + 2
                starts.append(start)
                ends.append(len(out[-1]) - len(CLOSE) if role in trained_roles else start)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array(out, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end"],
            )

    columns = turns.selectExpr(
        "cast(conv_id as long) conv_id", "cast(turn as long) turn", "cast(role as string) role", "cast(text as string) text"
    )
    return columns.mapInArrow(run, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets back, one row per conversation.

    Columns: conv_id, n_turns, turns_sha256 (role, line end, text, line end per
    turn), loss_chars and loss_sha256 (text under the loss mask), formatted_chars.
    A conversation streams through its task in order, so its length needs no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: tuple | None = None
        for batch in batches:
            done = []
            columns = (batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))
            for conv, text, start, end in zip(*columns, strict=True):
                if current is None or current[0] != conv:
                    if current is not None:
                        done.append(_digest(current))
                    current = (conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0])
                for role, said, at, _ in parse(text):
                    current[1].update(f"{role}\n{said}\n".encode())
                    current[3][0] += 1
                    if end > start == at:
                        current[2].update(said.encode())
                        current[3][1] += len(said)
                current[3][2] += len(text)
            if done:
                yield _digest_batch(done)
        if current is not None:
            yield _digest_batch([_digest(current)])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _digest(state: tuple) -> tuple:
    conv, turns, loss, (n_turns, loss_chars, chars) = state
    return conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

"""Choosing one trace among several: per row_id, per learner and word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallflow.operators.ordinal import range_pieces
from recallflow.schema import LEARNER_HISTORY_SCHEMA

# Columns of a chosen trace: the learner history columns without batch_stamp.
PAIR_TRACE_COLUMNS = [f.name for f in LEARNER_HISTORY_SCHEMA.fields if f.name != "batch_stamp"]
PIECES_OF_PAIR = 16
# A task sorts its rows in memory, so a larger table is dealt to more tasks, not to fuller ones.
ROWS_PER_TASK = 1_000_000


def _deal(rows: DataFrame, parts: int, *keys: str) -> DataFrame:
    """Rows dealt out by the keys; as many parts as a small table has by default may be joined again at run time."""
    default = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(*keys) if parts <= default else rows.repartition(parts, *keys)


def first_delivery(traces: DataFrame) -> DataFrame:
    """One row per row_id: the copy in the smallest batch_stamp.

    Redelivered copies normally agree on every column but batch_stamp; when
    they do not, the first delivery is the canonical trace. The shuffle is
    keyed by row_id alone, which spreads evenly whatever the learner. It comes
    before any sort: few rows are copies, so sorting whole file splits first
    would take much memory and leave out next to nothing.
    """
    w = Window.partitionBy("row_id").orderBy(F.col("batch_stamp").asc_nulls_last())
    dealt = _deal(traces, range_pieces(traces, ROWS_PER_TASK), "row_id")
    return dealt.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def distinct_traces(traces: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per row_id (its first delivery), with only ``columns`` kept."""
    cols = columns or [c for c in traces.columns if c != "batch_stamp"]
    if "row_id" not in cols:
        cols = ["row_id", *cols]
    needed = list(dict.fromkeys([*cols, "batch_stamp"]))
    return first_delivery(traces.select(*needed)).select(*cols)


def first_of_pair(rows: DataFrame, *order: Column) -> DataFrame:
    """The first row in the given order of each learner and word; a null learner or word counts as its own value.

    A pair's rows first go to several tasks, each of which keeps its best one, so
    a pair with very many traces overloads none.
    """
    parts = range_pieces(rows, ROWS_PER_TASK)
    pair = ["user_id", "lexeme_id"]
    for keys in ([*pair, "_piece"], pair):
        number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        rows = rows.withColumn("_piece", F.pmod("row_id", F.lit(PIECES_OF_PAIR)))
        rows = _deal(rows, parts, *keys).withColumn("_n", number).where("_n = 1").drop("_n", "_piece")
    return rows


def _pick_per_pair(traces: DataFrame, newest: bool, require_keys: bool) -> DataFrame:
    source = traces
    if require_keys:
        source = source.where(F.col("user_id").isNotNull() & F.col("lexeme_id").isNotNull())
    order = F.col("row_id").desc() if newest else F.col("row_id").asc()
    # Copies of one trace are ordered by delivery, so the pick is deterministic
    # even when a redelivered copy differs.
    picked = first_of_pair(source.select(*PAIR_TRACE_COLUMNS, "batch_stamp"), order, F.col("batch_stamp").asc_nulls_last())
    return picked.drop("batch_stamp")


def first_trace_per_word(traces: DataFrame, require_keys: bool = False) -> DataFrame:
    """Each learner's first trace (lowest row_id) of each word.

    With ``require_keys`` pairs with a null learner or word are left out;
    otherwise a null counts as its own value.
    """
    return _pick_per_pair(traces, newest=False, require_keys=require_keys)


def latest_trace_per_word(traces: DataFrame, require_keys: bool = False) -> DataFrame:
    """Each learner's most recent trace (highest row_id) of each word."""
    return _pick_per_pair(traces, newest=True, require_keys=require_keys)

"""State tables kept up to date batch by batch, without reading old batches or rewriting old state.

A state table is a list of parts, ``<folder>/v=<n>/``. Each holds the state of
the batches that one merge added, and their stamps; a part counts once it is
marked complete. Readers combine the parts. Now and then, after as many merges as
a reader should combine, they are combined into one whole, from which readers
start. A batch that a part already lists is skipped, so a repeated or retried
merge never counts it twice. How states combine (sums, maxima, "the highest
row_id wins") does not depend on the order of the batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallflow.operators.dedup import PAIR_TRACE_COLUMNS, first_of_pair
from recallflow.operators.difficulty import difficulty_state, finish_difficulty, merge_difficulty_states
from recallflow.schema import LEARNER_HISTORY_SCHEMA
from recallflow.session import list_names, path_exists

PART, WHOLE = "_PART", "_WHOLE"
MOST_PARTS = 24


def _latest_per_pair(traces: DataFrame) -> DataFrame:
    """Each learner's newest trace of each word; copies of one trace resolve to the earliest batch."""
    return first_of_pair(traces.select(*PAIR_TRACE_COLUMNS, "batch_stamp"), F.col("row_id").desc(), F.col("batch_stamp").asc())


def _activity_per_pair(traces: DataFrame) -> DataFrame:
    """Per learner and word: traces and the latest session time."""
    known = traces.where("user_id is not null").groupBy("user_id", "lexeme_id")
    return known.agg(F.count(F.lit(1)).alias("traces"), F.max("timestamp").alias("last_timestamp"))


def _added_activity(state: DataFrame) -> DataFrame:
    return state.groupBy("user_id", "lexeme_id").agg(F.sum("traces").alias("traces"), F.max("last_timestamp").alias("last_timestamp"))


@dataclass(frozen=True)
class StateKind:
    """What a table keeps: its columns, how traces become state and how states combine."""

    schema: T.StructType | str
    start: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


WORD_DIFFICULTY = StateKind(
    "lexeme_string string, recall_sum double, recall_n bigint, error_sum double, error_n bigint, seen_sum bigint, seen_n bigint",
    difficulty_state,
    merge_difficulty_states,
)
LATEST_TRACES = StateKind(
    T.StructType([f for f in LEARNER_HISTORY_SCHEMA.fields if f.name in PAIR_TRACE_COLUMNS] + [T.StructField("batch_stamp", T.StringType())]),
    _latest_per_pair,
    _latest_per_pair,
)
LEARNER_ACTIVITY = StateKind(
    "user_id string, lexeme_id string, traces bigint, last_timestamp bigint", _activity_per_pair, _added_activity
)


@dataclass(frozen=True)
class StateTable:
    folder: str
    kind: StateKind

    def _versions(self, spark: SparkSession) -> list[tuple[int, bool]]:
        """Complete parts in order, and whether each is a whole."""
        numbers = sorted(int(name[2:]) for name in list_names(spark, f"{self.folder}/v=*"))
        marked = lambda n, mark: path_exists(spark, f"{self.folder}/v={n}/{mark}/_SUCCESS")
        return [(n, whole) for n in numbers if (whole := marked(n, WHOLE)) or marked(n, PART)]

    def _current(self, spark: SparkSession) -> list[int]:
        """The newest whole and the parts after it."""
        versions = self._versions(spark)
        start = max((i for i, (_, whole) in enumerate(versions) if whole), default=0)
        return [n for n, _ in versions[start:]]

    def _read(self, spark: SparkSession, what: str, schema: T.StructType | str) -> DataFrame:
        paths = [f"{self.folder}/v={n}/{what}" for n in self._current(spark)]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """The state of all merged batches."""
        return self.kind.combine(self._read(spark, "state", self.kind.schema))

    def merged(self, spark: SparkSession) -> set[str]:
        return {r[0] for r in self._read(spark, "batches", "batch_stamp string").collect()}

    def _commit(self, spark: SparkSession, state: DataFrame, batches: list[str], mark: str) -> None:
        versions = self._versions(spark)
        base = f"{self.folder}/v={versions[-1][0] + 1 if versions else 1}"
        state.write.mode("overwrite").parquet(f"{base}/state")
        names = spark.createDataFrame([(b,) for b in batches], "batch_stamp string")
        names.coalesce(1).write.mode("overwrite").parquet(f"{base}/batches")
        spark.range(0).write.mode("overwrite").parquet(f"{base}/{mark}")

    def add(self, traces: DataFrame, batches: list[str], most_parts: int = MOST_PARTS) -> None:
        """Add traces that make up exactly these batches, none of which was merged before."""
        spark = traces.sparkSession
        self._commit(spark, self.kind.start(traces), batches, PART)
        if len(self._current(spark)) > most_parts:
            self._commit(spark, self.read(spark), sorted(self.merged(spark)), WHOLE)


def merge_batches(traces: DataFrame, table: StateTable, most_parts: int = MOST_PARTS) -> int:
    """Add the batches of ``traces`` that the table lacks; returns how many there were.

    They are named in the filter, so a scan of partitioned traces opens no others.
    """
    merged = table.merged(traces.sparkSession)
    new = sorted({r[0] for r in traces.select("batch_stamp").distinct().collect()} - merged)
    if new:
        table.add(traces.where(F.col("batch_stamp").isin(new)), new, most_parts)
    return len(new)


def read_word_difficulty(spark: SparkSession, table: StateTable) -> DataFrame:
    """All-time difficulty per word string."""
    return finish_difficulty(table.read(spark))


def read_latest_traces(spark: SparkSession, table: StateTable) -> DataFrame:
    """Each learner's latest trace per word."""
    return table.read(spark).select(*PAIR_TRACE_COLUMNS)


def read_learner_activity(spark: SparkSession, table: StateTable) -> DataFrame:
    """Per learner: traces, distinct words and the latest session time."""
    return table.read(spark).groupBy("user_id").agg(
        F.sum("traces").alias("traces"), F.count("lexeme_id").alias("words"), F.max("last_timestamp").alias("last_timestamp")
    )

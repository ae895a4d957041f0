"""Jobs that write and read storage: raw batches, staged outputs, the warehouse,
the topic, the transform job and the incremental state tables.

Each run writes into a fresh folder under the session's shared checkpoint
folder and returns what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.functions.messages import decode_messages, encode_messages
from recallflow.operators.features import learner_history, training_features
from recallflow.plans import elt, erase, load, merge, producer
from recallflow.schema import LEARNER_HISTORY_SCHEMA, RAW_TRACE_SCHEMA, TRAINING_SCHEMA, TRACE_FIELDS
from recallflow.session import fresh_folder
from recallflow.sources import days, raw
from recallflow.sources.files import read_staged_csv, write_csv
from recallflow.sources.tables import read_messages, read_traces
from recallflow.sources.topic import Topic, publish
from recallflow.sources.warehouse import append_table, scan_table


def raw_batch_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every trace as one partition per batch, rewrite the newest batch,
    and count the rows read back per batch."""
    traces = read_traces(spark, data_dir)
    root = fresh_folder(spark, "raw")
    raw.write_batches(traces, root)
    newest = traces.agg(F.max("batch_stamp")).first()[0]
    if newest is not None:
        raw.write_batches(traces.where(F.col("batch_stamp") == F.lit(newest)), root)
    return raw.read_batches(spark, root).groupBy("batch_stamp").agg(F.count(F.lit(1)).alias("rows"))


RAW_BATCH_WRITE_SQL = "SELECT batch_stamp, count(*) AS rows FROM practice_traces GROUP BY batch_stamp"


def compact_raw_batches(spark: SparkSession, data_dir: str, target_bytes: int = days.TARGET_BYTES) -> DataFrame:
    """Store every batch on its own, merge them into daily files and count what each day holds afterwards."""
    root = fresh_folder(spark, "raw")
    raw.write_batches(read_traces(spark, data_dir), root)
    before = days.day_sizes(spark, root).select("day", F.col("files").alias("files_before")).checkpoint()
    days.compact_days(spark, root, target_bytes)
    after = days.day_sizes(spark, root).withColumnRenamed("files", "files_after")
    return after.join(before, "day").select("day", "batches", "rows", "files_before", "files_after")


def raw_batch_scan(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """One raw batch (default: the newest); the stamp filter reaches the scan."""
    traces = read_traces(spark, data_dir)
    if batch is None:
        batch = traces.agg(F.max("batch_stamp")).first()[0]
    if batch is None:
        return spark.createDataFrame([], RAW_TRACE_SCHEMA)
    return traces.where(F.col("batch_stamp") == F.lit(batch))


RAW_BATCH_SCAN_SQL = """
SELECT * FROM practice_traces WHERE batch_stamp = (SELECT max(batch_stamp) FROM practice_traces)
"""


def staged_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table as a CSV folder (twice: the second write
    replaces the first) and read it back with the declared schema."""
    rows = training_features(read_traces(spark, data_dir))
    folder = f"{fresh_folder(spark, 'ml')}/traces_transformed_all.csv"
    write_csv(rows, folder)
    write_csv(rows, folder)
    return read_staged_csv(spark, folder, TRAINING_SCHEMA, trim=False)


STAGED_CSV_WRITE_SQL = """
SELECT row_id, user_id, learning_language, lexeme_id, p_recall,
       CAST(history_correct AS DOUBLE) / nullif(history_seen, 0) AS accuracy_rate,
       CAST(session_correct AS DOUBLE) / nullif(session_seen, 0) AS session_accuracy,
       CAST(delta AS DOUBLE) / 86400 AS delta_days
FROM practice_traces
"""


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append history rows into a new app_data table: the first batch creates
    it with the declared types, the later batches are appended."""
    history = learner_history(read_traces(spark, data_dir))
    warehouse = fresh_folder(spark, "warehouse")
    first = history.agg(F.min("batch_stamp")).first()[0]
    if first is not None:
        append_table(history.where(F.col("batch_stamp") == F.lit(first)), warehouse, "app_data", LEARNER_HISTORY_SCHEMA)
        append_table(history.where(F.col("batch_stamp") != F.lit(first)), warehouse, "app_data", LEARNER_HISTORY_SCHEMA)
    return scan_table(spark, warehouse, "app_data", LEARNER_HISTORY_SCHEMA)


WAREHOUSE_APPEND_SQL = """
SELECT row_id, user_id, "timestamp", learning_language, lexeme_id, lexeme_string, delta, p_recall,
       history_seen, history_correct, session_seen, session_correct, batch_stamp
FROM practice_traces
"""


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trace as a keyed JSON message."""
    return encode_messages(read_traces(spark, data_dir))


_MESSAGE_VALUE = """CAST(json_object('user_id', user_id, 'timestamp', "timestamp", 'learning_language', learning_language,
         'ui_language', ui_language, 'lexeme_id', lexeme_id, 'lexeme_string', lexeme_string, 'delta', delta,
         'p_recall', p_recall, 'history_seen', history_seen, 'history_correct', history_correct,
         'session_seen', session_seen, 'session_correct', session_correct) AS VARCHAR)"""

MESSAGE_ENCODE_SQL = f"""
SELECT CAST(row_id AS VARCHAR) AS key, {_MESSAGE_VALUE} AS value FROM practice_traces
"""


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message decoded, with ``decoded`` marking accepted ones."""
    decoded = decode_messages(read_messages(spark, data_dir), keep=("partition", "offset"))
    return decoded.select("partition", "offset", "decoded", "row_id", *TRACE_FIELDS)


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every trace message to a fresh topic folder and read the topic back."""
    topic = Topic(folder=fresh_folder(spark, "topic"))
    publish(encode_messages(read_traces(spark, data_dir)), topic)
    return producer.topic_text(spark, topic)


MESSAGE_PUBLISH_SQL = MESSAGE_ENCODE_SQL


def backfill_trace_stream(spark: SparkSession, data_dir: str, chunk_rows: int = producer.CHUNK_ROWS, pause_seconds: float = 0.0) -> DataFrame:
    """Replay the stored history into a fresh topic in bounded chunks and read it back."""
    work = fresh_folder(spark, "backfill")
    topic = Topic(folder=f"{work}/topic")
    producer.backfill(spark, read_traces(spark, data_dir), topic, producer.Backfill(f"{work}/state"), chunk_rows, pause_seconds)
    return producer.topic_text(spark, topic)


BACKFILL_TRACE_STREAM_SQL = MESSAGE_ENCODE_SQL


def refresh_tables(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Transform one raw batch (default: the newest) into the three staged outputs."""
    layout = elt.StagedLayout(fresh_folder(spark, "staged"))
    return elt.refresh_batch(spark, read_traces(spark, data_dir), layout, batch)


REFRESH_TABLES_SQL = """
WITH b AS (SELECT * FROM practice_traces WHERE batch_stamp = (SELECT max(batch_stamp) FROM practice_traces))
SELECT 'ml_data' AS output, count(*) AS rows FROM b
UNION ALL SELECT 'app_data', count(*) FROM b
UNION ALL SELECT 'visualization_data', count(DISTINCT coalesce(lexeme_string, chr(0) || 'null')) FROM b
"""


def refresh_all_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform every raw batch not yet processed."""
    layout = elt.StagedLayout(fresh_folder(spark, "staged"))
    return elt.refresh_new_batches(spark, read_traces(spark, data_dir), layout)


REFRESH_ALL_NEW_BATCHES_SQL = """
SELECT batch_stamp, count(*) AS traces, count(DISTINCT coalesce(lexeme_string, chr(0) || 'null')) AS words
FROM practice_traces GROUP BY batch_stamp
"""


def erase_learner(spark: SparkSession, data_dir: str, learners: list[str] | None = None) -> DataFrame:
    """Store, transform and load all traces, then erase learners from all of it (default: the most active one)."""
    traces = read_traces(spark, data_dir)
    if learners is None:
        busiest = traces.where("user_id is not null").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
        learners = [busiest["user_id"]] if busiest else []
    work = fresh_folder(spark, "erase")
    raw_root, layout = f"{work}/raw", elt.StagedLayout(f"{work}/staged")
    raw.write_batches(traces, raw_root)
    elt.refresh_new_batches(spark, traces, layout)
    load.load_warehouse(spark, layout, f"{work}/warehouse").collect()
    return erase.erase_learners(spark, learners, raw_root, layout, f"{work}/warehouse")


def _merged(spark: SparkSession, data_dir: str, kind: merge.StateKind) -> merge.StateTable:
    """A state table to which the first batch, then all others, then the first again (skipped) were merged."""
    traces = read_traces(spark, data_dir)
    table = merge.StateTable(fresh_folder(spark, "state"), kind)
    first = traces.where(F.col("batch_stamp") == F.lit(traces.agg(F.min("batch_stamp")).first()[0]))
    for rows in (first, traces, first):
        merge.merge_batches(rows, table)
    return table


def word_difficulty_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time word difficulty from a stored table that batches are merged into."""
    return merge.read_word_difficulty(spark, _merged(spark, data_dir, merge.WORD_DIFFICULTY))


WORD_DIFFICULTY_MERGE_SQL = """
SELECT lexeme_string,
       avg(p_recall) AS avg_recall,
       avg(1 - CAST(session_correct AS DOUBLE) / nullif(session_seen, 0)) AS error_rate,
       CAST(sum(session_seen) AS BIGINT) AS total_seen
FROM practice_traces GROUP BY lexeme_string
"""


def learner_word_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's latest trace per word from a stored table that batches are merged into."""
    return merge.read_latest_traces(spark, _merged(spark, data_dir, merge.LATEST_TRACES))


LEARNER_WORD_STATE_MERGE_SQL = """
SELECT row_id, user_id, "timestamp", learning_language, lexeme_id, lexeme_string, delta, p_recall,
       history_seen, history_correct, session_seen, session_correct FROM practice_traces
QUALIFY row_number() OVER (PARTITION BY user_id, lexeme_id ORDER BY row_id DESC, batch_stamp) = 1
"""

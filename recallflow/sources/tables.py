"""The stored tables the jobs start from, read with their declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a data
folder. Columns are bound by name and cast to the declared types; Catalyst
prunes the columns a job does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallflow.schema import LISTING_SCHEMA, MESSAGE_SCHEMA, RAW_TRACE_SCHEMA, REQUEST_SCHEMA, conform

TRACES = "practice_traces"
MESSAGES = "trace_messages"
LISTING = "object_listing"
REQUESTS = "review_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw practice traces: row_id, the twelve trace fields and batch_stamp."""
    return conform(read_table(spark, data_dir, TRACES), RAW_TRACE_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trace topic as stored messages (key, value, topic, partition, offset, ...)."""
    return conform(read_table(spark, data_dir, MESSAGES), MESSAGE_SCHEMA)


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The object store listing: object_name, size, last_modified."""
    return conform(read_table(spark, data_dir, LISTING), LISTING_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review requests: request_id, user_id as typed, requested_at."""
    return conform(read_table(spark, data_dir, REQUESTS), REQUEST_SCHEMA)

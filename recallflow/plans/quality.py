"""Trace validation: valid rows to a clean table, broken ones to quarantine.

Both tables are stored by day, so that folders don't multiply with the batches.
Validating a batch again replaces its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallflow.operators.summaries import trace_validation
from recallflow.schema import RAW_TRACE_SCHEMA
from recallflow.session import list_names
from recallflow.sources.raw import read_batches, write_batches
from recallflow.sources.rewrite import finish_rewrite, replace_partitions


def split_valid(traces: DataFrame, clean: str, quarantine: str) -> None:
    """Write valid traces to ``clean`` and invalid ones, with their reason, to ``quarantine``.

    The rules are evaluated once: the flagged rows are persisted for both
    writes. A batch that was validated before loses its old rows in both tables,
    even where none of its rows is left of that kind.
    """
    flagged = trace_validation(traces).persist()
    try:
        valid = flagged.where(F.col("valid")).select(*RAW_TRACE_SCHEMA.fieldNames())
        broken = flagged.where(~F.col("valid")).select(*RAW_TRACE_SCHEMA.fieldNames(), "reason")
        checked = flagged.select("batch_stamp").distinct()
        for rows, table in ((valid, clean), (broken, quarantine)):
            _store(rows, table, checked)
    finally:
        flagged.unpersist()


def _store(rows: DataFrame, table: str, checked: DataFrame) -> None:
    """Let the table hold exactly ``rows`` of the checked batches; other batches of their days stay."""
    spark, day = rows.sparkSession, F.substring("batch_stamp", 1, 8)
    finish_rewrite(spark, table)
    known = {name.split("=", 1)[1] for name in list_names(spark, f"{table}/day=*")}
    stored = sorted(known & {r[0] for r in checked.select(day).distinct().collect()})
    if not stored:
        write_batches(rows.withColumn("day", day), table, "day")
        return
    earlier = spark.read.schema(rows.schema).parquet(*[f"{table}/day={d}" for d in stored])
    kept = earlier.join(checked, "batch_stamp", "left_anti")
    replace_partitions(rows.unionByName(kept).withColumn("day", day), table, "day", stored)


def read_verdicts(spark: SparkSession, clean: str, quarantine: str) -> DataFrame:
    """row_id, batch_stamp, valid and reason of every trace in the two tables."""
    valid = read_batches(spark, clean).withColumn("reason", F.lit(None).cast("string"))
    broken = read_batches(spark, quarantine, T.StructType([*RAW_TRACE_SCHEMA.fields, T.StructField("reason", T.StringType())]))
    both = valid.withColumn("valid", F.lit(True)).unionByName(broken.withColumn("valid", F.lit(False)))
    return both.select("row_id", "batch_stamp", "valid", "reason")

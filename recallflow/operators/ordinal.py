"""Dense global positions in a total order, computed without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallflow.session import shared_root

_POSITION_BITS = 33
ROWS_PER_PIECE = 5_000_000


def range_pieces(df: DataFrame, rows_per_piece: int = ROWS_PER_PIECE) -> int:
    """How many range partitions hold the table at ``rows_per_piece`` rows each; at least the session's shuffle partitions.

    Explicit range partitions are not split at run time, so their number has to grow with the table.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-df.count() // rows_per_piece))


def number_globally(df: DataFrame, *order: str, name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add ``name``, the 0-based position of each row in ``order``.

    The rows are range-partitioned on the order and sorted inside each
    partition; a row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the upper bits). The
    result is checkpointed so positions are fixed, then each partition's
    starting position is the count of rows in the partitions before it: a
    table of one row per partition, small enough to broadcast whatever the
    data size.
    """
    shared_root(df.sparkSession)
    n = partitions or range_pieces(df)
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_id"), _POSITION_BITS)
    located = ordered.withColumn("_part", part).withColumn(
        "_pos", F.col("_id") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        located.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_id", "_part", "_pos", "_offset")
    )

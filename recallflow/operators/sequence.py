"""The previous row within a group, without sending a whole group to one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallflow.operators.ordinal import range_pieces
from recallflow.session import shared_root


def previous_in_group(
    df: DataFrame,
    keys: list[str],
    order: str,
    carry: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` (for each carried column): the
    values of the row just before each row, by ``order``, in its ``keys`` group.

    ``window(lag)`` over the group would put a very large group on one task.
    Here the rows are range-partitioned on (keys, order), so a large group is
    cut into consecutive pieces on several tasks; ``lag`` runs inside each
    piece, and a group's first row in a piece takes the last row of the
    piece before, if that is of the same group, from a table with one row per piece. The range
    assignment is checkpointed so every branch sees the same pieces.
    """
    shared_root(df.sparkSession)
    n = partitions or range_pieces(df)
    fields = [order, *carry]
    ranged = (
        df.repartitionByRange(n, *keys, order).withColumn("_piece", F.spark_partition_id()).checkpoint(eager=True)
    )
    inside = Window.partitionBy("_piece", *keys).orderBy(order)
    local = ranged.select(
        "*",
        *[F.lag(c).over(inside).alias(f"_lag_{c}") for c in fields],
        (F.row_number().over(inside) == 1).alias("_first"),
    )
    # Pieces follow each other in the order of (keys, order), so only a piece's last row can precede one of the next piece.
    row = F.struct(*[F.col(c).alias(f"_b_{c}") for c in dict.fromkeys([*keys, *fields])])
    lasts = ranged.groupBy("_piece").agg(F.max_by(row, F.struct(*keys, order)).alias("_last"))
    earlier = lasts.select(F.col("_piece").alias("_earlier"), "_last")
    before = lasts.select("_piece").join(F.broadcast(earlier), F.col("_earlier") < F.col("_piece"))
    before = before.groupBy("_piece").agg(F.max_by("_last", "_earlier").alias("_before"))
    joined = local.join(F.broadcast(before), "_piece", "left")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_before._b_{k}")) for k in keys])
    prev = [
        F.when(~F.col("_first"), F.col(f"_lag_{c}")).when(same, F.col(f"_before._b_{c}")).alias(f"prev_{c}")
        for c in fields
    ]
    return joined.select(*df.columns, *prev)

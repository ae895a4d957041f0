"""Round trips through files, raw batches and the warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recallflow.operators.ordinal import number_globally
from recallflow.schema import RAW_TRACE_SCHEMA

# Made-up traces with awkward text: commas, quotes, angle brackets, blanks at
# both ends, non-ASCII letters, an id with leading zeros, and nulls.
ODD_TRACES = [
    (0, "u:A", 1, "en", "es", "007", 'a,"b"/a<det><*sf>', 5, 0.5, 2, 1, 2, 1, "20240101_000000"),
    (1, " u:a ", 2, "es", None, "x1", "  café/café<n>  ", None, None, 0, 0, 0, 0, "20240101_000000"),
    (2, "u:A", None, None, "en", None, None, 7, 1.0, None, None, 1, 1, "20240102_000000"),
    (3, "U:Ä", 4, "de", "en", "x2", "ß/ß<n>", 9, 0.25, 3, 3, 4, 1, "20240102_000000"),
]


@pytest.fixture(scope="module")
def odd_traces(spark):
    return spark.createDataFrame(ODD_TRACES, RAW_TRACE_SCHEMA)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_numbering_matches_a_sort(spark, partitions):
    df = spark.range(2000).select(((F.col("id") * 7919) % 2003).alias("k"), (F.col("id") % 3).alias("g"))
    numbered = number_globally(df, "g", "k", partitions=partitions)
    got = [(r.g, r.k, r.ordinal) for r in numbered.orderBy("ordinal").collect()]
    expected = sorted((r.g, r.k) for r in df.collect())
    assert [(g, k) for g, k, _ in got] == expected
    assert [o for _, _, o in got] == list(range(len(expected)))


@pytest.mark.parametrize("partitions", [1, 4, 16])
def test_previous_in_group_matches_lag_even_for_one_huge_group(spark, partitions):
    from pyspark.sql import Window

    from recallflow.operators.sequence import previous_in_group

    # One group holds most rows; a few small groups and a null key around it.
    df = spark.range(3000).select(
        F.when(F.col("id") % 10 == 0, (F.col("id") % 7).cast("string")).otherwise(F.lit("hot")).alias("g"),
        F.when(F.col("id") == 5, F.lit(None)).otherwise(F.lit("k")).alias("h"),
        ((F.col("id") * 37) % 3001).alias("o"),
        (F.col("id") * 0.5).alias("v"),
    )
    got = previous_in_group(df, ["g", "h"], "o", ["v"], partitions=partitions)
    w = Window.partitionBy("g", "h").orderBy("o")
    want = df.select("*", F.lag("o").over(w).alias("prev_o"), F.lag("v").over(w).alias("prev_v"))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted((tuple(r) for r in want.collect()), key=repr)


def test_range_pieces_grow_with_the_table(spark):
    from recallflow.operators.ordinal import number_globally, range_pieces

    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.range(1000).select((F.col("id") * 37 % 1000).alias("v"))
    assert range_pieces(df) == least
    assert range_pieces(df, rows_per_piece=10) == max(least, 100)
    assert range_pieces(df.limit(0)) == least
    assert number_globally(df, "v").where("ordinal <> v").isEmpty()

"""Choosing objects from an object store listing by the stamps in their names.

A listing is a table (object_name, size, last_modified); it can come from the
store's API or from Spark's own file listing. Every choice is a relational
query over it: no names are parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallflow.functions.stamps import find_stamp, stamp_time

RAW_BATCH_PATTERN = r"^raw/.*_batch_(\d{8}_\d{6})\.parquet$"
STAGED_FOLDER_PATTERN = r"^((ml|visual|database)/.*?\.csv)/"
STAGED_STAMP_PATTERN = r"_(\d{8}_\d{6})\.csv$"
MODEL_PATTERN = r"^models/recall_model_(\d{8}_\d{6})\.json$"
DICTIONARY_PATTERN = r"^tokenizers/label_encoders_(\d{8}_\d{6})\.pkl$"
STAGED_PREFIXES = ("ml", "visual", "database")


def _matched(name: F.Column, pattern: str) -> F.Column:
    found = F.regexp_extract(name, pattern, 1)
    return F.when(found != F.lit(""), found)


def batch_stamp_parse(listing: DataFrame) -> DataFrame:
    """Every object with the stamp embedded in its name, null when it has no valid one."""
    return listing.select("object_name", stamp_time(find_stamp(F.col("object_name"))).alias("stamp"))


def raw_batches(listing: DataFrame) -> DataFrame:
    """Raw batch objects with a valid stamp: object_name, batch_stamp, stamp_time."""
    stamp = _matched(F.col("object_name"), RAW_BATCH_PATTERN)
    return (
        listing.select("object_name", stamp.alias("batch_stamp"))
        .withColumn("stamp_time", stamp_time(F.col("batch_stamp")))
        .where(F.col("stamp_time").isNotNull())
    )


def latest_raw_batch(listing: DataFrame) -> DataFrame:
    """The raw batch with the newest stamp; no row when there is none."""
    return (
        raw_batches(listing)
        .orderBy(F.col("stamp_time").desc(), F.col("object_name").asc())
        .limit(1)
        .select("object_name", "batch_stamp")
    )


def staged_objects(listing: DataFrame) -> DataFrame:
    """Objects inside staged CSV folders, with their folder, prefix and stamp."""
    folder = _matched(F.col("object_name"), STAGED_FOLDER_PATTERN)
    leaf = F.element_at(F.split(F.col("object_name"), "/"), -1)
    df = listing.select(
        "object_name",
        folder.alias("folder"),
        F.regexp_extract(F.col("object_name"), r"^([^/]*)/", 1).alias("prefix"),
        leaf.alias("leaf"),
    ).where(F.col("folder").isNotNull())
    stamp = _matched(F.col("folder"), STAGED_STAMP_PATTERN)
    return (
        df.withColumn("batch_stamp", stamp)
        .withColumn("stamp_time", stamp_time(F.col("batch_stamp")))
        .where(F.col("stamp_time").isNotNull())
        .withColumn("is_part", F.col("leaf").startswith("part-") & F.col("leaf").endswith(".csv"))
        .withColumn("is_success", F.col("leaf") == F.lit("_SUCCESS"))
    )


def staged_folders(listing: DataFrame) -> DataFrame:
    """One row per staged folder: prefix, folder, stamp, part files and the success marker."""
    return staged_objects(listing).groupBy("prefix", "folder", "batch_stamp", "stamp_time").agg(
        F.count_if(F.col("is_part")).alias("part_files"),
        F.max(F.col("is_success").cast("int")).cast("boolean").alias("has_success"),
    )


def latest_staged_output(listing: DataFrame) -> DataFrame:
    """Per prefix, the newest staged folder holding at least one part file."""
    folders = staged_folders(listing).where(F.col("part_files") > 0)
    best = folders.groupBy("prefix").agg(
        F.max_by(
            F.struct("folder", "batch_stamp", "part_files"),
            F.struct(F.col("stamp_time"), F.col("folder")),
        ).alias("_best")
    )
    return best.select(
        "prefix",
        F.col("_best.folder").alias("folder"),
        F.col("_best.batch_stamp").alias("batch_stamp"),
        F.col("_best.part_files").cast("bigint").alias("part_files"),
    )


def staged_output_status(listing: DataFrame) -> DataFrame:
    """For every raw batch: which staged outputs hold part files, and whether
    all three exist with their success markers."""
    raw = raw_batches(listing).select("batch_stamp").distinct()
    folders = (
        staged_folders(listing)
        .groupBy("batch_stamp")
        .pivot("prefix", list(STAGED_PREFIXES))
        .agg(
            F.max((F.col("part_files") > 0).cast("int")).alias("parts"),
            F.max(((F.col("part_files") > 0) & F.col("has_success")).cast("int")).alias("done"),
        )
    )
    joined = raw.join(folders, "batch_stamp", "left")
    flags = {p: F.coalesce(F.col(f"{p}_parts"), F.lit(0)) == F.lit(1) for p in STAGED_PREFIXES}
    done = [F.coalesce(F.col(f"{p}_done"), F.lit(0)) == F.lit(1) for p in STAGED_PREFIXES]
    return joined.select(
        "batch_stamp",
        *[flags[p].alias(p) for p in STAGED_PREFIXES],
        (done[0] & done[1] & done[2]).alias("complete"),
    )


def complete_bundles(listing: DataFrame) -> DataFrame:
    """Model bundles whose model and dictionaries share one valid stamp."""
    models = listing.select(
        _matched(F.col("object_name"), MODEL_PATTERN).alias("stamp"), F.col("object_name").alias("model_object")
    ).where(stamp_time(F.col("stamp")).isNotNull())
    dictionaries = listing.select(
        _matched(F.col("object_name"), DICTIONARY_PATTERN).alias("stamp"),
        F.col("object_name").alias("dictionary_object"),
    ).where(stamp_time(F.col("stamp")).isNotNull())
    return models.join(dictionaries, "stamp")


def newest_bundle(listing: DataFrame) -> DataFrame:
    """The complete bundle with the largest stamp (at most one row)."""
    return (
        complete_bundles(listing)
        .orderBy(stamp_time(F.col("stamp")).desc(), F.col("model_object"), F.col("dictionary_object"))
        .limit(1)
    )

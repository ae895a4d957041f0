"""Jobs over the object store listing: stamps, newest batches, staged outputs, bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallflow.operators import listing
from recallflow.sources.tables import read_listing


def batch_stamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed object with the stamp in its name (null when it has no valid one)."""
    return listing.batch_stamp_parse(read_listing(spark, data_dir))


BATCH_STAMP_PARSE_SQL = """
WITH s AS (
  SELECT object_name, regexp_extract(object_name, '_(\\d{8}_\\d{6})\\.', 1) AS t FROM object_listing
)
SELECT object_name,
       CASE WHEN t = '' OR CAST(substr(t, 14, 2) AS INTEGER) > 59 THEN NULL
            ELSE try_strptime(t, '%Y%m%d_%H%M%S') AT TIME ZONE 'UTC' END AS stamp
FROM s
"""


def latest_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw batch object with the newest valid stamp."""
    return listing.latest_raw_batch(read_listing(spark, data_dir))


_RAW = """
  SELECT object_name, regexp_extract(object_name, '^raw/.*_batch_(\\d{8}_\\d{6})\\.parquet$', 1) AS batch_stamp
  FROM object_listing
"""

LATEST_RAW_BATCH_SQL = f"""
WITH r AS ({_RAW}), v AS (
  SELECT *, try_strptime(batch_stamp, '%Y%m%d_%H%M%S') AS t FROM r
  WHERE batch_stamp <> '' AND CAST(substr(batch_stamp, 14, 2) AS INTEGER) <= 59
)
SELECT object_name, batch_stamp FROM v WHERE t IS NOT NULL ORDER BY t DESC, object_name LIMIT 1
"""


def latest_staged_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged prefix, the newest staged folder holding part files."""
    return listing.latest_staged_output(read_listing(spark, data_dir))


_STAGED = """
  WITH o AS (
    SELECT object_name,
           regexp_extract(object_name, '^((ml|visual|database)/.*?\\.csv)/', 1) AS folder,
           regexp_extract(object_name, '^([^/]*)/', 1) AS prefix,
           string_split(object_name, '/')[-1] AS leaf
    FROM object_listing
  ), f AS (
    SELECT *, regexp_extract(folder, '_(\\d{8}_\\d{6})\\.csv$', 1) AS batch_stamp FROM o WHERE folder <> ''
  ), v AS (
    SELECT *, try_strptime(batch_stamp, '%Y%m%d_%H%M%S') AS t FROM f
    WHERE batch_stamp <> '' AND CAST(substr(batch_stamp, 14, 2) AS INTEGER) <= 59
  ), g AS (
    SELECT prefix, folder, batch_stamp, t,
           count(*) FILTER (WHERE starts_with(leaf, 'part-') AND ends_with(leaf, '.csv')) AS part_files,
           bool_or(leaf = '_SUCCESS') AS has_success
    FROM v WHERE t IS NOT NULL GROUP BY ALL
  )"""

LATEST_STAGED_OUTPUT_SQL = _STAGED + """
SELECT prefix, folder, batch_stamp, CAST(part_files AS BIGINT) AS part_files FROM g WHERE part_files > 0
QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY t DESC, folder DESC) = 1
"""


def staged_output_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw batch: which staged outputs exist and whether all three are complete."""
    return listing.staged_output_status(read_listing(spark, data_dir))


STAGED_OUTPUT_STATUS_SQL = f"""
WITH r AS ({_RAW}), raw AS (
  SELECT DISTINCT batch_stamp FROM r
  WHERE batch_stamp <> '' AND CAST(substr(batch_stamp, 14, 2) AS INTEGER) <= 59
    AND try_strptime(batch_stamp, '%Y%m%d_%H%M%S') IS NOT NULL
), st AS ({_STAGED.replace('  WITH o AS', 'WITH o AS', 1)}
  SELECT batch_stamp,
         bool_or(prefix = 'ml' AND part_files > 0) AS ml,
         bool_or(prefix = 'visual' AND part_files > 0) AS visual,
         bool_or(prefix = 'database' AND part_files > 0) AS database,
         bool_or(prefix = 'ml' AND part_files > 0 AND has_success) AS ml_done,
         bool_or(prefix = 'visual' AND part_files > 0 AND has_success) AS visual_done,
         bool_or(prefix = 'database' AND part_files > 0 AND has_success) AS database_done
  FROM g GROUP BY batch_stamp
)
SELECT raw.batch_stamp, coalesce(ml, false) AS ml, coalesce(visual, false) AS visual,
       coalesce(database, false) AS database,
       coalesce(ml_done AND visual_done AND database_done, false) AS complete
FROM raw LEFT JOIN st USING (batch_stamp)
"""


def model_bundle_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest complete model bundle named in the listing; fails when none exists."""
    best = listing.newest_bundle(read_listing(spark, data_dir))
    if best.isEmpty():
        raise FileNotFoundError("no complete model bundle in the listing")
    return best.select("stamp", "model_object", "dictionary_object")


MODEL_BUNDLE_LOAD_SQL = """
WITH m AS (
  SELECT regexp_extract(object_name, '^models/recall_model_(\\d{8}_\\d{6})\\.json$', 1) AS stamp, object_name AS model_object
  FROM object_listing
), d AS (
  SELECT regexp_extract(object_name, '^tokenizers/label_encoders_(\\d{8}_\\d{6})\\.pkl$', 1) AS stamp, object_name AS dictionary_object
  FROM object_listing
), b AS (
  SELECT * FROM m JOIN d USING (stamp)
  WHERE stamp <> '' AND CAST(substr(stamp, 14, 2) AS INTEGER) <= 59 AND try_strptime(stamp, '%Y%m%d_%H%M%S') IS NOT NULL
)
SELECT stamp, model_object, dictionary_object FROM b ORDER BY stamp DESC, model_object, dictionary_object LIMIT 1
"""


def batch_stamp_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``YYYYMMDD_HHMMSS`` stamp each listed object's write time gives, in UTC."""
    from pyspark.sql import functions as F

    from recallflow.functions.stamps import format_stamp

    return read_listing(spark, data_dir).select("object_name", format_stamp(F.col("last_modified")).alias("stamp"))


BATCH_STAMP_FORMAT_SQL = """
SELECT object_name, strftime(last_modified AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS stamp FROM object_listing
"""

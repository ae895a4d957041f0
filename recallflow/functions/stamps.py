"""Batch and model stamps: ``YYYYMMDD_HHMMSS`` in UTC.

Stamps name raw batches, staged outputs and model bundles. Parsing never
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyyMMdd_HHmmss"
# A stamp inside an object name: '_' + 8 digits + '_' + 6 digits + '.'.
EMBEDDED_STAMP_PATTERN = r"_(\d{8}_\d{6})\."


def stamp_time(stamp: Column) -> Column:
    """The UTC instant a 15-character stamp names, or null if no such time exists."""
    def part(start: int, length: int) -> Column:
        return F.substring(stamp, start, length).cast("int")

    seconds = part(14, 2)
    made = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), seconds, F.lit("UTC")
    )
    well_formed = stamp.rlike(r"^\d{8}_\d{6}$") & (seconds < F.lit(60))
    return F.when(well_formed, made)


def find_stamp(name: Column) -> Column:
    """The first embedded stamp in an object name, as text; null if there is none."""
    found = F.regexp_extract(name, EMBEDDED_STAMP_PATTERN, 1)
    return F.when(found != F.lit(""), found)


def format_stamp(ts: Column) -> Column:
    """Render an instant as a UTC ``YYYYMMDD_HHMMSS`` stamp.

    Built from epoch seconds and a calendar date, so no time-zone rule (and no
    daylight-saving change of the session zone) enters the result.
    """
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    of_day = F.pmod(seconds, F.lit(86400))

    def two(value: Column) -> Column:
        return F.lpad(value.cast("string"), 2, "0")

    return F.concat(
        F.lpad(F.year(day).cast("string"), 4, "0"),
        two(F.month(day)),
        two(F.dayofmonth(day)),
        F.lit("_"),
        two(F.floor(of_day / F.lit(3600))),
        two(F.floor(F.pmod(of_day, F.lit(3600)) / F.lit(60))),
        two(F.pmod(of_day, F.lit(60))),
    )


def stamp_epoch_seconds(stamp: Column) -> Column:
    """Epoch seconds of a stamp, null when it names no valid time."""
    return F.unix_seconds(stamp_time(stamp))

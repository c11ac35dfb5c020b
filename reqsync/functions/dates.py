"""Dates in file stamps and in reviewed batches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of budgeted start dates, tried in this order, month first.
START_DATE_PATTERNS = ("yyyy-MM-dd", "M/d/yyyy H:mm", "M/d/yyyy", "M/d/yy")
# Default the load writes for a missing start date.
MISSING_START_DATE = "1901-01-01"


def parse_date(c: Column, patterns: tuple[str, ...] = START_DATE_PATTERNS) -> Column:
    """Date of the first whole-string pattern that matches the trimmed text, else null."""
    t = F.trim(c)
    return F.coalesce(*[F.to_date(F.try_to_timestamp(t, F.lit(p))) for p in patterns])


def normalise_date(c: Column, patterns: tuple[str, ...] = START_DATE_PATTERNS,
                   missing: str = MISSING_START_DATE) -> Column:
    """Parsed date, with ``missing`` for null input and null for unreadable text."""
    return F.when(c.isNull(), F.lit(missing).cast("date")).otherwise(parse_date(c, patterns))


# Patterns of creation times tried after Spark's own timestamp reading.
TIMESTAMP_PATTERNS = ("M/d/yyyy H:mm:ss", "M/d/yyyy H:mm", "M/d/yyyy", "yyyy-MM-dd HH:mm:ss")


def parse_timestamp(c: Column, patterns: tuple[str, ...] = TIMESTAMP_PATTERNS) -> Column:
    """A creation time as a timestamp without zone: ISO text first, then the patterns;
    unreadable text is null, never an error."""
    t = F.trim(c.cast("string"))
    return F.coalesce(t.try_cast("timestamp_ntz"),
                      *[F.try_to_timestamp(t, F.lit(p)).cast("timestamp_ntz") for p in patterns])


def date_stamp(d: Column, style: str = "compact") -> Column:
    """'yyyyMMdd', or the unpadded 'M.d.yy' the mail subjects used."""
    return F.date_format(d, "yyyyMMdd" if style == "compact" else "M.d.yy")


def stamp_date(name: Column) -> Column:
    """The date an 8-digit yyyyMMdd stamp in a file name denotes, null if none is valid."""
    stamp = F.regexp_extract(name, r"(?<![0-9])([0-9]{8})(?![0-9])", 1)
    return F.when(stamp != "", F.to_date(F.try_to_timestamp(stamp, F.lit("yyyyMMdd"))))

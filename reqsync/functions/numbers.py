"""Salaries and other numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _mean_of_first_two(matches: Column) -> Column:
    a = F.regexp_replace(F.get(matches, 0), ",", "").try_cast("double")
    b = F.regexp_replace(F.get(matches, 1), ",", "").try_cast("double")
    return (a + b) / 2


def range_midpoint(c: Column) -> Column:
    """Midpoint of a salary range: the mean of its first two digit-comma-digit groups
    ('$80,000 - $120,001' gives 100000.5); with fewer, of its first two digit runs
    ('$80,000' gives 40, '80000-120000' gives 100000); else null."""
    grouped = F.regexp_extract_all(c, F.lit(r"([0-9]+,[0-9]+)"), 1)
    runs = F.regexp_extract_all(c, F.lit(r"([0-9]+)"), 1)
    return (F.when(F.size(grouped) >= 2, _mean_of_first_two(grouped))
            .when(F.size(runs) >= 2, _mean_of_first_two(runs)))


def coerce_number(c: Column) -> Column:
    """Text read as an exact decimal, null on failure; '123.0' equals '123'."""
    return F.trim(c).try_cast("decimal(38,6)")


def to_whole(c: Column) -> Column:
    """Commas removed, then truncated to a whole number; null when unparseable."""
    return F.regexp_replace(F.trim(c), ",", "").try_cast("decimal(38,6)").try_cast("bigint")


def round_even(c: Column) -> Column:
    """Round half to even to a whole number."""
    return F.bround(c, 0)


def annualise(c: Column, hours: int = 2080) -> Column:
    """Hourly rate text such as '$25.50' times the hours in a working year."""
    rate = F.regexp_replace(c, r"[$,]", "").try_cast("decimal(18,4)")
    return (rate * F.lit(hours)).cast("double")

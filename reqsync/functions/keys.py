"""Requisition keys as the feeds and the registry write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number as exports write it: digits, optionally followed by '.0'.
WHOLE_NUMBER = r"^[0-9]+(\.0+)?\z"
# A registry key the feed A run accepts: digits only, no sign, no space.
DIGITS_ONLY = r"^[0-9]+\z"


def whole_number_key(c: Column) -> Column:
    """Trimmed text read as a whole number ('14986', ' 14986', '14986.0'), else null."""
    t = F.trim(c)
    return F.when(t.rlike(WHOLE_NUMBER),
                  F.regexp_extract(t, r"^[0-9]+", 0).try_cast("bigint"))


def digits_key(c: Column) -> Column:
    """Text of digits only as a number, so '007' is 7; anything else is null."""
    return F.when(c.rlike(DIGITS_ONLY), c.try_cast("bigint"))


def plain_digits(c: Column) -> Column:
    """A whole-number key written back as plain digits ('7.0' and '007' give '7')."""
    return whole_number_key(c).cast("string")


def nonempty_key(c: Column) -> Column:
    """Trimmed text, null when empty."""
    t = F.trim(c)
    return F.when(F.length(t) > 0, t)


def prefix_key(c: Column) -> Column:
    """Registry keys of feed C: 'JR_' is prepended to keys over four characters without 'R'."""
    return F.when((F.length(c) > 4) & ~c.contains("R"), F.concat(F.lit("JR_"), c)).otherwise(c)


def feed_c_registry_key(c: Column) -> Column:
    """A feed C registry key trimmed and prefixed, comparable with trimmed feed ids."""
    return prefix_key(F.trim(c))


def canonical_grade(c: Column) -> Column:
    """Grade text trimmed, with a trailing '.0' removed ('7.0' and ' 7' give '7')."""
    return F.regexp_replace(F.trim(c), r"\.0\z", "")

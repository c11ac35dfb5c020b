"""Names, titles and locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters, decimal digits and underscore.
WORD = r"[\p{L}\p{Nd}_]+"


def joined(sep: str, *cols: Column) -> Column:
    """Parts joined by ``sep``; null if any part is null (unlike concat_ws)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(c)
    return F.concat(*parts)


def words(c: Column) -> Column:
    return F.regexp_extract_all(c, F.lit(f"({WORD})"), 1)


def location_parts(c: Column) -> tuple[Column, Column, Column]:
    """(regional_area, state, n_words): first and second word, 'USA_REM' read as 'REMOTE'."""
    w = words(c)
    second = F.get(w, 1)
    state = F.when(second == "USA_REM", F.lit("REMOTE")).otherwise(second)
    return F.get(w, 0), state, F.coalesce(F.size(w), F.lit(0))


def drop_one_trailing_space(c: Column) -> Column:
    return F.regexp_replace(c, r" \z", "")


def base_title(c: Column) -> Column:
    """Text before the first hyphen, less one trailing space."""
    return drop_one_trailing_space(F.substring_index(c, "-", 1))


def shorten_title(c: Column, limit: int = 70) -> Column:
    """Above ``limit`` characters, commas are removed; the title is never cut."""
    return F.when(F.length(c) > limit, F.translate(c, ",", "")).otherwise(c)


def coded_title(c: Column) -> Column:
    """Feed C job name: first two hyphen parts joined by a space, everything through
    the first space dropped, cut at the first '(', one trailing space removed."""
    parts = F.split(c, "-")
    first_two = F.when(F.size(parts) > 1,
                       F.concat(F.get(parts, 0), F.lit(" "), F.get(parts, 1))).otherwise(c)
    after_id = F.regexp_extract(first_two, r"(?s)^[^ ]* (.*)$", 1)
    return drop_one_trailing_space(F.substring_index(after_id, "(", 1))


def first_two_tokens(c: Column) -> Column:
    """The first two single-space tokens."""
    return F.substring_index(c, " ", 2)


def split_last_first(c: Column) -> tuple[Column, Column]:
    """'Last, First M' as (last, first): text before the first comma and the first word
    after it, both trimmed; null when there is no comma."""
    has_comma = c.contains(",")
    last = F.trim(F.substring_index(c, ",", 1))
    after = F.trim(F.regexp_extract(c, r"(?s)^[^,]*,(.*)$", 1))
    first = F.get(F.split(after, r"\s+"), 0)
    return F.when(has_comma, last), F.when(has_comma, first)


def whitespace_tokens(c: Column) -> Column:
    """Tokens split on runs of white space, outer white space ignored."""
    return F.split(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+")


def name_token(c: Column, i: int, pattern: str = " ") -> Column:
    """Token ``i`` (0-based; negative counts from the end) of ``c`` split on ``pattern``."""
    parts = F.split(c, pattern)
    if i >= 0:
        return F.get(parts, i)
    return F.get(parts, F.size(parts) + i)


def strip_badge(c: Column) -> Column:
    """Person name before the first '(' or digit, trailing white space removed."""
    return F.regexp_replace(F.regexp_extract(c, r"(?s)^[^(0-9]*", 0), r"\s+\z", "")


def class_code(c: Column) -> Column:
    """Job class code: text before the first ' - '."""
    return F.substring_index(c, " - ", 1)


def name_match_key(c: Column) -> Column:
    """Comparison form of a person name: outer spaces removed, lower case."""
    return F.lower(F.trim(c))

"""Find which texts contain which others, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams_up_to(c: Column) -> Column:
    """All distinct pieces of one to ``GRAM`` characters."""
    at = F.sequence(F.lit(1), F.length(c))
    return F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(
        *[c.substr(i, F.lit(n)) for n in range(1, GRAM + 1)]))))


def containing_pairs(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """Every distinct ``text`` with every distinct ``part`` that it contains.

    ``texts`` has the column ``text`` and ``parts`` the column ``part``; nulls
    and empty parts pair with nothing, and case counts. A part is looked up by
    the three characters of it that the fewest texts have, and only texts with
    these are compared with it.
    """
    index = (texts.where(F.length("text") > 0).select("text").distinct()
             .select("text", F.explode(_grams_up_to(F.col("text"))).alias("gram")))
    spread = index.groupBy("gram").agg(F.count("*").alias("n"))
    parts = parts.where(F.length("part") > 0).select("part").distinct()
    part, size = F.col("part"), F.least(F.lit(GRAM), F.length("part"))
    grams = parts.select("part", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("part") - size + 1), lambda i: part.substr(i, size))).alias("gram"))
    rarest = (grams.join(spread, "gram", "left").groupBy("part")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "gram"))["gram"].alias("gram")))
    return (rarest.join(index, "gram").where(F.col("text").contains(F.col("part")))
            .select("text", "part"))

"""Keep one row per key and name all the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(rows: DataFrame, keys: list[str], first: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into one row per key and the surplus.

    The kept row is the least by the columns ``first`` and then by the others.
    Equal rows are counted before they cross the network and only then written
    out again, so a key with very many copies costs one row per task. Each row
    of the input is in exactly one of the two results.
    """
    order = [*first, *(c for c in rows.columns if c not in (*keys, *first))]
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    least = rows.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_least"))
    kept = least.select(*keys, "_least.*").select(*rows.columns)
    same_key = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    joined = counted.alias("a").join(least.alias("b"), same_key).select("a.*", "_least")
    left = F.col("_copies") - F.struct(*order).eqNullSafe(F.col("_least")).cast("int")
    surplus = (joined.withColumn("_copies", left).where(F.col("_copies") > 0)
               .select(*rows.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
               .drop("_copy"))
    return kept, surplus

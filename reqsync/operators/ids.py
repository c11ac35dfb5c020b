"""Assign new, distinct ids to rows without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets the numbering is spread over; each bucket is numbered in its own task.
ID_BUCKETS = 64


def number_rows(df: DataFrame, key: str, start: int, id_col: str = "id",
                buckets: int = ID_BUCKETS) -> DataFrame:
    """Give each row of ``df`` (one per distinct ``key``) an id above ``start``.

    Rows are hashed into ``buckets`` buckets by ``key`` and numbered by ``key``
    within their bucket in parallel; a bucket's ids follow the counts of the
    buckets before it (a window over at most ``buckets`` rows). The result
    depends only on the keys, never on partitioning, so recomputing a lost
    partition gives the same ids.
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    local = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    sizes = local.groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
            .withColumn(id_col, F.lit(start) + F.col("_offset") + F.col("_rn"))
            .drop("_bucket", "_rn", "_offset"))

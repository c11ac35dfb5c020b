"""Number all rows of a table in one order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsync.sources.files import scratch_table


def ranked(df: DataFrame, *order: Column, into: str = "rank") -> DataFrame:
    """``df`` with ``into``, the place of each row in ``order``, from 1 and without gaps.

    Rows are split into ranges of the order and numbered within each; the sizes
    of the ranges before give the rest. The ranges are written to the shared
    folder first, so that a task that runs again cannot draw them differently.
    Rows that ``order`` leaves equal are numbered in any order.
    """
    ranges = scratch_table(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
                           "ranges")
    # One row per range, of which there are no more than shuffle partitions.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.withColumn(into, place).join(F.broadcast(offsets), "_range")
            .withColumn(into, F.col(into) + F.col("_before")).drop("_range", "_before"))

"""Bounded samples of labelled rows for the models of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` ``(doc_id, quality)`` rows with a 0/1 label, the same ones each time.

    Ids whose labels disagree are left out.
    """
    clean = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("top"))
             .where(F.col("quality") == F.col("top")))
    return (clean.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_rows))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column like it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

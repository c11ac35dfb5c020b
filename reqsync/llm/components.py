"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.llm.storage import saved


def _to_minimum(links: DataFrame, only_larger: bool) -> DataFrame:
    """Join every node's neighbours to the smallest of them and the node itself."""
    if only_larger:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = around.join(least, "a")
    if only_larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), "least")
    else:
        moved = joined.select("b", "least").union(least.select("a", "least"))
    return moved.toDF("a", "b").where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of long node ids; direction, repeats and
    self-links do not matter, and rows with a null end are ignored. Returns
    ``node`` and ``component_id`` for nodes with at least one link to another
    node. Each pass hangs larger neighbours and then smaller ones on the local
    minimum, so the passes grow with the logarithm of the longest chain, and
    each one is written to the shared folder.
    """
    a, b = links.columns
    links = saved(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                  .where(F.col("a") != F.col("b")).distinct(), "links")
    before = None
    while True:
        links = saved(_to_minimum(_to_minimum(links, True), False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.union(roots).toDF("node", "component_id")

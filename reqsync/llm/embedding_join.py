"""Near-duplicate vectors by an exact join on cosine similarity.

Two unit vectors with a cosine of at least ``c`` have a squared distance of at
most ``2 - 2c``. The vectors are rotated to their principal axes and cut into
blocks of coordinates, and each block gets a share of that distance in
proportion to its variance. By the pigeonhole principle a pair that is close
overall keeps within the share of one block at least, so a range join on a few
coordinates of every block finds all pairs. The union of these candidates is
verified on the whole vectors in double precision. Several blocks can find the
same pair; it counts in the block that it keeps within most clearly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.llm.components import connected_components
from reqsync.llm.storage import read_corpus, saved

BLOCKS = 4
# Coordinates of each block that the range join uses, and its cells in units of the range.
JOINED_COORDINATES = 2
CELL_RANGES = 3.0
# Vectors from which the principal axes are taken at most; the axes affect speed only.
MAX_SAMPLED = 4_000
# Rows that one task compares with as many others.
PART_ROWS = 4096
# Similar pairs that are verified at once.
VERIFIED_PAIRS = 200_000


@dataclass(frozen=True)
class Subspaces:
    """A rotation, the block of each rotated coordinate, and each block's squared range."""

    rotation: np.ndarray
    block: np.ndarray
    budget: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, width: int, min_cosine: float) -> Subspaces:
        """Axes of the sample, dealt to the blocks in turn from the widest down."""
        moment = sample.T @ sample / max(len(sample), 1) + 1e-9 * np.eye(width)
        variance, axes = np.linalg.eigh(moment)
        order = np.argsort(-variance)
        block = np.arange(width) % min(BLOCKS, width)
        share = np.bincount(block, weights=variance[order])
        return cls(axes[:, order], block, (2 - 2 * min_cosine) * share / share.sum())


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of the list array as unit vectors, filled up with zeros to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Scaled first, so the squares of very small or large values stay finite.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _cells(spaces: Subspaces, width: int):
    """Every cell of every block that a vector lies in or within range of."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            turned = _unit(batch.column("embedding"), width) @ spaces.rotation
            for b, budget in enumerate(spaces.budget):
                reach = np.sqrt(budget) * (1 + 1e-6) + 1e-9
                axes = np.flatnonzero(spaces.block == b)[:JOINED_COORDINATES]
                axes = np.resize(axes, JOINED_COORDINATES)
                rows, cells = np.arange(len(turned)), []
                home = np.ones(len(rows), bool)
                for axis in dict.fromkeys(axes.tolist()):
                    size = CELL_RANGES * reach
                    value = turned[rows, axis]
                    own = np.floor(value / size)
                    low, high = (np.floor((value + d) / size) for d in (-reach, reach))
                    taken = [(np.ones(len(rows), bool), own), (low < own, low), (high > own, high)]
                    pick = np.concatenate([np.flatnonzero(t) for t, _ in taken])
                    cell = np.concatenate([c[t] for t, c in taken])
                    here = np.arange(len(pick)) < len(rows)
                    rows, home = rows[pick], home[pick] & here
                    cells = [c[pick] for c in cells] + [cell]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(rows)) for c in ("node", "label", "width")),
                     pa.array(np.full(len(rows), b, np.int32)),
                     pa.array(cells[0].astype(np.int32)), pa.array(cells[-1].astype(np.int32)),
                     pa.array(home)],
                    names=["node", "label", "width", "block", "x", "y", "home"])
    return run


def _local_groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest row that each of ``n`` rows can reach by the pairs ``a``, ``b``."""
    group = np.arange(n)
    while True:
        low = np.minimum(group[a], group[b])
        new = group.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def _verify(spaces: Subspaces, width: int, min_cosine: float):
    """Per task: how many vectors each asking row is linked with, and ties that connect them."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block = key[3].as_py()
        table = table.sort_by("node")  # the smallest row of a group then has the smallest node
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        asks, answers = (np.flatnonzero(table.column(c).to_numpy()) for c in ("asks", "answers"))
        unit = _unit(table.column("embedding").combine_chunks(), width)
        turned = unit @ spaces.rotation
        links, ties = np.zeros(len(nodes), np.int64), []
        step = max(1, VERIFIED_PAIRS // max(len(answers), 1))
        for at in range(0, len(asks), step):
            some = asks[at:at + step]
            a, b = np.nonzero(unit[some] @ unit[answers].T >= min_cosine - 1e-9)
            a, b = some[a], answers[b]
            close = (nodes[a] != nodes[b]) & (np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine)
            a, b = a[close], b[close]
            apart = (turned[a] - turned[b]) ** 2
            used = np.stack([apart[:, spaces.block == k].sum(axis=1) / budget
                             for k, budget in enumerate(spaces.budget)], axis=1)
            here = used.argmin(axis=1) == block
            np.add.at(links, a[here], copies[b[here]])
            group = _local_groups(a[here], b[here], len(nodes))
            tied = np.flatnonzero(group != np.arange(len(nodes)))
            ties.append((tied, group[tied]))
        a = np.concatenate([np.zeros(0, int), *(t[0] for t in ties)])
        b = np.concatenate([np.zeros(0, int), *(t[1] for t in ties)])
        group = _local_groups(a, b, len(nodes))
        told = np.flatnonzero((links > 0) | (group != np.arange(len(nodes))))
        return pa.table({"node": nodes[told], "links": links[told], "hub": nodes[group[told]]})
    return run


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``min_cosine``.

    ``vectors`` needs ``vec_id`` (long), ``embedding`` (array of float or
    double) and ``label``; other columns are ignored. Returns one row per input
    row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id that is
    reachable by links) and ``kept`` (whether that is the row itself). Rows with
    a null label or id, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing. Vectors of different length are
    never linked. Equal vectors are compared with the rest once.
    """
    spark = vectors.sparkSession
    e = F.col("embedding")
    sound = (F.size("embedding") > 0) & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) != float("inf"))) & F.exists(e, lambda x: x != 0)
    usable = F.coalesce(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    keys = ["label", "one", "two"]
    rows = vectors.select("vec_id", "label", e, usable.alias("usable"), F.xxhash64(e).alias("one"),
                          F.xxhash64(F.lit(1), e).alias("two"))
    members = saved(rows.select("vec_id", "usable", *keys), "vectors")
    firsts = saved(members.where("usable").groupBy(*keys)
                   .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    whole = saved(rows.where("usable").withColumnRenamed("vec_id", "node")
                  .join(firsts, ["node", *keys]).dropDuplicates(["node"])
                  .select("node", "label", F.size(e).alias("width"), "copies", "embedding"),
                  "distinct-vectors")
    width = whole.agg(F.max("width")).first()[0] or 1
    sample = (whole.select("embedding").orderBy(F.xxhash64("node")).limit(MAX_SAMPLED).toArrow()
              .column("embedding").combine_chunks())
    spaces = Subspaces.fit(_unit(sample, width) if len(sample) else np.zeros((0, width)),
                           width, min_cosine)

    cell = ["label", "width", "block", "x", "y"]
    cells = saved(whole.select("node", "label", "width", "embedding").mapInArrow(
        _cells(spaces, width), f"node long, label {dict(whole.dtypes)['label']}, width int, "
        "block int, x int, y int, home boolean"), "cells")
    parts = (cells.groupBy(*cell).agg(F.count("*").alias("n"), F.max("home").alias("any"))
             .where("any and n > 1")
             .select(*cell, F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts")))
    own, every = F.col("own"), F.sequence(F.lit(0), F.col("parts") - 1)
    asking = F.transform(every, lambda k: F.struct(
        own.alias("i"), k.alias("j"), F.col("home").alias("asks"), (k == own).alias("answers")))
    answering = F.transform(every, lambda k: F.struct(
        k.alias("i"), own.alias("j"), F.lit(False).alias("asks"), F.lit(True).alias("answers")))
    tasks = (cells.join(parts, cell).withColumn("own", F.pmod(F.hash("node"), F.col("parts")))
             .withColumn("task", F.explode(F.concat(
                 asking, F.filter(answering, lambda t: t["i"] != own))))
             .where("task.asks or task.answers").select("node", "block", "x", "y", "task.*"))
    found = saved(tasks.join(whole, "node").groupBy("label", "i", "j", "block", "width", "x", "y")
                  .applyInArrow(_verify(spaces, width, min_cosine), "node long, links long, hub long"),
                  "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "hub"))
    node = F.coalesce("node", "vec_id")
    component = F.coalesce("component_id", node)
    return (members.join(firsts, keys, "left")
            .withColumn("node", F.when(F.col("usable"), F.col("node")))
            .join(links, "node", "left").join(groups, "node", "left")
            .select("vec_id", F.when(F.col("usable"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                    .otherwise(0).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near copies and its group of them."""
    return near_vectors(read_corpus(spark, root, "embeddings"))

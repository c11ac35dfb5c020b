"""Ranks of all rows by a composite whole-number key, from a distributed radix sort.

The key is sorted digit by digit, the least significant first. Each pass is a
stable counting sort: rows are counted by digit and block, the running sums of
those counts say where each block's rows of a digit begin, and every row moves
to that place plus its rank in the block. After the last pass a row's place is
its rank. No task ever holds more than one block, whatever the keys look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsync.llm.labels import free_name
from reqsync.llm.storage import saved

DIGIT_BITS = 12
BLOCK_BITS = 14


def _digits(key: str, low: int, high: int) -> list[Column]:
    """The digits of a key that lies between ``low`` and ``high``, the least significant first."""
    if high - low < 2 ** 63:
        above = F.col(key) - F.lit(low)
    else:  # the difference has no room in a long; without its sign bit the order is unsigned
        low, above = -2 ** 63, F.col(key).bitwiseXOR(F.lit(-2 ** 63))
    return [F.shiftrightunsigned(above, at).bitwiseAND(F.lit(2 ** DIGIT_BITS - 1)).cast("int")
            for at in range(0, (high - low).bit_length(), DIGIT_BITS)]


def _counting_pass(rows: DataFrame, digit: Column, place: str) -> DataFrame:
    """``rows`` with ``place`` changed to their places once sorted by ``digit``."""
    rows = rows.withColumns({"digit_": digit, "block_": F.shiftright(place, BLOCK_BITS)})
    counts = rows.groupBy("digit_", "block_").agg(F.count("*").alias("n_"))
    # One row per value of a digit, 4,096 at most.
    totals = counts.groupBy("digit_").agg(F.sum("n_").alias("n_"))
    firsts = totals.select("digit_", (F.sum("n_").over(Window.orderBy("digit_")) - F.col("n_"))
                           .alias("first_"))
    before = F.sum("n_").over(Window.partitionBy("digit_").orderBy("block_")) - F.col("n_")
    offsets = (counts.select("digit_", "block_", before.alias("before_")).join(firsts, "digit_")
               .select("digit_", "block_", (F.col("first_") + F.col("before_")).alias("offset_")))
    in_block = F.row_number().over(Window.partitionBy("digit_", "block_").orderBy(place)) - 1
    return (rows.withColumn("in_block_", in_block).join(offsets, ["digit_", "block_"])
            .withColumn(place, F.col("offset_") + F.col("in_block_"))
            .drop("digit_", "block_", "in_block_", "offset_"))


def with_ranks(df: DataFrame, keys: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with the rank of each row, from 1, by long ``keys`` in ascending order.

    The bitwise complement of a key sorts it descending. Rows with equal keys
    get different ranks in any order. Keys must not be null. An empty table
    gives an empty one.
    """
    names = []
    rows = df
    for key in keys:
        names.append(free_name(rows, "key_"))
        rows = rows.withColumn(names[-1], key.cast("long"))
    place = free_name(rows, "place_")
    # The first order is any, but it must not change between the passes, so it is written.
    rows = saved(rows.withColumn(place, F.monotonically_increasing_id()), "unsorted")
    edges = rows.agg(*(f(k) for k in names for f in (F.min, F.max))).first()
    digits = [] if edges[0] is None else [
        digit for i, key in reversed(list(enumerate(names)))
        for digit in _digits(key, edges[2 * i], edges[2 * i + 1])]
    for digit in digits or [F.lit(0)]:
        rows = saved(_counting_pass(rows, digit, place), "sorted-by-digit")
    return rows.select(*df.columns, (F.col(place) + 1).alias(name))

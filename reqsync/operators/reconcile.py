"""Find the records of a feed that the registry does not hold yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_files(feed: DataFrame, day: str = "export_date") -> DataFrame:
    """The file that counts for each export day: latest arrival, ties to the greater name.

    One row per day, with the columns ``day``, ``source_file``, ``loaded_at`` and
    ``n_files``. The aggregation is partial per task, so only one small row per
    file and day crosses the shuffle.
    """
    return (feed.groupBy(day)
            .agg(F.max(F.struct("loaded_at", "source_file")).alias("_w"),
                 F.countDistinct("source_file").alias("n_files"))
            .select(day, F.col("_w.source_file").alias("source_file"),
                    F.col("_w.loaded_at").alias("loaded_at"), "n_files"))


def counted_lines(feed: DataFrame, day: str = "export_date") -> DataFrame:
    """Lines of the file that counts on each export day, repeats kept.

    The winner list has one row per calendar day of exports, a bound that does
    not grow with the number of lines, so it is broadcast.
    """
    winners = latest_files(feed, day).select(day, "source_file")
    return feed.join(F.broadcast(winners), [day, "source_file"], "left_semi")


def new_records(feed: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Feed rows whose ``key`` is not among the known keys; repeats and order kept.

    Rows without a key are not returned (they are rejects, see ``keyless``); null
    known keys take no part.
    """
    known_keys = known.where(F.col(key).isNotNull()).select(key)
    return feed.where(F.col(key).isNotNull()).join(known_keys, key, "left_anti")


def seen_records(feed: DataFrame, known: DataFrame, key: str) -> DataFrame:
    known_keys = known.where(F.col(key).isNotNull()).select(key)
    return feed.join(known_keys, key, "left_semi")


def key_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` absent from ``right`` (EXCEPT DISTINCT)."""
    return left.subtract(right)


def append_rows(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing on one side become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def parts_like_ids(distinct_ids: DataFrame, key: str, group: list[str]) -> DataFrame:
    """Proper substrings of each id that begin with the two characters, and have the length, of some id.

    Only these can be ids themselves. Returns ``group + [_container, key]``; a
    substring that an id holds twice can come twice.
    """
    # One row per pair of characters that begins an id; an id of one character is its own beginning.
    lengths = distinct_ids.groupBy(F.substring(key, 1, 2).alias("_start")).agg(
        F.collect_set(F.length(key)).alias("_lengths"))
    return (distinct_ids.select(*group, F.col(key).alias("_container"),
                                F.explode(F.sequence(F.lit(1), F.length(key))).alias("_at"))
            .withColumn("_start", F.explode(F.expr(
                "array(substr(_container, _at, 1), substr(_container, _at, 2))")))
            .join(F.broadcast(lengths), "_start")
            .select(*group, "_container", "_at", F.explode("_lengths").alias("_n"))
            .where((F.col("_n") < F.length("_container"))
                   & (F.col("_at") + F.col("_n") <= F.length("_container") + 1))
            .select(*group, "_container", F.expr("substr(_container, _at, _n)").alias(key)))


def shadowed_keys(ids: DataFrame, key: str, group: list[str] | None = None) -> DataFrame:
    """Ids that another distinct id of the same group contains as a proper substring.

    Instead of a nested-loop ``contains`` join, every distinct id emits those of its
    substrings that look like ids, which are then equi-joined with the distinct ids. Returns
    ``group + [key, shadowed_by, n_containing]`` with ``shadowed_by`` the least
    containing id by code point. Without ``group`` all ids are one group.
    """
    if not group:
        return shadowed_keys(ids.withColumn("_all", F.lit(1)), key, ["_all"]).drop("_all")
    distinct_ids = ids.select(*group, key).where(F.length(key) > 0).distinct()
    hits = (parts_like_ids(distinct_ids, key, group)
            .join(distinct_ids, [*group, key], "left_semi").distinct())
    return (hits.groupBy(*group, key)
            .agg(F.min("_container").alias("shadowed_by"),
                 F.count("*").alias("n_containing")))


def key_presence(keys: dict[str, DataFrame], key: str) -> DataFrame:
    """One row per distinct key found in any dataset, with one boolean per dataset."""
    tagged = None
    for name, df in keys.items():
        part = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))
        tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
    flags = [F.coalesce(F.max(n), F.lit(False)).alias(n) for n in keys]
    return tagged.groupBy(key).agg(*flags)


def is_in(c: Column, values) -> Column:
    return c.isin(list(values))

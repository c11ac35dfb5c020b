"""Inputs shared by the jobs: keyed feed lines, registry keys and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.keys import (digits_key, feed_c_registry_key, nonempty_key,
                                    whole_number_key)
from reqsync.functions.text import name_match_key
from reqsync.operators.reconcile import counted_lines
from reqsync.sources.tables import read_table

# Statuses and phase/state pairs the daily runs treat as open.
OPEN_STATUS = "Open"
OPEN_PHASE_STATES = (("Open", "Unposted"), ("Open", "Posted"), ("Open", "Not Posted"),
                     ("Job formatting", "In Progress"))


def feed_a(spark: SparkSession, root: str, counted: bool = True) -> DataFrame:
    """Feed A lines with ``key``: all files, or only the file that counts each day."""
    df = read_table(spark, root, "feed_a")
    if counted:
        df = counted_lines(df)
    return df.withColumn("key", whole_number_key(F.col("req_id")))


def known_a(spark: SparkSession, root: str) -> DataFrame:
    """Registry keys of feed A as numbers ('007' is 7); others take no part."""
    return (read_table(spark, root, "known_jobs").where(F.col("feed") == "A")
            .select(digits_key(F.col("req_key")).alias("key"))
            .where(F.col("key").isNotNull()))


def feed_b(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "feed_b")
    return df.withColumn("key", whole_number_key(F.col("req_number")))


def known_whole(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Registry keys of feed ``feed`` that are whole numbers, as numbers."""
    return (read_table(spark, root, "known_jobs").where(F.col("feed") == feed)
            .select(whole_number_key(F.col("req_key")).alias("key"))
            .where(F.col("key").isNotNull()))


def feed_c(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "feed_c")
    return df.withColumn("key", nonempty_key(F.col("req_id")))


def known_c(spark: SparkSession, root: str) -> DataFrame:
    """Registry ids of feed C, trimmed, with 'JR_' added to long keys without 'R'."""
    return (read_table(spark, root, "known_jobs").where(F.col("feed") == "C")
            .select(feed_c_registry_key(F.col("req_key")).alias("key"))
            .where(F.col("key").isNotNull()))


def is_open_phase(phase, state):
    cond = None
    for p, s in OPEN_PHASE_STATES:
        c = (phase == p) & (state == s)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def active_users(spark: SparkSession, root: str) -> DataFrame:
    users = read_table(spark, root, "users")
    return (users.where(F.col("is_active"))
            .withColumn("name_key", name_match_key(F.col("name"))))


def with_known_flag(df: DataFrame, known: DataFrame, key: str = "key",
                    flag: str = "is_known") -> DataFrame:
    """Adds ``flag``: whether ``key`` is among the known keys (false for null keys)."""
    marks = known.select(key).distinct().withColumn(flag, F.lit(True))
    return (df.join(marks, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def client_settings(spark: SparkSession, root: str, feed: str) -> dict:
    """A client's constants and limits: one row of a table with one row per feed."""
    table = read_table(spark, root, "client_settings")
    row = table.where(F.col("feed") == feed).first()
    return row.asDict() if row else dict.fromkeys(table.columns)


# DuckDB statements of the same inputs, shared by the SQL statements of the queries.
WHOLE_SQL = r"""CASE WHEN regexp_full_match(trim({c}), '[0-9]+(\.0+)?')
  THEN TRY_CAST(regexp_extract(trim({c}), '^[0-9]+') AS BIGINT) END"""


def whole_sql(c: str) -> str:
    return WHOLE_SQL.format(c=c)


FEED_A_CTES = f"""fa AS (SELECT *, {whole_sql('req_id')} AS key FROM feed_a),
win AS (SELECT export_date, source_file FROM (
  SELECT export_date, source_file, row_number() OVER (
    PARTITION BY export_date ORDER BY loaded_at DESC, source_file DESC) AS rn
  FROM (SELECT DISTINCT export_date, source_file, loaded_at FROM feed_a)) WHERE rn = 1),
ca AS (SELECT fa.* FROM fa JOIN win USING (export_date, source_file)),
known_a AS (SELECT DISTINCT TRY_CAST(req_key AS BIGINT) AS key FROM known_jobs
  WHERE feed = 'A' AND regexp_full_match(req_key, '[0-9]+'))"""

SALARY_SQL = r"""CASE WHEN len(regexp_extract_all({c}, '[0-9]+,[0-9]+')) >= 2 THEN
  (CAST(replace(regexp_extract_all({c}, '[0-9]+,[0-9]+')[1], ',', '') AS DOUBLE)
 + CAST(replace(regexp_extract_all({c}, '[0-9]+,[0-9]+')[2], ',', '') AS DOUBLE)) / 2
 WHEN len(regexp_extract_all({c}, '[0-9]+')) >= 2 THEN
  (CAST(regexp_extract_all({c}, '[0-9]+')[1] AS DOUBLE)
 + CAST(regexp_extract_all({c}, '[0-9]+')[2] AS DOUBLE)) / 2 END"""


def salary_sql(c: str) -> str:
    return SALARY_SQL.format(c=c)


WORDS_SQL = r"coalesce(regexp_extract_all({c}, '[\p{{L}}\p{{Nd}}_]+'), [])"


def words_sql(c: str) -> str:
    return WORDS_SQL.format(c=c)


KNOWN_C_SQL = """known_c AS (SELECT DISTINCT CASE WHEN length(trim(req_key)) > 4
  AND NOT contains(trim(req_key), 'R') THEN 'JR_' || trim(req_key) ELSE trim(req_key) END AS key
  FROM known_jobs WHERE feed = 'C' AND req_key IS NOT NULL)"""

FEED_B_CTES = f"""fb AS (SELECT *, {whole_sql('req_number')} AS key FROM feed_b)"""

FEED_C_CTES = """fc AS (SELECT *, CASE WHEN length(trim(req_id)) > 0 THEN trim(req_id) END AS key
  FROM feed_c)"""

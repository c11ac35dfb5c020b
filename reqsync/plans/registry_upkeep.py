"""Upkeep of the registry: jobs the clients closed, and one clean copy without repeats."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.keys import feed_c_registry_key, nonempty_key, plain_digits
from reqsync.operators.reconcile import counted_lines
from reqsync.plans.common import (OPEN_STATUS, feed_a, feed_b, feed_c,
                                  is_open_phase, whole_sql)
from reqsync.plans.feed_b import OPEN_PHASE_SQL
from reqsync.plans.feed_c import OPEN_MARKER
from reqsync.plans.registry import CANONICAL_KEY_SQL, registry_key
from reqsync.session import shared_dir
from reqsync.sources.tables import read_table


# ---------------------------------------------------------------- jobs the clients closed

def _listed_days(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and key, the last export day that lists it and the last that has it open."""
    lines = {"A": (feed_a(spark, root), F.col("status") == OPEN_STATUS),
             "B": (counted_lines(feed_b(spark, root)), is_open_phase(F.col("phase"), F.col("state"))),
             "C": (counted_lines(feed_c(spark, root)), F.col("title").rlike(OPEN_MARKER))}
    out = None
    for feed, (rows, is_open) in lines.items():
        part = rows.where(F.col("key").isNotNull()).select(
            F.lit(feed).alias("feed"), F.col("key").cast("string").alias("req_id"), "export_date",
            F.when(is_open, F.col("export_date")).alias("open_date"))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("feed", "req_id").agg(F.max("export_date").alias("last_listed"),
                                             F.max("open_date").alias("last_open"))


def jobs_no_longer_open(spark: SparkSession, root: str) -> DataFrame:
    """Registry jobs whose requisition was listed once but is not open in the feed's latest
    export, with the last day it was listed and the last day it was open."""
    latest = None
    for feed, table in (("A", "feed_a"), ("B", "feed_b"), ("C", "feed_c")):
        day = read_table(spark, root, table).agg(F.max("export_date").alias("latest")).withColumn(
            "feed", F.lit(feed))
        latest = day if latest is None else latest.unionByName(day)
    jobs = read_table(spark, root, "known_jobs").select(
        "job_id", "feed", registry_key(F.col("feed"), F.col("req_key")).alias("req_id"))
    return (jobs.join(_listed_days(spark, root), ["feed", "req_id"]).join(latest, "feed")
            .where(F.col("last_open").isNull() | (F.col("last_open") < F.col("latest")))
            .select("job_id", "feed", "req_id", "last_listed", "last_open"))


def _counted_sql(table: str) -> str:
    return f"""(SELECT t.* FROM {table} t JOIN (SELECT export_date,
  arg_max(source_file, (loaded_at, source_file)) AS source_file FROM {table} GROUP BY 1) w
  USING (export_date, source_file))"""


JOBS_NO_LONGER_OPEN_SQL = f"""WITH l AS (
  SELECT 'A' AS feed, CAST({whole_sql('req_id')} AS VARCHAR) AS req_id, export_date,
    status = 'Open' AS is_open FROM {_counted_sql('feed_a')}
  UNION ALL SELECT 'B', CAST({whole_sql('req_number')} AS VARCHAR), export_date,
    {OPEN_PHASE_SQL} FROM {_counted_sql('feed_b')} fb
  UNION ALL SELECT 'C', nullif(trim(req_id), ''), export_date, contains(title, 'Open')
    FROM {_counted_sql('feed_c')}),
d AS (SELECT feed, max(export_date) AS latest FROM l GROUP BY feed),
k AS (SELECT feed, req_id, max(export_date) AS last_listed,
  max(export_date) FILTER (WHERE is_open) AS last_open FROM l WHERE req_id IS NOT NULL GROUP BY ALL),
j AS (SELECT job_id, feed, {CANONICAL_KEY_SQL} AS req_id FROM known_jobs)
SELECT job_id, feed, req_id, last_listed, last_open FROM j JOIN k USING (feed, req_id)
JOIN d USING (feed) WHERE last_open IS NULL OR last_open < latest"""


# ---------------------------------------------------------------- one clean copy

def clean_key(feed: Column, req_key: Column) -> Column:
    """Key by which jobs are the same: the readable key, else the trimmed text; null if blank."""
    return F.coalesce(F.when(feed == "C", nonempty_key(feed_c_registry_key(req_key)))
                      .when(feed.isin("A", "B"), plain_digits(req_key)), nonempty_key(req_key))


def clean_name(name: Column) -> Column:
    """Name by which contacts are the same: white space evened out, lower case."""
    return F.lower(F.trim(F.regexp_replace(name, r"[\s\x0B\x{85}\p{Z}]+", " ")))


def merged_contacts(contacts: DataFrame) -> DataFrame:
    """``contact_id`` and ``surviving_id``, the lowest id of the same name, for every contact."""
    keyed = contacts.select("contact_id", clean_name(F.col("name")).alias("_name"))
    lowest = keyed.groupBy("_name").agg(F.min("contact_id").alias("surviving_id"))
    return keyed.join(lowest, "_name").select("contact_id", "surviving_id")


def merge_jobs(jobs: DataFrame, contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge repeated loads of a requisition; ``contacts`` comes from ``merged_contacts``.

    The earliest loaded job survives and takes the first value that any of the
    equal jobs has for its name, owner and contact. Jobs without a key stay
    alone. Returns the surviving jobs, and ``job_id`` with ``surviving_id`` for
    every job.
    """
    jobs = (jobs.withColumn("req_key", clean_key(F.col("feed"), F.col("req_key")))
            .withColumn("_alone", F.when(F.col("req_key").isNull(), F.col("job_id"))))
    same = ["feed", "req_key", "_alone"]

    def first(name: str) -> Column:
        return F.min(F.when(F.col(name).isNotNull(), F.struct("loaded_at", "job_id", name)))[name]

    merged = jobs.groupBy(*same).agg(
        F.min(F.struct("loaded_at", "job_id"))["job_id"].alias("surviving_id"),
        *[first(c).alias(c) for c in ("job_name", "owner_id", "contact_id")],
        (F.count("*") - 1).alias("n_merged"))
    left = merged.join(contacts.withColumnRenamed("surviving_id", "_contact"), "contact_id", "left")
    clean = left.select(F.col("surviving_id").alias("job_id"), "feed", "req_key", "job_name",
                        "owner_id", F.coalesce("_contact", "contact_id").alias("contact_id"),
                        "n_merged")
    ids = merged.select(*[F.col(c).alias(f"_{c}") for c in same], "surviving_id")
    into = jobs.join(ids, (F.col("feed") == F.col("_feed"))
                     & F.col("req_key").eqNullSafe(F.col("_req_key"))
                     & F.col("_alone").eqNullSafe(F.col("__alone")))
    return clean, into.select("job_id", "surviving_id")


def registry_cleanup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The registry with repeated loads merged into one job and repeated contacts into one.

    Writes to ``out_dir``, each in place of what an earlier run left: ``jobs``,
    ``contacts``, and the ids merged away with the ids they went into
    (``merged_jobs``, ``merged_contacts``). Returns the surviving jobs.
    """
    out_dir = (out_dir or f"{shared_dir(spark)}/registry-{uuid.uuid4().hex}").rstrip("/")
    contacts = read_table(spark, root, "contacts")
    contact_ids = merged_contacts(contacts)
    clean, job_ids = merge_jobs(read_table(spark, root, "known_jobs"), contact_ids)
    gone = contact_ids.where(F.col("contact_id") != F.col("surviving_id"))
    tables = {"jobs": clean, "contacts": contacts.join(gone, "contact_id", "left_anti"),
              "merged_contacts": gone,
              "merged_jobs": job_ids.where(F.col("job_id") != F.col("surviving_id"))}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return spark.read.schema(clean.schema).parquet(f"{out_dir}/jobs")


REGISTRY_CLEANUP_SQL = f"""WITH c AS (SELECT contact_id, min(contact_id) OVER (PARTITION BY
  lower(trim(regexp_replace(name, '[\\s\\x0B\\x{{85}}\\p{{Z}}]+', ' ', 'g')))) AS survivor FROM contacts),
j AS (SELECT * EXCLUDE (req_key), nullif({CANONICAL_KEY_SQL}, '') AS req_key FROM known_jobs),
m AS (SELECT feed, req_key, first(job_id ORDER BY loaded_at, job_id) AS job_id,
  first(job_name ORDER BY loaded_at, job_id) FILTER (WHERE job_name IS NOT NULL) AS job_name,
  first(owner_id ORDER BY loaded_at, job_id) FILTER (WHERE owner_id IS NOT NULL) AS owner_id,
  first(contact_id ORDER BY loaded_at, job_id) FILTER (WHERE contact_id IS NOT NULL) AS contact_id,
  count(*) - 1 AS n_merged
  FROM j GROUP BY feed, req_key, CASE WHEN req_key IS NULL THEN job_id END)
SELECT m.job_id, feed, req_key, job_name, owner_id, coalesce(survivor, m.contact_id) AS contact_id,
  n_merged FROM m LEFT JOIN c ON c.contact_id = m.contact_id"""

"""Catch up after missed evenings: load all reviewed batches that no load has handled yet.

The evening load takes one feed and one day. When evenings were missed, loading
them one by one would resolve the same names again and again; here all pending
days of all feeds are judged in one plan, with the same result as loading them
in order: a requisition is loaded by the first day that has a usable row for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.dates import normalise_date
from reqsync.functions.numbers import to_whole
from reqsync.operators import resolve
from reqsync.operators.repeats import one_per_key
from reqsync.plans.common import whole_sql
from reqsync.plans.load import CONTACT_SCHEMA, known_review_keys, review_key
from reqsync.plans.registry import START_DATE_SQL, USER_RESOLUTION_CTES
from reqsync.session import shared_dir
from reqsync.sources import files
from reqsync.sources.tables import read_table

JOBS = ("feed string, req_key string, run_date date, job_name string, owner_id long, "
        "contact_id long, salary_high long")
OUTCOMES = "feed string, run_date date, n_rows long, n_loaded long, n_rejected long"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that this job writes, empty before its first run."""
    empty = spark.createDataFrame([], schema)
    held = files._read_or_none(spark, path, empty.schema)
    return empty if held is None else held


def judged_rows(rows: DataFrame, known: DataFrame, users: DataFrame) -> DataFrame:
    """Reviewed rows of any feed and day with their key, owner and the reason not to load them.

    ``reason`` is the first that holds: ``bad_key``, ``already_loaded`` (the key is
    in ``known``), ``unknown_owner``, ``bad_salary`` or, for feed B,
    ``bad_start_date``; else null.
    """
    owners = rows.select("feed", "owner").where(F.col("owner").isNotNull()).distinct()
    owners = owners.withColumn("_fallback", resolve.owner_fallback(F.col("owner"), F.col("feed")))
    owners = resolve.resolve_user(owners, users, "owner").select(
        "feed", "owner", F.col("user_id").alias("owner_id"))
    flagged = (rows.withColumns({"req_key": review_key(), "salary": to_whole(F.col("salary_high"))})
               .join(known.distinct().withColumn("_known", F.lit(True)), ["feed", "req_key"], "left")
               .join(owners, ["feed", "owner"], "left"))
    reason = (F.when(F.col("req_key").isNull(), "bad_key").when(F.col("_known"), "already_loaded")
              .when(F.col("owner_id").isNull() | (F.trim("owner") == ""), "unknown_owner")
              .when(F.col("salary").isNull(), "bad_salary")
              .when((F.col("feed") == "B") & normalise_date(F.col("budgeted_start")).isNull(),
                    "bad_start_date"))
    return flagged.select("feed", "run_date", "req_id", "req_key", "job_name", "owner_id", "contact",
                          F.col("salary").alias("salary_high"), reason.alias("reason"))


def load_missed_batches(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load every reviewed batch without an outcome yet; returns the jobs appended.

    Writes under ``out_dir``, in this order: created contacts (``contacts``), job
    records (``jobs``), the rejected rows with their reason (``rejects``) and one
    row per feed and day (``outcomes``). The outcomes mark a day as done, so
    running again loads nothing, and a run that broke off is finished by the
    next one without loading anything twice.
    """
    out_dir = (out_dir or f"{shared_dir(spark)}/catch-up-{uuid.uuid4().hex}").rstrip("/")
    day = ["feed", "run_date"]
    done = _table(spark, f"{out_dir}/outcomes", OUTCOMES).select(*day)
    rows = read_table(spark, root, "review_rows").join(done, day, "left_anti")
    pending = rows.select(*day).distinct()
    # Jobs of pending days come from a run that broke off; they are chosen again.
    earlier = _table(spark, f"{out_dir}/jobs", JOBS).join(pending, day, "left_anti")
    known = known_review_keys(spark, root).unionByName(earlier.select("feed", "req_key"))
    judged = files.scratch_table(judged_rows(rows, known, read_table(spark, root, "users")), "judged")

    usable = judged.where(F.col("reason").isNull())
    kept, repeats = one_per_key(usable, ["feed", "req_key"], first=("run_date",))
    rejects = judged.where(F.col("reason").isNotNull()).unionByName(
        repeats.withColumn("reason", F.lit("repeated_key")))
    rejects = files.scratch_table(rejects.select(*day, "req_id", "reason"), "rejects")

    made = _table(spark, f"{out_dir}/contacts", CONTACT_SCHEMA)
    contacts, created = resolve.get_or_create_contacts(
        kept, read_table(spark, root, "contacts").unionByName(made))
    jobs = kept.join(contacts.select("contact", "contact_id"), "contact", "left").select(
        "feed", "req_key", "run_date", "job_name", "owner_id", "contact_id", "salary_high")
    # Saved before the tables they were judged against change.
    jobs, created = files.scratch_table(jobs, "jobs"), files.scratch_table(created, "contacts")
    created.write.mode("append").parquet(f"{out_dir}/contacts")
    appended = files.append_new(spark, jobs, f"{out_dir}/jobs", ["feed", "req_key"],
                                f"{shared_dir(spark)}/new-jobs-{uuid.uuid4().hex}")
    (rejects.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(*day).parquet(f"{out_dir}/rejects"))

    def per_day(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*day).agg(F.count("*").alias(name))

    outcomes = (per_day(judged, "n_rows").join(per_day(jobs, "n_loaded"), day, "left")
                .join(per_day(rejects, "n_rejected"), day, "left").fillna(0, ["n_loaded", "n_rejected"]))
    outcomes.write.mode("append").parquet(f"{out_dir}/outcomes")
    return appended


# Which of several usable rows of a key's first day is loaded is open; this names the key,
# its day and how many rows of that day could have been loaded.
LOADABLE_KEYS_SQL = f"""WITH {USER_RESOLUTION_CTES},
k AS (SELECT feed, CAST({whole_sql('req_key')} AS VARCHAR) AS req_key FROM known_jobs WHERE feed IN ('A', 'B')
  UNION SELECT 'C', CASE WHEN length(trim(req_key)) > 4 AND NOT contains(trim(req_key), 'R')
    THEN 'JR_' || trim(req_key) ELSE trim(req_key) END FROM known_jobs WHERE feed = 'C'),
v AS (SELECT feed, run_date, CASE WHEN feed IN ('A', 'B') THEN CAST({whole_sql('req_id')} AS VARCHAR)
    WHEN length(trim(req_id)) > 0 THEN trim(req_id) END AS req_key
  FROM review_rows JOIN r USING (feed, owner)
  WHERE coalesce(eid, sid) IS NOT NULL AND trim(owner) <> ''
    AND TRY_CAST(replace(trim(salary_high), ',', '') AS DECIMAL(38, 6)) IS NOT NULL
    AND (feed <> 'B' OR {START_DATE_SQL} IS NOT NULL)),
n AS (SELECT * FROM v WHERE req_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.feed = v.feed AND k.req_key = v.req_key))
SELECT feed, req_key, min(run_date) AS run_date FROM n GROUP BY feed, req_key"""

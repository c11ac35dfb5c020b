"""Who works on a requisition: registry owners that fell behind, and gaps in the team roster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.text import name_match_key, strip_badge
from reqsync.operators import resolve
from reqsync.operators.reconcile import append_rows, counted_lines
from reqsync.operators.rules import rename_by_rules
from reqsync.plans.common import (FEED_C_CTES, KNOWN_C_SQL, OPEN_STATUS, active_users, feed_a, feed_b,
                                  feed_c, is_open_phase, known_c, whole_sql, with_known_flag)
from reqsync.plans.feed_a import latest_export_date
from reqsync.plans.feed_b import OPEN_PHASE_SQL, RESOLVE_RECRUITER_COACHES_SQL
from reqsync.plans.feed_c import OPEN_MARKER
from reqsync.plans.registry import CANONICAL_KEY_SQL, registry_key
from reqsync.session import shared_dir
from reqsync.sources.files import scratch_table
from reqsync.sources.tables import read_table


def _lowest_user(spark: SparkSession, root: str) -> DataFrame:
    """The lowest active ``user_id`` of every name, as ``name_key``."""
    return active_users(spark, root).groupBy("name_key").agg(F.min("user_id").alias("user_id"))


# ---------------------------------------------------------------- owners that fell behind

def current_recruiters(spark: SparkSession, root: str) -> DataFrame:
    """``feed``, ``req_id`` and ``recruiter`` of what each feed's latest export has open.

    Of several recruiters of one requisition the least name counts.
    """
    feeds = {"A": ("feed_a", feed_a(spark, root, counted=False), F.col("status") == OPEN_STATUS),
             "B": ("feed_b", feed_b(spark, root), is_open_phase(F.col("phase"), F.col("state"))),
             "C": ("feed_c", feed_c(spark, root), F.col("title").rlike(OPEN_MARKER))}
    parts = []
    for feed, (table, lines, is_open) in feeds.items():
        # As a constant the day reaches the scan, which then skips all earlier exports.
        latest = F.lit(latest_export_date(spark, root, table)).cast("date")
        lines = counted_lines(lines.where(F.col("export_date") == latest))
        parts.append(lines.where(is_open & F.col("key").isNotNull() & F.col("recruiter").isNotNull())
                     .groupBy(F.col("key").cast("string").alias("req_id"))
                     .agg(F.min("recruiter").alias("recruiter")).withColumn("feed", F.lit(feed)))
    return append_rows(*parts)


def recruiter_users(spark: SparkSession, root: str, recruiters: DataFrame) -> DataFrame:
    """The registry user of each distinct ``feed`` and ``recruiter``; others are left out.

    Feed B writes 'Last, First' and is matched as its daily run does. The names
    of the other feeds go through the team roster and must then be a user's.
    """
    names = recruiters.select("feed", "recruiter").distinct()
    roster = read_table(spark, root, "team_roster")

    def of(table: DataFrame, feed: str) -> DataFrame:
        return table.where(F.col("feed") == feed).drop("feed")

    a = of(names, "A").withColumn("name", F.col("recruiter"))
    a = rename_by_rules(a, "name", of(roster, "A").select(
        F.col("export_name").alias("part"), F.col("registry_name").alias("name")))
    listed = of(roster, "C").groupBy(F.col("export_name").alias("recruiter")).agg(
        F.min("registry_name").alias("name"))
    c = of(names, "C").join(listed, "recruiter", "left").withColumn(
        "name", F.coalesce("name", strip_badge(F.col("recruiter"))))
    named = append_rows(a.withColumn("feed", F.lit("A")), c.withColumn("feed", F.lit("C")))
    named = named.withColumn("name_key", name_match_key(F.col("name"))).join(
        _lowest_user(spark, root), "name_key").select("feed", "recruiter", "user_id")
    b = resolve.resolve_recruiter(of(names, "B"), read_table(spark, root, "users"))
    return named.unionByName(b.where(F.col("user_id").isNotNull())
                             .select(F.lit("B").alias("feed"), "recruiter", "user_id"))


def registry_owner_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Jobs whose requisition the client has given to another recruiter since they were loaded.

    Writes the registry's jobs with the new owners to ``jobs`` under ``out_dir``, in
    place of what an earlier run left, and returns the changes. Jobs whose
    requisition is not open now, or whose recruiter is no registry user, keep
    their owner.
    """
    out_dir = (out_dir or f"{shared_dir(spark)}/owners-{uuid.uuid4().hex}").rstrip("/")
    jobs = read_table(spark, root, "known_jobs")
    current = scratch_table(current_recruiters(spark, root), "recruiters")
    owners = current.join(recruiter_users(spark, root, current), ["feed", "recruiter"])
    changes = scratch_table(
        jobs.select("job_id", "feed", registry_key(F.col("feed"), F.col("req_key")).alias("req_id"),
                    F.col("owner_id").alias("old_owner_id"))
        .join(owners, ["feed", "req_id"]).where(~F.col("old_owner_id").eqNullSafe(F.col("user_id")))
        .select("job_id", "feed", "req_id", "old_owner_id", F.col("user_id").alias("new_owner_id")),
        "owner-changes")
    moved = jobs.join(changes.select("job_id", "new_owner_id"), "job_id", "left")
    (moved.withColumn("owner_id", F.coalesce("new_owner_id", "owner_id")).select(*jobs.columns)
     .write.mode("overwrite").parquet(f"{out_dir}/jobs"))
    return changes


def _latest_sql(table: str) -> str:
    return f"""(SELECT * FROM {table} WHERE (export_date, source_file) = (
  SELECT (export_date, source_file) FROM {table}
  ORDER BY export_date DESC, loaded_at DESC, source_file DESC LIMIT 1))"""


REGISTRY_OWNER_CHANGES_SQL = f"""WITH l AS (
  SELECT 'A' AS feed, CAST({whole_sql('req_id')} AS VARCHAR) AS req_id, recruiter
    FROM {_latest_sql('feed_a')} WHERE status = 'Open'
  UNION ALL SELECT 'B', CAST({whole_sql('req_number')} AS VARCHAR), recruiter
    FROM {_latest_sql('feed_b')} WHERE {OPEN_PHASE_SQL}
  UNION ALL SELECT 'C', nullif(trim(req_id), ''), recruiter
    FROM {_latest_sql('feed_c')} WHERE contains(title, 'Open')),
q AS (SELECT feed, req_id, min(recruiter) AS recruiter FROM l
  WHERE req_id IS NOT NULL AND recruiter IS NOT NULL GROUP BY ALL),
n AS (SELECT q.*, coalesce(CASE feed
  WHEN 'A' THEN (SELECT arg_min(registry_name, export_name) FILTER (WHERE registry_name IS NOT NULL)
    FROM team_roster t WHERE t.feed = 'A' AND trim(export_name) <> '' AND contains(q.recruiter, export_name)
    AND export_name = (SELECT min(export_name) FROM team_roster s WHERE s.feed = 'A'
      AND trim(s.export_name) <> '' AND contains(q.recruiter, s.export_name)))
  WHEN 'C' THEN (SELECT min(registry_name) FROM team_roster t WHERE t.feed = 'C'
    AND t.export_name = q.recruiter) END,
  CASE feed WHEN 'C' THEN regexp_extract(recruiter, '^[^(0-9]*') ELSE recruiter END) AS name FROM q),
u AS (SELECT lower(trim(name)) AS name, min(user_id) AS user_id FROM users WHERE is_active GROUP BY 1),
b AS ({RESOLVE_RECRUITER_COACHES_SQL}),
w AS (SELECT n.feed, req_id, CASE n.feed WHEN 'B' THEN b.user_id ELSE u.user_id END AS user_id FROM n
  LEFT JOIN u ON u.name = lower(trim(n.name)) LEFT JOIN b ON b.recruiter = n.recruiter),
j AS (SELECT job_id, feed, {CANONICAL_KEY_SQL} AS req_id, owner_id FROM known_jobs)
SELECT job_id, feed, req_id, owner_id AS old_owner_id, user_id AS new_owner_id
FROM j JOIN w USING (feed, req_id) WHERE user_id IS NOT NULL AND owner_id IS DISTINCT FROM user_id"""


# ---------------------------------------------------------------- gaps in the roster

def roster_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Feed C recruiters who are active registry users but not on the team roster as written.

    The daily run keeps rostered recruiters only, so it drops their openings
    without a word: ``n_open`` requisitions, ``n_dropped`` of them not in the
    registry. ``rostered_as`` is the same person's entry under another badge.
    """
    lines = counted_lines(feed_c(spark, root)).where(
        F.col("title").rlike(OPEN_MARKER) & F.col("recruiter").isNotNull())
    # One row per recruiter and requisition, however many applications there are.
    reqs = lines.groupBy("recruiter", "key").agg(F.max("export_date").alias("day"))
    roster = (read_table(spark, root, "team_roster").where(F.col("feed") == "C")
              .select(F.col("export_name").alias("recruiter")))
    person = name_match_key(strip_badge(F.col("recruiter"))).alias("name_key")
    rostered = roster.groupBy(person).agg(F.min("recruiter").alias("rostered_as"))
    gaps = (reqs.select("recruiter").distinct().join(roster, "recruiter", "left_anti")
            .select("recruiter", person).join(_lowest_user(spark, root), "name_key")
            .join(rostered, "name_key", "left"))
    dropped = F.col("key").isNotNull() & ~F.col("is_known")
    counts = (with_known_flag(reqs.join(gaps.select("recruiter"), "recruiter", "left_semi"),
                              known_c(spark, root))
              .groupBy("recruiter").agg(F.count("key").alias("n_open"),
                                        F.count_if(dropped).alias("n_dropped"),
                                        F.max("day").alias("last_open")))
    return gaps.join(counts, "recruiter").select("recruiter", "user_id", "rostered_as", "n_open",
                                                 "n_dropped", "last_open")


ROSTER_GAPS_SQL = f"""WITH {FEED_C_CTES}, {KNOWN_C_SQL},
w AS (SELECT export_date, arg_max(source_file, (loaded_at, source_file)) AS source_file
  FROM feed_c GROUP BY 1),
o AS (SELECT recruiter, key, export_date, lower(trim(regexp_extract(recruiter, '^[^(0-9]*'))) AS person
  FROM fc JOIN w USING (export_date, source_file)
  WHERE contains(title, 'Open') AND recruiter IS NOT NULL),
t AS (SELECT export_name, lower(trim(regexp_extract(export_name, '^[^(0-9]*'))) AS person
  FROM team_roster WHERE feed = 'C')
SELECT recruiter, (SELECT min(user_id) FROM users WHERE is_active AND lower(trim(name)) = person) AS user_id,
  (SELECT min(export_name) FROM t WHERE t.person = o.person) AS rostered_as,
  count(DISTINCT key) AS n_open, count(DISTINCT key) FILTER (
    WHERE key NOT IN (SELECT key FROM known_c WHERE key IS NOT NULL)) AS n_dropped,
  max(export_date) AS last_open
FROM o WHERE recruiter NOT IN (SELECT export_name FROM t)
  AND person IN (SELECT lower(trim(name)) FROM users WHERE is_active) GROUP BY recruiter, person"""

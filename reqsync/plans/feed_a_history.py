"""Feed A over time: snapshots compared day to day.

Every export is a full snapshot, so history comes from comparing the counted
file of one export day with the next. All of it is first reduced to one row per
requisition and day, a size bounded by the number of export days per key, so
the per-key windows never hold more than one row per day even for a key that
fills a third of a file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqsync.operators.reconcile import new_records
from reqsync.plans.common import FEED_A_CTES, OPEN_STATUS, feed_a, known_a
from reqsync.session import shared_dir
from reqsync.sources.tables import read_table


def export_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct export days with their order number and the previous day.

    One row per calendar day of exports, so the global window is small.
    """
    days = read_table(spark, root, "feed_a").select("export_date").distinct()
    w = Window.orderBy("export_date")
    return days.select("export_date", F.row_number().over(w).alias("day_index"),
                       F.lag("export_date").over(w).alias("prev_date"))


def key_day_status(spark: SparkSession, root: str, col: str = "status") -> DataFrame:
    """A key's value of ``col`` on each day: the least text among its counted lines."""
    lines = feed_a(spark, root).where(F.col("key").isNotNull())
    return lines.groupBy("key", "export_date").agg(F.min(col).alias(col))


# ---------------------------------------------------------------- spells and lifecycle

def requisition_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Spells of unchanged status per requisition across consecutive export days."""
    ks = key_day_status(spark, root).join(F.broadcast(export_days(spark, root)), "export_date")
    w = Window.partitionBy("key").orderBy("day_index")
    prev_index = F.lag("day_index").over(w)
    prev_status = F.lag("status").over(w)
    breaks = (prev_index.isNull() | (prev_index != F.col("day_index") - 1)
              | ~F.col("status").eqNullSafe(prev_status))
    marked = ks.withColumn("_brk", breaks.cast("int"))
    spelled = marked.withColumn(
        "_spell", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (spelled.groupBy("key", "_spell")
            .agg(F.min("export_date").alias("valid_from"), F.max("export_date").alias("valid_to"),
                 F.min("status").alias("status"), F.count("*").alias("n_days"))
            .select(F.col("key").alias("req_id"), "valid_from", "valid_to", "status", "n_days"))


KEY_DAY_CTES = f"""{FEED_A_CTES},
ks AS (SELECT key, export_date, min(status) AS status, min(recruiter) AS recruiter FROM ca
  WHERE key IS NOT NULL GROUP BY key, export_date),
days AS (SELECT export_date, row_number() OVER (ORDER BY export_date) AS di,
  lag(export_date) OVER (ORDER BY export_date) AS prev_date
  FROM (SELECT DISTINCT export_date FROM feed_a))"""

REQUISITION_STATUS_HISTORY_SQL = f"""WITH {KEY_DAY_CTES},
j AS (SELECT ks.*, di, lag(di) OVER (PARTITION BY key ORDER BY di) AS pdi,
  lag(status) OVER (PARTITION BY key ORDER BY di) AS pst,
  row_number() OVER (PARTITION BY key ORDER BY di) AS rn FROM ks JOIN days USING (export_date)),
b AS (SELECT *, sum(CASE WHEN rn = 1 OR pdi <> di - 1 OR status IS DISTINCT FROM pst
  THEN 1 ELSE 0 END) OVER (PARTITION BY key ORDER BY di ROWS UNBOUNDED PRECEDING) AS sp FROM j)
SELECT key AS req_id, min(export_date) AS valid_from, max(export_date) AS valid_to,
  min(status) AS status, count(*) AS n_days FROM b GROUP BY key, sp"""


def requisition_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """One row per requisition: first and last day seen and open, days present, and the
    status it ended with."""
    ks = key_day_status(spark, root)
    is_open = F.col("status") == OPEN_STATUS
    return ks.groupBy(F.col("key").alias("req_id")).agg(
        F.min("export_date").alias("first_seen"), F.max("export_date").alias("last_seen"),
        F.min(F.when(is_open, F.col("export_date"))).alias("first_open"),
        F.max(F.when(is_open, F.col("export_date"))).alias("last_open"),
        F.count("*").alias("n_days"),
        F.max_by("status", "export_date").alias("final_status"))


REQUISITION_LIFECYCLE_SQL = f"""WITH {KEY_DAY_CTES},
g AS (SELECT key, min(export_date) AS first_seen, max(export_date) AS last_seen,
  min(export_date) FILTER (WHERE status = 'Open') AS first_open,
  max(export_date) FILTER (WHERE status = 'Open') AS last_open, count(*) AS n_days
  FROM ks GROUP BY key)
SELECT g.key AS req_id, first_seen, last_seen, first_open, last_open, n_days,
  ks.status AS final_status FROM g JOIN ks ON ks.key = g.key AND ks.export_date = g.last_seen"""


FILLED_STATUS = "Filled"


def time_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Requisitions that were open and later filled: the first open day, the first
    filled day after it, the days between, and the recruiter on the filled day.

    Statuses are each key's daily value (least text among the day's counted
    lines); one aggregation per key, so no key's days meet in one window.
    """
    ks = key_day_status(spark, root).join(
        feed_a(spark, root).where(F.col("key").isNotNull())
        .groupBy("key", "export_date").agg(F.min("recruiter").alias("recruiter")),
        ["key", "export_date"])
    opened = ks.groupBy("key").agg(
        F.min(F.when(F.col("status") == OPEN_STATUS, F.col("export_date"))).alias("first_open"))
    filled = (ks.where(F.col("status") == FILLED_STATUS).join(opened, "key")
              .where(F.col("export_date") > F.col("first_open"))
              .groupBy("key", "first_open")
              .agg(F.min(F.struct("export_date", "recruiter")).alias("_f")))
    return filled.select(
        F.col("key").alias("req_id"), "first_open", F.col("_f.export_date").alias("filled_on"),
        F.datediff(F.col("_f.export_date"), F.col("first_open")).alias("days_to_fill"),
        F.col("_f.recruiter").alias("recruiter"))


TIME_TO_FILL_SQL = f"""WITH {KEY_DAY_CTES},
o AS (SELECT key, min(export_date) AS first_open FROM ks WHERE status = 'Open' GROUP BY key),
f AS (SELECT ks.key, o.first_open,
  min({{'d': ks.export_date, 'r': ks.recruiter}}).r AS recruiter,
  min(ks.export_date) AS filled_on FROM ks JOIN o USING (key)
  WHERE ks.status = 'Filled' AND ks.export_date > o.first_open GROUP BY ks.key, o.first_open)
SELECT key AS req_id, first_open, filled_on,
  CAST(date_diff('day', first_open, filled_on) AS INTEGER) AS days_to_fill, recruiter FROM f"""


def recruiter_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per recruiter and month of first opening: feed A requisitions opened, how many
    were later filled, and their mean days to fill.

    A requisition counts for the recruiter named on its first open day (least
    text among that day's counted lines). Two small aggregations per key, then
    one per (recruiter, month).
    """
    ks = (feed_a(spark, root).where(F.col("key").isNotNull())
          .groupBy("key", "export_date")
          .agg(F.min("status").alias("status"), F.min("recruiter").alias("recruiter")))
    opened = (ks.where(F.col("status") == OPEN_STATUS).groupBy("key")
              .agg(F.min(F.struct("export_date", "recruiter")).alias("_o"))
              .select("key", F.col("_o.export_date").alias("first_open"),
                      F.col("_o.recruiter").alias("recruiter")))
    filled = time_to_fill(spark, root).select(F.col("req_id").alias("key"), "days_to_fill")
    per_key = opened.join(filled, "key", "left")
    return (per_key.groupBy("recruiter", F.date_trunc("month", "first_open").cast("date")
                            .alias("month"))
            .agg(F.count("*").alias("n_opened"),
                 F.count("days_to_fill").alias("n_filled"),
                 F.avg("days_to_fill").alias("avg_days_to_fill")))


RECRUITER_SCORECARD_SQL = f"""WITH {KEY_DAY_CTES},
op AS (SELECT key, min({{'d': export_date, 'r': recruiter}}) AS v FROM ks
  WHERE status = 'Open' GROUP BY key),
t AS (SELECT ks.key, CAST(date_diff('day', min(op.v.d), min(ks.export_date)) AS INTEGER)
  AS days_to_fill FROM ks JOIN op USING (key)
  WHERE ks.status = 'Filled' AND ks.export_date > op.v.d GROUP BY ks.key)
SELECT op.v.r AS recruiter, CAST(date_trunc('month', op.v.d) AS DATE) AS month,
  count(*) AS n_opened, count(t.days_to_fill) AS n_filled,
  avg(t.days_to_fill) AS avg_days_to_fill
FROM op LEFT JOIN t USING (key) GROUP BY 1, 2"""


def recruiter_reassignments(spark: SparkSession, root: str) -> DataFrame:
    """Requisitions handed to another recruiter since their previous appearance."""
    kr = key_day_status(spark, root, "recruiter")
    w = Window.partitionBy("key").orderBy("export_date")
    prev = kr.select("key", "export_date", "recruiter",
                     F.lag("recruiter").over(w).alias("old_recruiter"),
                     F.row_number().over(w).alias("_rn"))
    return (prev.where((F.col("_rn") > 1) & ~F.col("recruiter").eqNullSafe(F.col("old_recruiter")))
            .select(F.col("key").alias("req_id"), "export_date", "old_recruiter",
                    F.col("recruiter").alias("new_recruiter")))


RECRUITER_REASSIGNMENTS_SQL = f"""WITH {KEY_DAY_CTES},
j AS (SELECT key, export_date, recruiter,
  lag(recruiter) OVER (PARTITION BY key ORDER BY export_date) AS old_recruiter,
  row_number() OVER (PARTITION BY key ORDER BY export_date) AS rn FROM ks)
SELECT key AS req_id, export_date, old_recruiter, recruiter AS new_recruiter FROM j
WHERE rn > 1 AND recruiter IS DISTINCT FROM old_recruiter"""


# ---------------------------------------------------------------- change data

SNAPSHOT_FIELDS = ("status", "salary_range", "recruiter", "title")


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Requisitions added, removed or changed between consecutive export days.

    Each day's line tuples are compared with the previous day's, relabelled to
    the day they are compared against. One aggregation over (key, day, tuple)
    tells which side holds each distinct tuple (nulls compare equal, as in a
    set), a second one counts per (key, day): the key is added when the
    previous day has no tuple, removed when the day has none, and changed
    unless both sides hold the same tuples. No set is collected into one row
    and no tuple-level join is needed.
    """
    days = F.broadcast(export_days(spark, root).select("export_date", "prev_date"))
    tuples = (feed_a(spark, root).where(F.col("key").isNotNull())
              .select("key", "export_date", *SNAPSHOT_FIELDS))
    current = (tuples.join(days.where(F.col("prev_date").isNotNull()).select("export_date"),
                           "export_date", "left_semi")
               .withColumn("_cur", F.lit(1)).withColumn("_prev", F.lit(0)))
    previous = (tuples.withColumnRenamed("export_date", "prev_date")
                .join(days, "prev_date").drop("prev_date")
                .withColumn("_cur", F.lit(0)).withColumn("_prev", F.lit(1)))
    sides = (current.unionByName(previous)
             .groupBy("key", "export_date", *SNAPSHOT_FIELDS)
             .agg(F.max("_cur").alias("_cur"), F.max("_prev").alias("_prev")))
    per_key = sides.groupBy("key", "export_date").agg(
        F.sum("_cur").alias("n_cur"), F.sum("_prev").alias("n_prev"),
        F.sum(F.col("_cur") * F.col("_prev")).alias("n_both"))
    change = (F.when(F.col("n_prev") == 0, F.lit("added"))
              .when(F.col("n_cur") == 0, F.lit("removed"))
              .when((F.col("n_cur") != F.col("n_prev")) | (F.col("n_both") != F.col("n_cur")),
                    F.lit("changed")))
    return (per_key.select("export_date", F.col("key").alias("req_id"), change.alias("change"))
            .where(F.col("change").isNotNull()))


SNAPSHOT_CHANGES_SQL = f"""WITH {KEY_DAY_CTES},
t AS (SELECT DISTINCT key, export_date, status, salary_range, recruiter, title FROM ca
  WHERE key IS NOT NULL),
c AS (SELECT key, export_date, list_sort(list(row(status, salary_range, recruiter, title)))
  AS s FROM t GROUP BY key, export_date),
cur AS (SELECT c.* FROM c JOIN days USING (export_date) WHERE days.prev_date IS NOT NULL),
prv AS (SELECT c.key, days.export_date, c.s FROM c JOIN days ON days.prev_date = c.export_date)
SELECT coalesce(cur.export_date, prv.export_date) AS export_date,
  coalesce(cur.key, prv.key) AS req_id,
  CASE WHEN prv.key IS NULL THEN 'added' WHEN cur.key IS NULL THEN 'removed'
    ELSE 'changed' END AS change
FROM cur FULL JOIN prv ON cur.key = prv.key AND cur.export_date = prv.export_date
WHERE prv.key IS NULL OR cur.key IS NULL OR cur.s IS DISTINCT FROM prv.s"""


REPLAY_SCHEMA = "req_id bigint, n_lines bigint, batch_date date"


def resend_differences(spark: SparkSession, root: str) -> DataFrame:
    """Requisitions whose status differs between the first and the re-sent file of a day."""
    every = feed_a(spark, root, counted=False)
    lines = every.where(F.col("key").isNotNull())
    # A file counts even if none of its lines has a readable key.
    files = (every.groupBy("export_date")
             .agg(F.min(F.struct("loaded_at", "source_file")).alias("_f"),
                  F.max(F.struct("loaded_at", "source_file")).alias("_l"),
                  F.countDistinct("source_file").alias("_n"))
             .where(F.col("_n") > 1))
    # One row per export day that was re-sent: a bound of calendar days.
    files = F.broadcast(files.select("export_date", F.col("_f.source_file").alias("first_file"),
                                     F.col("_l.source_file").alias("last_file")))

    def statuses(which: str, name: str) -> DataFrame:
        picked = lines.join(files, (lines.export_date == files.export_date)
                            & (lines.source_file == files[which]), "left_semi")
        return picked.groupBy("export_date", "key").agg(F.min("status").alias(name))

    both = statuses("first_file", "old_status").join(
        statuses("last_file", "new_status"), ["export_date", "key"], "full")
    return (both.where(~F.col("old_status").eqNullSafe(F.col("new_status")))
            .select("export_date", F.col("key").alias("req_id"), "old_status", "new_status"))


RESEND_DIFFERENCES_SQL = f"""WITH {FEED_A_CTES},
fl AS (SELECT DISTINCT export_date, source_file, loaded_at FROM fa),
r AS (SELECT export_date,
  first(source_file ORDER BY loaded_at, source_file) AS ff,
  first(source_file ORDER BY loaded_at DESC, source_file DESC) AS lf
  FROM fl GROUP BY export_date HAVING count(DISTINCT source_file) > 1),
o AS (SELECT fa.export_date, key, min(status) AS st FROM fa JOIN r
  ON fa.export_date = r.export_date AND fa.source_file = r.ff WHERE key IS NOT NULL
  GROUP BY fa.export_date, key),
n AS (SELECT fa.export_date, key, min(status) AS st FROM fa JOIN r
  ON fa.export_date = r.export_date AND fa.source_file = r.lf WHERE key IS NOT NULL
  GROUP BY fa.export_date, key)
SELECT coalesce(o.export_date, n.export_date) AS export_date, coalesce(o.key, n.key) AS req_id,
  o.st AS old_status, n.st AS new_status
FROM o FULL JOIN n ON o.export_date = n.export_date AND o.key = n.key
WHERE o.st IS DISTINCT FROM n.st"""


# ---------------------------------------------------------------- replay with restarts

def replay_openings(spark: SparkSession, root: str, out_dir: str, days_per_step: int = 30,
                    max_steps: int | None = None) -> str:
    """Replay the daily run over all export days in order, restartable.

    Each step takes the next ``days_per_step`` export days after the last
    completed one. A key is new on its first open day unless the registry knew
    it at the start or an earlier day's batch holds it. The step overwrites the
    batch partitions of its days (``batch_date=...``) and then appends its last
    day to the progress table, so a stopped replay resumes after the last
    completed day and a half-written step is simply redone. ``max_steps`` stops
    early, as an interruption would. Returns the batches folder.
    """
    batches = f"{out_dir.rstrip('/')}/batches"
    progress = f"{out_dir.rstrip('/')}/progress"
    last_done = _last_completed_day(spark, progress)
    day_rows = read_table(spark, root, "feed_a").select("export_date").distinct()
    if last_done is not None:
        day_rows = day_rows.where(F.col("export_date") > F.lit(last_done))
    # One value per export day: the replay schedule itself.
    pending = sorted(r[0] for r in day_rows.collect())
    steps = [pending[i:i + days_per_step] for i in range(0, len(pending), days_per_step)]
    initial = known_a(spark, root)
    for n, chunk in enumerate(steps):
        if max_steps is not None and n >= max_steps:
            break
        known = initial
        if last_done is not None:
            done = (spark.read.schema(REPLAY_SCHEMA).parquet(batches)
                    .where(F.col("batch_date") <= F.lit(last_done)).select(F.col("req_id").alias("key")))
            known = known.unionByName(done)
        lines = feed_a(spark, root).where(
            F.col("export_date").between(F.lit(chunk[0]), F.lit(chunk[-1]))
            & (F.col("status") == OPEN_STATUS) & F.col("key").isNotNull())
        new = new_records(lines, known, "key")
        per_day = new.groupBy("key", "export_date").agg(F.count("*").alias("n_lines"))
        w = Window.partitionBy("key").orderBy("export_date")
        first = (per_day.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                 .select(F.col("key").alias("req_id"), "n_lines",
                         F.col("export_date").alias("batch_date")))
        (first.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("batch_date").parquet(batches))
        spark.createDataFrame([(chunk[-1],)], "last_day date").write.mode("append").parquet(progress)
        last_done = chunk[-1]
    return batches


def _last_completed_day(spark: SparkSession, progress: str):
    try:
        return spark.read.parquet(progress).agg(F.max("last_day")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def replay_openings_history(spark: SparkSession, root: str, out_dir: str | None = None,
                            days_per_step: int = 30) -> DataFrame:
    """Each requisition's batch date when feed A is replayed day by day, read back from
    the written batches."""
    out_dir = out_dir or f"{shared_dir(spark)}/replay-{uuid.uuid4().hex}"
    batches = replay_openings(spark, root, out_dir, days_per_step)
    return (spark.read.schema(REPLAY_SCHEMA).parquet(batches)
            .select("req_id", "batch_date", "n_lines"))


REPLAY_OPENINGS_HISTORY_SQL = f"""WITH {FEED_A_CTES},
o AS (SELECT key, export_date FROM ca WHERE status = 'Open' AND key IS NOT NULL
  AND key NOT IN (SELECT key FROM known_a)),
f AS (SELECT key, min(export_date) AS d FROM o GROUP BY key)
SELECT f.key AS req_id, f.d AS batch_date, count(*) AS n_lines FROM f
JOIN o ON o.key = f.key AND o.export_date = f.d GROUP BY f.key, f.d"""

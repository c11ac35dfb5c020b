"""Feed A: the daily requisition report.

Each export day has one file that counts (the newest arrival). The daily run
keeps its open lines whose key the registry lacks, derives the job name, the
salary midpoint and the location words, rejects lines it cannot map, warns on
salaries outside the expected range and writes a dated review batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.keys import digits_key
from reqsync.functions.numbers import range_midpoint
from reqsync.functions.text import joined, location_parts
from reqsync.operators.quality import batch_status, out_of_range
from reqsync.operators.reconcile import new_records
from reqsync.operators.rules import rename_by_rules
from reqsync.plans.common import (FEED_A_CTES, OPEN_STATUS, active_users, feed_a, known_a,
                                  salary_sql, whole_sql, with_known_flag, words_sql)
from reqsync.sources.tables import read_table

# Salary midpoints outside this range are flagged, never dropped.
SALARY_RANGE = (60000, 300000)
# Largest batch the review accepts; more is reported as over the cap.
MAX_BATCH_ROWS = 500


@dataclass(frozen=True)
class FeedAConfig:
    """Per-client constants written into every feed A batch row."""
    company: str | None = None
    account_manager: str | None = None
    agreement: str | None = None
    record_type: str | None = None
    coach: str | None = None
    flsa: str = "Exempt"
    excluded_ids: tuple[int, ...] = field(default_factory=tuple)
    salary_range: tuple[int, int] = SALARY_RANGE
    max_rows: int = MAX_BATCH_ROWS


def mapped_lines(lines: DataFrame) -> DataFrame:
    """Adds the derived batch fields and the first reason a line cannot be mapped."""
    area, state, n_words = location_parts(F.col("location"))
    return (lines
            .withColumn("salary_high", range_midpoint(F.col("salary_range")))
            .withColumn("regional_area", area)
            .withColumn("state", state)
            .withColumn("n_words", n_words)
            .withColumn("job_name", joined(" - ", F.col("title"), F.col("key").cast("string")))
            .withColumn("reject_reason",
                        F.when(F.col("key").isNull(), F.lit("bad_key"))
                        .when(F.col("salary_high").isNull(), F.lit("bad_salary"))
                        .when(F.col("n_words") < 2, F.lit("bad_location"))
                        .when(F.col("title").isNull() | (F.trim(F.col("title")) == ""),
                              F.lit("no_title"))))


def open_lines(spark: SparkSession, root: str) -> DataFrame:
    """Open lines of the counted files with the registry flag and mapping fields."""
    lines = feed_a(spark, root).where(F.col("status") == OPEN_STATUS)
    return mapped_lines(with_known_flag(lines, known_a(spark, root)))


# ---------------------------------------------------------------- new requisitions

def new_open_requisitions(spark: SparkSession, root: str) -> DataFrame:
    """For every export day, the open requisitions the registry lacks, with job name and
    salary midpoint; repeated lines stay repeated."""
    lines = feed_a(spark, root).where(F.col("status") == OPEN_STATUS)
    new = new_records(lines, known_a(spark, root), "key")
    return new.select(
        "export_date", F.col("key").alias("req_id"),
        joined(" - ", F.col("title"), F.col("key").cast("string")).alias("job_name"),
        range_midpoint(F.col("salary_range")).alias("salary_high"))


NEW_OPEN_REQUISITIONS_SQL = f"""WITH {FEED_A_CTES}
SELECT export_date, key AS req_id, title || ' - ' || CAST(key AS VARCHAR) AS job_name,
  {salary_sql('salary_range')} AS salary_high
FROM ca WHERE status = 'Open' AND key IS NOT NULL AND key NOT IN (SELECT key FROM known_a)"""


# ---------------------------------------------------------------- rejects, stages, digest

def rejects_log(spark: SparkSession, root: str) -> DataFrame:
    """Open lines the daily run cannot use, with the stage and reason; replaces aborts."""
    lines = open_lines(spark, root)
    rejected = lines.where(F.col("reject_reason").isNotNull()
                           & (F.col("key").isNull() | ~F.col("is_known")))
    return rejected.select(
        F.lit("A").alias("feed"), F.col("export_date").alias("run_date"), "req_id",
        F.when(F.col("key").isNull(), F.lit("diff")).otherwise(F.lit("map")).alias("stage"),
        F.col("reject_reason").alias("reason"))


REJECTS_LOG_SQL = f"""WITH {FEED_A_CTES},
m AS (SELECT *, {salary_sql('salary_range')} AS sh, len({words_sql('location')}) AS nw,
  key IN (SELECT key FROM known_a) AS kn FROM ca WHERE status = 'Open')
SELECT 'A' AS feed, export_date AS run_date, req_id,
  CASE WHEN key IS NULL THEN 'diff' ELSE 'map' END AS stage,
  CASE WHEN key IS NULL THEN 'bad_key' WHEN sh IS NULL THEN 'bad_salary'
    WHEN nw < 2 THEN 'bad_location' ELSE 'no_title' END AS reason
FROM m WHERE key IS NULL OR (NOT kn AND (sh IS NULL OR nw < 2 OR title IS NULL
  OR trim(title) = ''))"""


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per export day before and after each filter of the daily run."""
    lines = with_known_flag(feed_a(spark, root), known_a(spark, root))
    is_open = F.col("status") == OPEN_STATUS
    keyed = is_open & F.col("key").isNotNull()
    new = keyed & ~F.col("is_known")
    return lines.groupBy("export_date").agg(
        F.count("*").alias("n_read"),
        F.count_if(is_open).alias("n_open"),
        F.count_if(keyed).alias("n_keyed"),
        F.count_if(new).alias("n_new"),
        F.countDistinct(F.when(new, F.col("key"))).alias("n_distinct_new"))


STAGE_COUNTS_SQL = f"""WITH {FEED_A_CTES},
m AS (SELECT *, status = 'Open' AS op, key IN (SELECT key FROM known_a) AS kn FROM ca)
SELECT export_date, count(*) AS n_read,
  count(*) FILTER (WHERE op) AS n_open,
  count(*) FILTER (WHERE op AND key IS NOT NULL) AS n_keyed,
  count(*) FILTER (WHERE op AND key IS NOT NULL AND NOT kn) AS n_new,
  count(DISTINCT key) FILTER (WHERE op AND key IS NOT NULL AND NOT kn) AS n_distinct_new
FROM m GROUP BY export_date"""


def run_digest(spark: SparkSession, root: str, max_rows: int = MAX_BATCH_ROWS,
               salary_range: tuple[int, int] = SALARY_RANGE) -> DataFrame:
    """One outcome row per export day: batch size, rejects, salary warnings, repeated
    keys and a status; days with an empty batch are included."""
    lines = feed_a(spark, root)
    known = known_a(spark, root)
    opened = mapped_lines(with_known_flag(lines.where(F.col("status") == OPEN_STATUS), known))
    in_batch = F.col("reject_reason").isNull() & ~F.col("is_known")
    rejected = F.col("reject_reason").isNotNull() & (F.col("key").isNull() | ~F.col("is_known"))
    lo, hi = salary_range
    per_key = opened.groupBy("export_date", "key").agg(
        F.count_if(in_batch).alias("nb"),
        F.count_if(rejected).alias("nr"),
        F.count_if(in_batch & out_of_range(F.col("salary_high"), lo, hi)).alias("no"))
    per_day = per_key.groupBy("export_date").agg(
        F.sum("nb").alias("n_rows"), F.sum("nr").alias("n_rejected"),
        F.sum("no").alias("n_out_of_range"), F.count_if(F.col("nb") > 1).alias("n_duplicate_keys"))
    days = lines.select("export_date").distinct()
    out = days.join(per_day, "export_date", "left").fillna(
        0, ["n_rows", "n_rejected", "n_out_of_range", "n_duplicate_keys"])
    return out.select(
        F.lit("A").alias("feed"), F.col("export_date").alias("run_date"),
        batch_status(F.col("n_rows"), F.col("n_out_of_range") + F.col("n_duplicate_keys"),
                     max_rows).alias("status"),
        *[F.col(c).cast("bigint").alias(c)
          for c in ("n_rows", "n_rejected", "n_out_of_range", "n_duplicate_keys")])


RUN_DIGEST_SQL = f"""WITH {FEED_A_CTES},
m AS (SELECT *, {salary_sql('salary_range')} AS sh, len({words_sql('location')}) AS nw,
  coalesce(key IN (SELECT key FROM known_a), false) AS kn FROM ca WHERE status = 'Open'),
c AS (SELECT *, key IS NOT NULL AND NOT kn AND sh IS NOT NULL AND nw >= 2
  AND title IS NOT NULL AND trim(title) <> '' AS ib FROM m),
k AS (SELECT export_date, key, count(*) FILTER (WHERE ib) AS nb,
  count(*) FILTER (WHERE key IS NULL OR (NOT kn AND NOT ib)) AS nr,
  count(*) FILTER (WHERE ib AND (sh < 60000 OR sh > 300000)) AS no
  FROM c GROUP BY export_date, key),
d AS (SELECT export_date, sum(nb) AS n_rows, sum(nr) AS n_rejected, sum(no) AS n_out_of_range,
  count(*) FILTER (WHERE nb > 1) AS n_duplicate_keys FROM k GROUP BY export_date),
x AS (SELECT days.export_date, coalesce(n_rows, 0) AS n_rows,
  coalesce(n_rejected, 0) AS n_rejected, coalesce(n_out_of_range, 0) AS n_out_of_range,
  coalesce(n_duplicate_keys, 0) AS n_duplicate_keys
  FROM (SELECT DISTINCT export_date FROM feed_a) days LEFT JOIN d USING (export_date))
SELECT 'A' AS feed, export_date AS run_date,
  CASE WHEN n_rows = 0 THEN 'empty' WHEN n_rows > 500 THEN 'over_cap'
    WHEN n_out_of_range > 0 OR n_duplicate_keys > 0 THEN 'warning' ELSE 'ok' END AS status,
  CAST(n_rows AS BIGINT) AS n_rows, CAST(n_rejected AS BIGINT) AS n_rejected,
  CAST(n_out_of_range AS BIGINT) AS n_out_of_range,
  CAST(n_duplicate_keys AS BIGINT) AS n_duplicate_keys FROM x"""


# ---------------------------------------------------------------- the daily batch

BATCH_A_COLUMNS = ("company", "department_number", "req_id", "job_name", "owner", "contact",
                   "account_manager", "agreement", "regional_area", "state", "flsa",
                   "pay_grade", "salary_high", "hiring_manager", "record_type", "coach")


def latest_export_date(spark: SparkSession, root: str, table: str = "feed_a"):
    """The greatest export day of a feed: the default run date of a daily job."""
    return read_table(spark, root, table).agg(F.max("export_date")).first()[0]


def feed_a_runs(lines: DataFrame, known: DataFrame, cfg: FeedAConfig = FeedAConfig(),
                keep: Callable[[DataFrame], DataFrame] = lambda judged: judged,
                roster: DataFrame | None = None) -> dict[str, DataFrame]:
    """The feed A run over every export day in ``lines``, each day on its own.

    ``lines`` are keyed lines of the files that count, ``known`` the registry's
    keys. Returns the batch rows with ``run_date``, the rejects and the salary
    warnings, as lazy plans over the same judged lines, which ``keep`` can save
    so that they are computed once. With a ``roster`` (``part`` and ``name``)
    recruiters whose name contains a part are written under the other name.
    """
    lines = (lines.where(F.col("status") == OPEN_STATUS)
             .withColumn("run_date", F.col("export_date")))
    judged = keep(mapped_lines(lines.join(known.select("key"), "key", "left_anti")))
    mapped = judged.where(F.col("reject_reason").isNull())
    if roster is not None:
        mapped = rename_by_rules(mapped, "recruiter", roster)
    lo, hi = cfg.salary_range
    warnings = mapped.where(out_of_range(F.col("salary_high"), lo, hi))
    kept = mapped
    if cfg.excluded_ids:
        kept = kept.where(~F.col("key").isin(list(cfg.excluded_ids)))
    batch = kept.select(
        "run_date", F.lit(cfg.company).cast("string").alias("company"),
        F.col("region").alias("department_number"),
        F.col("key").alias("req_id"), "job_name",
        F.col("recruiter").alias("owner"), F.col("manager_comment").alias("contact"),
        F.lit(cfg.account_manager).cast("string").alias("account_manager"),
        F.lit(cfg.agreement).cast("string").alias("agreement"),
        "regional_area", "state", F.lit(cfg.flsa).alias("flsa"), "pay_grade", "salary_high",
        "hiring_manager", F.lit(cfg.record_type).cast("string").alias("record_type"),
        F.lit(cfg.coach).cast("string").alias("coach"))
    rejects = (judged.where(F.col("reject_reason").isNotNull())
               .select(F.lit("A").alias("feed"), "run_date", "req_id",
                       F.when(F.col("key").isNull(), F.lit("diff"))
                       .otherwise(F.lit("map")).alias("stage"),
                       F.col("reject_reason").alias("reason")))
    return {"batch": batch, "rejects": rejects, "warnings": warnings}


def feed_a_batch_parts(spark: SparkSession, root: str, run_date=None,
                       cfg: FeedAConfig = FeedAConfig()) -> dict[str, DataFrame]:
    """The day's batch, its rejects and the salary warnings, as lazy plans."""
    if run_date is None:
        run_date = latest_export_date(spark, root)
    lines = feed_a(spark, root).where(F.col("export_date") == F.lit(run_date))
    parts = feed_a_runs(lines, known_a(spark, root), cfg)
    return parts | {"batch": parts["batch"].drop("run_date")}


def openings_feed_a(spark: SparkSession, root: str, run_date=None,
                    cfg: FeedAConfig = FeedAConfig()) -> DataFrame:
    """The 16-column review batch of one export day (default: the latest)."""
    return feed_a_batch_parts(spark, root, run_date, cfg)["batch"]


def openings_feed_a_sql(run_date: str) -> str:
    return f"""WITH {FEED_A_CTES},
m AS (SELECT *, {salary_sql('salary_range')} AS sh, {words_sql('location')} AS w
  FROM ca WHERE status = 'Open' AND export_date = DATE '{run_date}' AND key IS NOT NULL
  AND key NOT IN (SELECT key FROM known_a))
SELECT CAST(NULL AS VARCHAR) AS company, region AS department_number, key AS req_id,
  title || ' - ' || CAST(key AS VARCHAR) AS job_name, recruiter AS owner,
  manager_comment AS contact, CAST(NULL AS VARCHAR) AS account_manager,
  CAST(NULL AS VARCHAR) AS agreement, w[1] AS regional_area,
  CASE WHEN w[2] = 'USA_REM' THEN 'REMOTE' ELSE w[2] END AS state, 'Exempt' AS flsa,
  pay_grade, sh AS salary_high, hiring_manager, CAST(NULL AS VARCHAR) AS record_type,
  CAST(NULL AS VARCHAR) AS coach
FROM m WHERE sh IS NOT NULL AND len(w) >= 2 AND title IS NOT NULL AND trim(title) <> ''"""


OPENINGS_FEED_A_SQL = openings_feed_a_sql("2026-06-30").replace(
    "DATE '2026-06-30'", "(SELECT max(export_date) FROM feed_a)")


# ---------------------------------------------------------------- salary reports

def _salaried_keys(spark: SparkSession, root: str, open_only: bool) -> DataFrame:
    lines = feed_a(spark, root).where(F.col("key").isNotNull())
    if open_only:
        lines = lines.where(F.col("status") == OPEN_STATUS)
    return (lines.withColumn("salary_high", range_midpoint(F.col("salary_range")))
            .where(F.col("salary_high").isNotNull()))


def salary_outliers(spark: SparkSession, root: str,
                    salary_range: tuple[int, int] = SALARY_RANGE) -> DataFrame:
    """Requisitions whose salary midpoint falls outside the expected range on any day."""
    lo, hi = salary_range
    flagged = _salaried_keys(spark, root, False).where(out_of_range(F.col("salary_high"), lo, hi))
    return flagged.groupBy(F.col("key").alias("req_id")).agg(
        F.min("export_date").alias("first_flagged"),
        F.min("salary_high").alias("min_salary"), F.max("salary_high").alias("max_salary"))


SALARY_OUTLIERS_SQL = f"""WITH {FEED_A_CTES},
s AS (SELECT export_date, key, {salary_sql('salary_range')} AS sh FROM ca WHERE key IS NOT NULL)
SELECT key AS req_id, min(export_date) AS first_flagged, min(sh) AS min_salary,
  max(sh) AS max_salary FROM s WHERE sh < 60000 OR sh > 300000 GROUP BY key"""


def salary_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Salary midpoint statistics of open requisitions per local pay grade."""
    tuples = _salaried_keys(spark, root, True).select("pay_grade", "key", "salary_high").distinct()
    return tuples.groupBy("pay_grade").agg(
        F.countDistinct("key").alias("n_requisitions"),
        F.min("salary_high").alias("min_salary"), F.avg("salary_high").alias("avg_salary"),
        F.max("salary_high").alias("max_salary"))


SALARY_BY_GRADE_SQL = f"""WITH {FEED_A_CTES},
t AS (SELECT DISTINCT pay_grade, key, {salary_sql('salary_range')} AS sh FROM ca
  WHERE key IS NOT NULL AND status = 'Open')
SELECT pay_grade, count(DISTINCT key) AS n_requisitions, min(sh) AS min_salary,
  avg(sh) AS avg_salary, max(sh) AS max_salary FROM t WHERE sh IS NOT NULL GROUP BY pay_grade"""


def approx_salary_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile salary midpoint per pay grade, from a
    mergeable quantile sketch (partial per task, merged per grade)."""
    # Lines without a readable key still carry a salary: they count as one value
    # per distinct (grade, salary).
    lines = feed_a(spark, root).where(F.col("status") == OPEN_STATUS)
    tuples = (lines.select("pay_grade", "key",
                           range_midpoint(F.col("salary_range")).alias("salary_high"))
              .where(F.col("salary_high").isNotNull()).distinct())
    q = F.percentile_approx("salary_high", [0.5, 0.9], accuracy)
    return (tuples.groupBy("pay_grade").agg(q.alias("_q"))
            .select("pay_grade", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


# ---------------------------------------------------------------- workloads

def recruiter_workload(spark: SparkSession, root: str) -> DataFrame:
    """Open requisitions per recruiter on each export day."""
    lines = feed_a(spark, root).where((F.col("status") == OPEN_STATUS)
                                      & F.col("key").isNotNull() & F.col("recruiter").isNotNull())
    return lines.groupBy("export_date", "recruiter").agg(F.countDistinct("key").alias("n_open"))


RECRUITER_WORKLOAD_SQL = f"""WITH {FEED_A_CTES}
SELECT export_date, recruiter, count(DISTINCT key) AS n_open FROM ca
WHERE status = 'Open' AND key IS NOT NULL AND recruiter IS NOT NULL
GROUP BY export_date, recruiter"""


def coach_workload(spark: SparkSession, root: str) -> DataFrame:
    """Open requisitions per coach on each export day; recruiters resolve to the active
    user with the lowest id of the same name, ignoring case and outer spaces."""
    coaches = (active_users(spark, root).groupBy("name_key")
               .agg(F.min_by("coach", "user_id").alias("coach")))
    lines = (feed_a(spark, root)
             .where((F.col("status") == OPEN_STATUS) & F.col("key").isNotNull())
             .withColumn("name_key", F.lower(F.trim(F.col("recruiter")))))
    resolved = lines.join(coaches, "name_key", "left")
    return resolved.groupBy("export_date", "coach").agg(F.countDistinct("key").alias("n_open"))


COACH_WORKLOAD_SQL = f"""WITH {FEED_A_CTES},
u AS (SELECT lower(trim(name)) AS nk, coach, row_number() OVER (
  PARTITION BY lower(trim(name)) ORDER BY user_id) AS rn FROM users WHERE is_active),
c AS (SELECT nk, coach FROM u WHERE rn = 1)
SELECT export_date, c.coach, count(DISTINCT key) AS n_open FROM ca
LEFT JOIN c ON lower(trim(ca.recruiter)) = c.nk
WHERE status = 'Open' AND key IS NOT NULL GROUP BY export_date, c.coach"""


def managers_without_contact(spark: SparkSession, root: str) -> DataFrame:
    """Hiring managers of open requisitions with no registry contact of the same name."""
    contacts = (read_table(spark, root, "contacts")
                .select(F.lower(F.trim(F.col("name"))).alias("name_key")))
    lines = (feed_a(spark, root)
             .where((F.col("status") == OPEN_STATUS) & F.col("key").isNotNull()
                    & F.col("hiring_manager").isNotNull())
             .withColumn("name_key", F.lower(F.trim(F.col("hiring_manager")))))
    missing = lines.join(contacts, "name_key", "left_anti")
    return (missing.groupBy(F.trim(F.col("hiring_manager")).alias("hiring_manager"))
            .agg(F.countDistinct("key").alias("n_requisitions")))


MANAGERS_WITHOUT_CONTACT_SQL = f"""WITH {FEED_A_CTES}
SELECT trim(hiring_manager) AS hiring_manager, count(DISTINCT key) AS n_requisitions FROM ca
WHERE status = 'Open' AND key IS NOT NULL AND hiring_manager IS NOT NULL
  AND lower(trim(hiring_manager)) NOT IN (SELECT lower(trim(name)) FROM contacts
    WHERE name IS NOT NULL)
GROUP BY trim(hiring_manager)"""


def location_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every location with the region and state words the batch derives from it."""
    lines = feed_a(spark, root, counted=False).where(
        F.col("key").isNotNull() & F.col("location").isNotNull())
    per_location = lines.groupBy("location").agg(F.countDistinct("key").alias("n_requisitions"))
    area, state, n_words = location_parts(F.col("location"))
    return per_location.select("location", area.alias("regional_area"), state.alias("state"),
                               n_words.cast("int").alias("n_words"), "n_requisitions")


LOCATION_DIRECTORY_SQL = f"""WITH {FEED_A_CTES},
l AS (SELECT location, count(DISTINCT key) AS n FROM fa
  WHERE key IS NOT NULL AND location IS NOT NULL GROUP BY location)
SELECT location, {words_sql('location')}[1] AS regional_area,
  CASE WHEN {words_sql('location')}[2] = 'USA_REM' THEN 'REMOTE'
    ELSE {words_sql('location')}[2] END AS state,
  CAST(len({words_sql('location')}) AS INTEGER) AS n_words, n AS n_requisitions FROM l"""


def duplicate_keys_audit(spark: SparkSession, root: str) -> DataFrame:
    """Requisitions listed on more than one line of the same file, with how many of
    those lines differ; every file counts."""
    lines = feed_a(spark, root, counted=False).where(F.col("key").isNotNull())
    raw = [c for c in lines.columns if c != "key"]
    variants = (lines.groupBy("source_file", "key", *[c for c in raw if c != "source_file"])
                .agg(F.count("*").alias("_n")))
    return (variants.groupBy("source_file", F.col("key").alias("req_id"))
            .agg(F.sum("_n").alias("n_lines"), F.count("*").alias("n_variants"))
            .where(F.col("n_lines") > 1))


DUPLICATE_KEYS_AUDIT_SQL = f"""WITH {FEED_A_CTES},
v AS (SELECT source_file, key, count(*) AS n FROM fa WHERE key IS NOT NULL
  GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT source_file, key AS req_id, sum(n)::BIGINT AS n_lines, count(*) AS n_variants FROM v
GROUP BY source_file, key HAVING sum(n) > 1""".replace(
    "GROUP BY ALL_COLUMNS_PLACEHOLDER",
    "GROUP BY source_file, key, export_date, loaded_at, req_id, title, region, location, "
    "pay_grade, salary_range, hiring_manager, manager_comment, recruiter, status")


# ---------------------------------------------------------------- registry comparisons

def key_presence(spark: SparkSession, root: str) -> DataFrame:
    """For every feed A key, whether the export, the registry and the reviewed batches
    hold it."""
    from reqsync.functions.keys import whole_number_key
    from reqsync.operators.reconcile import key_presence as presence
    feed_keys = feed_a(spark, root, counted=False).select("key")
    review = (read_table(spark, root, "review_rows").where(F.col("feed") == "A")
              .select(whole_number_key(F.col("req_id")).alias("key")))
    out = presence({"in_feed": feed_keys, "in_registry": known_a(spark, root),
                    "in_review": review}, "key")
    return out.select(F.col("key").alias("req_id"), "in_feed", "in_registry", "in_review")


KEY_PRESENCE_SQL = f"""WITH {FEED_A_CTES},
f AS (SELECT DISTINCT key FROM fa WHERE key IS NOT NULL),
r AS (SELECT DISTINCT {whole_sql('req_id')} AS key FROM review_rows WHERE feed = 'A'),
a AS (SELECT key FROM f UNION SELECT key FROM known_a UNION SELECT key FROM r)
SELECT key AS req_id, key IN (SELECT key FROM f) AS in_feed,
  key IN (SELECT key FROM known_a) AS in_registry,
  coalesce(key IN (SELECT key FROM r WHERE key IS NOT NULL), false) AS in_review
FROM a WHERE key IS NOT NULL"""


def open_backlog_unloaded(spark: SparkSession, root: str, min_days: int = 14) -> DataFrame:
    """Requisitions open in the latest export that the registry still lacks after
    ``min_days`` days since they were first seen open."""
    lines = feed_a(spark, root).where((F.col("status") == OPEN_STATUS) & F.col("key").isNotNull())
    new = new_records(lines, known_a(spark, root), "key")
    last_day = feed_a(spark, root, counted=False).agg(F.max("export_date").alias("_last"))
    per_key = new.groupBy("key").agg(F.min("export_date").alias("first_open"),
                                     F.max("export_date").alias("last_open"))
    # One-row table of the latest day; a broadcast equi-join keeps the plan lazy.
    joined_last = per_key.join(F.broadcast(last_day), F.col("last_open") == F.col("_last"))
    return (joined_last
            .select(F.col("key").alias("req_id"), "first_open",
                    F.datediff(F.col("_last"), F.col("first_open")).alias("days_waiting"))
            .where(F.col("days_waiting") >= min_days))


OPEN_BACKLOG_UNLOADED_SQL = f"""WITH {FEED_A_CTES},
n AS (SELECT key, min(export_date) AS first_open, max(export_date) AS last_open FROM ca
  WHERE status = 'Open' AND key IS NOT NULL AND key NOT IN (SELECT key FROM known_a)
  GROUP BY key)
SELECT key AS req_id, first_open,
  CAST(date_diff('day', first_open, last_open) AS INTEGER) AS days_waiting FROM n
WHERE last_open = (SELECT max(export_date) FROM feed_a)
  AND date_diff('day', first_open, last_open) >= 14"""


def _first_open_days(spark: SparkSession, root: str) -> DataFrame:
    lines = feed_a(spark, root).where((F.col("status") == OPEN_STATUS) & F.col("key").isNotNull())
    return lines.groupBy("key").agg(F.min("export_date").alias("export_date"))


def registry_load_lag(spark: SparkSession, root: str) -> DataFrame:
    """How long feed A requisitions waited between first appearing open and being
    loaded: per registry job of feed A whose key was ever open in an export, the
    first open day, the load day and the days between (negative when the job
    was loaded before the export showed it open)."""
    jobs = (read_table(spark, root, "known_jobs").where(F.col("feed") == "A")
            .select("job_id", digits_key(F.col("req_key")).alias("key"),
                    F.to_date(F.col("loaded_at")).alias("loaded_on"))
            .where(F.col("key").isNotNull()))
    first = _first_open_days(spark, root).withColumnRenamed("export_date", "first_open")
    out = jobs.join(first, "key")
    return out.select("job_id", F.col("key").alias("req_id"), "first_open", "loaded_on",
                      F.datediff(F.col("loaded_on"), F.col("first_open")).alias("lag_days"))


REGISTRY_LOAD_LAG_SQL = f"""WITH {FEED_A_CTES},
fo AS (SELECT key, min(export_date) AS first_open FROM ca
  WHERE status = 'Open' AND key IS NOT NULL GROUP BY key),
j AS (SELECT job_id, TRY_CAST(req_key AS BIGINT) AS key, CAST(loaded_at AS DATE) AS loaded_on
  FROM known_jobs WHERE feed = 'A' AND regexp_full_match(req_key, '[0-9]+'))
SELECT j.job_id, j.key AS req_id, fo.first_open, j.loaded_on,
  CAST(date_diff('day', fo.first_open, j.loaded_on) AS INTEGER) AS lag_days
FROM j JOIN fo USING (key)"""


def daily_new_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requisitions first seen open on each export day, and how many the registry lacks."""
    first = with_known_flag(_first_open_days(spark, root), known_a(spark, root))
    per_day = first.groupBy("export_date").agg(
        F.count("*").alias("n_first_open"), F.count_if(~F.col("is_known")).alias("n_unknown"))
    days = read_table(spark, root, "feed_a").select("export_date").distinct()
    return days.join(per_day, "export_date", "left").fillna(0, ["n_first_open", "n_unknown"])


DAILY_NEW_COUNTS_SQL = f"""WITH {FEED_A_CTES},
f AS (SELECT key, min(export_date) AS d FROM ca WHERE status = 'Open' AND key IS NOT NULL
  GROUP BY key),
p AS (SELECT d, count(*) AS n1, count(*) FILTER (WHERE key NOT IN (SELECT key FROM known_a))
  AS n2 FROM f GROUP BY d)
SELECT days.export_date, coalesce(n1, 0) AS n_first_open, coalesce(n2, 0) AS n_unknown
FROM (SELECT DISTINCT export_date FROM feed_a) days LEFT JOIN p ON p.d = days.export_date"""


def rolling_new_openings(spark: SparkSession, root: str, window_days: int = 5) -> DataFrame:
    """Rolling total of newly opened requisitions over the last ``window_days`` export days."""
    from pyspark.sql import Window
    per_day = (_first_open_days(spark, root).groupBy("export_date")
               .agg(F.count("*").alias("n_first_open")))
    days = read_table(spark, root, "feed_a").select("export_date").distinct()
    daily = days.join(per_day, "export_date", "left").fillna(0, ["n_first_open"])
    # One row per export day: the window over all days stays small.
    w = Window.orderBy("export_date").rowsBetween(-(window_days - 1), 0)
    return daily.select("export_date", "n_first_open",
                        F.sum("n_first_open").over(w).cast("bigint").alias("n_new_5"),
                        F.count("*").over(w).cast("int").alias("n_days_in_window"))


ROLLING_NEW_OPENINGS_SQL = f"""WITH {FEED_A_CTES},
f AS (SELECT key, min(export_date) AS d FROM ca WHERE status = 'Open' AND key IS NOT NULL
  GROUP BY key),
p AS (SELECT d, count(*) AS n FROM f GROUP BY d),
x AS (SELECT days.export_date, coalesce(n, 0) AS n_first_open
  FROM (SELECT DISTINCT export_date FROM feed_a) days LEFT JOIN p ON p.d = days.export_date)
SELECT export_date, n_first_open,
  CAST(sum(n_first_open) OVER w AS BIGINT) AS n_new_5,
  CAST(count(*) OVER w AS INTEGER) AS n_days_in_window
FROM x WINDOW w AS (ORDER BY export_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

"""Evening loads: pick the reviewed batch, resolve names to ids and append job records
without creating duplicates.

Inserting row by row without checking for existing jobs would make a rerun
insert everything again. Here a load is a set of joins: the
batch is keyed, rows the registry or an earlier load already holds are
rejected, names are resolved once per distinct value, created contacts are
written before jobs, and the jobs are appended only after the new rows are
materialised, so a second run of the same day appends nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.dates import MISSING_START_DATE, normalise_date, stamp_date
from reqsync.functions.keys import nonempty_key, whole_number_key
from reqsync.functions.numbers import to_whole
from reqsync.functions.text import name_match_key
from reqsync.operators import resolve
from reqsync.operators.repeats import one_per_key
from reqsync.plans.common import known_c, known_whole, whole_sql
from reqsync.session import shared_dir
from reqsync.sources import files
from reqsync.sources.tables import SCHEMAS, read_table

REVIEW_SCHEMA = SCHEMAS["review_rows"]
CONTACT_SCHEMA = SCHEMAS["contacts"]


@dataclass(frozen=True)
class LoadConfig:
    """Registry constants and defaults of a feed's load."""
    feed: str
    record_type_ids: dict = field(default_factory=dict)
    default_flsa: str = "Non-Exempt"
    default_project: str = " "
    missing_start_date: str = MISSING_START_DATE


def latest_run_date(spark: SparkSession, root: str, feed: str):
    """The latest reviewed day of a feed: the default date of its load."""
    return (read_table(spark, root, "review_rows").where(F.col("feed") == feed)
            .agg(F.max("run_date")).first()[0])


# ---------------------------------------------------------------- batch files

def select_review_batch(spark: SparkSession, root: str, feed: str = "A",
                        as_of=None) -> DataFrame:
    """Rows of a feed's reviewed batch whose file name is stamped with ``as_of``
    (default: the feed's latest stamp)."""
    rows = read_table(spark, root, "review_rows")
    if as_of is None:
        as_of = (rows.where(F.col("feed") == feed)
                 .agg(F.max(stamp_date(F.col("source_file")))).first()[0])
    return files.select_batch(rows, feed, as_of)


SELECT_REVIEW_BATCH_SQL = r"""WITH s AS (SELECT *, CAST(try_strptime(
  regexp_extract(source_file, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), '%Y%m%d') AS DATE) AS d
  FROM review_rows WHERE feed = 'A')
SELECT * EXCLUDE (d) FROM s WHERE d = (SELECT max(d) FROM s)"""


def write_review_batch(spark: SparkSession, root: str, feed: str = "A", run_date=None,
                       table: str | None = None) -> DataFrame:
    """Write a feed's batch for one day over its partition and read the partition back."""
    if run_date is None:
        run_date = latest_run_date(spark, root, feed)
    table = table or f"{shared_dir(spark)}/review-{uuid.uuid4().hex}"
    rows = read_table(spark, root, "review_rows")
    batch = rows.where((F.col("feed") == feed) & (F.col("run_date") == F.lit(run_date)))
    files.write_batch(batch, table, feed, run_date)
    back = files.read_partitioned(spark, table, REVIEW_SCHEMA)
    return (back.where((F.col("feed") == feed) & (F.col("run_date") == F.lit(run_date)))
            .select(*REVIEW_SCHEMA.fieldNames()))


WRITE_REVIEW_BATCH_SQL = """SELECT * FROM review_rows WHERE feed = 'A'
  AND run_date = (SELECT max(run_date) FROM review_rows WHERE feed = 'A')"""


# ---------------------------------------------------------------- idempotent append

def review_key() -> Column:
    """Requisition key of a reviewed row: whole numbers in plain digits for A and B,
    the trimmed id for C; null when unusable."""
    return (F.when(F.col("feed").isin("A", "B"), whole_number_key(F.col("req_id")).cast("string"))
            .when(F.col("feed") == "C", nonempty_key(F.col("req_id"))))


def known_review_keys(spark: SparkSession, root: str) -> DataFrame:
    """Registry keys of all feeds in the form ``review_key`` produces."""
    a = known_whole(spark, root, "A").select(F.lit("A").alias("feed"),
                                             F.col("key").cast("string").alias("req_key"))
    b = known_whole(spark, root, "B").select(F.lit("B").alias("feed"),
                                             F.col("key").cast("string").alias("req_key"))
    c = known_c(spark, root).select(F.lit("C").alias("feed"), F.col("key").alias("req_key"))
    return a.unionByName(b).unionByName(c)


def replace_rejects(rejects: DataFrame, table: str) -> None:
    """Write a run's rejects in place of those that an earlier attempt of the run left."""
    (rejects.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("feed", "run_date").parquet(table))


def append_jobs(spark: SparkSession, root: str, run_date, jobs_table: str,
                staging: str, rejects_table: str) -> dict[str, DataFrame]:
    """Append the day's reviewed rows of all feeds to ``jobs_table``.

    Rows without a usable key, keys the registry or the table already holds, and
    repeats of a key are rejected with a reason and appended to ``rejects_table``
    before the jobs table changes. Returns the appended rows and the rejects.
    """
    rows = (read_table(spark, root, "review_rows").where(F.col("run_date") == F.lit(run_date))
            .withColumn("req_key", review_key()))
    known = known_review_keys(spark, root)
    jobs_schema = "feed string, req_key string, run_date date, job_name string"
    existing = files._read_or_none(spark, jobs_table, spark.createDataFrame([], jobs_schema).schema)
    if existing is not None:
        # What this day's run added before is judged anew, so a rerun gives the same rejects.
        known = known.unionByName(existing.where(F.col("run_date") != F.lit(run_date))
                                  .select("feed", "req_key"))
    known = known.distinct().withColumn("_known", F.lit(True))
    flagged = rows.join(known, ["feed", "req_key"], "left")
    reason = (F.when(F.col("req_key").isNull(), F.lit("bad_key"))
              .when(F.col("_known"), F.lit("already_loaded")))
    flagged = flagged.withColumn("reason", reason)
    valid = flagged.where(F.col("reason").isNull()).select("feed", "req_key", "run_date", "job_name", "req_id")
    kept, repeats = one_per_key(valid, ["feed", "req_key"], first=("job_name",))
    kept = kept.drop("req_id")
    rejects = (flagged.where(F.col("reason").isNotNull()).select("feed", "run_date", "req_id", "reason")
               .unionByName(repeats.select("feed", "run_date", "req_id", F.lit("duplicate_key").alias("reason")))
               .select("feed", "run_date", "req_id", F.lit("append").alias("stage"), "reason"))
    rejects.write.parquet(f"{staging}-rejects")
    rejects = spark.read.parquet(f"{staging}-rejects")
    replace_rejects(rejects, rejects_table)
    appended = files.append_new(spark, kept, jobs_table, ["feed", "req_key"], staging)
    return {"appended": appended, "rejects": rejects}


def append_jobs_idempotent(spark: SparkSession, root: str, run_date=None,
                           out_dir: str | None = None) -> DataFrame:
    """The rows a day's append adds to the jobs table (default: the latest reviewed day)."""
    if run_date is None:
        run_date = read_table(spark, root, "review_rows").agg(F.max("run_date")).first()[0]
    out_dir = out_dir or f"{shared_dir(spark)}/append-{uuid.uuid4().hex}"
    result = append_jobs(spark, root, run_date, f"{out_dir}/jobs",
                         f"{out_dir}/staging-{uuid.uuid4().hex}", f"{out_dir}/rejects")
    return result["appended"]


APPEND_JOBS_IDEMPOTENT_SQL = f"""WITH r AS (SELECT *, CASE
  WHEN feed IN ('A', 'B') THEN CAST({whole_sql('req_id')} AS VARCHAR)
  WHEN feed = 'C' AND length(trim(req_id)) > 0 THEN trim(req_id) END AS req_key
  FROM review_rows WHERE run_date = (SELECT max(run_date) FROM review_rows)),
k AS (SELECT feed, CAST({whole_sql('req_key')} AS VARCHAR) AS req_key FROM known_jobs
  WHERE feed IN ('A', 'B')
  UNION SELECT 'C', CASE WHEN length(trim(req_key)) > 4 AND NOT contains(trim(req_key), 'R')
    THEN 'JR_' || trim(req_key) ELSE trim(req_key) END FROM known_jobs WHERE feed = 'C')
SELECT feed, req_key, run_date, min(job_name) AS job_name FROM r
WHERE req_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k WHERE k.feed = r.feed
  AND k.req_key = r.req_key) GROUP BY feed, req_key, run_date"""


# ---------------------------------------------------------------- the evening load

def _pick_one(rows: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """One row per key, the least by its columns; a partial aggregation, no window."""
    picked = rows.groupBy(*keys).agg(F.min(F.struct(*cols)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def _resolve_owner_ids(names: DataFrame, users: DataFrame, col: str, feed: str) -> DataFrame:
    probe = names.select(col).where(F.col(col).isNotNull()).distinct()
    probe = probe.withColumn("_fallback", resolve.owner_fallback(F.col(col), F.lit(feed)))
    return resolve.resolve_user(probe, users, col).select(col, F.col("user_id").alias(f"{col}_id"))


def judge_rows(rows: DataFrame, known: DataFrame, feed: str, cfg: LoadConfig,
               by: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide what the load does with each reviewed row.

    ``rows`` carry ``key``; ``known`` holds the keys already loaded. Every row
    gets a ``reason`` (null when it may load): no readable key, already loaded,
    unreadable salary and, for feed B, unreadable start date. Exact repeats
    count once; of differing valid rows sharing a key (within ``by``, such as
    the run date) the least is chosen and the others are rejected as
    ``duplicate_key``. Returns (judged rows, chosen rows, rejected repeats).
    """
    known = known.select("key").distinct().withColumn("_known", F.lit(True))
    rows = rows.join(known, "key", "left")
    rows = (rows.withColumn("salary_whole", to_whole(F.col("salary_high")))
            .withColumn("salary_low_whole", to_whole(F.col("salary_low"))))
    reason = (F.when(F.col("key").isNull(), F.lit("bad_key"))
              .when(F.col("_known"), F.lit("already_loaded"))
              .when(F.col("salary_whole").isNull(), F.lit("bad_salary")))
    if feed == "B":
        rows = rows.withColumn("start_date", normalise_date(F.col("budgeted_start"),
                                                            missing=cfg.missing_start_date))
        reason = reason.when(F.col("start_date").isNull(), F.lit("bad_start_date"))
    rows = rows.withColumn("reason", reason)
    valid = rows.where(F.col("reason").isNull())
    keys = [*by, "key"]
    body = [c for c in valid.columns if c not in (*keys, "_known", "reason")]
    chosen = _pick_one(valid, keys, body)
    repeats = valid.join(chosen.select(*keys, *[F.col(c).alias(f"_k_{c}") for c in body]), keys)
    same = None
    for c in body:
        cond = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        same = cond if same is None else same & cond
    repeats = repeats.where(~same).withColumn("reason", F.lit("duplicate_key"))
    return rows, chosen, repeats.select(*rows.columns)


def load_batch(spark: SparkSession, root: str, feed: str, run_date, out_dir: str,
               cfg: LoadConfig | None = None) -> dict:
    """Load one feed's reviewed batch for ``run_date`` into ``out_dir``.

    Writes, in order: created contacts (``contacts``), the job records
    (``jobs_<feed>``, appended only for keys not loaded before) and the rejects
    (``rejects``, partitioned by feed and run date). Returns the loaded rows and
    the counts of loaded and failed rows.
    """
    cfg = cfg or LoadConfig(feed)
    out_dir = out_dir.rstrip("/")
    rows = (read_table(spark, root, "review_rows")
            .where((F.col("feed") == feed) & (F.col("run_date") == F.lit(run_date)))
            .distinct())
    if feed == "C":
        rows = rows.withColumn("key", nonempty_key(F.col("req_id")))
        known = known_c(spark, root)
    else:
        rows = rows.withColumn("key", whole_number_key(F.col("req_id")))
        known = known_whole(spark, root, feed)
    jobs_table = f"{out_dir}/jobs_{feed}"
    key_type = "string" if feed == "C" else "bigint"
    loaded_before = files._read_or_none(
        spark, jobs_table, spark.createDataFrame([], f"req_id {key_type}").schema)
    own_keys = files.partition_path(f"{out_dir}/loaded_keys", feed=feed, run_date=run_date)
    own = files._read_or_none(spark, own_keys, spark.createDataFrame([], f"req_id {key_type}").schema)
    if loaded_before is not None:
        # What this run added before is judged anew, so a rerun gives the same rejects.
        before = loaded_before if own is None else loaded_before.join(own, "req_id", "left_anti")
        known = known.unionByName(before.select(F.col("req_id").alias("key")))
    rows, chosen, repeats = judge_rows(rows, known, feed, cfg)

    users = read_table(spark, root, "users")
    contacts = read_table(spark, root, "contacts")
    created_table = f"{out_dir}/contacts"
    created_before = files._read_or_none(spark, created_table, CONTACT_SCHEMA)
    if created_before is not None:
        contacts = contacts.unionByName(created_before)
    owners = _resolve_owner_ids(chosen, users, "owner", feed)
    resolved, created = resolve.get_or_create_contacts(chosen, contacts, "contact")
    # Created contacts go to the contacts table before any job refers to them.
    created.write.mode("append").parquet(created_table)
    contact_ids = resolved.select("contact", "contact_id")
    jobs = chosen.join(owners, "owner", "left").join(contact_ids, "contact", "left")
    if feed == "B":
        coaches = _resolve_owner_ids(chosen, users, "coach", "A")
        jobs = jobs.join(coaches, "coach", "left")
    payload = job_payload(jobs, feed, cfg)
    rejects = (rows.where(F.col("reason").isNotNull())
               .unionByName(repeats)
               .select("feed", "run_date", "req_id", F.lit("load").alias("stage"), "reason"))
    # Rejects are materialised before the jobs table changes, since they are
    # judged against it.
    run_rejects = f"{out_dir}/rejects-run-{uuid.uuid4().hex}"
    rejects.write.parquet(run_rejects)
    rejects = spark.read.parquet(run_rejects)
    n_failed = rejects.count()
    replace_rejects(rejects, f"{out_dir}/rejects")
    if own is None:
        payload.select("req_id").write.parquet(own_keys)
    appended = files.append_new(spark, payload, jobs_table, ["req_id"],
                                f"{out_dir}/staging-{feed}-{uuid.uuid4().hex}")
    return {"loaded": appended, "n_loaded": appended.count(), "n_failed": n_failed}


# Reasons a reviewed row is not loaded, in the order they are decided.
LOAD_REASONS = ("bad_key", "already_loaded", "bad_salary", "bad_start_date", "duplicate_key")


def _feed_rows(spark: SparkSession, root: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """A feed's reviewed rows with their load key, and the registry's keys of that feed."""
    rows = read_table(spark, root, "review_rows").where(F.col("feed") == feed).distinct()
    if feed == "C":
        return rows.withColumn("key", nonempty_key(F.col("req_id"))), known_c(spark, root)
    return (rows.withColumn("key", whole_number_key(F.col("req_id"))),
            known_whole(spark, root, feed))


def load_preview(spark: SparkSession, root: str) -> DataFrame:
    """What the evening load would do with every reviewed day of every feed, before it runs.

    Each day is judged against the registry as exported, as if it were loaded
    alone: rows, rows per reject reason, requisitions that would be loaded and
    those whose owner resolves to no user. Nothing is written.
    """
    users = read_table(spark, root, "users")
    parts = []
    for feed in ("A", "B", "C"):
        rows, known = _feed_rows(spark, root, feed)
        judged, chosen, repeats = judge_rows(rows, known, feed, LoadConfig(feed), by=("run_date",))
        rejected = judged.where(F.col("reason").isNotNull()).unionByName(repeats)
        reasons = rejected.groupBy("run_date").agg(
            *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in LOAD_REASONS])
        owners = _resolve_owner_ids(chosen, users, "owner", feed)
        loads = (chosen.join(owners, "owner", "left").groupBy("run_date")
                 .agg(F.count("*").alias("n_to_load"),
                      F.count_if(F.col("owner_id").isNull()).alias("n_owner_unresolved")))
        days = judged.groupBy("run_date").agg(F.count("*").alias("n_rows"))
        part = (days.join(reasons, "run_date", "left").join(loads, "run_date", "left")
                .withColumn("feed", F.lit(feed)))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counts = ["n_rows", *[f"n_{r}" for r in LOAD_REASONS], "n_to_load", "n_owner_unresolved"]
    return out.select("feed", "run_date",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def load_replay_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and reviewed day, what the evening loads would have done had every
    day been loaded in order: rows, rejects by reason, jobs loaded and contacts
    created.

    One set-based plan instead of a loop over days. A key is loaded on the first
    day it has a row that passes the row rules; its rows on later days count as
    already loaded, and differing valid rows of that first day as duplicate
    keys. A missing contact is created on the first day a loaded row needs it.
    Nothing is written.
    """
    contacts = read_table(spark, root, "contacts")
    ckeys = contacts.select(name_match_key(F.col("name")).alias("_k")).distinct()
    parts = []
    for feed in ("A", "B", "C"):
        cfg = LoadConfig(feed)
        rows, known = _feed_rows(spark, root, feed)
        judged, chosen, repeats = judge_rows(rows, known, feed, cfg, by=("run_date",))
        first_day = chosen.groupBy("key").agg(F.min("run_date").alias("_first"))
        later = (F.col("key").isNotNull() & F.col("_first").isNotNull()
                 & (F.col("run_date") > F.col("_first")))
        judged = judged.join(first_day, "key", "left")
        reason = (F.when(F.col("reason").isin("bad_key", "already_loaded"), F.col("reason"))
                  .when(later, F.lit("already_loaded")).otherwise(F.col("reason")))
        judged = judged.withColumn("reason", reason)
        loaded = chosen.join(first_day, "key").where(F.col("run_date") == F.col("_first"))
        dup = (repeats.join(first_day, "key").where(F.col("run_date") == F.col("_first"))
               .select("run_date", F.lit("duplicate_key").alias("reason")))
        rejected = judged.where(F.col("reason").isNotNull()).select("run_date", "reason") \
            .unionByName(dup)
        reasons = rejected.groupBy("run_date").agg(
            *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in LOAD_REASONS])
        # Contacts the loaded rows need that neither exist nor were created earlier.
        toks = F.split(F.trim(F.col("contact")), " ")
        needs = (loaded.where(F.col("contact").isNotNull())
                 .select("run_date", name_match_key(F.col("contact")).alias("_k"),
                         F.when(F.size(toks) >= 2, name_match_key(
                             F.concat(F.get(toks, 0), F.lit(" "), F.get(toks, 1)))).alias("_sk"))
                 .join(ckeys, "_k", "left_anti")
                 .where(F.col("_sk").isNotNull())
                 .join(ckeys.withColumnRenamed("_k", "_sk"), "_sk", "left_anti"))
        created = (needs.groupBy("_sk").agg(F.min("run_date").alias("run_date"))
                   .groupBy("run_date").agg(F.count("*").alias("n_contacts_created")))
        loads = loaded.groupBy("run_date").agg(F.count("*").alias("n_loaded"))
        days = judged.groupBy("run_date").agg(F.count("*").alias("n_rows"))
        parts.append(days.join(reasons, "run_date", "left").join(loads, "run_date", "left")
                     .join(created, "run_date", "left").withColumn("feed", F.lit(feed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counts = ["n_rows", *[f"n_{r}" for r in LOAD_REASONS], "n_loaded", "n_contacts_created"]
    return out.select("feed", "run_date",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def job_payload(df: DataFrame, feed: str, cfg: LoadConfig) -> DataFrame:
    """The job record of each loaded row."""
    common = [F.col("key").alias("req_id"), "job_name", "owner_id", "contact_id",
              "department_number"]
    if feed == "B":
        is_pipeline = F.col("record_type") == "Pipeline"
        ids = F.create_map(*[x for k, v in cfg.record_type_ids.items()
                             for x in (F.lit(k), F.lit(str(v)))]) if cfg.record_type_ids else None
        rtype = (F.coalesce(F.try_element_at(ids, F.col("record_type")), F.col("record_type"))
                 if ids is not None else F.col("record_type"))
        return df.select(
            *common,
            F.when(is_pipeline, F.lit(None).cast("string"))
            .otherwise(F.coalesce(F.col("flsa"), F.lit(cfg.default_flsa))).alias("flsa"),
            "state", "regional_area", F.col("salary_whole").alias("salary_high"),
            F.col("position_number").alias("position_number"), "department_name", "fte",
            F.date_format("start_date", "yyyy-MM-dd").alias("budgeted_start"), "pay_grade",
            F.coalesce(F.col("project"), F.lit(cfg.default_project)).alias("project"),
            F.col("salary_low_whole").alias("salary_low"), "coach_id",
            rtype.alias("record_type_id"))
    out = [*common, "flsa", "state", "regional_area", F.col("salary_whole").alias("salary_high")]
    if feed == "C":
        out += ["pay_grade", "job_family"]
    return df.select(*out)


def _load_query(spark: SparkSession, root: str, feed: str, run_date, out_dir) -> DataFrame:
    if run_date is None:
        run_date = latest_run_date(spark, root, feed)
    out_dir = out_dir or f"{shared_dir(spark)}/load-{uuid.uuid4().hex}"
    return load_batch(spark, root, feed, run_date, out_dir)["loaded"]


def load_batch_feed_a(spark: SparkSession, root: str, run_date=None,
                      out_dir: str | None = None) -> DataFrame:
    """Evening load of feed A's reviewed batch; returns the job records appended."""
    return _load_query(spark, root, "A", run_date, out_dir)


def load_batch_feed_b(spark: SparkSession, root: str, run_date=None,
                      out_dir: str | None = None) -> DataFrame:
    """Evening load of feed B's reviewed batch, with its defaults, date and salary
    coercion, owner and coach ids and record type ids."""
    return _load_query(spark, root, "B", run_date, out_dir)


def load_batch_feed_c(spark: SparkSession, root: str, run_date=None,
                      out_dir: str | None = None) -> DataFrame:
    """Evening load of feed C's reviewed batch; returns the job records appended."""
    return _load_query(spark, root, "C", run_date, out_dir)

"""Daily review batches of feed B and its retired variant, and the union of all feeds.

Each batch is one lazy plan over one export day (default: the feed's latest):
the open lines of that day, minus the requisitions the registry already holds,
mapped to the feed's batch layout. Lookups (pay bands, hourly bands, recruiter
resolutions, coach maps) are small and broadcast only after their size is
checked; the feed side is never collected. Per-client constants (company,
account manager, agreement, regions, rosters, name aliases) are parameters, as
the exports carry none of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.numbers import coerce_number
from reqsync.functions.text import base_title, first_two_tokens, shorten_title
from reqsync.operators import enrich, resolve
from reqsync.operators.rules import alias_names, filter_recent, filter_roster
from reqsync.operators.reconcile import append_rows, counted_lines, new_records
from reqsync.plans.common import FEED_B_CTES, feed_b, is_open_phase, known_whole, whole_sql
from reqsync.plans.feed_a import latest_export_date, openings_feed_a
from reqsync.plans.feed_b import (LOOKBACK_DAYS, OPEN_PHASE_SQL, RECRUITER_TIERS_CTES,
                                  SECOND_SITE_SUFFIX, SECOND_SITE_UNIT, employment_type,
                                  grade_key, normalise_flsa, record_type)
from reqsync.plans.openings_c import openings_feed_c
from reqsync.sources.tables import read_table

# Layout of the feed B review batch (25 columns).
BATCH_B_COLUMNS = ("req_number", "position_number", "owner", "job_name", "department_number",
                   "department_name", "flsa", "shift_information", "created_at",
                   "budgeted_start", "hiring_manager", "salary_grade", "client_req_number",
                   "account_manager", "agreement", "project", "state", "regional_area",
                   "company", "pay_grade", "record_type", "fte", "salary_low", "salary_high",
                   "coach")
# Layout of the retired feed B variant's batch (25 columns).
BATCH_B0_COLUMNS = ("req_number", "position_number", "owner", "job_name", "department_number",
                    "department_name", "flsa", "shift_information", "created_at",
                    "budgeted_start", "hiring_manager", "client_req_number", "account_manager",
                    "agreement", "project", "state", "regional_area", "company", "pay_grade",
                    "fte", "employee_id", "salary_low", "salary_high", "coach", "record_type")


@dataclass(frozen=True)
class FeedBConfig:
    """Per-client constants and rules of the feed B runs."""
    company: str | None = None
    account_manager: str | None = None
    agreement: str | None = None
    state: str | None = None
    regional_area: str | None = None
    second_site_unit: str = SECOND_SITE_UNIT
    second_site_suffix: str = SECOND_SITE_SUFFIX
    second_site_project: str = SECOND_SITE_SUFFIX
    second_site_region: str | None = None
    lookback_days: int = LOOKBACK_DAYS
    # Recruiters admitted although the user directory does not resolve them.
    admit_overrides: tuple[str, ...] = field(default_factory=tuple)
    # Recruiters whose rows keep a blank owner and coach (a single space).
    blank_recruiters: tuple[str, ...] = field(default_factory=tuple)
    # Retired variant: recruiters left out, name replacements by substring.
    deny_recruiters: tuple[str, ...] = field(default_factory=tuple)
    recruiter_aliases: tuple[tuple[str, str], ...] = field(default_factory=tuple)


def _text(value) -> Column:
    return F.lit(value).cast("string")


def _contains_any(c: Column, needles) -> Column:
    out = F.lit(False)
    for s in needles:
        out = out | F.coalesce(c.contains(s), F.lit(False))
    return out


def _day_lines(df: DataFrame, run_date) -> DataFrame:
    """Lines of the file that counts on ``run_date``."""
    return counted_lines(df.where(F.col("export_date") == F.lit(run_date)))


# ---------------------------------------------------------------- feed B

def _feed_b_new_open(spark: SparkSession, root: str, run_date, cfg: FeedBConfig) -> DataFrame:
    """The day's open lines created within the look-back that the registry lacks."""
    return _new_open(spark, root, _day_lines(feed_b(spark, root), run_date), cfg)


def _new_open(spark: SparkSession, root: str, lines: DataFrame, cfg: FeedBConfig) -> DataFrame:
    """Open lines created within the look-back of their export day that the registry lacks."""
    lines = lines.where(F.col("key").isNotNull() & is_open_phase(F.col("phase"), F.col("state")))
    new = new_records(lines, known_whole(spark, root, "B"), "key")
    return filter_recent(new, "created_at", F.col("export_date"), cfg.lookback_days)


def _feed_b_mapped(lines: DataFrame, cfg: FeedBConfig, pay_grade: Column) -> DataFrame:
    """Columns both feed B runs derive the same way."""
    second = F.col("business_unit") == cfg.second_site_unit
    title = shorten_title(F.col("title"))
    manager = F.concat(F.col("manager_first"), F.lit(" "), F.col("manager_last"))
    carried = [c for c in ("recruiter", "_name", "title", "per_diem", "schedule", "req_type",
                           "weekly_hours", "position_number", "department_name", "created_at",
                           "salary_grade", "business_unit", "export_date") if c in lines.columns]
    return lines.select(
        *carried,
        F.col("key").alias("req_number"),
        F.col("key").alias("client_req_number"),
        F.concat(base_title(title), F.lit(" - "), F.col("key").cast("string")).alias("job_name"),
        F.col("department_id").alias("department_number"),
        normalise_flsa(F.col("classification")).alias("flsa"),
        F.col("schedule").alias("shift_information"),
        F.col("budgeted_start").alias("budgeted_start_raw"),
        first_two_tokens(manager).alias("hiring_manager"),
        first_two_tokens(F.col("recruiter")).alias("owner_raw"),
        pay_grade.alias("pay_grade"),
        _text(cfg.company).alias("company"),
        _text(cfg.account_manager).alias("account_manager"),
        _text(cfg.agreement).alias("agreement"),
        _text(cfg.state).alias("state"),
        F.when(second, F.lit(cfg.second_site_project)).otherwise(F.lit("")).alias("project"),
        F.when(second, _text(cfg.second_site_region)).otherwise(_text(cfg.regional_area))
        .alias("regional_area"))


def openings_feed_b(spark: SparkSession, root: str, run_date=None,
                    cfg: FeedBConfig = FeedBConfig()) -> DataFrame:
    """The 25-column feed B review batch of one export day (default: the latest).

    Open, new and recent requisitions of admitted recruiters, with job name,
    overtime class, employment type, pay band salaries, canonical owner and
    coach. Repeated pay band rows fan a requisition out, as the lookup does.
    """
    if run_date is None:
        run_date = latest_export_date(spark, root, "feed_b")
    lines = _day_lines(feed_b(spark, root), run_date)
    return feed_b_runs(spark, root, lines, cfg).select(*BATCH_B_COLUMNS)


def feed_b_runs(spark: SparkSession, root: str, lines: DataFrame,
                cfg: FeedBConfig = FeedBConfig()) -> DataFrame:
    """The feed B batches of every export day in ``lines``, with ``run_date``."""
    users = read_table(spark, root, "users")
    day = lines.select("recruiter").distinct()
    admitted = (resolve.admit_recruiters(day, users, cfg.admit_overrides)
                .where("admitted").select("recruiter"))
    lines = _new_open(spark, root, lines, cfg).join(admitted, "recruiter", "left_semi")
    mapped = _feed_b_mapped(lines, cfg, grade_key(F.col("grade_code"), F.col("business_unit")))
    mapped = mapped.select(
        "*", employment_type(F.col("title"), F.col("per_diem"), F.col("schedule")).alias("fte"),
        record_type(F.col("req_type")).alias("record_type"))
    banded = enrich.join_bands(mapped, read_table(spark, root, "pay_bands"), "pay_grade")
    owners = (resolve.resolve_recruiter(day, users).select(
        F.col("recruiter").alias("_r"), F.col("owner").alias("_owner"),
        F.col("coach").alias("_coach")))
    out = banded.join(owners, banded.recruiter.eqNullSafe(owners._r), "left")
    blank = _contains_any(F.col("recruiter"), cfg.blank_recruiters)
    out = out.select(
        "*",
        F.when(blank, F.lit(" ")).otherwise(F.coalesce(F.col("_owner"), F.col("owner_raw")))
        .alias("owner"),
        F.when(blank, F.lit(" ")).otherwise(F.col("_coach")).alias("coach"),
        F.col("budgeted_start_raw").alias("budgeted_start"))
    return out.select(F.col("export_date").alias("run_date"), *BATCH_B_COLUMNS).distinct()


def feed_b_line_fates(spark: SparkSession, root: str, cfg: FeedBConfig = FeedBConfig(),
                      counted: bool = False) -> DataFrame:
    """Every feed B line of every export day with the first rule that drops it, or
    null ``stage`` and ``reason`` when it passes them all.

    The rules run in the daily order: a readable key, an open phase and state,
    not yet in the registry, created within the look-back of its own export
    day, and a recruiter of the service team. Admission is decided once per
    distinct recruiter value. ``counted`` leaves out files that a later one replaced.
    """
    lines = feed_b(spark, root)
    if counted:
        lines = counted_lines(lines)
    users = read_table(spark, root, "users")
    admitted = (resolve.admit_recruiters(lines, users, cfg.admit_overrides)
        .select(F.col("recruiter").alias("_r"), F.col("admitted").alias("_admitted")))
    known = known_whole(spark, root, "B").distinct().withColumn("_known", F.lit(True))
    flagged = (lines.join(known, "key", "left")
               .join(admitted, lines.recruiter.eqNullSafe(admitted._r), "left"))
    created = F.to_date(F.col("created_at"))
    rules = [
        ("key", "bad_key", F.col("key").isNull()),
        ("status", "not_open", ~is_open_phase(F.col("phase"), F.col("state"))),
        ("registry", "already_known", F.coalesce(F.col("_known"), F.lit(False))),
        ("lookback", "no_created_at", created.isNull()),
        ("lookback", "too_old",
         created < F.date_sub(F.col("export_date"), cfg.lookback_days)),
        ("roster", "recruiter_not_admitted", ~F.coalesce(F.col("_admitted"), F.lit(False))),
    ]
    stage, reason = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, why, hit in reversed(rules):
        stage = F.when(hit, F.lit(name)).otherwise(stage)
        reason = F.when(hit, F.lit(why)).otherwise(reason)
    return flagged.select(F.lit("B").alias("feed"), F.col("export_date").alias("run_date"),
                          "source_file", "req_number", "key", stage.alias("stage"),
                          reason.alias("reason"))


def feed_b_rejects(spark: SparkSession, root: str,
                   cfg: FeedBConfig = FeedBConfig()) -> DataFrame:
    """Every feed B line the daily run leaves out, on every export day, with the first
    rule that drops it; lines that pass every rule are batch candidates and do not
    appear."""
    return (feed_b_line_fates(spark, root, cfg).where(F.col("reason").isNotNull())
            .drop("key"))


FEED_B_FATES_SQL = f"""WITH {FEED_B_CTES}, {RECRUITER_TIERS_CTES},
adm AS (SELECT recruiter, (hc AND (n1 = 1 OR (n1 > 1 AND n2 >= 1))) AS admitted FROM j),
kn AS (SELECT DISTINCT {whole_sql('req_key')} AS key FROM known_jobs WHERE feed = 'B'),
f AS (SELECT fb.export_date, fb.source_file, fb.req_number, fb.key,
  CASE WHEN fb.key IS NULL THEN 'bad_key'
    WHEN NOT coalesce({OPEN_PHASE_SQL}, false) THEN 'not_open'
    WHEN fb.key IN (SELECT key FROM kn WHERE key IS NOT NULL) THEN 'already_known'
    WHEN fb.created_at IS NULL THEN 'no_created_at'
    WHEN CAST(fb.created_at AS DATE) < fb.export_date - INTERVAL 100 DAY THEN 'too_old'
    WHEN NOT coalesce(adm.admitted, false) THEN 'recruiter_not_admitted' END AS reason
  FROM fb LEFT JOIN adm ON adm.recruiter IS NOT DISTINCT FROM fb.recruiter)"""

FEED_B_REJECTS_SQL = f"""{FEED_B_FATES_SQL}
SELECT 'B' AS feed, export_date AS run_date, source_file, req_number,
  CASE reason WHEN 'bad_key' THEN 'key' WHEN 'not_open' THEN 'status'
    WHEN 'already_known' THEN 'registry' WHEN 'recruiter_not_admitted' THEN 'roster'
    ELSE 'lookback' END AS stage, reason
FROM f WHERE reason IS NOT NULL"""

FEED_B_RUN_DIGEST_SQL = f"""{FEED_B_FATES_SQL},
d AS (SELECT export_date AS run_date, count(*) AS n_lines,
  count(*) FILTER (WHERE reason = 'bad_key') AS n_bad_key,
  count(*) FILTER (WHERE reason = 'not_open') AS n_not_open,
  count(*) FILTER (WHERE reason = 'already_known') AS n_already_known,
  count(*) FILTER (WHERE reason = 'no_created_at') AS n_no_created_at,
  count(*) FILTER (WHERE reason = 'too_old') AS n_too_old,
  count(*) FILTER (WHERE reason = 'recruiter_not_admitted') AS n_recruiter_not_admitted,
  count(DISTINCT key) FILTER (WHERE reason IS NULL) AS n_candidates FROM f GROUP BY 1)
SELECT *, CASE WHEN n_candidates = 0 THEN 'empty' WHEN n_candidates > 500 THEN 'over_cap'
  ELSE 'ok' END AS status FROM d"""


def feed_b_run_digest(spark: SparkSession, root: str, max_rows: int = 500,
                      cfg: FeedBConfig = FeedBConfig()) -> DataFrame:
    """One outcome row per feed B export day: lines, rejects by reason, distinct batch
    candidates and whether the batch would pass the review cap ('empty',
    'over_cap' or 'ok'), as the daily run would have decided on that day."""
    fates = feed_b_line_fates(spark, root, cfg)
    reasons = ("bad_key", "not_open", "already_known", "no_created_at", "too_old",
               "recruiter_not_admitted")
    out = fates.groupBy("run_date").agg(
        F.count("*").alias("n_lines"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in reasons],
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("key"))).alias("n_candidates"))
    status = (F.when(F.col("n_candidates") == 0, F.lit("empty"))
              .when(F.col("n_candidates") > max_rows, F.lit("over_cap"))
              .otherwise(F.lit("ok")))
    return out.withColumn("status", status)


def _label_grade(label: Column) -> Column:
    """Retired variant's grade: last word of the grade label, 'NO DATA' when empty."""
    return F.when(F.coalesce(F.length(label), F.lit(0)) > 0,
                  F.substring_index(label, " ", -1)).otherwise(F.lit("NO DATA"))


def _hours_employment_type(hours: Column, per_diem: Column, title: Column) -> Column:
    """Retired variant's employment type: 40 hours, per diem, PRN, else part time."""
    return (F.when(coerce_number(hours) == 40, F.lit("Full Time"))
            .when(per_diem == "Yes", F.lit("Per Diem"))
            .when(F.coalesce(title.contains("PRN"), F.lit(False)), F.lit("PRN"))
            .otherwise(F.lit("Part Time")))


def openings_feed_b0(spark: SparkSession, root: str, run_date=None,
                     cfg: FeedBConfig = FeedBConfig()) -> DataFrame:
    """The retired feed B variant's 25-column batch of one export day.

    As the feed B run, but recruiters are filtered by a deny list, the grade is
    read from the grade label (11 becomes 11E at the second site), recruiters
    are matched to employee ids by name containment and coaches come from the
    coach map, joined on the recruiter as the feed writes it.
    """
    if run_date is None:
        run_date = latest_export_date(spark, root, "feed_b")
    lines = _feed_b_new_open(spark, root, run_date, cfg)
    lines = filter_roster(lines, "recruiter", cfg.deny_recruiters, keep=False)
    lines = lines.withColumn("_name", alias_names("recruiter", cfg.recruiter_aliases))
    label = _label_grade(F.col("salary_grade"))
    second = F.col("business_unit") == cfg.second_site_unit
    grade = F.when(second, F.concat(F.when(label == "11", F.lit("11E")).otherwise(label),
                                    F.lit(cfg.second_site_suffix))).otherwise(label)
    mapped = _feed_b_mapped(lines, cfg, grade).select(
        "*", _hours_employment_type(F.col("weekly_hours"), F.col("per_diem"), F.col("title"))
        .alias("fte"), F.lit("RPO").alias("record_type"))
    banded = enrich.join_bands(mapped, read_table(spark, root, "pay_bands"), "pay_grade",
                               unrounded_grades=())
    employees = (resolve.resolve_employee(
        lines.select(F.col("_name").alias("recruiter")), read_table(spark, root, "employees"))
        .select(F.col("recruiter").alias("_n"), F.col("employee_id").alias("_emp")))
    out = banded.join(employees, banded._name.eqNullSafe(employees._n), "left")
    out = enrich.join_coach_map(out, read_table(spark, root, "coach_map"), "recruiter")
    blank = _contains_any(F.col("recruiter"), cfg.blank_recruiters)
    # Raw names lose their middle initial; an alias is written as it stands.
    aliased = ~F.col("_name").eqNullSafe(F.col("recruiter"))
    owner = (F.when(blank, F.lit(None).cast("string")).when(aliased, F.col("_name"))
             .otherwise(first_two_tokens(F.col("_name"))))
    out = out.select(
        "*", owner.alias("owner"),
        F.when(blank, F.lit(None).cast("bigint")).otherwise(F.col("_emp")).alias("employee_id"),
        F.col("map_coach").alias("coach"), F.col("budgeted_start_raw").alias("budgeted_start"))
    return out.select(*BATCH_B0_COLUMNS).distinct()


# ---------------------------------------------------------------- all feeds

def combined_openings(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The daily batches of all feeds in one layout, tagged by feed; columns a feed
    lacks are null. Each feed takes its own latest export day unless ``run_date``
    is given."""
    a = openings_feed_a(spark, root, run_date).withColumn("req_id", F.col("req_id").cast("string"))
    b = (openings_feed_b(spark, root, run_date)
         .withColumn("req_id", F.col("req_number").cast("string"))
         .withColumn("contact", F.col("hiring_manager"))
         .drop("req_number", "client_req_number"))
    c = (openings_feed_c(spark, root, run_date)
         .withColumnRenamed("client_req_number", "req_id")
         .withColumn("hiring_manager", F.col("hiring_manager").cast("string")))
    out = append_rows(a.withColumn("feed", F.lit("A")),
                      b.withColumn("feed", F.lit("B")).withColumn(
                          "salary_low", F.col("salary_low").cast("double")),
                      c.withColumn("feed", F.lit("C")))
    first = ["feed", "req_id", "job_name", "owner", "contact", "coach"]
    return out.select(*first, *[c for c in out.columns if c not in first])

"""Feed B: the weekly workbook export of open requisitions.

Reports over the export (grades, departments, classifications, recruiters),
the pay-band lookup and the recruiter resolution that decides which
requisitions the service team handles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.keys import canonical_grade
from reqsync.functions.text import base_title, shorten_title
from reqsync.operators import enrich, resolve
from reqsync.operators.ranking import ranked
from reqsync.operators.reconcile import key_difference as except_distinct
from reqsync.plans.common import (FEED_B_CTES, feed_b, is_open_phase, known_whole,
                                  whole_sql)
from reqsync.sources.tables import read_table

# Business unit whose grades carry a site suffix, and the suffix.
SECOND_SITE_UNIT = "West Campus"
SECOND_SITE_SUFFIX = "West"
# How many days back the daily run looks for newly created requisitions.
LOOKBACK_DAYS = 100


def grade_key(grade_code: Column, business_unit: Column) -> Column:
    """Canonical grade, suffixed for the second site; null stays null."""
    g = canonical_grade(grade_code)
    return F.when(business_unit == SECOND_SITE_UNIT,
                  F.concat(g, F.lit(SECOND_SITE_SUFFIX))).otherwise(g)


def latest_values(df: DataFrame, key: str, day: str, cols: list[str]) -> DataFrame:
    """Per key, each column's least non-null value among the lines of its latest day.

    One aggregation: for every column the minimum of (negated day, is-null, value)
    selects the latest day first, then non-null values, then the least text, so
    no line set is collected and no window holds a whole key.
    """
    neg_day = -F.unix_date(F.col(day))
    aggs = [F.min(F.struct(neg_day.alias("d"), F.col(c).isNull().alias("n"), F.col(c).alias("v")))
            .alias(f"_{c}") for c in cols]
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"_{c}.v").alias(c) for c in cols])


LATEST_SQL = """lb AS (SELECT fb.* FROM fb JOIN (SELECT key, max(export_date) AS d FROM fb
  WHERE key IS NOT NULL GROUP BY key) m ON fb.key = m.key AND fb.export_date = m.d)"""


# ---------------------------------------------------------------- grades and bands

def first_band_per_grade(spark: SparkSession, root: str) -> DataFrame:
    """The first pay band row of each canonical grade, the one lookups and backfills use."""
    return enrich.first_band_per_grade(read_table(spark, root, "pay_bands"))


FIRST_BAND_PER_GRADE_SQL = r"""WITH b AS (SELECT *, regexp_replace(trim(grade), '\.0$', '') AS g,
  row_number() OVER (PARTITION BY regexp_replace(trim(grade), '\.0$', '') ORDER BY band_order)
  AS rn, count(*) OVER (PARTITION BY regexp_replace(trim(grade), '\.0$', '')) AS n
  FROM pay_bands)
SELECT g AS grade, band_order, "min", mid, "max", n AS n_rows FROM b WHERE rn = 1"""


def band_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Pay grades with their requisition counts and whether the band sheet covers them."""
    lines = read_table(spark, root, "feed_b").withColumn(
        "pay_grade", grade_key(F.col("grade_code"), F.col("business_unit")))
    per_grade = lines.groupBy("pay_grade").agg(
        F.countDistinct(F.trim(F.col("req_number"))).alias("n_requisitions"))
    bands = (read_table(spark, root, "pay_bands")
             .select(canonical_grade(F.col("grade")).alias("pay_grade")).distinct()
             .withColumn("has_band", F.lit(True)))
    return (per_grade.join(F.broadcast(bands), "pay_grade", "left")
            .withColumn("has_band", F.coalesce(F.col("has_band"), F.lit(False))))


GRADE_KEY_SQL = r"""CASE WHEN business_unit = 'West Campus'
  THEN regexp_replace(trim(grade_code), '\.0$', '') || 'West'
  ELSE regexp_replace(trim(grade_code), '\.0$', '') END"""

BAND_COVERAGE_SQL = rf"""WITH g AS (SELECT {GRADE_KEY_SQL} AS pay_grade,
  count(DISTINCT trim(req_number)) AS n_requisitions FROM feed_b GROUP BY 1)
SELECT pay_grade, n_requisitions, coalesce(pay_grade IN (
  SELECT regexp_replace(trim(grade), '\.0$', '') FROM pay_bands), false) AS has_band FROM g"""


def feed_b_salary_bands(spark: SparkSession, root: str) -> DataFrame:
    """Salary low and high of each requisition from its pay band; second-site grades are
    suffixed and grade 10 takes its first band unrounded."""
    reqs = (feed_b(spark, root).where(F.col("key").isNotNull())
            .select(F.col("key").alias("req_number"), "business_unit",
                    grade_key(F.col("grade_code"), F.col("business_unit")).alias("pay_grade"))
            .distinct())
    banded = enrich.join_bands(reqs, read_table(spark, root, "pay_bands"), "pay_grade")
    return banded.select("req_number", "business_unit", "pay_grade", "band_order",
                         "salary_low", "salary_high")


FEED_B_SALARY_BANDS_SQL = rf"""WITH {FEED_B_CTES},
r AS (SELECT DISTINCT key, business_unit, {GRADE_KEY_SQL} AS pay_grade FROM fb
  WHERE key IS NOT NULL),
b AS (SELECT *, regexp_replace(trim(grade), '\.0$', '') AS g FROM pay_bands),
f AS (SELECT g, "min" AS fmin, mid AS fmid FROM (SELECT *, row_number() OVER (
  PARTITION BY g ORDER BY band_order) AS rn FROM b) WHERE rn = 1)
SELECT r.key AS req_number, r.business_unit, r.pay_grade, b.band_order,
  CASE WHEN r.pay_grade = '10' THEN f.fmin ELSE round_even(b."min", 0) END AS salary_low,
  CASE WHEN r.pay_grade = '10' THEN f.fmid ELSE round_even(b.mid, 0) END AS salary_high
FROM r LEFT JOIN b ON b.g = r.pay_grade LEFT JOIN f ON f.g = r.pay_grade"""


# ---------------------------------------------------------------- export reports

def department_weekly_openings(spark: SparkSession, root: str) -> DataFrame:
    """Open requisitions per department for each weekly export."""
    lines = feed_b(spark, root).where(F.col("key").isNotNull()
                                      & is_open_phase(F.col("phase"), F.col("state")))
    return (lines.groupBy("export_date", "department_name")
            .agg(F.countDistinct("key").alias("n_open")))


OPEN_PHASE_SQL = """((phase = 'Open' AND state IN ('Unposted', 'Posted', 'Not Posted'))
  OR (phase = 'Job formatting' AND state = 'In Progress'))"""

DEPARTMENT_WEEKLY_OPENINGS_SQL = f"""WITH {FEED_B_CTES}
SELECT export_date, department_name, count(DISTINCT key) AS n_open FROM fb
WHERE key IS NOT NULL AND {OPEN_PHASE_SQL} GROUP BY export_date, department_name"""


def employment_type(title: Column, per_diem: Column, schedule: Column) -> Column:
    """Feed B employment type, first rule that holds; case-sensitive, null never matches."""
    return (F.when(title.contains("PRN"), F.lit("PRN"))
            .when(per_diem == "Yes", F.lit("Per Diem"))
            .when(schedule.contains("Full"), F.lit("Full Time"))
            .when(schedule.contains("Part"), F.lit("Part Time"))
            .otherwise(F.lit("")))


def employment_types(spark: SparkSession, root: str) -> DataFrame:
    """Employment type of each requisition from its latest export."""
    latest = latest_values(feed_b(spark, root).where(F.col("key").isNotNull()), "key",
                           "export_date", ["title", "per_diem", "schedule"])
    return latest.select(F.col("key").alias("req_number"),
                         employment_type(F.col("title"), F.col("per_diem"),
                                         F.col("schedule")).alias("fte"))


EMPLOYMENT_TYPES_SQL = f"""WITH {FEED_B_CTES}, {LATEST_SQL},
v AS (SELECT key, min(title) AS title, min(per_diem) AS per_diem, min(schedule) AS schedule
  FROM lb GROUP BY key)
SELECT key AS req_number, CASE WHEN contains(title, 'PRN') THEN 'PRN'
  WHEN per_diem = 'Yes' THEN 'Per Diem' WHEN contains(schedule, 'Full') THEN 'Full Time'
  WHEN contains(schedule, 'Part') THEN 'Part Time' ELSE '' END AS fte FROM v"""


def normalise_flsa(c: Column) -> Column:
    """Overtime classification as the batch writes it: 'Nonexempt' becomes 'Non-Exempt'."""
    return F.when(c == "Nonexempt", F.lit("Non-Exempt")).otherwise(c)


def flsa_mix(spark: SparkSession, root: str) -> DataFrame:
    """Overtime classification of requisitions, normalised, with counts."""
    latest = latest_values(feed_b(spark, root).where(F.col("key").isNotNull()), "key",
                           "export_date", ["classification"])
    return (latest.groupBy(normalise_flsa(F.col("classification")).alias("flsa"))
            .agg(F.count("*").alias("n_requisitions")))


FLSA_MIX_SQL = f"""WITH {FEED_B_CTES}, {LATEST_SQL},
v AS (SELECT key, min(classification) AS c FROM lb GROUP BY key)
SELECT CASE WHEN c = 'Nonexempt' THEN 'Non-Exempt' ELSE c END AS flsa,
  count(*) AS n_requisitions FROM v GROUP BY 1"""


def record_type(req_type: Column) -> Column:
    return F.when(req_type == "Pipeline", F.lit("Pipeline")).otherwise(F.lit("RPO"))


def record_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline versus regular requisitions in each export."""
    lines = feed_b(spark, root).where(F.col("key").isNotNull())
    return (lines.groupBy("export_date", record_type(F.col("req_type")).alias("record_type"))
            .agg(F.countDistinct("key").alias("n_requisitions")))


RECORD_TYPE_MIX_SQL = f"""WITH {FEED_B_CTES}
SELECT export_date, CASE WHEN req_type = 'Pipeline' THEN 'Pipeline' ELSE 'RPO' END
  AS record_type, count(DISTINCT key) AS n_requisitions FROM fb WHERE key IS NOT NULL
GROUP BY 1, 2"""


def recruiter_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requisitions per recruiter value, most frequent first, as the daily run logs."""
    lines = feed_b(spark, root).where(F.col("key").isNotNull() & F.col("recruiter").isNotNull())
    counts = lines.groupBy("recruiter").agg(F.countDistinct("key").alias("n_requisitions"))
    places = ranked(counts, F.col("n_requisitions").desc(), F.col("recruiter"))
    return places.withColumn("rank", F.col("rank").cast("int"))


RECRUITER_VALUE_COUNTS_SQL = f"""WITH {FEED_B_CTES},
c AS (SELECT recruiter, count(DISTINCT key) AS n_requisitions FROM fb
  WHERE key IS NOT NULL AND recruiter IS NOT NULL GROUP BY recruiter)
SELECT recruiter, n_requisitions, CAST(row_number() OVER (
  ORDER BY n_requisitions DESC, recruiter) AS INTEGER) AS rank FROM c"""


def time_to_detect(spark: SparkSession, root: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Days between a requisition's creation and its first export, flagged beyond the
    look-back of the daily run."""
    lines = feed_b(spark, root).where(F.col("key").isNotNull())
    per_key = lines.groupBy(F.col("key").alias("req_number")).agg(
        F.min(F.to_date(F.col("created_at"))).alias("created"),
        F.min("export_date").alias("first_export"))
    lag = F.datediff(F.col("first_export"), F.col("created"))
    return per_key.select("req_number", "created", "first_export", lag.alias("lag_days"),
                          (lag > lookback_days).alias("beyond_lookback"))


TIME_TO_DETECT_SQL = f"""WITH {FEED_B_CTES},
k AS (SELECT key, min(CAST(created_at AS DATE)) AS created, min(export_date) AS first_export
  FROM fb WHERE key IS NOT NULL GROUP BY key)
SELECT key AS req_number, created, first_export,
  CAST(date_diff('day', created, first_export) AS INTEGER) AS lag_days,
  date_diff('day', created, first_export) > 100 AS beyond_lookback FROM k"""


# Age buckets of open requisitions in days since creation, upper bounds inclusive.
AGE_BUCKETS = ((30, "0-30"), (60, "31-60"), (LOOKBACK_DAYS, "61-100"))


def open_requisition_ages(spark: SparkSession, root: str) -> DataFrame:
    """Open requisitions of each weekly export by days since creation, in buckets,
    so the look-back of the daily run can be judged against how old openings get.
    Requisitions without a creation time are counted as 'unknown'."""
    lines = feed_b(spark, root).where(F.col("key").isNotNull()
                                      & is_open_phase(F.col("phase"), F.col("state")))
    age = F.datediff(F.col("export_date"), F.to_date(F.col("created_at")))
    bucket = F.when(age.isNull(), F.lit("unknown"))
    for upper, label in AGE_BUCKETS:
        bucket = bucket.when(age <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(f">{LOOKBACK_DAYS}"))
    return (lines.select("export_date", "key", bucket.alias("age_bucket"))
            .groupBy("export_date", "age_bucket")
            .agg(F.countDistinct("key").alias("n_requisitions")))


OPEN_REQUISITION_AGES_SQL = f"""WITH {FEED_B_CTES},
a AS (SELECT export_date, key, date_diff('day', CAST(created_at AS DATE), export_date) AS age
  FROM fb WHERE key IS NOT NULL AND {OPEN_PHASE_SQL})
SELECT export_date, CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 30 THEN '0-30'
  WHEN age <= 60 THEN '31-60' WHEN age <= 100 THEN '61-100' ELSE '>100' END AS age_bucket,
  count(DISTINCT key) AS n_requisitions FROM a GROUP BY 1, 2"""


FILLED_PHASE = "Filled"


def recruiter_scorecard_b(spark: SparkSession, root: str) -> DataFrame:
    """Per recruiter value and month of first opening: feed B requisitions opened,
    how many reached the filled phase in a later export, and their mean days to fill.

    A requisition is open in an export when any of its lines there has an open
    phase and state; it counts for the recruiter value on its first open export
    (least text among that export's lines).
    """
    lines = feed_b(spark, root).where(F.col("key").isNotNull())
    per_day = lines.groupBy("key", "export_date").agg(
        F.bool_or(is_open_phase(F.col("phase"), F.col("state"))).alias("is_open"),
        F.bool_or(F.coalesce(F.col("phase") == FILLED_PHASE, F.lit(False))).alias("is_filled"),
        F.min("recruiter").alias("recruiter"))
    opened = (per_day.where("is_open").groupBy("key")
              .agg(F.min(F.struct("export_date", "recruiter")).alias("_o"))
              .select("key", F.col("_o.export_date").alias("first_open"),
                      F.col("_o.recruiter").alias("recruiter")))
    filled = (per_day.where("is_filled").join(opened.select("key", "first_open"), "key")
              .where(F.col("export_date") > F.col("first_open"))
              .groupBy("key", "first_open").agg(F.min("export_date").alias("filled_on"))
              .select("key", F.datediff("filled_on", "first_open").alias("days_to_fill")))
    return (opened.join(filled, "key", "left")
            .groupBy("recruiter", F.date_trunc("month", "first_open").cast("date").alias("month"))
            .agg(F.count("*").alias("n_opened"), F.count("days_to_fill").alias("n_filled"),
                 F.avg("days_to_fill").alias("avg_days_to_fill")))


RECRUITER_SCORECARD_B_SQL = f"""WITH {FEED_B_CTES},
kd AS (SELECT key, export_date, bool_or(coalesce({OPEN_PHASE_SQL}, false)) AS is_open,
  bool_or(coalesce(phase = 'Filled', false)) AS is_filled, min(recruiter) AS recruiter
  FROM fb WHERE key IS NOT NULL GROUP BY key, export_date),
op AS (SELECT key, min({{'d': export_date, 'r': recruiter}}) AS v FROM kd WHERE is_open
  GROUP BY key),
t AS (SELECT kd.key, CAST(date_diff('day', min(op.v.d), min(kd.export_date)) AS INTEGER)
  AS days_to_fill FROM kd JOIN op USING (key)
  WHERE kd.is_filled AND kd.export_date > op.v.d GROUP BY kd.key)
SELECT op.v.r AS recruiter, CAST(date_trunc('month', op.v.d) AS DATE) AS month,
  count(*) AS n_opened, count(t.days_to_fill) AS n_filled,
  avg(t.days_to_fill) AS avg_days_to_fill
FROM op LEFT JOIN t USING (key) GROUP BY 1, 2"""


def title_normalisation(spark: SparkSession, root: str) -> DataFrame:
    """Titles shortened and reduced to the base title used in job names."""
    titles = read_table(spark, root, "feed_b").select("title").where(
        F.col("title").isNotNull()).distinct()
    short = shorten_title(F.col("title"))
    return titles.select("title", short.alias("short_title"), base_title(short).alias("base_title"))


TITLE_NORMALISATION_SQL = r"""WITH t AS (SELECT DISTINCT title,
  CASE WHEN length(title) > 70 THEN replace(title, ',', '') ELSE title END AS s
  FROM feed_b WHERE title IS NOT NULL)
SELECT title, s AS short_title,
  regexp_replace(split_part(s, '-', 1), ' $', '') AS base_title FROM t"""


def key_difference(spark: SparkSession, root: str) -> DataFrame:
    """Requisition numbers ever exported that the registry does not hold."""
    feed_keys = feed_b(spark, root).select(F.col("key").alias("req_number")).where(
        F.col("req_number").isNotNull())
    registry = known_whole(spark, root, "B").select(F.col("key").alias("req_number"))
    return except_distinct(feed_keys, registry)


KEY_DIFFERENCE_SQL = f"""WITH {FEED_B_CTES}
SELECT key AS req_number FROM fb WHERE key IS NOT NULL
EXCEPT SELECT {whole_sql('req_key')} FROM known_jobs WHERE feed = 'B'"""


# ---------------------------------------------------------------- recruiters

def admit_recruiters(spark: SparkSession, root: str,
                     overrides: tuple[str, ...] = ()) -> DataFrame:
    """Which recruiter values belong to the service team, and why."""
    return resolve.admit_recruiters(read_table(spark, root, "feed_b"),
                                    read_table(spark, root, "users"), overrides)


RECRUITER_TIERS_CTES = r"""v AS (SELECT DISTINCT recruiter FROM feed_b WHERE recruiter IS NOT NULL),
p AS (SELECT recruiter, contains(recruiter, ',') AS hc,
  lower(trim(split_part(recruiter, ',', 1))) AS lk,
  lower(split_part(trim(substr(recruiter, strpos(recruiter, ',') + 1)), ' ', 1)) AS fk FROM v),
u AS (SELECT user_id, name, coach, lower(trim(last_name)) AS lk,
  lower(trim(first_name)) AS fk FROM users WHERE is_active),
t1 AS (SELECT lk, count(*) AS n1, min(user_id) AS id1 FROM u GROUP BY lk),
t2 AS (SELECT lk, fk, count(*) AS n2, min(user_id) AS id2 FROM u GROUP BY lk, fk),
j AS (SELECT p.recruiter, p.hc, CASE WHEN hc THEN coalesce(n1, 0) ELSE 0 END AS n1,
  CASE WHEN hc THEN coalesce(n2, 0) ELSE 0 END AS n2, id1, id2 FROM p
  LEFT JOIN t1 ON t1.lk = p.lk LEFT JOIN t2 ON t2.lk = p.lk AND t2.fk = p.fk)"""

ADMIT_RECRUITERS_SQL = f"""WITH {RECRUITER_TIERS_CTES}
SELECT recruiter, (hc AND (n1 = 1 OR (n1 > 1 AND n2 >= 1))) AS admitted,
  CASE WHEN hc AND n1 = 1 THEN 'unique_last' WHEN hc AND n1 > 1 AND n2 >= 1 THEN 'first_name'
    WHEN NOT hc THEN 'no_comma' ELSE 'no_match' END AS reason FROM j"""


def resolve_recruiter_coaches(spark: SparkSession, root: str) -> DataFrame:
    """Recruiter names resolved to registry users and their coaches."""
    return resolve.resolve_recruiter(read_table(spark, root, "feed_b"),
                                     read_table(spark, root, "users"))


RESOLVE_RECRUITER_COACHES_SQL = f"""WITH {RECRUITER_TIERS_CTES},
m AS (SELECT recruiter, CASE WHEN n1 = 1 THEN 'last' WHEN n1 > 1 AND n2 = 1 THEN 'last_first'
  WHEN n1 > 1 AND n2 > 1 THEN 'ambiguous' ELSE 'none' END AS match_tier,
  CASE WHEN n1 = 1 THEN id1 WHEN n1 > 1 AND n2 = 1 THEN id2 END AS uid FROM j WHERE hc)
SELECT m.recruiter, match_tier, users.user_id, coalesce(users.name, m.recruiter) AS owner,
  users.coach FROM m LEFT JOIN users ON users.user_id = m.uid"""


def resolve_recruiter_employees(spark: SparkSession, root: str) -> DataFrame:
    """'First Last M' recruiter names matched to employee ids by name containment."""
    names = read_table(spark, root, "feed_b").where(~F.col("recruiter").contains(","))
    return resolve.resolve_employee(names, read_table(spark, root, "employees"))


RESOLVE_RECRUITER_EMPLOYEES_SQL = r"""WITH v AS (SELECT DISTINCT recruiter,
  string_split_regex(trim(recruiter, ' ' || chr(9) || chr(10) || chr(13)), '\s+') AS t
  FROM feed_b WHERE recruiter IS NOT NULL AND NOT contains(recruiter, ',')),
p AS (SELECT recruiter, lower(t[1]) AS t1, CASE WHEN len(t) >= 2 THEN lower(t[2]) END AS t2
  FROM v),
h AS (SELECT p.recruiter, e.employee_id, lower(e.first_name) AS f, p.t1 FROM p JOIN employees e
  ON p.t2 IS NOT NULL AND contains(lower(e.last_name), p.t2)),
g AS (SELECT recruiter, count(DISTINCT employee_id) AS n, min(employee_id) AS only_id,
  min(employee_id) FILTER (WHERE contains(f, t1)) AS both_id FROM h GROUP BY recruiter)
SELECT p.recruiter, CASE WHEN coalesce(n, 0) = 1 THEN only_id ELSE both_id END AS employee_id,
  CAST(coalesce(n, 0) AS BIGINT) AS n_last_hits FROM p LEFT JOIN g USING (recruiter)"""

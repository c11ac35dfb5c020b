"""Feed C: the application report, one line per application per export.

A requisition repeats once per application, and an evergreen posting can hold
a large share of all lines, so every report first reduces lines to distinct
(requisition, application) facts with partial aggregation and never windows
over a whole requisition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqsync.functions.text import class_code, coded_title, strip_badge
from reqsync.operators import enrich
from reqsync.operators.quality import drop_exempt_duplicates
from reqsync.operators.reconcile import shadowed_keys
from reqsync.plans.common import FEED_C_CTES, KNOWN_C_SQL, feed_c, known_c, with_known_flag
from reqsync.sources.tables import read_table

# Overtime status forced for these job classes.
NON_EXEMPT_CLASSES = ("R06", "P13")
# Pattern that marks an open requisition in a title; it is a regex group, so any
# title containing the word matches.
OPEN_MARKER = "(Open)"


def keyed_lines(spark: SparkSession, root: str) -> DataFrame:
    return feed_c(spark, root).where(F.col("key").isNotNull())


# ---------------------------------------------------------------- applications

def applications_per_requisition(spark: SparkSession, root: str) -> DataFrame:
    """Applications, candidates and hires per requisition over all exports."""
    lines = keyed_lines(spark, root)
    return lines.groupBy(F.col("key").alias("req_id")).agg(
        F.countDistinct("application").alias("n_applications"),
        F.countDistinct("candidate_id").alias("n_candidates"),
        F.countDistinct(F.when(F.col("hired") == "Yes", F.col("application"))).alias("n_hired"),
        F.max("export_date").alias("last_export"))


APPLICATIONS_PER_REQUISITION_SQL = f"""WITH {FEED_C_CTES}
SELECT key AS req_id, count(DISTINCT application) AS n_applications,
  count(DISTINCT candidate_id) AS n_candidates,
  count(DISTINCT application) FILTER (WHERE hired = 'Yes') AS n_hired,
  max(export_date) AS last_export FROM fc WHERE key IS NOT NULL GROUP BY key"""


def application_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Applications per candidate stage in each export."""
    lines = keyed_lines(spark, root)
    return (lines.groupBy("export_date", "candidate_stage")
            .agg(F.countDistinct("application").alias("n_applications")))


APPLICATION_FUNNEL_SQL = f"""WITH {FEED_C_CTES}
SELECT export_date, candidate_stage, count(DISTINCT application) AS n_applications
FROM fc WHERE key IS NOT NULL GROUP BY export_date, candidate_stage"""


def source_hire_rates(spark: SparkSession, root: str) -> DataFrame:
    """Hire rate by application source, each application taken at its latest export."""
    lines = keyed_lines(spark, root).where(F.col("application").isNotNull())
    day = F.unix_date(F.col("export_date"))
    per_app = lines.groupBy("application").agg(
        F.min(F.struct((-day).alias("d"), F.col("application_source").isNull().alias("n"),
                       F.col("application_source").alias("v"))).alias("_s"),
        F.max(F.struct(day.alias("d"), F.coalesce(F.col("hired") == "Yes", F.lit(False))
                       .alias("v"))).alias("_h"))
    per_app = per_app.select(F.col("_s.v").alias("application_source"),
                             F.col("_h.v").alias("hired"))
    return (per_app.groupBy("application_source")
            .agg(F.count("*").alias("n_applications"), F.count_if("hired").alias("n_hired"))
            .withColumn("hire_rate", F.col("n_hired") / F.col("n_applications")))


SOURCE_HIRE_RATES_SQL = f"""WITH {FEED_C_CTES},
l AS (SELECT * FROM fc WHERE key IS NOT NULL AND application IS NOT NULL),
m AS (SELECT application, max(export_date) AS d FROM l GROUP BY application),
a AS (SELECT l.application, min(application_source) AS src,
  bool_or(coalesce(hired = 'Yes', false)) AS h FROM l JOIN m
  ON l.application = m.application AND l.export_date = m.d GROUP BY l.application)
SELECT src AS application_source, count(*) AS n_applications,
  count(*) FILTER (WHERE h) AS n_hired,
  count(*) FILTER (WHERE h) / count(*) AS hire_rate FROM a GROUP BY src"""


def time_to_hire(spark: SparkSession, root: str) -> DataFrame:
    """Days from application to hire date, by organisation and application source.

    Applications count once over all exports, as their latest export describes
    them; of several hire dates the earliest counts. Hires dated before their
    application are counted as hired but not timed.
    """
    day = F.unix_date("export_date")
    applied = F.to_date(F.try_to_timestamp("applied", F.lit("M/d/yyyy")))

    def latest(column: str):
        """The least value on the greatest day, with nulls behind every value."""
        return F.min(F.struct((-day).alias("d"), F.col(column).isNull().alias("n"),
                              F.col(column).alias("v")))["v"].alias(column)

    applications = (feed_c(spark, root).where(F.col("application").isNotNull())
                    .groupBy("application")
                    .agg(F.min(applied).alias("applied_on"), latest("organisation"),
                         latest("application_source")))
    hires = (read_table(spark, root, "hires").where(F.col("hired_on").isNotNull())
             .groupBy("application").agg(F.min("hired_on").alias("hired_on")))
    days = F.datediff("hired_on", "applied_on")
    return (applications.join(hires, "application").withColumn("days", F.when(days >= 0, days))
            .groupBy("organisation", "application_source")
            .agg(F.count("*").alias("n_hired"), F.count("days").alias("n_timed"),
                 F.avg("days").alias("mean_days"), F.median("days").alias("median_days")))


TIME_TO_HIRE_SQL = """WITH l AS (SELECT *, TRY_CAST(try_strptime(applied, '%m/%d/%Y') AS DATE) AS day
  FROM feed_c WHERE application IS NOT NULL),
m AS (SELECT application, max(export_date) AS d, min(day) AS applied_on FROM l GROUP BY application),
a AS (SELECT l.application, any_value(m.applied_on) AS applied_on, min(organisation) AS organisation,
  min(application_source) AS application_source FROM l JOIN m
  ON l.application = m.application AND l.export_date = m.d GROUP BY l.application),
h AS (SELECT application, min(hired_on) AS hired_on FROM hires GROUP BY application
  HAVING min(hired_on) IS NOT NULL),
t AS (SELECT a.*, CASE WHEN hired_on >= applied_on THEN hired_on - applied_on END AS days
  FROM a JOIN h USING (application))
SELECT organisation, application_source, count(*) AS n_hired, count(days) AS n_timed,
  avg(days) AS mean_days, median(days) AS median_days FROM t
GROUP BY organisation, application_source"""


def top_requisitions_by_applications(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` requisitions with the most applications."""
    counts = applications_per_requisition(spark, root).select("req_id", "n_applications")
    top = counts.orderBy(F.col("n_applications").desc(), F.col("req_id")).limit(k)
    # A distributed top-k: at most k rows reach this window.
    w = Window.orderBy(F.col("n_applications").desc(), F.col("req_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


TOP_REQUISITIONS_BY_APPLICATIONS_SQL = f"""WITH {FEED_C_CTES},
c AS (SELECT key AS req_id, count(DISTINCT application) AS n_applications FROM fc
  WHERE key IS NOT NULL GROUP BY key)
SELECT req_id, n_applications, CAST(row_number() OVER (
  ORDER BY n_applications DESC, req_id) AS INTEGER) AS rank FROM c
ORDER BY n_applications DESC, req_id LIMIT 10"""


def repeat_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Candidates linked to more than one requisition, with their first application date."""
    cand = F.trim(F.col("candidate_id"))
    lines = (keyed_lines(spark, root).withColumn("cand", cand)
             .where(F.length("cand") > 0))
    applied = F.to_date(F.try_to_timestamp(F.col("applied"), F.lit("M/d/yyyy")))
    return (lines.groupBy(F.col("cand").alias("candidate_id"))
            .agg(F.countDistinct("key").alias("n_requisitions"),
                 F.min(applied).alias("first_applied"))
            .where(F.col("n_requisitions") > 1))


REPEAT_APPLICANTS_SQL = f"""WITH {FEED_C_CTES}
SELECT trim(candidate_id) AS candidate_id, count(DISTINCT key) AS n_requisitions,
  min(CAST(try_strptime(applied, '%m/%d/%Y') AS DATE)) AS first_applied FROM fc
WHERE key IS NOT NULL AND length(trim(candidate_id)) > 0 GROUP BY trim(candidate_id)
HAVING count(DISTINCT key) > 1"""


def approx_distinct_candidates(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct candidates per export, from mergeable HyperLogLog++ sketches
    (relative standard deviation ``rsd``)."""
    lines = read_table(spark, root, "feed_c")
    return (lines.groupBy("export_date")
            .agg(F.approx_count_distinct("candidate_id", rsd).cast("double").alias("n_candidates")))


def approx_top_titles(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Job names holding at least ``min_share`` of all application lines.

    Counts are exact: a partial aggregation per task bounds the shuffle by the
    number of distinct job names, so no sketch is needed to stay within error.
    """
    lines = read_table(spark, root, "feed_c")
    total = lines.count()
    counts = (lines.groupBy(coded_title(F.col("title")).alias("job_name"))
              .agg(F.count("*").cast("double").alias("n_lines")))
    return counts.where(F.col("job_name").isNotNull()
                        & (F.col("n_lines") >= F.lit(min_share * total)))


# ---------------------------------------------------------------- titles and names

def feed_c_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles cleaned into job names, as the feed C run does."""
    titles = read_table(spark, root, "feed_c").select("title").where(
        F.col("title").isNotNull()).distinct()
    return titles.select("title", coded_title(F.col("title")).alias("job_name"))


CODED_TITLE_SQL = r"""regexp_replace(split_part(regexp_extract(
  CASE WHEN len(string_split({c}, '-')) > 1
  THEN string_split({c}, '-')[1] || ' ' || string_split({c}, '-')[2] ELSE {c} END,
  '(?s)^[^ ]* (.*)$', 1), '(', 1), ' $', '')"""


def coded_title_sql(c: str) -> str:
    return CODED_TITLE_SQL.format(c=c)


FEED_C_TITLES_SQL = f"""SELECT title, {coded_title_sql('title')} AS job_name
FROM (SELECT DISTINCT title FROM feed_c WHERE title IS NOT NULL)"""


def feed_c_names(spark: SparkSession, root: str) -> DataFrame:
    """Recruiter and hiring manager values with their employee badges stripped."""
    lines = read_table(spark, root, "feed_c")
    values = (lines.select(F.col("recruiter").alias("value"), F.lit(1).alias("r"),
                           F.lit(0).alias("h"))
              .unionByName(lines.select(F.col("hiring_manager").alias("value"),
                                        F.lit(0).alias("r"), F.lit(1).alias("h")))
              .where(F.col("value").isNotNull())
              .groupBy("value").agg(F.max("r").alias("r"), F.max("h").alias("h")))
    role = (F.when((F.col("r") == 1) & (F.col("h") == 1), F.lit("both"))
            .when(F.col("r") == 1, F.lit("recruiter")).otherwise(F.lit("hiring_manager")))
    return values.select("value", strip_badge(F.col("value")).alias("name"), role.alias("role"))


FEED_C_NAMES_SQL = r"""WITH v AS (SELECT recruiter AS value, 1 AS r, 0 AS h FROM feed_c
  UNION ALL SELECT hiring_manager, 0, 1 FROM feed_c),
g AS (SELECT value, max(r) AS r, max(h) AS h FROM v WHERE value IS NOT NULL GROUP BY value)
SELECT value, regexp_replace(regexp_extract(value, '^[^(0-9]*'), '\s+$', '') AS name,
  CASE WHEN r = 1 AND h = 1 THEN 'both' WHEN r = 1 THEN 'recruiter' ELSE 'hiring_manager' END
  AS role FROM g"""


# ---------------------------------------------------------------- hourly bands

def banded_requisitions(spark: SparkSession, root: str) -> DataFrame:
    reqs = (keyed_lines(spark, root)
            .select(F.col("key").alias("req_id"), "grade",
                    class_code(F.col("job_class")).alias("class_code"))
            .distinct())
    return enrich.join_class_bands(reqs, read_table(spark, root, "hourly_bands"))


def feed_c_hourly_bands(spark: SparkSession, root: str) -> DataFrame:
    """Annual salary of each requisition from the hourly band of its grade and class,
    with the grade's first band as fallback."""
    return banded_requisitions(spark, root).select(
        "req_id", "grade", "class_code", "band_order", "flsa", "salary_high")


FEED_C_HOURLY_BANDS_SQL = f"""WITH {FEED_C_CTES},
r AS (SELECT DISTINCT key AS req_id, grade, split_part(job_class, ' - ', 1) AS class_code
  FROM fc WHERE key IS NOT NULL),
m AS (SELECT r.*, b.band_order, b.mid, b.flsa FROM r LEFT JOIN hourly_bands b
  ON b.grade IS NOT DISTINCT FROM r.grade AND b.class_code IS NOT DISTINCT FROM r.class_code),
nf AS (SELECT req_id, grade, class_code FROM m GROUP BY ALL
  HAVING bool_or(band_order IS NULL OR mid IS NULL)),
fb AS (SELECT grade, band_order, mid, flsa FROM (SELECT *, row_number() OVER (
  PARTITION BY grade ORDER BY band_order) AS rn FROM hourly_bands WHERE mid IS NOT NULL)
  WHERE rn = 1),
u AS (SELECT req_id, grade, class_code, band_order, mid, flsa FROM m WHERE mid IS NOT NULL
  UNION SELECT nf.req_id, nf.grade, nf.class_code, fb.band_order, fb.mid, fb.flsa FROM nf
  JOIN fb ON fb.grade IS NOT DISTINCT FROM nf.grade),
a AS (SELECT * FROM u UNION ALL SELECT r.req_id, r.grade, r.class_code, NULL, NULL, NULL
  FROM r WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.req_id = r.req_id
  AND u.grade IS NOT DISTINCT FROM r.grade AND u.class_code IS NOT DISTINCT FROM r.class_code))
SELECT req_id, grade, class_code, band_order, flsa,
  CAST(CAST(regexp_replace(mid, '[$,]', '', 'g') AS DECIMAL(18, 4)) * 2080 AS DOUBLE)
  AS salary_high FROM a"""


def exempt_duplicate_drop(spark: SparkSession, root: str) -> DataFrame:
    """Requisitions matching both exempt and non-exempt bands keep one overtime status."""
    reqs = (keyed_lines(spark, root)
            .select(F.col("key").alias("req_id"), "grade",
                    class_code(F.col("job_class")).alias("class_code")).distinct())
    bands = (read_table(spark, root, "hourly_bands")
                                     .where(F.col("mid").isNotNull())
                                     .select(F.col("grade").alias("_bg"),
                                             F.col("class_code").alias("_bc"),
                                             "band_order", F.col("flsa").alias("_bf")))
    rows = reqs.join(bands, reqs.grade.eqNullSafe(bands._bg)
                     & reqs.class_code.eqNullSafe(bands._bc))
    flsa = (F.when(F.col("class_code").isin(*NON_EXEMPT_CLASSES) | F.col("_bf").isNull(),
                   F.lit("NON-EXEMPT")).otherwise(F.col("_bf")))
    rows = rows.select("req_id", "band_order", flsa.alias("flsa")).distinct()
    return drop_exempt_duplicates(rows, "req_id").select("req_id", "band_order", "flsa")


EXEMPT_DUPLICATE_DROP_SQL = f"""WITH {FEED_C_CTES},
r AS (SELECT DISTINCT key AS req_id, grade, split_part(job_class, ' - ', 1) AS class_code
  FROM fc WHERE key IS NOT NULL),
m AS (SELECT DISTINCT r.req_id, b.band_order, CASE WHEN r.class_code IN ('R06', 'P13')
  OR b.flsa IS NULL THEN 'NON-EXEMPT' ELSE b.flsa END AS flsa FROM r JOIN hourly_bands b
  ON b.grade IS NOT DISTINCT FROM r.grade AND b.class_code IS NOT DISTINCT FROM r.class_code
  WHERE b.mid IS NOT NULL),
k AS (SELECT req_id, bool_or(flsa <> 'EXEMPT') AS other, min(band_order) AS first FROM m
  GROUP BY req_id)
SELECT m.req_id, m.band_order, m.flsa FROM m JOIN k USING (req_id)
WHERE (k.other AND m.flsa <> 'EXEMPT') OR (NOT k.other AND m.band_order = k.first)"""


# ---------------------------------------------------------------- registry overlap

def overlap_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per export, requisition ids the registry knows and those it does not."""
    ids = keyed_lines(spark, root).select("export_date", "key").distinct()
    flagged = with_known_flag(ids, known_c(spark, root))
    return flagged.groupBy("export_date").agg(
        F.count("*").alias("n_ids"), F.count_if("is_known").alias("n_seen"),
        F.count_if(~F.col("is_known")).alias("n_unseen"))


OVERLAP_COUNTS_SQL = f"""WITH {FEED_C_CTES}, {KNOWN_C_SQL},
i AS (SELECT DISTINCT export_date, key FROM fc WHERE key IS NOT NULL)
SELECT export_date, count(*) AS n_ids,
  count(*) FILTER (WHERE key IN (SELECT key FROM known_c)) AS n_seen,
  count(*) FILTER (WHERE key NOT IN (SELECT key FROM known_c)) AS n_unseen
FROM i GROUP BY export_date"""


def open_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids per export of lines whose title matches the open marker."""
    return (keyed_lines(spark, root).where(F.col("title").rlike(OPEN_MARKER))
            .select("export_date", F.col("key").alias("req_id")).distinct())


def shadowed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Open ids that another open id of the same export contains."""
    return shadowed_keys(open_ids(spark, root), "req_id", ["export_date"]).select(
        "export_date", "req_id", "shadowed_by", "n_containing")


SHADOWED_IDS_SQL = f"""WITH {FEED_C_CTES},
o AS (SELECT DISTINCT export_date, key FROM fc WHERE key IS NOT NULL
  AND contains(title, 'Open'))
SELECT a.export_date, a.key AS req_id, min(b.key) AS shadowed_by, count(*) AS n_containing
FROM o a JOIN o b ON a.export_date = b.export_date AND a.key <> b.key AND contains(b.key, a.key)
GROUP BY a.export_date, a.key"""

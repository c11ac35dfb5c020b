"""The registry side: audits of loaded jobs and contacts, and name resolution of
reviewed batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.dates import normalise_date
from reqsync.functions.keys import feed_c_registry_key, nonempty_key, plain_digits
from reqsync.operators import resolve
from reqsync.plans.common import whole_sql
from reqsync.sources.tables import read_table


def registry_key(feed: Column, req_key: Column) -> Column:
    """Canonical key of a registry row: A and B whole numbers in plain digits, C ids
    with 'JR_' added where the registry dropped it; null when unreadable."""
    return (F.when(feed.isin("A", "B"), plain_digits(req_key))
            .when(feed == "C", nonempty_key(feed_c_registry_key(req_key))))


CANONICAL_KEY_SQL = f"""CASE WHEN feed IN ('A', 'B') AND {whole_sql('req_key')} IS NOT NULL
  THEN CAST({whole_sql('req_key')} AS VARCHAR)
  WHEN feed = 'C' THEN CASE WHEN length(trim(req_key)) > 4 AND NOT contains(trim(req_key), 'R')
    THEN 'JR_' || trim(req_key) ELSE trim(req_key) END
  ELSE trim(req_key) END"""


def registry_duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    """Requisitions loaded into the registry more than once."""
    jobs = read_table(spark, root, "known_jobs").where(F.col("req_key").isNotNull())
    canon = F.coalesce(F.when(F.col("feed") == "C", feed_c_registry_key(F.col("req_key")))
                       .when(F.col("feed").isin("A", "B"), plain_digits(F.col("req_key"))),
                       F.trim(F.col("req_key")))
    return (jobs.groupBy("feed", canon.alias("req_key"))
            .agg(F.count("*").alias("n_jobs"), F.array_sort(F.collect_list("job_id")).alias("job_ids"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("n_jobs") > 1))


REGISTRY_DUPLICATE_LOADS_SQL = f"""SELECT feed, {CANONICAL_KEY_SQL} AS req_key,
  count(*) AS n_jobs, list_sort(list(job_id)) AS job_ids, min(loaded_at) AS first_loaded_at,
  max(loaded_at) AS last_loaded_at FROM known_jobs WHERE req_key IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""


def registry_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Registry jobs whose key is unreadable or appears in no export of their feed."""
    from reqsync.plans.common import feed_a, feed_b, feed_c
    feed_keys = (feed_a(spark, root, counted=False).select(F.lit("A").alias("feed"),
                                                            F.col("key").cast("string").alias("k"))
                 .unionByName(feed_b(spark, root).select(F.lit("B").alias("feed"),
                                                         F.col("key").cast("string").alias("k")))
                 .unionByName(feed_c(spark, root).select(F.lit("C").alias("feed"),
                                                         F.col("key").alias("k")))
                 .where(F.col("k").isNotNull()).distinct())
    jobs = read_table(spark, root, "known_jobs").withColumn(
        "k", registry_key(F.col("feed"), F.col("req_key")))
    bad = jobs.where(F.col("k").isNull()).withColumn("reason", F.lit("bad_key"))
    missing = (jobs.where(F.col("k").isNotNull()).join(feed_keys, ["feed", "k"], "left_anti")
               .withColumn("reason", F.lit("not_in_feed")))
    return bad.unionByName(missing).select("job_id", "feed", "req_key", "reason")


REGISTRY_ORPHANS_SQL = f"""WITH fk AS (
  SELECT DISTINCT 'A' AS feed, CAST({whole_sql('req_id')} AS VARCHAR) AS k FROM feed_a
  UNION SELECT 'B', CAST({whole_sql('req_number')} AS VARCHAR) FROM feed_b
  UNION SELECT 'C', CASE WHEN length(trim(req_id)) > 0 THEN trim(req_id) END FROM feed_c),
j AS (SELECT *, CASE WHEN feed IN ('A', 'B') THEN CAST({whole_sql('req_key')} AS VARCHAR)
  WHEN feed = 'C' THEN CASE WHEN length(trim(req_key)) > 4 AND NOT contains(trim(req_key), 'R')
    THEN 'JR_' || trim(req_key) WHEN length(trim(req_key)) > 0 THEN trim(req_key) END END AS k
  FROM known_jobs)
SELECT job_id, feed, req_key, CASE WHEN k IS NULL THEN 'bad_key' ELSE 'not_in_feed' END AS reason
FROM j WHERE k IS NULL OR NOT EXISTS (SELECT 1 FROM fk WHERE fk.feed = j.feed AND fk.k = j.k)"""


def contact_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Contacts whose names coincide once case and spacing are ignored."""
    contacts = read_table(spark, root, "contacts")
    norm = F.lower(F.regexp_replace(F.regexp_replace(F.col("name"), r"^\s+|\s+$", ""),
                                    r"\s+", " "))
    return (contacts.groupBy(norm.alias("norm_name"))
            .agg(F.count("*").alias("n_ids"), F.min("contact_id").alias("first_id"),
                 F.countDistinct("name").alias("n_spellings"))
            .where(F.col("n_ids") > 1))


CONTACT_NAME_VARIANTS_SQL = r"""SELECT lower(regexp_replace(regexp_replace(name,
  '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm_name, count(*) AS n_ids,
  min(contact_id) AS first_id, count(DISTINCT name) AS n_spellings FROM contacts
GROUP BY 1 HAVING count(*) > 1"""


def resolve_owners(spark: SparkSession, root: str) -> DataFrame:
    """Owner names of reviewed batches resolved to user ids: exact name, then a name
    ending with the owner's surname."""
    owners = (read_table(spark, root, "review_rows").select("feed", "owner")
              .where(F.col("owner").isNotNull()).distinct())
    owners = owners.withColumn("_fallback", resolve.owner_fallback(F.col("owner"), F.col("feed")))
    out = resolve.resolve_user(owners, read_table(spark, root, "users"), "owner")
    return out.select("feed", "owner", "user_id", "match")


USER_RESOLUTION_CTES = r"""u AS (SELECT user_id, lower(trim(name)) AS k FROM users),
ex AS (SELECT k, min(user_id) AS id FROM u GROUP BY k),
o AS (SELECT DISTINCT feed, owner, lower(trim(owner)) AS k,
  lower(trim(CASE WHEN feed = 'B' THEN trim(split_part(trim(owner), ',', 1))
    ELSE string_split(trim(owner), ' ')[-1] END)) AS fb FROM review_rows
  WHERE owner IS NOT NULL),
r AS (SELECT o.feed, o.owner, ex.id AS eid, (SELECT min(user_id) FROM u
  WHERE length(o.fb) > 0 AND ends_with(u.k, o.fb)) AS sid FROM o LEFT JOIN ex ON ex.k = o.k)"""

RESOLVE_OWNERS_SQL = f"""WITH {USER_RESOLUTION_CTES}
SELECT feed, owner, coalesce(eid, sid) AS user_id,
  CASE WHEN eid IS NOT NULL THEN 'exact' WHEN sid IS NOT NULL THEN 'suffix' ELSE 'none' END
  AS match FROM r"""


def unresolved_owner_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed rows whose owner resolves to no user."""
    owners = resolve_owners(spark, root).where(F.col("match") == "none")
    rows = read_table(spark, root, "review_rows")
    return (rows.join(owners.select("feed", "owner"), ["feed", "owner"], "left_semi")
            .select("feed", "run_date", "req_id", F.lit("resolve").alias("stage"),
                    F.lit("unknown_owner").alias("reason")))


def get_or_create_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewed contact found in the registry, or the two-token contact the load
    creates for it."""
    rows = read_table(spark, root, "review_rows")
    resolved, _ = resolve.get_or_create_contacts(rows, read_table(spark, root, "contacts"))
    return resolved


def normalise_start_dates(spark: SparkSession, root: str) -> DataFrame:
    """Budgeted start dates of reviewed feed B rows parsed from their mixed formats."""
    rows = read_table(spark, root, "review_rows").where(F.col("feed") == "B")
    start = normalise_date(F.col("budgeted_start"))
    return rows.select("run_date", "req_id", "budgeted_start", start.alias("start_date"),
                       F.date_format(start, "yyyy-MM-dd").alias("start_text"))


def unparseable_start_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed feed B rows whose start date is present but unreadable."""
    rows = normalise_start_dates(spark, root)
    return (rows.where(F.col("budgeted_start").isNotNull() & F.col("start_date").isNull())
            .select(F.lit("B").alias("feed"), "run_date", "req_id",
                    F.lit("coerce").alias("stage"), F.lit("bad_start_date").alias("reason")))


START_DATE_SQL = r"""CASE WHEN budgeted_start IS NULL THEN DATE '1901-01-01' ELSE coalesce(
  CASE WHEN regexp_full_match(trim(budgeted_start), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    THEN CAST(try_strptime(trim(budgeted_start), '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(trim(budgeted_start), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
    THEN CAST(try_strptime(trim(budgeted_start), '%m/%d/%Y %H:%M') AS DATE) END,
  CASE WHEN regexp_full_match(trim(budgeted_start), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN CAST(try_strptime(trim(budgeted_start), '%m/%d/%Y') AS DATE) END,
  CASE WHEN regexp_full_match(trim(budgeted_start), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
    THEN CAST(try_strptime(trim(budgeted_start), '%m/%d/%y') AS DATE) END) END"""

NORMALISE_START_DATES_SQL = f"""SELECT run_date, req_id, budgeted_start,
  {START_DATE_SQL} AS start_date, strftime({START_DATE_SQL}, '%Y-%m-%d') AS start_text
FROM review_rows WHERE feed = 'B'"""

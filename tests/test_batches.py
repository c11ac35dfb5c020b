"""Daily review batches of feeds B and C keep only what the runs promise."""

from __future__ import annotations

import duckdb
import pytest

from conftest import data_root
from reqsync.plans import batches


def _sql(root: str, q: str):
    con = duckdb.connect()
    for t in ("feed_b", "feed_c", "known_jobs", "team_roster"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(q).fetchall()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feed_b_batch_is_new_open_recent(spark, tables):
    root = f"{data_root()}/{tables}"
    got = batches.openings_feed_b(spark, root)
    assert got.columns == list(batches.BATCH_B_COLUMNS) and len(got.columns) == 25
    keys = {r.req_number for r in got.select("req_number").collect()}
    allowed = {r[0] for r in _sql(root, r"""
        WITH d AS (SELECT max(export_date) AS d FROM feed_b),
        k AS (SELECT TRY_CAST(regexp_extract(trim(req_number), '^[0-9]+') AS BIGINT) AS key, *
          FROM feed_b WHERE regexp_full_match(trim(req_number), '[0-9]+(\.0+)?'))
        SELECT key FROM k, d WHERE export_date = d.d
          AND ((phase = 'Open' AND state IN ('Unposted', 'Posted', 'Not Posted'))
            OR (phase = 'Job formatting' AND state = 'In Progress'))
          AND CAST(created_at AS DATE) >= d.d - INTERVAL 100 DAY
          AND key NOT IN (SELECT TRY_CAST(regexp_extract(trim(req_key), '^[0-9]+') AS BIGINT)
            FROM known_jobs WHERE feed = 'B' AND regexp_full_match(trim(req_key), '[0-9]+(\.0+)?'))""")}
    assert keys and keys <= allowed
    assert got.count() == got.distinct().count()


def test_feed_b_job_name_ends_with_key(spark):
    rows = batches.openings_feed_b(spark, f"{data_root()}/odd").collect()
    for r in rows:
        assert r.job_name.endswith(f" - {r.req_number}")
        assert r.fte in ("PRN", "Per Diem", "Full Time", "Part Time", "")


def test_retired_feed_b_batch_layout(spark):
    got = batches.openings_feed_b0(spark, f"{data_root()}/odd")
    assert got.columns == list(batches.BATCH_B0_COLUMNS) and len(got.columns) == 25
    for r in got.collect():
        assert r.fte in ("Full Time", "Per Diem", "PRN", "Part Time")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feed_b_rejects_and_batch_cover_the_day(spark, tables):
    """On the latest day, every line is either rejected or a batch candidate, never both."""
    from pyspark.sql import functions as F
    root = f"{data_root()}/{tables}"
    day = batches.latest_export_date(spark, root, "feed_b")
    rejects = batches.feed_b_rejects(spark, root).where(F.col("run_date") == F.lit(day))
    lines = batches.read_table(spark, root, "feed_b").where(F.col("export_date") == F.lit(day))
    r = rejects.select(F.col("source_file").alias("_f"), F.col("req_number").alias("_n")).distinct()
    kept = lines.join(r, (lines.source_file == r._f) & lines.req_number.eqNullSafe(r._n),
                      "left_anti")
    kept_keys = {str(int(float(x.req_number.strip()))) for x in kept.collect()}
    batch = {str(x.req_number) for x in batches.openings_feed_b(spark, root).collect()}
    assert kept_keys == batch
    reasons = {x.reason for x in rejects.select("reason").distinct().collect()}
    assert reasons <= {"bad_key", "not_open", "already_known", "no_created_at", "too_old",
                       "recruiter_not_admitted"}


def test_feed_b_digest_matches_rejects_and_batch(spark):
    from pyspark.sql import functions as F
    root = f"{data_root()}/odd"
    digest = {r.run_date: r for r in batches.feed_b_run_digest(spark, root).collect()}
    per_day = {r.run_date: r["count"] for r in
               batches.feed_b_rejects(spark, root).groupBy("run_date").count().collect()}
    for day, r in digest.items():
        rejected = sum(r[f"n_{x}"] for x in ("bad_key", "not_open", "already_known",
                                              "no_created_at", "too_old",
                                              "recruiter_not_admitted"))
        assert rejected == per_day.get(day, 0) <= r.n_lines
    day = batches.latest_export_date(spark, root, "feed_b")
    batch = batches.openings_feed_b(spark, root).select("req_number").distinct().count()
    assert digest[day].n_candidates == batch
    assert digest[day].status == ("empty" if batch == 0 else "over_cap" if batch > 500 else "ok")

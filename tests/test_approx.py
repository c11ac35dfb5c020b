"""Sketch-based reports stay within their stated error of the exact answer."""

from __future__ import annotations

import pytest

from compare import duck
from conftest import data_root
from reqsync.plans import feed_a, feed_c
from reqsync.plans.common import FEED_A_CTES, salary_sql
from reqsync.plans.feed_c import coded_title_sql


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_candidates_within_five_percent(spark, tables):
    root = f"{data_root()}/{tables}"
    got = {r.export_date: r.n_candidates
           for r in feed_c.approx_distinct_candidates(spark, root).collect()}
    exact = dict(duck(root).execute(
        "SELECT export_date, count(DISTINCT candidate_id) FROM feed_c GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_salary_quantiles_within_five_percent(spark, tables):
    root = f"{data_root()}/{tables}"
    got = {r.pay_grade: (r.p50, r.p90)
           for r in feed_a.approx_salary_quantiles(spark, root).collect()}
    con = duck(root)
    vals = con.execute(f"""WITH {FEED_A_CTES},
        v AS (SELECT DISTINCT pay_grade, key, {salary_sql('salary_range')} AS sh FROM ca
              WHERE status = 'Open')
        SELECT pay_grade, list(sh ORDER BY sh) FROM v WHERE sh IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {g for g, _ in vals}
    for grade, xs in vals:
        for q, est in zip((0.5, 0.9), got[grade]):
            rank = max(1, -(-int(q * len(xs) * 1000000) // 1000000))
            exact = xs[min(len(xs), rank) - 1]
            assert abs(est - exact) <= 0.05 * abs(exact)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_hitter_titles(spark, tables):
    root = f"{data_root()}/{tables}"
    got = {r.job_name: r.n_lines for r in feed_c.approx_top_titles(spark, root).collect()}
    con = duck(root)
    total = con.execute("SELECT count(*) FROM feed_c").fetchone()[0]
    exact = dict(con.execute(f"""SELECT {coded_title_sql('title')} AS j, count(*) FROM feed_c
        WHERE title IS NOT NULL GROUP BY 1""").fetchall())
    for name, n in exact.items():
        if n >= 0.01 * total:
            assert name in got and abs(got[name] - n) <= 0.01 * n
        if n < 0.005 * total:
            assert name not in got

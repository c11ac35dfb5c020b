"""Evening loads append each new requisition once; reruns append nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from reqsync.plans import load, registry
from reqsync.sources.tables import read_table


@pytest.mark.parametrize("feed", ["A", "B", "C"])
def test_rerun_appends_nothing(spark, scratch, feed):
    root = f"{data_root()}/odd"
    day = load.latest_run_date(spark, root, feed)
    first = load.load_batch(spark, root, feed, day, scratch)
    loaded = [r.req_id for r in first["loaded"].select("req_id").collect()]
    assert first["n_loaded"] == len(loaded) == len(set(loaded)) > 0
    table = spark.read.schema("feed string, run_date date, req_id string, reason string")
    rejects = table.parquet(f"{scratch}/rejects").collect()
    second = load.load_batch(spark, root, feed, day, scratch)
    assert second["n_loaded"] == 0
    assert sorted(table.parquet(f"{scratch}/rejects").collect(), key=str) == sorted(rejects, key=str)
    jobs = spark.read.parquet(f"{scratch}/jobs_{feed}")
    assert jobs.count() == jobs.select("req_id").distinct().count() == len(loaded)


def test_created_contacts_are_new_and_distinct(spark):
    root = f"{data_root()}/odd"
    got = registry.get_or_create_contacts(spark, root)
    created = got.where(F.col("status") == "created").select("contact_id", "contact_name").distinct()
    ids = [r.contact_id for r in created.collect()]
    names = [r.contact_name.lower() for r in created.collect()]
    assert len(ids) == len(set(ids)) and len(names) == len(set(names))
    existing = {r.contact_id for r in read_table(spark, root, "contacts").collect()}
    assert not set(ids) & existing
    assert got.where((F.col("status") == "none") & F.col("contact_id").isNotNull()).count() == 0


@pytest.mark.parametrize("feed", ["A", "C"])
def test_preview_matches_a_fresh_load(spark, scratch, feed):
    root = f"{data_root()}/odd"
    day = load.latest_run_date(spark, root, feed)
    preview = (load.load_preview(spark, root)
               .where((F.col("feed") == feed) & (F.col("run_date") == F.lit(day))).first())
    result = load.load_batch(spark, root, feed, day, scratch)
    assert preview.n_to_load == result["n_loaded"]
    rejected = sum(preview[f"n_{r}"] for r in load.LOAD_REASONS)
    assert rejected == result["n_failed"]


@pytest.mark.parametrize("feed", ["A", "C"])
def test_replay_outcomes_match_loading_day_by_day(spark, scratch, feed):
    root = f"{data_root()}/odd"
    days = sorted(r.run_date for r in read_table(spark, root, "review_rows")
                  .where(F.col("feed") == feed).select("run_date").distinct().collect())[:3]
    replay = {r.run_date: r for r in load.load_replay_outcomes(spark, root)
              .where(F.col("feed") == feed).collect()}
    for day in days:
        result = load.load_batch(spark, root, feed, day, scratch)
        got = replay[day]
        assert got.n_loaded == result["n_loaded"], day
        assert sum(got[f"n_{r}"] for r in load.LOAD_REASONS) == result["n_failed"], day
        made = spark.read.parquet(f"{scratch}/contacts").count()
        assert sum(replay[d].n_contacts_created for d in days if d <= day) == made, day

"""Missed evenings are caught up once, and every reviewed row is accounted for."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duck, rows
from conftest import data_root
from reqsync.operators.repeats import one_per_key
from reqsync.plans import catch_up
from reqsync.sources.tables import read_table


def test_each_row_is_kept_or_surplus(spark):
    rng = random.Random(3)
    data = [(rng.choice(["a", "b", None]), rng.choice([1, 2, None]), rng.choice(["x", "y"])) for _ in range(200)]
    kept, surplus = one_per_key(spark.createDataFrame(data, "k string, n int, t string"), ["k"], first=("t",))
    kept, surplus = kept.collect(), surplus.collect()
    assert Counter(map(tuple, kept + surplus)) == Counter(data)
    assert sorted((r.k for r in kept), key=str) == sorted({d[0] for d in data}, key=str)
    assert {r.t for r in kept} == {"x"}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_loads_first_usable_days_and_then_nothing(spark, scratch, tables):
    root = f"{data_root()}/{tables}"
    loaded = catch_up.load_missed_batches(spark, root, scratch)
    want = duck(root).execute(catch_up.LOADABLE_KEYS_SQL).df()
    assert rows(loaded.select("feed", "req_key", "run_date").toPandas()) == rows(want)
    assert loaded.where(F.col("owner_id").isNull() | F.col("salary_high").isNull()).count() == 0

    def held(name):
        return sorted(map(str, spark.read.parquet(f"{scratch}/{name}").collect()))

    review = read_table(spark, root, "review_rows")
    outcomes = spark.read.parquet(f"{scratch}/outcomes").collect()
    assert len(outcomes) == review.select("feed", "run_date").distinct().count()
    assert all(r.n_rows == r.n_loaded + r.n_rejected for r in outcomes)
    assert sum(r.n_rows for r in outcomes) == review.count()
    assert sum(r.n_rejected for r in outcomes) == len(held("rejects"))
    contacts = {r.contact_id for r in spark.read.parquet(f"{scratch}/contacts").collect()}
    contacts |= {r.contact_id for r in read_table(spark, root, "contacts").collect()} | {None}
    assert {r.contact_id for r in loaded.collect()} <= contacts

    before = {name: held(name) for name in ("jobs", "rejects", "contacts", "outcomes")}
    assert catch_up.load_missed_batches(spark, root, scratch).count() == 0
    assert {name: held(name) for name in before} == before


def test_a_broken_run_is_finished_without_loading_twice(spark, scratch, monkeypatch):
    root = f"{data_root()}/odd"
    append = catch_up.files.append_new

    def append_and_fail(*args):
        append(*args)
        raise OSError("made up: the cluster went away")

    monkeypatch.setattr(catch_up.files, "append_new", append_and_fail)
    with pytest.raises(OSError, match="went away"):
        catch_up.load_missed_batches(spark, root, scratch)
    monkeypatch.undo()
    assert catch_up.load_missed_batches(spark, root, scratch).count() == 0
    jobs = spark.read.parquet(f"{scratch}/jobs")
    n_loaded = spark.read.parquet(f"{scratch}/outcomes").agg(F.sum("n_loaded")).first()[0]
    assert jobs.count() == jobs.select("feed", "req_key").distinct().count() == n_loaded > 0

"""Owners of registry jobs follow the client's recruiters; ranking spans all ranges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_root
from reqsync.operators.ranking import ranked
from reqsync.plans import ownership


def test_no_change_is_left_once_the_owners_are_written(spark, scratch):
    tables = f"{data_root()}/odd"
    changes = ownership.registry_owner_changes(spark, tables, f"{scratch}/out").collect()
    assert changes and {c.feed for c in changes} == {"A", "B", "C"}

    before = {r.job_id: r for r in spark.read.parquet(f"{tables}/known_jobs.parquet").collect()}
    after = {r.job_id: r for r in spark.read.parquet(f"{scratch}/out/jobs").collect()}
    moved = {c.job_id: c.new_owner_id for c in changes}
    assert {k: r.asDict() for k, r in after.items()} == {
        k: r.asDict() | ({"owner_id": moved[k]} if k in moved else {}) for k, r in before.items()}

    updated = f"{scratch}/tables"
    os.mkdir(updated)
    for name in os.listdir(tables):
        if name != "known_jobs.parquet":
            os.symlink(f"{tables}/{name}", f"{updated}/{name}")
    os.symlink(f"{scratch}/out/jobs", f"{updated}/known_jobs.parquet")
    assert ownership.registry_owner_changes(spark, updated, f"{scratch}/again").count() == 0


def test_ranks_are_gapless_over_many_ranges(spark):
    rows = spark.range(0, 5000, numPartitions=7).select(
        F.col("id"), F.when(F.col("id") % 3 > 0, F.lit(1)).otherwise(F.col("id") % 50).alias("n"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ranked(rows, F.col("n").desc(), F.col("id")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = sorted(((r.n, r.id) for r in got), key=lambda r: (-r[0], r[1]))
    assert [(r.n, r.id) for r in sorted(got, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in got) == list(range(1, 5001))


def test_an_empty_table_has_no_ranks(spark):
    assert ranked(spark.range(0), F.col("id")).collect() == []

"""Hand-derived unit cases, one small frame per operator. All rows are made up for the test."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from reqsync.functions.dates import date_stamp, normalise_date
from reqsync.functions.keys import prefix_key, whole_number_key
from reqsync.functions.numbers import annualise, range_midpoint, round_even, to_whole
from reqsync.functions.text import (base_title, coded_title, first_two_tokens, location_parts,
                                    shorten_title, strip_badge)
from reqsync.operators import resolve
from reqsync.operators.reconcile import new_records, parts_like_ids, shadowed_keys
from reqsync.sources.files import select_batch


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_whole_number_keys(spark):
    feed = spark.createDataFrame([("123",), ("124",), ("x",)], "r string").withColumn(
        "key", whole_number_key(F.col("r")))
    known = spark.createDataFrame([("123.0",)], "r string").select(
        whole_number_key(F.col("r")).alias("key"))
    assert [r.key for r in new_records(feed, known, "key").collect()] == [124]
    assert feed.where(F.col("key").isNull()).count() == 1


def test_prefix_and_shadowed_ids(spark):
    assert _one(spark, ["100001", "1234", "R12345"], prefix_key) == ["JR_100001", "1234", "R12345"]
    ids = spark.createDataFrame([("R12",), ("R123",), ("R40",)], "req_id string")
    assert [r.req_id for r in shadowed_keys(ids, "req_id").collect()] == ["R12"]


def test_only_parts_that_look_like_ids_are_compared(spark):
    ids = spark.createDataFrame([(1, i) for i in ("JR_1234", "R12", "R1245", "5")], "day int, req_id string")
    parts = parts_like_ids(ids, "req_id", ["day"]).distinct().collect()
    assert sorted((r["_container"], r.req_id) for r in parts) == [("R1245", "5"), ("R1245", "R12")]


def test_salary_midpoints(spark):
    got = _one(spark, ["$80,000 - $120,001", "80000-120000", "80,000.00 - 120,000.00", "$80,000",
                       "45.50 - 60.25", "1,200,000 - 1,500,000", "TBD"], range_midpoint)
    assert got == [100000.5, 100000.0, 100000.0, 40.0, 47.5, 1350.0, None]


def test_location_words(spark):
    df = spark.createDataFrame([("Springfield, IL",), ("Home - USA_REM",), ("San Jose, CA",)],
                               "v string")
    region, state, _ = location_parts(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(region, state).collect()]
    assert got == [("Springfield", "IL"), ("Home", "REMOTE"), ("San", "Jose")]


def test_titles(spark):
    assert _one(spark, ["Nurse - Nights", "X-Ray Tech", "Nurse"], base_title) == \
        ["Nurse", "X", "Nurse"]
    assert _one(spark, ["R200 Porter (Open)", "R201 X-Ray Tech - Days (Open)",
                        "JR_100001 Lab Tech - PRN (Open)"], coded_title) == \
        ["Porter", "X Ray Tech", "Lab Tech   PRN"]
    t70 = ("a," * 35)[:70]
    t71 = ("a," * 36)[:71]
    assert _one(spark, [t70, t71], shorten_title) == [t70, t71.replace(",", "")]


def test_names(spark):
    assert _one(spark, ["Stone, Ada Q", "Mary Ann Reed", "Solo"], first_two_tokens) == \
        ["Stone, Ada", "Mary Ann", "Solo"]
    assert _one(spark, ["Ada Stone (10001)[C]", "Ada Stone"], strip_badge) == \
        ["Ada Stone", "Ada Stone"]


def test_numbers(spark):
    assert _one(spark, ["99,999.5"], to_whole) == [99999]
    assert _one(spark, [2.5, 3.5], round_even, "v double") == [2.0, 4.0]
    assert _one(spark, ["$25.50"], annualise) == [53040.0]


def test_dates(spark):
    got = _one(spark, [None, "3/5/2024"], normalise_date)
    assert got == [datetime.date(1901, 1, 1), datetime.date(2024, 3, 5)]
    d = [datetime.date(2024, 1, 5)]
    assert _one(spark, d, date_stamp, "v date") == ["20240105"]
    assert _one(spark, d, lambda c: date_stamp(c, "short"), "v date") == ["1.5.24"]


def test_recruiter_tiers(spark):
    users = spark.createDataFrame(
        [(1, "Ada Stone", "Ada", "Stone", True, "Coach A"),
         (2, "Bo Stone", "Bo", "Stone", True, "Coach B"),
         (3, "Cy Reed", "Cy", "Reed", True, "Coach C")],
        "user_id long, name string, first_name string, last_name string, is_active boolean, "
        "coach string")
    names = spark.createDataFrame([("Reed, X",), ("Stone, Bo",), ("Stone, Di",), ("Cy Reed",)],
                                  "recruiter string")
    owners = {r.recruiter: r.owner for r in resolve.resolve_recruiter(names, users).collect()}
    assert owners["Reed, X"] == "Cy Reed" and owners["Stone, Bo"] == "Bo Stone"
    admitted = {r.recruiter: r.admitted for r in resolve.admit_recruiters(names, users).collect()}
    assert admitted == {"Reed, X": True, "Stone, Bo": True, "Stone, Di": False, "Cy Reed": False}


def test_employee_containment(spark):
    emps = spark.createDataFrame([(1, "Ada", "Stone"), (2, "Bo", "Stoner")],
                                 "employee_id long, first_name string, last_name string")
    names = spark.createDataFrame([("Bo Stone",), ("Zed Stoner",), ("Zed Stone",)],
                                  "recruiter string")
    got = {r.recruiter: r.employee_id for r in resolve.resolve_employee(names, emps).collect()}
    assert got == {"Bo Stone": 2, "Zed Stoner": 2, "Zed Stone": None}


def test_owner_ids(spark):
    users = spark.createDataFrame([(1, "Ada Stone")], "user_id long, name string")
    names = spark.createDataFrame([("Ada Stone",), ("A. Stone",), ("Nobody",)], "owner string")
    names = names.withColumn("_fallback", resolve.owner_fallback(F.col("owner"), F.lit("A")))
    got = {r.owner: (r.user_id, r.match) for r in resolve.resolve_user(names, users).collect()}
    assert got == {"Ada Stone": (1, "exact"), "A. Stone": (1, "suffix"), "Nobody": (None, "none")}


def test_contacts_created_once(spark):
    contacts = spark.createDataFrame([], "contact_id long, name string, first_name string, "
                                         "last_name string")
    names = spark.createDataFrame([("Bo Reed",), ("Bo Reed",), ("Mary Ann Reed",), ("Solo",)],
                                  "contact string")
    resolved, created = resolve.get_or_create_contacts(names, contacts)
    assert sorted(r.name for r in created.collect()) == ["Bo Reed", "Mary Ann"]
    got = {r.contact: r for r in resolved.collect()}
    assert got["Solo"].contact_id is None and got["Solo"].status == "none"
    assert got["Bo Reed"].status == "created" and got["Mary Ann Reed"].status == "created"


def test_batch_selection_by_stamp(spark):
    batches = spark.createDataFrame([("A", "opens_A_20240105.csv"), ("A", "opens_A_20241105.csv")],
                                    "feed string, source_file string")
    got = [r.source_file for r in select_batch(batches, "A", "2024-01-05").collect()]
    assert got == ["opens_A_20240105.csv"]

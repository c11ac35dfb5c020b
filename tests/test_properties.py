"""Properties on generated inputs: operators agree with brute force, whatever the partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reqsync.operators.reconcile import new_records, shadowed_keys

IDS = st.lists(st.text(alphabet="R12_J", min_size=1, max_size=5), min_size=1, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(ids=IDS, parts=st.integers(min_value=1, max_value=7))
def test_shadowed_ids_match_brute_force(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "req_id string").repartition(parts)
    got = {r.req_id: (r.shadowed_by, r.n_containing)
           for r in shadowed_keys(df, "req_id").collect()}
    distinct = set(ids)
    want = {}
    for a in distinct:
        hits = sorted(b for b in distinct if b != a and a in b)
        if hits:
            want[a] = (hits[0], len(hits))
    assert got == want


@SETTINGS
@given(feed=st.lists(st.one_of(st.none(), st.integers(0, 9)), max_size=30),
       known=st.lists(st.one_of(st.none(), st.integers(0, 9)), max_size=10),
       parts=st.integers(min_value=1, max_value=5))
def test_new_seen_and_keyless_partition_the_feed(spark, feed, known, parts):
    f = spark.createDataFrame([(k,) for k in feed], "key long").repartition(parts)
    k = spark.createDataFrame([(x,) for x in known], "key long")
    new = sorted(r.key for r in new_records(f, k, "key").collect())
    known_set = {x for x in known if x is not None}
    assert new == sorted(x for x in feed if x is not None and x not in known_set)
    seen = [x for x in feed if x is not None and x in known_set]
    keyless = [x for x in feed if x is None]
    assert len(new) + len(seen) + len(keyless) == len(feed)

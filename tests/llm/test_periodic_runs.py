"""Periodic runs against a search of every period."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reqsync.llm.periodic_runs import find_runs, periodic_runs, run_report


def _expected(ids, shortest):
    """Stretches that keep each period as long as they can; the smallest period of a stretch counts."""
    runs = {}
    for period in range(1, len(ids) // 2 + 1):
        i = 0
        while i + period < len(ids):
            j = i
            while j + period < len(ids) and ids[j] == ids[j + period]:
                j += 1
            if j > i and j - i + period >= max(shortest, 2 * period):
                runs.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 12), st.integers(1, 6))
def test_equals_a_search_of_every_period(ids, shortest, times):
    ids = ids * times
    assert find_runs(np.array(ids, np.int64), shortest) == _expected(ids, shortest)


def test_long_repetitive_texts_stay_cheap():
    rng = random.Random(2)
    one_word = find_runs(np.zeros(100_000, np.int64))
    assert one_word == [(0, 100_000, 1)]
    passage = list(range(30))
    spread = [x for i in range(3000) for x in (100 + rng.randrange(10 ** 6), *passage)]
    assert find_runs(np.array(spread)) == []


def test_collapsed_texts_and_digests(spark):
    line = "buy now and save a lot today"
    docs = [(1, f"start {line} {line}\n{line} end"), (2, "plain  text\tonly"), (3, None), (4, ""),
            (5, "no " * 12), (5, "no " * 11), (None, "é é " * 20)]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("runs", F.lit(1))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(df).collect()]
    assert got == [(1, [(1, 21, 7)], f"start {line} end"), (2, [], "plain text only"), (3, [], ""), (4, [], ""),
                   (5, [(0, 12, 1)], "no"), (5, [], " ".join(["no"] * 11)), (None, [(0, 20, 1)], "é é")]
    first, second = run_report(df.limit(2)).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 1, 1, 21, 7, 3000, digest("1,21,7\n"), digest(f"start {line} end"))
    assert tuple(second) == (2, 0, None, None, None, None, digest(""), digest("plain text only"))
    assert periodic_runs(df.limit(0)).collect() == []

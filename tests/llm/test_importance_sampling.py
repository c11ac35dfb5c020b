"""Importance resampling and the radix sort against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from reqsync.llm import importance_sampling
from reqsync.llm.importance_sampling import BUCKETS, feature_buckets, resample
from reqsync.llm.radix_sort import with_ranks

TARGET = ["the quick brown fox jumps over the lazy dog", "a lazy dog sleeps all day, the fox runs", None]


def _features(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _bucket(feature):
    return crc32(feature.encode()) % BUCKETS


def _expected(docs, target, min_words=20):
    s, t = Counter(), Counter()
    for counts, texts in ((s, [text for _, text in docs]), (t, target)):
        for text in texts:
            counts.update(map(_bucket, _features(text)[1]))
    n_s, n_t = sum(s.values()) + BUCKETS, sum(t.values()) + BUCKETS
    rows, eligible = [], []
    for doc_id, text in docs:
        n_words, features = _features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t)))
                     for b in map(_bucket, features))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([doc_id, len(features), weight, score, None])
        if n_words >= min_words:
            eligible.append(rows[-1])
    eligible.sort(key=lambda r: (-r[3], r[0]))
    for i, row in enumerate(eligible[:len(eligible) * 5 // 100]):
        row[4] = i + 1
    return sorted(map(tuple, rows))


def test_equals_plain_python_on_odd_texts(spark):
    rng = random.Random(5)
    vocabulary = "the fox dog lazy Éa éa día DAY 42 x".split()
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(15, 60)))) for i in range(-40, 160)]
    docs += [(200, None), (201, ""), (202, "?! \n\t--"), (203, "one"), (204, "a,b\x00c")]
    df = (spark.createDataFrame(docs, "doc_id long, text string")
          .withColumns({"rank": F.lit("x"), "weight": F.lit(0), "place_": F.lit(1)}))
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = sorted(map(tuple, resample(df, target).collect()))
    assert got == _expected(docs, TARGET)
    assert sum(row[4] is not None for row in got) > 3


def test_features_do_not_depend_on_the_parts_of_a_long_text(monkeypatch):
    text = " ".join(f"w{i % 7} é{i % 3}" for i in range(300))
    monkeypatch.setattr(importance_sampling, "_PART_BYTES", 1)
    n_words, buckets = feature_buckets(text.encode())
    words, features = _features(text)
    assert n_words == words and sorted(buckets) == sorted(map(_bucket, features))


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "w " * 30), (1, "w " * 30)], "doc_id long, text string")
    none = docs.limit(0)
    assert resample(none, docs).collect() == []
    rows = {r.doc_id: r for r in resample(docs, none).collect()}
    assert rows[None].score is None and rows[None].rank is None and rows[1].score is not None


def test_ranks_follow_both_keys(spark):
    rng = random.Random(1)
    rows = [(rng.choice([-3, 0, 7, 2 ** 40]), rng.randint(-9999, 9999)) for _ in range(3000)]
    rows += [(7, 5)] * 20
    df = spark.createDataFrame(rows, "a long, b long").repartition(7)
    got = with_ranks(df, [F.bitwise_not("a"), F.col("b")]).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r.a, r.b) for r in got] == sorted(rows, key=lambda r: (-r[0], r[1]))


def test_ranks_of_keys_from_end_to_end_of_a_long(spark):
    values = [2 ** 63 - 1, -2 ** 63, 0, -1, 1]
    df = spark.createDataFrame([(v,) for v in values], "a long")
    got = with_ranks(df, [F.col("a")]).orderBy("rank").collect()
    assert [r.a for r in got] == sorted(values)
    assert with_ranks(df.limit(0), [F.col("a")]).collect() == []

"""Passages found through the positional index against a search of every window."""

import random
import re

from pyspark.sql import functions as F

from reqsync.llm.phrase_index import build_index, contamination, find_passages, passages


def _words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def _expected(docs, items, window):
    rows = []
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            item = _words(item)
            size = min(window, len(item))
            for k in range(len(item) - size + 1 if item else 0):
                for i in range(len(words) - size + 1):
                    if words[i:i + size] == item[k:k + size]:
                        hit.update(range(i, i + size))
                        found.add(item_id)
        rows.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(rows, key=repr)


def test_equals_a_search_of_every_window(spark):
    rng = random.Random(3)
    common = ["a", "b", "the"]
    items = [(i, " ".join(rng.choices(common + [f"rare{i}", f"odd{i % 4}"], k=rng.randint(3, 30))))
             for i in range(12)]
    items += [(20, "Short one!"), (21, "short ONE"), (22, None), (23, "..."), (24, "the the the the"),
              (None, "nobody named this"), (3, "an id of two items")]
    docs = [(i, " ".join(rng.choices(common, k=40))) for i in range(10)]
    for i in range(10, 60):
        words = _words(rng.choice(items)[1])
        cut = rng.randint(0, max(len(words) - 6, 0))
        docs.append((i, " ".join([*rng.choices(common, k=5), *words[cut:cut + 14], "end", *words])))
    docs += [(60, None), (61, ""), (62, "The, the; the the the"), (63, "short"), (10, docs[10][1]),
             (None, "so nobody named this")]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("word", F.lit("x"))
    got = contamination(df, spark.createDataFrame(items, "item_id long, text string"), window=6)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got.collect()),
                  key=repr) == _expected(docs, items, 6)


def test_rare_words_at_their_distance_are_a_proximity_match(spark):
    item = "one two three four five six seven eight nine ten"
    near = item.replace("five", "5")
    docs = spark.createDataFrame([(1, "so " + item), (2, near), (3, "five and five")],
                                 "doc_id long, text string")
    found = passages(spark.createDataFrame([(7, item)], "item_id long, text string"))
    index = build_index(docs)
    rows = (find_passages(index, found).join(index.where("word = ''").select("row", "doc_id"), "row")
            .groupBy("doc_id", "exact").agg(F.count("*").alias("n")).collect())
    assert {(r.doc_id, r.exact, r.n) for r in rows} == {(1, True, 10), (2, False, 9)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "some words")], "item_id string, text string")
    assert contamination(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
    assert [tuple(r) for r in contamination(docs, items).collect()] == [(1, 2, 2, ["x"])]

"""Chat records of known layouts convert whatever other fields they carry.

All records are made up for the test.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from reqsync.llm import chat_format

TURNS = [("user", "q"), ("assistant", "a")]
RECORDS = [
    ({"id": 7, "conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, TURNS),
    ({"messages": [{"role": "user", "content": "q", "name": "x"}, {"role": "assistant", "content": "a"}],
      "meta": {"source": "s", "tags": []}}, TURNS),
    ({"instruction": "q", "output": "a", "source": "s"}, TURNS),
    ({"instruction": "q", "input": "", "output": "a", "lang": None}, TURNS),
    ({"prompt": "q", "completion": "a", "score": 0.5}, TURNS),
    ({"role": None, "text": None}, [(None, None)]),
    ({"messages": []}, None),
    ({"title": "x"}, None),
    ({"prompt": "q", "output": "a"}, None),
    (None, None),
]


def _records(spark):
    rows = [(i, None if r is None else json.dumps(r)) for i, (r, _) in enumerate(RECORDS)]
    return spark.createDataFrame(rows, "layout long, json string").select(
        "layout", F.try_parse_json("json").alias("r"))


def test_extra_fields_do_not_matter(spark):
    got = chat_format.canonical_turns(_records(spark), "r")
    assert got.columns == ["layout", "r", "turns"]
    turns = {r.layout: r.turns and [tuple(t) for t in r.turns] for r in got.drop("r").collect()}
    assert turns == {i: want for i, (_, want) in enumerate(RECORDS)}


def test_records_without_turns_have_a_reason(spark):
    got = {r.layout: r.reason for r in
           chat_format.unmatched_records(_records(spark), "r").drop("r").collect()}
    assert got == {6: "no field of any layout", 7: "no field of any layout",
                   8: "fields of no single layout: $.output, $.prompt", 9: "no record"}

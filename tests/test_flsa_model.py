"""The overtime classifier predicts every unlabelled requisition and beats the majority label."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from conftest import data_root
from reqsync.plans import flsa_model


def test_predicts_each_unlabelled_key_once(spark):
    root = f"{data_root()}/odd"
    got = flsa_model.flsa_classifier(spark, root)
    rows = got.collect()
    keys = [r.req_number for r in rows]
    assert len(keys) == len(set(keys))
    want = duckdb.connect().execute(f"""
        WITH k AS (SELECT CASE WHEN regexp_full_match(trim(req_number), '[0-9]+(\\.0+)?')
          THEN TRY_CAST(regexp_extract(trim(req_number), '^[0-9]+') AS BIGINT) END AS key,
          export_date, classification FROM read_parquet('{root}/feed_b.parquet')),
        l AS (SELECT k.* FROM k JOIN (SELECT key, max(export_date) AS d FROM k
          WHERE key IS NOT NULL GROUP BY key) m ON k.key = m.key AND k.export_date = m.d)
        SELECT key FROM l GROUP BY key HAVING min(classification) IS NULL""").fetchall()
    assert set(keys) == {r[0] for r in want}
    for r in rows:
        assert 0.0 <= r.p_exempt <= 1.0
        assert (r.flsa == "Exempt") == (r.p_exempt >= 0.5)


def test_beats_majority_on_held_out_fifth(spark):
    report = flsa_model.flsa_holdout_report(spark, f"{data_root()}/odd").first()
    assert report.n_holdout > 0
    assert report.accuracy > report.majority_accuracy


def test_training_uses_labelled_keys_only(spark):
    reqs = flsa_model.labelled_requisitions(spark, f"{data_root()}/sf0.001")
    labels = {r[0] for r in reqs.select("flsa_label").distinct().collect()}
    assert labels <= {"Exempt", "Non-Exempt", None}
    assert reqs.where(F.col("flsa_label").isNull()).count() > 0

"""Upload loads against a sequential reference, and merge laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crease.operators import predictions as pred
from crease.schemas import PREDICTION_UPLOADS
from crease.sources.tables import read_raw


def sequential_report(rows):
    """Process uploads one by one, as a relational all-or-nothing file load would."""
    uploads = {}
    for r in rows:
        uploads.setdefault(r["upload_id"], []).append(r)
    stored = set()
    report = {}
    for uid in sorted(uploads, key=lambda u: (uploads[u][0]["uploaded_at"], u)):
        lines = uploads[uid]
        keys = [(r["match_id"], r["model_name"]) for r in lines]
        if any(r["match_id"] is None for r in lines):
            reason = "match_id_null"
        elif any(r["predicted_label"] not in (0, 1) for r in lines):
            reason = "label_not_binary"
        elif len(set(keys)) < len(keys):
            reason = "repeated_key"
        elif any(k in stored for k in keys):
            reason = "key_already_stored"
        else:
            reason = None
            stored.update(keys)
        report[uid] = ("accepted" if reason is None else "rejected", reason, len(lines))
    return report


def _check(spark, df):
    expected = sequential_report([r.asDict() for r in df.collect()])
    got = {r["upload_id"]: (r["status"], r["reason"], r["n_rows"])
           for r in pred.resolve_file_loads(df).collect()}
    assert got == expected


def test_file_load_matches_sequential_reference(spark, sf001):
    _check(spark, read_raw(spark, sf001, "prediction_uploads"))


def test_file_load_on_odd_rows(spark, odd_dir):
    _check(spark, read_raw(spark, odd_dir, "prediction_uploads"))


def test_file_load_chain_of_revisions(spark):
    # Made-up uploads: 1 is refused (bad label), so 2 is accepted, which blocks 3, which frees 4.
    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, t, "a.csv", 10, "RF", 2, 0.5, None),
        (2, t + dt.timedelta(hours=1), "b.csv", 10, "RF", 1, 0.5, None),
        (3, t + dt.timedelta(hours=2), "c.csv", 10, "RF", 1, 0.4, None),
        (3, t + dt.timedelta(hours=2), "c.csv", 11, "RF", 1, 0.4, None),
        (4, t + dt.timedelta(hours=3), "d.csv", 11, "RF", 0, 0.3, None),
        (5, t + dt.timedelta(hours=3), "e.csv", 11, "RF", 0, 0.3, None),
    ]
    _check(spark, spark.createDataFrame(rows, PREDICTION_UPLOADS))


def test_merge_is_order_free_and_idempotent(spark, sf001):
    uploads = read_raw(spark, sf001, "prediction_uploads")
    ids = [r[0] for r in uploads.select("upload_id").distinct().orderBy("upload_id").collect()]
    first_half = uploads.filter(F.col("upload_id").isin(ids[len(ids) // 2:]))
    second_half = uploads.filter(F.col("upload_id").isin(ids[: len(ids) // 2]))
    whole = pred.merge_predictions(uploads).merged
    staged = pred.merge_predictions(second_half, pred.merge_predictions(first_half).merged).merged
    replayed = pred.merge_predictions(uploads, whole).merged
    assert sorted(whole.collect()) == sorted(staged.collect()) == sorted(replayed.collect())


def test_probability_rounds_half_up_from_decimal_text(spark):
    df = spark.createDataFrame([(0.12345,), (0.5,), (1.5,), (None,)], "p double")
    got = [r[0] for r in df.select(pred.stored_form.__globals__["probability_decimal"](F.col("p"))).collect()]
    assert [str(v) if v is not None else None for v in got] == ["0.1235", "0.5000", "1.5000", None]

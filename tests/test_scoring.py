"""Request validation, parsing, coercion and scoring, batch and stream."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer

from crease.functions import request_json
from crease.functions.request_json import parse_body
from crease.schemas import FEATURES, SCORE_REQUESTS


def test_body_shapes():
    # Made-up request bodies covering each rejection shape.
    assert parse_body("not json")["error"] == "no_rows"
    assert parse_body("")["error"] == "no_rows"
    assert parse_body("{}")["error"] == "no_rows"
    assert parse_body('{"rows": []}')["error"] == "no_rows"
    assert parse_body('{"rows": 0}')["error"] == "no_rows"
    assert parse_body('{"rows": "0"}')["error"] == "bad_rows"
    assert parse_body('{"rows": {"a": 1}}')["error"] == "bad_rows"
    assert parse_body('{"rows": [1]}')["error"] == "bad_rows"
    assert parse_body('[{"rows": [{}]}]')["error"] == "no_rows"
    assert parse_body('{"rows": [{"a": NaN}]}')["error"] == "no_rows"
    ok = parse_body('{"rows": [{"b": 67.0, "a": "4.5"}, {"c": true, "a": null}]}')
    assert ok["error"] is None and ok["keys"] == ["b", "a", "c"]
    assert ok["elements"][0] == {"keys": ["b", "a"], "values": ["67.0", "4.5"]}
    assert ok["elements"][1] == {"keys": ["c", "a"], "values": ["true", None]}


def test_bodies_are_parsed_in_small_portions():
    # Made-up bodies, in one batch as large as Spark's.
    bodies = pd.Series(["{}", '{"rows": [{"a": 1}]}'] * 5000)
    parts = list(request_json._parse_bodies.func(iter([bodies])))
    assert max(map(len, parts)) <= request_json.BODIES_AT_ONCE
    assert [n for part in parts for n in part["error"]] == ["no_rows", None] * 5000


def _expected_validation(rows):
    """Brute force: first arrival per id, then the service's checks in Python."""
    first = {}
    for r in rows:
        key = (r["received_at"], r["body"])
        if r["request_id"] not in first or key < first[r["request_id"]]:
            first[r["request_id"]] = key
    out = {}
    for rid, (_, body) in first.items():
        try:
            doc = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError()))
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not doc.get("rows"):
            out[rid] = ("rejected", "no_rows")
        elif not isinstance(doc["rows"], list) or not all(isinstance(e, dict) for e in doc["rows"]):
            out[rid] = ("rejected", "bad_rows")
        elif any(all(f not in e for e in doc["rows"]) for f in FEATURES):
            out[rid] = ("rejected", "missing_columns")
        else:
            out[rid] = ("ok", None)
    return out


def _requests(spark, bodies, start=dt.datetime(2025, 1, 1)):
    rows = [(rid, start, start + dt.timedelta(minutes=i), body) for i, (rid, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, SCORE_REQUESTS)


def _linear_scorer(spark):
    statement = ("SELECT *, CAST(powerplay_runs > 50 AS DOUBLE) AS prediction, "
                 "powerplay_runs / 100.0 AS probability_class1 FROM __THIS__")
    empty = spark.createDataFrame([], ", ".join(f"{f} double" for f in FEATURES))
    return Pipeline(stages=[SQLTransformer(statement=statement)]).fit(empty)

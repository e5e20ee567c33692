"""One unusable input is rejected by itself; bodies and files here are made up."""

import datetime

from crease.functions.request_json import parse_body
from crease.sources.match_yaml import ingest_match_yaml


def test_deeply_nested_and_half_surrogate_bodies():
    assert parse_body("[" * 100_000)["error"] == "no_rows"
    parsed = parse_body('{"rows": [{"a\\ud83d": "b\\ud83d"}]}')
    assert parsed["error"] is None and parsed["keys"] == ["a?"] and parsed["elements"][0]["values"] == ["b?"]


def test_deeply_nested_file_and_overlong_match_number_are_quarantined(spark):
    now = datetime.datetime(2025, 1, 1)
    files = spark.createDataFrame([("drop/2025-01/1234567.yaml", now, "a: " + "[" * 5000),
                                   ("drop/2025-01/12345678901234567890.yaml", now, "a: 1")],
                                  "path string, modified_at timestamp, content string")
    assert ingest_match_yaml(files).quarantine.count() == 2

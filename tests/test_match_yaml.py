"""YAML drop-folder ingestion against a direct Python reading of the files."""

from __future__ import annotations

import datetime as dt
import re

import yaml

from crease.schemas import MATCH_YAML
from crease.sources.match_yaml import ingest_match_yaml, read_drop_folder
from crease.sources.tables import read_raw

# A made-up match file; ball keys 0.1 and 0.10 are different deliveries.
SAMPLE = """meta:
  revision: 1
info:
  dates:
  - 2020-05-01
  - 2020-05-02
  match_type: T20
  teams:
  - 'Side, A'
  - 'Side B'
  toss:
    decision: bat
    winner: 'Side B'
  venue: 'Oval ''North'''
innings:
- 1st innings:
    team: 'Side, A'
    deliveries:
    - 0.1:
        batsman: 'P Één'
        bowler: 'Q'
        runs:
          batsman: 4
          extras: 0
          total: 4
    - 0.10:
        batsman: 'P Één'
        bowler: 'Q'
        runs:
          batsman: 0
          extras: 1
          total: 1
        wicket:
          kind: caught
          player_out: 'P Één'
- 2nd innings:
    team: 'Side B'
    deliveries:
    - 12.10:
        batsman: 'R'
        bowler: 'S'
        runs:
          batsman: 6
          extras: 0
          total: 6
"""


def _files(spark, rows):
    return spark.createDataFrame(rows, MATCH_YAML)


def test_sample_file(spark):
    t = dt.datetime(2020, 5, 3)
    files = _files(spark, [
        ("drop/2020-05/123.yaml", t, SAMPLE),
        ("drop/resend/123.yaml", t + dt.timedelta(days=1), SAMPLE.replace("'Side B'\ninnings", "'Side B'\ninnings")),
        ("drop/2020-05/124.yaml", t, SAMPLE[:300]),      # cut off mid-way
        ("drop/README.txt", t, "notes"),
    ])
    result = ingest_match_yaml(files, checkpoint=False)
    header = result.matches.collect()
    assert len(header) == 1
    h = header[0]
    assert (h.match_id, h.date, h.team1, h.team2, h.venue, h.toss_winner) == (
        123, dt.date(2020, 5, 1), "Side, A", "Side B", "Oval 'North'", "Side B")
    balls = sorted((r.inning, r.over, r.ball, r.total_runs, r.wicket_type, r.batsman)
                   for r in result.deliveries.collect())
    assert balls == [(1, 0, 1, 4, None, "P Één"), (1, 0, 10, 1, "caught", "P Één"), (2, 12, 10, 6, None, "R")]
    assert [(r.path, r.reason) for r in result.quarantine.collect()] == [("drop/2020-05/124.yaml", "unparseable")]


def _python_reference(rows):
    latest = {}
    for r in rows:
        m = re.search(r"(^|/)([0-9]+)\.yaml$", r["path"])
        if not m:
            continue
        try:
            doc = yaml.load(r["content"], Loader=yaml.BaseLoader)
        except yaml.YAMLError:
            continue
        if not isinstance(doc, dict) or "info" not in doc or "innings" not in doc:
            continue
        key = int(m.group(2))
        if key not in latest or (r["modified_at"], r["path"]) > latest[key][0]:
            latest[key] = ((r["modified_at"], r["path"]), doc)
    balls = set()
    for match_id, (_, doc) in latest.items():
        for position, entry in enumerate(doc["innings"], start=1):
            for delivery in list(entry.values())[0].get("deliveries", []):
                (key, ball), = delivery.items()
                over, _, number = key.partition(".")
                balls.add((match_id, position, int(over), int(number), ball["batsman"],
                           int(ball["runs"]["total"])))
    return set(latest), balls


def test_drop_folder_matches_python_reading(spark, sf001):
    raw = read_raw(spark, sf001, "match_yaml")
    matches, balls = _python_reference([r.asDict() for r in raw.collect()])
    result = ingest_match_yaml(raw)
    assert {r.match_id for r in result.matches.collect()} == matches
    got = {(r.match_id, r.inning, r.over, r.ball, r.batsman, r.total_runs) for r in result.deliveries.collect()}
    assert got == balls
    assert result.deliveries.count() == len(balls)


def test_reading_a_real_folder(spark, scratch_dir):
    import os
    os.makedirs(f"{scratch_dir}/drop/2020-05")
    with open(f"{scratch_dir}/drop/2020-05/123.yaml", "w", encoding="utf-8") as handle:
        handle.write(SAMPLE)
    files = read_drop_folder(spark, scratch_dir)
    assert [r.path for r in files.collect()] == ["drop/2020-05/123.yaml"]
    assert ingest_match_yaml(files, checkpoint=False).deliveries.count() == 3

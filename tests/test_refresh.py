"""Incremental updates of the feature table against full rebuilds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crease.operators import features as feat
from crease.operators import load as load_ops
from crease.plans.refresh import FeatureStore
from crease.schemas import DELIVERIES, MATCH_INFO, MATCH_YAML
from crease.session import Workspace
from crease.sources.match_yaml import ingest_match_yaml


def match_file(match_id, day, teams, runs, hour, folder="drop"):
    """A made-up match file: the first side makes runs[0] in its innings, the second runs[1]."""
    def innings(name, total):
        return (f"  - {name}:\n      team: 'x'\n      deliveries:\n        - 1.1:\n            batsman: 'a'\n            bowler: 'b'\n"
                f"            runs:\n              batsman: {total}\n              extras: 0\n              total: {total}\n")
    content = (f"info:\n  dates:\n    - {day}\n  match_type: 'T20'\n  teams:\n    - '{teams[0]}'\n    - '{teams[1]}'\n"
               f"  venue: 'V'\ninnings:\n{innings('1st innings', runs[0])}{innings('2nd innings', runs[1])}")
    return f"{folder}/{match_id}.yaml", dt.datetime(2025, 1, 1, hour), content


def test_updates_equal_a_full_rebuild_in_any_order(spark, scratch_dir):
    # Made-up matches of three sides; files about old matches change the history of later ones.
    d = dt.date.fromisoformat
    headers = [(i, "T20", d(day), a, b, "V", a, "bat") for i, day, a, b in [
        (1, "2019-01-01", "A", "B"), (2, "2020-01-01", "B", "A"), (3, "2021-05-01", "A", "B"), (4, "2021-06-01", "A", "C"),
        (5, "2018-01-01", "B", "C"), (6, "2022-01-01", "C", "B")]] + [(7, "T20", None, "A", "B", "V", None, None)]
    balls = [(*h, inning, 1, 1, "a", "b", run, 0, run, None) for h in headers for inning, run in ((1, h[0] % 3), (2, 1))]
    matches, deliveries = spark.createDataFrame(headers, MATCH_INFO), spark.createDataFrame(balls, DELIVERIES)
    files = [
        match_file(20, "2018-06-01", "AB", (6, 4), 1), match_file(21, "2020-06-01", "BA", (1, 2), 2),
        match_file(20, "2018-06-01", "AC", (3, 4), 5, "drop/resend"),  # a later copy names another side
        match_file(4, "2021-06-02", "AC", (1, 0), 3),                  # conflicts with the header table
        ("drop/30.yaml", dt.datetime(2025, 1, 1, 4), "info: ["), ("drop/notes.txt", dt.datetime(2025, 1, 1, 6), "hello"),
        match_file(22, "2023-01-01", "CB", (1, 0), 7)]

    def frame(some):
        return spark.createDataFrame(some, MATCH_YAML)

    read = ingest_match_yaml(frame(files))
    rebuilt = feat.decided_matches(load_ops.load_matches(matches.unionByName(read.matches)).kept,
                                   feat.innings_totals(load_ops.load_deliveries(deliveries.unionByName(read.deliveries)).kept))
    want = sorted(map(str, feat.match_features(rebuilt).collect()))
    all_balls = load_ops.load_deliveries(deliveries.unionByName(read.deliveries)).kept.count()
    for n, arrivals in enumerate([[files], [files[4:], files[2:4], files[:2]], [[files[2]], [files[0]], [files[3], files[6], files[1]]]]):
        store = FeatureStore(Workspace(spark, f"{scratch_dir}/{n}"))
        store.build(matches, deliveries)
        for some in arrivals:
            store.add_files(frame(some))
        assert sorted(map(str, store.read("match_features").collect())) == want, n
        assert store.deliveries().count() == all_balls
        generations = store._generations()
        store.add_files(frame(arrivals[0]))
        assert store._generations() == generations
    assert {r["rule"] for r in store.read("quarantine").collect()} == {"conflicting_rows"}
    split = store.read("split_features").groupBy("split").agg(F.count("*").alias("n")).collect()
    assert sum(r["n"] for r in split) == store.read("match_features").where("date IS NOT NULL").count()

"""Column types, approximate profiles within their error, feature importance and the sigmoid of margins."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from crease.plans import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder() -> str:
    return f"{data_root()}/sf0.001"


def near_rank(values: list, found: float, q: float) -> bool:
    """Whether ``found`` is one of the values and lies within a hundredth of them from the wanted rank."""
    first, last = sum(v < found for v in values) + 1, sum(v <= found for v in values)
    wanted, slack = math.ceil(q * len(values)), 0.01 * len(values)
    return found in values and first - slack <= wanted <= last + slack


def test_column_types_follow_the_stored_order(spark, folder):
    rows = sorted(tables.column_types(spark, folder).collect(), key=lambda r: (r["table_name"], r["ordinal"]))
    matches = [(r["column_name"], r["data_type"]) for r in rows if r["table_name"] == "match_info"]
    balls = [(r["column_name"], r["data_type"]) for r in rows if r["table_name"] == "deliveries"]
    assert matches == [("match_id", "bigint"), ("match_type", "string"), ("date", "date"), ("team1", "string"), ("team2", "string"),
                       ("venue", "string"), ("toss_winner", "string"), ("toss_decision", "string")]
    assert balls == matches + [(c, "int") for c in ("inning", "over", "ball")] + [("batsman", "string"), ("bowler", "string")] + [
        (c, "int") for c in ("batsman_runs", "extra_runs", "total_runs")] + [("wicket_type", "string")]


def test_approximate_medians_are_near_the_middle(spark, folder):
    train = tables.split_rows(spark, folder).where("split = 'train'").collect()
    found = {r["feature"]: r for r in tables.approx_feature_medians(spark, folder).collect()}
    assert set(found) == {"powerplay_runs", "death_overs_runs", "head_to_head_win_pct"}
    for feature, row in found.items():
        values = [float(r[feature]) for r in train if r[feature] is not None]
        assert row["n_values"] == len(values) > 0 and near_rank(values, row["approx_median"], 0.5)


def test_approximate_innings_quantiles_are_near_their_rank(spark, folder):
    kinds = {r["match_id"]: r["match_type"] for r in tables.load_matches(spark, folder).collect()}
    totals = defaultdict(list)
    for row in tables.match_scores(spark, folder).where("inning = 1 and total_runs is not null").collect():
        if row["match_id"] in kinds:
            totals[kinds[row["match_id"]]].append(row["total_runs"])
    found = tables.approx_innings_quantiles(spark, folder).collect()
    assert {(r["match_type"], r["q"]) for r in found} == {(kind, q) for kind in totals for q in (0.1, 0.25, 0.5, 0.75, 0.9)}
    for row in found:
        assert row["n_innings"] == len(totals[row["match_type"]])
        assert near_rank(totals[row["match_type"]], row["value"], row["q"])


def test_approximate_batsmen_are_within_five_per_cent(spark, folder):
    side = F.when(F.col("inning") % 2 == 1, F.col("team1")).otherwise(F.col("team2"))
    exact = {r["team"]: r["n"] for r in tables.load_deliveries(spark, folder).groupBy(side.alias("team"))
             .agg(F.count_distinct("batsman").alias("n")).collect()}
    found = {r["team"]: r["approx_batsmen"] for r in tables.approx_batsmen_per_team(spark, folder).collect()}
    assert set(found) == set(exact) and all(abs(found[team] - n) <= 0.05 * n for team, n in exact.items())

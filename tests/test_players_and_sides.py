"""Careers, yearly strengths, run chases and repaired headers on small made-up rows, and against plain solutions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from crease.operators.players import player_records
from crease.operators.reconcile import repaired_headers
from crease.operators.strengths import team_strengths
from crease.plans import monitoring, tables
from crease.schemas import DELIVERIES, MATCH_INFO

DAY = dt.date(2020, 5, 1)
HEADER = (1, "T20", DAY, "Reds", "Blues", "Park", "Reds", "bat")


def _strengths(meetings: list[tuple[str, str]]) -> dict[str, float]:
    """Newton steps on the penalized loss of (winner, loser) pairs."""
    sides = sorted({s for m in meetings for s in m})
    x = np.zeros((len(meetings), len(sides)))
    for row, (winner, loser) in zip(x, meetings):
        row[sides.index(winner)], row[sides.index(loser)] = 1, -1
    s = np.zeros(len(sides))
    for _ in range(50):
        p = 1 / (1 + np.exp(x @ s))
        s -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(s)), s - x.T @ p)
    return dict(zip(sides, 1 / (1 + np.exp(-s))))


def test_strengths_of_a_year_minimize_the_penalized_loss(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        a, b = rng.choice(["A", "B", "C", "D", "E"], 2, replace=False)
        rows.append((i, dt.date(int(rng.integers(2018, 2021)), 3, 1), a, b, str(rng.choice([a, b], p=[0.7, 0.3]))))
    rows += [(900, dt.date(2005, 1, 1), "A", "B", "B"),  # the only match of its year
             (901, None, "A", "B", "A"), (902, DAY, "A", "A", "A")]
    schema = "match_id long, date date, team1 string, team2 string, winner string"
    found = {(r["team"], r["year"]): r for r in team_strengths(spark.createDataFrame(rows, schema)).collect()}
    counted = [r for r in rows if r[1] and r[2] != r[3]]
    assert set(found) == {(side, r[1].year) for r in counted for side in r[2:4]}
    for year in {r[1].year for r in counted}:
        own = [(r[4], r[3] if r[4] == r[2] else r[2]) for r in counted if r[1].year == year]
        for side, chance in _strengths(own).items():
            row = found[side, year]
            assert row["win_chance"] == pytest.approx(chance, abs=1e-7)
            assert (row["played"], row["won"]) == (sum(side in m for m in own), sum(side == m[0] for m in own))
    assert team_strengths(spark.createDataFrame([], schema)).count() == 0


def _ball(inning, over, ball, batsman, bowler, runs, extra, wicket, header=HEADER):
    return (*header, inning, over, ball, batsman, bowler, runs, extra, None if runs is None else runs + extra, wicket)


def test_careers_on_a_worked_match(spark):
    balls = [_ball(1, 0, 1, "Ann", "Bo", 4, 0, None), _ball(1, 0, 2, "Ann", "Bo", 0, 1, "run out"),
             _ball(1, 0, 3, "Cy", "Bo", None, 0, " LBW\t"), _ball(2, 0, 1, "Bo", "Ann", 6, 0, "retired hurt"),
             _ball(2, 0, 2, "Bo", "Bo", 1, 0, ""), _ball(3, 0, 1, "Zed", "Ann", 6, 0, None)]
    found = {r[0]: tuple(r[1:]) for r in player_records(spark.createDataFrame(balls, DELIVERIES)).collect()}
    assert found == {"Ann": (1, 1, 2, 4, 4, 1, 4.0, 1, 6, 0, None),
                     "Cy": (1, 1, 1, 0, 0, 1, 0.0, 0, 0, 0, None),
                     "Bo": (1, 1, 2, 7, 7, 0, None, 4, 6, 1, 6.0)}


def test_headers_are_settled_by_balls_only_where_needed(spark):
    def header(match_id, **changed):
        values = dict(zip(MATCH_INFO.fieldNames(), (match_id, *HEADER[1:])))
        return tuple((values | changed).values())

    headers = [header(1, venue=None), header(2, team1="Reds"), header(2, team1="Greens"), header(3, venue="Hill"), header(3, venue="Lake"),
               header(5, team2="Golds")]
    balls = [header(1, venue="Park"), header(1, venue="Park"), header(1, venue="Hill", team1="Others"),
             header(2, team1="Greens"), header(2, team1="Wrongs"), header(2, team1="Wrongs"),
             header(3, venue="Hill"), header(3, venue="Lake"), header(4, toss_winner=None), header(4, toss_winner=None, venue="Hill")]
    rows = [_ball(1, 0, i, "Ann", "Bo", 1, 0, None, h) for i, h in enumerate(balls)]
    found = {r[0]: r for r in repaired_headers(
        spark.createDataFrame(headers, MATCH_INFO), spark.createDataFrame(rows, DELIVERIES)).collect()}
    assert set(found) == {1, 2, 3, 4, 5}
    assert (found[1]["venue"], found[1]["team1"], found[1]["repaired"]) == ("Park", "Reds", ["venue"])
    assert (found[2]["team1"], found[2]["repaired"]) == ("Greens", ["team1"])
    assert (found[3]["venue"], found[3]["repaired"]) == (None, [])
    assert (found[4]["venue"], found[4]["toss_winner"], found[4]["date"]) == (None, None, DAY)
    assert found[4]["repaired"] == ["match_type", "date", "team1", "team2", "toss_decision"]
    assert tuple(found[5])[1:] == ("T20", DAY, "Reds", "Golds", "Park", "Reds", "bat", [])


def test_chases_load_the_balls_once(spark, sf001, monkeypatch):
    loads, load = [], tables.loaded_deliveries
    monkeypatch.setattr(tables, "loaded_deliveries", lambda *args: loads.append(args) or load(*args))
    assert monitoring.chase_win_probability(spark, sf001).count() and len(loads) == 1


def test_chances_are_null_without_earlier_matches(spark, odd_dir):
    found = monitoring.chase_win_probability(spark, odd_dir, cutoff="1900-01-01")
    assert found.count() > 0 and found.where("proba IS NOT NULL").count() == 0

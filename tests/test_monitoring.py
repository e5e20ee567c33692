"""Backtests and drift against plain computations on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators.backtest import backtest
from crease.operators.drift import feature_drift
from tests.test_models import _newton_logistic


def test_each_year_equals_a_separate_fit_on_all_earlier_years(spark):
    rng = np.random.default_rng(4)
    years = np.sort(rng.integers(2010, 2016, 120))
    years[:3] = 2009
    x = np.c_[rng.integers(0, 90, 120), rng.uniform(0, 100, 120)].astype(float)
    y = (x[:, 0] - 0.3 * x[:, 1] + rng.normal(0, 25, 120) > 25).astype(int)
    y[:3] = 1  # the first year has a single outcome, so the second has no model
    rows = spark.createDataFrame([(int(a), *map(float, b), int(c)) for a, b, c in zip(years, x, y)], "year int, a double, b double, won int")
    found = {r["period"]: r for r in backtest(rows, ["a", "b"], "won", F.col("year")).collect()}
    assert set(found) == set(years.tolist()) and sum(r["test_rows"] for r in found.values()) == 120
    for year, row in found.items():
        before, own = years < year, years == year
        assert row["train_rows"] == before.sum()
        if len(set(y[before])) < 2:
            assert row["accuracy"] is None and row["log_loss"] is None
            continue
        w = _newton_logistic(x[before], np.where(y[before] == 1, 1.0, -1.0))
        margin = x[own] @ w[:-1] + w[-1]
        assert row["accuracy"] == pytest.approx(np.mean((margin > 0) == y[own]))
        assert row["log_loss"] == pytest.approx(np.mean(np.log1p(np.exp(-np.where(y[own] == 1, margin, -margin)))), rel=1e-6)
    assert backtest(rows.limit(0), ["a"], "won", F.col("year")).count() == 0


def test_largest_gap_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    train, asked = np.round(rng.normal(0, 3, (300, 2))), np.round(rng.normal(0.5, 4, (170, 2)))
    train[:150, 1] = 2  # one value holds half of the rows
    schema = "a double, b double, c double"
    found = {r["feature"]: r for r in feature_drift(
        spark.createDataFrame([(*map(float, r), None) for r in train], schema),
        spark.createDataFrame([(*map(float, r), 1.0) for r in asked], schema), ["a", "b", "c"]).collect()}
    for i, name in enumerate("ab"):
        points = np.r_[train[:, i], asked[:, i]]
        gap = max(abs(np.mean(train[:, i] <= p) - np.mean(asked[:, i] <= p)) for p in points)
        row = found[name]
        assert (row["train_rows"], row["request_rows"]) == (300, 170) and row["max_gap"] == pytest.approx(gap, abs=1e-12)
        assert row["train_mean"] == pytest.approx(train[:, i].mean()) and row["request_mean"] == pytest.approx(asked[:, i].mean())
    assert tuple(found["c"]) == ("c", 0, 170, None, 1.0, None)
    same = spark.createDataFrame([(1.0,), (2.0,)], "a double")
    assert feature_drift(same, same.union(same), ["a"]).first()["max_gap"] == 0

"""Model fits against exact reference solutions, and saved models reloading."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from crease.plans import models, tables

REQUEST = "request_id string, received_at timestamp, body string"


def _rows(spark, n=80, seed=1, noise=2.0):
    # Made-up feature rows with a planted signal in the first two features.
    rng = np.random.default_rng(seed)
    x = np.c_[rng.integers(0, 100, n), rng.integers(0, 80, n), rng.integers(0, 2, n), rng.uniform(0, 100, n)]
    y = (x[:, 0] * 0.03 + x[:, 1] * 0.05 - 2 * x[:, 2] + rng.normal(0, noise, n) > 4).astype(int)
    rows = [(i, "train", *map(float, r), int(t)) for i, (r, t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "match_id long, split string, powerplay_runs double, death_overs_runs double, "
                                     "toss_win_helped double, head_to_head_win_pct double, outcome_label int")
    return df, x.astype(float), np.where(y == 1, 1.0, -1.0)


def _newton_logistic(x, ys):
    a = np.c_[x, np.ones(len(ys))]
    w = np.zeros(a.shape[1])
    for _ in range(100):
        s = 1 / (1 + np.exp(ys * (a @ w)))
        g = np.r_[w[:-1], 0] - a.T @ (ys * s)
        h = np.diag(np.r_[np.ones(a.shape[1] - 1), 0]) + a.T @ (a * (s * (1 - s))[:, None])
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def _smo(x, ys, c=1.0, tol=1e-9):
    """Exact linear SVM dual by sequential minimal optimization (maximal violating pair)."""
    n = len(ys)
    alpha, w, grad = np.zeros(n), np.zeros(x.shape[1]), -np.ones(n)
    sq = (x * x).sum(1)
    for _ in range(2_000_000):
        yg = -ys * grad
        up = ((ys > 0) & (alpha < c)) | ((ys < 0) & (alpha > 0))
        low = ((ys > 0) & (alpha > 0)) | ((ys < 0) & (alpha < c))
        i = np.where(up)[0][np.argmax(yg[up])]
        j = np.where(low)[0][np.argmin(yg[low])]
        if yg[i] - yg[j] < tol:
            break
        t = min((yg[i] - yg[j]) / max(sq[i] + sq[j] - 2 * x[i] @ x[j], 1e-12),
                (c - alpha[i]) if ys[i] > 0 else alpha[i], alpha[j] if ys[j] > 0 else (c - alpha[j]))
        alpha[i] += ys[i] * t
        alpha[j] -= ys[j] * t
        dw = t * (x[i] - x[j])
        w += dw
        grad += ys * (x @ dw)
    free = (alpha > 1e-9) & (alpha < c - 1e-9)
    return w, float(np.mean(ys[free] - x[free] @ w))


def test_the_predictions_file_needs_one_pass_over_the_balls(spark, sf001, monkeypatch):
    passes, decided = [], tables.decided
    monkeypatch.setattr(tables, "decided", lambda *args: passes.append(args) or decided(*args))
    assert models.prediction_file(spark, sf001).count() and len(passes) == 1

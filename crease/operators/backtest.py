"""Logistic models refitted at the start of every period on all rows before it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.session import checkpointed


@dataclass
class PeriodModel:
    """The model for one period; ``weights`` start with the intercept, and are None before both labels have occurred."""
    period: int
    train_rows: int
    weights: np.ndarray | None


def backtest(rows: DataFrame, features: list[str], label: str, period: Column, c: float = 1.0) -> DataFrame:
    """Per period: train_rows, test_rows, and accuracy and log_loss of the model fitted on all earlier periods.

    Each model minimizes ``0.5 |w|^2 + C * sum(log(1 + exp(-y (w.x + b))))``.  The number of periods must be small, such as years.
    """
    data = checkpointed(rows.select(period.cast("int").alias("period"), F.col(label).cast("double").alias("label"),
                                    F.array(F.lit(1.0), *[F.col(f).cast("double") for f in features]).alias("x")))
    models = fit_growing(data, len(features) + 1, c)
    own = F.element_at(F.create_map(*[part for m in models if m.weights is not None for part in (
        F.lit(m.period), F.array(*map(F.lit, m.weights.tolist())))]), F.col("period")) if any(
            m.weights is not None for m in models) else F.lit(None).cast("array<double>")
    margin = _product(F.col("x"), F.col("w"))
    tested = data.withColumn("w", own).withColumn("margin", margin).groupBy("period").agg(
        F.count("*").alias("test_rows"),
        F.avg(((F.col("margin") > 0).cast("double") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(_log_loss(F.col("margin"), F.col("label"))).alias("log_loss"))
    sizes = F.create_map(*[part for m in models for part in (F.lit(m.period), F.lit(m.train_rows).cast("long"))]) if models else None
    before = F.element_at(sizes, F.col("period")) if models else F.lit(0).cast("long")
    return tested.select("period", before.alias("train_rows"), "test_rows", "accuracy", "log_loss")


def fit_growing(data: DataFrame, width: int, c: float = 1.0, tolerance: float = 1e-9, max_steps: int = 100) -> list[PeriodModel]:
    """One model per period in ``data`` (``period``, ``label`` 0 or 1, ``x`` with a leading 1), fitted on earlier periods.

    All models take their Newton steps together: a pass over the rows sums loss, gradient and curvature for every model that a
    row belongs to, and sends one row per model to the driver.  A step that doesn't lower the loss is halved.
    """
    counts = sorted((r["period"], r["n"], r["wins"]) for r in data.where("period IS NOT NULL").groupBy("period").agg(
        F.count("*").alias("n"), F.sum("label").alias("wins")).collect())
    models, n, wins = [], 0, 0.0
    for period, some, won in counts:
        models.append(PeriodModel(period, n, np.zeros(width) if 0 < wins < n else None))
        n, wins = n + some, wins + won
    penalty = np.diag([0.0, *[1.0] * (width - 1)])
    best = {m.period: (np.inf, m.weights, np.zeros(width)) for m in models if m.weights is not None}
    steps = {period: np.zeros(width) for period in best}
    for _ in range(max_steps):
        if not steps:
            return models
        tried = {period: best[period][1] + step for period, step in steps.items()}
        sums = _sums(data, tried, width)
        for m in [m for m in models if m.period in tried]:
            weights, (loss, gradient, curvature) = tried[m.period], sums[m.period]
            loss = c * loss + 0.5 * weights @ penalty @ weights
            if loss > best[m.period][0] * (1 + 1e-13):
                steps[m.period] = steps[m.period] / 2
            else:
                step = -np.linalg.solve(c * curvature + penalty, c * gradient + penalty @ weights)
                best[m.period], steps[m.period], m.weights = (loss, weights, step), step, weights
            if np.abs(steps[m.period]).max() <= tolerance * (1 + np.abs(m.weights).max()):
                del steps[m.period]
    raise RuntimeError(f"not solved within {max_steps} steps: {sorted(steps)}")


def _sums(data: DataFrame, weights: dict[int, np.ndarray], width: int) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    points = F.array(*[F.struct(F.lit(period).alias("model"), F.array(*map(F.lit, w.tolist())).alias("w")) for period, w in weights.items()])
    chance = 1 / (1 + F.exp(-F.col("margin")))
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    rows = (data.withColumn("point", F.explode(F.filter(points, lambda p: p["model"] > F.col("period"))))
            .select("point.model", "label", "x", _product(F.col("x"), F.col("point.w")).alias("margin"))
            .withColumn("error", chance - F.col("label")).withColumn("curve", chance * (1 - chance))
            .groupBy("model").agg(F.sum(_log_loss(F.col("margin"), F.col("label"))).alias("loss"),
                                  F.array(*[F.sum(F.col("error") * F.col("x")[i]) for i in range(width)]).alias("gradient"),
                                  F.array(*[F.sum(F.col("curve") * F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("curvature")))
    found = {}
    for row in rows.collect():
        curvature = np.zeros((width, width))
        for (i, j), value in zip(pairs, row["curvature"]):
            curvature[i, j] = curvature[j, i] = value
        found[row["model"]] = row["loss"], np.array(row["gradient"]), curvature
    return found


def _product(x: Column, w: Column) -> Column:
    return F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda total, term: total + term)


def _log_loss(margin: Column, label: Column) -> Column:
    """-ln of the chance given to the label, for margins of any size."""
    return F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin

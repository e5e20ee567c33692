"""Jobs that follow matches and models: forecasts before and during play, backtests and request drift."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import models as md
from crease.operators.backtest import backtest
from crease.operators.chase import CHASE_FEATURES, chase_states
from crease.operators.drift import feature_drift
from crease.plans import preparation, scoring, tables
from crease.schemas import DEFAULT_CUTOFF, FEATURES
from crease.session import Workspace, checkpointed, stored

FORM_FEATURES = [f"{side}_{name}" for side in ("team1", "team2") for name in ("win_pct", "powerplay_avg", "death_avg")] + [
    "head_to_head_win_pct"]


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the logistic model, refitted each year on all earlier matches, does in that year."""
    rows = preparation.complete_feature_rows(spark, data_dir)
    return backtest(rows, FEATURES, "outcome_label", F.year("date")).select(
        F.col("period").alias("year"), "train_rows", "test_rows", "accuracy", "log_loss")


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's training values against those in valid requests, feature by feature."""
    train = preparation.complete_feature_rows(spark, data_dir).where("split = 'train'")
    return feature_drift(train, scoring.coerce_features(spark, data_dir).where("row_ok"), FEATURES)


def forecast_test_matches(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Chances of a team1 win from both sides' form before play, by a model fitted on matches before the cutoff.

    The model is saved with its scaling.  Forecasts are NULL if the earlier matches don't hold both outcomes.
    """
    rows = checkpointed(tables.pre_match_features(spark, data_dir).dropna(subset=["date", *FORM_FEATURES]))
    first_test_day = F.lit(dt.date.fromisoformat(cutoff))
    train = rows.where((F.col("date") < first_test_day) & F.col("outcome_label").isNotNull())
    test = rows.where(F.col("date") >= first_test_day)
    test, proba = _scored(spark, data_dir, md.fit_scaled_logistic(train, FORM_FEATURES), test, "models/forecast")
    return test.withColumn("proba", proba).select(
        "match_id", "date", "team1", "team2", "proba",
        F.when(F.col("proba") > 0.5, F.col("team1")).when(F.col("proba").isNotNull(), F.col("team2")).alias("predicted_winner"),
        F.col("outcome_label").alias("actual"))


def chase_win_probability(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The chasing side's chance of winning after every ball of matches from the cutoff on.

    The model knows runs needed, wickets lost and overs left, is fitted on earlier matches and saved with its scaling.
    Chances are NULL if the earlier matches don't hold both outcomes.  Results and states share one load of the balls.
    """
    balls = stored(tables.loaded_deliveries(spark, data_dir).select("match_id", "inning", "over", "ball", "total_runs", "wicket_type"))
    states = checkpointed(chase_states(tables.decided(spark, data_dir, balls), balls))
    first_test_day = F.lit(dt.date.fromisoformat(cutoff))
    model = md.fit_scaled_logistic(states.where(F.col("date") < first_test_day), CHASE_FEATURES)
    test, proba = _scored(spark, data_dir, model, states.where(F.col("date") >= first_test_day), "models/chase")
    return test.select("match_id", "over", "ball", *CHASE_FEATURES, proba.alias("proba"))


def _scored(spark: SparkSession, data_dir: str, model: PipelineModel | None, rows: DataFrame, name: str) -> tuple[DataFrame, Column]:
    """Rows with the model's output and their chance of class 1, after saving the model; NULL without a model."""
    if model is None:
        return rows, F.lit(None).cast("double")
    model.save(Workspace.for_data(spark, data_dir).new_version(name))
    scored = model.transform(rows)
    return scored, md.class1_probability(scored)

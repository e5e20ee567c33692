"""The state of a run chase after every ball."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.players import is_dismissal

CHASE_FEATURES = ["runs_needed", "wickets", "overs_left"]

# Overs of an innings by match type; every other type has 20.
ONE_DAY_OVERS = {"ODI": 50}
SHORT_OVERS = 20


def chase_states(decided: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per match and (over, ball) of its second innings, with the label 1 if the chasing side won.

    A state covers every ball row up to and including its own place.  Matches without a date, a type or a first
    innings total are left out.  The balls of a match share a window; there are a few hundred of them.
    """
    chased = decided.where("date IS NOT NULL AND match_type IS NOT NULL AND first_innings_runs IS NOT NULL").select(
        "match_id", "date", "match_type", "first_innings_runs", (F.col("winner") == F.col("team2")).cast("int").alias("outcome_label"))
    balls = deliveries.where("inning = 2 AND over IS NOT NULL").groupBy("match_id", "over", "ball").agg(
        F.coalesce(F.sum("total_runs"), F.lit(0)).alias("runs"), F.count_if(is_dismissal()).alias("out"))
    so_far = Window.partitionBy("match_id").orderBy("over", "ball").rowsBetween(Window.unboundedPreceding, 0)
    states = balls.select("match_id", "over", "ball", F.sum("runs").over(so_far).alias("runs"), F.sum("out").over(so_far).alias("wickets"))
    overs = F.lit(SHORT_OVERS)
    for match_type, length in ONE_DAY_OVERS.items():
        overs = F.when(F.col("match_type") == match_type, length).otherwise(overs)
    return states.join(chased, "match_id").select(
        "match_id", "date", "over", "ball", (F.col("first_innings_runs") - F.col("runs")).alias("runs_needed"), "wickets",
        (overs - F.col("over")).cast("int").alias("overs_left"), "outcome_label")

"""Strengths of sides that take into account whom they met (Bradley and Terry, 1952)."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.ranking import group_row_number
from crease.session import checkpointed


def team_strengths(winners: DataFrame, c: float = 1.0) -> DataFrame:
    """(team, year, played, won, win_chance) for every side and calendar year with a dated match of two different sides.

    The strengths s of a year minimize ``0.5 |s|^2 + C * sum(log(1 + exp(s_loser - s_winner)))`` over its
    matches, and ``win_chance`` is a side's chance against one of strength 0.  Matches first collapse to one row per
    year, winner and loser.  A single logistic regression without intercept then fits all years: each side has
    a weight of its own for each year, so years don't touch.  The model holds one number per side and year.
    """
    meetings = checkpointed(
        winners.where(F.col("date").isNotNull() & (F.col("team1") != F.col("team2")))
        .groupBy(F.year("date").alias("year"), F.col("winner"),
                 F.when(F.col("winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1")).alias("loser"))
        .agg(F.count(F.lit(1)).alias("matches")))
    records = (meetings.select("year", "matches", F.explode(F.create_map("winner", F.lit(1), "loser", F.lit(0))).alias("team", "win"))
               .groupBy("team", "year").agg(F.sum("matches").alias("played"), F.sum(F.col("matches") * F.col("win")).alias("won")))
    places = checkpointed(group_row_number(records, [], [F.col("year"), F.col("team")], "place"))
    size, matches = places.count(), meetings.agg(F.sum("matches")).first()[0]
    if not size:
        return records.withColumn("win_chance", F.lit(None).cast("double"))

    @F.udf(VectorUDT())
    def weights(plus, minus):
        return Vectors.sparse(size, {int(plus) - 1: 1.0} | ({int(minus) - 1: -1.0} if minus else {}))

    def place_of(side: str) -> DataFrame:
        return places.select("year", F.col("team").alias(side), F.col("place").alias(f"{side}_place"))

    pairs = meetings.join(place_of("winner"), ["year", "winner"]).join(place_of("loser"), ["year", "loser"])
    # Each match counts half as a win and half, seen from the loser, as a defeat: the loss is the same, and both labels occur.
    seen = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("winner_place").alias("plus"), F.col("loser_place").alias("minus")),
                             F.struct(F.lit(0.0).alias("label"), F.col("loser_place").alias("plus"), F.col("winner_place").alias("minus"))))
    rows = checkpointed(pairs.select((F.col("matches") / 2).alias("weight"), seen.alias("seen")).select(
        "weight", "seen.label", weights("seen.plus", "seen.minus").alias("features")))
    model = LogisticRegression(regParam=1.0 / (c * matches), fitIntercept=False, standardization=False, weightCol="weight",
                               maxIter=1000, tol=1e-14).fit(rows)
    alone = places.withColumn("features", weights("place", F.lit(None).cast("long")))
    return model.transform(alone).select("team", "year", "played", "won", vector_to_array("probability")[1].alias("win_chance"))

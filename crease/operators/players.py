"""Career records of batsmen and bowlers from ball rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of dismissal credited to the bowler; any other one, such as a run out, counts against the batsman only.
BOWLER_WICKETS = ["bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket"]

WHITE_SPACE = " \t\n\x0b\x0c\r"


def wicket_kind(column: str = "wicket_type") -> Column:
    """The kind of dismissal without outer white space and case."""
    return F.lower(F.btrim(F.col(column), F.lit(WHITE_SPACE)))


def is_dismissal(column: str = "wicket_type") -> Column:
    """Whether a ball cost the batting side a wicket; a batsman who retires hurt isn't out."""
    return F.coalesce(~wicket_kind(column).isin("", "retired hurt"), F.lit(False))


def player_records(deliveries: DataFrame) -> DataFrame:
    """One row per name found as batsman or bowler in innings 1 and 2, with both sides of the career.

    Each ball counts once for its batsman and once for its bowler.  Balls collapse to one row per player and
    innings where they lie, so a player with a large share of all balls is summed in many tasks.
    """
    def sum_of(column: str, role: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("role") == role, F.col(column))), F.lit(0)).cast("long")

    balls = deliveries.where(F.col("inning").isin(1, 2)).select(
        "match_id", "inning", "batsman_runs", "total_runs", is_dismissal().alias("out"),
        F.coalesce(wicket_kind().isin(BOWLER_WICKETS), F.lit(False)).alias("bowler_wicket"),
        F.explode(F.create_map(F.lit("batsman"), F.col("batsman"), F.lit("bowler"), F.col("bowler"))).alias("role", "player"))
    per_innings = balls.where(F.col("player").isNotNull()).groupBy("match_id", "inning", "player").agg(
        F.count_if(F.col("role") == "batsman").alias("balls_faced"), sum_of("batsman_runs", "batsman").alias("runs"),
        F.count_if((F.col("role") == "batsman") & F.col("out")).alias("dismissals"),
        F.count_if(F.col("role") == "bowler").alias("balls_bowled"), sum_of("total_runs", "bowler").alias("runs_conceded"),
        F.count_if((F.col("role") == "bowler") & F.col("bowler_wicket")).alias("wickets"))
    counts = ["balls_faced", "runs", "dismissals", "balls_bowled", "runs_conceded", "wickets"]
    batted = F.col("balls_faced") > 0
    per_match = per_innings.groupBy("match_id", "player").agg(
        F.count_if(batted).alias("innings"), F.max(F.when(batted, F.col("runs"))).alias("highest_score"),
        *[F.sum(c).alias(c) for c in counts])
    careers = per_match.groupBy("player").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("innings").alias("innings"),
        F.max("highest_score").alias("highest_score"), *[F.sum(c).alias(c) for c in counts])
    return careers.select(
        "player", "matches", "innings", "balls_faced", "runs", "highest_score", "dismissals",
        F.try_divide(F.col("runs").cast("double"), F.col("dismissals")).alias("batting_average"),
        "balls_bowled", "runs_conceded", "wickets",
        F.try_divide(F.col("runs_conceded").cast("double"), F.col("wickets")).alias("bowling_average"))

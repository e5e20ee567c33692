"""Innings totals, inferred winners, phase runs, head-to-head history and the feature table.

All per-match quantities come from one aggregate over the ball rows, so the
large table is scanned and shuffled once.  History features are computed on
matches, never on balls, and first collapse to one row per (group, date), so a
pair of sides or a venue that holds a large share of all matches still forms a
window partition no longer than the number of distinct match days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import pct_half_up
from crease.schemas import DEFAULT_CUTOFF, FEATURE_TABLE_COLUMNS

POWERPLAY_OVERS = (1, 6)
DEATH_OVERS = (16, 20)


def _first_innings_phase(overs: tuple[int, int]) -> Column:
    return (F.col("inning") == 1) & F.col("over").between(overs[0], overs[1])


def innings_totals(deliveries: DataFrame, powerplay: tuple[int, int] = POWERPLAY_OVERS,
                   death: tuple[int, int] = DEATH_OVERS) -> DataFrame:
    """One row per match_id and innings number present: all runs and those of the two phases.

    Sums skip NULL runs and are NULL when no value is left.
    """
    def runs_within(overs: tuple[int, int]) -> Column:
        return F.sum(F.when(F.col("over").between(*overs), F.col("total_runs"))).cast("long")

    return deliveries.groupBy("match_id", "inning").agg(
        F.sum("total_runs").cast("long").alias("total_runs"),
        runs_within(powerplay).alias("powerplay_runs"), runs_within(death).alias("death_overs_runs"))


def innings_summary(innings: DataFrame) -> DataFrame:
    """One row per match_id of the innings totals: presence and totals of innings 1 and 2, and phase runs.

    An innings with balls is present even if all its runs are NULL.
    """
    def of(inning: int, name: str) -> Column:
        return F.max(F.when(F.col("inning") == inning, F.col(name)))

    return innings.groupBy("match_id").agg(
        (F.count_if(F.col("inning") == 1) > 0).alias("has_inning1"),
        (F.count_if(F.col("inning") == 2) > 0).alias("has_inning2"),
        of(1, "total_runs").alias("first_innings_runs"), of(2, "total_runs").alias("second_innings_runs"),
        of(1, "powerplay_runs").alias("powerplay_runs"), of(1, "death_overs_runs").alias("death_overs_runs"))


def match_scores(innings: DataFrame) -> DataFrame:
    """(match_id, inning, total_runs) for every innings number present."""
    return innings.select("match_id", "inning", "total_runs")


def phase_runs(deliveries: DataFrame, overs: tuple[int, int], name: str) -> DataFrame:
    """(match_id, name): first-innings runs within the inclusive over range, per match with balls."""
    return deliveries.groupBy("match_id").agg(
        F.sum(F.when(_first_innings_phase(overs), F.col("total_runs"))).cast("long").alias(name))


def decided_matches(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Loaded matches with both innings 1 and 2 in the innings totals, their winner and run figures.

    team1 is taken to bat first and wins only with strictly more runs; a tie or a
    NULL total goes to team2.  Innings 3 and later are ignored.
    """
    summary = innings_summary(innings).filter(F.col("has_inning1") & F.col("has_inning2"))
    joined = matches.join(summary, "match_id", "inner")
    team1_won = F.coalesce(F.col("first_innings_runs") > F.col("second_innings_runs"), F.lit(False))
    return joined.withColumn("winner", F.when(team1_won, F.col("team1")).otherwise(F.col("team2")))


def match_winners(decided: DataFrame) -> DataFrame:
    return decided.select("match_id", "date", "team1", "team2", "winner")


def head_to_head_pct(winners: DataFrame, counted: str = "true") -> DataFrame:
    """(match_id, head_to_head_win_pct) for each row.

    The share of strictly earlier meetings of the same unordered pair won by this
    row's team1, rounded half up to 2 decimals; NULL for a first meeting or a NULL
    date.  Rows with a NULL date, or for which the condition ``counted`` fails, are never counted as
    earlier meetings.
    """
    pairs = winners.select(
        "match_id", "date", "team1", "winner", F.expr(counted).alias("counted"),
        F.least("team1", "team2").alias("team_a"), F.greatest("team1", "team2").alias("team_b"))
    dated = pairs.filter(F.col("date").isNotNull())
    daily = dated.groupBy("team_a", "team_b", "date").agg(
        F.count_if("counted").alias("day_meetings"),
        F.count_if(F.col("counted") & (F.col("winner") == F.col("team_a"))).alias("day_wins_a"))
    before = Window.partitionBy("team_a", "team_b").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    history = daily.select(
        "team_a", "team_b", "date",
        F.coalesce(F.sum("day_meetings").over(before), F.lit(0)).alias("meetings"),
        F.coalesce(F.sum("day_wins_a").over(before), F.lit(0)).alias("wins_a"))
    # A NULL date matches no history row, so such rows get NULL without a separate branch.
    with_history = pairs.join(history, ["team_a", "team_b", "date"], "left")
    team1_wins = F.when(F.col("team1") == F.col("team_a"), F.col("wins_a")).otherwise(
        F.col("meetings") - F.col("wins_a"))
    return with_history.select("match_id", pct_half_up(team1_wins, F.col("meetings")).alias("head_to_head_win_pct"))


def feature_frame(decided: DataFrame) -> DataFrame:
    """Decided matches with the four features, the label and the innings totals kept."""
    h2h = head_to_head_pct(match_winners(decided))
    return (decided.join(h2h, "match_id", "left")
            .withColumn("toss_win_helped",
                        F.coalesce((F.col("winner") == F.col("toss_winner")).cast("int"), F.lit(0)))
            .withColumn("outcome_label", (F.col("winner") == F.col("team1")).cast("int")))


def match_features(decided: DataFrame) -> DataFrame:
    """The feature table: header, four features and the outcome label per decided match."""
    return feature_frame(decided).select(*FEATURE_TABLE_COLUMNS)


def chronological_split(features: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Rows with a date, tagged 'train' before the cutoff and 'test' from it on."""
    cut = F.lit(dt.date.fromisoformat(cutoff))
    return (features.filter(F.col("date").isNotNull())
            .withColumn("split", F.when(F.col("date") < cut, F.lit("train")).otherwise(F.lit("test"))))


def tag_split(features: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """All feature rows with split 'train', 'test' or NULL for a NULL date."""
    cut = F.lit(dt.date.fromisoformat(cutoff))
    return features.withColumn(
        "split", F.when(F.col("date") < cut, F.lit("train")).when(F.col("date") >= cut, F.lit("test")))


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Exactly two rows, 'train' and 'test': row count and first and last date.

    One aggregate computes both splits, so an empty split still yields its row.
    """
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    totals = split_rows.agg(
        F.count_if(is_train).alias("train_rows"), F.min(F.when(is_train, F.col("date"))).alias("train_first"),
        F.max(F.when(is_train, F.col("date"))).alias("train_last"),
        F.count_if(is_test).alias("test_rows"), F.min(F.when(is_test, F.col("date"))).alias("test_first"),
        F.max(F.when(is_test, F.col("date"))).alias("test_last"))
    return totals.selectExpr(
        "stack(2, 'train', CAST(train_rows AS BIGINT), train_first, train_last, "
        "'test', CAST(test_rows AS BIGINT), test_first, test_last) AS (split, total_rows, first_date, last_date)")


def death_over_average(deliveries: DataFrame, death: tuple[int, int] = DEATH_OVERS) -> DataFrame:
    """Per match with a first-innings death ball: runs, distinct overs bowled and runs per over."""
    balls = deliveries.filter(_first_innings_phase(death))
    return balls.groupBy("match_id").agg(
        F.sum("total_runs").cast("long").alias("death_runs"),
        F.count_distinct("over").cast("long").alias("death_overs"),
    ).withColumn("death_over_average", F.try_divide(F.col("death_runs").cast("double"), F.col("death_overs")))


def venue_win_rate(features: DataFrame) -> DataFrame:
    """(match_id, venue_win_rate): team1's win percentage in its strictly earlier matches at the venue.

    Earlier matches are decided matches at the same venue with an earlier date in
    which this row's team1 played on either side.  NULL when there is none or the
    venue or date is NULL.  Collapsing to (venue, team, date) bounds each window
    partition by the number of match days.
    """
    winner = F.when(F.col("outcome_label") == 1, F.col("team1")).otherwise(F.col("team2"))
    base = features.select("match_id", "venue", "date", "team1", "team2", winner.alias("winner"))
    known = base.filter(F.col("venue").isNotNull() & F.col("date").isNotNull())
    appearances = known.select(
        "venue", "date", "winner",
        F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team"))
    daily = appearances.groupBy("venue", "team", "date").agg(
        F.count(F.lit(1)).alias("day_played"),
        F.count_if(F.col("winner") == F.col("team")).alias("day_won"))
    before = Window.partitionBy("venue", "team").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    history = daily.select(
        "venue", "team", "date",
        F.coalesce(F.sum("day_played").over(before), F.lit(0)).alias("played"),
        F.coalesce(F.sum("day_won").over(before), F.lit(0)).alias("won"))
    # A NULL venue or date matches no history row, so such rows get NULL without a separate branch.
    return (base.withColumnRenamed("team1", "team")
            .join(history, ["venue", "team", "date"], "left")
            .select("match_id", pct_half_up(F.col("won"), F.col("played")).alias("venue_win_rate")))

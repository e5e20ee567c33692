"""Profile and summary tables over loaded matches, balls and decided matches.

Every summary is a single grouped aggregate; Spark combines partial counts and
sums on the map side, so a team or venue holding a large share of the rows only
sends one partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

APPROX_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def matches_per_team(matches: DataFrame) -> DataFrame:
    """(team, match_count): appearances as team1 or team2; counts sum to twice the matches."""
    teams = matches.select(F.explode(F.array("team1", "team2")).alias("team"))
    return teams.groupBy("team").agg(F.count(F.lit(1)).cast("long").alias("match_count"))


def deliveries_per_match(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("match_id").agg(F.count(F.lit(1)).cast("long").alias("deliveries_per_match"))


def deliveries_per_team(deliveries: DataFrame) -> DataFrame:
    """Ball rows per batting team, the ball row's own team1 credited with every innings."""
    return deliveries.groupBy(F.col("team1").alias("batting_team")).agg(
        F.count(F.lit(1)).cast("long").alias("total_deliveries"))


def runs_per_team(deliveries: DataFrame) -> DataFrame:
    """Runs per batting team, the ball row's own team1 credited with every innings."""
    return deliveries.groupBy(F.col("team1").alias("batting_team")).agg(
        F.sum("total_runs").cast("long").alias("total_runs_scored"))


def wicket_type_counts(deliveries: DataFrame) -> DataFrame:
    """Dismissals per exact wicket_type text; NULL is no dismissal, '' is its own value."""
    return (deliveries.filter(F.col("wicket_type").isNotNull())
            .groupBy("wicket_type").agg(F.count(F.lit(1)).cast("long").alias("occurrences")))


def venue_stats(features_with_totals: DataFrame) -> DataFrame:
    """Per venue: decided matches, mean first-innings total and team1's win share."""
    return (features_with_totals.filter(F.col("venue").isNotNull())
            .groupBy("venue").agg(
                F.count(F.lit(1)).cast("long").alias("matches"),
                F.avg("first_innings_runs").alias("avg_first_innings_runs"),
                F.avg("outcome_label").alias("team1_win_share")))


def toss_impact(features: DataFrame) -> DataFrame:
    """Per toss decision (NULL its own group): decided matches and the toss winner's win share."""
    return features.groupBy("toss_decision").agg(
        F.count(F.lit(1)).cast("long").alias("matches"),
        F.avg("toss_win_helped").alias("toss_winner_win_share"))


def _team_results(winners: DataFrame) -> DataFrame:
    """One row per (match, side) with won = 1 for the winner; a side listed twice wins once."""
    sides = F.array(
        F.struct(F.col("team1").alias("team"), (F.col("winner") == F.col("team1")).cast("int").alias("won")),
        F.struct(F.col("team2").alias("team"),
                 ((F.col("winner") == F.col("team2")) & (F.col("team1") != F.col("team2"))).cast("int").alias("won")))
    return winners.select("date", F.inline(sides))


def team_win_ratio(winners: DataFrame) -> DataFrame:
    """Per team: decided matches played, won and won / played."""
    return (_team_results(winners).groupBy("team")
            .agg(F.count(F.lit(1)).cast("long").alias("played"), F.sum("won").cast("long").alias("won"))
            .withColumn("win_ratio", F.col("won") / F.col("played")))


def team_year_summary(winners: DataFrame) -> DataFrame:
    """Per team and calendar year of dated matches: played, won and the win ratio."""
    return (_team_results(winners.filter(F.col("date").isNotNull()))
            .groupBy("team", F.year("date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).cast("long").alias("played"), F.sum("won").cast("long").alias("won"))
            .withColumn("win_ratio", F.col("won") / F.col("played")))


def head_to_head_records(winners: DataFrame) -> DataFrame:
    """All-time record per unordered pair (team_a < team_b by code point)."""
    a, b = F.least("team1", "team2"), F.greatest("team1", "team2")
    return (winners.select(a.alias("team_a"), b.alias("team_b"), "winner", "date")
            .groupBy("team_a", "team_b").agg(
                F.count(F.lit(1)).cast("long").alias("meetings"),
                F.count_if(F.col("winner") == F.col("team_a")).cast("long").alias("wins_a"),
                F.count_if((F.col("winner") == F.col("team_b")) & (F.col("team_a") != F.col("team_b")))
                .cast("long").alias("wins_b"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date")))


def approx_feature_medians(train_rows: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """(feature, n_values, approx_median) from mergeable quantile sketches, one pass for all columns."""
    aggs = []
    for column in columns:
        aggs += [F.count(column).alias(f"{column}__n"),
                 F.percentile_approx(F.col(column).cast("double"), 0.5, accuracy).alias(f"{column}__m")]
    wide = train_rows.agg(*aggs)
    pairs = ", ".join(f"'{c}', CAST(`{c}__n` AS BIGINT), CAST(`{c}__m` AS DOUBLE)" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {pairs}) AS (feature, n_values, approx_median)")


def approx_innings_quantiles(first_innings: DataFrame, quantiles: list[float] = APPROX_QUANTILES,
                             accuracy: int = 10000) -> DataFrame:
    """(match_type, q, n_innings, value): approximate quantiles of first-innings totals per match type."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    grouped = first_innings.groupBy("match_type").agg(
        F.count(F.lit(1)).cast("long").alias("n_innings"),
        F.percentile_approx("total_runs", qs, accuracy).alias("values"))
    return grouped.select(
        "match_type", F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("z"),
        "n_innings").select(
        "match_type", F.col("z.q").cast("double").alias("q"), "n_innings", F.col("z.value").cast("long").alias("value"))


def approx_batsmen_per_team(deliveries: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """(team, approx_batsmen): HyperLogLog++ estimate of distinct batsmen per batting side.

    The batting side is the ball row's team1 in odd innings and team2 in even ones.
    """
    team = F.when(F.col("inning") % 2 == 1, F.col("team1")).otherwise(F.col("team2"))
    return (deliveries.groupBy(team.alias("team"))
            .agg(F.approx_count_distinct("batsman", relative_sd).cast("long").alias("approx_batsmen")))

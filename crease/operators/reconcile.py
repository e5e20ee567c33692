"""Comparison of the match headers copied onto ball rows with the matches table, and repair of headers from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_COLUMNS = ["match_type", "date", "team1", "team2", "venue", "toss_winner", "toss_decision"]


def header_mismatches(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Values on balls that differ from their match's header, and matches found in only one table.

    ``problem`` is the column that differs, 'no_header' for balls without a match or 'no_balls' for a
    match without balls; ``balls`` counts the ball rows concerned.  NULL differs from every value.
    """
    header = F.struct(*[F.col(c).cast("string").alias(c) for c in HEADER_COLUMNS])
    on_balls = deliveries.groupBy("match_id", header.alias("on_ball")).agg(F.count(F.lit(1)).alias("balls"))
    pairs = matches.select("match_id", header.alias("header")).join(on_balls, "match_id", "full")

    def row(problem: str, header_value: Column, ball_value: Column) -> Column:
        return F.struct(F.lit(problem).alias("problem"), header_value.cast("string").alias("header_value"),
                        ball_value.cast("string").alias("ball_value"))

    differing = F.filter(F.array(*[row(c, F.col(f"header.{c}"), F.col(f"on_ball.{c}")) for c in HEADER_COLUMNS]),
                         lambda found: ~found["header_value"].eqNullSafe(found["ball_value"]))
    found = (F.when(F.col("header").isNull(), F.array(row("no_header", F.lit(None), F.lit(None))))
             .when(F.col("on_ball").isNull(), F.array(row("no_balls", F.lit(None), F.lit(None))))
             .otherwise(differing))
    return (pairs.select("match_id", F.explode(found).alias("found"), F.coalesce("balls", F.lit(0)).alias("balls"))
            .groupBy("match_id", "found.problem", "found.header_value", "found.ball_value")
            .agg(F.sum("balls").alias("balls")))


def repaired_headers(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One header per match_id found in either table, each column settled by itself.

    A column's only value in the header rows stands.  Of several ones, or of the values on balls if the header rows
    hold none, the one on the most ball rows is taken; a tie, or no ball with such a value, gives NULL.
    ``repaired`` lists the columns that balls have settled.  Values are counted one by one before those of a match meet.
    """
    on_balls = deliveries.groupBy("match_id", *HEADER_COLUMNS).agg(F.count(F.lit(1)).alias("balls"))
    known = on_balls.withColumn("in_header", F.lit(False)).unionByName(
        headers.select("match_id", *HEADER_COLUMNS, F.lit(0).cast("long").alias("balls"), F.lit(True).alias("in_header")))
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in HEADER_COLUMNS])
    values = (known.select("match_id", "balls", "in_header", F.explode(cells).alias("cell"))
              .groupBy("match_id", "cell.name", "cell.value")
              .agg(F.sum("balls").alias("balls"), F.max("in_header").alias("in_header")))
    # Values found on equally many balls form one row, whose count of values tells a tie.
    levels = values.repartition("match_id").groupBy("match_id", "name", (F.col("in_header") & F.col("value").isNotNull()).alias("in_header"), "balls").agg(
        F.count("value").alias("n"), F.min("value").alias("value"))
    most = F.struct("balls", "n", "value")
    columns = levels.groupBy("match_id", "name").agg(
        F.coalesce(F.sum(F.when(F.col("in_header"), F.col("n"))), F.lit(0)).alias("n_header"),
        F.max(F.when(F.col("in_header"), most)).alias("header"),
        F.max(F.when(~F.col("in_header") & (F.col("n") > 0), most)).alias("ball"))
    best = F.when(F.col("n_header") > 0, F.col("header")).otherwise(F.col("ball"))
    settled = columns.select("match_id", "name", "n_header", best.alias("best")).select(
        "match_id", "name", (F.col("n_header") != 1).alias("by_balls"),
        F.when((F.col("n_header") == 1) | ((F.col("best.n") == 1) & (F.col("best.balls") > 0)), F.col("best.value")).alias("value"))

    def of(column: str, value: Column) -> Column:
        return F.max(F.when(F.col("name") == column, value))

    wide = settled.groupBy("match_id").agg(
        *[of(c, F.col("value")).cast(deliveries.schema[c].dataType).alias(c) for c in HEADER_COLUMNS],
        *[of(c, F.col("by_balls") & F.col("value").isNotNull()).alias(f"_{c}") for c in HEADER_COLUMNS])
    repaired = F.array_compact(F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in HEADER_COLUMNS]))
    return wide.select("match_id", *HEADER_COLUMNS, repaired.alias("repaired"))

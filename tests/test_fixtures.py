"""Small worked examples: feature rules and evaluation on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from crease.operators import features as feat
from crease.schemas import DELIVERIES, MATCH_INFO


def _matches(spark):
    d = dt.date.fromisoformat
    rows = [
        (1, "T20", d("2020-01-01"), "A", "B", "V", "A", "bat"),
        (2, "T20", d("2020-06-01"), "B", "A", "V", "B", "bat"),
        (3, "T20", d("2020-06-01"), "A", "B", "V", "B", "bat"),
        (4, "T20", d("2020-12-31"), "A", "B", "V", "A", "bat"),
        (5, "T20", d("2021-01-01"), "A", "B", "V", None, None),
        (6, "T20", d("2021-02-01"), "B", "A", "V", "A", "bat"),
        (7, "T20", None, "A", "B", "V", "A", "bat"),
        (8, "T20", d("2021-03-01"), "A", "C", "V", "C", "bat"),
        (9, "T20", d("2021-04-01"), "B", "A", "V", "B", "bat"),
    ]
    return spark.createDataFrame(rows, MATCH_INFO)


BALLS = {  # inning/over/total_runs per match; match 99 has no header row
    1: "1/0/4 1/1/6 1/6/1 1/7/2 1/15/1 1/16/4 1/20/2 1/21/1 2/1/6",
    2: "1/1/4 1/16/2 2/1/6",
    3: "1/2/1 2/1/4",
    4: "1/1/6",
    5: "1/3/6 1/17/6 2/1/1",
    6: "1/1/4 1/18/0 2/1/NULL",
    7: "1/1/2 1/16/2 2/1/1",
    8: "1/1/1 1/16/1 2/1/4 3/1/6",
    9: "1/5/3 1/19/4 2/1/2",
    99: "1/1/1",
}


def _deliveries(spark):
    rows = []
    for match_id, balls in BALLS.items():
        for n, ball in enumerate(balls.split()):
            inning, over, runs = ball.split("/")
            total = None if runs == "NULL" else int(runs)
            rows.append((match_id, "T20", None, "A", "B", "V", None, None, int(inning), int(over), n + 1,
                         "bat", "bowl", total, 0, total, None))
    return spark.createDataFrame(rows, DELIVERIES)


def test_worked_features(spark):
    decided = feat.decided_matches(_matches(spark), feat.innings_totals(_deliveries(spark)))
    got = {r["match_id"]: r for r in feat.match_features(decided).collect()}
    expected = {
        1: (7, 6, 1, 1, None), 2: (4, 2, 0, 0, 0.0), 3: (1, None, 1, 0, 100.0), 5: (6, 6, 0, 1, 66.67),
        6: (4, 0, 1, 0, 25.0), 7: (2, 2, 1, 1, None), 8: (1, 1, 1, 0, None), 9: (3, 4, 1, 1, 20.0),
    }
    assert set(got) == set(expected)
    for match_id, values in expected.items():
        r = got[match_id]
        assert (r["powerplay_runs"], r["death_overs_runs"], r["toss_win_helped"], r["outcome_label"],
                r["head_to_head_win_pct"]) == values, match_id
    split = feat.chronological_split(feat.match_features(decided))
    assert sorted(r[0] for r in split.filter("split = 'train'").select("match_id").collect()) == [1, 2, 3]
    assert sorted(r[0] for r in split.filter("split = 'test'").select("match_id").collect()) == [5, 6, 8, 9]


def test_rounding_is_half_up_on_the_exact_fraction(spark):
    from crease.functions.columns import pct_half_up
    df = spark.createDataFrame([(23, 160), (2, 3), (1, 8), (0, 0)], "w long, n long")
    got = [r[0] for r in df.select(pct_half_up(F.col("w"), F.col("n"))).collect()]
    assert got == [14.38, 66.67, 12.5, None]


def _scored(spark):
    rows = [(0, 1, 1, 0.9), (1, 0, 1, 0.8), (2, 1, 1, 0.8), (3, 1, 0, 0.4),
            (4, 0, 0, 0.3), (5, 0, 0, 0.1), (6, 1, 1, 1.0), (7, 1, 0, 0.3)]
    return spark.createDataFrame([("m", 100 + i, a, p, s) for i, a, p, s in rows],
                                 "model_name string, match_id long, actual int, pred int, proba double")


def test_row_numbers_survive_a_dominant_group(spark):
    from crease.functions.ranking import group_row_number
    from pyspark.sql import Window
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 3).cast("string")))
        .alias("g"), (F.col("id") * 7919 % 101).alias("k"), F.col("id"))
    mine = group_row_number(df, ["g"], [F.col("k").asc(), F.col("id").asc()], "rn", num_partitions=7)
    plain = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")))
    assert sorted(mine.collect()) == sorted(plain.collect())


def test_numeric_text(spark):
    from crease.functions.columns import numeric_text_to_double
    values = [" 4.5 ", "abc", "true", "NaN", "1e3", "-2", "5.", ".5", ".", "-.5e1", "1.2.3", "\t7\n", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(numeric_text_to_double(F.col("t"))).collect()]
    assert got == [4.5, None, None, None, 1000.0, -2.0, 5.0, 0.5, None, -5.0, None, 7.0, None]

"""Model input preparation against DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.operators import prepare
from crease.plans import preparation
from crease.plans import preparation_sql as sql

CASES = [
    (preparation.complete_feature_rows, sql.COMPLETE_FEATURE_ROWS_SQL),
    (preparation.impute_training_median, sql.IMPUTE_TRAINING_MEDIAN_SQL),
    (preparation.standardize_features, sql.STANDARDIZE_FEATURES_SQL),
    (preparation.one_hot_encode, sql.ONE_HOT_ENCODE_SQL),
    (preparation.preprocess_features, sql.PREPROCESS_FEATURES_SQL),
]


def test_median_of_even_count_is_the_mean_of_the_middle(spark):
    rows = spark.createDataFrame(
        [(i, "train", float(v), float(v), 0, float(v), 1) for i, v in enumerate([1, 2, 3, 4])]
        + [(9, "test", None, None, 0, None, 0)],
        "match_id long, split string, powerplay_runs double, death_overs_runs double, toss_win_helped int, "
        "head_to_head_win_pct double, outcome_label int")
    got = prepare.impute_training_median(rows).filter(F.col("match_id") == 9).first()
    assert got.powerplay_runs == 2.5 and got.head_to_head_win_pct == 2.5


def test_unseen_category_is_all_zero(spark):
    rows = spark.createDataFrame([(1, "train", "bat"), (2, "train", "field"), (3, "test", "Bat")],
                                 "match_id long, split string, toss_decision string")
    got = {r.match_id: r.indicators for r in prepare.one_hot_encode(rows).collect()}
    assert got == {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, 0.0]}

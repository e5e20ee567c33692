"""Dashboard tables over scored test predictions.

The per-row export numbers each model's rows and ranks them by probability
with :func:`crease.functions.ranking.group_row_number`, so a model holding most
rows still sorts in parallel.  The chart tables are grouped aggregates of the
export.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import label_name, probability_bin, ratio_or_zero
from crease.functions.ranking import group_row_number

# Dashboard keys and display names of the three models in the combined export file.
EXPORT_MODELS = [("LogReg", "log", "Logistic Regression"), ("RF", "rf", "Random Forest"),
                 ("XGB", "xgb", "XGBoost")]
EXPORT_COLUMNS = ["model_name", "sample_id", "match_id", "actual", "actual_label", "pred", "pred_label",
                  "proba_class1", "proba_class0", "correct", "prob_rank_asc", "prob_rank_desc"]


def labelled(scored: DataFrame, *more: str) -> DataFrame:
    """Scored rows with label names, both class probabilities and whether they are correct."""
    return scored.select(
        "model_name", "match_id",
        F.col("actual").cast("long").alias("actual"), label_name(F.col("actual")).alias("actual_label"),
        F.col("pred").cast("long").alias("pred"), label_name(F.col("pred")).alias("pred_label"),
        F.col("proba").alias("proba_class1"), (F.lit(1.0) - F.col("proba")).alias("proba_class0"),
        (F.col("actual") == F.col("pred")).cast("long").alias("correct"), *more)


def prediction_export(scored: DataFrame) -> DataFrame:
    """One row per scored row: sample_id, labels, both class probabilities, correct and two ranks.

    sample_id counts a model's rows from 0 by match_id.  The ranks number rows with
    a probability from 1, ascending and descending; equal probabilities put the
    smaller sample_id first in both.
    """
    numbered = group_row_number(scored, ["model_name"], [F.col("match_id").asc()], "_row")
    with_ids = numbered.withColumn("sample_id", F.col("_row") - 1).drop("_row")
    has_p = with_ids.filter(F.col("proba").isNotNull())
    no_p = with_ids.filter(F.col("proba").isNull())
    asc = group_row_number(has_p, ["model_name"], [F.col("proba").asc(), F.col("sample_id").asc()],
                           "prob_rank_asc")
    both = group_row_number(asc, ["model_name"], [F.col("proba").desc(), F.col("sample_id").asc()],
                            "prob_rank_desc")
    ranked = both.unionByName(no_p.withColumn("prob_rank_asc", F.lit(None).cast("long"))
                              .withColumn("prob_rank_desc", F.lit(None).cast("long")))
    return labelled(ranked, "sample_id", "prob_rank_asc", "prob_rank_desc").select(*EXPORT_COLUMNS)


def model_export(export: DataFrame, model_name: str, key: str, display_name: str | None) -> DataFrame:
    """One model's export file in its dashboard layout; ``display_name=None`` leaves out Model."""
    rows = export.filter(F.col("model_name") == model_name)
    lead = [F.lit(display_name).alias("Model")] if display_name is not None else []
    return rows.select(
        *lead, "sample_id", "actual", "actual_label",
        F.col("pred").alias(f"{key}_pred"), F.col("pred_label").alias(f"{key}_pred_label"),
        F.col("proba_class1").alias(f"{key}_proba_class1"), F.col("proba_class0").alias(f"{key}_proba_class0"),
        "correct", "prob_rank_asc", "prob_rank_desc")


def combined_export(export: DataFrame, models: list[tuple[str, str, str]] = EXPORT_MODELS) -> DataFrame:
    """Per-model exports stacked by column name; each row fills only its own model's columns."""
    parts = [model_export(export, name, key, display) for name, key, display in models]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    per_model = [f"{key}_{suffix}" for _, key, _ in models
                 for suffix in ["pred", "pred_label", "proba_class1", "proba_class0"]]
    return stacked.select("Model", "sample_id", "actual", "actual_label", *per_model,
                          "correct", "prob_rank_asc", "prob_rank_desc")


def accuracy_by_outcome(rows: DataFrame) -> DataFrame:
    return rows.groupBy("model_name", "actual_label").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.avg("correct").alias("accuracy"))


def accuracy_by_team(scored: DataFrame, features: DataFrame) -> DataFrame:
    """Accuracy per model and team over the test matches the team played on either side."""
    teams = features.select("match_id", "team1", "team2")
    rows = scored.join(teams, "match_id", "inner").select(
        "model_name", "correct", F.explode(F.array("team1", "team2")).alias("team"))
    return rows.groupBy("model_name", "team").agg(
        F.count(F.lit(1)).cast("long").alias("n_matches"), F.avg("correct").alias("accuracy"))


def probability_trend(export: DataFrame) -> DataFrame:
    return (export.filter(F.col("prob_rank_asc").isNotNull())
            .groupBy("model_name", "prob_rank_asc").agg(F.avg("proba_class1").alias("avg_proba")))


def probability_histogram(scored: DataFrame, bins: int = 10) -> DataFrame:
    binned = scored.filter(F.col("proba").isNotNull()).withColumn("bin", probability_bin(F.col("proba"), bins))
    return binned.groupBy("model_name", "bin").agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
        "model_name", "bin", (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_high"), "n_rows")


def calibration_bins(scored: DataFrame, bins: int = 10) -> DataFrame:
    binned = scored.filter(F.col("proba").isNotNull()).withColumn("bin", probability_bin(F.col("proba"), bins))
    return binned.groupBy("model_name", "bin").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.avg("proba").alias("mean_proba"),
        F.avg("actual").alias("win_rate"))


def kpi_cards(rows: DataFrame) -> DataFrame:
    """Card values per model; total_match is the number of correct predictions."""
    a, p = F.col("actual"), F.col("pred")
    c = rows.groupBy("model_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.avg("correct").alias("accuracy"),
        F.sum("correct").cast("long").alias("total_match"), F.avg("proba_class1").alias("avg_probability"),
        F.count_if((a == 1) & (p == 1)).alias("tp"), F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"))
    return c.select("model_name", "n_rows", "accuracy", "total_match", "avg_probability",
                    ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))

"""Model input preparation, every statistic learned from training rows only.

Each fit is one aggregate over the training rows that yields a single row of
statistics (medians, means and deviations, a sorted category list).  That row
is joined to every input row with a broadcast join of one row, so the
statistics never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.schemas import FEATURES

IMPUTED = ["powerplay_runs", "death_overs_runs", "head_to_head_win_pct"]


def _train(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "train")


def complete_feature_rows(split_rows: DataFrame) -> DataFrame:
    """Rows with no missing value in any column (NULL or NaN)."""
    return split_rows.dropna(how="any")


def impute_training_median(split_rows: DataFrame, columns: list[str] = IMPUTED) -> DataFrame:
    """Fill NULLs of ``columns`` with their exact median over training rows.

    The median is the middle value, or the mean of the two middle values.  A
    column with no training value stays NULL.  Spark's exact percentile keeps a
    count per distinct value; the run features are small integers and the
    percentages have two decimals, so that map is bounded by the value domain
    (use the approximate medians for unbounded columns).
    """
    medians = _train(split_rows).agg(*[F.median(F.col(c).cast("double")).alias(f"{c}__median") for c in columns])
    joined = split_rows.crossJoin(F.broadcast(medians))
    filled = {c: F.coalesce(F.col(c).cast("double"), F.col(f"{c}__median")).alias(c) for c in columns}
    return joined.select(
        "match_id", "split",
        filled.get("powerplay_runs", F.col("powerplay_runs").cast("double").alias("powerplay_runs")),
        filled.get("death_overs_runs", F.col("death_overs_runs").cast("double").alias("death_overs_runs")),
        F.col("toss_win_helped").cast("int").alias("toss_win_helped"),
        filled.get("head_to_head_win_pct",
                   F.col("head_to_head_win_pct").cast("double").alias("head_to_head_win_pct")),
        F.col("outcome_label").cast("int").alias("outcome_label"))


def scaling_stats(rows: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """One row: training mean and population deviation (0 replaced by 1) per column."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__sd")]
    stats = _train(rows).agg(*aggs)
    return stats.select(*[F.col(f"{c}__mean") for c in columns],
                        *[F.when(F.col(f"{c}__sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__sd")).alias(f"{c}__sd")
                          for c in columns])


def standardize_features(rows: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """(value - training mean) / training population deviation for each column."""
    joined = rows.crossJoin(F.broadcast(scaling_stats(rows, columns)))
    return joined.select("match_id", "split", *[
        ((F.col(c).cast("double") - F.col(f"{c}__mean")) / F.col(f"{c}__sd")).alias(c) for c in columns])


def category_list(rows: DataFrame, column: str) -> DataFrame:
    """One row holding the sorted distinct training values of ``column`` (code-point order)."""
    return _train(rows).agg(F.array_sort(F.collect_set(column)).alias("categories"))


def one_hot_encode(rows: DataFrame, column: str = "toss_decision") -> DataFrame:
    """match_id, split, value and one 0/1 indicator per training category; unseen values are all 0."""
    joined = rows.crossJoin(F.broadcast(category_list(rows, column)))
    value = F.col(column)
    return joined.select(
        "match_id", "split", value.alias("value"),
        F.transform("categories", lambda c: F.when(value == c, F.lit(1.0)).otherwise(F.lit(0.0)))
        .alias("indicators"))


def preprocess_features(rows: DataFrame, numeric: list[str] = FEATURES, text: list[str] | None = None) -> DataFrame:
    """match_id, split, outcome_label and the model input array: scaled numerics, then indicators."""
    text = text or []
    joined = rows.crossJoin(F.broadcast(scaling_stats(rows, numeric)))
    for c in text:
        joined = joined.crossJoin(F.broadcast(category_list(rows, c).withColumnRenamed("categories", f"{c}__cats")))
    scaled = [((F.col(c).cast("double") - F.col(f"{c}__mean")) / F.col(f"{c}__sd")) for c in numeric]
    parts = [F.array(*scaled)] + [
        F.transform(f"{c}__cats", lambda cat, c=c: F.when(F.col(c) == cat, F.lit(1.0)).otherwise(F.lit(0.0)))
        for c in text]
    return joined.select("match_id", "split", F.col("outcome_label").cast("int").alias("outcome_label"),
                         F.concat(*parts).alias("features"))

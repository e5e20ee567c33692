"""Differences between the feature values that a model was trained on and those it is asked about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import checkpointed


def feature_drift(train: DataFrame, requests: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: number and mean of the values on both sides, and ``max_gap``.

    ``max_gap`` is the largest difference between the shares of values at or below any number (the two-sample
    Kolmogorov-Smirnov distance), NULL if a side has no values.  Repeated values are first counted; the distinct ones are
    dealt out by range and summed within ranges, and the ranges' totals are added, so no task sorts a whole feature.
    """
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (_values(train, features, 1, 0).union(_values(requests, features, 0, 1)).where("value IS NOT NULL")
              .groupBy("feature", "value").agg(F.sum("t").alias("t"), F.sum("r").alias("r")))
    placed = checkpointed(counts.repartitionByRange(parts, "feature", "value").withColumn("range", F.spark_partition_id()))
    ranges = placed.groupBy("feature", "range").agg(F.sum("t").alias("range_t"), F.sum("r").alias("range_r"),
                                                    F.sum(F.col("value") * F.col("t")).alias("sum_t"), F.sum(F.col("value") * F.col("r")).alias("sum_r"))
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    offsets = checkpointed(ranges.select(
        "feature", "range", *[F.coalesce(F.sum(f"range_{s}").over(earlier), F.lit(0)).alias(f"before_{s}") for s in "tr"],
        *[F.sum(f"range_{s}").over(whole).alias(f"n_{s}") for s in "tr"], *[F.sum(f"sum_{s}").over(whole).alias(f"total_{s}") for s in "tr"]))
    so_far = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def share(side: str) -> Column:
        return F.try_divide((F.col(f"before_{side}") + F.col(f"so_far_{side}")).cast("double"), F.col(f"n_{side}"))

    gaps = (placed.select("feature", "range", *[F.sum(s).over(so_far).alias(f"so_far_{s}") for s in "tr"])
            .join(offsets, ["feature", "range"]).groupBy("feature").agg(F.max(F.abs(share("t") - share("r"))).alias("max_gap")))
    totals = offsets.select("feature", "n_t", "n_r", "total_t", "total_r").groupBy("feature").agg(
        *[F.max(c).alias(c) for c in ("n_t", "n_r", "total_t", "total_r")])
    named = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return named.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature", *[F.coalesce(f"n_{s}", F.lit(0)).cast("long").alias(f"{name}_rows") for s, name in (("t", "train"), ("r", "request"))],
        *[F.try_divide(f"total_{s}", f"n_{s}").alias(f"{name}_mean") for s, name in (("t", "train"), ("r", "request"))], "max_gap")


def _values(rows: DataFrame, features: list[str], train: int, request: int) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return rows.select(F.explode(pairs).alias("pair")).select("pair.*", F.lit(train).alias("t"), F.lit(request).alias("r"))

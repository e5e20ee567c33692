"""Row numbers within groups that stay parallel when one group holds most rows.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sends each group to
one task.  Here the rows are range-partitioned on (g, k) instead, so a large
group spreads over many sorted partitions.  Each row takes its position inside
its partition, and a small table of per-(partition, group) counts turns those
positions into offsets.  That table has at most one row per partition and one
more per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import checkpointed


def group_row_number(df: DataFrame, group_cols: list[str], order_cols: list[Column], name: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based row number within ``group_cols`` by ``order_cols``.

    ``order_cols`` must give a total order inside each group (add a unique key as
    the last column), so the numbering is deterministic under recomputation.  The
    placed rows are checkpointed: positions and counts must come from one
    placement, because range boundaries are sampled anew each time they are computed.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(c).asc_nulls_first() for c in group_cols] + order_cols
    placed = checkpointed(df.repartitionByRange(parts, *sort_keys).sortWithinPartitions(*sort_keys)
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_pos", F.monotonically_increasing_id()))
    renamed = {c: f"_g_{c}" for c in group_cols}
    counts = placed.groupBy("_pid", *[F.col(c).alias(renamed[c]) for c in group_cols]).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*renamed.values()).orderBy("_pid")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n").withColumnRenamed("_pid", "_opid"))
    join_cond = [F.col("_pid") == F.col("_opid")] + [F.col(c).eqNullSafe(F.col(renamed[c])) for c in group_cols]
    joined = placed.join(offsets, join_cond, "inner")
    return joined.select(
        *df.columns, (F.col("_offset") + F.col("_pos") - F.col("_start") + 1).cast("long").alias(name))

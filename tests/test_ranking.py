"""Row numbers within groups on inputs of many partitions."""

from pyspark.sql import functions as F

from crease.functions.ranking import group_row_number


def test_every_row_is_numbered_once_with_columns_beside_the_keys(spark):
    rows = spark.range(200_000, numPartitions=7).select(
        "id", (F.col("id") % 10 > 0).alias("hot"), F.xxhash64("id").alias("order"), F.lit("x").alias("other"))
    numbered = group_row_number(rows, ["hot"], [F.col("order").asc(), F.col("id").asc()], "n", num_partitions=16)
    found = numbered.groupBy("hot").agg(F.count("*").alias("rows"), F.count_distinct("id").alias("ids"),
                                        F.count_distinct("n").alias("numbers"), F.min("n"), F.max("n")).collect()
    assert {r["hot"]: tuple(r)[1:] for r in found} == {
        True: (180_000, 180_000, 180_000, 1, 180_000), False: (20_000, 20_000, 20_000, 1, 20_000)}

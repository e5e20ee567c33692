"""Validated loads of the raw match and ball tables, with quarantines and rule counts.

The stored tables carry the limits of the original relational tables: a non-NULL
unique match_id and maximum text lengths.  Rows that break a rule are kept aside
with the rule's name instead of failing the whole load.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.schemas import DELIVERIES, DELIVERY_TEXT_LIMITS, MATCH_INFO, MATCH_TEXT_LIMITS

MATCH_COLUMNS = MATCH_INFO.fieldNames()
DELIVERY_COLUMNS = DELIVERIES.fieldNames()


def _first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else NULL."""
    expr = None
    for name, broken in reversed(rules):
        expr = F.when(broken, F.lit(name)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def _length_rules(limits: list[tuple[str, int]]) -> list[tuple[str, Column]]:
    return [(f"{column}_len", F.coalesce(F.length(column) > limit, F.lit(False))) for column, limit in limits]


def match_rules() -> list[tuple[str, Column]]:
    return [("match_id_null", F.col("match_id").isNull())] + _length_rules(MATCH_TEXT_LIMITS)


def header_rows(raw: DataFrame) -> DataFrame:
    """Match headers that break no rule of a single row; one match_id may have several."""
    return raw.select(*MATCH_COLUMNS).where(_first_broken_rule(match_rules()).isNull())


def delivery_rules() -> list[tuple[str, Column]]:
    return _length_rules(DELIVERY_TEXT_LIMITS)


@dataclass
class MatchLoad:
    kept: DataFrame          # one row per accepted match_id
    quarantine: DataFrame    # rejected raw rows with the rule they broke


def load_matches(raw: DataFrame) -> MatchLoad:
    """Validate match headers.

    Rows with a NULL match_id or an over-long text value are rejected.  Exact
    repeats of a remaining row count once; a match_id left with two or more
    different rows is rejected with all its rows ('conflicting_rows').
    """
    raw = raw.select(*MATCH_COLUMNS)
    tagged = raw.withColumn("rule", _first_broken_rule(match_rules()))
    valid = tagged.filter(F.col("rule").isNull()).drop("rule")
    # Exact repeats collapse map-side before the shuffle on all columns.  A match has
    # only a few distinct header rows, so counting them in a window is bounded.
    distinct_rows = valid.groupBy(*MATCH_COLUMNS).count().drop("count")
    counted = distinct_rows.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("match_id")))
    kept = counted.filter(F.col("variants") == 1).select(*MATCH_COLUMNS)
    conflicting = counted.filter(F.col("variants") > 1).select("match_id").distinct()
    conflict_rows = (valid.join(conflicting, "match_id", "left_semi")
                     .withColumn("rule", F.lit("conflicting_rows")))
    quarantine = tagged.filter(F.col("rule").isNotNull()).unionByName(conflict_rows.select(*MATCH_COLUMNS, "rule"))
    return MatchLoad(kept, quarantine)


@dataclass
class DeliveryLoad:
    kept: DataFrame          # distinct accepted ball rows
    quarantine: DataFrame    # rejected raw rows with the rule they broke


def load_deliveries(raw: DataFrame) -> DeliveryLoad:
    """Validate ball rows: reject over-long text, then keep one copy of each distinct row.

    The rows are dealt out by match, so sums per match need no further shuffle.  A match has a bounded
    number of balls.
    """
    raw = raw.select(*DELIVERY_COLUMNS)
    tagged = raw.withColumn("rule", _first_broken_rule(delivery_rules()))
    kept = tagged.filter(F.col("rule").isNull()).drop("rule").repartition("match_id").dropDuplicates()
    quarantine = tagged.filter(F.col("rule").isNotNull())
    return DeliveryLoad(kept, quarantine)


def rule_counts(quarantine: DataFrame) -> DataFrame:
    """(rule, violations) per rule found in a quarantine."""
    return quarantine.groupBy("rule").agg(F.count(F.lit(1)).cast("long").alias("violations"))


def constraint_violations(match_info: DataFrame, deliveries: DataFrame, uploads: DataFrame) -> DataFrame:
    """(table_name, rule, violations) for every constraint rule of the three raw tables.

    Each table is scanned once by a single aggregate; the per-rule counts are then
    turned into rows.  Repeated keys are counted as rows minus distinct keys.
    """
    match_aggs = [F.count_if(cond).alias(name) for name, cond in match_rules()[:1]]
    match_aggs.append((F.count("match_id") - F.count_distinct("match_id")).alias("match_id_repeated"))
    match_aggs += [F.count_if(cond).alias(name) for name, cond in _length_rules(MATCH_TEXT_LIMITS)]
    match_counts = match_info.agg(*match_aggs)

    delivery_counts = deliveries.agg(*[F.count_if(cond).alias(name) for name, cond in delivery_rules()])

    keyed = uploads.filter(F.col("match_id").isNotNull() & F.col("model_name").isNotNull())
    per_upload = keyed.groupBy("upload_id").agg(
        (F.count(F.lit(1)) - F.count_distinct("match_id", "model_name")).alias("repeats"))
    upload_counts = uploads.agg(
        F.count_if(F.col("match_id").isNull()).alias("match_id_null"),
        F.count_if(F.col("model_name").isNull()).alias("model_name_null"),
        F.count_if(~F.coalesce(F.col("predicted_label").isin(0, 1), F.lit(False))).alias("label_not_binary"),
    ).crossJoin(per_upload.agg(F.coalesce(F.sum("repeats"), F.lit(0)).alias("key_repeated")))

    def to_rows(counts: DataFrame, table_name: str) -> DataFrame:
        names = counts.columns
        pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
        return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (rule, violations)").select(
            F.lit(table_name).alias("table_name"), "rule", "violations")

    return reduce(DataFrame.unionByName, [
        to_rows(match_counts, "match_info"),
        to_rows(delivery_counts, "deliveries"),
        to_rows(upload_counts, "prediction_uploads"),
    ])


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, total_rows) counting every row."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("total_rows")).select(
        F.lit(table_name).alias("table_name"), "total_rows")


def describe_columns(df: DataFrame, table_name: str) -> list[tuple[str, str, int, str]]:
    """(table_name, column_name, ordinal, data_type) rows from a table's schema."""
    return [(table_name, field.name, position, field.dataType.simpleString())
            for position, field in enumerate(df.schema.fields, start=1)]


def preview(df: DataFrame, order_by: list[str], n: int = 10) -> DataFrame:
    """The first n rows in a total order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)

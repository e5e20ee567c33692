"""Jobs that hand tables over as CSV files and load them from there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import predictions as pred
from crease.plans import models, tables
from crease.schemas import FEATURE_TABLE_COLUMNS
from crease.session import Workspace
from crease.sources import csv_files

FEATURE_FILE_TYPES = {
    "match_id": "bigint", "date": "date", "powerplay_runs": "bigint", "death_overs_runs": "bigint",
    "toss_win_helped": "bigint", "outcome_label": "bigint", "head_to_head_win_pct": "double"}


def export_csv_round_trip(spark: SparkSession, data_dir: str, job=tables.load_deliveries) -> DataFrame:
    """Write a job's table as CSV files and return what is read back, which equals it."""
    table = job(spark, data_dir)
    folder = Workspace.for_data(spark, data_dir).new_version("exports/round_trip")
    csv_files.write_csv(table, folder, single_file=False)
    return csv_files.read_typed_csv(spark, folder, table.schema)


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train and test feature files, written from the split tables and read without declared types.

    The types inferred over both files together are stored as ``feature_file_types``.  The returned columns have the
    feature table's types, and text is what was exported, whatever it looks like.
    """
    ws = Workspace.for_data(spark, data_dir)
    split = tables.chronological_split(spark, data_dir)
    texts = None
    for name in ("train", "test"):
        folder = ws.new_version(f"exports/match_features_{name}.csv")
        csv_files.write_csv(split.where(F.col("split") == name).select(*FEATURE_TABLE_COLUMNS), folder, single_file=False)
        part = csv_files.read_csv_texts(spark, folder).withColumn("split", F.lit(name))
        texts = part if texts is None else texts.unionByName(part)
    ws.replace(spark.createDataFrame(csv_files.infer_types(texts.drop("split")), "column_name string, data_type string"), "feature_file_types")
    return texts.select(*[F.col(c).cast(FEATURE_FILE_TYPES.get(c, "string")).alias(c) for c in FEATURE_TABLE_COLUMNS], "split")


def load_prediction_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fitted model's predictions file, load it into a predictions table of its own and return that table."""
    ws = Workspace.for_data(spark, data_dir)
    models.prediction_file(spark, data_dir)
    load_predictions_csv(ws, ws.complete_versions("exports/predictions_csv")[-1], "file_predictions")
    return ws.read_all("file_predictions")


def load_predictions_csv(ws: Workspace, path: str, table: str = "predictions") -> DataFrame:
    """Add all lines of a predictions file to a stored table, which is created if absent, or none of them.

    A file is refused for a line with a wrong number of fields ('broken_line'), a field that is no number where one
    belongs ('bad_value'), or any check of :func:`crease.operators.predictions.resolve_file_loads`, so loading it twice changes
    nothing.  Returns one row, also stored as the report of the last load: file_name, loaded_at, n_rows, status, reason and,
    for the first two reasons, one such line.
    """
    spark, now = ws.spark, F.lit(dt.datetime.now(dt.timezone.utc))
    names = csv_files.PREDICTION_FILE.fieldNames()
    lines = csv_files.read_csv_lines(spark, path, names)
    typed = {f.name: F.col(f.name).try_cast(f.dataType).alias(f.name) for f in csv_files.PREDICTION_FILE.fields}
    unread = F.lit(False)
    for name in names:
        unread = unread | (F.col(name).isNotNull() & typed[name].isNull())
    checked = lines.select(*names, csv_files.BROKEN_LINE, F.when(F.col(csv_files.BROKEN_LINE).isNotNull(), F.lit("broken_line"))
                           .when(unread, F.lit("bad_value")).alias("reason"))
    checked = ws.replace(checked, f"{table}_file_lines")
    line = F.coalesce(csv_files.BROKEN_LINE, F.concat_ws(",", *names))
    faults = checked.agg(F.count("*").alias("n_rows"), F.max(F.struct("reason", line.alias("line"))).alias("fault"))
    faulty = checked.where("reason IS NOT NULL").limit(1).count() > 0
    if faulty:
        report = faults.select(F.lit(path).alias("file_name"), now.alias("loaded_at"), "n_rows", F.lit("rejected").alias("status"),
                               "fault.reason", "fault.line")
    else:
        uploads = checked.select(F.lit(0).cast("long").alias("upload_id"), now.alias("uploaded_at"), F.lit(path).alias("file_name"),
                                 *typed.values())
        stored = ws.read_all(table) if ws.exists(table) else None
        decided = ws.replace(pred.resolve_file_loads(uploads, stored), f"{table}_file_decision")
        if decided.where("status = 'accepted'").count():
            ws.append(pred.accepted_rows(uploads, decided).select(*pred.STORED_COLUMNS), table)
        report = decided.select("file_name", F.col("uploaded_at").alias("loaded_at"), "n_rows", "status", "reason",
                                F.lit(None).cast("string").alias("line"))
    return ws.replace(report, f"{table}_file_report")

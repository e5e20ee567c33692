"""Jobs over uploaded predictions: storing them, pairing them with outcomes, evaluation and dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import dashboard as dash
from crease.operators import evaluate as ev
from crease.operators import predictions as pred
from crease.plans import tables
from crease.schemas import DEFAULT_CUTOFF
from crease.session import Workspace, checkpointed
from crease.sources.csv_files import write_csv
from crease.sources.tables import read_raw


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "prediction_uploads")


# ---------------------------------------------------------------- storing predictions

def merge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all uploads into the stored merged predictions table and return it.

    The merged table is a new version, which counts once it is complete: a job that stops midway
    leaves the old one.  Replaying uploads already merged leaves the table as it is.
    """
    ws = Workspace.for_data(spark, data_dir)
    stored = ws.read("predictions_merged") if ws.exists("predictions_merged") else None
    result = pred.merge_predictions(_uploads(spark, data_dir), stored)
    ws.replace(result.quarantine, "predictions_merge_quarantine")
    return ws.replace(result.merged, "predictions_merged").select(*pred.STORED_COLUMNS)


def merged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge of all uploads computed lazily, without a stored table."""
    return pred.merge_predictions(_uploads(spark, data_dir)).merged.select(*pred.STORED_COLUMNS)


def load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing load of the upload files into the stored predictions table.

    The table is created when absent; the accepted files of a run are added together or, if the
    job stops midway, not at all; every file's decision goes to ``upload_load_report``.  A file
    whose keys are already stored is refused, so loading the same files again changes nothing.
    """
    ws = Workspace.for_data(spark, data_dir)
    uploads = _uploads(spark, data_dir)
    stored = ws.read_all("predictions") if ws.exists("predictions") else None
    report = ws.replace(pred.resolve_file_loads(uploads, stored), "upload_load_report")
    rows = pred.accepted_rows(uploads, report).select(*pred.STORED_COLUMNS)
    return ws.append(rows, "predictions").select(*pred.STORED_COLUMNS)


def upload_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload file: accepted or rejected by the all-or-nothing load, with the first reason."""
    return pred.resolve_file_loads(_uploads(spark, data_dir))


def test_outcomes(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """(match_id, outcome_label) of decided matches dated on or after the cutoff."""
    decided = tables.decided(spark, data_dir)
    return decided.filter(F.col("date") >= F.lit(dt.date.fromisoformat(cutoff))).select(
        "match_id", (F.col("winner") == F.col("team1")).cast("int").alias("outcome_label"))


def scored_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored (merged) predictions of test-period matches paired with their actual outcome."""
    return pred.scored_predictions(merged_predictions(spark, data_dir), test_outcomes(spark, data_dir))


# ---------------------------------------------------------------- evaluation

def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(scored_test_predictions(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.binary_metrics(scored_test_predictions(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(scored_test_predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(scored_test_predictions(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pr_curve(scored_test_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(scored_test_predictions(spark, data_dir))


def _metrics_and_auc(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    scored = checkpointed(scored_test_predictions(spark, data_dir))
    return ev.binary_metrics(scored), ev.roc_auc(scored)


def metric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metric_scores(*_metrics_and_auc(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.compare_models(*_metrics_and_auc(spark, data_dir))


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.rank_models(binary_metrics(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_model(rank_models(spark, data_dir))


# ---------------------------------------------------------------- dashboard

def prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.prediction_export(checkpointed(scored_test_predictions(spark, data_dir)))


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV per model (the SVM file without a Model column) and the combined file."""
    ws = Workspace.for_data(spark, data_dir)
    export = ws.replace(prediction_export(spark, data_dir), "prediction_export")
    files = dash.EXPORT_MODELS + [("SVM", "svm", None)]
    for model_name, key, display in files:
        write_csv(dash.model_export(export, model_name, key, display), ws.new_version(f"exports/{key}_predictions"))
    combined = dash.combined_export(export)
    write_csv(combined, ws.new_version("exports/combined_predictions"))
    return combined


def accuracy_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.accuracy_by_outcome(dash.labelled(scored_test_predictions(spark, data_dir)))


def accuracy_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.accuracy_by_team(dash.labelled(scored_test_predictions(spark, data_dir)),
                                 tables.loaded_matches(spark, data_dir))


def probability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.probability_trend(prediction_export(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.probability_histogram(scored_test_predictions(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.kpi_cards(dash.labelled(scored_test_predictions(spark, data_dir)))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.calibration_bins(scored_test_predictions(spark, data_dir))

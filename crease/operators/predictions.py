"""Stored model predictions: row-level merge, all-or-nothing file loads and scored test rows.

Uploaded prediction files arrive as rows sharing an upload_id.  Two ways of
storing them are offered:

* :func:`merge_predictions` upserts row by row; per (match_id, model_name) the
  row of the latest upload wins.  The winner is a ``max`` of a struct, which
  Spark pre-aggregates on the map side, so a hot key costs one partial row per
  task.
* :func:`load_uploads` keeps the all-or-nothing file load of a relational
  table with a primary key: a file is stored whole or not at all, and it is
  refused when one of its keys is already stored by an earlier accepted file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import probability_decimal
from crease.session import checkpointed

UPLOAD_COLUMNS = ["upload_id", "uploaded_at", "file_name", "match_id", "model_name",
                  "predicted_label", "predicted_probability", "predicted_winner"]
STORED_COLUMNS = ["match_id", "model_name", "predicted_label", "predicted_probability",
                  "predicted_winner", "created_at"]
KEY = ["match_id", "model_name"]


def stored_form(rows: DataFrame) -> DataFrame:
    """Upload rows in the stored layout (label smallint, probability decimal(6,4))."""
    return rows.select(
        "match_id", "model_name",
        F.col("predicted_label").cast("smallint").alias("predicted_label"),
        probability_decimal(F.col("predicted_probability")).alias("predicted_probability"),
        "predicted_winner", F.col("uploaded_at").alias("created_at"), "upload_id")


def _row_problem() -> F.Column:
    return (F.when(F.col("match_id").isNull(), F.lit("match_id_null"))
            .when(~F.coalesce(F.col("predicted_label").isin(0, 1), F.lit(False)), F.lit("label_not_binary")))


@dataclass
class MergeResult:
    merged: DataFrame       # STORED_COLUMNS plus upload_id, one row per key
    quarantine: DataFrame   # upload rows that were not merged, with a reason


def merge_predictions(uploads: DataFrame, stored: DataFrame | None = None) -> MergeResult:
    """Upsert uploads into ``stored``: per key, the row of the latest upload wins.

    Rows with a NULL match_id or a label other than 0 or 1 are quarantined; in one
    upload identical rows count once, and different rows for one key are all
    quarantined.  Latest means greatest (uploaded_at, upload_id), so merging the
    same uploads in any grouping or order gives the same table.
    """
    uploads = uploads.select(*UPLOAD_COLUMNS).withColumn("reason", _row_problem())
    bad_rows = uploads.filter(F.col("reason").isNotNull())
    distinct_rows = uploads.filter(F.col("reason").isNull()).drop("reason").dropDuplicates()
    variants = distinct_rows.groupBy("upload_id", *KEY).agg(F.count(F.lit(1)).alias("variants"))
    conflicts = variants.filter(F.col("variants") > 1).drop("variants")
    conflicting_rows = distinct_rows.join(conflicts, ["upload_id", *KEY], "left_semi")
    clean = distinct_rows.join(conflicts, ["upload_id", *KEY], "left_anti")
    candidates = stored_form(clean)
    if stored is not None:
        candidates = candidates.unionByName(stored.select(*STORED_COLUMNS, "upload_id"))
    latest = candidates.groupBy(*KEY).agg(F.max(F.struct(
        "created_at", "upload_id", "predicted_label", "predicted_probability", "predicted_winner")).alias("w"))
    merged = latest.select(*KEY, "w.predicted_label", "w.predicted_probability", "w.predicted_winner",
                           "w.created_at", "w.upload_id")
    quarantine = bad_rows.unionByName(conflicting_rows.withColumn("reason", F.lit("conflicting_rows")))
    return MergeResult(merged, quarantine)


def upload_checks(uploads: DataFrame) -> DataFrame:
    """Per upload: file facts and the first failing check that needs only its own rows.

    Checks, in order: a NULL match_id, a label other than 0 or 1, a NULL model
    name, a key twice in the file (identical lines included).
    """
    keyed = F.when(F.col("match_id").isNotNull(), F.struct(*KEY))
    return uploads.groupBy("upload_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(F.col("match_id").isNull()).alias("null_ids"),
        F.count_if(~F.coalesce(F.col("predicted_label").isin(0, 1), F.lit(False))).alias("bad_labels"),
        F.count_if(F.col("model_name").isNull()).alias("null_names"),
        F.count_distinct(keyed).alias("distinct_keys"),
    ).withColumn("reason", F.when(F.col("null_ids") > 0, F.lit("match_id_null"))
                 .when(F.col("bad_labels") > 0, F.lit("label_not_binary"))
                 .when(F.col("null_names") > 0, F.lit("model_name_null"))
                 .when(F.col("distinct_keys") < F.col("n_rows"), F.lit("repeated_key"))
                 ).drop("null_ids", "bad_labels", "null_names", "distinct_keys")


def resolve_file_loads(uploads: DataFrame, stored_keys: DataFrame | None = None,
                       checkpoint: bool = True) -> DataFrame:
    """Decide every upload of an all-or-nothing load: (upload_id, file_name, uploaded_at, n_rows, status, reason).

    Uploads are taken in (uploaded_at, upload_id) order.  An upload passing its own
    checks is accepted unless one of its keys is already stored (in ``stored_keys``
    or by an earlier accepted upload), giving 'key_already_stored'.

    Acceptance of one upload depends on earlier ones, so the decision runs in
    rounds over a membership table of (upload, key).  Per key the earliest upload
    that is not rejected is found; an undecided upload is accepted when it is that
    earliest upload for all its keys, and rejected when an accepted upload comes
    first for any of its keys.  Every round decides at least the earliest open
    upload, so the loop ends; in practice it ends after as many rounds as the
    longest chain of revised files.  Only the count of open uploads reaches the
    driver.
    """
    checks = upload_checks(uploads)
    ok_ids = checks.filter(F.col("reason").isNull()).select("upload_id", "uploaded_at")
    members = (uploads.select("upload_id", *KEY).join(ok_ids, "upload_id").distinct()
               .select(F.struct("uploaded_at", "upload_id").alias("order"), "upload_id", *KEY))
    if checkpoint:
        members = checkpointed(members)
    status = members.groupBy(F.col("upload_id").alias("sid")).agg(F.lit("open").alias("status"))
    if stored_keys is not None:
        taken = members.join(stored_keys.select(*KEY), KEY, "left_semi").select(F.col("upload_id").alias("sid")).distinct()
        status = status.join(taken.withColumn("taken", F.lit("rejected")), "sid", "left").select(
            "sid", F.coalesce("taken", "status").alias("status"))
    while True:
        live = members.join(status, F.col("upload_id") == F.col("sid")).drop("sid").filter(F.col("status") != "rejected")
        first = live.groupBy(*KEY).agg(F.min(F.struct("order", "status", "upload_id")).alias("first"))
        votes = (live.filter(F.col("status") == "open").join(first, KEY)
                 .groupBy(F.col("upload_id").alias("vid")).agg(
                     F.count_if(F.col("first.status") == "accepted").alias("blocked"),
                     F.count_if(F.col("first.upload_id") == F.col("upload_id")).alias("leading"),
                     F.count(F.lit(1)).alias("keys")))
        decided = votes.select("vid", F.when(F.col("blocked") > 0, F.lit("rejected"))
                               .when(F.col("leading") == F.col("keys"), F.lit("accepted")).alias("new_status"))
        status = (status.join(decided, F.col("sid") == F.col("vid"), "left")
                  .select("sid", F.coalesce("new_status", "status").alias("status")))
        status = checkpointed(status) if checkpoint else status.cache()
        if status.filter(F.col("status") == "open").limit(1).count() == 0:
            break
    status = status.withColumnRenamed("sid", "upload_id")
    report = checks.join(status, "upload_id", "left").select(
        "upload_id", "file_name", "uploaded_at", "n_rows",
        F.when(F.col("reason").isNull() & (F.col("status") == "accepted"), F.lit("accepted"))
        .otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("status") == "rejected", F.lit("key_already_stored")).alias("reason"))
    return report


def accepted_rows(uploads: DataFrame, report: DataFrame) -> DataFrame:
    """Stored-layout rows of the accepted uploads."""
    accepted = report.filter(F.col("status") == "accepted").select("upload_id")
    return stored_form(uploads.join(accepted, "upload_id", "left_semi"))


def scored_predictions(merged: DataFrame, test_outcomes: DataFrame) -> DataFrame:
    """(model_name, match_id, actual, pred, proba) for predictions of test-period decided matches."""
    return merged.join(test_outcomes, "match_id", "inner").select(
        "model_name", "match_id", F.col("outcome_label").cast("int").alias("actual"),
        F.col("predicted_label").cast("int").alias("pred"),
        F.col("predicted_probability").cast("double").alias("proba"))

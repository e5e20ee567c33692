"""Training jobs: fit, save and reload the classifiers, predict test matches and report."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.columns import probability_decimal
from crease.operators import evaluate as ev
from crease.operators import models as md
from crease.operators.prepare import complete_feature_rows
from crease.operators.scoring import FeatureContract, default_contract, derive_contract
from crease.plans import preparation, tables
from crease.plans.scoring import SERVED_MODEL_NAME, SavedModel
from crease.schemas import FEATURES
from crease.session import Workspace, checkpointed
from crease.sources.csv_files import write_csv
from crease.sources.tables import raw_path


def _split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return preparation.complete_feature_rows(spark, data_dir).filter(F.col("split") == split)


def _terms(spark: SparkSession, terms: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(terms, "term string, coefficient double")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the L2 logistic model on complete training rows, save it, return (term, coefficient)."""
    return _terms(spark, md.logistic_terms(_fitted_logistic(spark, data_dir, preparation.complete_feature_rows(spark, data_dir))))


def _fitted_logistic(spark: SparkSession, data_dir: str, rows: DataFrame) -> PipelineModel:
    model = md.fit_logistic(rows.filter(F.col("split") == "train"))
    SavedModel(Workspace.for_data(spark, data_dir).path("models/logistic")).save(spark, model, default_contract(md.MODEL_NAMES["log"]))
    return model


def _saved_logistic(spark: SparkSession, data_dir: str, rows: DataFrame) -> PipelineModel:
    """The saved model, fitted anew on the complete ``rows`` if there is none or the match or ball table has changed since."""
    ws = Workspace.for_data(spark, data_dir)
    saved = SavedModel(ws.path("models/logistic"))
    fitted_at = saved.saved_at(spark)
    if fitted_at is None or any(ws.modified(raw_path(data_dir, name)) > fitted_at for name in ("match_info", "deliveries")):
        _fitted_logistic(spark, data_dir, rows)
    return saved.load(spark)[0]


def feature_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, types and template values of the model's features, derived from the training rows and stored.

    A template request is stored beside them.  Test rows have no part in it.
    """
    contract = _derived_contract(spark, data_dir)
    folder = Workspace.for_data(spark, data_dir).new_version("feature_contract")
    contract.save(spark, f"{folder}/contract")
    spark.createDataFrame([(contract.template_request(),)], "value string").coalesce(1).write.text(f"{folder}/template_request")
    return spark.createDataFrame(contract.rows(), "position int, name string, dtype string, is_numeric boolean, template_value string")


def _derived_contract(spark: SparkSession, data_dir: str) -> FeatureContract:
    return derive_contract(tables.split_rows(spark, data_dir).filter(F.col("split") == "train"), SERVED_MODEL_NAME)


def fit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the exact hinge-loss SVM on complete training rows, save its scorer, return its terms."""
    ws = Workspace.for_data(spark, data_dir)
    svm = md.fit_svm(_split(spark, data_dir, "train"))
    md.linear_scorer(svm).save(ws.new_version("models/linear_svm"))
    return _terms(spark, md.svm_terms(svm))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 100-tree forest (seed 42), save it, return (feature, importance)."""
    ws = Workspace.for_data(spark, data_dir)
    model = md.fit_random_forest(_split(spark, data_dir, "train"))
    model.save(ws.new_version("models/random_forest"))
    return spark.createDataFrame(md.tree_importances(model), "feature string, importance double")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on log loss (seed 42), save them, return (feature, importance)."""
    ws = Workspace.for_data(spark, data_dir)
    model = md.fit_boosted_trees(_split(spark, data_dir, "train"))
    model.save(ws.new_version("models/boosted_trees"))
    return spark.createDataFrame(md.tree_importances(model), "feature string, importance double")


def calibrate_svm_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of a team1 win from SVM margins, Platt-scaled on out-of-fold training margins.

    Returns (match_id, split, margin, probability) for every complete row.
    """
    rows = preparation.complete_feature_rows(spark, data_dir).cache()
    svm, platt, scorer = md.calibrated_svm(rows.filter(F.col("split") == "train"))
    out = scorer.transform(rows)
    return out.select("match_id", "split", "margin", F.col("probability_class1").alias("probability"))


def predict_test_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict complete test matches with the saved logistic model."""
    return _test_predictions(spark, data_dir, preparation.complete_feature_rows(spark, data_dir))


def _test_predictions(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    return md.predict(_saved_logistic(spark, data_dir, rows), rows.filter(F.col("split") == "test"), md.MODEL_NAMES["log"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """|coefficient| x training population deviation per feature of the logistic model."""
    rows = preparation.complete_feature_rows(spark, data_dir)
    model = _saved_logistic(spark, data_dir, rows)
    return md.linear_importance(md.logistic_terms(model), rows.filter(F.col("split") == "train"))


def prediction_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logistic model's test predictions as the CSV the predictions table loads.

    Fitting, predicting and naming the winners share one table of features, so the balls are read once.
    """
    ws = Workspace.for_data(spark, data_dir)
    features = preparation.complete_feature_rows(spark, data_dir)
    predicted = _test_predictions(spark, data_dir, features)
    rows = predicted.join(features.select("match_id", "team1", "team2"), "match_id").select(
        "match_id", "model_name", F.col("pred").cast("smallint").alias("predicted_label"),
        probability_decimal(F.col("proba")).alias("predicted_probability"),
        F.when(F.col("pred") == 1, F.col("team1")).otherwise(F.col("team2")).alias("predicted_winner"))
    written = ws.replace(rows, "prediction_file_rows")
    write_csv(written, ws.new_version("exports/predictions_csv"))
    return written


def train_served_model(spark: SparkSession, data_dir: str, text: tuple[str, ...] = ("toss_decision",)) -> DataFrame:
    """Fit the served model on training rows, save it with its feature contract, return test predictions.

    The model takes the match features and the ``text`` columns, so requests must hold these too; pass none of them
    for requests with numbers only.
    """
    ws = Workspace.for_data(spark, data_dir)
    rows = checkpointed(tables.split_rows(spark, data_dir))
    train, complete = rows.filter(F.col("split") == "train"), complete_feature_rows(rows)
    saved = SavedModel(ws.path("models/served"))
    saved.save(spark, md.served_pipeline(complete.filter(F.col("split") == "train"), text=list(text)),
               derive_contract(train, SERVED_MODEL_NAME, [*FEATURES, *text]))
    model, contract = saved.load(spark)
    return md.predict(model, complete.filter(F.col("split") == "test"), contract.model_name, contract.numeric, contract.text)


def train_and_evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four classifiers on complete training rows and report five scores each on test rows."""
    rows = preparation.complete_feature_rows(spark, data_dir).cache()
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    _, _, svm_scorer = md.calibrated_svm(train)
    fitted = {
        "log": md.fit_logistic(train),
        "rf": md.fit_random_forest(train),
        "xgb": md.fit_boosted_trees(train),
        "svm": svm_scorer,
    }
    scored = None
    for key, model in fitted.items():
        part = md.predict(model, test, md.MODEL_NAMES[key])
        scored = part if scored is None else scored.unionByName(part)
    scored = checkpointed(scored)
    return ev.metric_scores(ev.binary_metrics(scored), ev.roc_auc(scored))

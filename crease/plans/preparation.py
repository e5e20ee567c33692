"""Jobs preparing model inputs from the split feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import prepare
from crease.plans import tables


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.complete_feature_rows(tables.split_rows(spark, data_dir))


def impute_training_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.impute_training_median(tables.split_rows(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.standardize_features(complete_feature_rows(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.one_hot_encode(complete_feature_rows(spark, data_dir))


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.preprocess_features(complete_feature_rows(spark, data_dir))

"""Jobs over the drop folder of match YAML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import features as feat
from crease.session import Workspace
from crease.sources.match_yaml import ingest_match_yaml as ingest_files
from crease.sources.tables import read_raw


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "match_yaml")


def ingest_match_yaml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the YAML matches, deliveries and quarantine tables; return the ball rows."""
    ws = Workspace.for_data(spark, data_dir)
    result = ingest_files(_files(spark, data_dir))
    ws.replace(result.quarantine, "yaml_quarantine")
    ws.replace(result.matches, "yaml_matches")
    return ws.replace(result.deliveries, "yaml_deliveries")


def yaml_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows for the YAML matches, with the main table's winner and feature rules."""
    result = ingest_files(_files(spark, data_dir))
    return feat.match_features(feat.decided_matches(result.matches, feat.innings_totals(result.deliveries)))

"""Whole jobs: stored tables, reruns and the laws between them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.plans import evaluation, tables
from crease.session import Workspace


def test_training_tables_rerun_gives_the_same_tables(spark, sf001):
    first = sorted(tables.build_training_tables(spark, sf001).collect())
    ws = Workspace.for_data(spark, sf001)
    stored = {name: sorted(ws.read(name).collect()) for name in ["matches", "match_scores", "train", "test"]}
    second = sorted(tables.build_training_tables(spark, sf001).collect())
    assert first == second
    for name, rows in stored.items():
        assert sorted(ws.read(name).collect()) == rows, name
    summary = {r.split: r.total_rows for r in ws.read("split_summary").collect()}
    assert summary == {"train": ws.read("train").count(), "test": ws.read("test").count()}


def test_a_write_that_stops_midway_changes_no_table(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir)
    ws.replace(spark.range(3), "numbers")
    ws.append(spark.range(3), "added")
    stopped = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    for write in (ws.replace, ws.append):
        with pytest.raises(Exception, match="stopped"):
            write(stopped, "numbers" if write == ws.replace else "added")
    assert ws.read("numbers").count() == ws.read_all("added").count() == 3
    assert ws.append(spark.range(3), "added").count() == 6 and ws.replace(spark.range(4), "numbers").count() == 4


def test_loading_the_same_predictions_again_adds_nothing(spark, sf001):
    first = sorted(evaluation.load_predictions(spark, sf001).collect(), key=str)
    assert first and sorted(evaluation.load_predictions(spark, sf001).collect(), key=str) == first


def test_load_laws(spark, odd_dir):
    from crease.operators import load as load_ops
    from crease.sources.tables import read_raw
    raw = read_raw(spark, odd_dir, "match_info")
    result = load_ops.load_matches(raw)
    kept, quarantined = result.kept.count(), result.quarantine.count()
    repeats_dropped = raw.join(result.kept.select("match_id"), "match_id", "left_semi").count() - kept
    assert raw.count() == kept + quarantined + repeats_dropped
    assert result.kept.select("match_id").distinct().count() == kept


def test_history_never_changes_when_later_matches_are_added(spark, sf001):
    from crease.operators import features as feat
    decided = tables.decided(spark, sf001)
    cut = decided.filter(F.col("date") < "2018-01-01")
    whole = {r.match_id: r.head_to_head_win_pct for r in feat.head_to_head_pct(feat.match_winners(decided)).collect()}
    early = {r.match_id: r.head_to_head_win_pct for r in feat.head_to_head_pct(feat.match_winners(cut)).collect()}
    assert all(whole[k] == v for k, v in early.items())

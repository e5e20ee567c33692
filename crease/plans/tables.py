"""The relational job: validated loads, profiles, innings totals, winners and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import features as feat
from crease.operators import load as load_ops
from crease.operators import profile
from crease.operators.form import pre_match_features as form_features
from crease.operators.players import player_records as career_records
from crease.operators.reconcile import header_mismatches, repaired_headers
from crease.operators.strengths import team_strengths as yearly_strengths
from crease.schemas import DEFAULT_CUTOFF, FEATURE_TABLE_COLUMNS, FEATURES
from crease.session import Workspace, checkpointed
from crease.sources.tables import read_raw


def loaded_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match headers kept by the validated load (not written)."""
    return load_ops.load_matches(read_raw(spark, data_dir, "match_info")).kept


def loaded_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ball rows kept by the validated load (not written)."""
    return load_ops.load_deliveries(read_raw(spark, data_dir, "deliveries")).kept


def decided(spark: SparkSession, data_dir: str, deliveries: DataFrame | None = None) -> DataFrame:
    """Decided matches with their per-match figures, checkpointed once.

    Features, winners and history all start from this table; checkpointing it
    (one row per match) lets every branch read it instead of re-scanning balls.
    A job that needs the loaded ``deliveries`` as well can pass them.
    """
    innings = feat.innings_totals(loaded_deliveries(spark, data_dir) if deliveries is None else deliveries)
    return checkpointed(feat.decided_matches(loaded_matches(spark, data_dir), innings))


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_frame(decided(spark, data_dir))


# ---------------------------------------------------------------- loads

def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw match headers; write the matches table, its quarantine and rule counts."""
    ws = Workspace.for_data(spark, data_dir)
    result = load_ops.load_matches(read_raw(spark, data_dir, "match_info"))
    quarantine = ws.replace(result.quarantine, "matches_quarantine")
    ws.replace(load_ops.rule_counts(quarantine), "matches_rule_counts")
    return ws.replace(result.kept, "matches")


def match_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw match header rows the validated load rejects, with the rule each broke."""
    return load_ops.load_matches(read_raw(spark, data_dir, "match_info")).quarantine


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw ball rows; write the deliveries table, its quarantine and the dropped-copy count."""
    ws = Workspace.for_data(spark, data_dir)
    raw = read_raw(spark, data_dir, "deliveries")
    result = load_ops.load_deliveries(raw)
    quarantine = ws.replace(result.quarantine, "deliveries_quarantine")
    kept = ws.replace(result.kept, "deliveries")
    report = (raw.agg(F.count(F.lit(1)).alias("raw_rows"))
              .crossJoin(quarantine.agg(F.count(F.lit(1)).alias("rejected_rows")))
              .crossJoin(kept.agg(F.count(F.lit(1)).alias("kept_rows")))
              .withColumn("repeated_rows_dropped", F.col("raw_rows") - F.col("rejected_rows") - F.col("kept_rows")))
    ws.replace(report, "deliveries_load_report")
    return kept


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ops.constraint_violations(read_raw(spark, data_dir, "match_info"),
                                          read_raw(spark, data_dir, "deliveries"),
                                          read_raw(spark, data_dir, "prediction_uploads"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["match_info", "deliveries", "match_yaml", "prediction_uploads", "score_requests"]
    counts = [load_ops.row_count(read_raw(spark, data_dir, name), name) for name in names]
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, place and type of every column that the match and ball files hold."""
    rows = []
    for name in ["match_info", "deliveries"]:
        rows += load_ops.describe_columns(spark.read.parquet(f"{data_dir}/{name}.parquet"), name)
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string")


def reconcile_match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the headers copied onto balls disagree with the matches table, and matches in only one of the two."""
    return header_mismatches(loaded_matches(spark, data_dir), loaded_deliveries(spark, data_dir))


def repair_match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header per match of either table, its gaps and conflicts settled by ball rows; writes the repaired_matches table."""
    headers = load_ops.header_rows(read_raw(spark, data_dir, "match_info"))
    repaired = repaired_headers(headers, loaded_deliveries(spark, data_dir))
    return Workspace.for_data(spark, data_dir).replace(repaired, "repaired_matches")


def preview_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ops.preview(loaded_matches(spark, data_dir), ["match_id"], 10)


# ---------------------------------------------------------------- summaries

def match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total runs per (match_id, inning); writes the match_scores table."""
    ws = Workspace.for_data(spark, data_dir)
    return ws.replace(feat.match_scores(feat.innings_totals(loaded_deliveries(spark, data_dir))), "match_scores")


def match_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred winner per decided match; writes the match_winners table."""
    ws = Workspace.for_data(spark, data_dir)
    return ws.replace(feat.match_winners(decided(spark, data_dir)), "match_winners")


def powerplay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.phase_runs(loaded_deliveries(spark, data_dir), feat.POWERPLAY_OVERS, "powerplay_runs")


def death_overs_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.phase_runs(loaded_deliveries(spark, data_dir), feat.DEATH_OVERS, "death_overs_runs")


def head_to_head_win_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.head_to_head_pct(feat.match_winners(decided(spark, data_dir)))


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship feature table; writes the match_features table."""
    ws = Workspace.for_data(spark, data_dir)
    return ws.replace(feat.match_features(decided(spark, data_dir)), "match_features")


def features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table computed lazily from the raw tables, without writing it."""
    return feat.match_features(decided(spark, data_dir))


def pre_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides' form before every match, for forecasts that must not look at the match itself."""
    return form_features(checkpointed(loaded_matches(spark, data_dir)), decided(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Feature rows with a date, tagged by split; writes a train and a test table."""
    ws = Workspace.for_data(spark, data_dir)
    split = ws.replace(feat.chronological_split(features_query(spark, data_dir), cutoff), "split_features",
                       partition_by=["split"])
    ws.replace(split.filter(F.col("split") == "train"), "train")
    ws.replace(split.filter(F.col("split") == "test"), "test")
    return split.select(*FEATURE_TABLE_COLUMNS, "split")


def split_rows(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Split feature rows computed lazily, without writing."""
    return feat.chronological_split(features_query(spark, data_dir), cutoff)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.split_summary(split_rows(spark, data_dir))


def build_training_tables(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The whole relational job, each stage written and read back from files.

    Raw headers and balls are validated (with quarantines), then innings totals,
    winners, features and the train and test tables are written; split sizes and
    date ranges go to ``split_summary``.  A rerun replaces every table.
    """
    ws = Workspace.for_data(spark, data_dir)
    matches = load_matches(spark, data_dir)
    deliveries = load_deliveries(spark, data_dir)
    innings = ws.replace(feat.innings_totals(deliveries), "innings_totals")
    ws.replace(feat.match_scores(innings), "match_scores")
    decided_rows = checkpointed(feat.decided_matches(matches, innings))
    ws.replace(feat.match_winners(decided_rows), "match_winners")
    features = ws.replace(feat.match_features(decided_rows), "match_features")
    split = ws.replace(feat.chronological_split(features, cutoff), "split_features", partition_by=["split"])
    ws.replace(split.filter(F.col("split") == "train"), "train")
    ws.replace(split.filter(F.col("split") == "test"), "test")
    ws.replace(feat.split_summary(split), "split_summary")
    return feat.tag_split(features, cutoff).select(*FEATURE_TABLE_COLUMNS, "split")


# ---------------------------------------------------------------- profiles

def matches_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.matches_per_team(loaded_matches(spark, data_dir))


def deliveries_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.deliveries_per_match(loaded_deliveries(spark, data_dir))


def deliveries_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.deliveries_per_team(loaded_deliveries(spark, data_dir))


def runs_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.runs_per_team(loaded_deliveries(spark, data_dir))


def wicket_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.wicket_type_counts(loaded_deliveries(spark, data_dir))


def death_over_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.death_over_average(loaded_deliveries(spark, data_dir))


def venue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.venue_stats(feature_frame(spark, data_dir))


def toss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.toss_impact(features_query(spark, data_dir))


def team_win_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.team_win_ratio(feat.match_winners(decided(spark, data_dir)))


def team_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.team_year_summary(feat.match_winners(decided(spark, data_dir)))


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every side's strength in each year, by its results and the sides it met."""
    return yearly_strengths(feat.match_winners(decided(spark, data_dir)))


def player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting and bowling record of every player."""
    return career_records(loaded_deliveries(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.head_to_head_records(feat.match_winners(decided(spark, data_dir)))


def venue_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.venue_win_rate(features_query(spark, data_dir))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_rows(spark, data_dir).filter(F.col("split") == "train")
    return profile.approx_feature_medians(train, [f for f in FEATURES if f != "toss_win_helped"])


def approx_innings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = feat.match_scores(feat.innings_totals(loaded_deliveries(spark, data_dir)))
    first = scores.filter((F.col("inning") == 1) & F.col("total_runs").isNotNull())
    typed = first.join(loaded_matches(spark, data_dir).select("match_id", "match_type"), "match_id", "inner")
    return profile.approx_innings_quantiles(typed)


def approx_batsmen_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_batsmen_per_team(loaded_deliveries(spark, data_dir))

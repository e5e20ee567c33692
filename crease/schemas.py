"""Fixed schemas of the raw tables and the model's feature contract."""

from __future__ import annotations

from pyspark.sql import types as T

MATCH_HEADER_FIELDS = [
    T.StructField("match_id", T.LongType()),
    T.StructField("match_type", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("team1", T.StringType()),
    T.StructField("team2", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("toss_winner", T.StringType()),
    T.StructField("toss_decision", T.StringType()),
]

MATCH_INFO = T.StructType(MATCH_HEADER_FIELDS)

DELIVERIES = T.StructType(MATCH_HEADER_FIELDS + [
    T.StructField("inning", T.IntegerType()),
    T.StructField("over", T.IntegerType()),
    T.StructField("ball", T.IntegerType()),
    T.StructField("batsman", T.StringType()),
    T.StructField("bowler", T.StringType()),
    T.StructField("batsman_runs", T.IntegerType()),
    T.StructField("extra_runs", T.IntegerType()),
    T.StructField("total_runs", T.IntegerType()),
    T.StructField("wicket_type", T.StringType()),
])

MATCH_YAML = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

PREDICTION_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("predicted_label", T.IntegerType()),
    T.StructField("predicted_probability", T.DoubleType()),
    T.StructField("predicted_winner", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

RAW_SCHEMAS = {
    "match_info": MATCH_INFO,
    "deliveries": DELIVERIES,
    "match_yaml": MATCH_YAML,
    "prediction_uploads": PREDICTION_UPLOADS,
    "score_requests": SCORE_REQUESTS,
}

# Maximum lengths, in characters, of the text columns of the stored match and ball tables.
MATCH_TEXT_LIMITS = [
    ("match_type", 20),
    ("team1", 50),
    ("team2", 50),
    ("toss_winner", 50),
    ("toss_decision", 10),
]
DELIVERY_TEXT_LIMITS = MATCH_TEXT_LIMITS + [
    ("batsman", 50),
    ("bowler", 50),
    ("wicket_type", 30),
]

# The model's input columns, in order, with the dtype names the feature contract records.
FEATURES = ["powerplay_runs", "death_overs_runs", "toss_win_helped", "head_to_head_win_pct"]
FEATURE_DTYPES = {
    "powerplay_runs": "int64",
    "death_overs_runs": "float64",
    "toss_win_helped": "int64",
    "head_to_head_win_pct": "float64",
}

FEATURE_TABLE_COLUMNS = [
    "match_id", "date", "team1", "team2", "venue", "toss_winner", "toss_decision",
    "powerplay_runs", "death_overs_runs", "toss_win_helped", "outcome_label", "head_to_head_win_pct",
]

# Names of the predicted and actual outcomes on dashboards: class 1 means team1 wins.
LABEL_NAMES = {1: "Team1 Win", 0: "Team2 Win"}

DEFAULT_CUTOFF = "2021-01-01"

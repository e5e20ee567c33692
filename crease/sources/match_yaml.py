"""Ingest a drop folder of match YAML files into match header rows and ball rows.

Each file is parsed once, in a Python task (``mapInArrow``), into flat rows:
one header row per readable file, one row per delivery, or one quarantine row
for a file that cannot be read.  Choosing the latest copy of each match,
typing the values and joining headers to balls are Spark operations.

Files are read with PyYAML's BaseLoader, which keeps every scalar as text, so
the delivery keys ``0.1`` and ``0.10`` stay two different balls.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.schemas import DELIVERIES, MATCH_INFO
from crease.session import checkpointed

MATCH_FILE = r"(^|/)([0-9]+)\.yaml$"

# libyaml's loader when present; both keep every scalar as text.
_LOADER = getattr(yaml, "CBaseLoader", yaml.BaseLoader)

PARSED = ("kind string, path string, match_id long, modified_at timestamp, reason string, "
          "match_type string, date_text string, team1 string, team2 string, venue string, "
          "toss_winner string, toss_decision string, inning int, over_text string, ball_text string, "
          "batsman string, bowler string, batsman_runs_text string, extra_runs_text string, "
          "total_runs_text string, wicket_type string")


class _Unreadable(ValueError):
    pass


def _only_pair(mapping) -> tuple:
    if not isinstance(mapping, dict) or len(mapping) != 1:
        raise _Unreadable("bad_structure")
    return next(iter(mapping.items()))


def _text(value):
    return value if isinstance(value, str) else None


def parse_match_file(content: str) -> tuple[dict, list[dict]]:
    """The header fields and the deliveries of one match file; raises on an unreadable file."""
    try:
        doc = yaml.load(content, Loader=_LOADER)
    except (yaml.YAMLError, RecursionError) as error:
        raise _Unreadable("unparseable") from error
    if not isinstance(doc, dict) or not isinstance(doc.get("info"), dict) or "innings" not in doc:
        raise _Unreadable("missing_info_or_innings")
    info = doc["info"]
    teams = info.get("teams") if isinstance(info.get("teams"), list) else []
    dates = info.get("dates") if isinstance(info.get("dates"), list) else []
    toss = info.get("toss") if isinstance(info.get("toss"), dict) else {}
    header = {
        "match_type": _text(info.get("match_type")), "venue": _text(info.get("venue")),
        "date_text": _text(dates[0]) if dates else None,
        "team1": _text(teams[0]) if len(teams) > 0 else None,
        "team2": _text(teams[1]) if len(teams) > 1 else None,
        "toss_winner": _text(toss.get("winner")), "toss_decision": _text(toss.get("decision")),
    }
    innings = doc["innings"] if isinstance(doc["innings"], list) else []
    balls = []
    for position, entry in enumerate(innings, start=1):
        _, body = _only_pair(entry)
        deliveries = body.get("deliveries") if isinstance(body, dict) else None
        for delivery in deliveries if isinstance(deliveries, list) else []:
            key, ball = _only_pair(delivery)
            if not isinstance(ball, dict):
                raise _Unreadable("bad_structure")
            over, _, number = str(key).partition(".")
            runs = ball.get("runs") if isinstance(ball.get("runs"), dict) else {}
            wicket = ball.get("wicket")
            balls.append({
                "inning": position, "over_text": over, "ball_text": number,
                "batsman": _text(ball.get("batsman")), "bowler": _text(ball.get("bowler")),
                "batsman_runs_text": _text(runs.get("batsman")), "extra_runs_text": _text(runs.get("extras")),
                "total_runs_text": _text(runs.get("total")),
                "wicket_type": _text(wicket.get("kind")) if isinstance(wicket, dict) else None,
            })
    return header, balls


_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(),
                "timestamp": pa.timestamp("us", tz="UTC")}
_ARROW_SCHEMA = pa.schema([(c.split()[0], _ARROW_TYPES[c.split()[1]]) for c in PARSED.split(", ")])


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for file in batch.to_pylist():
            base = {"path": file["path"], "match_id": file["match_id"], "modified_at": file["modified_at"]}
            if file["match_id"] is None:
                out.append({**base, "kind": "bad", "reason": "match number out of range"})
                continue
            try:
                header, balls = parse_match_file(file["content"])
            except _Unreadable as error:
                out.append({**base, "kind": "bad", "reason": str(error)})
                continue
            out.append({**base, "kind": "header", **header})
            out.extend({**base, "kind": "ball", **ball} for ball in balls)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW_SCHEMA)


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(path, modified_at, content) of every file under a folder, paths relative to it.

    This gives a real drop folder the layout of the match_yaml table.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    root = folder.rstrip("/").split(":", 1)[-1].lstrip("/")
    relative = F.regexp_replace(F.col("path"), r"^[a-z]+:/*" + root.replace(".", r"\.") + "/", "")
    return files.select(relative.alias("path"), F.col("modificationTime").alias("modified_at"),
                        F.decode("content", "UTF-8").alias("content"))


@dataclass
class YamlIngest:
    matches: DataFrame      # MATCH_INFO columns, one row per match
    deliveries: DataFrame   # DELIVERIES columns, one row per delivery entry
    quarantine: DataFrame   # (path, modified_at, reason) of unreadable match files
    sources: DataFrame      # (match_id, path, modified_at): the file that each match was taken from


def ingest_match_yaml(files: DataFrame, checkpoint: bool = True) -> YamlIngest:
    """Match headers and balls from a drop folder's files; unreadable match files quarantined.

    Only files named ``<digits>.yaml`` are match files.  Among readable copies of
    one match the latest modified_at wins (ties by path).
    """
    match_files = (files.filter(F.col("path").rlike(MATCH_FILE))
                   .withColumn("match_id", F.regexp_extract("path", MATCH_FILE, 2).try_cast("long"))
                   .select("path", "match_id", "modified_at", "content"))
    # Spread files over tasks by path, parse each once, and keep the parsed rows for the three outputs.
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parsed = match_files.repartition(parts, "path").mapInArrow(_parse_batches, PARSED)
    if checkpoint:
        parsed = checkpointed(parsed)
    quarantine = parsed.filter(F.col("kind") == "bad").select("path", "modified_at", "reason")
    headers = parsed.filter(F.col("kind") == "header")
    latest = headers.groupBy("match_id").agg(F.max(F.struct("modified_at", "path")).alias("pick"))
    chosen = headers.join(latest, (headers["match_id"] == latest["match_id"])
                          & (headers["path"] == latest["pick.path"]), "left_semi")
    matches = chosen.select(
        "match_id", "match_type", F.col("date_text").try_cast("date").alias("date"), "team1", "team2",
        "venue", "toss_winner", "toss_decision")
    balls = parsed.filter(F.col("kind") == "ball").join(
        chosen.select("path"), "path", "left_semi").select(
        "match_id", "inning", "over_text", "ball_text", "batsman", "bowler", "batsman_runs_text",
        "extra_runs_text", "total_runs_text", "wicket_type")
    deliveries = balls.join(matches, "match_id").select(
        *[F.col(f.name) for f in MATCH_INFO.fields],
        F.col("inning").cast("int").alias("inning"),
        F.col("over_text").try_cast("int").alias("over"), F.col("ball_text").try_cast("int").alias("ball"),
        "batsman", "bowler",
        F.col("batsman_runs_text").try_cast("int").alias("batsman_runs"),
        F.col("extra_runs_text").try_cast("int").alias("extra_runs"),
        F.col("total_runs_text").try_cast("int").alias("total_runs"), "wicket_type")
    return YamlIngest(matches.select(*MATCH_INFO.fieldNames()), deliveries.select(*DELIVERIES.fieldNames()),
                      quarantine, chosen.select("match_id", "path", "modified_at"))

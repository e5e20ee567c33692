"""Keep the feature table up to date as match files arrive, without building it anew."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import features as feat
from crease.operators import load as load_ops
from crease.session import Workspace, checkpointed
from crease.sources.match_yaml import ingest_match_yaml
from crease.sources.tables import read_raw

def refresh_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the drop folder's new match files to the stored tables and return the feature table, brought up to date.

    The first run builds the tables from the match and ball tables; one without new files changes nothing.
    """
    store = FeatureStore(Workspace(spark, Workspace.for_data(spark, data_dir).path("refreshed")))
    if not store.exists():
        store.build(read_raw(spark, data_dir, "match_info"), read_raw(spark, data_dir, "deliveries"))
    store.add_files(read_raw(spark, data_dir, "match_yaml"))
    return store.read("match_features")


@dataclass(frozen=True)
class FeatureStore:
    """Matches, balls and features that equal a full rebuild from the raw tables and all match files so far.

    Raw headers and balls are written once.  Everything that has a row per match or innings is a generation: a folder that
    counts once its last table, ``files``, is complete, so an update that stops midway leaves the generation before it.
    An update computes innings, winners and features only for matches that new files hold, and features for
    later meetings of their sides; all other rows are copied.  Stored balls are read only for matches that the
    ball table holds as well.
    """

    ws: Workspace

    def exists(self) -> bool:
        return bool(self._generations())

    def read(self, name: str) -> DataFrame:
        """A table of the current generation.

        ``matches``, ``innings_totals``, ``decided``, ``match_features``, ``split_features`` (train and test),
        ``quarantine`` (rejected headers), ``file_quarantine``, ``sources`` (the file each match comes from) and ``files``.
        """
        return self.ws.spark.read.parquet(f"{self._generations()[-1]}/{name}")

    def deliveries(self) -> DataFrame:
        """The ball rows of both the ball table and the match files in use."""
        balls = self.ws.read("deliveries")
        if self.ws.exists("file_deliveries"):
            used = self.ws.read_all("file_deliveries").join(self.read("sources").select("path", "modified_at"), ["path", "modified_at"], "left_semi")
            balls = load_ops.load_deliveries(balls.unionByName(used.select(*balls.columns))).kept
        return balls

    def build(self, match_info: DataFrame, deliveries: DataFrame) -> None:
        """Start from the raw match and ball tables, without any files."""
        headers = self.ws.replace(match_info.select(*load_ops.MATCH_COLUMNS), "headers")
        loaded = load_ops.load_matches(headers)
        innings = self.ws.replace(feat.innings_totals(self.ws.replace(load_ops.load_deliveries(deliveries).kept, "deliveries")), "table_innings")
        decided = checkpointed(feat.decided_matches(loaded.kept, innings))
        none = self.ws.spark.createDataFrame([], "match_id long, path string, modified_at timestamp, reason string")
        self._write({
            "matches": loaded.kept, "innings_totals": innings, "decided": decided, "match_features": feat.match_features(decided),
            "quarantine": loaded.quarantine, "file_quarantine": none.select("path", "modified_at", "reason"),
            "sources": none.select("match_id", "path", "modified_at"), "files": none.select("path", "modified_at")})

    def add_files(self, files: DataFrame) -> None:
        """Bring all tables up to date with files (path, modified_at, content); those seen before are skipped.

        A later copy of a match replaces the one before it, whichever arrives first.
        """
        new = checkpointed(files.join(self.read("files"), ["path", "modified_at"], "left_anti"))
        if new.isEmpty():
            return
        read = ingest_match_yaml(new)
        in_use = self.read("sources").select(F.col("match_id").alias("known"), F.struct("modified_at", "path").alias("used"))
        newer = F.col("used").isNull() | (F.struct("modified_at", "path") > F.col("used"))
        sources = checkpointed(read.sources.join(in_use, F.col("match_id") == F.col("known"), "left").where(newer)
                               .select("match_id", "path", "modified_at"))
        touched = sources.select("match_id")

        headers = self.ws.read("headers").unionByName(read.matches).join(touched, "match_id", "left_semi")
        loaded = load_ops.load_matches(headers)
        balls = checkpointed(read.deliveries.join(touched, "match_id", "left_semi"))
        self.ws.append(balls.join(sources, "match_id"), "file_deliveries")
        in_table = checkpointed(touched.join(self.ws.read("table_innings"), "match_id", "left_semi"))
        if not in_table.isEmpty():
            balls = balls.unionByName(self.ws.read("deliveries").join(in_table, "match_id", "left_semi"))
        innings = checkpointed(feat.innings_totals(load_ops.load_deliveries(balls).kept))

        before = self.read("decided")
        now = checkpointed(feat.decided_matches(loaded.kept, innings))
        decided = checkpointed(_renewed(before, touched, now))
        fresh = checkpointed(_changed_features(decided, before.join(touched, "match_id", "left_semi").unionByName(now), touched))
        replaced = touched.union(fresh.select("match_id")).distinct()
        self._write({
            "matches": _renewed(self.read("matches"), touched, loaded.kept),
            "innings_totals": _renewed(self.read("innings_totals"), touched, innings),
            "decided": decided, "match_features": _renewed(self.read("match_features"), replaced, fresh),
            "quarantine": _renewed(self.read("quarantine"), touched, loaded.quarantine),
            "file_quarantine": self.read("file_quarantine").unionByName(read.quarantine),
            "sources": _renewed(self.read("sources"), touched, sources),
            "files": self.read("files").unionByName(new.select("path", "modified_at"))})

    def _generations(self) -> list[str]:
        return self.ws.complete_versions("generations", "files/_SUCCESS")

    def _write(self, tables: dict[str, DataFrame]) -> None:
        folder = self.ws.new_version("generations")
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
            if name == "match_features":
                features = self.ws.spark.read.parquet(f"{folder}/{name}")
                feat.chronological_split(features).write.parquet(f"{folder}/split_features", partitionBy="split")


def _renewed(table: DataFrame, match_ids: DataFrame, rows: DataFrame) -> DataFrame:
    """The table with the rows of some matches replaced."""
    others = table.join(match_ids.select(F.col("match_id").alias("renewed")), F.col("match_id") == F.col("renewed"), "left_anti")
    return others.unionByName(rows.select(*table.columns))


def _changed_features(decided: DataFrame, changed: DataFrame, touched: DataFrame) -> DataFrame:
    """Features of the touched matches, and of others in which the same sides met after a match that changed."""
    sides = [F.least("team1", "team2").alias("team_a"), F.greatest("team1", "team2").alias("team_b")]
    pairs = changed.groupBy(*sides).agg(F.min("date").alias("since"))
    meetings = checkpointed(decided.select("*", *sides).join(pairs, ["team_a", "team_b"]))
    later = meetings.where("date > since").select("match_id").union(touched).distinct()
    return feat.match_features(meetings.select(*decided.columns)).join(later, "match_id", "left_semi")

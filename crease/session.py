"""Session helpers and the shared workspace where jobs write their tables.

Jobs that write tables put them under a workspace root.  On a cluster the root
lives in the shared folder named by ``spark.checkpoint.dir`` so every executor
sees it; the setting is read from the session and only filled in when it is
unset on a local master (tests, notebooks on one machine).
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "crease",
                  shuffle_partitions: int = 8, extra_conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew handling, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Split inputs finer than the default 4 MB open cost, so a few large row groups
        # still spread over all cores; large inputs keep their usual split size.
        .config("spark.sql.files.openCostInBytes", str(1 << 20))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``.

    When it is unset and the master is local, a fresh folder is taken and set as
    the checkpoint folder.  On a cluster an unset value is an error, because a
    folder local to the driver is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="crease-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder, resolving it first (see :func:`shared_dir`)."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to Parquet files in the shared folder and read from there.

    For loops that join a table with itself again and again: Spark reads the size of files, but takes a
    checkpoint for as large as its plan was estimated, and such estimates grow with every join until planning stalls.
    """
    folder = f"{shared_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@dataclass(frozen=True)
class Workspace:
    """A folder of Parquet tables, CSV exports and saved models written by the jobs."""

    spark: SparkSession
    root: str

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """Workspace for jobs over one raw data folder, inside the shared folder."""
        scope = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{shared_dir(spark)}/crease-tables/{scope}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and read it back.

        Every version has its own folder and counts once Spark has marked it as complete, so a
        write that stops midway leaves the version before it in place.  Older versions stay until
        someone deletes them.  Reading the written table cuts the lineage, so later stages start
        from files.
        """
        return self.spark.read.parquet(self._write(df, name, partition_by))

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add ``df`` to the table ``name``, wholly or not at all, and return :meth:`read_all` of it."""
        self._write(df, name)
        return self.read_all(name)

    def read(self, name: str) -> DataFrame:
        """The last complete version of a table written with :meth:`replace`."""
        return self.spark.read.parquet(self.complete_versions(name)[-1])

    def read_all(self, name: str) -> DataFrame:
        """Everything that :meth:`append` has added to a table."""
        return self.spark.read.parquet(*self.complete_versions(name))

    def exists(self, name: str) -> bool:
        return bool(self.complete_versions(name))

    def new_version(self, name: str) -> str:
        """A fresh folder for the next version of files or of a model; nothing older is touched."""
        last = max((int(folder.split("-")[1]) for folder in self._versions(name)), default=0)
        return f"{self.path(name)}/version-{last + 1:09d}-{uuid.uuid4().hex[:8]}"

    def complete_versions(self, name: str, marker: str = "_SUCCESS") -> list[str]:
        """The folders from :meth:`new_version`, oldest first, that hold the file written last."""
        paths = [f"{self.path(name)}/{folder}" for folder in self._versions(name)]
        return [path for path in paths if self.has_file(f"{path}/{marker}")]

    def _write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        path = self.new_version(name)
        df.write.parquet(path, partitionBy=partition_by)
        return path

    def _versions(self, name: str) -> list[str]:
        files, folder = self._files(self.path(name))
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return sorted(n for n in names if n.startswith("version-"))

    def has_file(self, path: str) -> bool:
        files, file = self._files(path)
        return files.exists(file)

    def modified(self, path: str) -> int:
        """When a file or folder was last changed, in milliseconds."""
        files, file = self._files(path)
        return files.getFileStatus(file).getModificationTime()

    def _files(self, path: str) -> tuple:
        """The file system that holds a path, and the path in its terms."""
        context = self.spark.sparkContext
        there = context._jvm.org.apache.hadoop.fs.Path(path)
        return there.getFileSystem(context._jsc.hadoopConfiguration()), there

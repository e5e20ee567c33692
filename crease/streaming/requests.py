"""Structured Streaming versions of request scoring and validation counts.

The request folder is read as a file stream with a fixed schema.  A keyed state
store remembers every request_id that has been handled, so a retry scores nothing,
however late it arrives and however often the stream was restarted, and no batch
reads earlier output.  Each micro-batch of new requests goes through the batch
operators inside ``foreachBatch``.  Output goes to folders keyed by batch id,
written in overwrite mode: a micro-batch that is replayed after a failure rewrites its
own folder instead of adding rows, and together with the checkpoint, which holds the
state before the batch, that gives each request exactly one output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import scoring as sc
from crease.plans.scoring import SavedModel
from crease.schemas import SCORE_REQUESTS
from crease.session import checkpointed

SINKS = ["responses", "rejects", "outcomes"]
#: Keeps state on local disk and writes only what changed, so a batch costs as much as its own requests.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_request_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests of the files that match ``file_glob`` in a folder and its subfolders, whose names add no columns."""
    reader = spark.readStream.schema(SCORE_REQUESTS).option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def new_requests(stream: DataFrame) -> DataFrame:
    """(request_id, received_at, body) of requests whose id no earlier batch held.

    Within a batch the earliest arrival counts, then the smallest body, as in :func:`crease.operators.scoring.first_arrivals`.
    The state of a request holds the times of the first and the last batch with a copy of it; the two differ for a retry.
    Needs the output mode ``update``, which passes on the requests of the present batch.
    """
    return (stream.withColumn("batch_time", F.current_timestamp()).groupBy("request_id")
            .agg(F.min(F.struct("received_at", "body")).alias("first"),
                 F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"))
            .where("first_batch = last_batch").select("request_id", "first.received_at", "first.body"))


def _write(df: DataFrame, sink_root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{sink_root}/{name}/batch_id={batch_id}")


def process_batch(spark: SparkSession, firsts: DataFrame, batch_id: int, sink_root: str,
                  saved: SavedModel | None, contract: sc.FeatureContract) -> None:
    """Score one micro-batch of new requests and write its responses, rejects and per-request outcomes.

    With a saved model, the contract saved beside it counts.
    """
    model = None
    if saved is not None:
        model, contract = saved.load(spark)
    validated = checkpointed(sc.validate_requests(firsts, contract))
    coerced = checkpointed(sc.coerce_features(sc.parse_requests(validated, contract), validated, contract))
    scored_counts = coerced.filter(F.col("row_ok")).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("rows_scored"))
    if model is not None:
        _write(sc.score_rows(model, coerced, contract), sink_root, "responses", batch_id)
    _write(sc.request_rejects(validated, coerced, contract), sink_root, "rejects", batch_id)
    _write(sc.validation_outcomes(validated, scored_counts), sink_root, "outcomes", batch_id)


def run_request_stream(spark: SparkSession, source_folder: str, sink_root: str, checkpoint: str,
                       saved: SavedModel | None, contract: sc.FeatureContract, file_glob: str = "*.parquet",
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the scoring stream; with ``available_now`` it processes what is there and stops."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:  # a stream keeps the settings that it was started with
        stream = new_requests(read_request_stream(spark, source_folder, file_glob, max_files_per_trigger))
        writer = (stream.writeStream.outputMode("update")
                  .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, sink_root, saved, contract))
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def stream_responses(spark: SparkSession, sink_root: str) -> DataFrame:
    return spark.read.parquet(f"{sink_root}/responses").drop("batch_id")


def stream_outcome_counts(spark: SparkSession, sink_root: str) -> DataFrame:
    """Running counts per validation outcome over everything the stream has handled."""
    return sc.outcome_counts(spark.read.parquet(f"{sink_root}/outcomes"))

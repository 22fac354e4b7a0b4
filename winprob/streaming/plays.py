"""Structured Streaming jobs over the live play topic.

Every job reads the topic (or a folder of landed records) as a stream,
keeps its progress in a checkpoint folder, and writes Parquet. Restarting a
job on the same checkpoint resumes where it stopped, with no lost or
repeated output.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from winprob.functions.columns import fixed_win_prob
from winprob.operators.dedup import first_per_key
from winprob.operators.features import build_features, feature_drop_reason
from winprob.schemas import FEATURE_COLUMNS, FEATURES_SCHEMA
from winprob.session import DEFAULT_CONF, STATE_STORE
from winprob.sources.messages import decode_messages, decode_with_status

Scorer = Callable[[DataFrame], DataFrame]

SCORED_COLUMNS = [*FEATURE_COLUMNS, "win_prob"]
SCORED_SCHEMA = T.StructType(
    [f for f in FEATURES_SCHEMA.fields] + [T.StructField("win_prob", T.DoubleType())])
FIRST_SEEN_COLUMNS = ["partition", "offset", "timestamp", *FEATURE_COLUMNS]


def fixed_scorer(features: DataFrame) -> DataFrame:
    """Stand-in model: adds ``win_prob`` from the score difference alone."""
    return features.withColumn("win_prob", fixed_win_prob("score_diff"))


def start_stream(writer: DataStreamWriter, checkpoint: str, available_now: bool,
                 processing_time: str | None) -> StreamingQuery:
    """Start a stream; keyed state is kept on disk, unless the session names another store."""
    conf = SparkSession.active().conf
    if conf.get(STATE_STORE, None) is None:
        conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def scored_plays(stream: DataFrame, scorer: Scorer = fixed_scorer) -> DataFrame:
    """Decoded records with complete features, scored; skips counted first.

    The observed metric ``skipped`` (records without a complete feature row)
    and ``records`` are reported with every micro-batch's progress, counted
    before any row is dropped.
    """
    decoded = decode_messages(stream)
    observed = decoded.observe(
        "feature_skips",
        F.count(F.lit(1)).alias("records"),
        F.count_if(feature_drop_reason().isNotNull()).alias("skipped"))
    return scorer(build_features(observed)).select(*SCORED_COLUMNS)


def score_play_stream(stream: DataFrame, out_path: str, checkpoint: str,
                      scorer: Scorer = fixed_scorer, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Score every play message and append the predictions to Parquet.

    Stateless: re-sent and late records are scored like any other. The file
    sink commits each micro-batch atomically with the checkpoint, so a retry
    or restart writes no duplicates; empty batches write no files.
    """
    writer = scored_plays(stream, scorer).writeStream.format("parquet").option("path", out_path)
    return start_stream(writer.outputMode("append"), checkpoint, available_now, processing_time)


def first_seen_message_updates(stream: DataFrame) -> DataFrame:
    """Stateful: per play key, the earliest complete record seen so far.

    Earliest means lowest (timestamp, partition, offset). The aggregate's
    state survives restarts in the checkpoint; in update mode each batch
    emits only keys whose earliest record changed. The state keeps one row
    for every play ever seen, so that however late a record comes, it counts.
    """
    feats = build_features(decode_messages(stream), keep=["partition", "offset", "timestamp"])
    best = F.min_by(F.struct(*FIRST_SEEN_COLUMNS),
                    F.struct("timestamp", "partition", "offset")).alias("_best")
    return feats.groupBy("game_id", "play_id").agg(best).select("_best.*")


def _batch_writer(out_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwrite this batch's own folder, so a retried batch replaces itself.
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
    return write


def run_first_seen_messages(stream: DataFrame, out_path: str, checkpoint: str,
                            available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Run the de-duplicating stream, writing each batch's changed keys."""
    writer = (first_seen_message_updates(stream).writeStream.outputMode("update")
              .foreachBatch(_batch_writer(out_path)))
    return start_stream(writer, checkpoint, available_now, processing_time)


def read_first_seen_messages(spark: SparkSession, out_path: str) -> DataFrame:
    """Current result of the de-duplicating stream: the latest row per key.

    Every emitted row is the running earliest record of its key, so the
    earliest over all emitted rows is the final answer.
    """
    updates = spark.read.parquet(out_path).drop("batch_id")
    return first_per_key(updates, ["game_id", "play_id"],
                         ["timestamp", "partition", "offset"]).select(*FIRST_SEEN_COLUMNS)


def skip_counts(stream: DataFrame) -> DataFrame:
    """Per topic partition: records, undecodable, incomplete and scored counts."""
    decoded = decode_with_status(stream)
    undecodable = ~F.col("decodable")
    incomplete = F.col("decodable") & feature_drop_reason().isNotNull()
    return (decoded.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(undecodable).alias("undecodable"),
                 F.count_if(incomplete).alias("incomplete"))
            .withColumn("scored", F.col("records") - F.col("undecodable") - F.col("incomplete")))


def run_skip_report(stream: DataFrame, out_path: str, checkpoint: str,
                    available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Keep the per-partition monitoring counts current in a small table.

    The counts are a streaming aggregate (one row per topic partition, so
    the complete result stays tiny). Each batch writes the whole table to its
    own ``batch_id=N`` folder (a retry replaces only that folder); the latest
    batch holds the current counts (see :func:`read_skip_report`).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = skip_counts(stream).writeStream.outputMode("complete").foreachBatch(write)
    return start_stream(writer, checkpoint, available_now, processing_time)



def read_skip_report(spark: SparkSession, out_path: str) -> DataFrame:
    """Current per-partition counts: the table written by the latest batch."""
    tables = spark.read.parquet(out_path)
    latest = tables.agg(F.max("batch_id").alias("batch_id"))
    return (tables.join(latest, "batch_id", "left_semi")
            .select("partition", "records", "undecodable", "incomplete", "scored"))

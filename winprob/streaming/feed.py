"""Scoring plays from landed live-feed snapshots as they arrive, each play once.

Snapshots are parsed, flattened and turned into features inside the streaming
plan. Which plays were seen before is keyed state: one row per play, in
Spark's state store on disk, so a batch costs what its own snapshots cost
however long the stream has run. A batch passes on only plays that are new;
these are scored and written to the batch's own folder, which a retry replaces.
Rejected documents take the same way and are reported once each.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from winprob.operators import feed as FD
from winprob.operators.features import build_features
from winprob.plans.feed import FIRST_SEEN_COLUMNS
from winprob.schemas import FEATURES_SCHEMA, SNAPSHOT_SCHEMA
from winprob.streaming.plays import Scorer, fixed_scorer, start_stream

SCORED_FEED_COLUMNS = [*FIRST_SEEN_COLUMNS, "win_prob", "prediction_timestamp"]
SCORED_FEED_SCHEMA = T.StructType(
    [T.StructField("snapshot_id", T.LongType()), T.StructField("play_order", T.IntegerType()),
     T.StructField("game_id", T.StringType()), T.StructField("play_id", T.StringType())]
    + [f for f in FEATURES_SCHEMA.fields if f.name not in ("game_id", "play_id")]
    + [T.StructField("win_prob", T.DoubleType()),
       T.StructField("prediction_timestamp", T.StringType())])


def read_snapshot_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed snapshot files as a stream; ``path`` is a folder or a pattern."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _stamp(ts_col: str, spark: SparkSession):
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp, rendered in UTC."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(F.col(ts_col), zone), "yyyy-MM-dd HH:mm:ss")


def new_feed_plays(stream: DataFrame) -> DataFrame:
    """Plays in their first complete version, and rejected snapshots, as they turn up.

    Within a micro-batch the lowest snapshot, then the lowest place in it,
    counts; a version from an earlier batch always wins. The state keeps the
    earliest arrival of every key. All rows of a batch share one arrival time,
    which Spark records with the batch and repeats when it is retried, so a key
    is new exactly if its earliest arrival is now.
    """
    rows = FD.canonical_plays(
        FD.with_timeouts_remaining(FD.explode_plays(FD.checked_snapshots(stream), keep_rejected=True)),
        extra=["polled_at", "reject_reason"])
    feats = build_features(rows, keep=["snapshot_id", "play_order", "polled_at", "reject_reason"],
                           also=F.col("reject_reason").isNotNull()).withColumn("arrival", F.current_timestamp())
    rejected = F.when(F.col("reject_reason").isNotNull(), F.col("snapshot_id"))
    first = F.min_by(F.struct(*feats.columns), F.struct("arrival", "snapshot_id", "play_order")).alias("first")
    return (feats.groupBy("game_id", "play_id", rejected.alias("rejected")).agg(first)
            .where(F.col("first.arrival") == F.current_timestamp()).select("first.*").drop("arrival"))


def write_feed_batch(batch: DataFrame, batch_id: int, out_path: str, rejects_path: str, latest_path: str,
                     scorer: Scorer = fixed_scorer) -> None:
    """Score a batch of new plays; store predictions, rejects and each game's latest play."""
    part = f"batch_id={batch_id}"
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (batch.filter(F.col("reject_reason").isNotNull())
         .select("snapshot_id", "game_id", "polled_at", "reject_reason")
         .write.mode("overwrite").parquet(f"{rejects_path}/{part}"))
        stamp = _stamp("polled_at", batch.sparkSession)
        scored = (scorer(batch.filter(F.col("reject_reason").isNull()))
                  .withColumn("prediction_timestamp", stamp).select(*SCORED_FEED_COLUMNS))
        scored.write.mode("overwrite").parquet(f"{out_path}/{part}")
        # The latest plays come from what was just stored, so that no play is scored twice.
        stored = batch.sparkSession.read.schema(SCORED_FEED_SCHEMA).parquet(f"{out_path}/{part}")
        _latest(stored).write.mode("overwrite").parquet(f"{latest_path}/{part}")
    finally:
        batch.unpersist()


def _latest(scored: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("play_id", "qtr", "time_seconds", "win_prob", "snapshot_id", "play_order"),
                    F.struct("snapshot_id", "play_order")).alias("_last")
    return scored.groupBy("game_id").agg(last).select("game_id", "_last.*")


def run_score_feed_stream(stream: DataFrame, out_path: str, rejects_path: str,
                          latest_path: str, checkpoint: str, scorer: Scorer = fixed_scorer,
                          available_now: bool = True,
                          processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Start the feed scoring stream.

    ``available_now`` processes what has landed and stops (a bounded run);
    otherwise it polls every ``processing_time``.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        write_feed_batch(batch, batch_id, out_path, rejects_path, latest_path, scorer)

    writer = new_feed_plays(stream).writeStream.outputMode("update").foreachBatch(process)
    return start_stream(writer, checkpoint, available_now, processing_time)


def read_scored_feed(spark: SparkSession, out_path: str) -> DataFrame:
    """All predictions the feed stream has committed."""
    return spark.read.schema(SCORED_FEED_SCHEMA).parquet(out_path).select(*SCORED_FEED_COLUMNS)


def read_latest(spark: SparkSession, latest_path: str) -> DataFrame:
    """Each game's most recent scored play across all batches."""
    return _latest(spark.read.parquet(latest_path)).select("game_id", "play_id", "qtr", "time_seconds", "win_prob")

"""Continuous scoring of live plays with the best recorded model.

The model is loaded once, before scoring starts. Callers name where predictions
and progress are kept; on the same checkpoint a stopped job goes on where it
was, with no lost or repeated rows. With ``available_now`` a job ends once the
landed input is used up, otherwise it runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from winprob.plans.training import load_best_model, read_runs
from winprob.streaming.feed import run_score_feed_stream
from winprob.streaming.plays import Scorer, score_play_stream


def _best_scorer(stream: DataFrame, store: str, experiment: str) -> Scorer:
    spark = stream.sparkSession
    model, _, _ = load_best_model(spark, read_runs(spark, store), experiment)
    return model.scorer()


def live_message_scoring_job(messages: DataFrame, store: str, out_path: str, checkpoint: str,
                             experiment: str = "wp_forest", available_now: bool = False,
                             processing_time: str | None = None) -> StreamingQuery:
    """Score a stream of play messages and append the predictions to ``out_path``.

    Every micro-batch reports how many records it held and how many were
    skipped for missing features (``feature_skips`` in the query's progress).
    """
    return score_play_stream(messages, out_path, checkpoint, _best_scorer(messages, store, experiment),
                             available_now, processing_time)


def live_feed_scoring_job(snapshots: DataFrame, store: str, out_path: str, checkpoint: str,
                          experiment: str = "wp_forest", available_now: bool = False,
                          processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Score each play of a stream of feed snapshots once, in its first complete version.

    Writes ``plays`` (predictions), ``rejects`` (unusable snapshots with the
    reason) and ``latest`` (each game's last prediction) below ``out_path``.
    """
    return run_score_feed_stream(snapshots, f"{out_path}/plays", f"{out_path}/rejects", f"{out_path}/latest",
                                 checkpoint, _best_scorer(snapshots, store, experiment), available_now,
                                 processing_time)

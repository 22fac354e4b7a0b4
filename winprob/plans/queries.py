"""Named analyses over a data folder of play tables.

Each function takes a Spark session and a folder holding the tables
(``plays.parquet``, ``legacy_plays.parquet``, ``play_messages.parquet``,
``feed_snapshots.parquet``, ``model_runs.parquet``) and returns a DataFrame.
Where a query needs predictions without depending on a fitted model, it uses
the closed-form stand-in :func:`winprob.functions.columns.fixed_win_prob`.
Jobs that write put their output under the cluster's ``spark.checkpoint.dir``:
runs, streams and reports in a fresh folder, feature and label tables in a fixed
one for each data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winprob.functions.columns import season_of
from winprob.operators import analysis as A
from winprob.operators.drift import input_drift
from winprob.operators.features import build_features
from pyspark.ml.functions import vector_to_array

from winprob.ml import models
from winprob.operators.training import train_test_split as _split_rows
from winprob.operators.training import training_set as _labelled
from winprob.plans import batch, live, points, pregame, review
from winprob.session import fresh_dir, job_table, stream_path, table_path
from winprob.sources.messages import decode_messages as _decode
from winprob.sources.messages import encode_messages, publish_messages, read_play_stream
from winprob.sources.tables import read_messages, read_model_runs, read_plays
from winprob.streaming import feed as feed_streams
from winprob.streaming import plays as play_streams

HOT_GAME = "2021_00_MRD_SLT"


def _plays(data_dir: str) -> str:
    return table_path(data_dir, "plays")


def _legacy(data_dir: str) -> str:
    return table_path(data_dir, "legacy_plays")


def features_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Model feature rows of every complete play, stored as the features table.

    The table replaces that of an earlier run, at ``out_path`` if named.
    """
    return batch.features_job(spark, _plays(data_dir), out_path or job_table(spark, data_dir, "features"))


def labels_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Win labels (home team has the ball and wins) stored as the labels table.

    The table replaces that of an earlier run, at ``out_path`` if named.
    """
    return batch.labels_job(spark, _plays(data_dir), out_path or job_table(spark, data_dir, "labels"))


def possession_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that say whether the team with the ball goes on to win."""
    return batch.plays_labels(spark, _plays(data_dir), mode="possession")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows joined with their labels on the play key."""
    return batch.plays_training_set(spark, _plays(data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with a reproducible 20% test flag drawn per play."""
    return batch.plays_split(spark, _plays(data_dir))


def train_test_split_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with a reproducible 20% test flag drawn per game."""
    return batch.plays_split(spark, _plays(data_dir), by=["game_id"])


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test rows per season under the per-play split."""
    return A.split_counts(batch.plays_split(spark, _plays(data_dir)))


def _scored_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_fixed_scores(batch.plays_training_set(spark, _plays(data_dir)))


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed win rates in ten probability bands over test rows."""
    split = batch.plays_split(spark, _plays(data_dir), mode="possession")
    return A.calibration_by_decile(A.with_fixed_scores(split.where("is_test")))


def _test_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    test = A.with_fixed_scores(batch.plays_split(spark, _plays(data_dir))).filter("is_test")
    return A.prediction_frame(test)


def prediction_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with prediction, home-team view and correctness."""
    return _test_frame(spark, data_dir)


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row placed in one of 20 bins of game seconds left."""
    feats = batch.plays_features(spark, _plays(data_dir))
    return A.time_buckets(feats).select("game_id", "play_id", "time_seconds_total",
                                        "time_bucket", "bucket_lo", "bucket_hi")


def accuracy_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction accuracy in 20 bins of game time left over test rows."""
    return A.accuracy_by_time(_test_frame(spark, data_dir))


def game_timeline(spark: SparkSession, data_dir: str, game_id: str = HOT_GAME) -> DataFrame:
    """One game's win probability, play by play, as its clock runs down."""
    rows = _scored_training_set(spark, data_dir).filter(F.col("game_id") == game_id)
    return A.game_timelines(rows)


def all_game_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game's win-probability curve, stepped within each game."""
    return A.game_timelines(_scored_training_set(spark, data_dir))


def team_games(spark: SparkSession, data_dir: str, team: str = "KST") -> DataFrame:
    """Sorted distinct games whose id contains a team code."""
    return A.team_games(read_plays(spark, _plays(data_dir)), team)


def win_rate_by_quarter_and_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the team with the ball wins, by period and sign of its lead."""
    path = _plays(data_dir)
    return A.win_rate_by_quarter_and_lead(batch.plays_features(spark, path),
                                          batch.plays_labels(spark, path, "possession"))


def label_mode_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, labelled plays and those the two label rules disagree on."""
    return A.label_mode_disagreement(read_plays(spark, _plays(data_dir)))


def feature_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, plays dropped by feature building and why."""
    return A.feature_drop_report(read_plays(spark, _plays(data_dir)))


def duplicate_play_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play keys that occur more than once, with their number of versions."""
    return A.duplicate_play_keys(read_plays(spark, _plays(data_dir)))


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older and recent season tables stacked by column name."""
    return batch.stacked_plays(spark, _plays(data_dir), _legacy(data_dir))


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per season over all stacked seasons."""
    return A.season_counts(batch.stacked_plays(spark, _plays(data_dir), _legacy(data_dir)))


def score_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with a win probability from the stand-in model."""
    return A.with_fixed_scores(batch.plays_features(spark, _plays(data_dir)))


def save_holdout(spark: SparkSession, data_dir: str, run_id: str = "holdout") -> DataFrame:
    """The per-play split's test rows stored as one run's holdout table."""
    split = batch.plays_split(spark, _plays(data_dir))
    return batch.save_holdout(split, run_id, fresh_dir(spark, "holdouts"))


# ------------------------------------------------------------------ live feed

FEED_HOT_GAME = "401899999"


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live game's most recent scored play, as the snapshot stream updates it."""
    work = _run_feed_stream(spark, data_dir)
    return feed_streams.read_latest(spark, f"{work}/latest")


# ------------------------------------------------------------------ live play messages


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "play_messages"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live play messages decoded into typed play fields; bad content becomes null."""
    return _decode(_messages(spark, data_dir))


def replay_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete historical plays as keyed JSON messages, landed in replay order."""
    messages = encode_messages(read_plays(spark, _plays(data_dir)))
    out = fresh_dir(spark, "replay")
    publish_messages(messages, out)
    return spark.read.parquet(out).select("key", "value", "seq")


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_play_stream(spark, stream_path(data_dir, "play_messages"))


def _run(query) -> None:
    query.awaitTermination()


def score_play_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable, complete play message scored by the stream, as committed."""
    work = fresh_dir(spark, "play-stream")
    stream = _message_stream(spark, data_dir)
    _run(play_streams.score_play_stream(stream, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema(play_streams.SCORED_SCHEMA).parquet(f"{work}/out")


def first_seen_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest complete record of every play, kept by a stateful stream."""
    work = fresh_dir(spark, "first-seen-messages")
    stream = _message_stream(spark, data_dir)
    _run(play_streams.run_first_seen_messages(stream, f"{work}/out", f"{work}/checkpoint"))
    return play_streams.read_first_seen_messages(spark, f"{work}/out")


def message_skip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, undecodable, incomplete and scored counts."""
    work = fresh_dir(spark, "skip-report")
    stream = _message_stream(spark, data_dir)
    _run(play_streams.run_skip_report(stream, f"{work}/out", f"{work}/checkpoint"))
    return play_streams.read_skip_report(spark, f"{work}/out")


def _run_feed_stream(spark: SparkSession, data_dir: str) -> str:
    work = fresh_dir(spark, "feed-stream")
    stream = feed_streams.read_snapshot_stream(spark, stream_path(data_dir, "feed_snapshots"))
    _run(feed_streams.run_score_feed_stream(stream, f"{work}/out", f"{work}/rejects",
                                            f"{work}/latest", f"{work}/checkpoint"))
    return work


def score_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed plays scored once each by the snapshot stream, with poll timestamps."""
    work = _run_feed_stream(spark, data_dir)
    return feed_streams.read_scored_feed(spark, f"{work}/out")


# ------------------------------------------------------------------ models


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input vectors of the per-play split, categories learnt from training rows."""
    split = batch.plays_split(spark, _plays(data_dir))
    encoder = models.fit_encoder(split.filter(~F.col("is_test")))
    encoded = models.encode(encoder, split)
    return encoded.select("game_id", "play_id", "is_test", "win",
                          vector_to_array("features").alias("features"))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions for every test row of the per-play split."""
    split = batch.plays_split(spark, _plays(data_dir))
    return models.predict_test_rows(models.fit_forest(split), split)


def fit_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network predictions for every test row of the per-play split.

    The per-pass validation accuracy and AUC are written next to the
    predictions' work folder as a small side table.
    """
    split = batch.plays_split(spark, _plays(data_dir))
    model = models.fit_net(split)
    model.history_table(spark).coalesce(1).write.parquet(
        fresh_dir(spark, "net-validation"))
    return models.predict_test_rows(model, split)


def pregame_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home team's chance in every game before kickoff, from both teams' recent form."""
    return pregame.pregame_model_job(read_plays(spark, _plays(data_dir)), fresh_dir(spark, "runs"))


def blended_win_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win probability of test games' plays, moving from team form to the in-game model."""
    split = batch.plays_split(spark, _plays(data_dir), by=["game_id"], mode="possession")
    features = _split_rows(batch.plays_features(spark, _plays(data_dir)), by=["game_id"])
    return pregame.blended_win_probability(features.where("is_test"), pregame_model_job(spark, data_dir),
                                           models.fit_forest(split))


def _stacked_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_rows(batch.stacked_training_set(spark, _plays(data_dir), _legacy(data_dir)))


def explore_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest on all seasons stacked: accuracy in 20 bins of game time left."""
    split = _stacked_split(spark, data_dir)
    model = models.fit_forest(split)
    test = model.score(split.filter("is_test"), "win_prob")
    frame = A.prediction_frame(test)
    return A.accuracy_by_time(frame).select("time_bucket", "plays", "accuracy")

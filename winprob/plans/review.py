"""Looking back at logged live-feed predictions: corrected plays and final scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winprob.functions.columns import prediction_correct
from winprob.operators.feed import normalize_feed
from winprob.operators.features import build_features
from winprob.operators.metrics import row_log_loss
from winprob.schemas import FEATURE_COLUMNS, KEY_COLUMNS, MODEL_FEATURES
from winprob.streaming.plays import Scorer, fixed_scorer


def restated_predictions(logged: DataFrame, snapshots: DataFrame, scorer: Scorer = fixed_scorer) -> DataFrame:
    """Plays whose model inputs were corrected after they were scored, scored again.

    The last version of a play comes from the snapshot polled last, so a poll
    that landed late is no news. ``changed`` names the inputs that differ.
    """
    versions = build_features(normalize_feed(snapshots, ["polled_at"]), keep=["polled_at", "snapshot_id", "play_order"])
    newest = F.max_by(F.struct("snapshot_id", *FEATURE_COLUMNS), F.struct("polled_at", "snapshot_id", -F.col("play_order")))
    last = versions.groupBy(*KEY_COLUMNS).agg(newest.alias("last")).select("last.*")
    names = [c for c in FEATURE_COLUMNS if c in MODEL_FEATURES]
    first = logged.select(*KEY_COLUMNS, F.struct("snapshot_id", "win_prob", *names).alias("first"))
    differing = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col("first")[c]), F.lit(c)) for c in names])
    corrected = last.join(first, KEY_COLUMNS).withColumn("changed", differing).where("changed <> ''")
    before, after = F.col("first.win_prob"), F.col("win_prob")
    return scorer(corrected).select(
        *KEY_COLUMNS, F.col("first.snapshot_id").alias("first_snapshot_id"), F.col("snapshot_id").alias("last_snapshot_id"),
        "changed", before.alias("first_win_prob"), after.alias("last_win_prob"), (after - before).alias("change"))


def live_accuracy(logged: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per period, how well logged predictions agree with how the games ended.

    Run it after the games: a game's last known score counts as its final one.
    """
    lead = F.col("total_home_score") - F.col("total_away_score")
    final = (normalize_feed(snapshots, ["polled_at"]).where(lead.isNotNull()).groupBy("game_id")
             .agg(F.max_by(lead, F.struct("polled_at", "snapshot_id", "play_order")).alias("home_lead")))
    own_lead = F.when(F.col("posteam_is_home"), F.col("home_lead")).otherwise(-F.col("home_lead"))
    win, prob = F.col("win"), F.col("win_prob")
    return (logged.join(final, "game_id")
            .withColumn("win", F.when(own_lead > 0, 1.0).when(own_lead == 0, 0.5).otherwise(0.0))
            .groupBy("qtr").agg(F.count_distinct("game_id").alias("games"), F.count(F.lit(1)).alias("plays"),
                                F.avg(prob).alias("mean_prob"), F.avg(win).alias("win_rate"),
                                F.avg((win - prob) ** 2).alias("mse"), F.avg(row_log_loss(win, prob)).alias("log_loss"),
                                F.avg(prediction_correct(prob, win)).alias("accuracy")))

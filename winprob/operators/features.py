"""Model features and win labels from play rows.

Both transformations are stateless row-wise projections and filters, so they
apply equally to batch tables, streams and live-feed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winprob.functions.columns import (all_present, clock_seconds, game_seconds,
                                       is_missing, possession_flag, win_label)
from winprob.schemas import FEATURE_COLUMNS, FEATURE_INPUTS, LABEL_INPUTS

# Why a play yields no feature row.
MISSING_INPUTS = "missing_inputs"
BAD_CLOCK = "bad_clock"


def feature_drop_reason(inputs: list[str] = FEATURE_INPUTS) -> Column:
    """``missing_inputs``, ``bad_clock`` or null when the play yields features."""
    any_missing = F.lit(False)
    for name in inputs:
        any_missing = any_missing | is_missing(name)
    return (F.when(any_missing, F.lit(MISSING_INPUTS))
            .when(clock_seconds("time").isNull(), F.lit(BAD_CLOCK)))


def build_features(df: DataFrame, keep: list[str] | None = None, also: Column | None = None) -> DataFrame:
    """Turn play rows into model feature rows.

    Rows with a missing input or an unreadable clock are dropped; repeated
    rows stay repeated. Scores are restated from the view of the team with
    the ball. ``keep`` names extra input columns to carry along (for example
    ``snapshot_id`` on the live-feed path), placed before the feature columns.
    Rows for which ``also`` holds stay even without features.
    """
    keep = list(keep or [])
    stays = F.lit(False) if also is None else also
    is_home = possession_flag("posteam", "home_team")
    home, away = F.col("total_home_score"), F.col("total_away_score")
    return (
        df.filter(stays | all_present(FEATURE_INPUTS))
        .withColumn("time_seconds", clock_seconds("time"))
        .filter(stays | F.col("time_seconds").isNotNull())
        .select(
            *keep,
            "game_id", "play_id", "qtr",
            F.when(is_home, home).otherwise(away).alias("posteam_score"),
            F.when(is_home, away).otherwise(home).alias("defteam_score"),
            "down", "ydstogo", "yardline_100",
            "posteam_timeouts_remaining", "defteam_timeouts_remaining",
            "time_seconds",
            game_seconds("qtr", "time_seconds").alias("time_seconds_total"),
            is_home.alias("posteam_is_home"),
            "location",
        )
        .withColumn("score_diff", F.col("posteam_score") - F.col("defteam_score"))
        .select(*keep, *FEATURE_COLUMNS)
    )


def build_labels(df: DataFrame, mode: str = "home_ball") -> DataFrame:
    """Turn play rows into ``(game_id, play_id, win)`` labels.

    Plays missing any of the key, either team or the final margin are
    dropped; a play with a null down still gets a label. See
    :func:`winprob.functions.columns.win_label` for the two modes.
    """
    return (
        df.filter(all_present(LABEL_INPUTS))
        .select("game_id", "play_id",
                win_label("result", possession_flag(), mode).alias("win"))
    )


"""The home team's chance before kickoff, and its blend with the in-game model."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winprob.functions.columns import home_win_probability
from winprob.ml.models import WinModel
from winprob.ml.runs import record_run
from winprob.operators.games import game_results, with_team_form
from winprob.operators.training import train_test_split
from winprob.plans.training import runs_path

KICKOFF_SECONDS, QUARTER_SECONDS = 3600, 900
_INPUTS = ["_home_form", "_away_form", "_home_new", "_away_new"]


def _inputs(games: DataFrame) -> DataFrame:
    """Forms as numbers, with a flag for teams without an earlier game."""
    for side in ("home", "away"):
        form = F.col(f"{side}_form")
        games = (games.withColumn(f"_{side}_form", F.coalesce(form, F.lit(0.0)))
                 .withColumn(f"_{side}_new", form.isNull().cast("double")))
    return games


def fit_pregame_model(games: DataFrame) -> PipelineModel:
    """Least-squares estimate of ``home_win`` from both teams' form."""
    return Pipeline(stages=[VectorAssembler(inputCols=_INPUTS, outputCol="_form"),
                            LinearRegression(featuresCol="_form", labelCol="home_win", predictionCol="_estimate")]
                    ).fit(_inputs(games))


def score_games(model: PipelineModel, games: DataFrame) -> DataFrame:
    """Add ``win_prob``, the home team's chance, to games with their teams' form."""
    chance = F.least(F.greatest(F.col("_estimate"), F.lit(0.0)), F.lit(1.0))
    return model.transform(_inputs(games)).withColumn("win_prob", chance).select(*games.columns, "win_prob")


def pregame_model_job(plays: DataFrame, store: str, experiment: str = "wp_pregame") -> DataFrame:
    """Fit on the training games that have a result, record the run, predict every game.

    A game's prediction rests on earlier games of its two teams alone.
    """
    games = train_test_split(with_team_form(game_results(plays)), by=["game_id"])
    known = games.where(~F.col("is_test") & F.col("home_win").isNotNull())
    model = fit_pregame_model(known)
    error = score_games(model, known).agg(F.avg((F.col("win_prob") - F.col("home_win")) ** 2)).first()[0]
    run_id = uuid.uuid4().hex
    path = f"{store}/artifacts/{experiment}/{run_id}/model"
    model.write().save(path)
    record_run(plays.sparkSession, runs_path(store), experiment, run_id, {"model_type": "linear_regression"},
               {"train_mse": error}, path)
    return score_games(model, games).select("game_id", "game_date", "home_team", "away_team", "home_form",
                                            "away_form", "is_test", "home_win", "win_prob")


def pregame_weight(seconds_left: str) -> Column:
    """Weight of the pregame model: 1 at kickoff, falling to 0 over the first quarter."""
    left = F.col(seconds_left) - (KICKOFF_SECONDS - QUARTER_SECONDS)
    return F.least(F.greatest(left / QUARTER_SECONDS, F.lit(0.0)), F.lit(1.0))


def blended_win_probability(features: DataFrame, games: DataFrame, ingame: WinModel) -> DataFrame:
    """Home win probability of every play, from team form at kickoff to the game itself.

    ``games`` holds each game's pregame ``win_prob``; ``ingame`` predicts for
    the team with the ball.
    """
    weight, before, during = (F.col(c) for c in ("pregame_weight", "pregame_prob", "ingame_prob"))
    return (ingame.score(features, "_prob")
            .join(games.select("game_id", F.col("win_prob").alias("pregame_prob")), "game_id")
            .withColumns({"pregame_weight": pregame_weight("time_seconds_total"),
                          "ingame_prob": home_win_probability("_prob", "posteam_is_home")})
            .select("game_id", "play_id", "time_seconds_total", "pregame_weight", "pregame_prob", "ingame_prob",
                    (weight * before + (1 - weight) * during).alias("home_win_prob")))

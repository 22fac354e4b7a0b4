"""What the next score is worth to the team with the ball, and what each play added to it."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winprob.ml.models import encode, fit_forest
from winprob.ml.runs import record_run
from winprob.operators.ranking import PIECE_ROWS, in_pieces, next_known
from winprob.operators.training import train_test_split
from winprob.plans.training import runs_path


def _turned(value: str | Column) -> Column:
    """From the home team's view to that of the team with the ball, or back."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.col("posteam_is_home"), value).otherwise(0 - value)


def with_next_points(steps: DataFrame, piece: int = PIECE_ROWS) -> DataFrame:
    """Add ``points`` of each play and ``next_points``, the next score from it on.

    Takes plays numbered by :func:`winprob.operators.games.plays_in_order`;
    their scores are those before the play, so points show at the next step.
    Both are from the view of the team with the ball. Nothing carries over
    half-time or into overtime; ``ends_part`` marks the last play before each.
    """
    ahead = Window.partitionBy("game_id", "piece").orderBy("step")
    part = F.when(F.col("qtr") <= 2, 1).when(F.col("qtr") <= 4, 2).otherwise(3)
    scored = F.coalesce(F.lead("_lead").over(ahead) - F.col("_lead"), F.lit(0.0))
    rows = steps.withColumns({"_part": part, "_lead": _turned("score_diff")})
    rows = (in_pieces(rows, after=1, size=piece)
            .withColumns({"_points": scored, "ends_part": ~F.lead("_part").over(ahead).eqNullSafe(F.col("_part"))})
            .where("own").drop("own", "piece", "_lead")
            .withColumn("_score", F.when(F.col("_points") != 0, F.col("_points"))))
    return (next_known(rows, "_score", ["game_id", "_part"], out="_next", size=piece)
            .withColumns({"points": _turned("_points"), "next_points": _turned(F.coalesce("_next", F.lit(0.0)))})
            .drop("_part", "_points", "_score", "_next"))


def with_points_added(rows: DataFrame, piece: int = PIECE_ROWS) -> DataFrame:
    """Add ``epa``: the value after the play less ``expected_points`` before it."""
    ahead = F.lead("_home_value").over(Window.partitionBy("game_id", "piece").orderBy("step"))
    after = (F.when(F.col("points") != 0, F.col("points")).when(F.col("ends_part"), F.lit(0.0)).otherwise(_turned(ahead)))
    return (in_pieces(rows.withColumn("_home_value", _turned("expected_points")), after=1, size=piece)
            .withColumn("epa", after - F.col("expected_points")).where("own").drop("own", "piece", "_home_value"))


def expected_points_job(steps: DataFrame, store: str, experiment: str = "expected_points", num_trees: int = 50,
                        max_depth: int = 8) -> DataFrame:
    """Fit next points on training games, store the model with its run, value every play."""
    spark, run_id = steps.sparkSession, uuid.uuid4().hex
    path = f"{store}/artifacts/{experiment}/{run_id}"
    train_test_split(with_next_points(steps), by=["game_id"]).write.parquet(f"{path}/plays")
    rows = spark.read.parquet(f"{path}/plays")
    model = fit_forest(rows, "next_points", num_trees=num_trees, max_depth=max_depth)
    model.save(f"{path}/model")
    valued = encode(model.pipeline, rows).withColumn("expected_points", F.col("prediction")).select(*rows.columns, "expected_points")
    error = valued.where(~F.col("is_test")).agg(F.avg((F.col("expected_points") - F.col("next_points")) ** 2)).first()[0]
    record_run(spark, runs_path(store), experiment, run_id,
               {"model_type": "random_forest", "n_estimators": num_trees, "max_depth": max_depth},
               {"train_mse": error}, f"{path}/model")
    return with_points_added(valued).select("game_id", "play_id", "step", "is_test", "points", "next_points",
                                            "expected_points", "epa")

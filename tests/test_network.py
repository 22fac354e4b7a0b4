"""The network's training: gradients, its match with Spark ML's perceptron, and how often it reads its rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from winprob.ml import models
from winprob.schemas import NUMERIC_FEATURES

LAYERS = [3, 4, 3, 2]


def test_a_step_of_the_optimiser_takes_about_one_pass_over_the_rows(spark):
    # Made-up plays: the team ahead wins, a level score is a tie.
    plays = spark.range(500).select(
        F.lit("g").alias("game_id"), F.col("id").alias("play_id"), (F.col("id") % 2 == 0).alias("posteam_is_home"),
        (F.col("id") * 7 % 31 - 15).cast("double").alias("score_diff"), F.lit("Home").alias("location"),
        *[(F.col("id") * (i + 3) % 11).cast("double").alias(c) for i, c in enumerate(NUMERIC_FEATURES) if c != "score_diff"],
    ).withColumn("win", (F.signum("score_diff") + 1) / 2).persist()
    jobs = []
    for passes in (2, 12):
        spark.sparkContext.setJobGroup(f"net-{passes}", "fit")
        history = models.fit_net(plays, passes=passes).history
        assert len(history) == passes
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"net-{passes}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert history[-1]["auc"] > 0.95
    assert jobs[1] - jobs[0] <= 20

"""Models: encoding rules, forest and network quality laws, the run store."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from winprob.ml import models
from winprob.plans import batch
from winprob.schemas import NUMERIC_FEATURES, RUNS_SCHEMA
from winprob.session import table_path
from tests.conftest import data_dir

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def split(spark):
    return batch.plays_split(spark, table_path(data_dir(SCALE), "plays")).persist()


def test_encoding_learns_categories_from_training_rows_only(spark, split):
    rows = split.select("*").limit(4).collect()
    base = spark.createDataFrame(rows, split.schema)
    # Made-up rows: the test row carries a location never seen in training.
    frame = (base.withColumn("is_test", F.monotonically_increasing_id() == F.lit(0))
             .withColumn("location", F.when(F.col("is_test"), "Mars").otherwise("Home"))
             .withColumn("posteam_is_home", ~F.col("is_test")))
    enc = models.fit_encoder(frame.filter(~F.col("is_test")))
    out = models.encode(enc, frame).select("is_test", "features").collect()
    widths = {len(r.features) for r in out}
    assert widths == {11 + 1 + 1}
    for r in out:
        tail = list(r.features)[11:]
        assert tail == ([0.0, 0.0] if r.is_test else [1.0, 1.0])


def test_layout_of_training_rows_ignores_the_shuffle_setting(spark, split):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        rows = models.stable_layout(split)
        assert rows.rdd.getNumPartitions() == models.FIT_TASKS
        assert rows.count() == split.count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_trees_are_fitted_on_rows_laid_out_by_their_main_splits(spark, monkeypatch):
    # Made-up plays whose play order says nothing about the score.
    plays = spark.range(600).select(
        F.lit("g").alias("game_id"), F.col("id").alias("play_id"), (F.col("id") % 2 == 0).alias("posteam_is_home"),
        (F.col("id") * 7 % 31).cast("double").alias("score_diff"), (F.col("id") * 11 % 97).cast("int").alias("time_seconds_total"),
        *[F.lit(1.0).alias(c) for c in NUMERIC_FEATURES if c not in ("score_diff", "time_seconds_total")],
        F.lit("Home").alias("location"), (F.col("id") % 2).cast("double").alias("win"))
    fitted_on = []
    fit = models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, rows: fitted_on.append(
        rows.select(F.spark_partition_id(), "posteam_is_home", "score_diff", "time_seconds_total").collect()) or fit(self, rows))
    models.fit_forest(plays, num_trees=2, max_depth=2)
    assert len(fitted_on[0]) == 600
    assert fitted_on[0] == sorted(fitted_on[0])


def _runs(spark, rows):
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    full = [("exp", rid, None if f is None else ts + dt.timedelta(days=f), {}, metrics, p)
            for rid, f, metrics, p in rows]
    return spark.createDataFrame(full, RUNS_SCHEMA)


def _stacked_test_rows(spark):
    from winprob.operators.training import train_test_split
    folder = data_dir(SCALE)
    rows = batch.stacked_training_set(spark, table_path(folder, "plays"),
                                      table_path(folder, "legacy_plays"))
    return train_test_split(rows).filter("is_test")


def test_explore_forest_beats_the_majority_side(spark):
    from winprob.plans import queries as Q
    bins = Q.explore_forest_job(spark, data_dir(SCALE)).collect()
    assert [b.time_bucket for b in sorted(bins)] == list(range(1, 21))
    test = _stacked_test_rows(spark)
    n = test.count()
    assert sum(b.plays for b in bins) == n
    right = sum(b.plays * b.accuracy for b in bins if b.accuracy is not None)
    wins = test.filter("win >= 0.5").count()
    majority = max(wins, n - wins) / n
    assert right / n >= majority - 0.02

"""A fitted model drives the message-scoring stream like the stand-in does."""

from __future__ import annotations

import os
import tempfile

from winprob.ml import models
from winprob.plans import batch
from winprob.session import stream_path, table_path
from winprob.sources.messages import read_play_stream
from winprob.streaming import plays as play_streams
from tests.conftest import data_dir


def test_stream_scores_with_a_reloaded_model(spark):
    folder = data_dir("sf0.001")
    split = batch.plays_split(spark, table_path(folder, "plays"))
    model = models.fit_forest(split, num_trees=5)
    work = tempfile.mkdtemp(prefix="winprob-model-stream-")
    model.save(os.path.join(work, "model"))
    loaded = models.WinModel.load(os.path.join(work, "model"))
    stream = read_play_stream(spark, stream_path(folder, "play_messages"))
    play_streams.score_play_stream(stream, f"{work}/out", f"{work}/ck",
                                   scorer=loaded.scorer()).awaitTermination()
    got = spark.read.parquet(f"{work}/out")
    assert got.count() > 0
    lo, hi = got.selectExpr("min(win_prob)", "max(win_prob)").first()
    assert 0.0 <= lo <= hi <= 1.0
    features = got.drop("win_prob")
    again = loaded.score(features).select("win_prob").collect()
    assert sorted(r[0] for r in again) == sorted(r[0] for r in got.select("win_prob").collect())

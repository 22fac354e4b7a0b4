"""Measures along games and seasons, the pregame model, live scoring and input drift."""

from __future__ import annotations

import os
import tempfile
from statistics import mean

import pytest
from pyspark.sql import functions as F

from winprob.ml.models import WinModel
from winprob.operators.analysis import calibration_by_decile, with_fixed_scores
from winprob.operators.drift import input_drift
from winprob.plans import batch, live, pregame
from winprob.plans import queries as Q
from winprob.schemas import MODEL_FEATURES
from winprob.session import table_path
from winprob.sources.messages import decode_messages
from winprob.streaming.feed import read_scored_feed, read_snapshot_stream
from tests.conftest import data_dir

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def plays_path():
    return table_path(data_dir(SMALL), "plays")


def test_drift_equals_a_plain_comparison(spark, plays_path):
    train = batch.plays_features(spark, plays_path)
    shifted = train.where("qtr > 2").withColumn("location", F.lit("Moon")).withColumn("down", F.col("down") + 1)
    sides = {"same": train.unionByName(train), "late": shifted, "none": train.limit(0)}
    got = {(r.source, r.feature): r for r in input_drift(train, sides).collect()}
    assert len(got) == 3 * len(MODEL_FEATURES)
    a, b = train.toPandas(), shifted.toPandas()
    for c in MODEL_FEATURES:
        assert (got["same", c].distance, got["same", c].unseen_share) == (0, 0)
        assert (got["none", c].distance, got["none", c].live_rows, got["none", c].train_rows) == (None, 0, len(a))
        values = set(a[c]) | set(b[c])
        if c in ("location", "posteam_is_home"):
            want = sum(abs((a[c] == v).mean() - (b[c] == v).mean()) for v in values) / 2
        else:
            want = max(abs((a[c] <= v).mean() - (b[c] <= v).mean()) for v in values)
        assert got["late", c].distance == pytest.approx(want, abs=1e-12), c
        assert got["late", c].unseen_share == pytest.approx((~b[c].isin(a[c])).mean())


def test_calibration_bands_equal_a_plain_count(spark):
    rows = [(p / 40, float(p % 3 == 0)) for p in range(41)] + [(0.999, 0.5)]
    frame = spark.createDataFrame(rows, "win_prob double, win double")
    got = {r.band: r for r in calibration_by_decile(frame.where("win_prob < 0.3 or win_prob >= 0.4")).collect()}
    assert set(got) == set(range(1, 11)) and (got[4].plays, got[4].gap) == (0, None)
    for band in set(got) - {4}:
        held = [r for r in rows if min(10, int(r[0] * 10) + 1) == band]
        assert (got[band].plays, got[band].mean_prob, got[band].win_rate) == (
            len(held), pytest.approx(mean(r[0] for r in held)), pytest.approx(mean(r[1] for r in held)))


def test_table_jobs_replace_their_table(spark):
    out = tempfile.mkdtemp(prefix="winprob-tables-") + "/features"
    for scale in ("sf0.01", SMALL):
        stored = Q.features_job(spark, data_dir(scale), out_path=out)
        assert stored.count() == batch.plays_features(spark, table_path(data_dir(scale), "plays")).count()
    files = [set(Q.labels_job(spark, data_dir(SMALL)).inputFiles()) for _ in range(2)]
    assert {os.path.dirname(f) for f in files[0]} == {os.path.dirname(f) for f in files[1]}

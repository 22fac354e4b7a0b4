"""Physical-plan properties that keep the jobs fast at scale."""

from __future__ import annotations

import contextlib
import io

import pytest
from winprob.plans import queries as Q
from winprob.session import stream_path
from winprob.sources.messages import read_play_stream
from winprob.streaming.plays import scored_plays
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    # Show whole pushed-filter lists in plan text while these tests read it.
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, old)


def _plan(df, extended: bool = False) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=extended)
    return out.getvalue()


def test_feature_scan_pushes_filters_and_prunes_columns(spark):
    plan = _plan(Q.training_set(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(game_id), IsNotNull(play_id)" in plan
    assert "desc" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert not any(node in plan for node in PYTHON_NODES)


def test_single_game_timeline_filter_reaches_the_scan(spark):
    plan = _plan(Q.game_timeline(spark, data_dir("sf0.01")))
    assert "EqualTo(game_id,2021_00_MRD_SLT)" in plan


def test_message_scoring_stream_has_no_shuffle(spark):
    stream = read_play_stream(spark, stream_path(data_dir("sf0.01"), "play_messages"))
    scored = scored_plays(stream)
    plan = _plan(scored, extended=True).split("== Physical Plan ==")[1]
    assert "Exchange" not in plan and "Window" not in plan


@pytest.mark.parametrize("name", ["all_game_timelines",
                                  "decode_messages", "duplicate_play_keys"])
def test_no_python_in_query_plans(spark, name):
    plan = _plan(getattr(Q, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)

"""Column rules: clock, labels, stand-in scores, buckets, split, JSON objects."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from winprob.functions.columns import (clock_seconds, game_seconds, home_win_probability,
                                       is_json_object, parse_json, possession_flag,
                                       prediction_correct, win_label)
from winprob.operators.analysis import time_buckets
from winprob.operators.training import train_test_split
from winprob.schemas import MESSAGE_PARSE_SCHEMA


@pytest.mark.parametrize("qtr,clock,seconds,total", [
    (1, "15:00", 900, 3600), (2, "0:07", 7, 1807), (4, "00:00", 0, 0), (5, "10:00", 600, 600),
    (1, " 7:30", 450, 3150), (1, "00:60", 60, 2760), (1, "+1:-5", 55, 2755),
    (1, "15", None, None), (1, "1:02:03", None, None), (1, "ab:cd", None, None),
    (1, "", None, None), (1, "7.30", None, None), (1, None, None, None), (1, "1 2:00", None, None),
])
def test_clock(spark, qtr, clock, seconds, total):
    row = spark.createDataFrame([(qtr, clock)], "qtr int, time string").select(
        clock_seconds("time").alias("s"),
        game_seconds("qtr", clock_seconds("time")).alias("t")).first()
    assert (row.s, row.t) == (seconds, total)


@pytest.mark.parametrize("result,home,home_ball,possession", [
    (7.0, True, 1.0, 1.0), (7.0, False, 0.0, 0.0), (0.0, True, 0.5, 0.5), (0.0, False, 0.5, 0.5),
    (-7.0, True, 0.0, 0.0), (-7.0, False, 0.0, 1.0),
])
def test_label_modes(spark, result, home, home_ball, possession):
    df = spark.createDataFrame([(result, "KC", "KC" if home else "BUF")],
                               "result double, home_team string, posteam string")
    row = df.select(win_label("result", possession_flag(), "home_ball").alias("r"),
                    win_label("result", possession_flag(), "possession").alias("p")).first()
    assert (row.r, row.p) == (home_ball, possession)


def test_possession_flag_is_case_sensitive(spark):
    df = spark.createDataFrame([("KC", "kc"), ("KC", None), ("KC", "KC")], "h string, p string")
    assert [r[0] for r in df.select(possession_flag("p", "h")).collect()] == [False, False, True]


def test_home_view_twice_is_identity_and_correctness(spark):
    df = spark.range(0, 65).select((F.col("id") / 64.0).alias("p"),
                                   (F.col("id") % 2 == 0).alias("home"))
    back = df.select("p", home_win_probability(home_win_probability("p", "home"), "home")
                     .alias("q"))
    assert all(abs(r.p - r.q) < 1e-12 for r in back.collect())
    marks = spark.createDataFrame([(0.5, 0.5), (0.5, 0.0), (0.49, 0.0), (0.7, 1.0)],
                                  "p double, y double").select(prediction_correct("p", "y"))
    assert [r[0] for r in marks.collect()] == [1, 0, 1, 1]


def test_bucket_edges(spark):
    df = spark.createDataFrame([(x,) for x in [0, 180, 181, 3600]], "time_seconds_total int")
    got = [r.time_bucket for r in time_buckets(df).orderBy("time_seconds_total").collect()]
    assert got == [1, 1, 2, 20]
    flat = spark.createDataFrame([(5,), (5,)], "time_seconds_total int")
    assert {r.time_bucket for r in time_buckets(flat).collect()} == {1}


def test_split_ignores_partitioning_and_keeps_keys_together(spark):
    rows = [(f"2020_01_A_{g}", p) for g in "BCDEFGH" for p in range(200)]
    df = spark.createDataFrame(rows + rows[:50], "game_id string, play_id long")
    a = train_test_split(df).collect()
    b = train_test_split(df.repartition(7).orderBy(F.rand(3))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    flags: dict = {}
    for r in a:
        flags.setdefault((r.game_id, r.play_id), set()).add(r.is_test)
    assert all(len(v) == 1 for v in flags.values())
    share = sum(r.is_test for r in a) / len(a)
    assert 0.1 < share < 0.3
    by_game = train_test_split(df, by=["game_id"]).groupBy("game_id").agg(
        F.countDistinct("is_test").alias("sides"))
    assert {r.sides for r in by_game.collect()} == {1}


# Made-up message texts, some deliberately broken, for the JSON-object check.
@pytest.mark.parametrize("text,is_object", [
    ('{"a": 1}', True), ("{}", True), ('{"down": "2"}', True), ("[1, 2]", False),
    ('"x"', False), ("", False), (None, False), ('{"game_id": "g", "play_id": 1', False),
    ("null", False), ("5", False),
])
def test_json_object_flag(spark, text, is_object):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(is_json_object(parse_json("v", MESSAGE_PARSE_SCHEMA), "v")).first()
    assert row[0] is is_object


def test_accuracy_by_time_lists_every_bucket(spark):
    from winprob.operators.analysis import accuracy_by_time
    empty = spark.createDataFrame([], "time_seconds_total int, correct int")
    rows = accuracy_by_time(empty).collect()
    assert [r.time_bucket for r in rows] == list(range(1, 21))
    assert all(r.plays == 0 and r.accuracy is None for r in rows)
    some = spark.createDataFrame([(0, 1), (3600, 0), (3600, 1)], "time_seconds_total int, correct int")
    rows = {r.time_bucket: r for r in accuracy_by_time(some).collect()}
    assert (rows[1].plays, rows[1].accuracy, rows[20].plays, rows[20].accuracy) == (1, 1.0, 2, 0.5)
    assert (rows[2].bucket_lo, rows[2].bucket_hi, rows[2].plays) == (180.0, 360.0, 0)


def _clock_rule(text):
    """The clock rule in plain Python: two ':'-separated integers, 60 * m + s."""
    import re
    if text is None:
        return None
    parts = text.split(":")
    if len(parts) != 2:
        return None
    nums = []
    for part in parts:
        m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", part)
        if not m:
            return None
        nums.append(int(m.group(1)))
    return 60 * nums[0] + nums[1]


CLOCK_TEXT = st.text(alphabet=list("0123456789::+- \t.ab") + ["\u00a0", "\u2003"], max_size=9)


@settings(max_examples=30, deadline=None)
@given(st.lists(CLOCK_TEXT, min_size=1, max_size=40))
def test_clock_rule_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "time string")
    got = [r[0] for r in df.select(clock_seconds("time")).collect()]
    assert got == [_clock_rule(t) for t in texts]

"""Streams against batch results, across several micro-batches and restarts."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from winprob.functions.columns import fixed_win_prob
from winprob.operators.dedup import first_per_key
from winprob.operators.features import build_features
from winprob.schemas import FEATURE_INPUTS
from winprob.session import table_path
from winprob.sources.messages import (decode_messages, decode_with_status, encode_messages, publish_messages,
                                      read_play_stream)
from winprob.sources.tables import read_messages, read_plays, read_snapshots
from winprob.streaming import plays as play_streams
from tests.conftest import data_dir, duck, normalized

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="winprob-streams-")


def _split_messages(spark, folder):
    """Land the topic as three files, one per slice of arrival order."""
    msgs = read_messages(spark, table_path(data_dir(SCALE), "play_messages"))
    for i in range(3):
        (msgs.filter(F.col("offset") % 3 == i).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part{i}")))
    return [os.path.join(folder, f"part{i}") for i in range(3)]


def _landed(spark, scratch, name):
    folder = os.path.join(scratch, name, "in")
    os.makedirs(folder, exist_ok=True)
    parts = _split_messages(spark, os.path.join(scratch, name, "stage"))
    for i, p in enumerate(parts):
        files = [f for f in os.listdir(p) if f.endswith(".parquet")]
        os.link(os.path.join(p, files[0]), os.path.join(folder, f"m{i}.parquet"))
    return folder


def test_score_play_stream_matches_batch_and_restarts(spark, scratch):
    folder = _landed(spark, scratch, "score")
    out, ck = os.path.join(scratch, "score", "out"), os.path.join(scratch, "score", "ck")
    for _ in range(2):
        stream = read_play_stream(spark, folder, max_files_per_trigger=1)
        play_streams.score_play_stream(stream, out, ck).awaitTermination()
    got = spark.read.parquet(out)
    msgs = read_messages(spark, table_path(data_dir(SCALE), "play_messages"))
    want = build_features(decode_messages(msgs)).withColumn("win_prob",
                                                            fixed_win_prob("score_diff"))
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


def test_first_seen_messages_keeps_earliest_across_batches(spark, scratch):
    folder = _landed(spark, scratch, "first")
    out, ck = os.path.join(scratch, "first", "out"), os.path.join(scratch, "first", "ck")
    for _ in range(2):
        stream = read_play_stream(spark, folder, max_files_per_trigger=1)
        play_streams.run_first_seen_messages(stream, out, ck).awaitTermination()
    got = play_streams.read_first_seen_messages(spark, out)
    msgs = read_messages(spark, table_path(data_dir(SCALE), "play_messages"))
    feats = build_features(decode_messages(msgs), keep=["partition", "offset", "timestamp"])
    want = first_per_key(feats, ["game_id", "play_id"], ["timestamp", "partition", "offset"])
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())
    assert got.count() == got.select("game_id", "play_id").distinct().count()


def test_skip_report_counts_every_record(spark, scratch):
    folder = _landed(spark, scratch, "skips")
    out, ck = os.path.join(scratch, "skips", "out"), os.path.join(scratch, "skips", "ck")
    stream = read_play_stream(spark, folder, max_files_per_trigger=1)
    play_streams.run_skip_report(stream, out, ck).awaitTermination()
    rows = play_streams.read_skip_report(spark, out).collect()
    total = read_messages(spark, table_path(data_dir(SCALE), "play_messages")).count()
    assert sum(r.records for r in rows) == total
    assert all(r.scored == r.records - r.undecodable - r.incomplete for r in rows)


def _land_snapshots(spark, scratch, name, pieces=3):
    snaps = read_snapshots(spark, table_path(data_dir(SCALE), "feed_snapshots"))
    ids = sorted(r.snapshot_id for r in snaps.select("snapshot_id").distinct().collect())
    bounds = [ids[len(ids) * k // pieces] for k in range(pieces)] + [ids[-1] + 1]
    folder = os.path.join(scratch, name, "in")
    os.makedirs(folder, exist_ok=True)
    for k in range(pieces):
        stage = os.path.join(scratch, name, f"stage{k}")
        (snaps.filter((F.col("snapshot_id") >= bounds[k]) & (F.col("snapshot_id") < bounds[k + 1]))
         .coalesce(1).write.mode("overwrite").parquet(stage))
        f = [x for x in os.listdir(stage) if x.endswith(".parquet")][0]
        os.link(os.path.join(stage, f), os.path.join(folder, f"s{k}.parquet"))
    return folder


def test_replay_messages_round_trip(spark, scratch):
    plays = read_plays(spark, table_path(data_dir(SCALE), "plays"))
    messages = encode_messages(plays)
    out = os.path.join(scratch, "replay")
    publish_messages(messages, out, partitions=4)
    landed = spark.read.parquet(out)
    rows = landed.collect()
    parsed = [json.loads(bytes(r.value)) for r in rows]
    assert all(list(p) == FEATURE_INPUTS for p in parsed)
    assert all(bytes(r.key).decode() == p["game_id"] for r, p in zip(rows, parsed))
    decoded = decode_messages(landed.select(
        "key", "value", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"))).select(*FEATURE_INPUTS)
    complete = plays.select(*FEATURE_INPUTS).dropna()
    complete = complete.filter(~F.isnan("ydstogo") & ~F.isnan("yardline_100")
                               & ~F.isnan("total_home_score") & ~F.isnan("total_away_score"))
    assert normalized(decoded.collect()) == normalized(complete.collect())
    ranks = duck(data_dir(SCALE)).execute("""
        SELECT game_id, play_id, rank() OVER (ORDER BY game_id, play_id) AS seq FROM plays
        WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND qtr IS NOT NULL
          AND "time" IS NOT NULL AND NOT isnan(total_home_score) AND NOT isnan(total_away_score)
          AND home_team IS NOT NULL AND posteam IS NOT NULL AND down IS NOT NULL
          AND NOT isnan(ydstogo) AND NOT isnan(yardline_100)
          AND posteam_timeouts_remaining IS NOT NULL AND defteam_timeouts_remaining IS NOT NULL
          AND location IS NOT NULL AND ydstogo IS NOT NULL AND yardline_100 IS NOT NULL
          AND total_home_score IS NOT NULL AND total_away_score IS NOT NULL""").fetchall()
    got = [(p["game_id"], p["play_id"], r.seq) for p, r in zip(parsed, rows)]
    assert sorted(got) == sorted(ranks)
    # Each file is in replay order, and files in name order follow each other.
    tagged = spark.read.parquet(out).select(F.input_file_name().alias("f"), "seq").collect()
    by_file: dict[str, list[int]] = {}
    for r in tagged:
        by_file.setdefault(r.f, []).append(r.seq)
    spans = [by_file[f] for f in sorted(by_file)]
    assert all(s == sorted(s) for s in spans)
    assert all(a[-1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_fields_of_the_wrong_json_kind_are_null(spark):
    # Made-up messages, wrong on purpose.
    texts = ['{"game_id": 7, "time": true, "location": {"a": 1}, "ydstogo": "NaN", "qtr": 2}',
             '\n{"game_id": "g", "down": "2"}',
             '{"game_id": 7, "x": 1, "x": 2, "time": true, "location": "a", "location": "b"}']
    rows = spark.createDataFrame([(0, i, None, bytearray(t.encode())) for i, t in enumerate(texts)],
                                 "partition int, offset long, key binary, value binary")
    rows = rows.withColumn("timestamp", F.current_timestamp())
    a, b, c = decode_with_status(rows).orderBy("offset").collect()
    assert (a.game_id, a.time, a.location, a.ydstogo, a.qtr) == (None, None, None, None, 2)
    assert (b.game_id, b.down, b.decodable) == ("g", None, True)
    assert (c.game_id, c.time, c.location, c.decodable) == (None, None, "b", True)

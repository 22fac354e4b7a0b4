"""The command-line runner lists the queries and runs one."""

from __future__ import annotations

import os
import tempfile

from winprob.__main__ import main, query_names
from tests.conftest import data_dir


def test_lists_named_queries():
    names = query_names()
    assert {"features_job", "score_feed_stream", "win_rate_by_quarter_and_lead"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_runs_a_query_to_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="winprob-cli-"), "result")
    main(["win_rate_by_quarter_and_lead", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["qtr", "lead", "plays", "win_rate"]

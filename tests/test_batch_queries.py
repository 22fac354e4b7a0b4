"""Queries against their expected results stated as SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from winprob.plans import queries as Q
from winprob.plans.expected_feed_sql import FEED_ORACLES
from winprob.plans.expected_sql import ORACLES as PLAY_ORACLES
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows

SCALES = ["sf0.01", "odd"]
ORACLES = {**PLAY_ORACLES, **FEED_ORACLES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_expected_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = duck_rows(duck(folder), ORACLES[name])
    got = getattr(Q, name)(spark, folder)
    assert_same_rows(got, expected)

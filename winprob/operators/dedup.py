"""Keep one version per key: the first by a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """For each key, the row that is smallest in ``order`` (columns kept).

    A grouped ``min_by`` with map-side partial aggregation: each task keeps
    only its current best row per key before the shuffle, so a key seen in
    many polls or re-sends costs one row per task, not one per copy.
    """
    cols = [c for c in df.columns]
    best = F.min_by(F.struct(*cols), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select("_best.*")

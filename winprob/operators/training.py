"""Training tables: features joined to labels, and reproducible splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winprob.schemas import KEY_COLUMNS

SPLIT_SEED = 42
TEST_SIZE = 0.2


def training_set(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of feature and label rows on the play key.

    A key with ``a`` feature rows and ``b`` label rows yields ``a * b`` rows,
    as an inner join does; both sides are hash-partitioned on the key, so no
    game concentrates in one task.
    """
    return features.join(labels, KEY_COLUMNS, "inner")


def split_hash(seed: int, *parts: str | Column) -> Column:
    """First 32 bits of MD5('seed:part:...') as an unsigned integer."""
    cols = [F.lit(str(seed))] + [F.col(p).cast("string") if isinstance(p, str) else p
                                 for p in parts]
    digest = F.md5(F.concat_ws(":", *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def train_test_split(df: DataFrame, test_size: float = TEST_SIZE, seed: int = SPLIT_SEED,
                     by: list[str] | None = None) -> DataFrame:
    """Add ``is_test``: a seeded hash of the play key (or of ``by``) below a threshold.

    The side a row falls on depends only on its key, never on row order or
    partitioning, so reruns and restarts agree and repeated keys stay
    together. Splitting ``by=["game_id"]`` keeps every game on one side.
    """
    parts = by or KEY_COLUMNS
    return df.withColumn("is_test", split_hash(seed, *parts) < F.lit(test_size * 2.0 ** 32))

"""Batch readers for the play tables and the training-run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winprob.schemas import (DRIFTING_COLUMNS, FEATURE_INPUT_TYPES, LEGACY_PLAY_SCHEMA,
                             PLAY_SCHEMA, RUNS_SCHEMA, SNAPSHOT_SCHEMA, MESSAGE_SCHEMA)


def read_plays(spark: SparkSession, path: str, schema=PLAY_SCHEMA) -> DataFrame:
    """Scan a play table with an explicit schema and cast to its types.

    Only the columns a query later selects are read, and its filters reach
    the Parquet reader.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_legacy_plays(spark: SparkSession, path: str) -> DataFrame:
    """Scan the older-season table, whose integer counts are stored as double."""
    return read_plays(spark, path, LEGACY_PLAY_SCHEMA)


def union_seasons(recent: DataFrame, legacy: DataFrame) -> DataFrame:
    """Stack two play tables by column name.

    Every column of either table is kept (null where a table lacks it); the
    counts whose type drifted between tables become double, which holds every
    integer of either side exactly. Rows are neither dropped nor changed.
    """
    names = [f.name for f in PLAY_SCHEMA.fields]

    def conform(df: DataFrame) -> DataFrame:
        present = set(df.columns)
        cols = []
        for f in PLAY_SCHEMA.fields:
            dtype = "double" if f.name in DRIFTING_COLUMNS else f.dataType
            c = F.col(f.name) if f.name in present else F.lit(None)
            cols.append(c.cast(dtype).alias(f.name))
        return df.select(cols)

    return conform(recent).unionByName(conform(legacy)).select(names)


def as_play_inputs(df: DataFrame) -> DataFrame:
    """Read the feature inputs of a stacked table at their play types.

    Double-stored counts become integers (fractions truncated; non-finite
    values become null); every other column is kept.
    """
    out = []
    for c in df.columns:
        t = FEATURE_INPUT_TYPES.get(c)
        if c in DRIFTING_COLUMNS and t is not None:
            out.append(F.col(c).try_cast(t).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def read_model_runs(spark: SparkSession, path: str) -> DataFrame:
    """Scan a training-run log."""
    return spark.read.schema(RUNS_SCHEMA).parquet(path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed live-feed documents."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Scan a landed live play topic (Kafka record shape)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)

"""Batch jobs over the play tables: features, labels, training tables.

Each job takes table locations as arguments. The builders return lazy
DataFrames; the ``*_job`` functions also write their table (replacing any
earlier output) and return it read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winprob.operators.features import build_features, build_labels
from winprob.operators.training import training_set, train_test_split
from winprob.sources.tables import (as_play_inputs, read_legacy_plays, read_plays,
                                    union_seasons)


def plays_features(spark: SparkSession, plays_path: str) -> DataFrame:
    """Feature rows of a play table."""
    return build_features(read_plays(spark, plays_path))


def plays_labels(spark: SparkSession, plays_path: str, mode: str = "home_ball") -> DataFrame:
    """Win labels of a play table."""
    return build_labels(read_plays(spark, plays_path), mode)


def plays_training_set(spark: SparkSession, plays_path: str,
                       mode: str = "home_ball") -> DataFrame:
    """Features joined with labels for one play table."""
    return training_set(plays_features(spark, plays_path),
                        plays_labels(spark, plays_path, mode))


def plays_split(spark: SparkSession, plays_path: str, by: list[str] | None = None,
                mode: str = "home_ball") -> DataFrame:
    """The training table with a reproducible ``is_test`` flag."""
    return train_test_split(plays_training_set(spark, plays_path, mode), by=by)


def stacked_plays(spark: SparkSession, plays_path: str, legacy_path: str) -> DataFrame:
    """All seasons stacked: recent and older play tables aligned by name."""
    return union_seasons(read_plays(spark, plays_path), read_legacy_plays(spark, legacy_path))


def stacked_training_set(spark: SparkSession, plays_path: str, legacy_path: str,
                         mode: str = "home_ball") -> DataFrame:
    """Training table over all seasons, counts read back as integers."""
    plays = as_play_inputs(stacked_plays(spark, plays_path, legacy_path))
    return training_set(build_features(plays), build_labels(plays, mode))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace: bool = True) -> DataFrame:
    """Write a table and return it read back.

    The feature and label jobs own their output table and replace it on each
    run (``replace``); with ``replace=False`` an existing table is an error.
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def features_job(spark: SparkSession, plays_path: str, out_path: str) -> DataFrame:
    """Materialise the features table of a play table."""
    return write_table(plays_features(spark, plays_path), out_path)


def labels_job(spark: SparkSession, plays_path: str, out_path: str,
               mode: str = "home_ball") -> DataFrame:
    """Materialise the labels table of a play table."""
    return write_table(plays_labels(spark, plays_path, mode), out_path)


def save_holdout(split: DataFrame, run_id: str, out_path: str | None = None) -> DataFrame:
    """The test rows of a run with its id; written under ``out_path/run_id=...``.

    One holdout per run, keyed by ``game_id`` and ``play_id``, so a later job
    can reload exactly the rows a model never saw.
    """
    rows = split.filter(F.col("is_test")).drop("is_test")
    rows = rows.select(F.lit(run_id).alias("run_id"), *rows.columns)
    if out_path is None:
        return rows
    target = f"{out_path}/run_id={run_id}"
    rows.drop("run_id").write.mode("errorifexists").parquet(target)
    stored = rows.sparkSession.read.parquet(target)
    return stored.select(F.lit(run_id).alias("run_id"), *stored.columns)

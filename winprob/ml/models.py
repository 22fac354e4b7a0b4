"""Win-probability models as Spark ML pipelines.

Categorical inputs are one-hot encoded with categories learnt from training
rows only; a random-forest regressor or a small perceptron network sits on
top. Fitting runs in Spark tasks, and every fitted model is a ``pyspark.ml``
pipeline, so a saved one reloads anywhere for batch or stream scoring.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (MultilayerPerceptronClassificationModel,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winprob.ml import forest, network
from winprob.operators.training import train_test_split
from winprob.schemas import KEY_COLUMNS, NUMERIC_FEATURES

log = logging.getLogger(__name__)

FOREST_TREES = 100
FOREST_SEED = 42
FOREST_DEPTH = 10
FOREST_BINS = 64
BOOSTED_TREES = 20
BOOSTED_DEPTH = 5
NET_LAYERS = (32, 16)
NET_PASSES = 30
NET_BATCH = 512
VALIDATION_SHARE = 0.2
FIT_TASKS = 12        # least partitions of training rows
TASK_ROWS = 350_000   # most training rows of a partition
# What trees split by first, so neighbours in this order mostly share their nodes.
SPLIT_ORDER = ("posteam_is_home", "score_diff", "time_seconds_total")


def _categorical_inputs(df: DataFrame) -> DataFrame:
    # The indexer reads strings; booleans become 'false' / 'true'.
    return df.withColumn("_is_home_cat", F.col("posteam_is_home").cast("string"))


def encoder_stages(output: str = "features", extra: Sequence[str] = ()) -> list:
    """Stages that turn feature rows into one numeric vector.

    The 11 numeric inputs in model order, then one slot per category seen in
    training rows, ascending (``false`` before ``true``; locations by code
    point). A category absent from training rows encodes as all zeros.
    Further numeric columns, without nulls, may follow as ``extra``.
    """
    indexer = StringIndexer(inputCols=["_is_home_cat", "location"],
                            outputCols=["_is_home_idx", "_location_idx"],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["_is_home_idx", "_location_idx"],
                           outputCols=["_is_home_vec", "_location_vec"], dropLast=True)
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, "_is_home_vec", "_location_vec", *extra], outputCol=output)
    return [indexer, onehot, assembler]


def fit_encoder(train: DataFrame) -> PipelineModel:
    """Learn the categories of the encoding from training rows."""
    return Pipeline(stages=encoder_stages()).fit(_categorical_inputs(train))


def encode(encoder: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``features`` (a vector) to feature rows."""
    return encoder.transform(_categorical_inputs(rows))


def stable_layout(df: DataFrame, partitions: int | None = None, first: Sequence[str] = ()) -> DataFrame:
    """Hash-partition by play key and sort rows within partitions, by the columns ``first`` before all others.

    Bootstrap sampling draws per partition and per row, so a fixed layout
    makes a seeded fit repeat exactly, whatever order the rows arrived in.
    Every partition adds statistics of all tree nodes to each step of a fit,
    so their number follows the rows and not the session's shuffle setting.
    """
    n = partitions or FIT_TASKS * (1 + df.count() // (FIT_TASKS * TASK_ROWS))
    return df.repartition(n, *KEY_COLUMNS).sortWithinPartitions(*first, *[c for c in df.columns if c not in first])


def _train_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_test")) if "is_test" in df.columns else df


@dataclass
class WinModel:
    """A fitted pipeline and how to read a probability off its output."""

    pipeline: PipelineModel
    kind: str  # "forest" or "net"
    history: list[dict] = field(default_factory=list)

    def score(self, rows: DataFrame, out: str = "win_prob") -> DataFrame:
        """Add ``out`` in [0, 1]; every input column is kept."""
        scored = self.pipeline.transform(_categorical_inputs(rows))
        if self.kind == "net":
            prob = vector_to_array("probability")[1]
        else:
            prob = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
        return scored.withColumn(out, prob).select(*rows.columns, out)

    def history_table(self, spark) -> DataFrame:
        """The per-pass validation report as a DataFrame (empty for a forest)."""
        return spark.createDataFrame(
            [(h["pass"], h["accuracy"], h["auc"]) for h in self.history],
            "pass int, accuracy double, auc double")

    def scorer(self, out: str = "win_prob"):
        """This model as a ``DataFrame -> DataFrame`` scorer for the streams."""
        return lambda rows: self.score(rows, out)

    def save(self, path: str) -> None:
        """Store the fitted pipeline in a new folder (an existing one is kept)."""
        self.pipeline.write().save(path)

    @staticmethod
    def load(path: str) -> "WinModel":
        pipeline = PipelineModel.load(path)
        is_net = isinstance(pipeline.stages[-1], MultilayerPerceptronClassificationModel)
        return WinModel(pipeline, "net" if is_net else "forest")


def fit_forest(train: DataFrame, label: str = "win", num_trees: int = FOREST_TREES,
               seed: int = FOREST_SEED, max_depth: int = FOREST_DEPTH,
               max_bins: int = FOREST_BINS, extra: Sequence[str] = ()) -> WinModel:
    """Random-forest regressor of the win label on the encoded features.

    Every split considers all features; trees are bootstrapped with the seed.
    They are grown by :mod:`winprob.ml.forest`, on rows in a fixed layout.
    """
    rows = _tree_rows(train)
    try:
        encoder = Pipeline(stages=encoder_stages(extra=extra)).fit(rows)
        inputs = encoder.transform(rows).select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"))
        trees, cuts = forest.grow_forest(inputs, num_trees, max_depth, max_bins, seed)
    finally:
        rows.unpersist()
    fitted = forest.as_spark_forest(train.sparkSession, trees, cuts, RandomForestRegressor(
        labelCol=label, featuresCol="features", numTrees=num_trees, seed=seed,
        maxDepth=max_depth, maxBins=max_bins, featureSubsetStrategy="all"))
    return WinModel(PipelineModel(stages=[*encoder.stages, fitted]), "forest")


def fit_boosted_trees(train: DataFrame, label: str = "win", num_trees: int = BOOSTED_TREES, seed: int = FOREST_SEED,
                      max_depth: int = BOOSTED_DEPTH, max_bins: int = FOREST_BINS, extra: Sequence[str] = ()) -> WinModel:
    """Small trees fitted one after another, each on what the earlier ones leave open."""
    return _fit_trees(train, extra, GBTRegressor(
        labelCol=label, featuresCol="features", maxIter=num_trees, seed=seed, maxDepth=max_depth, maxBins=max_bins,
        cacheNodeIds=True, checkpointInterval=-1))


def fit_mean(train: DataFrame, label: str = "win") -> WinModel:
    """The mean of the training labels for every play: a tree without a split."""
    return _fit_trees(train, (), DecisionTreeRegressor(labelCol=label, featuresCol="features", maxDepth=0))


def _tree_rows(train: DataFrame) -> DataFrame:
    # Each row adds to the statistics of its node in every tree. If the rows of a node
    # come one after another, these stay in the processor's cache.
    return stable_layout(_categorical_inputs(_train_rows(train)), first=SPLIT_ORDER).persist(
        StorageLevel.MEMORY_AND_DISK)


def _fit_trees(train: DataFrame, extra: Sequence[str],
               trees: DecisionTreeRegressor | GBTRegressor) -> WinModel:
    rows = _tree_rows(train)
    try:
        model = Pipeline(stages=[*encoder_stages(extra=extra), trees]).fit(rows)
    finally:
        rows.unpersist()
    return WinModel(model, "forest")


def fit_net(train: DataFrame, label: str = "win", passes: int = NET_PASSES,
            hidden: tuple[int, ...] = NET_LAYERS, seed: int = FOREST_SEED,
            validation_share: float = VALIDATION_SHARE, block_size: int = NET_BATCH,
            extra: Sequence[str] = ()) -> WinModel:
    """Feed-forward network (sigmoid hidden layers, softmax output).

    Inputs are one-hot encoded and standardised. A hash-chosen share of the
    training rows is held back; after every optimiser step over the rest,
    accuracy and AUC on the held-back rows are logged and kept in
    ``history``. They come from the same pass over the rows as the step.
    """
    rows = train_test_split(_train_rows(train).drop("is_test"), validation_share,
                            seed=seed + 1).withColumnRenamed("is_test", "_is_val")
    rows = stable_layout(_categorical_inputs(rows)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prep = Pipeline(stages=[*encoder_stages("_raw", extra),
                                StandardScaler(inputCol="_raw", outputCol="features",
                                               withMean=True, withStd=True)]).fit(rows.filter(~F.col("_is_val")))
        prepared = prep.transform(rows).select(
            vector_to_array("features", "float32").alias("x"), F.col(label).cast("float").alias("y"),
            F.col("_is_val").alias("held_back")).persist(StorageLevel.MEMORY_AND_DISK)
        layers, history = [len(prepared.first()["x"]), *hidden, 2], []
        for point in network.descend(lambda weights: network.evaluate(prepared, layers, weights, block_size),
                                     network.first_weights(layers, seed), passes):
            history.append({"pass": len(history) + 1, **point.report})
            log.info("pass %(pass)d: validation accuracy %(accuracy)s auc %(auc)s", history[-1])
        prepared.unpersist()
    finally:
        rows.unpersist()
    return WinModel(PipelineModel(stages=[*prep.stages, as_perceptron(train.sparkSession, layers, point.weights, block_size)]),
                    "net", history)


def as_perceptron(spark: SparkSession, layers: list[int], weights: np.ndarray,
                  block_size: int = NET_BATCH) -> MultilayerPerceptronClassificationModel:
    """Spark ML's perceptron with the given weights."""
    # Spark ML makes models by fitting only; without a step the first weights stay.
    unfitted = MultilayerPerceptronClassifier(layers=layers, maxIter=0, blockSize=block_size, solver="l-bfgs",
                                              initialWeights=Vectors.dense(weights))
    return unfitted.fit(spark.createDataFrame([(Vectors.dense([0.0] * layers[0]), 0.0)], ["features", "label"]))


def predict_test_rows(model: WinModel, split: DataFrame, label: str = "win") -> DataFrame:
    """``game_id, play_id, win, prediction`` for every test row of a split."""
    test = split.filter(F.col("is_test"))
    return model.score(test, "prediction").select("game_id", "play_id", label, "prediction")

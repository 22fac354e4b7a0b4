"""How far live model inputs differ from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winprob.schemas import CATEGORICAL_FEATURES, MODEL_FEATURES


def _values(rows: DataFrame, side: str, by: list[str]) -> DataFrame:
    """Rows per value of every model input: numbers in ``value``, texts and flags in ``text``."""
    cells = [F.struct(F.lit(c).alias("feature"),
                      (F.lit(None) if c in CATEGORICAL_FEATURES else F.col(c)).cast("double").alias("value"),
                      (F.col(c) if c in CATEGORICAL_FEATURES else F.lit(None)).cast("string").alias("text"))
             for c in MODEL_FEATURES]
    return (rows.select(*by, F.explode(F.array(*cells)).alias("c"))
            .groupBy(*by, "c.feature", "c.value", "c.text").agg(F.count(F.lit(1)).alias(side)))


def input_drift(train: DataFrame, live: dict[str, DataFrame]) -> DataFrame:
    """Compare training rows with the live rows of each named source, input by input.

    ``distance`` lies between 0 (same distribution) and 1: for numbers the
    greatest difference between the two cumulative shares, for flags and texts
    half the summed difference of shares. ``unseen_share`` is the share of live
    rows with a value that no training row has. Both are null if either side is
    empty. Rows are counted per value first; the running sums only see one row
    for each distinct value of an input.
    """
    names = F.array(*[F.lit(name) for name in live])
    merged = _values(train, "train", []).withColumn("source", F.explode(names))
    for name, rows in live.items():
        merged = merged.unionByName(_values(rows.withColumn("source", F.lit(name)), "live", ["source"]),
                                    allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("train", "live")]
    merged = merged.groupBy("source", "feature", "value", "text").agg(*sums)
    whole = Window.partitionBy("source", "feature")
    upto = whole.orderBy("value", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda c, w: F.try_divide(F.sum(c).over(w), F.sum(c).over(whole))
    one = lambda c: F.try_divide(F.col(c), F.sum(c).over(whole))
    found = (merged.withColumns({"gap": F.abs(share("train", upto) - share("live", upto)),
                                 "apart": F.abs(one("train") - one("live"))})
             .groupBy("source", "feature")
             .agg(F.sum("train").alias("train_rows"), F.sum("live").alias("live_rows"),
                  F.max("gap").alias("gap"), (F.sum("apart") / 2).alias("apart"),
                  F.sum(F.when(F.col("train") == 0, F.col("live")).otherwise(0)).alias("unseen")))
    pairs = train.sparkSession.createDataFrame([(s, f) for s in live for f in MODEL_FEATURES],
                                               "source string, feature string")
    both = (F.col("train_rows") > 0) & (F.col("live_rows") > 0)
    distance = F.when(F.col("feature").isin(CATEGORICAL_FEATURES), F.least("apart", F.lit(1.0))).otherwise(F.col("gap"))
    return pairs.join(found, ["source", "feature"], "left").select(
        "source", "feature", F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        F.coalesce("live_rows", F.lit(0)).alias("live_rows"), F.when(both, distance).alias("distance"),
        F.when(both, F.col("unseen") / F.col("live_rows")).alias("unseen_share"))

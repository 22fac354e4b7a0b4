"""Reports over feature, label and prediction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winprob.functions.columns import (all_present, fixed_win_prob, home_win_probability,
                                       possession_flag, prediction_correct, season_of)
from winprob.operators.features import feature_drop_reason, MISSING_INPUTS, BAD_CLOCK
from winprob.operators.ranking import rank_rows
from winprob.schemas import KEY_COLUMNS, LABEL_INPUTS

N_TIME_BUCKETS = 20


def with_fixed_scores(df: DataFrame) -> DataFrame:
    """Add ``win_prob`` from the closed-form stand-in model."""
    return df.withColumn("win_prob", fixed_win_prob("score_diff"))


def prediction_frame(df: DataFrame, prob: str = "win_prob", label: str = "win") -> DataFrame:
    """Attach the home-team view and correctness to scored, labelled rows."""
    return df.select(
        "game_id", "play_id", "posteam_is_home", "time_seconds_total", label, prob,
        home_win_probability(prob, "posteam_is_home").alias("home_win_prob"),
        prediction_correct(prob, label).alias("correct"),
    )


def value_range(df: DataFrame, column: str) -> tuple:
    """Minimum and maximum of a column: one aggregate, two scalars to the driver."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def _bucket_bounds(b, lo: float, hi: float, n: int):
    width = F.lit(float(hi) - float(lo))
    return (F.lit(float(lo)) + (b - 1) * width / n, F.lit(float(lo)) + b * width / n)


def time_buckets(df: DataFrame, column: str = "time_seconds_total", n: int = N_TIME_BUCKETS,
                 bounds: tuple | None = None) -> DataFrame:
    """Add ``time_bucket`` (1..n), ``bucket_lo`` and ``bucket_hi``.

    Equal-width bins over the observed range, closed on the right: the minimum
    falls in bin 1 and the maximum in bin n; a constant column is all bin 1.
    The range is one global aggregate, so bucketing stays a map-only step.
    """
    lo, hi = bounds if bounds is not None else value_range(df, column)
    if lo is None:
        return (df.withColumn("time_bucket", F.lit(None).cast("int"))
                .withColumn("bucket_lo", F.lit(None).cast("double"))
                .withColumn("bucket_hi", F.lit(None).cast("double")))
    x = F.col(column)
    if hi == lo:
        b = F.lit(1)
    else:
        b = F.greatest(F.lit(1), F.ceil(n * (x - lo) / F.lit(float(hi - lo)))).cast("int")
    out = df.withColumn("time_bucket", b.cast("int"))
    b_lo, b_hi = _bucket_bounds(F.col("time_bucket"), lo, hi, n)
    return out.withColumn("bucket_lo", b_lo).withColumn("bucket_hi", b_hi)


def accuracy_by_time(frame: DataFrame, n: int = N_TIME_BUCKETS,
                     column: str = "time_seconds_total") -> DataFrame:
    """Plays and mean correctness per time bucket; every bucket 1..n appears.

    The input is read once: rows are first counted per distinct seconds-left
    value (a table of at most a few thousand rows, since clocks are bounded),
    and the range, the buckets and their accuracy all come from that table.
    """
    x = F.col(column)
    per_second = frame.groupBy(x.alias("_x")).agg(
        F.count(F.lit(1)).alias("_plays"), F.sum("correct").alias("_right"))
    everything = Window.partitionBy()
    lo, hi = F.min("_x").over(everything), F.max("_x").over(everything)
    width = (hi - lo).cast("double")
    bucket = F.when(hi == lo, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(n * (F.col("_x") - lo) / width))).cast("int")
    stats = (per_second.select("_plays", "_right", bucket.alias("time_bucket"),
                               lo.cast("double").alias("_lo"), width.alias("_w"))
             .groupBy("time_bucket")
             .agg(F.sum("_plays").alias("plays"), (F.sum("_right") / F.sum("_plays"))
                  .alias("accuracy"), F.first("_lo").alias("_lo"), F.first("_w").alias("_w")))
    # At most n bucket rows: gathered into one row with the range, the n
    # buckets are generated from it, so every bucket appears (with its
    # bounds) even when no row falls in it, and the input is read once.
    one = stats.agg(F.collect_list(F.struct("time_bucket", "plays", "accuracy")).alias("_s"),
                    F.first("_lo", ignorenulls=True).alias("lo"),
                    F.first("_w", ignorenulls=True).alias("w"))
    rows = one.select(F.explode(F.sequence(F.lit(1), F.lit(n))).alias("time_bucket"),
                      "lo", "w", "_s")
    b = F.col("time_bucket")
    hit = F.try_element_at(F.filter("_s", lambda e: e["time_bucket"] == b), F.lit(1))
    return rows.select(
        "time_bucket",
        (F.col("lo") + (b - 1) * F.col("w") / n).alias("bucket_lo"),
        (F.col("lo") + b * F.col("w") / n).alias("bucket_hi"),
        F.coalesce(hit["plays"], F.lit(0)).cast("long").alias("plays"),
        hit["accuracy"].alias("accuracy"))


def game_timelines(df: DataFrame, prob: str = "win_prob") -> DataFrame:
    """Each game's probability curve as its clock runs down.

    ``step`` = 1 + the game's rows earlier by seconds left (descending), then
    play id; equal pairs share a step. The ranking is split by game second,
    so one very long game is ranked by many tasks, not one.
    """
    keyed = df.withColumn("_neg_t", -F.col("time_seconds_total"))
    ranked = rank_rows(keyed, ["_neg_t", "play_id"], {"_t_level": F.col("_neg_t")},
                       within=["game_id"], out="step")
    return ranked.select(
        "game_id", "play_id", "step", "qtr", "time_seconds_total", "score_diff", "win", prob,
        home_win_probability(prob, "posteam_is_home").alias("home_win_prob"),
    )


def team_games(plays: DataFrame, team: str) -> DataFrame:
    """Distinct game ids containing a team code, with their sorted position."""
    games = (plays.select("game_id").filter(F.col("game_id").contains(team)).distinct())
    ranked = rank_rows(games, ["game_id"],
                       {"_week": F.substring("game_id", 1, 7),
                        "_season": F.substring("game_id", 1, 4)}, out="pos")
    return ranked.select("game_id", F.col("pos").cast("int").alias("pos"))


def win_rate_by_quarter_and_lead(features: DataFrame, labels: DataFrame) -> DataFrame:
    """How often the team with the ball wins, by period and sign of its lead.

    Equal to grouping the inner join of features and labels, but the label
    side is first reduced to one (count, sum) row per play key, so repeated
    keys never multiply rows before the aggregate.
    """
    per_key = labels.groupBy("game_id", "play_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("win").alias("_wins"))
    lead = F.signum("score_diff").cast("int")
    return (features.select("game_id", "play_id", "qtr", lead.alias("lead"))
            .join(per_key, ["game_id", "play_id"])
            .groupBy("qtr", "lead")
            .agg(F.sum("_n").alias("plays"), (F.sum("_wins") / F.sum("_n")).alias("win_rate")))


def season_counts(plays: DataFrame) -> DataFrame:
    """Rows per season."""
    return plays.groupBy("season").agg(F.count(F.lit(1)).alias("plays"))


def split_counts(split: DataFrame) -> DataFrame:
    """Training and test rows per season (season from the game id)."""
    return split.groupBy(season_of("game_id").alias("season")).agg(
        F.count(F.when(~F.col("is_test"), 1)).alias("train_rows"),
        F.count(F.when(F.col("is_test"), 1)).alias("test_rows"))


def label_mode_disagreement(plays: DataFrame) -> DataFrame:
    """Labelled plays per season, and how many the two label rules disagree on.

    The rules differ exactly when the away team has the ball and wins.
    """
    kept = plays.filter(all_present(LABEL_INPUTS))
    differ = (F.col("result") < 0) & ~possession_flag()
    return kept.groupBy("season").agg(F.count(F.lit(1)).alias("labelled"),
                                      F.count(F.when(differ, 1)).alias("differ"))


def feature_drop_report(plays: DataFrame) -> DataFrame:
    """Per season: all rows, rows dropped for missing inputs or bad clocks, rows kept."""
    reason = feature_drop_reason()
    return (plays.groupBy("season")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(reason == MISSING_INPUTS, 1)).alias("missing_inputs"),
                 F.count(F.when(reason == BAD_CLOCK, 1)).alias("bad_clock"))
            .withColumn("kept", F.col("rows") - F.col("missing_inputs") - F.col("bad_clock")))


def duplicate_play_keys(plays: DataFrame) -> DataFrame:
    """Play keys with more than one row, and how many distinct versions each has.

    Rows are compared on every column by a 256-bit digest, in which nulls equal
    nulls and NaN equals NaN, so only keys and digests are shuffled.
    """
    zero = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c) if t == "double"
            else F.col(c) for c, t in plays.dtypes]  # -0.0 equals 0.0
    row = F.sha2(F.to_json(F.struct(*zero), {"ignoreNullFields": "false"}), 256)
    return (plays.select(*KEY_COLUMNS, row.alias("_row")).groupBy(*KEY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_row").alias("versions"))
            .filter(F.col("rows") > 1))


def calibration_by_decile(scored: DataFrame, prob: str = "win_prob") -> DataFrame:
    """Mean probability and win rate of the rows in each of ten probability bands.

    Band b holds probabilities from (b - 1) / 10 up to but not including
    b / 10, and band 10 also 1. Every band appears; an empty one has 0 plays
    and null figures. ``gap`` is how far the predictions exceed the results.
    """
    band = F.least(F.lit(10), F.floor(F.col(prob) * 10) + 1).cast("int")
    rates = scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("plays"), F.avg(prob).alias("mean_prob"), F.avg("win").alias("win_rate"))
    bands = scored.sparkSession.range(1, 11).select(F.col("id").cast("int").alias("band"))
    return bands.join(rates, "band", "left").select(
        "band", F.coalesce("plays", F.lit(0)).alias("plays"), "mean_prob", "win_rate",
        (F.col("mean_prob") - F.col("win_rate")).alias("gap"))

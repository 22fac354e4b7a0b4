"""Expected results of the queries, stated as SQL (DuckDB dialect).

Each constant is a complete query over views named after the tables
(``plays``, ``legacy_plays``, ``model_runs``). The tests run them in DuckDB
and compare with the Spark queries of :mod:`winprob.plans.queries`.
"""

from winprob.schemas import FEATURE_COLUMNS


def feature_rows_cte(source: str, name: str = "features", extra: list[str] | None = None) -> str:
    """CTEs ``{name}_inputs`` and ``{name}``: feature rows of a play-shaped table.

    Rows need all 14 inputs present (not NaN) and a readable MM:SS clock;
    ``extra`` columns of the source are carried first.
    """
    carry = "".join(f"{c}, " for c in (extra or []))
    return rf"""
{name}_inputs AS (
  SELECT {carry}game_id, play_id, qtr, "time", total_home_score, total_away_score, home_team,
         posteam, down, ydstogo, yardline_100, posteam_timeouts_remaining,
         defteam_timeouts_remaining, location,
         coalesce(posteam = home_team, false) AS is_home,
         CASE WHEN len(string_split("time", ':')) = 2 THEN
           TRY_CAST(regexp_extract(string_split("time", ':')[1], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) * 60
           + TRY_CAST(regexp_extract(string_split("time", ':')[2], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
         END AS time_seconds
  FROM {source}
  WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND qtr IS NOT NULL AND "time" IS NOT NULL
    AND total_home_score IS NOT NULL AND NOT isnan(total_home_score)
    AND total_away_score IS NOT NULL AND NOT isnan(total_away_score)
    AND home_team IS NOT NULL AND posteam IS NOT NULL AND down IS NOT NULL
    AND ydstogo IS NOT NULL AND NOT isnan(ydstogo)
    AND yardline_100 IS NOT NULL AND NOT isnan(yardline_100)
    AND posteam_timeouts_remaining IS NOT NULL AND defteam_timeouts_remaining IS NOT NULL
    AND location IS NOT NULL
),
{name} AS (
  SELECT {carry}game_id, play_id, qtr,
         CASE WHEN is_home THEN total_home_score ELSE total_away_score END AS posteam_score,
         CASE WHEN is_home THEN total_away_score ELSE total_home_score END AS defteam_score,
         (CASE WHEN is_home THEN total_home_score ELSE total_away_score END)
           - (CASE WHEN is_home THEN total_away_score ELSE total_home_score END) AS score_diff,
         down, ydstogo, yardline_100, posteam_timeouts_remaining, defteam_timeouts_remaining,
         time_seconds,
         CAST(greatest(4 - qtr, 0) * 900 + time_seconds AS INTEGER) AS time_seconds_total,
         is_home AS posteam_is_home, location
  FROM {name}_inputs
  WHERE time_seconds IS NOT NULL
)"""


# Feature rows of the plays table.
FEATURES_CTE = feature_rows_cte("plays")

_LABEL_FILTER = """
  WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND posteam IS NOT NULL
    AND home_team IS NOT NULL AND result IS NOT NULL AND NOT isnan(result)"""

# Home-ball labels: 1 only when the home team has the ball and wins.
LABELS_CTE = f"""
labels AS (
  SELECT game_id, play_id,
         CASE WHEN result > 0 AND posteam = home_team THEN 1.0::DOUBLE
              WHEN result = 0 THEN 0.5::DOUBLE ELSE 0.0::DOUBLE END AS win
  FROM plays {_LABEL_FILTER}
)"""

# Possession-rule labels: 1 when the team with the ball goes on to win.
POSSESSION_LABELS_CTE = f"""
possession_labels AS (
  SELECT game_id, play_id,
         CASE WHEN (result > 0 AND posteam = home_team) OR (result < 0 AND posteam <> home_team)
              THEN 1.0::DOUBLE
              WHEN result = 0 THEN 0.5::DOUBLE ELSE 0.0::DOUBLE END AS win
  FROM plays {_LABEL_FILTER}
)"""

TRAINING_SET_CTE = f"""{FEATURES_CTE},{LABELS_CTE},
training_set AS (
  SELECT f.*, l.win FROM features f JOIN labels l USING (game_id, play_id)
)"""

_TEST_HASH = ("CAST('0x' || substr(md5('42:' || game_id || ':' || CAST(play_id AS VARCHAR)), 1, 8)"
              " AS BIGINT)")
_GAME_HASH = "CAST('0x' || substr(md5('42:' || game_id), 1, 8) AS BIGINT)"

SPLIT_CTE = f"""{TRAINING_SET_CTE},
split AS (
  SELECT *, {_TEST_HASH} < 0.2 * 4294967296 AS is_test FROM training_set
)"""

_FIXED_PROB = "greatest(1.0, least(63.0, 32.0 + score_diff)) / 64.0"

SCORED_CTE = f"""{TRAINING_SET_CTE},
scored AS (SELECT *, {_FIXED_PROB} AS win_prob FROM training_set)"""

TEST_FRAME_CTE = f"""{SPLIT_CTE},
test_frame AS (
  SELECT game_id, play_id, posteam_is_home, time_seconds_total, win,
         {_FIXED_PROB} AS win_prob,
         CASE WHEN posteam_is_home THEN {_FIXED_PROB} ELSE 1 - {_FIXED_PROB} END AS home_win_prob,
         CAST(({_FIXED_PROB} >= 0.5) = (win >= 0.5) AS INTEGER) AS correct
  FROM split WHERE is_test
)"""


def _metrics_select(source: str, group: str = "") -> str:
    """Metrics over `source` (columns win, win_prob), optionally grouped."""
    keys = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    part = f"PARTITION BY {group}" if group else ""
    join = f"USING ({group})" if group else "ON true"
    return f"""
base AS (
  SELECT {keys}count(*) AS n,
         sum(pow(win - win_prob, 2)) AS sse,
         var_pop(win) * count(*) AS sst,
         avg(pow(win - win_prob, 2)) AS mse,
         -avg(win * ln(win_prob + 1e-15) + (1 - win) * ln(1 - win_prob + 1e-15)) AS log_loss,
         avg(CAST((win_prob >= 0.5) = (win >= 0.5) AS DOUBLE)) AS accuracy
  FROM {source} {by}
),
cnt AS (
  SELECT {keys}win_prob AS p, count(*) FILTER (WHERE win = 1) AS pos,
         count(*) FILTER (WHERE win = 0) AS neg
  FROM {source} WHERE win <> 0.5 GROUP BY {keys}win_prob
),
ranked AS (
  SELECT *, coalesce(sum(pos) OVER ({part} ORDER BY p DESC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above
  FROM cnt
),
auc AS (
  SELECT {keys}CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN CAST(sum(neg * (pos_above + 0.5 * pos)) AS DOUBLE) / (sum(pos) * sum(neg))
         END AS auc
  FROM ranked {by}
)
SELECT {keys}n,
       CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2,
       mse, log_loss, auc.auc, accuracy
FROM base LEFT JOIN auc {join}"""


FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"

LABELS_SQL = f"WITH {LABELS_CTE} SELECT * FROM labels"

POSSESSION_LABELS_SQL = f"WITH {POSSESSION_LABELS_CTE} SELECT * FROM possession_labels"

TRAINING_SET_SQL = f"WITH {TRAINING_SET_CTE} SELECT * FROM training_set"

TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT * FROM split"

TRAIN_TEST_SPLIT_BY_GAME_SQL = f"""WITH {TRAINING_SET_CTE}
SELECT *, {_GAME_HASH} < 0.2 * 4294967296 AS is_test FROM training_set"""

SPLIT_COUNTS_SQL = f"""WITH {SPLIT_CTE}
SELECT CAST(substr(game_id, 1, 4) AS INTEGER) AS season,
       count(*) FILTER (WHERE NOT is_test) AS train_rows,
       count(*) FILTER (WHERE is_test) AS test_rows
FROM split GROUP BY 1"""

EVALUATION_METRICS_SQL = f"WITH {SCORED_CTE}, {_metrics_select('scored')}"

METRICS_BY_SEASON_SQL = f"""WITH {SCORED_CTE},
seasoned AS (SELECT *, CAST(substr(game_id, 1, 4) AS INTEGER) AS season FROM scored),
{_metrics_select('seasoned', 'season')}"""

HOLDOUT_METRICS_SQL = f"""WITH {SPLIT_CTE},
test AS (SELECT win, {_FIXED_PROB} AS win_prob FROM split WHERE is_test)
SELECT count(*) AS n,
       CASE WHEN var_pop(win) * count(*) = 0
            THEN CASE WHEN sum(pow(win - win_prob, 2)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(pow(win - win_prob, 2)) / (var_pop(win) * count(*)) END AS r2,
       avg(pow(win - win_prob, 2)) AS mse
FROM test"""

PREDICTION_FRAME_SQL = f"WITH {TEST_FRAME_CTE} SELECT * FROM test_frame"

TIME_BUCKETS_SQL = f"""WITH {FEATURES_CTE},
rng AS (SELECT min(time_seconds_total) AS lo, max(time_seconds_total) AS hi FROM features),
b AS (
  SELECT game_id, play_id, time_seconds_total, lo, hi,
         CAST(CASE WHEN hi = lo THEN 1
              ELSE greatest(1, ceil(20 * (time_seconds_total - lo) / CAST(hi - lo AS DOUBLE))) END
              AS INTEGER) AS time_bucket
  FROM features, rng
)
SELECT game_id, play_id, time_seconds_total, time_bucket,
       lo + (time_bucket - 1) * CAST(hi - lo AS DOUBLE) / 20 AS bucket_lo,
       lo + time_bucket * CAST(hi - lo AS DOUBLE) / 20 AS bucket_hi
FROM b"""

ACCURACY_BY_TIME_SQL = f"""WITH {TEST_FRAME_CTE},
rng AS (SELECT min(time_seconds_total) AS lo, max(time_seconds_total) AS hi FROM test_frame),
b AS (
  SELECT CAST(CASE WHEN hi = lo THEN 1
              ELSE greatest(1, ceil(20 * (time_seconds_total - lo) / CAST(hi - lo AS DOUBLE))) END
              AS INTEGER) AS time_bucket, correct
  FROM test_frame, rng
),
stats AS (SELECT time_bucket, count(*) AS plays, avg(correct) AS accuracy FROM b GROUP BY 1),
bins AS (SELECT CAST(i AS INTEGER) AS time_bucket FROM range(1, 21) t(i))
SELECT bins.time_bucket,
       lo + (bins.time_bucket - 1) * CAST(hi - lo AS DOUBLE) / 20 AS bucket_lo,
       lo + bins.time_bucket * CAST(hi - lo AS DOUBLE) / 20 AS bucket_hi,
       coalesce(plays, 0) AS plays, accuracy
FROM bins LEFT JOIN stats USING (time_bucket), rng
ORDER BY bins.time_bucket"""

_TIMELINE_SELECT = """
SELECT game_id, play_id,
       rank() OVER (PARTITION BY game_id ORDER BY time_seconds_total DESC, play_id) AS step,
       qtr, time_seconds_total, score_diff, win, win_prob,
       CASE WHEN posteam_is_home THEN win_prob ELSE 1 - win_prob END AS home_win_prob
FROM scored"""

GAME_TIMELINE_SQL = (f"WITH {SCORED_CTE} {_TIMELINE_SELECT} WHERE game_id = '2021_00_MRD_SLT'")

ALL_GAME_TIMELINES_SQL = f"WITH {SCORED_CTE} {_TIMELINE_SELECT}"

TEAM_GAMES_SQL = """
SELECT game_id, CAST(row_number() OVER (ORDER BY game_id) AS INTEGER) AS pos
FROM (SELECT DISTINCT game_id FROM plays WHERE contains(game_id, 'KST'))"""

WIN_RATE_BY_QUARTER_AND_LEAD_SQL = f"""WITH {FEATURES_CTE},{POSSESSION_LABELS_CTE}
SELECT qtr, CAST(sign(score_diff) AS INTEGER) AS lead, count(*) AS plays, avg(win) AS win_rate
FROM features JOIN possession_labels USING (game_id, play_id)
GROUP BY 1, 2"""

LABEL_MODE_DISAGREEMENT_SQL = f"""
SELECT season, count(*) AS labelled,
       count(*) FILTER (WHERE result < 0 AND posteam <> home_team) AS differ
FROM plays {_LABEL_FILTER}
GROUP BY season"""

FEATURE_DROP_REPORT_SQL = rf"""WITH {FEATURES_CTE},
flags AS (
  SELECT season,
         NOT (game_id IS NOT NULL AND play_id IS NOT NULL AND qtr IS NOT NULL AND "time" IS NOT NULL
    AND total_home_score IS NOT NULL AND NOT isnan(total_home_score)
    AND total_away_score IS NOT NULL AND NOT isnan(total_away_score)
    AND home_team IS NOT NULL AND posteam IS NOT NULL AND down IS NOT NULL
    AND ydstogo IS NOT NULL AND NOT isnan(ydstogo)
    AND yardline_100 IS NOT NULL AND NOT isnan(yardline_100)
    AND posteam_timeouts_remaining IS NOT NULL AND defteam_timeouts_remaining IS NOT NULL
    AND location IS NOT NULL) AS missing,
         CASE WHEN len(string_split("time", ':')) = 2 THEN
           TRY_CAST(regexp_extract(string_split("time", ':')[1], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) * 60
           + TRY_CAST(regexp_extract(string_split("time", ':')[2], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
         END IS NULL AS bad_clock
  FROM plays
)
SELECT season, count(*) AS rows,
       count(*) FILTER (WHERE missing) AS missing_inputs,
       count(*) FILTER (WHERE NOT missing AND bad_clock) AS bad_clock,
       count(*) - count(*) FILTER (WHERE missing) - count(*) FILTER (WHERE NOT missing AND bad_clock)
         AS kept
FROM flags GROUP BY season"""

DUPLICATE_PLAY_KEYS_SQL = """
SELECT game_id, play_id, count(*) AS rows, count(DISTINCT p) AS versions
FROM (SELECT game_id, play_id, CAST(plays AS VARCHAR) AS p FROM plays)
GROUP BY game_id, play_id HAVING count(*) > 1"""

UNION_SEASONS_SQL = """
SELECT game_id, CAST(play_id AS DOUBLE) AS play_id, season, week, game_date, home_team,
       away_team, posteam, defteam, CAST(qtr AS DOUBLE) AS qtr, CAST(drive AS DOUBLE) AS drive,
       "time", CAST(down AS DOUBLE) AS down, ydstogo, yardline_100, total_home_score,
       total_away_score, CAST(posteam_timeouts_remaining AS DOUBLE) AS posteam_timeouts_remaining,
       CAST(defteam_timeouts_remaining AS DOUBLE) AS defteam_timeouts_remaining, location,
       play_type, yards_gained, "desc", weather, result
FROM plays
UNION ALL
SELECT game_id, play_id, season, week, game_date, home_team, away_team, posteam, defteam, qtr,
       drive, "time", down, ydstogo, yardline_100, total_home_score, total_away_score,
       posteam_timeouts_remaining, defteam_timeouts_remaining, location, play_type,
       NULL::DOUBLE AS yards_gained, "desc", NULL::VARCHAR AS weather, result
FROM legacy_plays"""

SEASON_COUNTS_SQL = """
SELECT season, count(*) AS plays
FROM (SELECT season FROM plays UNION ALL SELECT season FROM legacy_plays)
GROUP BY season"""

SCORE_PLAYS_SQL = f"WITH {FEATURES_CTE} SELECT *, {_FIXED_PROB} AS win_prob FROM features"

SAVE_HOLDOUT_SQL = f"""WITH {SPLIT_CTE}
SELECT 'holdout' AS run_id, * EXCLUDE (is_test) FROM split WHERE is_test"""

BEST_RUN_SQL = """
SELECT run_id, finished_at, metric_value, model_path
FROM (SELECT run_id, finished_at, model_path,
             CASE WHEN isnan(metrics['r2']) THEN NULL ELSE metrics['r2'] END AS metric_value
      FROM model_runs WHERE experiment = 'wp_forest')
ORDER BY metric_value DESC NULLS LAST, finished_at DESC NULLS LAST, run_id
LIMIT 1"""

# Query name -> SQL stating its expected result.
ORACLES = {
    "features_job": FEATURES_SQL,
    "labels_job": LABELS_SQL,
    "possession_labels": POSSESSION_LABELS_SQL,
    "training_set": TRAINING_SET_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "train_test_split_by_game": TRAIN_TEST_SPLIT_BY_GAME_SQL,
    "split_counts": SPLIT_COUNTS_SQL,
    "prediction_frame": PREDICTION_FRAME_SQL,
    "time_buckets": TIME_BUCKETS_SQL,
    "accuracy_by_time": ACCURACY_BY_TIME_SQL,
    "game_timeline": GAME_TIMELINE_SQL,
    "all_game_timelines": ALL_GAME_TIMELINES_SQL,
    "team_games": TEAM_GAMES_SQL,
    "win_rate_by_quarter_and_lead": WIN_RATE_BY_QUARTER_AND_LEAD_SQL,
    "label_mode_disagreement": LABEL_MODE_DISAGREEMENT_SQL,
    "feature_drop_report": FEATURE_DROP_REPORT_SQL,
    "duplicate_play_keys": DUPLICATE_PLAY_KEYS_SQL,
    "union_seasons": UNION_SEASONS_SQL,
    "season_counts": SEASON_COUNTS_SQL,
    "score_plays": SCORE_PLAYS_SQL,
    "save_holdout": SAVE_HOLDOUT_SQL,
}


def _json_field(name: str, kind: str) -> str:
    """One play field from the message JSON under the decoding rules."""
    path = f"'$.{name}'"
    t = f"json_type(v, {path})"
    if kind == "text":
        return (f"CASE WHEN {t} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
                f"THEN json_extract_string(v, {path}) END AS {name}")
    if kind == "int":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract_string(v, {path}) AS INTEGER) END AS {name}")
    if kind == "long":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract_string(v, {path}) AS BIGINT) END AS {name}")
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string(v, {path}) AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND json_extract_string(v, {path}) IN ('NaN', '+NaN', '-NaN') "
            f"THEN CAST('NaN' AS DOUBLE) END AS {name}")


_MESSAGE_FIELDS = [("game_id", "text"), ("play_id", "long"), ("qtr", "int"), ("time", "text"),
                   ("total_home_score", "double"), ("total_away_score", "double"),
                   ("home_team", "text"), ("posteam", "text"), ("down", "int"),
                   ("ydstogo", "double"), ("yardline_100", "double"),
                   ("posteam_timeouts_remaining", "int"), ("defteam_timeouts_remaining", "int"),
                   ("location", "text")]

# Decoded play messages: typed fields, null for absent or wrongly typed values.
DECODED_CTE = f"""
texts AS (
  SELECT "partition", "offset", "timestamp", decode("key") AS kafka_key,
         decode("value") AS t, coalesce(json_valid(decode("value")), false) AS ok
  FROM play_messages
),
raw AS (
  SELECT "partition", "offset", "timestamp", kafka_key,
         CASE WHEN ok THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS v,
         CASE WHEN ok THEN json_type(t) = 'OBJECT' ELSE false END AS decodable
  FROM texts
),
decoded AS (
  SELECT "partition", "offset", "timestamp", kafka_key,
         {", ".join(_json_field(n, k) for n, k in _MESSAGE_FIELDS)}, decodable
  FROM raw
)"""

DECODE_MESSAGES_SQL = f"""WITH {DECODED_CTE}
SELECT * EXCLUDE (decodable) FROM decoded"""

MESSAGE_SKIP_REPORT_SQL = rf"""WITH {DECODED_CTE},
flags AS (
  SELECT "partition", decodable,
         decodable AND NOT (game_id IS NOT NULL AND play_id IS NOT NULL AND qtr IS NOT NULL
           AND "time" IS NOT NULL
           AND total_home_score IS NOT NULL AND NOT isnan(total_home_score)
           AND total_away_score IS NOT NULL AND NOT isnan(total_away_score)
           AND home_team IS NOT NULL AND posteam IS NOT NULL AND down IS NOT NULL
           AND ydstogo IS NOT NULL AND NOT isnan(ydstogo)
           AND yardline_100 IS NOT NULL AND NOT isnan(yardline_100)
           AND posteam_timeouts_remaining IS NOT NULL AND defteam_timeouts_remaining IS NOT NULL
           AND location IS NOT NULL
           AND CASE WHEN len(string_split("time", ':')) = 2 THEN
             TRY_CAST(regexp_extract(string_split("time", ':')[1], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) * 60
             + TRY_CAST(regexp_extract(string_split("time", ':')[2], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
             END IS NOT NULL) AS incomplete
  FROM decoded
)
SELECT "partition", count(*) AS records,
       count(*) FILTER (WHERE NOT decodable) AS undecodable,
       count(*) FILTER (WHERE incomplete) AS incomplete,
       count(*) - count(*) FILTER (WHERE NOT decodable) - count(*) FILTER (WHERE incomplete)
         AS scored
FROM flags GROUP BY "partition"
"""

ORACLES["decode_messages"] = DECODE_MESSAGES_SQL
ORACLES["message_skip_report"] = MESSAGE_SKIP_REPORT_SQL

_STAND_IN = "greatest(1.0, least(63.0, 32.0 + score_diff)) / 64.0"

# The message-scoring stream's final output: decodable, complete records, scored.
SCORE_PLAY_STREAM_SQL = f"""WITH {DECODED_CTE},
{feature_rows_cte('decoded', 'msg_features')}
SELECT *, {_STAND_IN} AS win_prob FROM msg_features"""

# The de-duplicating stream's final output: earliest complete record per play.
FIRST_SEEN_MESSAGES_SQL = f"""WITH {DECODED_CTE},
{feature_rows_cte('decoded', 'msg_features', ['"partition"', '"offset"', '"timestamp"'])}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, play_id
                               ORDER BY "timestamp", "partition", "offset") AS rn
  FROM msg_features) WHERE rn = 1"""

ORACLES["score_play_stream"] = SCORE_PLAY_STREAM_SQL
ORACLES["first_seen_messages"] = FIRST_SEEN_MESSAGES_SQL

# Model input vectors: 11 numbers, then one slot per category seen in training rows.
ENCODE_FEATURES_SQL = f"""WITH {SPLIT_CTE},
cats AS (
  SELECT list_sort(list(DISTINCT posteam_is_home)) AS homes,
         list_sort(list(DISTINCT location)) AS places
  FROM split WHERE NOT is_test
)
SELECT game_id, play_id, is_test, win,
       list_concat(
         [CAST(qtr AS DOUBLE), posteam_score, defteam_score, score_diff, CAST(down AS DOUBLE),
          ydstogo, yardline_100, CAST(posteam_timeouts_remaining AS DOUBLE),
          CAST(defteam_timeouts_remaining AS DOUBLE), CAST(time_seconds AS DOUBLE),
          CAST(time_seconds_total AS DOUBLE)],
         list_transform(homes, lambda c: CASE WHEN c = posteam_is_home THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
         list_transform(places, lambda c: CASE WHEN c = location THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END))
         AS features
FROM split, cats"""

ORACLES["encode_features"] = ENCODE_FEATURES_SQL

# Change of the home team's win probability from each play to the next, in game order.
WIN_PROBABILITY_ADDED_SQL = f"""WITH {FEATURES_CTE},
one AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, play_id ORDER BY {', '.join(FEATURE_COLUMNS)}) AS rn
  FROM features
),
steps AS (
  SELECT game_id, play_id,
         row_number() OVER (PARTITION BY game_id ORDER BY qtr, time_seconds DESC, play_id) AS step,
         qtr, time_seconds,
         CASE WHEN posteam_is_home THEN {_STAND_IN} ELSE 1 - {_STAND_IN} END AS home_win_prob
  FROM one WHERE rn = 1
)
SELECT *, lead(home_win_prob) OVER (PARTITION BY game_id ORDER BY step) - home_win_prob AS home_wpa
FROM steps"""

# Run, pass and big-play rates over the ten plays of the same team before each play.
TENDENCY_FEATURES_SQL = """WITH one AS (
  SELECT game_id, play_id, posteam, play_type, yards_gained,
         row_number() OVER (PARTITION BY game_id, play_id
                            ORDER BY posteam, play_type NULLS FIRST, yards_gained NULLS FIRST) AS rn
  FROM plays WHERE posteam IS NOT NULL
)
SELECT game_id, play_id, posteam, CAST(count(*) OVER earlier AS INTEGER) AS window_plays,
       avg(CASE WHEN play_type = 'run' THEN 1.0 ELSE 0.0 END) OVER earlier AS run_rate,
       avg(CASE WHEN play_type = 'pass' THEN 1.0 ELSE 0.0 END) OVER earlier AS pass_rate,
       avg(CASE WHEN yards_gained >= 20 AND NOT isnan(yards_gained) THEN 1.0 ELSE 0.0 END)
         OVER earlier AS explosive_rate
FROM one WHERE rn = 1
WINDOW earlier AS (PARTITION BY game_id, posteam ORDER BY play_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""

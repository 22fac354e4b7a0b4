"""Explicit schemas and column lists shared by batch jobs, streams and models."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Historical plays, one row per play (seasons 2006 onwards).
PLAY_SCHEMA = _struct(
    ("game_id", S), ("play_id", L), ("season", I), ("week", I), ("game_date", S),
    ("home_team", S), ("away_team", S), ("posteam", S), ("defteam", S),
    ("qtr", I), ("drive", I), ("time", S), ("down", I), ("ydstogo", D),
    ("yardline_100", D), ("total_home_score", D), ("total_away_score", D),
    ("posteam_timeouts_remaining", I), ("defteam_timeouts_remaining", I),
    ("location", S), ("play_type", S), ("yards_gained", D), ("desc", S),
    ("weather", S), ("result", D),
)

# Older seasons store integer counts as doubles and lack two columns.
LEGACY_PLAY_SCHEMA = _struct(
    ("game_id", S), ("play_id", D), ("season", I), ("week", I), ("game_date", S),
    ("home_team", S), ("away_team", S), ("posteam", S), ("defteam", S),
    ("qtr", D), ("drive", D), ("time", S), ("down", D), ("ydstogo", D),
    ("yardline_100", D), ("total_home_score", D), ("total_away_score", D),
    ("posteam_timeouts_remaining", D), ("defteam_timeouts_remaining", D),
    ("location", S), ("play_type", S), ("desc", S), ("result", D),
)

# Columns whose type differs between the two play tables; stacked as double.
DRIFTING_COLUMNS = ["play_id", "qtr", "drive", "down",
                    "posteam_timeouts_remaining", "defteam_timeouts_remaining"]

# The 14 play fields that feature building reads, in wire order.
FEATURE_INPUTS = [
    "game_id", "play_id", "qtr", "time", "total_home_score", "total_away_score",
    "home_team", "posteam", "down", "ydstogo", "yardline_100",
    "posteam_timeouts_remaining", "defteam_timeouts_remaining", "location",
]
FEATURE_INPUT_TYPES = {
    "game_id": S, "play_id": L, "qtr": I, "time": S, "total_home_score": D,
    "total_away_score": D, "home_team": S, "posteam": S, "down": I, "ydstogo": D,
    "yardline_100": D, "posteam_timeouts_remaining": I,
    "defteam_timeouts_remaining": I, "location": S,
}

# Types of every play input that completeness checks look at.
INPUT_TYPES = {**FEATURE_INPUT_TYPES, "result": D}

# Label building needs these five inputs.
LABEL_INPUTS = ["game_id", "play_id", "posteam", "home_team", "result"]

KEY_COLUMNS = ["game_id", "play_id"]

# Numeric model inputs in model order, then the two categorical inputs.
NUMERIC_FEATURES = [
    "qtr", "posteam_score", "defteam_score", "score_diff", "down", "ydstogo",
    "yardline_100", "posteam_timeouts_remaining", "defteam_timeouts_remaining",
    "time_seconds", "time_seconds_total",
]
CATEGORICAL_FEATURES = ["posteam_is_home", "location"]
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Output of feature building: the play key, then the 13 model inputs.
FEATURE_COLUMNS = [
    "game_id", "play_id", "qtr", "posteam_score", "defteam_score", "score_diff",
    "down", "ydstogo", "yardline_100", "posteam_timeouts_remaining",
    "defteam_timeouts_remaining", "time_seconds", "time_seconds_total",
    "posteam_is_home", "location",
]

FEATURES_SCHEMA = _struct(
    ("game_id", S), ("play_id", L), ("qtr", I), ("posteam_score", D), ("defteam_score", D),
    ("score_diff", D), ("down", I), ("ydstogo", D), ("yardline_100", D),
    ("posteam_timeouts_remaining", I), ("defteam_timeouts_remaining", I),
    ("time_seconds", I), ("time_seconds_total", I), ("posteam_is_home", B), ("location", S),
)

# A landed live play topic, in the Kafka record shape.
MESSAGE_SCHEMA = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
    ("partition", I), ("offset", L), ("timestamp", T.TimestampType()),
    ("timestampType", I),
)

# JSON body of one play message: the 14 feature inputs.
MESSAGE_VALUE_SCHEMA = _struct(*[(c, FEATURE_INPUT_TYPES[c]) for c in FEATURE_INPUTS])
# The same, with a slot for text the JSON reader could not read fully.
MESSAGE_PARSE_SCHEMA = _struct(*[(c, FEATURE_INPUT_TYPES[c]) for c in FEATURE_INPUTS],
                               ("_corrupt_record", S))

# Landed live-feed documents, one per game per poll.
SNAPSHOT_SCHEMA = _struct(
    ("game_id", S), ("snapshot_id", L), ("polled_at", T.TimestampType()), ("payload", S),
)

# The parts of a feed document that normalisation reads. Integers are read
# as 64-bit so that one oversized number cannot void the whole document.
_FEED_PLAY = _struct(
    ("id", S), ("sequenceNumber", S),
    ("period", _struct(("number", L))),
    ("clock", _struct(("displayValue", S))),
    ("homeScore", D), ("awayScore", D),
    ("start", _struct(("team", _struct(("id", S))), ("down", L),
                      ("distance", D), ("yardLine", D))),
    ("text", S), ("description", S), ("shortDescription", S),
)
_FEED_DRIVE = _struct(("plays", T.ArrayType(_FEED_PLAY)))
_FEED_COMPETITOR = _struct(("homeAway", S), ("team", _struct(("id", S), ("abbreviation", S))))
FEED_PAYLOAD_SCHEMA = _struct(
    ("gamepackageJSON", _struct(
        ("header", _struct(("competitions", T.ArrayType(
            _struct(("competitors", T.ArrayType(_FEED_COMPETITOR))))))),
        ("drives", _struct(("all", T.ArrayType(_FEED_DRIVE)),
                           ("previous", T.ArrayType(_FEED_DRIVE)))),
    )),
    ("_corrupt_record", S),
)

# Training-run log: one row per recorded run.
RUNS_SCHEMA = _struct(
    ("experiment", S), ("run_id", S), ("finished_at", T.TimestampType()),
    ("params", T.MapType(S, S)), ("metrics", T.MapType(S, D)), ("model_path", S),
)

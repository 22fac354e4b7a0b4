"""Column expressions for play features, labels and predictions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from winprob.schemas import INPUT_TYPES

# One part of a clock string: an integer with optional sign and surrounding
# white space (Unicode white space included).
_CLOCK_PART = r"(?U)^\s*([+-]?[0-9]+)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_seconds(time: str | Column) -> Column:
    """Seconds left in the period from an ``MM:SS`` clock.

    The clock must split on ':' into exactly two integer parts; there is no
    range check, so ``00:60`` is 60. Anything else gives null.
    """
    parts = F.split(_col(time), ":", -1)
    minutes = F.regexp_extract(F.get(parts, 0), _CLOCK_PART, 1).try_cast("int")
    seconds = F.regexp_extract(F.get(parts, 1), _CLOCK_PART, 1).try_cast("int")
    total = F.try_add(F.try_multiply(minutes, F.lit(60)), seconds)
    return F.when(F.size(parts) == 2, total).cast("int")


def game_seconds(qtr: str | Column, time_seconds: str | Column) -> Column:
    """Seconds left in regulation: full quarters still to play plus the clock.

    Overtime counts no full quarters, so it shares values with the fourth.
    """
    return (F.greatest(F.lit(4) - _col(qtr), F.lit(0)) * 900 + _col(time_seconds)).cast("int")


def possession_flag(posteam: str | Column = "posteam",
                    home_team: str | Column = "home_team") -> Column:
    """True when the home team has the ball (case-sensitive; false if unknown)."""
    return F.coalesce(_col(posteam) == _col(home_team), F.lit(False))


def win_label(result: str | Column, is_home: str | Column, mode: str = "home_ball") -> Column:
    """Win label from the final home margin.

    ``home_ball``: 1 if the home team has the ball and wins, 0.5 for a tie,
    otherwise 0 (so an away team that has the ball and wins is labelled 0).
    ``possession``: 1 if the team with the ball goes on to win, 0.5 for a
    tie, otherwise 0.
    """
    r, home = _col(result), _col(is_home)
    if mode == "home_ball":
        win = (r > 0) & home
    elif mode == "possession":
        win = ((r > 0) & home) | ((r < 0) & ~home)
    else:
        raise ValueError(f"unknown label mode {mode!r}")
    return F.when(win, F.lit(1.0)).when(r == 0, F.lit(0.5)).otherwise(F.lit(0.0))


def fixed_win_prob(score_diff: str | Column = "score_diff") -> Column:
    """Closed-form stand-in model: 32 + lead in 64ths, clamped to [1, 63].

    Gives exact binary fractions, 0.5 included, so metrics over it can be
    compared exactly; used where a query must not depend on a fitted model.
    """
    return F.greatest(F.lit(1.0), F.least(F.lit(63.0), F.lit(32.0) + _col(score_diff))) / 64.0


def home_win_probability(prob: str | Column, is_home: str | Column) -> Column:
    """Turn a probability for the team with the ball into one for the home team."""
    return F.when(_col(is_home), _col(prob)).otherwise(F.lit(1.0) - _col(prob))


def prediction_correct(prob: str | Column, label: str | Column) -> Column:
    """1 when prediction and label fall on the same side of 0.5 (0.5 is a win)."""
    return ((_col(prob) >= 0.5) == (_col(label) >= 0.5)).cast("int")


def is_missing(name: str, dtype=None) -> Column:
    """Null, or NaN for a double column."""
    dtype = dtype if dtype is not None else INPUT_TYPES.get(name)
    c = F.col(name)
    if dtype is not None and dtype.typeName() in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def all_present(names: list[str], types: dict | None = None) -> Column:
    """True when none of the columns is null or NaN.

    Written as ``isNotNull`` conjuncts so the null part reaches the Parquet
    reader as pushed filters.
    """
    types = types or INPUT_TYPES
    cond = F.lit(True)
    for n in names:
        dtype = types.get(n)
        c = F.col(n).isNotNull()
        if dtype is not None and dtype.typeName() in ("double", "float"):
            c = c & ~F.isnan(F.col(n))
        cond = cond & c
    return cond


def season_of(game_id: str | Column = "game_id") -> Column:
    """Season number from the first four characters of a game id."""
    return F.substring(_col(game_id), 1, 4).try_cast("int")


# ---------------------------------------------------------------- live feed text

# Called by the officials, so charged to nobody.
OFFICIAL_TIMEOUT_PATTERN = r"(?iU)^Official Timeout\b"
# Charged to the team whose code is group 1.
TEAM_TIMEOUT_PATTERN = r"(?iU)^Timeout\s+#\d+\s+by\s+([A-Z]{2,4})\b"


def play_description(text: str | Column, description: str | Column,
                     short_description: str | Column) -> Column:
    """First non-empty of the three text fields, else '', trimmed afterwards.

    Trimming comes last, so a blank ``text`` still wins over ``description``.
    """
    picked = F.coalesce(F.nullif(_col(text), F.lit("")),
                        F.nullif(_col(description), F.lit("")),
                        F.nullif(_col(short_description), F.lit("")),
                        F.lit(""))
    return F.regexp_replace(picked, r"(?U)^\s+|\s+$", "")


def is_team_timeout(description: str | Column) -> Column:
    """True for a timeout charged to a team; official timeouts are not."""
    d = _col(description)
    return F.coalesce(~d.rlike(OFFICIAL_TIMEOUT_PATTERN) & d.rlike(TEAM_TIMEOUT_PATTERN),
                      F.lit(False))


def timeout_team(description: str | Column) -> Column:
    """Upper-cased team code of a team-charged timeout, else null."""
    code = F.upper(F.regexp_extract(_col(description), TEAM_TIMEOUT_PATTERN, 1))
    return F.when(is_team_timeout(description), F.nullif(code, F.lit("")))


# ---------------------------------------------------------------- JSON text

CORRUPT_FIELD = "_corrupt_record"


def parse_json(text: str | Column, schema) -> Column:
    """``from_json`` that also keeps unreadable text in ``_corrupt_record``.

    ``schema`` must contain a string field of that name. Fields of the wrong
    type become null while the rest of the object is kept.
    """
    return F.from_json(_col(text), schema, {"columnNameOfCorruptRecord": CORRUPT_FIELD})


def is_json_object(parsed: str | Column, text: str | Column) -> Column:
    """Whether the text parsed into ``parsed`` is a JSON object at all.

    Only text the parser flagged and that opens like an object is checked a
    second time, so well-formed rows are read once.
    """
    doc = _col(parsed)
    flagged = doc[CORRUPT_FIELD]
    return (F.when(doc.isNull(), F.lit(False))
            .when(flagged.isNull(), F.lit(True))
            .when(F.ltrim(flagged, F.lit(" \t\r\n")).startswith("{"), F.json_object_keys(_col(text)).isNotNull())
            .otherwise(F.lit(False)))

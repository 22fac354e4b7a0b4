"""Expected results of the live-feed queries, stated as SQL (DuckDB dialect).

Views: ``feed_snapshots``. Each JSON field is read with the type the feed
schema gives it: text fields take strings and plain scalars, integer fields
only integral numbers, number fields any number; anything else is null.
"""

from winprob.plans.expected_sql import feature_rows_cte


def _text(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', "
            f"'BOOLEAN') THEN json_extract_string({doc}, '{path}') END")


def _long(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS BIGINT) END")


def _double(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string({doc}, '{path}') AS DOUBLE) END")


# White space as the trimming rule sees it: ASCII and Unicode spaces.
_WS = r"[\s\v\x{85}\p{Z}]"
OFFICIAL_TIMEOUT = r"(?i)^Official Timeout\b"
TEAM_TIMEOUT = r"(?i)^Timeout\s+#\d+\s+by\s+([A-Z]{2,4})\b"

# Distinct snapshots, the game package of those that parse, team metadata.
SNAPSHOT_META_CTE = f"""
snaps AS (
  SELECT snapshot_id, any_value(game_id) AS game_id, any_value(polled_at) AS polled_at,
         any_value(payload) AS payload
  FROM feed_snapshots GROUP BY snapshot_id
),
docs AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM snaps
),
pkg AS (
  SELECT snapshot_id, game_id, polled_at,
         coalesce(json_type(j) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.gamepackageJSON') = 'OBJECT'
              THEN json_extract(j, '$.gamepackageJSON') END AS gp
  FROM docs
),
comp AS (
  SELECT pkg.snapshot_id, c.i AS i,
         {_text('c.x', '$.homeAway')} AS side,
         {_text('c.x', '$.team.id')} AS tid,
         upper({_text('c.x', '$.team.abbreviation')}) AS code
  FROM pkg, unnest(CASE WHEN json_type(gp, '$.header.competitions[0].competitors') = 'ARRAY'
                        THEN json_extract(gp, '$.header.competitions[0].competitors[*]')
                        ELSE CAST([] AS JSON[]) END) WITH ORDINALITY AS c(x, i)
),
sides AS (
  SELECT snapshot_id,
         arg_max_null(tid, i) FILTER (WHERE side = 'home') AS home_id,
         arg_max_null(tid, i) FILTER (WHERE side = 'away') AS away_id
  FROM comp GROUP BY snapshot_id
),
abbr AS (
  SELECT snapshot_id, code, min(i) AS first_i, arg_max_null(tid, i) AS v
  FROM comp WHERE code IS NOT NULL AND length(code) > 0
  GROUP BY snapshot_id, code
),
meta AS (
  SELECT pkg.snapshot_id, pkg.game_id, pkg.polled_at, pkg.is_object, pkg.gp,
         s.home_id, s.away_id,
         coalesce((SELECT arg_max(a.code, a.first_i) FROM abbr a
                   WHERE a.snapshot_id = pkg.snapshot_id AND a.v = s.home_id), '') AS home_abbr,
         (SELECT arg_max(a.code, a.first_i) FROM abbr a
          WHERE a.snapshot_id = pkg.snapshot_id AND a.v = s.away_id) AS away_abbr,
         s.home_id IS NOT NULL AND s.away_id IS NOT NULL AS valid,
         CASE WHEN json_type(pkg.gp, '$.drives.all') = 'ARRAY' THEN json_extract(pkg.gp, '$.drives.all')
              WHEN json_type(pkg.gp, '$.drives.previous') = 'ARRAY'
              THEN json_extract(pkg.gp, '$.drives.previous') END AS drives
  FROM pkg LEFT JOIN sides s USING (snapshot_id)
),
checked AS (
  SELECT *, CASE WHEN gp IS NULL THEN 'bad_json'
                 WHEN NOT valid THEN 'no_teams'
                 WHEN drives IS NULL THEN 'no_drives' END AS reject_reason
  FROM meta
)"""

# Plays of accepted snapshots in play order, with timeout events and counters.
FEED_PLAYS_CTE = f"""{SNAPSHOT_META_CTE},
drv AS (
  SELECT c.snapshot_id, d.i AS di, d.x AS drive
  FROM checked c, unnest(json_extract(c.drives, '$[*]')) WITH ORDINALITY AS d(x, i)
  WHERE c.reject_reason IS NULL
),
raw_plays AS (
  SELECT drv.snapshot_id, drv.di, p.i AS pi, p.x AS play
  FROM drv, unnest(CASE WHEN json_type(drv.drive, '$.plays') = 'ARRAY'
                        THEN json_extract(drv.drive, '$.plays[*]')
                        ELSE CAST([] AS JSON[]) END) WITH ORDINALITY AS p(x, i)
),
ordered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY seq, di, pi) AS INTEGER)
              AS play_order
  FROM (SELECT *, coalesce(TRY_CAST({_text('play', '$.sequenceNumber')} AS DOUBLE), 0.0) AS seq
        FROM raw_plays)
),
flat AS (
  SELECT o.snapshot_id, c.game_id, o.play_order, {_text('o.play', '$.id')} AS play_id, o.seq,
         TRY_CAST({_long('o.play', '$.period.number')} AS INTEGER) AS period,
         regexp_replace(coalesce(nullif({_text('o.play', '$.text')}, ''),
                                 nullif({_text('o.play', '$.description')}, ''),
                                 nullif({_text('o.play', '$.shortDescription')}, ''), ''),
                        '^{_WS}+|{_WS}+$', '', 'g') AS description,
         {_text('o.play', '$.start.team.id')} AS team_id,
         o.play, c.home_id, c.away_id, c.home_abbr
  FROM ordered o JOIN checked c USING (snapshot_id)
),
events AS (
  SELECT f.*,
         coalesce(NOT regexp_matches(description, '{OFFICIAL_TIMEOUT}')
                  AND regexp_matches(description, '{TEAM_TIMEOUT}'), false) AS is_team_timeout,
         CASE WHEN NOT regexp_matches(description, '{OFFICIAL_TIMEOUT}')
                   AND regexp_matches(description, '{TEAM_TIMEOUT}')
              THEN upper(regexp_extract(description, '{TEAM_TIMEOUT}', 1)) END AS timeout_team
  FROM flat f
),
charged AS (
  SELECT e.*,
         CASE WHEN e.is_team_timeout THEN
           CASE WHEN a.code IS NOT NULL THEN a.v ELSE e.team_id END END AS charged_raw
  FROM events e LEFT JOIN abbr a ON a.snapshot_id = e.snapshot_id AND a.code = e.timeout_team
),
charged2 AS (
  SELECT * EXCLUDE (charged_raw),
         CASE WHEN charged_raw = home_id OR charged_raw = away_id THEN charged_raw END
           AS charged_team_id
  FROM charged
),
periods AS (
  SELECT *, coalesce(last_value(period IGNORE NULLS) OVER (
              PARTITION BY snapshot_id ORDER BY play_order
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS cur
  FROM charged2
),
resets AS (
  SELECT *, CAST(cur >= 3 AND coalesce(lag(cur) OVER (PARTITION BY snapshot_id
                                                      ORDER BY play_order), 1) < 3 AS INTEGER)
              AS reset
  FROM periods
),
segments AS (
  SELECT *, sum(reset) OVER (PARTITION BY snapshot_id ORDER BY play_order
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM resets
),
timeouts AS (
  SELECT *,
         CAST(greatest(0, 3 - coalesce(sum(CASE WHEN charged_team_id = home_id THEN 1 ELSE 0 END)
           OVER (PARTITION BY snapshot_id, seg ORDER BY play_order
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS INTEGER)
           AS home_timeouts_remaining,
         CAST(greatest(0, 3 - coalesce(sum(CASE WHEN charged_team_id = away_id THEN 1 ELSE 0 END)
           OVER (PARTITION BY snapshot_id, seg ORDER BY play_order
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS INTEGER)
           AS away_timeouts_remaining
  FROM segments
),
normalized AS (
  SELECT t.snapshot_id, t.game_id, t.play_order, t.play_id, t.period AS qtr,
         {_text('t.play', '$.clock.displayValue')} AS "time",
         {_double('t.play', '$.homeScore')} AS total_home_score,
         {_double('t.play', '$.awayScore')} AS total_away_score,
         t.home_abbr AS home_team,
         (SELECT arg_max(a.code, a.first_i) FROM abbr a
          WHERE a.snapshot_id = t.snapshot_id AND a.v = t.team_id) AS posteam,
         TRY_CAST({_long('t.play', '$.start.down')} AS INTEGER) AS down,
         {_double('t.play', '$.start.distance')} AS ydstogo,
         {_double('t.play', '$.start.yardLine')} AS yardline_100,
         CASE WHEN t.team_id = t.home_id THEN t.home_timeouts_remaining
              ELSE t.away_timeouts_remaining END AS posteam_timeouts_remaining,
         CASE WHEN t.team_id = t.home_id THEN t.away_timeouts_remaining
              ELSE t.home_timeouts_remaining END AS defteam_timeouts_remaining,
         CASE WHEN t.team_id = t.home_id THEN 'Home' ELSE 'Away' END AS location
  FROM timeouts t
)"""

FEED_TEAM_META_SQL = f"""WITH {SNAPSHOT_META_CTE}
SELECT snapshot_id, game_id, home_id, away_id, home_abbr, away_abbr, valid
FROM meta WHERE is_object"""

REJECT_BAD_SNAPSHOTS_SQL = f"""WITH {SNAPSHOT_META_CTE}
SELECT snapshot_id, game_id, polled_at, reject_reason FROM checked
WHERE reject_reason IS NOT NULL"""

FEED_PLAYS_FLAT_SQL = f"""WITH {FEED_PLAYS_CTE}
SELECT snapshot_id, game_id, play_order, play_id, seq, period, description, team_id FROM flat"""

TIMEOUT_EVENTS_SQL = f"""WITH {FEED_PLAYS_CTE}
SELECT snapshot_id, play_order, is_team_timeout, timeout_team, charged_team_id FROM charged2"""

TIMEOUTS_REMAINING_SQL = f"""WITH {FEED_PLAYS_CTE}
SELECT snapshot_id, play_order, home_timeouts_remaining, away_timeouts_remaining FROM timeouts"""

_NORMALIZED_COLUMNS = """snapshot_id, game_id, play_order, play_id, qtr, "time", total_home_score,
       total_away_score, home_team, posteam, down, ydstogo, yardline_100,
       posteam_timeouts_remaining, defteam_timeouts_remaining, location"""

NORMALIZE_FEED_SQL = f"""WITH {FEED_PLAYS_CTE}
SELECT {_NORMALIZED_COLUMNS} FROM normalized"""

# First complete version of each play: lowest snapshot, then play order.
FIRST_SEEN_CTE = f"""{FEED_PLAYS_CTE},
{feature_rows_cte('normalized', 'feed_features', ['snapshot_id', 'play_order'])},
first_seen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, play_id
                                 ORDER BY snapshot_id, play_order) AS rn
    FROM feed_features) WHERE rn = 1
)"""

FIRST_SEEN_FEED_PLAYS_SQL = f"WITH {FIRST_SEEN_CTE} SELECT * FROM first_seen"

POLL_SUMMARY_SQL = f"""WITH {FIRST_SEEN_CTE},
polls AS (SELECT game_id, snapshot_id FROM checked WHERE reject_reason IS NULL),
news AS (SELECT snapshot_id, count(*) AS n FROM first_seen GROUP BY snapshot_id),
skips AS (
  SELECT n.snapshot_id, count(*) AS s FROM normalized n
  LEFT JOIN feed_features f USING (snapshot_id, play_order)
  WHERE f.snapshot_id IS NULL GROUP BY n.snapshot_id
)
SELECT p.game_id, p.snapshot_id, coalesce(news.n, 0) AS new_plays, coalesce(skips.s, 0) AS skipped,
       CAST(sum(coalesce(news.n, 0)) OVER (PARTITION BY p.game_id ORDER BY p.snapshot_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS tracked
FROM polls p LEFT JOIN news USING (snapshot_id) LEFT JOIN skips USING (snapshot_id)"""

LATEST_PREDICTION_SQL = f"""WITH {FIRST_SEEN_CTE}
SELECT game_id, arg_max(play_id, (snapshot_id, play_order)) AS play_id,
       arg_max(qtr, (snapshot_id, play_order)) AS qtr,
       arg_max(time_seconds, (snapshot_id, play_order)) AS time_seconds,
       arg_max(greatest(1.0, least(63.0, 32.0 + score_diff)) / 64.0,
               (snapshot_id, play_order)) AS win_prob
FROM first_seen GROUP BY game_id"""

TIMEOUT_PREVIEW_SQL = f"""WITH {FEED_PLAYS_CTE},
latest AS (
  SELECT max(snapshot_id) AS snapshot_id FROM checked
  WHERE reject_reason IS NULL AND game_id = '401899999'
)
SELECT t.play_order, {_text('t.play', '$.sequenceNumber')} AS sequence_number,
       t.period AS qtr, {_text('t.play', '$.clock.displayValue')} AS "time",
       {_text('t.play', '$.text')} AS "text",
       t.home_timeouts_remaining, t.away_timeouts_remaining
FROM timeouts t JOIN latest USING (snapshot_id)
WHERE t.play_order <= 60"""

# Query name -> SQL stating its expected result.
FEED_ORACLES = {
    "latest_prediction": LATEST_PREDICTION_SQL,
}

# The feed-scoring stream's final output: first-seen plays, scored and stamped in UTC.
SCORE_FEED_STREAM_SQL = f"""WITH {FIRST_SEEN_CTE}
SELECT f.*, greatest(1.0, least(63.0, 32.0 + f.score_diff)) / 64.0 AS win_prob,
       strftime(timezone('UTC', s.polled_at), '%Y-%m-%d %H:%M:%S') AS prediction_timestamp
FROM first_seen f JOIN snaps s USING (snapshot_id)"""

FEED_ORACLES["score_feed_stream"] = SCORE_FEED_STREAM_SQL

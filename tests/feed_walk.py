"""A plain-Python walk over feed documents, used as the expected answer.

It follows the documented rules one snapshot at a time with ordinary loops,
independently of the Spark implementation, so the tests can compare every
row of the distributed result with it.
"""

from __future__ import annotations

import json
import re

OFFICIAL = re.compile(r"^Official Timeout\b", re.IGNORECASE)
TEAM = re.compile(r"^Timeout\s+#\d+\s+by\s+([A-Z]{2,4})\b", re.IGNORECASE)


def _obj(v):
    return v if isinstance(v, dict) else {}


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _num(v):
    if isinstance(v, bool):
        return None
    return float(v) if isinstance(v, (int, float)) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return None


def game_package(payload):
    try:
        doc = json.loads(payload)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    gp = doc.get("gamepackageJSON")
    return gp if isinstance(gp, dict) else None


def team_meta(gp):
    comps = _obj(gp.get("header")).get("competitions")
    first = comps[0] if isinstance(comps, list) and comps else None
    competitors = _obj(first).get("competitors")
    competitors = competitors if isinstance(competitors, list) else []
    home = away = None
    abbr: dict[str, str] = {}
    for c in competitors:
        c = _obj(c)
        team = _obj(c.get("team"))
        tid = _text(team.get("id"))
        code = (_text(team.get("abbreviation")) or "").upper()
        if code:
            abbr[code] = tid
        if c.get("homeAway") == "home":
            home = tid
        elif c.get("homeAway") == "away":
            away = tid
    inverse = {v: k for k, v in abbr.items()}
    return home, away, abbr, inverse.get(home, ""), inverse.get(away), inverse


def drives_of(gp):
    drives = _obj(gp.get("drives"))
    if drives.get("all") is not None and isinstance(drives.get("all"), list):
        return drives["all"]
    if drives.get("previous") is not None and isinstance(drives.get("previous"), list):
        return drives["previous"]
    return None


def reject_reason(gp):
    if gp is None:
        return "bad_json"
    home, away, *_ = team_meta(gp)
    if home is None or away is None:
        return "no_teams"
    if drives_of(gp) is None:
        return "no_drives"
    return None


def _seq(p):
    try:
        return float(_text(p.get("sequenceNumber")))
    except (TypeError, ValueError):
        return 0.0


def description(p):
    for key in ("text", "description", "shortDescription"):
        v = _text(p.get(key))
        if v:
            return v.strip()
    return ""


def ordered_plays(gp):
    plays = []
    for d in drives_of(gp):
        ps = _obj(d).get("plays")
        if isinstance(ps, list):
            plays.extend(_obj(p) for p in ps)
    return sorted(plays, key=_seq)


def walk(snapshot_id, game_id, payload):
    """Canonical rows with timeout events and counters for one snapshot."""
    gp = game_package(payload)
    if reject_reason(gp) is not None:
        return []
    home, away, abbr, home_abbr, _, inverse = team_meta(gp)
    left = {"home": 3, "away": 3}
    current = 1
    out = []
    for order, p in enumerate(ordered_plays(gp), start=1):
        period = _int(_obj(p.get("period")).get("number"))
        new = period if period is not None else current
        if new >= 3 and current < 3:
            left = {"home": 3, "away": 3}
        current = new
        desc = description(p)
        start = _obj(p.get("start"))
        team_id = _text(_obj(start.get("team")).get("id"))
        team_timeout = not OFFICIAL.search(desc) and bool(TEAM.search(desc))
        code = TEAM.search(desc).group(1).upper() if team_timeout else None
        charged = None
        if team_timeout:
            tid = abbr[code] if code in abbr else team_id
            charged = tid if tid is not None and tid in (home, away) else None
        home_ball = team_id is not None and team_id == home
        row = {
            "snapshot_id": snapshot_id, "game_id": game_id, "play_order": order,
            "play_id": _text(p.get("id")), "seq": _seq(p), "period": period,
            "description": desc, "team_id": team_id,
            "is_team_timeout": team_timeout, "timeout_team": code, "charged_team_id": charged,
            "home_timeouts_remaining": left["home"], "away_timeouts_remaining": left["away"],
            "qtr": period, "time": _text(_obj(p.get("clock")).get("displayValue")),
            "total_home_score": _num(p.get("homeScore")),
            "total_away_score": _num(p.get("awayScore")),
            "home_team": home_abbr,
            "posteam": inverse.get(team_id) if team_id is not None else None,
            "down": _int(start.get("down")), "ydstogo": _num(start.get("distance")),
            "yardline_100": _num(start.get("yardLine")),
            "posteam_timeouts_remaining": left["home"] if home_ball else left["away"],
            "defteam_timeouts_remaining": left["away"] if home_ball else left["home"],
            "location": "Home" if home_ball else "Away",
        }
        out.append(row)
        if charged is not None:
            for side, tid in (("home", home), ("away", away)):
                if charged == tid:
                    left[side] = max(0, left[side] - 1)
    return out

"""Repair conversations with the fewest, cheapest edits.

A well-formed conversation has an optional system turn, then user and assistant
turns in alternation, ending with the assistant. Turns may be kept, given
another role, deleted or inserted. Every place in a conversation, taken with
the role before it, is a node; costs to the end are found backwards. Of the
edits that stay on a cheapest way, the nodes rank the one with the smallest
initial first. Since an initial decides which node comes next, this gives each
node one pointer, and the least of all cheapest ways is read off by doubling:
pointers over 1, 2, 4, ... edits extend the known part of every way at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs; keeping a turn is free

_SPACE = " \t\n\x0b\f\r"
# What stands before a place: nothing yet, a system, user or assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = np.arange(4)
_NEXT = np.array([_USER, _USER, _ASSISTANT, _USER])  # the one role that may follow, system aside
_KEPT = np.full((4, 4), -1)  # by state and role initial: the next state, if the turn fits
_KEPT[_START, _SYSTEM] = _SYSTEM
_KEPT[_STATES, _NEXT] = _NEXT
_FAR = 1 << 60
_EDITS = np.array(["", "D", "I", "K", "R"])
_ROLES = np.array([None, None, "user", "assistant"])
_LEGAL = [(_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)]

_REPAIR = ("blank long, duplicate long, truncated long, illegal long, cost long, "
           "edits array<struct<edit: string, turn: int, role: string>>")


def _costs(first: np.ndarray, sizes: np.ndarray, row_costs: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Cheapest cost from every (place, state) to a well-formed end.

    A conversation of n turns has n + 1 places. ``row_costs`` holds, per place,
    the extra cost of not deleting the turn there.
    """
    cost = np.zeros((len(row_costs), 4), np.int64)
    last = first + sizes
    cost[last] = [0, 2 * INSERT, INSERT, 0]
    longest_first = np.argsort(-sizes, kind="stable")
    last, longer = last[longest_first], np.searchsorted(-sizes[longest_first], -np.arange(sizes.max(initial=0) + 1), "right")
    for back in range(1, len(longer)):
        at = last[:longer[back]] - back
        after = cost[at + 1]
        stay = np.where(kept[at] < 0, _FAR, np.take_along_axis(after, np.maximum(kept[at], 0), 1))
        best = np.minimum(after + DELETE, np.minimum(stay, after[:, _NEXT] + REROLE) + row_costs[at, None])
        best[:, [_USER, _ASSISTANT]] = np.minimum(best[:, [_USER, _ASSISTANT]], best[:, [_ASSISTANT, _USER]] + INSERT)
        best[:, [_START, _SYSTEM]] = np.minimum(best[:, [_START, _SYSTEM]], best[:, [_USER]] + INSERT)
        cost[at] = best
    return cost


def _least_ways(first: np.ndarray, is_last: np.ndarray, row_costs: np.ndarray, kept: np.ndarray,
                cost: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Conversation, node and edit along the least cheapest way of every conversation."""
    places = np.arange(len(cost))[:, None]
    after = np.minimum(places + 1, len(cost) - 1)
    inside = ~is_last[:, None]
    delete, insert = after * 4 + _STATES, places * 4 + _NEXT
    keep, rerole = after * 4 + np.maximum(kept, 0), after * 4 + _NEXT
    flat, extra = cost.ravel(), row_costs[:, None]
    options = [inside & (cost == flat[delete] + DELETE), cost == flat[insert] + INSERT,
               inside & (kept >= 0) & (cost == flat[keep] + extra), inside & (cost == flat[rerole] + REROLE + extra)]
    edit = np.select(options, [1, 2, 3, 4], 0).ravel()  # the smallest initial first; 0: the end
    pointer = np.select(options, [delete, insert, keep, rerole], places * 4 + _STATES).ravel()
    way, node = np.arange(len(first)), first * 4 + _START
    way, node = way[edit[node] > 0], node[edit[node] > 0]
    step, length = np.zeros(len(way), np.int64), 1
    while len(way):
        ahead = pointer[node]
        more = edit[ahead] > 0
        if not more.any():
            break
        way, node, step = np.r_[way, way[more]], np.r_[node, ahead[more]], np.r_[step, step[more] + length]
        pointer, length = pointer[pointer], 2 * length
    order = np.lexsort((step, way))
    return way[order], node[order], edit[node[order]]


def plan_repairs(kinds: pa.Array, keys: pa.Array) -> pa.Array:
    """Faults, cost and edits of each conversation, given as a list of turns.

    ``kinds`` holds 8 for a blank and 4 for a truncated turn plus the role
    (1 system, 2 user, 3 assistant, 0 other), ``keys`` a hash of role and text.
    """
    sizes = np.diff(kinds.offsets.to_numpy()).astype(np.int64)
    first = np.r_[0, np.cumsum(sizes + 1)[:-1]].astype(np.int64) if len(sizes) else np.zeros(0, np.int64)
    of = np.repeat(np.arange(len(sizes)), sizes)
    kind, key = kinds.flatten().to_numpy(), keys.flatten().to_numpy()
    blank, role = kind >= 8, kind % 4
    seen = np.ones(len(key), bool)
    seen[np.unique(np.stack([of, key]), axis=1, return_index=True)[1]] = False
    duplicate = seen & ~blank
    truncated = (kind & 4 > 0) & ~blank & ~duplicate
    joined = of[1:] == of[:-1]
    illegal = joined & ~np.isin(4 * role[:-1] + role[1:], [4 * a + b for a, b in _LEGAL])

    is_last = np.zeros(len(of) + len(sizes), bool)
    is_last[first + sizes] = True
    row_costs, roles = np.zeros(len(is_last), np.int64), np.zeros(len(is_last), np.int64)
    row_costs[~is_last] = np.where(blank | duplicate, _FAR, np.where(truncated, TRUNCATED, 0))
    roles[~is_last] = role
    kept = _KEPT[:, roles].T
    cost = _costs(first, sizes, row_costs, kept)
    way, node, edit = _least_ways(first, is_last, row_costs, kept, cost)

    turn = np.where(edit == 2, -1, node // 4 - first[way])
    new_role = np.where((edit == 2) | (edit == 4), _ROLES[_NEXT[node % 4]], None)
    edits = pa.StructArray.from_arrays([pa.array(_EDITS[edit], pa.string()), pa.array(turn, pa.int32()),
                                        pa.array(new_role, pa.string())], ["edit", "turn", "role"])
    bounds = pa.array(np.searchsorted(way, np.arange(len(sizes) + 1)), pa.int32())
    total = lambda flags, owner=of: pa.array(np.bincount(owner[flags], minlength=len(sizes)), pa.int64())
    return pa.StructArray.from_arrays(
        [total(blank), total(duplicate), total(truncated), total(illegal, of[1:]), pa.array(cost[first, _START]),
         pa.ListArray.from_arrays(bounds, edits)],
        ["blank", "duplicate", "truncated", "illegal", "cost", "edits"])


def _kind(role: Column, text: Column) -> Column:
    initial, end = F.substring(role, 1, 1), F.right(F.rtrim(text, F.lit(_SPACE)), F.lit(1))
    known = F.when(initial == "s", _SYSTEM).when(initial == "u", _USER).when(initial == "a", _ASSISTANT).otherwise(0)
    return known + F.when(end == "", 8).when(end.isin(".", "!", "?"), 0).otherwise(4)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of (conv_id, turn, role, text), other columns ignored.

    Turns are taken by number, those without one first, equal numbers by role
    and text. A null role or text is empty. Blank turns and repeats of an
    earlier turn must go; a text that does not end in ``.``, ``!`` or ``?`` is
    truncated and costs extra to keep. Returns the number of missing turns
    (``gaps``), of faults by kind, and of neighbours whose roles do not fit
    (``illegal``); the ``cost``; ``edits`` with their ``audit``, the initials
    of Keep, Rerole, Delete and Insert; and the ``repaired`` turns. A
    conversation is handled in one row, as its repaired text must be.
    """
    plan = F.arrow_udf(plan_repairs, _REPAIR)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbers = F.array_compact(F.col("turns.turn"))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    stays = F.filter("plan.edits", lambda e: e["edit"] != "D")
    repaired = F.transform(stays, lambda e: F.struct(
        F.coalesce(e["role"], F.get("turns", e["turn"])["role"]).alias("role"),
        F.coalesce(F.get("turns", e["turn"])["text"], F.lit("")).alias("text")))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("plan", plan(F.transform("turns", lambda t: _kind(t["role"], t["text"])),
                                     F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
            .select("conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), "plan.*",
                    F.array_join("plan.edits.edit", "").alias("audit"), repaired.alias("repaired")))

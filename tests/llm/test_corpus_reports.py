"""Quality rules, the source audit and conversation repair against brute force.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter, defaultdict

from winprob.llm.conversations import repair_conversations
from winprob.llm.divergence import audit_sources
from winprob.llm.quality import judge_documents

WORDS = ["the", "of", "river", "stone", "Éva", "walks", "over", "a", "bridge", "zürich", "and", "then", "IT", "rains"]


def _documents(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, weights=range(len(WORDS), 0, -1), k=rng.randint(1, 60))
        if i % 9 == 0:
            words += words[:12]
        breaks = [rng.choice([" ", " ", "\t", "\n", "\n \x0b", "\r\f"]) for _ in words]
        rows.append((i, "".join(w + b for w, b in zip(words, breaks)), rng.choice(["en", "de"]), rng.choice("xyz")))
    rows += [(n, None, None, None), (n + 1, "", "en", "x"), (n + 2, " \n\n\t", "fr", "only"), rows[3],
             (n + 3, "on and on and " * 4000, "en", "x"), (n + 4, "#$% word\n" * 30, "en", "y"),
             (n + 5, "x" * 100_000, "de", None)]
    return rows


def _frame(spark, rows):
    # Extra columns with the names of columns that the operators add.
    return spark.createDataFrame([(*r, "a", 1) for r in rows],
                                 "doc_id long, text string, lang string, source string, usual string, n long")


def _measured(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    found, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if found[w] > 1:
            inside |= set(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside), failed)


def test_quality_counts_equal_brute_force(spark):
    rows = _documents(150, 1)
    got = judge_documents(_frame(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert sorted(map(tuple, got)) == sorted((r[0], *_measured(r[1])) for r in rows)


def test_limits_follow_the_source(spark):
    rng = random.Random(5)
    prose = lambda: [rng.choice(WORDS) for _ in range(40)]
    rows = [(i, " ".join(prose()), "en", "news") for i in range(200)]
    rows += [(200 + i, " ".join(w + "|" for w in prose()), "en", "tables") for i in range(200)]
    rows += [(400, " ".join(w + "|" for w in prose()), "en", "news"), (401, " ".join(w + "##" for w in prose()), "en", "tiny"),
             (402, " ".join(prose()), "en", "tiny"), (403, " ".join(w for w in prose() for _ in range(3)), "en", "news")]
    got = {r.doc_id: r for r in judge_documents(_frame(spark, rows)).collect()}
    # Symbols are usual in the tables and nowhere else; a tiny source is judged with its language.
    assert [i for i, r in got.items() if not r.kept and not r.base_failed and i < 400] == []
    assert got[400].unusual == ["symbols"] and got[402].kept and got[403].unusual == ["stutter"]
    assert judge_documents(_frame(spark, rows).limit(0)).count() == 0


def _audit(rows: list[tuple]) -> set[tuple]:
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), set()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in holders[lang].items() if n >= 10]

        def share(of: Counter) -> dict:
            total = sum(of[t] for t in kept)
            return {t: 1 + 10 ** 9 * (of[t] + 2) // (total + 2 * len(kept)) for t in kept}

        value = lambda p, q: (p - q) ** 2 // (p + q)
        own, whole = share(counts[lang, source]), share(sum((c for g, c in counts.items() if g[0] == lang), Counter()))
        others = [(-sum(value(own[t], q) for t, q in share(counts[g]).items()), g[1].encode(), g[1])
                  for g in groups if g[0] == lang and g[1] != source]
        terms = [(-value(own[t], whole[t]), t.encode(), t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(others)), ("term", sorted(terms)[:10])):
            out |= {(lang, source, part, item, -v, rank) for rank, (v, _, item) in enumerate(found, 1)}
    return out


def test_source_audit_equals_brute_force(spark):
    rows = _documents(150, 2)
    # Names that always occur together have equal counts and so equal values.
    rows += [(1000 + i, " ".join(f"name{chr(97 + j)}" for j in range(14)) + " É", "de", "x") for i in range(11)]
    got = [tuple(r) for r in audit_sources(_frame(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == _audit(rows)
    assert audit_sources(_frame(spark, rows).limit(0)).count() == 0


def _cheapest(turns: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Best-first search over whole edit sequences; ties in cost go to the smallest audit."""
    seen, faults = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("gone" if not bare or (role, text) in seen else "cut" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, before, out = heapq.heappop(queue)
        if at == len(turns) and before in ("", "a"):
            return cost, audit, list(out)
        if (at, before) in done:
            continue
        done.add((at, before))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[before]
        full = {"u": "user", "a": "assistant"}
        for r in follows.replace("s", ""):
            heapq.heappush(queue, (cost + 3, audit + "I", at, r, (*out, (full[r], ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, before, out))
            if faults[at] != "gone":
                extra = 3 * (faults[at] == "cut")
                if role[:1] and role[0] in follows:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role[0], (*out, (role, text))))
                for r in follows.replace("s", ""):
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, r, (*out, (full[r], text))))


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(400):
        for turn in range(rng.choice([1, 2, 4, 7, 12])):
            role = ["user", "assistant"][turn % 2] if rng.random() < 0.7 else rng.choice(["user", "assistant", "system", "tool", ""])
            rows.append((conv, turn * 2, role, rng.choice(["Yes.", "No!", "Why? ", "a cut sent", " \n", "", f"Text {turn}."])))
    rows += [(1000, t, "user" if t % 2 else "assistant", f"Line {t}" + "." * (t % 7 > 0)) for t in range(3000)]
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((role, text))
    rows += [(2000, None, None, None), (2000, 5, "user", "Hi."), (2000, 5, "user", "Hi."), (2000, 9, "assistant", "Hi.")]
    turns[2000] = [("", ""), ("user", "Hi."), ("user", "Hi."), ("assistant", "Hi.")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, plan string")
    got = {r.conv_id: r for r in repair_conversations(frame).collect()}
    assert set(got) == set(turns)
    for conv, found in got.items():
        cost, audit, repaired = _cheapest(turns[conv])
        assert (found.cost, found.audit, [tuple(t) for t in found.repaired]) == (cost, audit, repaired), (conv, turns[conv])
    odd = got[2000]
    assert (odd.gaps, odd.blank, odd.duplicate, odd.truncated, odd.illegal) == (3, 1, 1, 0, 2)
    assert repair_conversations(frame.limit(0)).count() == 0

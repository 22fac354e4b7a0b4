"""The text-preparation operators against brute force, round trips and held-out rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from winprob.llm import (language, licences, likelihood, line_dedup, packing, set_join, sharding,
                         templates, topk, urls)
from winprob.llm.windows import byte_sums

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "long word " * 3000)]


def _texts(n: int, seed: int = 1) -> list[tuple[int, str | None]]:
    """Random texts, copies with a few changed words, exact copies, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioubdfgl") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    rows: list[tuple[int, str | None]] = []
    for i in range(n):
        if rows and rng.random() < 0.5:
            copy = rng.choice(rows)[1].split(" ")
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((i, " ".join(copy)))
        else:
            rows.append((i, " ".join(rng.choices(words, k=rng.choice([3, 8, 30, 90, 200])))))
    return rows + ODD


def _docs(spark, rows):
    # An extra column with the name of one that operators add.
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 4]) for i in range(150)]
    rows += [(150, None), (151, [1.0, None, 0.0, 0.0]), (152, [float("nan")] * 4), (153, [1.0]), (154, [])]
    vectors = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = topk.search(vectors.where("vec_id % 50 = 0"), vectors).orderBy("query_id", "rank").collect()
    want = []
    for q in (0, 50, 100):
        a = np.floor(256 * np.array(rows[q][1]))
        scored = sorted((-int(a @ np.floor(256 * np.array(v))), i) for i, v in rows[:150] if i != q)[:5]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(scored, 1)]
    assert [tuple(r) for r in got] == want
    assert topk.search(vectors.limit(0), vectors).count() == 0


def _star(n: int, first: int) -> list[tuple[int, str]]:
    """A text and n copies that are each similar to it, but not to one another."""
    rng = random.Random(4)
    base = [f"star{i}" for i in range(200)]
    rows = [(first + n, " ".join(base))]
    for i in range(n):
        copy = list(base)
        for at in range(5 + rng.randrange(30), 200, 40):
            copy[at] = f"new{i}x{at}"
        rows.append((first + i, " ".join(copy)))
    return rows


def test_linked_documents_equal_brute_force(spark):
    rows = _texts(150) + _star(90, 1000)
    sets, holders, common = {}, defaultdict(list), defaultdict(int)
    for d, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
        for s in sets[d]:
            for other in holders[s]:
                common[other, d] += 1
            holders[s].append(d)
    root = {d: d for d in sets}
    for _ in sets:
        for (a, b), n in common.items():
            if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
                root[a] = root[b] = min(root[a], root[b])
    got = set_join.link_documents(_docs(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), root[d]) for d in sets}


def test_frequent_windows_are_counted_over_all_documents(spark):
    # Made-up texts of one window each: 40 of them occur in 45 of 10,000 documents, all others once.
    word = F.when(F.col("id") < 1800, F.floor(F.col("id") / 45)).otherwise(F.col("id"))
    docs = spark.range(0, 10_000, 1, 1).select(F.col("id").alias("doc_id"), F.format_string("w%d of these five words", word).alias("text"))
    assert len(set_join.frequent_windows(docs)) == 40


def test_variants_of_one_text_are_linked_like_brute_force(spark):
    # Several hundred made-up variants of one text: most near it, others only near one another.
    rng = random.Random(8)
    base = [f"w{rng.randrange(5000)}" for _ in range(150)]

    def changed(words, n):
        out = list(words)
        for at in rng.sample(range(len(out)), n):
            out[at] = f"x{rng.randrange(10 ** 6)}"
        return out

    texts = [changed(base, 2) for _ in range(150)]
    for _ in range(60):
        far = changed(base, 7)
        texts += [far, changed(far, 2), changed(far, 3)]
    rng.shuffle(texts)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = set_join.link_documents(_docs(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: find(i) for i in range(len(texts))}
    assert 10 < len({find(i) for i in range(len(texts))}) < len(texts) - 100


def test_benchmark_items_are_found_verbatim_and_with_new_values(spark):
    item = "A farmer named Anna has 12 goats and sells 5 kg of cheese. How much does Anna keep after 3 days?"
    other = item.replace("Anna", "Boris").replace("12", "70").replace(" 5 kg", " 9 lb")
    mixed = other.replace("does Boris", "does Clara")  # two names where the item repeats one
    rows = [(1, "some words before " + item + " and after"), (2, "Intro. " + other), (3, "nothing of the kind here"),
            (4, item.split(" sells")[0]), (5, mixed), *ODD]
    benchmark = spark.createDataFrame([(7, item), (8, None), (7, item)], "item_id long, text string")
    found = templates.find_benchmark_items(_docs(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found) == [(1, 7, True), (2, 7, False)]
    assert templates.find_benchmark_items(_docs(spark, rows), benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_with_new_names_at_the_start_of_sentences(spark):
    item = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have now?"
    rows = [(1, item), (2, item.replace("Tom", "Ann")), (3, "Solve this. " + item.replace("Tom", "Mary Ann")),
            (4, item.replace("Tom", "Ann Lee", 1).replace("Tom", "Ann")), (5, "they say " + item.replace(". How", ", how")),
            (6, item.replace("Tom buys", "Ann buys").replace("does Tom", "does Eve")), (7, "Tom has 5 apples. How are you?")]
    benchmark = spark.createDataFrame([(7, item), (8, "Tom 5")], "item_id long, text string")
    found = templates.find_benchmark_items(_docs(spark, rows), benchmark).where("item_id = 7").collect()
    assert sorted((r.doc_id, r.verbatim) for r in found) == [(1, True), (2, False), (3, False), (4, False), (5, True)]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_packing_gives_every_token_back_once(spark):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(TOKENIZER)
    rows = _texts(120) + [(905, "a   b \n \n c  "), (906, "x <|endoftext|> y")]
    pieces = packing.packed_sequences(_docs(spark, rows), TOKENIZER).collect()
    docs, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        docs[p.doc_id][p.start] = ids
        sequences[p.sequence_id][p.offset] = len(ids)
    for d, text in rows:
        ids = np.concatenate([docs[d][k] for k in sorted(docs[d])]).tolist()
        assert ids == encode.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        assert sorted(parts) == np.r_[0, np.cumsum([parts[k] for k in sorted(parts)])[:-1]].tolist()
        assert sum(parts.values()) <= packing.CAPACITY


def test_repeated_lines_go_near_copies_included(spark):
    line = "This line stands at the foot of every page."
    rows = [(1, f"first text\n{line}"), (2, f"{line}\nsecond text"), (3, "third\n" + line.replace("foot", "fxot")),
            (4, "short\n\nshort\n\nshorn"), (5, "SHORT\nown"), *ODD]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(_docs(spark, rows)).collect()}
    assert got == dict(rows) | {
        2: "second text", 3: "third", 4: "short\n\n\nshorn", 5: "own"}
    kept = line_dedup.remove_repeated_lines(_docs(spark, rows), largest_share=0.1)
    assert {r.doc_id: r.text for r in kept.collect()} == dict(rows)


def test_lines_of_a_large_group_meet_their_only_near_copy(spark):
    # All lines share their first and last third; only two of them are near-copies.
    rng = random.Random(6)
    middles = ["".join(rng.choices("abcdefghij", k=12)) for _ in range(80)]
    rows = [(i, f"common start{m}common close") for i, m in enumerate(middles)]
    rows.append((80, rows[41][1].replace(middles[41], "Z" + middles[41][1:-1] + "Z")))
    got = line_dedup.remove_repeated_lines(_docs(spark, rows)).where("lines_removed > 0").collect()
    assert [r.doc_id for r in got] == [80]


def test_lines_within_two_edits_share_keys_of_both_kinds():
    rng = random.Random(8)

    def keys(line: str, kind) -> set[int]:
        data = np.frombuffer(line.encode(), np.uint8)
        found = kind(byte_sums(data), np.array([0]), np.array([len(data)]))
        return set(np.concatenate(list(found)).tolist()) - {0}

    for _ in range(400):
        line = other = "".join(rng.choices("abc de", k=rng.randint(22, 60)))
        for _ in range(2):
            at = rng.randrange(len(other))
            other = other[:at] + rng.choice(["", "x", "x" + other[at]]) + other[at + 1:]
        assert keys(line, line_dedup.segment_keys) & keys(other, line_dedup.segment_keys), (line, other)
        assert keys(line, line_dedup.fine_keys) & keys(other, line_dedup.fine_keys), (line, other)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    words = {"aa": ["tok", "kotta", "otik", "katto"], "bb": ["selm", "mels", "elmes", "lesem"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang) for i in range(120) for lang in ("aa", "bb")]
    table = spark.createDataFrame(rows + [(500, "tok", None), (501, None, "aa")], "doc_id long, text string, lang string")
    model = language.learn_languages(table.where("doc_id % 5 > 0"))
    got = language.identify_languages(table.where("doc_id % 5 = 0"), model).where("lang is not null")
    assert got.where("lang_pred != lang").where("text is not null").count() == 0
    odd = {r.doc_id: r for r in language.identify_languages(_docs(spark, ODD), model).collect()}
    assert all(odd[i].lang_pred == "und" and not odd[i].accepted for i in (900, 901, 902))
    assert language.learn_languages(table.limit(0)) is None


def test_a_rare_language_is_learnt(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["tok", "kotta", "otik"], k=20)), "aa") for i in range(3000)]
    rows += [(i, " ".join(rng.choices(["selm", "mels", "elmes"], k=20)), "bb") for i in range(3000, 3008)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(table, rows=40)
    got = language.identify_languages(table.where("doc_id >= 2990"), model)
    assert got.where("lang_pred != lang").count() == 0


def test_shards_have_gapless_slots_and_only_the_new_one_gains(spark):
    docs = spark.range(3000).withColumn("shard", sharding.shard_of(F.col("id"), sharding.even_tree(16)))
    docs = docs.withColumn("grown", sharding.shard_of(F.col("id"), sharding.even_tree(17)))
    rows = sharding.with_slots(docs, "shard", "id", []).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown in (r.shard, 16)
    assert len(slots) == 16 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_licences_as_lines_and_as_whole_texts(spark):
    rows = [(1, "text\nreleased under the MIT Licence"), (2, "Copyright (c) 2020 A. Body\n" + dict(licences.NOTICES)["ISC"]),
            (3, "the MIT License is mentioned here"), *ODD]
    known = spark.createDataFrame(licences.NOTICES, "licence string, text string")
    got = {(r.doc_id, r.licence, r.whole_text) for r in licences.find_licences(_docs(spark, rows), known).collect()}
    assert got == {(1, "MIT", False), (2, "ISC", True)}


def test_full_texts_of_common_licences_are_known(spark):
    texts = defaultdict(list)
    for licence, text in licences.known_texts():
        texts[licence].append(text)
    mit = min((t for t in texts["MIT"] if len(t) > 900), key=len)
    rows = [("MIT", "MIT License\n\nCopyright (c) 2021 A. Body\n\n" + mit),
            ("BSD-3-Clause", "Copyright (c) 2021, A. Body\nAll rights reserved.\n\n" + max(texts["BSD-3-Clause"], key=len))]
    rows += [(name, max(texts[name], key=len).replace("[yyyy] [name of copyright owner]", "2021 A. Body"))
             for name in ("Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0")]
    docs = _docs(spark, [(i, text) for i, (_, text) in enumerate(rows)])
    known = spark.createDataFrame(licences.known_texts(), "licence string, text string")
    got = {r.doc_id: r.licence for r in licences.find_licences(docs, known).where("whole_text").collect()}
    assert got == {i: name for i, (name, _) in enumerate(rows)}


def test_url_rules_equal_a_plain_search(spark):
    hosts = ["example.org", "www.EXAMPLE.org", "myexample.org", "a.com", "com", "x.net", ""]
    paths = ["", "/", "/es/1", "/en/12?x=/de/", "/fr/#/es/", "/de/a", "?q=/fr/"]
    rows = [(i, f"https://{h}{p}") for i, (h, p) in enumerate((h, p) for h in hosts for p in paths)]
    rows += [(98, None), (99, "no scheme"), (0, rows[0][1])]
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert len(got) == len(rows)
    for r in got:
        url = dict(rows)[r.page_id] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in urls.RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fits)[1:] if fits else (None, "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *want)


def _scores(spark, model, texts):
    rows = likelihood.score_documents(_docs(spark, list(enumerate(texts))), model).orderBy("doc_id").collect()
    return [r.log_likelihood for r in rows]


def test_likelihood_prefers_the_usual_order(spark):
    # Made-up phrases of plain words, each of which keeps its order.
    rng = random.Random(3)
    phrases = [[f"{a}{b}" for b in ("lamo", "tirela", "vonu", "sepadi", "kuro")] for a in "bcdfghjklmnp"]
    rows = [(i, " ".join(w for p in rng.choices(phrases, k=40) for w in p)) for i in range(300)] + ODD
    model = likelihood.train_window_model(_docs(spark, rows), passes=3)
    usual = [text for _, text in rows[:40]]
    mixed = [" ".join(rng.sample(text.split(), 200)) for text in usual]
    got, scrambled = _scores(spark, model, usual), _scores(spark, model, mixed)
    assert all(a > b for a, b in zip(got, scrambled))
    # Two content words of equal length change places.
    words = usual[0].split()
    words[11], words[16] = ("blamo", "ctirela") if words[11] != "blamo" else ("clamo", "btirela")
    assert _scores(spark, model, [" ".join(words)])[0] < got[0]


def test_likelihood_equals_a_plain_sum_and_handles_odd_texts(spark):
    rows = [(i, text) for i, text in _texts(60)] + [(1, "one of two rows with this number")]
    model = likelihood.train_window_model(_docs(spark, rows))
    edge = len(model.counts) - 1
    total = model.counts[:-1].sum()
    assert total == sum(len((text or "").split()) for _, text in rows)

    def plain(text):
        slots = [int(s) for found, at, _ in model.places(pa.array([text], pa.string())) for s in found[at]]
        padded, out = [edge] * 2 + slots + [edge] * 2, 0.0
        for i, word in enumerate(slots, 2):
            near = sum(model.vectors[0][padded[i - k]] + model.vectors[1][padded[i + k]] for k in (1, 2))
            out += min(0.0, float(model.vectors[2][word] @ np.tanh(near)) + np.log(model.counts[word] / total))
        return out

    got = likelihood.score_documents(_docs(spark, rows), model).collect()
    assert len(got) == len(rows)
    for r, text in zip(sorted(got, key=lambda r: (r.doc_id, r.words)), [t for _, t in sorted(
            rows, key=lambda x: (x[0], len((x[1] or "").split())))]):
        assert r.words == len((text or "").split())
        assert r.log_likelihood == pytest.approx(plain(text), rel=1e-4, abs=1e-4)
        assert (r.mean_log_likelihood is None) == (r.words == 0)
    nothing = _docs(spark, rows).limit(0)
    assert likelihood.score_documents(nothing, likelihood.train_window_model(nothing)).count() == 0

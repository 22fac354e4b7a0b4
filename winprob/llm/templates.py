"""Benchmark decontamination: find benchmark items in documents, new values included.

Texts are read as templates: numbers, units after numbers, and names become
typed placeholders, a name of several words one. A capitalised word that begins
a sentence may be a name or not, and is read both ways. Documents are searched for the items' template windows; where
enough windows of an item line up, the values in the placeholders are compared.
Values may differ from the item's, but one value must stand wherever the item
repeats one, or the match is a coincidence of sentence patterns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winprob.llm.windows import span_hashes, text_slices, window_hashes
from winprob.session import table_path

WINDOW = 5            # words
COVERED = 0.75        # least share of an item's windows found together
CONSISTENT = 0.8      # least share of an item's repeated values that are repeated in the passage
SHIFT = 16            # words that may be missing or added inside a passage
BLOCK_ITEMS = 10_000  # benchmark items that each pass over the documents looks for

NUMBER, UNIT, NAME = np.uint64(1), np.uint64(2), np.uint64(3)

UNITS = """% percent € $ £ mm cm m km in ft mi mile miles mg g kg lb oz ton tons ml l litre litres
liter liters s sec second seconds min minute minutes h hour hours day days week weeks month months
year years euro euros dollar dollars cent cents pound pounds mph kmh degrees""".split()

_KIND = np.full(256, 3, np.uint8)         # 3: part of a word (letters, bytes of other scripts)
_KIND[:128] = 0                           # 0: separator
_KIND[[*range(48, 58)]] = 2               # 2: digit
_KIND[[*range(65, 91), *range(97, 123)]] = 3
_KIND[[ord("%"), ord("$")]] = 3
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?:;\n\"("]] = True


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) + 1 for w in words]) - 1
    return np.sort(span_hashes(data, ends - [len(w.encode()) for w in words], ends))


_UNIT_HASHES = _hash_words(UNITS)


@dataclass
class Reading:
    """Template symbols of several texts, each with the words from start to end (exclusive) that it stands for."""

    symbol: np.ndarray
    start: np.ndarray
    end: np.ndarray


@dataclass
class Words:
    """Hashes of the words of several texts, and both readings of these words."""

    value: np.ndarray
    bounds: np.ndarray
    opener: np.ndarray  # capitalised words that begin a sentence
    plain: Reading      # openers as words
    named: Reading      # openers as names


def _reading(value: np.ndarray, symbol: np.ndarray, name: np.ndarray, opener: np.ndarray) -> Reading:
    """Names next to each other become one, but not across the beginning of a sentence."""
    symbol = np.where(name, NAME, symbol)
    starts = np.flatnonzero(~(name & ~opener & np.r_[False, name[:-1]][:len(name)]))
    return Reading(symbol[starts], starts, np.append(starts[1:], len(value))[:len(starts)])


def template_words(column: pa.Array) -> Iterator[tuple[int, Words]]:
    """Words and placeholders for runs of whole texts, with the first row of each run.

    A word is a run of letters and digits, with a full stop or comma between
    digits; case and other punctuation do not count. A name is a run of
    capitalised words that are not in capitals throughout.
    """
    for first, data, bounds in text_slices(column):
        kind = _KIND[data]
        if len(data) > 2:
            inner = (kind[:-2] == 2) & (kind[2:] == 2) & ((data[1:-1] == 46) | (data[1:-1] == 44))
            kind[1:-1][inner] = 2
        word, edge = kind > 0, np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        starts = np.flatnonzero(word & (~np.r_[False, word[:-1]][:len(word)] | edge[:-1]))
        ends = np.flatnonzero(word & (~np.r_[word[1:], False][:len(word)] | edge[1:])) + 1
        words = np.searchsorted(starts, bounds)
        value = span_hashes(data, starts, ends)
        digits, stops = np.r_[0, np.cumsum(kind == 2)], np.r_[0, np.cumsum(_ENDS[data])]
        number = digits[ends] > digits[starts]
        opening = np.ones(len(starts), bool)  # of a sentence
        opening[1:] = stops[starts[1:]] > stops[ends[:-1]]
        opening[words[:-1][words[:-1] < len(starts)]] = True
        second = data[np.minimum(starts + 1, ends - 1)]
        capital = (data[starts] >= 65) & (data[starts] <= 90) & ~((second >= 65) & (second <= 90))
        after_number = np.r_[False, number[:-1]][:len(number)]
        at = np.minimum(np.searchsorted(_UNIT_HASHES, value), len(_UNIT_HASHES) - 1)
        unit = (_UNIT_HASHES[at] == value) & after_number
        symbol = np.where(number, NUMBER, np.where(unit, UNIT, value))
        capital &= ~number & ~unit
        yield first, Words(value, words, capital & opening,
                           _reading(value, symbol, capital & ~opening, opening),
                           _reading(value, symbol, capital, opening))


def _item_windows(w: Words) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """(place, [(symbol, first word, last word)]) of each window of one text, openers read in every combination.

    Places count the symbols with openers as names. A text shorter than a window is one.
    """
    step: dict[int, list[tuple[int, int, int]]] = {}
    for reading in (w.plain, w.named):
        for symbol, start, end in zip(reading.symbol.tolist(), reading.start.tolist(), reading.end.tolist()):
            step.setdefault(start, [])
            if (symbol, start, end - 1) not in step[start]:
                step[start].append((symbol, start, end - 1))
    last = max(0, len(w.named.start) - WINDOW)
    for start in sorted(step):
        paths = [[one] for one in step[start]]
        for _ in range(WINDOW - 1):
            paths = [path + [one] for path in paths for one in step.get(path[-1][2] + 1, [None])]
            paths = [path if path[-1] else path[:-1] for path in paths] if start == 0 else [p for p in paths if p[-1]]
        place = int(np.searchsorted(w.named.start, start, "right")) - 1
        for path in paths:
            yield min(place, last), path


class Items:
    """Template windows of a block of benchmark items, sorted for look-up."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids, self.value, count, found = [], [], [], []
        for item, text in rows:
            for _, w in template_words(pa.array([text or ""])):
                if not len(w.value):
                    continue
                n = len(self.ids)
                self.ids.append(item)
                self.value.append(w.value)
                count.append(max(1, len(w.named.start) - WINDOW + 1))
                found += [(n, place, path) for place, path in _item_windows(w)]
        self.count = np.array(count, np.int64)
        size = np.array([len(path) for _, _, path in found], np.int64)
        parts = np.zeros((len(found), WINDOW, 3), np.uint64)
        for i, (_, _, path) in enumerate(found):
            parts[i, :len(path)] = path
        window = np.zeros(len(found), np.uint64)
        for n in np.unique(size):
            window[size == n] = window_hashes(parts[size == n, :n, 0].ravel(), int(n))[::n]
        order = np.argsort(window, kind="stable")
        self.window, self.size = window[order], size[order]
        self.item = np.array([f[0] for f in found], np.int64)[order]
        self.place = np.array([f[1] for f in found], np.int64)[order]
        self.symbol, self.words = parts[order, :, 0], parts[order, :, 1:].astype(np.int64)
        self.sizes = np.unique(size).tolist()

    def hits(self, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index of the window, text, first and last words of its symbols) wherever a window occurs."""
        index, text, words = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, WINDOW, 2), np.int64)]
        openers = np.r_[0, np.cumsum(w.opener)]
        for reading in (w.plain, w.named):
            for size in self.sizes:
                if len(reading.symbol) < size:
                    continue
                hashes = window_hashes(reading.symbol, size)
                low = np.searchsorted(self.window, hashes)
                seen = self.window[np.minimum(low, len(self.window) - 1)] == hashes
                ends = reading.end[size - 1:]
                if reading is w.named:  # windows without openers are the same in both readings
                    seen &= openers[ends] > openers[reading.start[:len(hashes)]]
                of_text = np.searchsorted(w.bounds, reading.start[:len(hashes)], "right") - 1
                seen = np.flatnonzero(seen & (ends <= w.bounds[of_text + 1]))  # not on into the next text
                high = np.searchsorted(self.window, hashes[seen], "right")
                times = high - low[seen]
                at = np.repeat(seen, times)
                index.append(np.repeat(high - np.cumsum(times), times) + np.arange(len(at)))
                text.append(of_text[at])
                steps = np.minimum(at[:, None] + np.arange(WINDOW), len(reading.start) - 1)
                words.append(np.stack([reading.start[steps], reading.end[steps] - 1], 2))
        index, text, words = np.concatenate(index), np.concatenate(text), np.concatenate(words)
        return index, text, words

    def agreement(self, value: np.ndarray, index: np.ndarray, words: np.ndarray) -> tuple[float, bool]:
        """Share of the item's repeated values that repeat here too, and whether all words are the item's.

        Names are the same if they begin or end with the same word, as people
        are called by one of their names after the first time.
        """
        used = np.arange(WINDOW) < self.size[index][:, None]
        mine, here, symbol = self.words[index][used], words[used], self.symbol[index][used]
        own = self.value[self.item[index[0]]]
        _, first = np.unique(mine[:, 0], return_index=True)
        mine, here, symbol = mine[first], here[first], symbol[first]
        span = mine[:, 1] - mine[:, 0]
        verbatim = bool((span == here[:, 1] - here[:, 0]).all()) and all(
            (own[mine[:, 0] + np.minimum(i, span)] == value[here[:, 0] + np.minimum(i, span)]).all()
            for i in range(int(span.max()) + 1))
        if not verbatim and (symbol <= NAME).all():
            return 0.0, False  # nothing but placeholders
        seen: dict[int, set[int]] = {}
        same = []
        for a, b in zip(own[mine[symbol <= NAME][:, 1]].tolist(), value[here[symbol <= NAME]].tolist()):
            if a in seen:
                same.append(bool(seen[a] & set(b)))
            seen.setdefault(a, set(b))
        return float(np.mean(same)) if same else 1.0, verbatim


def _search(items: Items):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column(0), []
            for first, w in template_words(batch.column(1)):
                index, text, words = items.hits(w)
                order = np.lexsort((items.item[index], text))
                index, text, words = index[order], text[order], words[order]
                item = items.item[index]
                cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0)) + 1
                starts, ends = np.r_[0, cuts], np.r_[cuts, len(text)]
                enough = ends - starts >= COVERED * items.count[item[starts]] if len(text) else np.zeros(1, bool)
                for a, b in zip(starts[enough], ends[enough]):
                    best = _best_passage(items, w.value, int(w.bounds[text[a]]), index[a:b], words[a:b])
                    if best:
                        out.append((ids[first + int(text[a])].as_py(), items.ids[item[a]], *best))
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*out), [pa.int64(), pa.int64(), pa.float64(), pa.bool_(), pa.int64()])],
                    names=["doc_id", "item_id", "covered", "verbatim", "first_word"])
    return search


def _best_passage(items: Items, value: np.ndarray, begin: int, index: np.ndarray,
                  words: np.ndarray) -> tuple[float, bool, int] | None:
    """The passage that covers most of an item with consistent values, if one covers enough."""
    best, at, place = None, words[:, 0, 0] - begin, items.place[index]
    for grid in (0, SHIFT // 2):  # two grids, so that no passage is cut by both
        lane = (at - items.words[index, 0, 0] + grid) // SHIFT
        for one in np.unique(lane):
            mine = lane == one
            covered = len(np.unique(place[mine])) / items.count[items.item[index[0]]]
            if covered < COVERED or best and covered <= best[0]:
                continue
            consistent, verbatim = items.agreement(value, index[mine], words[mine])
            if consistent >= CONSISTENT:
                best = float(covered), verbatim, int(at[mine].min())
    return best


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text). One row per
    document and item: the share of the item's windows that the best passage
    covers, whether its words are the item's own (else other values were put
    in), and the passage's first word. Null texts and texts without words
    match nothing; an item given twice is reported once. Items are looked for
    in blocks of about BLOCK_ITEMS, each sent to all tasks.
    """
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = Items(sorted((r.item_id or 0, r.text or "") for r in rows.collect()))
        if not items.ids:
            continue
        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _search(items), "doc_id long, item_id long, covered double, verbatim boolean, first_word long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.limit(0).select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("item_id"),
                                    F.lit(0.0).alias("covered"), F.lit(True).alias("verbatim"),
                                    F.lit(0).cast("long").alias("first_word"))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, verbatim or with other values."""
    return find_benchmark_items(spark.read.parquet(table_path(data_dir, "documents")),
                                spark.read.parquet(table_path(data_dir, "benchmark")))

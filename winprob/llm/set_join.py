"""Documents linked by the Jaccard similarity of their word windows.

The universe of windows is partitioned into segments, finer for larger sets.
Two sets of similarity 3/4 or more differ in at most a third of the smaller
one's size, so of enough segments at least one differs in nothing, or in one
window. Each set therefore shows a subset of its segments only: from the first
on, until their allowances exceed the largest possible difference. A segment is
allowed 1 if it must agree exactly. In small sets, where single windows say
little, a segment of two or more windows is allowed 2 and also shown with each
window left out. Windows that very many documents share are allowed 0, as
looking them up costs more than it finds, except by sets that have little else.
Sets that meet are compared by small counts first, which rule out most pairs for
certain, and then exactly, unless other links have already joined them.

Segments that very many sets show only pair each of them with a hub. Where that
leaves a group in several components, the sets outside its largest one are looked
up once more by their rarest windows: similar sets have so much in common that
they share one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winprob.llm.matching import (HELD_KEYS, KeyPacker, PACKED, connected, cuts_for, hash_filter, sharing_pairs,
                                  unsettled)
from winprob.llm.windows import mix, window_hashes, word_hashes
from winprob.session import fresh_dir, table_path

WINDOW = 5
SHARE = (75, 100)        # least intersection over union
NEIGHBOURHOODS = 64      # sets below this size also show segments with a window left out
FREQUENT_SHARE = (1, 250)  # share of a run of documents that makes a window frequent
COUNTS = 128             # least buckets of the counts that each set is first compared by
FREQUENT = 8             # least documents that make a window frequent
SLOT_BITS = 20           # of the table of window counts that tells rare windows from common ones

HASH_BITS = np.uint64(48)  # of a window; the bits above name the text while many are sorted at once


@dataclass
class Sets:
    """The sorted distinct windows of several texts, one after the other."""

    windows: np.ndarray
    bounds: np.ndarray

    def __post_init__(self) -> None:
        self.sizes = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.mixed = mix(self.windows)

    def select(self, keep: np.ndarray) -> "Sets":
        """Only some windows; every text stays, if only as an empty set."""
        return Sets(self.windows[keep], np.r_[0, np.cumsum(keep)][self.bounds])

    def digests(self) -> np.ndarray:
        """One number per set; equal sets have equal numbers."""
        total = np.r_[np.uint64(0), np.cumsum(self.mixed, dtype=np.uint64)]
        return mix(total[self.bounds[1:]] - total[self.bounds[:-1]] + self.sizes.astype(np.uint64))


    def counts(self) -> list[bytes]:
        """Windows per bucket, at most 255. Two sets differ in at least as many windows as in these counts.

        Larger sets have more buckets, as crowded ones would all look alike.
        """
        buckets = COUNTS << np.maximum(0, np.ceil(np.log2(np.maximum(self.sizes, 1) / (4 * COUNTS)))).astype(np.int64)
        ends = np.cumsum(buckets)
        text = self.text
        cell = (ends - buckets)[text] + (self.windows & (buckets.astype(np.uint64) - np.uint64(1))[text]).astype(np.int64)
        found = np.minimum(np.bincount(cell, minlength=ends[-1] if len(ends) else 0), 255).astype(np.uint8).tobytes()
        return [found[end - n:end] for n, end in zip(buckets, ends)]

    def packed(self, i: int) -> bytes:
        """The windows of one set in HASH_BITS bits each."""
        wide = self.windows[self.bounds[i]:self.bounds[i + 1]].astype("<u8").view(np.uint8)
        return wide.reshape(-1, 8)[:, :int(HASH_BITS) // 8].tobytes()


def unpacked(windows: bytes) -> np.ndarray:
    narrow = np.frombuffer(windows, np.uint8).reshape(-1, int(HASH_BITS) // 8)
    return np.pad(narrow, ((0, 0), (0, 8 - narrow.shape[1]))).view("<u8").ravel()


def window_sets(column: pa.Array) -> Iterator[Sets]:
    """The window sets of each run of texts; a text with too few words has one window of all."""
    for _, words, bounds in word_hashes(column):
        length = np.diff(bounds)
        text = np.repeat(np.arange(len(length)), np.maximum(0, length - WINDOW + 1))
        at = np.arange(len(words))
        whole = at + WINDOW <= np.repeat(bounds[1:], length)
        hashes = [window_hashes(words, WINDOW)[at[whole]]] if len(text) else []
        texts = [text]
        for n in range(1, WINDOW):
            short = np.flatnonzero(length == n)
            if len(short):
                hashes.append(window_hashes(words, n)[bounds[short]] + np.uint64(n << 16))
                texts.append(short)
        name = np.concatenate(texts).astype(np.uint64) << HASH_BITS
        keys = np.concatenate(hashes or [name]) >> (np.uint64(64) - HASH_BITS) | name
        keys.sort()
        keys = keys[np.r_[True, keys[1:] != keys[:-1]][:len(keys)]]
        ends = np.searchsorted(keys, np.arange(1, len(length) + 1).astype(np.uint64) << HASH_BITS)
        yield Sets(keys & ((np.uint64(1) << HASH_BITS) - np.uint64(1)), np.r_[0, ends])


def _shown(sets: Sets, sizes: np.ndarray, bands: np.ndarray, salt: int) -> tuple[np.ndarray, ...]:
    """Keys of sets in given size bands and their texts; and which texts' allowances fell short.

    ``sizes`` are those of the full sets, even if ``sets`` lacks frequent windows.
    """
    near = (1 << bands) < NEIGHBOURHOODS
    segments = np.where(bands < 4, 1 << 20, np.where(near, 2 << bands, (1.05 * (1 << bands)).astype(np.int64)))
    segment = (sets.windows >> np.uint64(16)) * segments.astype(np.uint64)[sets.text] >> np.uint64(32)
    new = np.r_[True, (segment[1:] != segment[:-1]) | (sets.text[1:] != sets.text[:-1])][:len(segment)]
    first = np.flatnonzero(new)
    ends = np.append(first[1:], len(segment))[:len(first)]
    text, count = sets.text[first], ends - first
    allowed = np.where(near[text], np.minimum(count, 2), 1)
    before = np.r_[0, np.cumsum(allowed)]
    start = before[np.searchsorted(text, np.arange(len(sizes) + 1))]
    needed = sizes // 3 + 1
    keep = before[:-1] - start[text] < needed[text]
    total = np.r_[np.uint64(0), np.cumsum(sets.mixed, dtype=np.uint64)]
    total = (total[ends] - total[first])[keep]
    name = mix(segment[first] + (((bands * 2 + salt) << 40).astype(np.uint64))[text])[keep]
    keys, owner = mix(total ^ name), text[keep]
    # Segments with one window left out.
    many = near[text[keep]] & (count[keep] > 1)
    if many.any():
        size = count[keep][many]
        inside = np.repeat(first[keep][many] - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
        less = np.repeat(total[many], size) - sets.mixed[inside]
        keys = np.append(keys, mix(less ^ np.repeat(name[many], size)))
        owner = np.append(owner, np.repeat(owner[many], size))
    return keys, owner, np.diff(start) < needed


def segment_keys(sets: Sets, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two sets of similarity 3/4 or more have one in common, and their texts.

    Sets are shown in the band of their size (powers of two) and, if a
    partner may be in the next band, there too.
    """
    sizes = sets.sizes
    rare = sets.select(~_among(sets.windows, frequent)) if len(frequent) else sets
    band = np.frexp(np.maximum(sizes, 1).astype(float))[1] - 1
    keys, texts = [], []
    for step in (0, 1):
        here = (sizes > 0) & ((step == 0) | (4 * sizes >= 3 * (2 << band)))
        some = rare.select(here[rare.text])
        found, owner, short = _shown(some, sizes, band + step, 0)
        keys.append(found)
        texts.append(owner)
        short &= here
        if short.any():
            found, owner, _ = _shown(sets.select(short[sets.text]), sizes, band + step, 1)
            keys.append(found)
            texts.append(owner)
    return np.concatenate(keys), np.concatenate(texts)


def _among(windows: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which windows are among the known, sorted ones."""
    marked = np.zeros(1 << 20, bool)  # a quick first look at the leading bits
    marked[known >> np.uint64(28)] = True
    out = marked[windows >> np.uint64(28)]
    at = np.flatnonzero(out)
    place = np.minimum(np.searchsorted(known, windows[at]), len(known) - 1)
    out[at] = known[place] == windows[at]
    return out


def frequent_windows(docs: DataFrame) -> np.ndarray:
    """Windows that a fair share of some run of documents has; every document is counted.

    A window with that share of all documents has it in one of the runs at
    least, so none is missed if runs have 2,000 documents or more. They only
    decide which segments are looked up, never which documents are linked.
    """
    part, whole = FREQUENT_SHARE

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, size = [], 0, 0

        def frequent() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            return pa.record_batch([pa.array(keys[(n >= FREQUENT) & (whole * n >= part * texts)].view(np.int64))], names=["w"])

        for batch in batches:
            for sets in window_sets(batch.column(0)):
                held.append(sets.windows)
                texts, size = texts + len(sets.sizes), size + len(sets.windows)
                if size >= HELD_KEYS:
                    yield frequent()
                    held, texts, size = [], 0, 0
        yield frequent()

    found = docs.select("text").mapInArrow(count, "w long").distinct().toArrow()
    return np.sort(found["w"].to_numpy().view(np.uint64))


def set_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, counts) of every document."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(s.sizes, s.digests().view(np.int64), s.counts()) for s in window_sets(batch.column(1))]
            size, digest = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
            counts = [c for f in found for c in f[2]]
            yield pa.record_batch([batch.column(0), pa.array(size, pa.int64()), pa.array(digest, pa.int64()),
                                   pa.array(counts, pa.binary())],
                                  names=["doc_id", "n_shingles", "digest", "counts"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, digest long, counts binary")


def _first_seen(digests: np.ndarray, known: set[int]) -> np.ndarray:
    """Which digests are not known yet, each only once; they are known afterwards."""
    new = np.zeros(len(digests), bool)
    for i, digest in enumerate(digests.tolist()):
        if digest not in known:
            known.add(digest)
            new[i] = True
    return new


def _packed_keys(docs: DataFrame, cuts: int, frequent: np.ndarray) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, known = KeyPacker(cuts), set()
        for batch in batches:
            for sets in window_sets(batch.column(0)):
                digests = sets.digests()
                sets = sets.select(_first_seen(digests, known)[sets.text])  # a copy shows nothing new
                keys, texts = segment_keys(sets, frequent)
                packer.add(keys, digests[texts])
                if packer.full():
                    yield packer.pack()
        yield packer.pack()

    return docs.select("text").mapInArrow(pack, PACKED)


def _sets(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(digest, windows) of the documents whose digest may be wanted."""
    shift = np.uint64(64 - int(np.log2(len(wanted))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set()
        for batch in batches:
            out = []
            for sets in window_sets(batch.column(0)):
                digests = sets.digests()
                hits = np.flatnonzero(wanted[digests >> shift])
                for i in hits[_first_seen(digests[hits], known)]:
                    out.append((digests[i], sets.packed(i)))
            if out:
                digests, sets = zip(*out)
                yield pa.record_batch([pa.array(np.array(digests, np.uint64).view(np.int64)),
                                       pa.array(sets, pa.binary())], names=["digest", "windows"])

    return docs.select("text").mapInArrow(keep, "digest long, windows binary").dropDuplicates(["digest"])


def _least_difference(x: list[bytes], y: list[bytes]) -> np.ndarray:
    """In how many windows the sets of each pair differ at least, by their counts."""
    lengths = np.array([(len(a), len(b)) for a, b in zip(x, y)]).reshape(-1, 2)
    out = np.zeros(len(x), np.int64)
    for both in np.unique(lengths, axis=0):
        at = np.flatnonzero((lengths == both).all(1))
        # The finer counts are added up to as many buckets as the coarser ones have.
        folded = [np.frombuffer(b"".join(side[i] for i in at), np.uint8).reshape(len(at), -1, both.min())
                  .sum(1, dtype=np.int64).clip(max=255) for side in (x, y)]
        out[at] = np.abs(folded[0] - folded[1]).sum(1)
    return out


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose counts do not rule out that they are similar, and all hub pairs."""
    part, whole = SHARE
    for batch in batches:
        total = batch["n"].to_numpy() + batch["m"].to_numpy()
        differ = _least_difference(batch["x"].to_pylist(), batch["y"].to_pylist())
        # With a difference of d windows, 2 * intersection = total - d and 2 * union = total + d.
        near = whole * (total - differ) >= part * (total + differ)
        hub = batch["hub"].to_numpy(zero_copy_only=False)
        yield batch.select(["a", "b", "hub"]).append_column("near", pa.array(near)).filter(pa.array(near | hub))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, whole = SHARE
    for batch in batches:
        keep = []
        for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
            both = np.concatenate([unpacked(x), unpacked(y)])
            both.sort()
            common = np.count_nonzero(both[1:] == both[:-1])
            keep.append(whole * common >= part * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _slots(windows: np.ndarray) -> np.ndarray:
    return (windows >> (HASH_BITS - np.uint64(SLOT_BITS))).astype(np.int64)


def _chosen(sets: Sets, wanted: np.ndarray, known: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """Texts whose digest may be wanted and is new, and the digests of all."""
    digests = sets.digests()
    hits = np.flatnonzero(wanted[digests >> np.uint64(64 - int(np.log2(len(wanted))))] & (sets.sizes > 0))
    return hits[_first_seen(digests[hits], known)], digests


def _common_windows(docs: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How often windows occur that a task meets more than once, by their leading bits: a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known, held, size = np.zeros(1 << SLOT_BITS, np.int64), set(), [], 0

        def add() -> None:
            windows, n = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            np.add.at(total, _slots(windows[n > 1]), n[n > 1])

        for batch in batches:
            for sets in window_sets(batch.column(0)):
                keep = np.zeros(len(sets.sizes), bool)
                keep[_chosen(sets, wanted, known)[0]] = True
                held.append(sets.windows[keep[sets.text]])
                size += len(held[-1])
                if size >= HELD_KEYS:
                    add()
                    held, size = [], 0
        add()
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    found = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def rare_window_pairs(docs: DataFrame, ids: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that may be similar and are not joined yet, one of each pair being outside.

    All sets are put in one order, common windows last. Two sets of a and b
    windows that must share m of them have a window in common among the first
    a - m + 1 and b - m + 1. ``ids`` (id, outside) are the sets to look among,
    ``roots`` (id, root) the components so far.
    """
    part, whole = SHARE
    wanted = hash_filter(ids, "id")
    counts = _common_windows(docs, wanted)

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set()
        for batch in batches:
            for sets in window_sets(batch.column(0)):
                chosen, digests = _chosen(sets, wanted, known)
                found = [np.zeros((4, 0), np.int64)]
                for i in chosen:
                    windows = sets.windows[sets.bounds[i]:sets.bounds[i + 1]]
                    size = len(windows)
                    first = np.lexsort((windows, counts[_slots(windows)]))[:size - part * size // whole + 1]
                    found.append(np.stack([windows[first].view(np.int64), np.full(len(first), digests[i]).view(np.int64),
                                           np.full(len(first), size), np.arange(len(first))]))
                yield pa.record_batch(list(map(pa.array, np.concatenate(found, 1))),
                                      names=["window", "id", "size", "place"])

    # Most windows are shown by one set only. They go before anything is joined.
    shown = (docs.select("text").mapInArrow(show, "window long, id long, size long, place long")
             .repartition("window").dropDuplicates(["window", "id"])
             .withColumn("owners", F.count(F.lit(1)).over(Window.partitionBy("window"))).where("owners > 1")
             .drop("owners").join(ids, "id").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")))
    a, b = (shown.select("window", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "size", "place", "root", "outside")])
            for side in "ab")
    common = F.ceil(part * (F.col("size_a") + F.col("size_b")) / (part + whole))
    return (a.where("outside_a").join(b, (a["window"] == b["window"]) & (F.col("root_a") != F.col("root_b"))
                                      & (~F.col("outside_b") | (F.col("id_a") < F.col("id_b")))
                                      & (F.col("place_a") <= F.col("size_a") - common)
                                      & (F.col("place_b") <= F.col("size_b") - common))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def _plausible(pairs: DataFrame, each: DataFrame) -> DataFrame:
    """Compare the sizes and counts of (a, b, hub) pairs; adds near, which hub pairs alone may lack."""
    return (pairs.join(each.withColumnRenamed("digest", "a"), "a")
            .join(each.select(F.col("digest").alias("b"), F.col("n").alias("m"), F.col("x").alias("y")), "b")
            .where("hub or 4 * least(n, m) >= 3 * greatest(n, m)").select("a", "b", "hub", "n", "m", "x", "y")
            .mapInArrow(_near, "a long, b long, hub boolean, near boolean"))


def _compared(docs: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """The pairs whose sets are similar, stored at ``path``."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = _sets(docs, hash_filter(ends, "id"))
    (pairs.join(sets.select(F.col("digest").alias("b"), F.col("windows").alias("y")), "b")
     .join(sets.select(F.col("digest").alias("a"), F.col("windows").alias("x")), "a")
     .select("a", "b", "x", "y").mapInArrow(_similar, "a long, b long").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def link_documents(docs: DataFrame) -> DataFrame:
    """Components of documents whose window sets have a similarity of 3/4 or more.

    ``docs`` has (doc_id, text). Returns doc_id, n_shingles and component_id,
    the smallest doc_id that links lead to. Texts that are null or have no
    words have no windows and are linked with nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    folder = fresh_dir(spark, "set-join")
    set_sizes(docs).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    each = sizes.groupBy("digest").agg(F.first("n_shingles").alias("n"), F.first("counts").alias("x"))
    _plausible(sharing_pairs(_packed_keys(docs, cuts_for(sizes.count()), frequent_windows(docs))),
               each).write.parquet(f"{folder}/pairs")
    found = spark.read.parquet(f"{folder}/pairs")
    pairs = found.where("near")
    # One pair per set joins most groups; after that only pairs between groups matter.
    links = _compared(docs, pairs.groupBy("b").agg(F.min("a").alias("a")), f"{folder}/first")
    roots = connected(links)
    apart = (pairs.join(roots.select(F.col("id").alias("a"), F.col("root").alias("r")), "a", "left")
             .join(roots.select(F.col("id").alias("b"), F.col("root").alias("q")), "b", "left")
             .where(F.coalesce("r", "a") != F.coalesce("q", "b")).select("a", "b").distinct())
    apart.write.parquet(f"{folder}/apart")
    more = _compared(docs, spark.read.parquet(f"{folder}/apart"), f"{folder}/second")
    links = links.unionByName(more)
    # Groups around a hub that are still apart are searched by their rarest windows.
    roots = connected(links)
    unsettled(found.where("hub"), roots).write.parquet(f"{folder}/unsettled")
    ids = spark.read.parquet(f"{folder}/unsettled")
    rest = rare_window_pairs(docs, ids, roots).withColumn("hub", F.lit(False))
    _plausible(rest, each).select("a", "b").write.parquet(f"{folder}/across")
    links = links.unionByName(_compared(docs, spark.read.parquet(f"{folder}/across"), f"{folder}/third"))
    roots = connected(links).withColumnRenamed("id", "digest")
    placed = sizes.drop("counts").join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    first = placed.where(F.col("n_shingles") > 0).groupBy("root").agg(F.min("doc_id").alias("first"))
    return placed.join(first, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-copies of every document."""
    return link_documents(spark.read.parquet(table_path(data_dir, "documents")))

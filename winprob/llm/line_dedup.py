"""Line deduplication across documents, near-copies of lines included.

Two lines are the same if at most EDITS byte edits tell them apart, case aside.
If a line is cut into EDITS + 1 segments, one of them is left untouched by the
edits and occurs in the other line, at a place that the two lengths narrow down
to a few. Lines therefore meet through hashes of segments and of the substrings
that could match one, and are then compared by a bit-parallel edit distance.
Where very many lines share a segment, as variants of one passage do, lines cut
into FINE_PARTS segments meet through all but EDITS of these at once.
Lines below LEAST_BYTES are the same only if they are equal, case aside.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winprob.llm.matching import (KeyPacker, PACKED, connected, cuts_for, hash_filter, pairs_across, sharing_pairs,
                                  unsettled)
from winprob.llm.windows import byte_sums, mix, read_hashes, span_hashes, text_slices, word_spans
from winprob.session import fresh_dir, table_path

EDITS = 2
FINE_PARTS = 12   # segments of lines that share much with very many others
LEAST_BYTES = 20  # in shorter lines two edits change too much; only equal ones are copies


def line_spans(data: np.ndarray, bounds: np.ndarray,
               short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and number within the text of every line of LEAST_BYTES or more.

    With ``short``, also of the shorter lines that are not blank.
    """
    breaks = np.flatnonzero(data == 10)
    # A line begins with its text or behind a line break of the same text.
    inner = breaks + 1
    of_break = np.searchsorted(bounds, breaks, "right") - 1
    starts, text = np.append(bounds[:-1], inner), np.append(np.arange(len(bounds) - 1), of_break)
    order = np.lexsort((starts, text))
    starts, text = starts[order], text[order]
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], bounds[1:][text])
    number = np.arange(len(starts)) - np.searchsorted(text, text)
    keep = ends - starts >= LEAST_BYTES
    if short:
        words = word_spans(data, bounds)[0]
        keep |= np.searchsorted(words, ends) > np.searchsorted(words, starts)
    return starts[keep], ends[keep], text[keep], number[keep]


def segment_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Arrays of one key per line, from the byte sums of their texts; lines within EDITS edits have a key in common.

    For each length that a partner of at most this length may have, and each
    of its segments: the substrings at the places that the segment can have
    moved to, given how many edits may lie before and after it.
    """
    length, parts = ends - starts, EDITS + 1
    for shorter in range(parts):
        other = length - shorter
        for i in range(parts):
            begin, end = other * i // parts, other * (i + 1) // parts
            for shift in range(-i, i + 1):
                if abs(shorter - shift) > EDITS - i:
                    continue
                at = starts + begin + shift
                sound = (at >= starts) & (at + end - begin <= ends)
                at = np.where(sound, at, starts)
                keys = mix(read_hashes(sums, at, at + end - begin) + (other * parts + i).astype(np.uint64))
                yield np.where(sound, keys, np.uint64(0))


def fine_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Like ``segment_keys``, but each key covers all of a line except two segments.

    Two edits touch two of FINE_PARTS segments at most. What lies before both
    stays in place, what lies behind both moves by the difference in length,
    and what lies between them by one byte at most.
    """
    length = ends - starts
    for shorter in range(EDITS + 1):
        other = length - shorter
        cuts = [other * i // FINE_PARTS for i in range(FINE_PARTS + 1)]
        for i, j in combinations(range(FINE_PARTS), 2):
            head = read_hashes(sums, starts, starts + cuts[i])
            tail = read_hashes(sums, starts + cuts[j + 1] + shorter, ends)
            name = ((other * FINE_PARTS + i) * FINE_PARTS + j).astype(np.uint64)
            outer = mix(mix(head + name) + tail)
            for shift in (-1, 0, 1) if j > i + 1 else (0,):
                if j == i + 1:
                    yield outer
                elif abs(shorter - shift) <= 1:
                    yield mix(outer + read_hashes(sums, starts + cuts[i + 1] + shift, starts + cuts[j] + shift))


def within_edits(a: bytes, b: bytes, most: int = EDITS) -> bool:
    """Whether at most ``most`` insertions, deletions and replacements turn a into b."""
    if abs(len(a) - len(b)) > most:
        return False
    begin, end = 0, min(len(a), len(b))
    while begin < end and a[begin] == b[begin]:
        begin += 1
    a, b = a[begin:], b[begin:]
    end = 0
    while end < min(len(a), len(b)) and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not a or not b:
        return len(a) + len(b) <= most
    # Row k of the automaton has bit i set if a[:i] matches the read part of b
    # with k edits; only bits near the diagonal can be set.
    where: dict[int, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 2 << i
    rows = [(2 << k) - 1 for k in range(most + 1)]
    for j, c in enumerate(b, 1):
        band = ((1 << 2 * most + 1) - 1) << max(0, j - most)
        match, above, new = where.get(c, 0), 0, []
        for k, row in enumerate(rows):
            now = (row << 1) & match
            if k:
                now |= above | above << 1 | new[k - 1] << 1
            above = row
            new.append(now & band)
        rows = new
    return bool(rows[most] >> len(a) & 1)


def _packed_keys(docs: DataFrame, cuts: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = KeyPacker(cuts)
        for batch in batches:
            for _, data, bounds in text_slices(batch.column(0)):
                starts, ends, _, _ = line_spans(data, bounds)
                sums = byte_sums(data)
                lines, first = np.unique(read_hashes(sums, starts, ends), return_index=True)
                for keys in segment_keys(sums, starts[first], ends[first]):
                    packer.add(keys[keys > 0], lines[keys > 0])
                if packer.full():
                    yield packer.pack()
        yield packer.pack()

    return docs.select("text").mapInArrow(pack, PACKED)


def _line_texts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(line, bytes) of the lines whose hash may be wanted."""
    shift = np.uint64(64 - int(np.log2(len(wanted))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_slices(batch.column(0)):
                starts, ends, _, _ = line_spans(data, bounds)
                lines, first = np.unique(span_hashes(data, starts, ends), return_index=True)
                hits = wanted[lines >> shift]
                texts = [data[a:b].tobytes().lower() for a, b in zip(starts[first[hits]], ends[first[hits]])]
                yield pa.record_batch([pa.array(lines[hits].view(np.int64)), pa.array(texts, pa.binary())],
                                      names=["line", "bytes"])

    return docs.select("text").mapInArrow(keep, "line long, bytes binary").dropDuplicates(["line"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [within_edits(x, y) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _fine_packed_keys(texts: DataFrame, cuts: int) -> DataFrame:
    """Packed ``fine_keys`` of (line, bytes)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = KeyPacker(cuts)
        for batch in batches:
            lines = batch.column(0).to_numpy().view(np.uint64)
            for first, data, bounds in text_slices(batch.column(1)):
                for keys in fine_keys(byte_sums(data), bounds[:-1], bounds[1:]):
                    packer.add(keys, lines[first:first + len(keys)])
                    if packer.full():
                        yield packer.pack()
        yield packer.pack()

    return texts.select("line", "bytes").mapInArrow(pack, PACKED)


def _compared(texts: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """The pairs of lines within EDITS edits, stored at ``path``."""
    (pairs.join(texts.select(F.col("line").alias("b"), F.col("bytes").alias("y")), "b")
     .join(texts.select(F.col("line").alias("a"), F.col("bytes").alias("x")), "a")
     .select("a", "b", "x", "y").mapInArrow(_alike, "a long, b long").write.parquet(path))
    return pairs.sparkSession.read.parquet(path)


def line_classes(docs: DataFrame) -> DataFrame:
    """(line, root): the class of every line that has a near-copy, by line hashes."""
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "lines")
    cuts = 4 * cuts_for(docs.count())

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    pairs = stored(sharing_pairs(_packed_keys(docs, cuts)), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    links = _compared(_line_texts(docs, hash_filter(ends, "id")), pairs.select("a", "b"), f"{folder}/links")
    apart = stored(unsettled(pairs.where("hub"), connected(links)), "apart")
    if not apart.isEmpty():
        # Large groups are searched again by keys that tell their lines apart.
        found = _line_texts(docs, hash_filter(apart, "id"))
        texts = stored(found.join(apart.select(F.col("id").alias("line")), "line", "left_semi"), "texts")
        pairs = stored(sharing_pairs(_fine_packed_keys(texts, cuts)), "fine-pairs")
        links = links.unionByName(_compared(texts, pairs.select("a", "b"), f"{folder}/fine-links"))
        rest = stored(pairs_across(pairs.where("hub"), connected(links)), "across")
        links = links.unionByName(_compared(texts, rest, f"{folder}/more"))
    return connected(links).withColumnRenamed("id", "line")


def line_places(docs: DataFrame) -> DataFrame:
    """(line, doc_id, number, size) of every line but short blank ones."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, bounds in text_slices(batch.column(1)):
                starts, ends, text, number = line_spans(data, bounds, short=True)
                yield pa.record_batch(
                    [pa.array(span_hashes(data, starts, ends).view(np.int64)), ids.take(pa.array(first + text)),
                     pa.array(number, pa.int32()), pa.array(ends - starts, pa.int64())],
                    names=["line", "doc_id", "number", "size"])

    return docs.select("doc_id", "text").mapInArrow(places, "line long, doc_id long, number int, size long")


def remove_repeated_lines(docs: DataFrame, largest_share: float = 1.0) -> DataFrame:
    """Keep the first occurrence of every line among all documents.

    ``docs`` has doc_id, text and any other columns. Lines are classed with
    their near-copies; a class stays where it occurs first, by doc_id and line
    number. Documents of which more than ``largest_share`` (by bytes) would go
    are copies as a whole rather than carriers of repeated lines and stay as
    they are. Adds lines_removed. Null texts and short blank lines stay.
    Rows that repeat a doc_id have the same lines removed.
    """
    docs = docs.drop("lines_removed").withColumn("doc_id", F.col("doc_id").cast("long"))
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "line-places")
    line_places(docs).join(line_classes(docs), "line", "left").select(
        F.coalesce("root", "line").alias("root"), "doc_id", "number", "size").write.parquet(folder)
    places = spark.read.parquet(folder)
    first = (places.groupBy("root").agg(F.min(F.struct("doc_id", "number")).alias("first"),
                                        F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    gone = (places.join(first, "root").where(F.struct("doc_id", "number") != F.col("first"))
            .groupBy("doc_id").agg(F.collect_set("number").alias("_gone"), F.sum("size").alias("_bytes")))
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_gone", i)), "\n")
    cut = F.col("_bytes") <= F.octet_length("text") * largest_share
    return (docs.join(gone, "doc_id", "left")
            .withColumn("lines_removed", F.when(cut, F.size("_gone")).otherwise(0))
            .withColumn("text", F.when(cut, kept).otherwise(F.col("text")))
            .select(*docs.columns, "lines_removed"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeated_lines(docs)

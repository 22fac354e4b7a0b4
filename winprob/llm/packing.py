"""Packing of documents into token sequences of one length.

Each document becomes token ids and an end mark. Full sequences are cut from
its front; what remains is packed with the remainders of other documents of the
same task by multiway differencing, which gives near-equal windows. Tasks need
nothing from each other, so packing moves no rows.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winprob.session import table_path

CAPACITY = 1024
PIECE = 256          # longest piece of a remainder; small pieces balance better
GROUP_PIECES = 768   # pieces packed together
END = 0
CACHED_WORDS = 400_000

# How byte-level BPE vocabularies of this family split text before merging.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

PACKED = ("doc_id long, start long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def differencing(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """Deal sizes into windows of near-equal sums (Karmarkar-Karp).

    Every size starts as a partition of its own. The two partitions with the
    largest imbalance are merged, the fullest windows of one with the emptiest
    of the other, until one is left. Returns the window of each size and the
    largest sum.
    """
    n = len(sizes)
    left, right = np.full(n + n * windows, -1), np.full(n + n * windows, -1)
    heap, made = [], n
    for i, size in enumerate(sizes):
        sums, parts = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], parts[-1] = size, i  # sums ascend
        heap.append((-int(size), i, sums, parts))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, parts = heapq.heappop(heap)
        _, _, other, more = heapq.heappop(heap)
        sums, more = sums + other[::-1], more[::-1]
        both = (parts >= 0) & (more >= 0)
        new = made + np.arange(np.count_nonzero(both))
        left[new], right[new] = parts[both], more[both]
        made += len(new)
        parts = np.where(parts < 0, more, parts)
        parts[both] = new
        by_sum = np.argsort(sums, kind="stable")
        sums, parts = sums[by_sum], parts[by_sum]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), order, sums, parts))
    window = np.empty(n, np.int64)
    for w, root in enumerate(heap[0][3]):
        todo = [root] if root >= 0 else []
        while todo:
            node = todo.pop()
            if node < n:
                window[node] = w
            else:
                todo += [left[node], right[node]]
    return window, int(heap[0][2][-1])


def near_equal_windows(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Window of each size, with as few windows as keep every sum within capacity."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window, largest = differencing(sizes, windows)
        if largest <= capacity:
            return window
        windows += 1


def byte_level_encoding(path: str):
    """The byte-level tokenizer file at ``path`` as a tiktoken encoding.

    Both libraries give the same ids; tiktoken starts a short text much faster.
    """
    import tiktoken
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    # Byte-level files write each byte as one printable character: printable
    # bytes as themselves, the others as the characters from 256 on, in order.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, word)): i
             for word, i in model["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("packing", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class WordTokens(dict):
    """Token ids of texts, encoding frequent space-separated parts only once.

    Tokens of this kind of vocabulary never cross a single blank between two
    words. Texts in which blanks meet other white space, or which hold a
    special token, are encoded as a whole.
    """

    _whole = re.compile(r"\s \s|  |<\|| $")

    def __init__(self, path: str):
        super().__init__()
        self.encoding = byte_level_encoding(path)

    def __missing__(self, part: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(" " + part)).tobytes()
        if len(self) < CACHED_WORDS:
            self[part] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        if self._whole.search(text):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4")
        head, *rest = text.split(" ")
        first = array("I", self.encoding.encode_ordinary(head)).tobytes()
        return np.frombuffer(first + b"".join(map(self.__getitem__, rest)), "<u4")


def _pack(tokenizer: str, capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordTokens(tokenizer)
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []

        def packed(rows: list[tuple]) -> list[tuple]:
            nonlocal sequence
            if not rows:
                return []
            window = near_equal_windows(np.array([len(r[2]) for r in rows]), capacity)
            out, offset, base = [], np.zeros(window.max() + 1, np.int64), sequence
            used = {w: i for i, w in enumerate(np.unique(window))}
            for row, w in zip(rows, window):
                out.append((*row, base + used[w], int(offset[w])))
                offset[w] += len(row[2])
            sequence += len(used)
            return out

        def table(rows: list[tuple]) -> pa.RecordBatch:
            doc, start, ids, total, seq, offset = zip(*rows)
            return pa.record_batch(
                [pa.array(doc, pa.int64()), pa.array(start, pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(total, pa.int64()),
                 pa.array(seq, pa.int64()), pa.array(offset, pa.int64())],
                names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            out: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(cache.ids(text.as_py() or ""), np.uint32(END)).astype("<u4")
                full = len(ids) // capacity * capacity
                for start in range(0, full, capacity):
                    out.append((doc, start, ids[start:start + capacity], len(ids), sequence, 0))
                    sequence += 1
                waiting += [(doc, start, ids[start:start + PIECE], len(ids))
                            for start in range(full, len(ids), PIECE)]
                while len(waiting) >= GROUP_PIECES:
                    out += packed(waiting[:GROUP_PIECES])
                    del waiting[:GROUP_PIECES]
                if len(out) >= 4096:
                    yield table(out)
                    out = []
            if out:
                yield table(out)
        if waiting:
            yield table(packed(waiting))
    return pack


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack (doc_id, text) into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    One row per piece: the document, where the piece starts in it, its ids as
    little-endian 32-bit numbers, the document's length with its end mark, and
    sequence and offset of the piece. A null or empty text is its end mark
    alone. Repeated rows are packed as often as they occur.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pack(tokenizer, capacity), PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, with checksums of the pieces."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return packed_sequences(docs, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

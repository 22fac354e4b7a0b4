"""Pairs of owners that share a key, and connected components of such pairs.

Similarity joins describe every text by many 64-bit keys, of which two similar
texts share at least one. Sending each key as a row of its own would cost more
than all other work, so tasks send packed arrays, cut by the leading bits of
the keys, and each cut is searched for repeated keys at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winprob.session import fresh_dir

HELD_KEYS = 1 << 21    # keys a task holds before it passes them on
SMALL_GROUP = 32       # owners of one key that are all compared with each other
HUBS = 4               # owners that a larger group is first compared with, by key
PACKED = "cut int, keys binary, owners binary"


def cuts_for(rows: int) -> int:
    """Number of key cuts, a power of two, for a table of so many documents."""
    return max(64, 1 << (rows // 4096).bit_length())


class KeyPacker:
    """Collects (key, owner) arrays in a task and packs them by cut."""

    def __init__(self, cuts: int):
        self.bits, self.keys, self.owners, self.size = int(np.log2(cuts)), [], [], 0

    def add(self, keys: np.ndarray, owners: np.ndarray) -> None:
        self.keys.append(keys)
        self.owners.append(owners)
        self.size += len(keys)

    def full(self) -> bool:
        return self.size >= HELD_KEYS

    def pack(self) -> pa.RecordBatch:
        keys = np.concatenate(self.keys) if self.keys else np.zeros(0, np.uint64)
        owners = np.concatenate(self.owners) if self.owners else np.zeros(0, np.uint64)
        self.keys, self.owners, self.size = [], [], 0
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        cut = (keys >> np.uint64(64 - self.bits)).astype(np.int32)
        # The cut holds the leading bits; 32 more tell keys apart well enough for candidates.
        short = ((keys << np.uint64(self.bits)) >> np.uint64(32)).astype("<u4")
        names, first = np.unique(cut, return_index=True)
        ends = np.append(first[1:], len(keys))
        return pa.record_batch(
            [pa.array(names, pa.int32()),
             pa.array([short[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
             pa.array([owners[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())],
            names=["cut", "keys", "owners"])


def _pairs_of_cut(cut: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(cut["keys"].to_pylist()), "<u4")
    owners = np.frombuffer(b"".join(cut["owners"].to_pylist()), "<u8")
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    repeated = np.zeros(len(keys), bool)  # most keys occur once
    same = keys[1:] == keys[:-1]
    repeated[1:] |= same
    repeated[:-1] |= same
    keys, owners = keys[repeated], owners[repeated]
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])][:len(keys)]
    keys, owners = keys[new], owners[new]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    sizes = np.diff(np.append(starts, len(keys)))
    none = np.zeros((0, 3), np.uint64)
    found = [none]
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    k, o = keys[small], owners[small]
    for step in range(1, SMALL_GROUP):
        hit = np.flatnonzero(k[step:] == k[:-step]) if len(k) > step else np.zeros(0, np.int64)
        if not len(hit):
            break
        found.append(np.stack([o[hit], o[hit + step], np.zeros(len(hit), np.uint64)], 1))
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        hub = owners[start + int(keys[start]) % HUBS]
        members = owners[start:start + size]
        members = members[members != hub]
        found.append(np.stack([np.full(len(members), hub), members, np.ones(len(members), np.uint64)], 1))
    pairs = np.concatenate(found)
    if len(pairs):
        pairs = pairs[np.lexsort(pairs.T[::-1])]
        pairs = pairs[np.r_[True, (pairs[1:] != pairs[:-1]).any(1)]]
    return pa.table([pa.array(pairs[:, 0].copy().view(np.int64)), pa.array(pairs[:, 1].copy().view(np.int64)),
                     pa.array(pairs[:, 2] > 0)], names=["a", "b", "hub"])


def sharing_pairs(packed: DataFrame) -> DataFrame:
    """Distinct pairs (a, b, hub) of owners with a common key.

    All owners of a key are paired if they are few. A key of many owners
    pairs each of them (b) with one of a few hubs (a), chosen by the key, so
    that the number of pairs stays in proportion to the number of keys; hub is
    true for these. ``pairs_across`` gives the pairs that this leaves out.
    """
    return packed.groupBy("cut").applyInArrow(_pairs_of_cut, "a long, b long, hub boolean").distinct()


def _groups_apart(hubs: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hub, id, root) of all owners around hubs, and (hub, main) of the groups in several components."""
    members = hubs.select(F.col("a").alias("hub"), F.explode(F.array("a", "b")).alias("id")).distinct()
    placed = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    main = (placed.groupBy("hub", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("hub")
            .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("parts"))
            .where(F.col("parts") > 1).drop("parts"))
    return placed, main


def unsettled(hubs: DataFrame, roots: DataFrame) -> DataFrame:
    """(id, outside) of the owners whose group around a hub is not one component yet.

    outside is true for those that lie outside the largest component of such a
    group. Of two owners of one group that are not joined yet, at least one does.
    """
    placed, main = _groups_apart(hubs, roots)
    return placed.join(main, "hub").groupBy("id").agg(F.max(F.col("root") != F.col("main")).alias("outside"))


def pairs_across(hubs: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (a, b) of owners around one hub that no links join yet.

    ``hubs`` has the hub pairs (a, b), ``roots`` the components (id, root)
    that the links found so far make. Owners that share a key share a hub, so
    together with ``sharing_pairs`` every pair with a common key is compared or
    joined already. Groups that have become one component cost nothing here.
    """
    placed, main = _groups_apart(hubs, roots)
    outside = (placed.join(main, "hub").where(F.col("root") != F.col("main"))
               .select("hub", F.col("id").alias("other"), F.col("root").alias("apart")))
    return (outside.join(placed, "hub").where(F.col("root") != F.col("apart"))
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def hash_filter(ids: DataFrame, column: str, bits: int = 23) -> np.ndarray:
    """A bitmap of fixed size that says which ids may be in the table: 2**bits bits."""
    slot = F.shiftrightunsigned(F.col(column), 64 - bits)
    pages = (ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    size = 1 << 15
    found = np.zeros((1 << bits) + size, bool)
    for page in pages:  # pages count from 1 for positive numbers, and 0 is the number 0
        one = np.unpackbits(np.frombuffer(page.bits, np.uint8), bitorder="little")
        start = (page.page - 1) * size + 1 if page.page > 0 else 0
        found[start:start + size] |= one[:max(0, len(found) - start)].astype(bool)
    return found[:1 << bits]


def connected(links: DataFrame) -> DataFrame:
    """(id, root) of every id in the links (a, b); the root is the component's smallest id.

    Alternates large-star and small-star steps, each of which points ids at
    smaller neighbours, until nothing changes. Every step is written to shared
    storage, so a lost executor costs one step at most.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")

    def stored(edges: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        edges.distinct().write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return edges, tuple(state)

    big, low = F.greatest("a", "b"), F.least("a", "b")
    edges, state = stored(links.where(F.col("a") != F.col("b")).select(big.alias("a"), low.alias("b")), 0)
    step = 0
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = (both.where(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        # Ids that are their own minimum keep their larger neighbours through the line above.
        large = large.where(F.col("a") != F.col("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = (small.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
        step += 1
        edges, new = stored(small, step)
        if new == state:
            break
        state = new
    return edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "id").unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())

"""Hierarchical sharding: every row descends a weighted tree of regions, racks and shards.

At each level a row draws a number for every child from a hash of its key and
the child's name, scaled by the child's weight, and enters the child with the
highest draw. When weights change, only draws of the changed subtrees change,
so rows move only into or out of those.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winprob.session import table_path

RACK_SHARDS, REGION_RACKS = 4, 2
SLOT_BUCKETS = 1 << 16


@dataclass
class Node:
    """A region, rack or shard; a shard is a node without children."""

    name: str
    weight: float = 1.0
    children: list["Node"] = field(default_factory=list)
    shard: int = -1

    def total(self) -> float:
        return sum(c.total() for c in self.children) if self.children else self.weight


def even_tree(shards: int) -> Node:
    """Equal shards, four to a rack and two racks to a region.

    Shards are numbered so that the first shard beyond full regions opens a
    region of its own; it then takes rows only into itself.
    """
    leaves = [Node(f"shard-{i}", shard=i) for i in range(shards)]
    racks = [Node(f"rack-{i // RACK_SHARDS}", children=leaves[i:i + RACK_SHARDS])
             for i in range(0, shards, RACK_SHARDS)]
    regions = [Node(f"region-{i // REGION_RACKS}", children=racks[i:i + REGION_RACKS])
               for i in range(0, len(racks), REGION_RACKS)]
    return Node("all", children=regions)


def shard_of(key: Column, tree: Node) -> Column:
    """The shard that ``key`` reaches. A null key is a key like any other."""
    if not tree.children:
        return F.lit(tree.shard)
    text = F.coalesce(key.cast("string"), F.lit("\0null"))
    draws = []
    for i, child in enumerate(tree.children):
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(child.name), text), 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((F.log(unit) / child.total()).alias("draw"), F.lit(i).alias("child")))
    if len(draws) == 1:
        return shard_of(key, tree.children[0])
    winner = F.greatest(*draws)["child"]
    out = F.when(winner == 0, shard_of(key, tree.children[0]))
    for i, child in enumerate(tree.children[1:], 1):
        out = out.when(winner == i, shard_of(key, child))
    return out


def with_slots(rows: DataFrame, shard: str, key: str, ties: list[str]) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in hash order of ``key``.

    Shards are cut into hash buckets: rows are numbered inside their bucket,
    and buckets start where the counts of earlier ones end, so no task holds
    a whole shard.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(SLOT_BUCKETS))
    rows = rows.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(shard, "_bucket").count()
              .select(shard, "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(shard, "_bucket").orderBy(key, *ties)
    return (rows.withColumn("_n", F.row_number().over(inside)).join(starts, [shard, "_bucket"])
            .withColumn("slot", F.col("_start") + F.col("_n") - 1).drop("_bucket", "_start", "_n"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more.

    Only doc_id and the number of shards decide. ``size`` is the text's UTF-8
    length plus one separator byte; a null text has size 1 and no checksum of
    its own but that of the empty text.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), even_tree(shards)).alias("shard"),
        shard_of(F.col("doc_id"), even_tree(shards + 1)).alias("grown_shard"))
    return with_slots(docs, "shard", "doc_id", ["size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

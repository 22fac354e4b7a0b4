"""Exact top-k search by inner product, in tiles of queries and shards.

Queries are dealt into blocks and candidate vectors into shards. One task
multiplies one block with one shard and keeps each query's best rows of that
tile; the short lists are then merged level by level, so no task ever holds
more than one tile or a few short lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winprob.session import table_path

BLOCK_QUERIES = 8192   # queries of one tile
SHARD_ROWS = 16384     # candidates of one tile
LEAST_SHARDS = 48      # so that small tables use all executors as well
MERGE_LISTS = 32       # short lists merged per task and level
CELLS = 1 << 21        # scores held at a time
LARGEST = float(1 << 24)  # components beyond this have no exact integer product

HITS = "query_id long, vec_id long, score long, shard int"


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): components as floor(scale * x).

    Vectors that are null, or that hold a null, non-finite or larger than
    2**24 / scale component, are left out.
    """
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (
        F.abs(x.cast("double")) * scale <= LARGEST))  # NaN sorts above every number
    return (vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull())
            .where(sound).select(F.col("vec_id").cast("long"), v.cast("array<int>").alias("v")))


def _matrices(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a tile by number of components, ids ascending."""
    rows = table["v"].combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    ids, flat = table["vec_id"].to_numpy(), rows.flatten().to_numpy(zero_copy_only=False)
    starts = np.r_[0, np.cumsum(sizes)][:-1]
    found = {}
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        at = at[np.argsort(ids[at], kind="stable")]
        found[int(size)] = ids[at], flat[starts[at][:, None] + np.arange(size)].astype(np.float64)
    return found


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, best first, ties to the earlier position."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.argsort(-scores[at], kind="stable")][:k]


def _search_tile(k: int):
    def search(key: tuple, tile: pa.Table) -> pa.Table:
        out = []
        shards = _matrices(tile.filter(pc.invert(tile["query"])))
        for size, (query_ids, q) in _matrices(tile.filter(tile["query"])).items():
            if size not in shards:
                continue
            ids, v = shards[size]
            step = max(1, CELLS // len(ids))
            for first in range(0, len(q), step):
                # Doubles hold these sums exactly while they stay below 2**53.
                scores = q[first:first + step] @ v.T
                for query, row in zip(query_ids[first:first + step], scores):
                    at = _best(row, k + 1)  # one more, as the query may meet itself
                    at = at[ids[at] != query][:k]
                    out.append((np.full(len(at), query), ids[at], row[at].astype(np.int64)))
        parts = [np.concatenate(x) if out else np.zeros(0, np.int64) for x in zip(*out)] \
            or [np.zeros(0, np.int64)] * 3
        shard = np.full(len(parts[0]), key[1].as_py(), np.int32)
        return pa.table([*parts, shard], names=["query_id", "vec_id", "score", "shard"])
    return search


def _keep_best(hits: DataFrame, by: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for every query.

    Both sides have (vec_id, v) with v an integer array, as ``quantised``
    gives. A query is not matched with its own vec_id; vectors of another
    length are not compared with it. Returns query_id, rank (from 1), vec_id,
    score; equal scores go to the smaller vec_id. Queries with fewer than k
    candidates get all of them, queries with none get no row.
    """
    n, m = vectors.count(), queries.count()
    shards = max(-(-n // SHARD_ROWS), min(LEAST_SHARDS, -(-n // 64)), 1)
    blocks = max(-(-m // BLOCK_QUERIES), 1)
    mine = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    left = queries.select("vec_id", "v", F.lit(True).alias("query"), mine.alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    right = vectors.select("vec_id", "v", F.lit(False).alias("query"), dealt.alias("shard"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    hits = left.unionByName(right).groupBy("block", "shard").applyInArrow(_search_tile(k), HITS)
    while shards > MERGE_LISTS:
        shards = -(-shards // MERGE_LISTS)
        hits = _keep_best(hits.withColumn("shard", F.pmod("shard", F.lit(shards))),
                          ["query_id", "shard"], k)
    return _keep_best(hits, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = quantised(spark.read.parquet(table_path(data_dir, "embeddings")))
    return search(vectors.where(F.col("vec_id") % 50 == 0), vectors)

"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which a few pivots lie nearest to it.
Near vectors see the pivots in nearly the same order.  Each shard of the vectors
keeps an inverted file per pivot: the vectors that have it among their nearest
pivots, with its rank there.  A query walks the files of its own nearest pivots
and so gets the footrule distance between its pivot order and that of every
vector it shares a pivot with.  The best of them are reranked by exact distance,
and the shards' results are merged.

Pivots come from a bounded sample; every vector is indexed.  Queries meet the
shards in blocks, so neither side is ever gathered whole.

Defined results: vectors that are null, zero, or hold a null or non-finite
component take no part; nor do vectors whose length differs from the usual one.
Repeated rows count once.  Equal distances are ordered by vector id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.llm.common import columns_of

N_PIVOTS = 256
#: Ranks kept of each vector's pivot order.
N_RANKS = 64
#: Share of a shard that is reranked by exact distance, and the least number of vectors.
RERANK_SHARE = 0.1
RERANK_LEAST = 1000
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 8_192


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a finite, non-zero vector of the usual length, as ``vec_id, embedding array<double>``."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull()
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
        & F.exists("embedding", lambda x: x != 0)
    )
    return rows.where(F.size("embedding") == rows.select(F.mode(F.size("embedding"), True)).scalar())


class PermutationIndex:
    """The pivot inverted files of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray) -> None:
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        self.ranks = min(N_RANKS, len(pivots))
        order = self.pivot_order(vectors)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        self.posted, self.rank = np.divmod(by_pivot, self.ranks)
        self.starts = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def pivot_order(self, vectors: np.ndarray) -> np.ndarray:
        distances = (self.pivots**2).sum(1) - 2 * vectors @ self.pivots.T
        return np.argsort(distances, axis=1, kind="stable")[:, : self.ranks]

    def candidates(self, order: np.ndarray) -> np.ndarray:
        """Positions of the vectors with the smallest footrule distance to a query's pivot order.

        A pivot outside the kept ranks counts as ranked right after them.  The
        distance is then a constant less twice the sum, over shared pivots, of
        the kept ranks minus the larger of both ranks.
        """
        files = [slice(self.starts[p], self.starts[p + 1]) for p in order]
        shared = np.concatenate([self.ranks - np.maximum(self.rank[f], r) for r, f in enumerate(files)])
        nearness = np.bincount(np.concatenate([self.posted[f] for f in files]), shared, len(self.ids))
        n = max(RERANK_LEAST, math.ceil(RERANK_SHARE * len(self.ids)))
        return np.argsort(-nearness, kind="stable")[:n]

    def search(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        found = self.candidates(order)
        found = found[self.ids[found] != query_id]
        distance = np.sqrt(((self.vectors[found] - query) ** 2).sum(1))
        best = np.lexsort((self.ids[found], distance))[:k]
        return self.ids[found][best], distance[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, itself left out.

    Both inputs hold ``vec_id, embedding``.  Of equal vectors only the ``k + 1``
    smallest ids can ever be among the ``k`` nearest of a query, so the index
    keeps only these: a vector repeated very often costs no more than others.
    """
    vectors, queries = usable(vectors), usable(queries).distinct()
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = vectors.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    sample = indexed.where("copy = 1").orderBy(F.xxhash64("vec_id"), "vec_id").limit(N_PIVOTS)
    pivots = np.array([r["embedding"] for r in sample.select("embedding").collect()])
    n_shards = math.ceil(max(vectors.count(), 1) / SHARD_VECTORS)
    n_blocks = math.ceil(max(queries.count(), 1) / BLOCK_QUERIES)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = shard.sort_values("vec_id")
        index = PermutationIndex(shard["vec_id"].to_numpy(), np.stack(shard["embedding"]), pivots)
        wanted = np.stack(block["embedding"])
        orders = index.pivot_order(wanted)
        found = [index.search(i, q, o, k) for i, q, o in zip(block["vec_id"], wanted, orders)]
        return pd.DataFrame(
            {
                "query_id": np.repeat(block["vec_id"].to_numpy(), [len(ids) for ids, _ in found]),
                "vec_id": np.concatenate([ids for ids, _ in found]),
                "score": np.concatenate([scores for _, scores in found]),
            }
        )

    shards = dealt(indexed.drop("copy"), "shard", n_shards, "block", n_blocks).groupBy("shard", "block")
    blocks = dealt(queries, "block", n_blocks, "shard", n_shards).groupBy("shard", "block")
    found = shards.cogroup(blocks).applyInPandas(search, "query_id LONG, vec_id LONG, score DOUBLE")
    by_nearness = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by_nearness))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def neighbours_of_every_hundredth(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every vector whose id is divisible by 100, among all vectors."""
    vectors = columns_of(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))

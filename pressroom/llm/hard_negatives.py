"""Hard negatives for contrastive training, by threshold joins over an inverted index.

Positives of an anchor are its nearest rows of the same label, by inner product.  A
hard negative has another label and a score a little below a positive's, so it misleads
a model without being a missed positive.

Rows are dealt into shards.  A shard answers one question exactly: which rows reach a
score of at least t with this anchor?

* An inverted index lists the rows that matter for each group of dimensions.  The last
  dimensions of a row, whose norm alone can't reach t with any anchor, are left out.
* Partial scores are accumulated over the lists.  After each group a row goes if the
  norms of what remains of both vectors can't lift it to t any more.
* The scores of the rows left are computed exactly.

The threshold starts high, where almost everything is pruned, and is lowered for an
anchor until its windows are full or hold all rows that belong there.  Shards return a
few rows for each window, of which Spark keeps the best; so results are exact.

Defined results: rows with a null id, label or vector, or with a null or non-finite component,
take no part.  A shorter vector counts as if filled up with zeros.  Of rows that repeat an id, the
one with the smallest label and vector counts.  Scores are 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressroom.llm.common import stored

WINDOW_ROWS = 5
#: A negative has at least this percentage of the positive's score.
LEAST_PERCENT = 80
SCALE = 256
SHARD_ROWS = 1 << 16
BLOCK_ANCHORS = 1 << 16
#: Dimensions are listed and accumulated in groups.
GROUP = 8
#: Thresholds, as shares of the largest score that the norms of an anchor and of the shard allow.
LEVELS = (0.6, 0.4, 0.3, 0.2, 0.1, 0.0, -1.0)


def integer_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` of the usable rows of ``vec_id, label, embedding``, in whole ``scale``-ths, rounded down."""
    vector = F.col("embedding")
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & vector.isNotNull() & ~unusable)
    return (
        usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
        .select("vec_id", "row.*")
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    filled = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(filled, vectors):
        row[: len(vector)] = vector
    return filled


def _norms_from(vectors: np.ndarray) -> np.ndarray:
    """The norm of what remains of each vector from each group of dimensions on, slightly rounded up."""
    squares = np.add.reduceat(vectors.astype(np.float64) ** 2, np.arange(0, vectors.shape[1], GROUP), axis=1)
    remaining = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-9)
    return np.pad(remaining, ((0, 0), (0, 1)))


class ThresholdIndex:
    """The rows of a shard, listed for scores of at least ``least`` times an anchor's norm."""

    def __init__(self, vectors: np.ndarray, norms: np.ndarray, least: float):
        listed = (norms[:, :-1] >= least).sum(1)
        # Rows with the longest listed part come first, so each list is the start of this order.
        self.order = np.argsort(-listed, kind="stable")
        self.lengths = [int((listed > g).sum()) for g in range(norms.shape[1] - 1)]
        self.vectors, self.norms = vectors[self.order], norms[self.order]

    def reaching(self, anchor: np.ndarray, remaining: np.ndarray, threshold: float, eligible: np.ndarray) -> np.ndarray:
        """Rows of the shard, out of ``eligible``, that may reach the threshold: all that do, and few others."""
        rows = np.flatnonzero(eligible[self.order[: self.lengths[0]]])
        partial, settled = np.zeros(len(rows)), []

        def near(group: int, rows: np.ndarray, partial: np.ndarray) -> np.ndarray:
            return partial + self.norms[rows, group] * remaining[group] >= threshold - 1e-6

        for group, length in enumerate(self.lengths):
            n, dims = np.searchsorted(rows, length), slice(group * GROUP, (group + 1) * GROUP)
            settled.append(rows[n:][near(group, rows[n:], partial[n:])])  # the rest of these rows isn't listed
            rows, partial = rows[:n], partial[:n] + self.vectors[rows[:n], dims] @ anchor[dims]
            keep = near(group + 1, rows, partial)
            rows, partial = rows[keep], partial[keep]
        return self.order[np.concatenate([*settled, rows])]


class Shard:
    """Rows with an index for each threshold that anchors have asked for."""

    def __init__(self, rows: pd.DataFrame, width: int):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = _matrix(rows["vector"], width)
        self.by_energy = np.argsort(-(self.vectors.astype(np.float64) ** 2).sum(0), kind="stable")
        self.vectors = self.vectors[:, self.by_energy]
        self.norms = _norms_from(self.vectors)
        self.indexes: dict[float, ThresholdIndex] = {}

    def _index(self, level: float) -> ThresholdIndex:
        if level not in self.indexes:
            self.indexes[level] = ThresholdIndex(self.vectors, self.norms, level * self.norms[:, 0].max())
        return self.indexes[level]

    def best(self, anchor_id: int, label: int, vector: np.ndarray, same_label: bool, windows: list[tuple[float, float]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, ids and scores of the ``k`` best rows in it: highest first, then smallest id."""
        vector = vector[self.by_energy]
        remaining = _norms_from(vector[None])[0]
        eligible = ((self.labels == label) == same_label) & (self.ids != anchor_id)
        possible = [window for window in windows if window[0] <= window[1]]
        lowest, highest = min((low for low, _ in possible), default=math.inf), max((high for _, high in possible), default=-math.inf)
        for level in LEVELS:
            threshold = level * self.norms[:, 0].max() * remaining[0]
            if threshold > highest and level != LEVELS[-1]:
                continue
            rows = self._index(level).reaching(vector, remaining, max(threshold, lowest), eligible)
            scores = self.vectors[rows] @ vector
            rows, scores = rows[scores >= threshold], scores[scores >= threshold]
            order = np.lexsort((self.ids[rows], -scores))
            ids, scores = self.ids[rows][order], scores[order]
            found = [np.flatnonzero((scores >= low) & (scores <= high))[:k] for low, high in windows]
            if all(len(f) == k or threshold <= low or low > high for f, (low, high) in zip(found, windows)):
                break
        return [(ids[f], scores[f]) for f in found]


def _join_blocks(rows: DataFrame, anchors: DataFrame, width: int, search: Callable[[Shard, tuple], list], schema: str) -> DataFrame:
    """Let every shard of ``rows`` answer all ``anchors``, a block of them at a time."""
    n_shards = max(math.ceil(rows.count() / SHARD_ROWS), rows.sparkSession.sparkContext.defaultParallelism)
    n_blocks = math.ceil(max(anchors.count(), 1) / BLOCK_ANCHORS)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )

    def answer(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            index = Shard(shard, width)
            found = [row for anchor in block.itertuples(index=False) for row in search(index, anchor)]
        return pd.DataFrame(found, columns=[field.split()[0] for field in schema.split(", ")])

    shards = dealt(rows, "shard", n_shards, "block", n_blocks).groupBy("shard", "block")
    blocks = dealt(anchors, "block", n_blocks, "shard", n_shards).groupBy("shard", "block")
    return shards.cogroup(blocks).applyInPandas(answer, schema)


def _best(df: DataFrame, group: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), tie)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: DataFrame, k: int = WINDOW_ROWS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Hard negatives for each anchor and positive; both inputs hold ``vec_id, label, vector`` as :func:`integer_vectors` gives.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``:
    for each of an anchor's ``k`` best rows of its label, the ``k`` best of other
    labels that have at least ``least_percent`` % of its score and no more than all of it.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1

    def positives_of(shard: Shard, anchor) -> list[tuple]:
        vector = _matrix([anchor.vector], width)[0]
        [(ids, scores)] = shard.best(anchor.vec_id, anchor.label, vector, True, [(-math.inf, math.inf)], k)
        return [(anchor.vec_id, int(i), int(s)) for i, s in zip(ids, scores)]

    def negatives_of(shard: Shard, anchor) -> list[tuple]:
        vector = _matrix([anchor.vector], width)[0]
        windows = [(-(-least_percent * int(p["score"]) // 100), int(p["score"])) for p in anchor.positives]
        found = shard.best(anchor.vec_id, anchor.label, vector, False, windows, k)
        return [
            (anchor.vec_id, int(p["id"]), int(i), int(p["score"]), int(s))
            for p, (ids, scores) in zip(anchor.positives, found)
            for i, s in zip(ids, scores)
        ]

    near = _join_blocks(vectors, anchors, width, positives_of, "vec_id LONG, id LONG, score LONG")
    positives = _best(near, ["vec_id"], "score", "id", k).groupBy("vec_id").agg(
        F.collect_list(F.struct("id", "score")).alias("positives")
    )
    with_positives = stored(anchors.join(positives, "vec_id"), "anchor-positives")
    found = _join_blocks(
        vectors, with_positives, width, negatives_of,
        "anchor_id LONG, positive_id LONG, negative_id LONG, positive_score LONG, negative_score LONG",
    )
    best = _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", k)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


"""Near-duplicate articles: pairs whose content word sets nearly coincide.

1. Word sets: the distinct tokens of each valid record's content (records with
   fewer than ``min_words`` are left out), as 64-bit hashes.  Records with
   *identical* word sets are collapsed first, so a group of copies is compared
   once however large it is.
2. Banding (LSH): each set has ``HASHES`` MinHash values, and each of its
   ``bands`` keys combines ``rows`` of them.  Sets that share a key are
   candidates, found by an equi-join.  With 100 bands of 16 rows a pair at
   similarity 0.8 is missed with probability 0.06 and one at 0.9 with less than
   1e-6.  A pair at 0.3 becomes a candidate with probability 4e-7, so candidates
   stay close to the true pairs even for prose with a small vocabulary.
3. Candidates are first compared by a sketch of four numbers, which never drops
   a pair of similar sets, and then verified with the exact Jaccard similarity.
4. Pairs of sets expand to pairs of records after the last shuffle; records
   sharing one set pair up with similarity 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions import text as X
from pressroom.operators import records as R
from pressroom.session import ensure_checkpoint_dir

HASHES = 512
BANDS = 100
ROWS = 16
#: Copies travel in lists of those whose record numbers fall into one range of this width.
COPIES_WIDTH = 1024
_SEED = 20240101


def sketches(bands: int = BANDS, rows: int = ROWS, n_hashes: int = HASHES, seed: int = _SEED):
    """A pandas UDF mapping word hashes to ``keys``, one per band, and ``parity``, a 256-bit sketch.

    The hash functions are the multiply-shift re-hashes ``a*h + b mod 2**32`` with odd ``a``.  One function at a
    time runs over the words of a whole batch, and each set's minimum is a segmented ``np.minimum.reduceat``.

    Every word flips one bit of the parity sketch.  Two sketches thus differ in at most as many bits as the sets
    differ in words.
    """
    rng = np.random.default_rng(seed)
    a = (rng.integers(0, 1 << 31, size=n_hashes) * 2 + 1).astype(np.uint32)
    b = rng.integers(0, 1 << 32, size=n_hashes).astype(np.uint32)
    chosen = np.stack([rng.choice(n_hashes, rows, replace=False) for _ in range(bands)])
    mix = rng.integers(0, 1 << 62, size=(bands, rows + 1)).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    @F.pandas_udf("keys array<bigint>, parity array<bigint>")
    def sketch(word_hashes: pd.Series) -> pd.DataFrame:
        lengths = word_hashes.map(len).to_numpy()
        h = np.concatenate(word_hashes.to_list() or [np.empty(0, np.int64)]).astype(np.int64).view(np.uint64)
        starts = np.cumsum(lengths) - lengths
        high = (h >> np.uint64(32)).astype(np.uint32)
        least = np.stack([np.minimum.reduceat(high * a[i] + b[i], starts) for i in range(n_hashes)]).astype(np.uint64)
        keys = np.empty((len(lengths), bands), np.uint64)
        for band in range(bands):
            key = np.full(len(lengths), mix[band, rows])
            for place, i in enumerate(chosen[band]):
                key = (key ^ least[i]) * mix[band, place]
                key ^= key >> np.uint64(29)
            keys[:, band] = key
        bit, word = np.uint64(1) << (h & np.uint64(63)), (h >> np.uint64(6)) & np.uint64(3)
        parity = np.stack([np.bitwise_xor.reduceat(np.where(word == i, bit, np.uint64(0)), starts) for i in range(4)], axis=1)
        return pd.DataFrame({"keys": list(keys.view(np.int64)), "parity": list(parity.view(np.int64))})

    return sketch


def word_sets(log: DataFrame, min_words: int = 5) -> DataFrame:
    """``seq, words``: the distinct content tokens of each valid record with at least ``min_words``."""
    texts = R.nullable_fields(log, ("content",), keep=())
    sets = texts.select("seq", F.sort_array(F.array_distinct(X.tokens(F.col("content")))).alias("words"))
    return sets.where(F.size("words") >= min_words)


def _of_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` of set numbers ``a, b`` with the ``columns`` of both sets, named ``<column>_a`` and ``<column>_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def candidates(sketched: DataFrame) -> DataFrame:
    """``a < b`` for the sets (``id, keys``) that share a key."""
    keys = sketched.select("id", F.explode("keys").alias("key"))
    left, right = keys.alias("l"), keys.alias("r")
    return left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.id") < F.col("r.id"))).select(
        F.col("l.id").alias("a"), F.col("r.id").alias("b")
    ).distinct()


def _similar_sets(sets: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """``a < b, similarity`` for the pairs of ``sets`` (``id, hashes``) that share a band and reach ``threshold``."""
    sketched = sets.select("id", F.size("hashes").alias("n"), sketches(bands, rows)("hashes").alias("s"))
    sketched = sketched.select("id", "n", "s.keys", "s.parity").checkpoint()

    # Of n_a + n_b words, similar sets have at most this share in one set only.
    apart = (F.col("n_a") + F.col("n_b")) * ((1 - threshold) / (1 + threshold)) + 1e-9
    differing = sum(F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(4))
    near = _of_both(candidates(sketched), sketched, "n", "parity").where(
        (F.abs(F.col("n_a") - F.col("n_b")) <= apart) & (differing <= apart)
    ).select("a", "b")
    shared = F.size(F.array_intersect("hashes_a", "hashes_b"))
    similarity = shared / (F.size("hashes_a") + F.size("hashes_b") - shared)
    return _of_both(near, sets, "hashes").select("a", "b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)


def near_duplicates(log: DataFrame, threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``seq_a < seq_b`` with exact Jaccard similarity of their content word sets ``>= threshold``."""
    spark = log.sparkSession
    ensure_checkpoint_dir(spark)
    # Both tables are used several times below, so they are stored once instead of re-reading the log.
    words = word_sets(log).select(
        "seq", F.unhex(F.sha2(F.array_join("words", "\u0000"), 256)).alias("digest"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    ).checkpoint()
    sets = words.groupBy("digest").agg(
        F.min("seq").alias("id"), F.count("*").alias("copies"), F.first("hashes").alias("hashes")
    ).checkpoint()

    in_range = F.floor(F.col("seq") / COPIES_WIDTH).alias("range")
    lists = words.groupBy("digest", in_range).agg(F.collect_list("seq").alias("seqs"))
    members = lists.join(sets.select("digest", "id"), "digest").select("id", "range", "seqs")
    same = sets.where("copies > 1").select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("similarity"))
    pairs = _of_both(_similar_sets(sets, threshold, bands, rows).unionByName(same), members, "range", "seqs")
    # Lists of many copies make many pairs, so pairs of lists are dealt evenly over all tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = pairs.where("a <> b OR range_a <= range_b").repartition(parts)
    expanded = spread.select("a", "b", "similarity", "seqs_b", F.explode("seqs_a").alias("s1")).select(
        "a", "b", "similarity", "s1", F.explode("seqs_b").alias("s2")
    )
    return expanded.where("a <> b OR s1 < s2").select(
        F.least("s1", "s2").alias("seq_a"), F.greatest("s1", "s2").alias("seq_b"), "similarity"
    )

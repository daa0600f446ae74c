"""Importance resampling towards a target distribution.

Documents are drawn so that their words and short phrases look like those of a
target corpus.  Features are runs of one to three words, hashed into buckets.
A bucket's gain says how much likelier it is in the target than in the documents;
a document weighs as much as the gains of its features together, and the draw adds
Gumbel noise to the weights, which draws without replacement in proportion to them.

Texts are read as UTF-8 bytes.  One table of 256 bytes lower-cases A-Z and blanks
everything else in ASCII that is no letter or digit, so that ``bytes.split`` yields
the words.  The checksum of a longer run continues that of the shorter one.  Every
task counts its buckets first; Spark adds up one row per task and bucket.  The driver
sees the counts of the buckets, whose number is fixed, and no documents.

Defined results: a null text has no words and weighs 0.  Documents with too few
words, or without an id, are never drawn.  Rows that repeat an id have the same noise.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.common import columns_of, stored
from pressroom.operators.ranking import rank_all

BUCKETS = 10_000
LONGEST_RUN = 3
SHORTEST_DOCUMENT = 20
PERCENT_DRAWN = 5
SEED = 42
#: Texts are split into words so many bytes at a time.
BLOCK_BYTES = 1 << 20

PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(128)) + bytes(range(128, 256))


def feature_blocks(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets of all features of a text, and the number of its words, a block of it at a time."""
    plain = (text or b"").translate(PLAIN)
    start, before = 0, []
    while start < len(plain):
        end = plain.find(b" ", start + BLOCK_BYTES)
        end = len(plain) if end < 0 else end
        words = before + plain[start:end].split()
        spaced = [b" " + word for word in words]
        sums, found = [crc32(word) for word in words], []
        for length in range(1, LONGEST_RUN + 1):
            # Runs that end in the last block have been counted there.
            found += sums[max(len(before) - length + 1, 0) :]
            sums = list(map(crc32, spaced[length:], sums))
        yield len(words) - len(before), np.array(found, dtype=np.int64) % BUCKETS
        start, before = end, words[-(LONGEST_RUN - 1) :]


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for text in batch.column("text"):
            for _, buckets in feature_blocks(text.as_py()):
                counts.update(buckets.tolist())
    yield pa.RecordBatch.from_pydict({"bucket": list(counts.keys()), "n": list(counts.values())},
                                     pa.schema([("bucket", pa.int64()), ("n", pa.int64())]))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts (``text``) fall into each bucket."""
    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count_buckets, "bucket LONG, n LONG")
    counts = np.zeros(BUCKETS)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, smoothed by one, rounded down."""
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, always the same for an id and a seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def weigh(documents: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document (``doc_id, text``), given the target's texts (``text``)."""
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))

    def weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), dtype=np.int64)
            for row, text in zip(rows, batch.column("text")):
                for n_words, buckets in feature_blocks(text.as_py()):
                    row += n_words, len(buckets), gains[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        weights, f"doc_id {id_type}, n_words LONG, n_features LONG, weight LONG"
    )


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents that are long enough, as if from the target's distribution.

    Returns ``doc_id, n_features, weight, score, rank`` of every document; ``rank``
    counts the drawn ones from the highest score on and is null for all others.
    """
    score = F.col("weight") + _noise(F.col("doc_id"), seed)
    scored = stored(weigh(documents, target).withColumn("score", score), "importance-weights")
    eligible = F.col("doc_id").isNotNull() & (F.col("n_words") >= SHORTEST_DOCUMENT)
    drawn = scored.where(eligible).count() * percent // 100
    ranked = rank_all(scored, [F.desc(eligible), F.desc("score"), F.asc("doc_id"), F.asc("weight")])
    rank = F.when(F.col("rank") <= drawn, F.col("rank").cast("long"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight towards the benchmark's wording, and its place in the draw."""
    return resample(columns_of(spark, folder, "documents", "doc_id", "text"), columns_of(spark, folder, "benchmark", "text"))

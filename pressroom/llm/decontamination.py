"""Benchmark decontamination with spaced seeds.

A seed hashes a few words of a nine-word window; a fixed mask says which, and the
others may be anything.  Benchmark items and training documents are hashed at every
word under several masks and joined on the hashes.  A passage with single words
changed therefore still meets its item under some mask.  Each hit aligns an item
with a document, and the alignment is verified word by word: the item has leaked if
most words agree in some stretch around the hit.

All steps are DataFrame expressions.  A window is hashed only if its first two words
follow each other in the benchmark too, which a bitmap tells for most.  Seeds of the benchmark are broadcast while
there are at most ``BROADCAST_SEEDS``; beyond that both sides are shuffled.  Only documents with a hit are read again
for the verification; another bitmap keeps most others out of its shuffle.

Defined results: null texts have no words.  An item shorter than a window is too
short to tell a leak from chance and never matches.  Repeated documents are
reported once; rows that share an id but not their text are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.common import columns_of, stored

WINDOW = 9
#: Positions of a window that each seed looks at.  All masks look at the first two words.
MASKS = ((0, 1, 2, 4, 5, 7), (0, 1, 3, 5, 6, 8), (0, 1, 4, 6, 7, 8))
#: A leak is a stretch of so many words (or a whole shorter item) of which this share agrees.
STRETCH = 12
AGREEING = 0.8
#: 16 bytes each.
BROADCAST_SEEDS = 1_000_000
#: 64-bit words of a bitmap.
BITMAP = 1 << 16


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _pair(words: Column, i: Column) -> Column:
    return F.xxhash64(F.get(words, i), F.get(words, i + 1))


def _starts(words: Column) -> Column:
    """Where windows start: nowhere in texts shorter than one."""
    return F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW))


def _seed_rows(df: DataFrame, key: str, starts: Column, at: str) -> DataFrame:
    """``key, seed, at``: the seeds of the windows that start at the given words."""
    seed = lambda i, mask: F.xxhash64(F.lit(str(mask)), *(F.get("words", i + p) for p in mask))
    windows = F.transform(starts, lambda i: F.struct(i.alias(at), F.array(*(seed(i, m) for m in MASKS)).alias("seeds")))
    return df.select(key, F.inline(windows)).select(key, at, F.explode("seeds").alias("seed"))


def _bitmap(hashes: DataFrame) -> Column:
    """A bitmap of the hashes in a table's column ``hash``, as an array."""
    bits = hashes.groupBy(F.pmod(F.shiftrightunsigned("hash", 6), F.lit(BITMAP)).alias("id")).agg(
        F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits")
    )
    table = hashes.sparkSession.range(BITMAP).join(bits, "id", "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return table.agg(ordered["bits"].alias("bits")).scalar()


def _may_hold(bitmap: Column, hashed: Column) -> Column:
    """False for most hashes that a bitmap was not made of, true for all others."""
    bits = F.get(bitmap, F.pmod(F.shiftrightunsigned(hashed, 6), F.lit(BITMAP)).cast("int"))
    return F.getbit(bits, hashed.bitwiseAND(63).cast("int")) == 1


def _agreement(words: Column, item: Column, shift: Column) -> Column:
    """The largest number of agreeing words in a stretch of an item that is aligned with a document."""
    agrees = F.transform(item, lambda w, i: F.when((i + shift >= 0) & (F.get(words, i + shift) == w), 1).otherwise(0))
    stretch = F.least(F.size(item), F.lit(STRETCH))
    count = lambda i: F.aggregate(F.slice(agrees, i, stretch), F.lit(0), lambda total, x: total + x)
    return F.array_max(F.transform(F.sequence(F.lit(1), F.size(item) - stretch + 1), count))


def _texts_with_hits(texts: DataFrame, by_document: DataFrame) -> DataFrame:
    """The documents of ``texts`` that ``by_document`` names, and few others."""
    named = by_document.select(F.xxhash64("doc_id").alias("hash"))
    return texts.where(_may_hold(_bitmap(named), F.xxhash64("doc_id")))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents (``doc_id, text`` and ``item_id, text``).

    Returns ``doc_id, item_id, first_word, agreeing``: where the item would start
    in the document, and the share of words that agree in its best stretch.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") >= WINDOW)
    starts = _starts(F.col("words"))
    item_seeds = stored(_seed_rows(items, "item_id", starts, "item_at").distinct(), "benchmark-seeds")
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    pairs = items.select(F.explode(F.transform(starts, lambda i: _pair(F.col("words"), i))).alias("hash"))
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    words = texts.select("doc_id", words_of(F.col("text")).alias("words")).withColumn("pairs", _bitmap(pairs))
    in_benchmark = lambda i: _may_hold(F.col("pairs"), _pair(F.col("words"), i))

    hits = (
        _seed_rows(words, "doc_id", F.filter(starts, in_benchmark), "at")
        .join(item_seeds, "seed")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    aligned = hits.join(items.withColumnRenamed("words", "item"), "item_id")
    by_document = stored(
        aligned.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift", "item")).alias("hits")), "seed-hits"
    )
    return (
        _texts_with_hits(texts, by_document)
        .join(by_document, "doc_id")
        .select("doc_id", "hits", words_of(F.col("text")).alias("words"))
        .select("doc_id", F.explode(F.transform("hits", lambda h: F.struct(
            h["item_id"].alias("item_id"),
            h["shift"].alias("first_word"),
            (_agreement(F.col("words"), h["item"], h["shift"]) / F.least(F.size(h["item"]), F.lit(STRETCH))).alias("agreeing"),
        ))).alias("hit"))
        .select("doc_id", "hit.*")
        .where(F.col("agreeing") >= AGREEING)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by("first_word", F.struct("agreeing", "first_word")).alias("first_word"), F.max("agreeing").alias("agreeing"))
    )


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(
        columns_of(spark, folder, "documents", "doc_id", "text"), columns_of(spark, folder, "benchmark", "item_id", "text")
    )

"""Removing lines that repeat, or nearly repeat, an earlier line of the corpus.

Lines are compared by their five-word shingles; a shorter line is one shingle of all its
words.  Two lines match when the Jaccard similarity of these sets is at least 0.8.  The exact
set-similarity join finds all such pairs without comparing all lines:

* shingles are ordered by how many lines of the corpus have them, rarest first;
* similar lines must share a shingle among the first few of this order (prefix
  filter), so only these are joined;
* their sizes may differ by the threshold at most (length filter), and the shared
  shingle must stand early enough in both (positional filter);
* the similarity of what is left is computed exactly.

One earlier match is enough for a line to go.  Each line is therefore compared first with
the earliest line of each shingle that it shares.  In a large group of similar lines that
settles nearly all of them; only the others meet all earlier lines with a shared shingle.

Exact copies are brought together first and join as one line.  Frequencies are
kept in a table of fixed size by hash, so shingles may share a counter; that can
only make the order less sharp, never lose a pair.

"Earlier" is by document id and line number.  All steps are DataFrame expressions.

Defined results: lines without words always stay, as do all lines of rows without an id; a null
text stays null; rows that repeat an id and a text keep the same lines; a text whose lines all go is
empty.  Further columns may have any names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.common import all_columns, columns_of, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Tables of line hashes are broadcast up to so many rows of 32 bytes at most; beyond, both sides are shuffled.
BROADCAST_ROWS = 500_000
#: The bits of a shingle's hash.
HASH = 0x7FFFFFFF
#: Counters of the frequency table.
COUNTERS = 1 << 16


def words_of(line: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column) -> Column:
    """The distinct shingles of a column of words, as 31-bit hashes."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
    hashed = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))).bitwiseAND(HASH).cast("int")
    return F.array_distinct(F.transform(starts, hashed))


def _small(df: DataFrame) -> DataFrame:
    """A stored table, broadcast if it is small, so that the lines it is joined with stay where they are."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _counter(shingle: Column) -> Column:
    return shingle.bitwiseAND(COUNTERS - 1)


def _rarity(lines: DataFrame) -> Column:
    """For every counter, its place in the order of frequency, as an array."""
    counts = lines.select(F.explode("shingles").alias("s")).groupBy(_counter(F.col("s")).alias("id")).count()
    table = lines.sparkSession.range(COUNTERS).join(counts, "id", "left").fillna(0)
    by_count = F.sort_array(F.collect_list(F.struct("count", "id")))
    places = F.transform(by_count, lambda x, place: F.struct(x["id"].alias("id"), place.alias("place")))
    return table.agg(F.transform(F.sort_array(places), lambda x: x["place"]).alias("places")).scalar()


def _similar(candidates: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``line``: those of the candidate pairs ``line, other`` whose shingles are similar enough."""
    candidates = stored(candidates.distinct(), "line-candidates")
    named = stored(candidates.select(F.explode(F.array("line", "other")).alias("line")).distinct(), "line-candidates")
    involved = lines.join(_small(named), "line").select("line", "shingles")
    pairs = candidates.join(involved, "line").join(involved.toDF("other", "others"), "other")
    shared = F.size(F.array_intersect("shingles", "others"))
    jaccard = shared / (F.size("shingles") + F.size("others") - shared)
    return stored(pairs.where(jaccard >= similarity - 1e-9).select("line").distinct(), "similar-lines")


def lines_with_earlier_match(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``line``: the distinct lines (``line, place, shingles``) that are similar to one with a smaller ``place``."""
    # Place in the order of frequency, then the hash: one number that orders shingles and tells them apart.
    rank = lambda s: F.shiftleft(F.get("rarity", _counter(s)).cast("long"), 32) + s
    size = F.size("shingles")
    prefix = F.slice(F.sort_array(F.transform("shingles", rank)), 1, size - F.ceil(size * similarity - 1e-9).cast("int") + 1)
    ranked = lines.withColumn("rarity", _rarity(lines)).select("line", "place", size.alias("n"), F.posexplode(prefix).alias("at", "ranked"))
    prefixes = ranked.withColumn("shingle", F.col("ranked").bitwiseAND(HASH).cast("int")).drop("ranked")
    common = stored(prefixes.groupBy("shingle").count().where("count > 1").select("shingle"), "common-shingles")
    shared = stored(prefixes.join(common, "shingle"), "line-prefixes")

    def candidates(later: DataFrame, earlier: DataFrame) -> DataFrame:
        a, b = later.alias("a"), earlier.alias("b")
        left = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) + F.least("a.at", "b.at")
        needed = (F.col("a.n") + F.col("b.n")) * (similarity / (1 + similarity)) - 1e-9
        return (
            a.join(b, F.col("a.shingle") == F.col("b.shingle"))
            .where(F.col("a.place") > F.col("b.place"))
            .where(F.least("a.n", "b.n") >= similarity * F.greatest("a.n", "b.n") - 1e-9)
            .where(left >= needed)
            .select(F.col("a.line").alias("line"), F.col("b.line").alias("other"))
        )

    earliest = shared.groupBy("shingle").agg(F.min(F.struct("place", "line", "n", "at")).alias("b")).select("shingle", "b.*")
    settled = _similar(candidates(shared, earliest), lines, similarity)
    unsettled = shared.join(settled, "line", "left_anti")
    return settled.union(_similar(candidates(unsettled, shared), lines, similarity))


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, removed``: the lines that go, each with its number ``at`` and the hash ``line`` of its text."""
    split = documents.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "text"))
    # The words are a column of their own, so that they are split once and not for every shingle.
    words = split.select("doc_id", "at", F.xxhash64("text").alias("line"), words_of(F.col("text")).alias("words"))
    lines = stored(words.where(F.size("words") > 0).select("doc_id", "at", "line", shingles(F.col("words")).alias("shingles")), "lines")
    place = F.struct("doc_id", "at")
    copies = lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    copied = _small(stored(copies.select("line", "first"), "copied-lines"))
    distinct = lines.join(copied, "line", "left").where(F.col("first").isNull() | (F.col("first") == place))
    distinct = distinct.select("line", place.alias("place"), "shingles")
    matched = lines_with_earlier_match(distinct, similarity).select("line", F.lit(True).alias("matched"))
    # Of a line with an earlier match all copies go, of others all but the first.
    going = _small(stored(copied.join(matched, "line", "full"), "repeated-lines"))
    return (
        lines.select("doc_id", "at", "line")
        .join(going, "line")
        .where(F.coalesce("matched", place > F.col("first")))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("at", "line")).alias("removed"))
    )


def remove_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` (with ``doc_id, text``) without the lines that match an earlier one; other columns stay as they are."""
    removed = repeated_lines(documents.select("doc_id", "text"), similarity)
    goes = lambda line, at: F.exists("removed", lambda r: (r["at"] == at) & (r["line"] == F.xxhash64(line)))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, at: ~goes(line, at)), "\n")
    # The row is one column meanwhile, so its names can't clash with those used here.
    rows = documents.select(F.struct(*all_columns(documents)).alias("row"))
    joined = rows.join(removed, F.col("row.doc_id") == F.col("doc_id"), "left")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that stay, and how many characters went."""
    documents = columns_of(spark, folder, "documents", "doc_id", "text").withColumn("before", F.length("text"))
    left = remove_repeated_lines(documents)
    return left.select("doc_id", "text", (F.col("before") - F.length("text")).cast("long").alias("removed_chars"))

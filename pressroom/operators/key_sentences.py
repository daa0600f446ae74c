"""Summaries made of an article's own sentences.

A sentence is central when its words are weighted like those of the whole article, rare words
counting more than common ones.  Repeated sentences are scored once, but count each time in the article.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.operators import records as R
from pressroom.operators import text as T
from pressroom.operators.joins import join_to_keys
from pressroom.session import fresh_path

SENTENCE_BREAK = r"(?<=[.!?])[ \t\r\n]+"
OUTER_SPACE = r"^\s+|\s+$"
#: The weights of so many lemmas at most are broadcast; beyond, the words of all articles are shuffled to them.
BROADCAST_LEMMAS = 500_000


def sentences(text: Column) -> Column:
    """``array<string>``: the text's sentences in order, without outer white space and empty ones."""
    parts = F.transform(F.split(text, SENTENCE_BREAK), lambda s: F.regexp_replace(s, OUTER_SPACE, ""))
    return F.filter(parts, lambda s: s != "")


def key_sentences(log: DataFrame, stop_words: DataFrame, lemma_table: DataFrame, k: int = 3) -> DataFrame:
    """``seq, summary``: the ``k`` most central sentences of every article's content, in text order.

    Ties go to the earlier sentence.  Content without sentences gives '', content that is no text NULL.
    """
    texts = R.valid_fields(log, {"content": (R.STRING, "content")}, keep=())
    counts = _stored(_lemma_counts(texts, stop_words, lemma_table), "sentence-lemmas")
    n_texts = R.valid_fields(log, {}, keep=()).count()
    rarity = _stored(counts.groupBy("lemma").agg(
        F.count("*").alias("n"), F.ln(F.lit(n_texts) / F.count_if("opens")).alias("rarity")
    ), "lemma-rarity")
    if rarity.count() <= BROADCAST_LEMMAS:
        weighted = counts.join(F.broadcast(rarity), "lemma")
    else:
        weighted = join_to_keys(counts, rarity, "lemma", "n", "seq")

    squared = F.col("rarity") * F.col("rarity")
    dots = weighted.groupBy("seq", "at", "times").agg(
        F.sum(F.col("f") * F.col("in_article") * squared).alias("dot"), F.sum(F.col("f") * F.col("f") * squared).alias("norm")
    )
    # The article's weights are the sum of its sentences' weights, so its squared length is the sum of their products with it.
    article_norm = F.sum(F.col("dot") * F.col("times")).over(Window.partitionBy("seq"))
    cosine = F.when(F.col("norm") > 0, F.round(F.col("dot") / F.sqrt(F.col("norm") * article_norm), 6)).otherwise(0.0)
    scores = dots.select("seq", "at", cosine.alias("score")).where(F.col("score") > 0)
    place = F.row_number().over(Window.partitionBy("seq").orderBy(F.desc("score"), F.asc("at")))
    best = scores.withColumn("place", place).where(F.col("place") <= k).groupBy("seq").agg(F.collect_list("at").alias("best"))
    parts = texts.withColumn("sentences", sentences(F.col("content"))).join(best, "seq", "left")
    return parts.select("seq", _summary(F.col("sentences"), F.col("best"), k).alias("summary"))


def _lemma_counts(texts: DataFrame, stop_words: DataFrame, lemma_table: DataFrame) -> DataFrame:
    """``seq, at, times, lemma, f, in_article, opens``: how often a sentence and its whole article hold a lemma.

    ``opens`` marks one row of each article and lemma.  All groups lie within an article, so rows stay where its text is.
    """
    parts = texts.select("seq", F.posexplode(sentences(F.col("content"))).alias("at", "text"))
    parts = parts.groupBy("seq", "text").agg(F.min("at").alias("at"), F.count("*").alias("times"))
    carry = ("at", "times")
    lemmas = T.lemmas_of(T.terms_of(T.tokens_of(parts, carry), stop_words, carry), lemma_table, carry)
    counts = lemmas.groupBy("seq", "at", "times", "lemma").agg(F.count("*").alias("f"))
    same = Window.partitionBy("seq", "lemma")
    return counts.withColumns({
        "in_article": F.sum(F.col("f") * F.col("times")).over(same), "opens": F.col("at") == F.min("at").over(same),
    })


def _summary(parts: Column, best: Column, k: int) -> Column:
    """The sentences at the places ``best``, filled up to ``k`` with the earliest others, in text order."""
    central = F.transform(F.coalesce(best, F.array().cast("array<int>")), lambda at: F.get(parts, at))
    chosen = F.slice(F.concat(central, F.array_except(parts, central)), 1, k)
    in_order = F.array_sort(F.transform(chosen, lambda s: F.struct(F.array_position(parts, s).alias("at"), s.alias("sentence"))))
    return F.array_join(F.transform(in_order, lambda s: s["sentence"]), " ")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written below the shared folder as a compressed table and read back."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

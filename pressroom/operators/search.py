"""Full-text search over articles, ranked by BM25.

Every article's terms are counted where its record lies after de-duplication; only articles
that hold one of the query's terms go on, with a count for each.  What the score needs of the
corpus - articles, their mean length, and how many hold each term - is a row per query term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.operators import records as R
from pressroom.operators import text as X
from pressroom.operators.ranking import top_k
from pressroom.session import ensure_checkpoint_dir

#: How soon further occurrences of a term stop counting, and how far a text's length does.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def search_articles(log: DataFrame, stop_words: DataFrame, lemma_table: DataFrame, query: str, k: int = 10) -> DataFrame:
    """The ``k`` articles that match ``query`` best, by the lemmas of title and content: ``rank, seq, title, score``."""
    spark = log.sparkSession
    ensure_checkpoint_dir(spark)

    def lemmas(texts: DataFrame) -> DataFrame:
        return X.lemmas_of(X.terms_of(X.tokens_of(texts), stop_words), lemma_table)

    wanted = lemmas(spark.createDataFrame([(0, query)], "seq LONG, text STRING")).select("lemma", F.col("lemma").alias("hit")).distinct()
    fields = R.nullable_fields(log, ("title", "content"), keep=())
    texts = fields.select("seq", F.concat_ws(" ", "title", "content").alias("text"))
    # The query is as short as its user typed it, so its lemmas can be sent to all tasks.
    counted = lemmas(texts).join(F.broadcast(wanted), "lemma", "left").groupBy("seq").agg(
        F.count("*").alias("length"), F.collect_list("hit").alias("hits")
    ).checkpoint()
    n_articles = R.valid_fields(log, {}, keep=()).count()
    mean_length = (counted.agg(F.sum("length")).first()[0] or 0) / max(n_articles, 1)

    found = counted.where(F.size("hits") > 0).select("seq", "length", F.explode("hits").alias("lemma"))
    per_term = found.groupBy("seq", "length", "lemma").agg(F.count("*").alias("f"))
    holding = per_term.groupBy("lemma").agg(F.count("*").alias("d"))
    rarity = F.ln(1 + (n_articles - F.col("d") + 0.5) / (F.col("d") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean_length)
    weight = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * length)
    scores = per_term.join(F.broadcast(holding), "lemma").groupBy("seq").agg(F.round(F.sum(weight), 6).alias("score"))
    best = top_k(scores, k, [F.desc("score"), F.asc("seq")]).checkpoint()
    titles = R.nullable_fields(log.join(F.broadcast(best.select("seq")), "seq", "left_semi"), ("title",), keep=())
    return best.join(titles, "seq").select(F.col("rank").cast("int"), "seq", "title", "score")

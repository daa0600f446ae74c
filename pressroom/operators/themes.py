"""Themes of articles, found from their wording alone.

Articles become vectors of their lemmas, rare lemmas weighing more, and are clustered by direction, so
long and short articles on one subject meet.  The category, byline and topic of a record are never read.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressroom.operators import records as R
from pressroom.operators import text as X
from pressroom.operators.ranking import top_k_per_group
from pressroom.session import ensure_checkpoint_dir

THEMES = 15
#: The clusters are built from this many of the most frequent lemmas, which bounds the size of a cluster's centre.
VOCABULARY = 1 << 16
#: Clustering starts from random articles.  Of these starts, the one with the tightest clusters is kept.
SEEDS = (1, 2, 3, 4)


def article_themes(log: DataFrame, stop_words: DataFrame, lemma_table: DataFrame, words_path: str, k: int = THEMES) -> DataFrame:
    """``seq, theme`` (0 to ``k - 1``) for every valid record; records without words get theme 0.

    Writes the ten most telling lemmas of each theme to ``words_path``: ``theme, rank, lemma, n``.
    """
    ensure_checkpoint_dir(log.sparkSession)
    fields = R.valid_fields(log, {"title": (R.TEXT, "title"), "content": (R.TEXT, "content")}, keep=())
    texts = fields.select("seq", F.concat_ws(" ", "title", "content").alias("text"))
    lemmas = X.lemmas_of(X.terms_of(X.tokens_of(texts), stop_words), lemma_table)
    worded = lemmas.groupBy("seq").agg(F.array_sort(F.collect_list("lemma")).alias("lemmas")).checkpoint()
    if worded.isEmpty():
        themes = texts.select("seq", F.lit(0).alias("theme"))
    else:
        themes = _clusters(worded, k)
    themes = themes.checkpoint()
    _telling_words(worded.join(themes, "seq")).write.parquet(words_path)
    return texts.select("seq").join(themes, "seq", "left").select("seq", F.coalesce("theme", F.lit(0)).alias("theme"))


def _clusters(worded: DataFrame, k: int) -> DataFrame:
    weights = Pipeline(stages=[
        CountVectorizer(inputCol="lemmas", outputCol="counts", vocabSize=VOCABULARY),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ])
    vectors = weights.fit(worded).transform(worded).select("seq", "features").checkpoint()
    models = [KMeans(k=k, seed=seed, predictionCol="theme").fit(vectors) for seed in SEEDS]
    tightest = min(models, key=lambda model: model.summary.trainingCost)
    return _numbered(tightest.transform(vectors).select("seq", "theme"))


def _numbered(themes: DataFrame) -> DataFrame:
    """Themes numbered in the order of their first records, whichever of equally tight clusterings was kept."""
    firsts = themes.groupBy("theme").agg(F.min("seq").alias("first"))
    numbers = firsts.select("theme", (F.row_number().over(Window.orderBy("first")) - 1).alias("number"))
    return themes.join(F.broadcast(numbers), "theme").select("seq", F.col("number").alias("theme"))


def _telling_words(themed: DataFrame, k: int = 10) -> DataFrame:
    """The lemmas that set a theme apart: frequent in it, and more frequent than in all articles."""
    counts = themed.select("theme", F.explode("lemmas").alias("lemma")).groupBy("theme", "lemma").agg(F.count("*").alias("n"))
    in_theme = counts.groupBy("theme").agg(F.sum("n").alias("in_theme"))
    overall = counts.groupBy("lemma").agg(F.sum("n").alias("overall"))
    total = F.broadcast(counts.agg(F.sum("n").alias("total")))
    shares = counts.join(in_theme, "theme").join(overall, "lemma").join(total)
    telling = F.col("n") * F.ln(F.col("n") * F.col("total") / (F.col("in_theme") * F.col("overall")))
    ranked = top_k_per_group(shares.withColumn("telling", telling), "theme", k, [F.desc("telling"), F.asc("lemma")])
    return ranked.select("theme", F.col("rank").cast("int"), "lemma", "n")

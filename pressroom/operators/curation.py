"""One clean article table from the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.dates import parse_stamp
from pressroom.functions.stamps import topic_account
from pressroom.operators import records as R


def with_known_category(articles: DataFrame, names: DataFrame) -> DataFrame:
    """``articles`` whose ``category`` is replaced by the vocabulary name it equals but for case and outer spaces.

    An exact name stays; of several names that match, the first in code-point order wins.
    """
    plain = lambda c: F.lower(F.trim(c))
    vocabulary = names.groupBy(plain("name").alias("_plain")).agg(F.sort_array(F.collect_set("name")).alias("_names"))
    joined = articles.withColumn("_plain", plain("category")).join(vocabulary, "_plain", "left")
    exact = F.coalesce(F.array_contains("_names", F.col("category")), F.lit(False))
    category = F.when(exact, F.col("category")).otherwise(F.coalesce(F.get("_names", F.lit(0)), "category"))
    return joined.select(*(category.alias(c) if c == "category" else c for c in articles.columns))


def curated_articles(log: DataFrame, names: DataFrame) -> DataFrame:
    """Articles without redeliveries, with known categories and typed times.

    Records equal in topic and text are one article, known by its smallest ``seq``.  They are
    found by digest, so no text is shuffled for it.
    """
    firsts = log.groupBy("topic", F.sha2("value", 256)).agg(F.min("seq").alias("seq")).select("seq")
    texts = {name: (R.STRING, name) for name in ("title", "content", "publisher_name", "category", "date_time")}
    articles = R.valid_fields(log, texts).join(firsts, "seq", "left_semi")
    stamp = F.regexp_replace("date_time", r"^(\d{4}-\d\d-\d\d)T", "$1_")
    return with_known_category(articles, names).select(
        "seq", topic_account(F.col("topic")).alias("account_id"), "title", "content", "publisher_name", "category",
        parse_stamp(stamp).alias("published_at"),
    )

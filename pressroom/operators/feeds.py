"""Feeds and filters: what readers and publishers see.

* Console filters (:func:`filter_keyword`, :func:`filter_other`) search the raw
  JSON text, so ``Art`` also matches ``Article``; they run before copies are
  removed, which shrinks the shuffle to the matching rows.
* Exact filters (:func:`filter_category`, :func:`filter_publisher`) work on
  decoded articles.
* Feeds select topics first - a predicate Parquet can push down or a semi join
  against the directory - and decode only what they keep.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.operators import records as R

# The ten categories of the console menu, in menu order.
CONSOLE_CATEGORIES = (
    "Entertainment", "Politics", "Technology", "Science", "Sports",
    "Culture", "Art", "Health", "Food", "Fashion",
)

DISPLAY_FIELDS = ("title", "content", "publisher_name", "category", "date_time")


def filter_keyword(log: DataFrame, name: str) -> DataFrame:
    """Records whose raw value contains ``category`` and ``name`` anywhere, case-sensitively."""
    if name not in CONSOLE_CATEGORIES:
        raise ValueError(f"unknown console category {name!r}; expected one of {', '.join(CONSOLE_CATEGORIES)}")
    value = F.col("value")
    hits = log.where(value.contains("category") & value.contains(name))
    return R.log_records(hits, "seq", "topic", "value")


def filter_other(log: DataFrame) -> DataFrame:
    """Records containing ``category`` but none of the ten console category names."""
    value = F.col("value")
    cond = value.contains("category")
    for name in CONSOLE_CATEGORIES:
        cond = cond & ~value.contains(name)
    return R.log_records(log.where(cond), "seq", "topic", "value")


def filter_category(articles: DataFrame, category: str | None) -> DataFrame:
    """Articles whose category equals ``category`` exactly; an empty choice keeps all."""
    if not category:
        return articles
    return articles.where(F.col("category") == F.lit(category))


def filter_publisher(articles: DataFrame, publisher_id: int | None) -> DataFrame:
    """Articles whose decoded ``publisher_id`` equals the choice; no choice keeps all."""
    if publisher_id is None:
        return articles
    return articles.where(F.col("publisher_id") == F.lit(int(publisher_id)))


def feed_columns(articles: DataFrame, keep: Iterable[str] = ("seq",)) -> DataFrame:
    """Display projection: the five display fields upper-cased (full Unicode rules)."""
    return articles.select(*keep, *[F.upper(c).alias(c) for c in DISPLAY_FIELDS])


def topic_of(account_id: int) -> str:
    return f"{int(account_id)}_topic"


def topic_scan(log: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Every record of the listed topics, unchanged."""
    wanted = sorted(set(topics))
    chosen = log.where(F.col("topic").isin(wanted))
    return R.log_records(chosen, "seq", "topic", "log_partition", "log_offset", "log_time", "value")


def union_topics(log: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records of several topics as one table; a repeated topic adds nothing twice."""
    return topic_scan(log, topics).select("seq", "topic", "value")


def union_sources(*frames: DataFrame) -> DataFrame:
    """Concatenate separately read logs, keeping every row."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def publisher_feed(log: DataFrame, account_id: int) -> DataFrame:
    """One account's decoded articles, chosen by its topic (not by the payload's id)."""
    chosen = log.where(F.col("topic") == topic_of(account_id))
    return R.article_table(chosen)


def registered_records(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Log rows whose topic is ``<user_id>_topic`` for a directory account (a semi join)."""
    topics = directory.select(F.concat(F.col("user_id").cast("string"), F.lit("_topic")).alias("topic"))
    return log.join(topics, "topic", "left_semi")


def registered_feed(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Decoded articles from registered accounts' topics only."""
    return R.article_table(registered_records(log, directory))


def all_news_feed(
    log: DataFrame, directory: DataFrame, category: str | None = None, account_id: int | None = None
) -> DataFrame:
    """The combined feed: registered accounts, decoded, filtered (AND), upper-cased for display."""
    articles = filter_publisher(filter_category(registered_feed(log, directory), category), account_id)
    return feed_columns(articles, keep=("seq", "topic", "publisher_id"))


def profile_feed(log: DataFrame, account_id: int, category: str | None = None) -> DataFrame:
    """One account's own feed, optionally filtered by exact category, upper-cased."""
    articles = filter_category(publisher_feed(log, account_id), category)
    return feed_columns(articles, keep=("seq", "topic", "publisher_id"))

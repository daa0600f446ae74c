"""Feed and directory jobs: what the web pages show, and the account directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.stamps import topic_account
from pressroom.operators import feeds, records
from pressroom.plans.sql import DECODED, RECORDS, VALID, upper_full, with_ctes
from pressroom.session import fresh_path
from pressroom.sources import directory
from pressroom.sources import tables as T

CATEGORY = "Sports"
ACCOUNT = 3
TOPICS = ("3_topic", "7_topic", "11_topic", "3_topic")


def filter_category(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.filter_category(records.article_table(T.article_log(spark, folder)), CATEGORY)


def filter_publisher(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.filter_publisher(records.article_table(T.article_log(spark, folder)), ACCOUNT)


def feed_columns(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_columns(records.article_table(T.article_log(spark, folder)))


def publisher_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.publisher_feed(T.article_log(spark, folder), ACCOUNT)


def registered_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.registered_feed(T.article_log(spark, folder), T.publishers(spark, folder))


def all_news_feed(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """The combined feed of registered accounts; their rejected records go to the quarantine table."""
    log, accounts = T.article_log(spark, folder), T.publishers(spark, folder)
    rejects = records.rejects(feeds.registered_records(log, accounts))
    rejects.write.parquet(quarantine_path or fresh_path(spark, "quarantine"))
    return feeds.all_news_feed(log, accounts, CATEGORY)


def profile_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.profile_feed(T.article_log(spark, folder), ACCOUNT, CATEGORY)


def union_topics(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.union_topics(T.article_log(spark, folder), TOPICS)


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.topic_scan(T.article_log(spark, folder), TOPICS)


def directory_scan(spark: SparkSession, folder: str) -> DataFrame:
    return directory.scan(T.publishers(spark, folder))


def directory_ids(spark: SparkSession, folder: str) -> DataFrame:
    return directory.ids(T.publishers(spark, folder))


def directory_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts behind the topics of the log: every topic's account id is requested."""
    requested = T.article_log(spark, folder).select(topic_account(F.col("topic")).alias("user_id"))
    return directory.lookup(T.publishers(spark, folder), requested)


def directory_append(spark: SparkSession, folder: str) -> DataFrame:
    """Register the bylines of anonymous form posts as new accounts in a copy of the directory."""
    current = T.publishers(spark, folder)
    path = fresh_path(spark, "directory")
    current.select("user_id", "username").write.parquet(path)
    handles = (
        T.submissions(spark, folder)
        .where(F.col("user_id").isNull() & F.col("publisher_name").isNotNull())
        .select(F.col("publisher_name").alias("username"))
    )
    return directory.append(spark.read.parquet(path), handles, path)


def unregistered_topics(spark: SparkSession, folder: str) -> DataFrame:
    return directory.unregistered_topics(T.article_log(spark, folder), T.publishers(spark, folder))


# Reference SQL (DuckDB) for the jobs above.

_DECODED = with_ctes(RECORDS, VALID, DECODED)
_DISPLAY = ", ".join(
    f"{upper_full(c)} AS {c}" for c in ("title", "content", "publisher_name", "category", "date_time")
)

FILTER_CATEGORY_SQL = _DECODED + "SELECT * FROM decoded WHERE category = 'Sports'"

FILTER_PUBLISHER_SQL = _DECODED + "SELECT * FROM decoded WHERE publisher_id = 3"

FEED_COLUMNS_SQL = _DECODED + f"SELECT seq, {_DISPLAY} FROM decoded"

PUBLISHER_FEED_SQL = _DECODED + "SELECT * FROM decoded WHERE topic = '3_topic'"

REGISTERED_FEED_SQL = _DECODED + (
    "SELECT * FROM decoded WHERE topic IN (SELECT CAST(user_id AS VARCHAR) || '_topic' FROM publishers)")

ALL_NEWS_FEED_SQL = _DECODED + f"""
SELECT seq, topic, publisher_id, {_DISPLAY} FROM decoded
WHERE topic IN (SELECT CAST(user_id AS VARCHAR) || '_topic' FROM publishers) AND category = 'Sports'"""

PROFILE_FEED_SQL = _DECODED + f"""
SELECT seq, topic, publisher_id, {_DISPLAY} FROM decoded WHERE topic = '3_topic' AND category = 'Sports'"""

UNION_TOPICS_SQL = with_ctes(RECORDS) + (
    "SELECT seq, topic, value FROM records WHERE topic IN ('3_topic', '7_topic', '11_topic')")

TOPIC_SCAN_SQL = with_ctes(RECORDS) + (
    "SELECT seq, topic, log_partition, log_offset, log_time, value FROM records "
    "WHERE topic IN ('3_topic', '7_topic', '11_topic')")

DIRECTORY_SCAN_SQL = "SELECT user_id, username FROM publishers"

DIRECTORY_IDS_SQL = "SELECT user_id FROM publishers"

DIRECTORY_LOOKUP_SQL = """
SELECT user_id, username FROM publishers
WHERE user_id IN (SELECT TRY_CAST(regexp_extract(topic, '^(-?[0-9]+)_topic$', 1) AS BIGINT) FROM article_log)"""

UNREGISTERED_TOPICS_SQL = with_ctes(RECORDS) + """
SELECT topic, count(*) AS n_records FROM records
WHERE TRY_CAST(regexp_extract(topic, '^(-?[0-9]+)_topic$', 1) AS BIGINT) NOT IN (SELECT user_id FROM publishers)
   OR TRY_CAST(regexp_extract(topic, '^(-?[0-9]+)_topic$', 1) AS BIGINT) IS NULL
GROUP BY topic"""

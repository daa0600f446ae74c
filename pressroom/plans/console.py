"""Console and report-panel jobs over the article log: listings, filters, counts, ranks and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import feeds, records, stats
from pressroom.plans.sql import DECODED, RECORDS, VALID, nullable_articles, with_ctes
from pressroom.session import fresh_path
from pressroom.sources import tables as T

KEYWORD_CATEGORY = "Politics"
PAGE = 2
PAGE_SIZE = stats.DEFAULT_PAGE_SIZE
PREVIEW_ROWS = 10


def decode_articles(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid log records decoded into the seven typed article fields, with defaults; rejects go to the quarantine table."""
    log = T.article_log(spark, folder)
    records.rejects(log).write.parquet(quarantine_path or fresh_path(spark, "quarantine"))
    return records.article_table(log)


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: records that are not one JSON object with distinct keys, with the reason."""
    return records.rejects(T.article_log(spark, folder))


def titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles of all valid records, repeats kept."""
    fields = records.nullable_fields(T.article_log(spark, folder), ("title",), keep=())
    return fields.where(F.col("title").isNotNull()).select("seq", "title")


def authors(spark: SparkSession, folder: str) -> DataFrame:
    """Bylines of all valid records, repeats kept."""
    fields = records.nullable_fields(T.article_log(spark, folder), ("publisher_name",), keep=())
    return fields.where(F.col("publisher_name").isNotNull()).select("seq", "publisher_name")


def analysis_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records cut to the six text fields used for analysis."""
    return records.analysis_columns(T.article_log(spark, folder))


def count_entries(spark: SparkSession, folder: str) -> DataFrame:
    return stats.count_entries(T.article_log(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stats.category_counts(T.article_log(spark, folder))


def author_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stats.author_counts(T.article_log(spark, folder))


def ranked_categories(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ranked_categories(T.article_log(spark, folder))


def ranked_publishers(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ranked_publishers(T.article_log(spark, folder))


def top_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    return stats.top_category_shares(T.article_log(spark, folder))


def author_category_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.author_category_matrix(T.article_log(spark, folder))


def avg_title_length(spark: SparkSession, folder: str) -> DataFrame:
    return stats.avg_title_length(T.article_log(spark, folder))


def page_count(spark: SparkSession, folder: str) -> DataFrame:
    return stats.page_count(T.article_log(spark, folder), PAGE_SIZE)


def article_page(spark: SparkSession, folder: str) -> DataFrame:
    return stats.article_page(T.article_log(spark, folder), PAGE, PAGE_SIZE)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    return stats.preview(T.article_log(spark, folder), PREVIEW_ROWS)


def filter_keyword(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.filter_keyword(T.article_log(spark, folder), KEYWORD_CATEGORY)


def filter_other(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.filter_other(T.article_log(spark, folder))


# Reference SQL (DuckDB) for the jobs above.

DECODE_ARTICLES_SQL = with_ctes(RECORDS, VALID, DECODED) + "SELECT * FROM decoded"

LOG_REJECTS_SQL = with_ctes(RECORDS) + """
SELECT seq, topic, value, reason FROM (
  SELECT seq, topic, value,
    CASE WHEN NOT json_valid(value) THEN 'malformed'
         WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
         WHEN len(json_keys(value)) <> len(list_distinct(json_keys(value))) THEN 'duplicate_key' END AS reason
  FROM records) WHERE reason IS NOT NULL"""

TITLES_SQL = with_ctes(RECORDS, VALID, nullable_articles("title")) + (
    "SELECT seq, title FROM fields WHERE title IS NOT NULL")

AUTHORS_SQL = with_ctes(RECORDS, VALID, nullable_articles("publisher_name")) + (
    "SELECT seq, publisher_name FROM fields WHERE publisher_name IS NOT NULL")

ANALYSIS_COLUMNS_SQL = with_ctes(
    RECORDS, VALID, nullable_articles("title", "content", "publisher_name", "category", "news_id", "date_time")
) + "SELECT seq, title, content, publisher_name, category, news_id, date_time FROM fields"

COUNT_ENTRIES_SQL = with_ctes(RECORDS) + "SELECT topic, count(*) AS n_entries FROM records GROUP BY topic"

CATEGORY_COUNTS_SQL = with_ctes(RECORDS, VALID, nullable_articles("category")) + (
    "SELECT category, count(*) AS n FROM fields WHERE category IS NOT NULL GROUP BY category")

AUTHOR_COUNTS_SQL = with_ctes(RECORDS, VALID, nullable_articles("publisher_name")) + (
    "SELECT publisher_name, count(*) AS n FROM fields WHERE publisher_name IS NOT NULL GROUP BY publisher_name")

RANKED_CATEGORIES_SQL = with_ctes(RECORDS, VALID, nullable_articles("category")) + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category, n
FROM (SELECT category, count(*) AS n FROM fields WHERE category IS NOT NULL GROUP BY category)"""

RANKED_PUBLISHERS_SQL = with_ctes(RECORDS, VALID, nullable_articles("publisher_name")) + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, publisher_name) AS INTEGER) AS rank, publisher_name, n
FROM (SELECT publisher_name, count(*) AS n FROM fields WHERE publisher_name IS NOT NULL GROUP BY publisher_name)"""

TOP_CATEGORY_SHARES_SQL = with_ctes(RECORDS, VALID, nullable_articles("category")) + """
SELECT rank, category, n, n / sum(n) OVER () AS share FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category, n
  FROM (SELECT category, count(*) AS n FROM fields WHERE category IS NOT NULL GROUP BY category)
) WHERE rank <= 6"""

AUTHOR_CATEGORY_MATRIX_SQL = with_ctes(RECORDS, VALID, nullable_articles("publisher_name", "category")) + """
, pairs AS (SELECT * FROM fields WHERE publisher_name IS NOT NULL AND category IS NOT NULL)
SELECT b.publisher_name, c.category, count(p.seq) AS n
FROM (SELECT DISTINCT publisher_name FROM pairs) b CROSS JOIN (SELECT DISTINCT category FROM pairs) c
LEFT JOIN pairs p ON p.publisher_name = b.publisher_name AND p.category = c.category
GROUP BY b.publisher_name, c.category"""

AVG_TITLE_LENGTH_SQL = with_ctes(RECORDS, VALID, nullable_articles("title", "category")) + (
    "SELECT category, avg(length(title)) AS avg_length FROM fields WHERE category IS NOT NULL GROUP BY category")

PAGE_COUNT_SQL = with_ctes(RECORDS) + (
    "SELECT count(*) AS n_records, CAST(25 AS INTEGER) AS page_size, CAST((count(*) + 24) // 25 AS BIGINT) AS pages "
    "FROM records")

ARTICLE_PAGE_SQL = with_ctes(RECORDS) + "SELECT seq, topic, value FROM records ORDER BY seq LIMIT 25 OFFSET 25"

PREVIEW_SQL = with_ctes(RECORDS) + "SELECT seq, topic, value FROM records ORDER BY seq LIMIT 10"

FILTER_KEYWORD_SQL = with_ctes(RECORDS) + (
    "SELECT seq, topic, value FROM records WHERE contains(value, 'category') AND contains(value, 'Politics')")

FILTER_OTHER_SQL = with_ctes(RECORDS) + """
SELECT seq, topic, value FROM records WHERE contains(value, 'category')
  AND NOT contains(value, 'Entertainment') AND NOT contains(value, 'Politics') AND NOT contains(value, 'Technology')
  AND NOT contains(value, 'Science') AND NOT contains(value, 'Sports') AND NOT contains(value, 'Culture')
  AND NOT contains(value, 'Art') AND NOT contains(value, 'Health') AND NOT contains(value, 'Food')
  AND NOT contains(value, 'Fashion')"""

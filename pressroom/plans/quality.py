"""Data-quality and log-health jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressroom.operators import quality
from pressroom.plans.sql import RECORDS, VALID, nullable, with_ctes
from pressroom.sources import tables as T


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redelivered_records(T.article_log(spark, folder))


def exact_duplicate_articles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_duplicate_articles(T.article_log(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(T.article_log(spark, folder))


def byline_account_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.byline_account_mismatch(T.article_log(spark, folder))


def category_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.category_variants(T.article_log(spark, folder), T.category_names(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.schema_drift(T.article_log(spark, folder))


def json_infer(spark: SparkSession, folder: str) -> DataFrame:
    return quality.json_infer(T.article_log(spark, folder))


def daily_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    return quality.daily_category_trend(T.article_log(spark, folder))


def publisher_activity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.publisher_activity(T.article_log(spark, folder), T.publishers(spark, folder))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_authors(T.article_log(spark, folder))


def category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the feed the category filters can reach: records by category match status."""
    return quality.category_coverage(T.article_log(spark, folder), T.category_names(spark, folder))


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Producer lag per topic: how long after its stamp the log accepted each record."""
    return quality.arrival_delay_quantiles(T.article_log(spark, folder))


# Reference SQL (DuckDB) for the jobs above.

_STAMP = r"""CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}_\d{{2}}:\d{{2}}:\d{{2}}')
             THEN try_strptime({x}, '%Y-%m-%d_%H:%M:%S') END"""

REDELIVERED_RECORDS_SQL = with_ctes(RECORDS) + """
SELECT seq, topic, original_seq FROM (
  SELECT seq, topic, min(seq) OVER (PARTITION BY topic, value) AS original_seq FROM records
) WHERE seq <> original_seq"""

EXACT_DUPLICATE_ARTICLES_SQL = with_ctes(RECORDS, VALID) + f"""
, f AS (SELECT seq, {nullable('title')} AS title, {nullable('content')} AS content FROM valid)
SELECT seq, group_seq, group_size FROM (
  SELECT seq, min(seq) OVER g AS group_seq, count(*) OVER g AS group_size
  FROM f WHERE title IS NOT NULL AND content IS NOT NULL WINDOW g AS (PARTITION BY title, content)
) WHERE group_size > 1"""

LATE_ARRIVALS_SQL = with_ctes(RECORDS, VALID) + f"""
, f AS (SELECT seq, topic, log_time, {_STAMP.format(x="CASE WHEN json_type(value, '$.date_time') = 'VARCHAR' THEN json_extract_string(value, '$.date_time') END")} AS event_time FROM valid)
SELECT seq, topic, event_time, log_time, CAST(floor(epoch_us(log_time - event_time) / 1000000) AS BIGINT) AS delay_seconds
FROM f WHERE event_time IS NOT NULL AND epoch_us(log_time - event_time) > 3600000000"""

BYLINE_ACCOUNT_MISMATCH_SQL = r"""
WITH records AS (SELECT DISTINCT ON (seq) * FROM article_log),
valid AS (
  SELECT * FROM records
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                  AND len(json_keys(value)) = len(list_distinct(json_keys(value))) ELSE false END
),
d AS (SELECT seq, topic, TRY_CAST(regexp_extract(topic, '^(-?[0-9]+)_topic$', 1) AS BIGINT) AS topic_account,
             CASE WHEN json_type(value, '$.publisher_id') IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(value, '$.publisher_id') AS BIGINT) ELSE -1 END AS publisher_id
      FROM valid)
SELECT seq, topic, topic_account, publisher_id FROM d WHERE topic_account <> publisher_id"""

CATEGORY_VARIANTS_SQL = with_ctes(RECORDS, VALID) + f"""
, c AS (SELECT {nullable('category')} AS category FROM valid),
counts AS (SELECT category, count(*) AS n FROM c WHERE category IS NOT NULL GROUP BY category)
SELECT k.category, v.name AS canonical, k.n FROM counts k
JOIN category_names v ON lower(regexp_replace(k.category, '^\\s+|\\s+$', '', 'g')) = lower(v.name)
WHERE k.category NOT IN (SELECT name FROM category_names)"""

_KEYS = with_ctes(RECORDS, VALID) + """
, keyed AS (SELECT seq, topic, unnest(json_keys(value)) AS key FROM valid),
typed AS (SELECT k.seq, k.topic, k.key,
                 CASE json_type(json_extract(v.value, '$."' || replace(k.key, '"', '\\"') || '"'))
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
          FROM keyed k JOIN valid v ON v.seq = k.seq)
"""

SCHEMA_DRIFT_SQL = _KEYS + """
SELECT key, count(*) AS n_records, count(DISTINCT topic) AS n_topics FROM typed
WHERE key NOT IN ('title', 'content', 'category', 'publisher_name', 'news_id', 'date_time', 'publisher_id')
GROUP BY key"""

JSON_INFER_SQL = _KEYS + "SELECT key, list_sort(list_distinct(list(type))) AS types, count(*) AS n_records FROM typed GROUP BY key"

DAILY_CATEGORY_TREND_SQL = with_ctes(RECORDS, VALID) + f"""
, f AS (SELECT CAST({_STAMP.format(x=nullable('date_time'))} AS DATE) AS day, {nullable('category')} AS category FROM valid)
SELECT day, category, count(*) AS n FROM f WHERE day IS NOT NULL AND category IS NOT NULL GROUP BY day, category"""

PUBLISHER_ACTIVITY_SQL = with_ctes(RECORDS) + """
, t AS (
  SELECT topic, count(*) AS n_records,
         count(*) FILTER (WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                                 AND len(json_keys(value)) = len(list_distinct(json_keys(value))) ELSE false END) AS n_valid,
         min(log_time) AS first_log_time, max(log_time) AS last_log_time
  FROM records GROUP BY topic)
SELECT TRY_CAST(regexp_extract(t.topic, '^(-?[0-9]+)_topic$', 1) AS BIGINT) AS account_id, p.username,
       t.n_records, t.n_valid, t.first_log_time, t.last_log_time
FROM t LEFT JOIN publishers p ON p.user_id = TRY_CAST(regexp_extract(t.topic, '^(-?[0-9]+)_topic$', 1) AS BIGINT)"""

CATEGORY_COVERAGE_SQL = with_ctes(RECORDS, VALID) + f"""
, c AS (SELECT {nullable('category')} AS category FROM valid),
tagged AS (
  SELECT CASE WHEN category IS NULL THEN 'missing'
              WHEN category IN (SELECT name FROM category_names) THEN 'exact'
              WHEN lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) IN (SELECT lower(name) FROM category_names)
                THEN 'variant'
              ELSE 'other' END AS status
  FROM c),
axis AS (SELECT * FROM (VALUES ('exact'), ('variant'), ('other'), ('missing')) v(status))
SELECT a.status, (SELECT count(*) FROM tagged t WHERE t.status = a.status) AS n FROM axis a"""

"""Streaming jobs run to completion over the stored tables.

Each job starts its query with an ``availableNow`` trigger over the table,
waits until everything available is processed, and returns the final result
read from the job's output.  Outputs and checkpoints live in a fresh folder
below the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import records
from pressroom.session import fresh_path
from pressroom.sources import tables as T
from pressroom.streaming import jobs


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_path(spark, "stream-ingest")
    _wait(jobs.start_upload_publisher(spark, T.table_path(folder, T.UPLOAD_FILES), f"{base}/log",
                                      f"{base}/quarantine", f"{base}/checkpoint", available_now=True))
    return spark.read.parquet(f"{base}/log").select("path", "pos", "topic", "value")


def stream_submissions(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_path(spark, "stream-submissions")
    _wait(jobs.start_submission_publisher(spark, T.table_path(folder, T.SUBMISSIONS), f"{base}/log",
                                          f"{base}/quarantine", f"{base}/checkpoint", available_now=True))
    return spark.read.parquet(f"{base}/log").select("sub_id", "topic", "value")


def stream_decode_articles(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_path(spark, "stream-decode")
    _wait(jobs.start_article_decoder(spark, T.table_path(folder, T.ARTICLE_LOG), f"{base}/articles",
                                     f"{base}/quarantine", f"{base}/checkpoint", available_now=True))
    return spark.read.parquet(f"{base}/articles").select(*records.ARTICLE_COLUMNS)


def stream_feed(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_path(spark, "stream-feed")
    _wait(jobs.start_feed(spark, T.table_path(folder, T.ARTICLE_LOG), T.publishers(spark, folder),
                          f"{base}/feed", f"{base}/quarantine", f"{base}/checkpoint", available_now=True))
    return spark.read.parquet(f"{base}/feed").select(*records.ARTICLE_COLUMNS)


def _field_counts(spark: SparkSession, folder: str, field: str) -> DataFrame:
    base = fresh_path(spark, f"stream-{field}-counts")
    _wait(jobs.start_field_counts(spark, T.table_path(folder, T.ARTICLE_LOG), field, f"{base}/counts",
                                  f"{base}/checkpoint", available_now=True))
    return jobs.read_counts(spark, f"{base}/counts", [field], f"{field} STRING, n BIGINT")


def stream_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _field_counts(spark, folder, "category")


def stream_author_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _field_counts(spark, folder, "publisher_name")


def stream_entry_count(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_path(spark, "stream-entries")
    _wait(jobs.start_entry_counts(spark, T.table_path(folder, T.ARTICLE_LOG), f"{base}/counts",
                                  f"{base}/checkpoint", available_now=True))
    counts = jobs.read_counts(spark, f"{base}/counts", ["topic"], "topic STRING, n BIGINT")
    return counts.select("topic", F.col("n").alias("n_entries"))


def stream_hourly_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_path(spark, "stream-hourly")
    _wait(jobs.start_hourly_category_counts(spark, T.table_path(folder, T.ARTICLE_LOG), f"{base}/counts",
                                            f"{base}/checkpoint", available_now=True))
    return jobs.read_counts(spark, f"{base}/counts", ["window_start", "category"],
                            "window_start TIMESTAMP_NTZ, category STRING, n BIGINT")


# Reference SQL (DuckDB): the hourly counts; the other streams equal their batch jobs.

STREAM_HOURLY_CATEGORY_COUNTS_SQL = r"""
WITH records AS (SELECT DISTINCT ON (seq) * FROM article_log),
valid AS (
  SELECT * FROM records
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                  AND len(json_keys(value)) = len(list_distinct(json_keys(value))) ELSE false END
),
f AS (
  SELECT log_time,
         CASE json_type(value, '$.category') WHEN 'VARCHAR' THEN json_extract_string(value, '$.category')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.category') AS VARCHAR) END AS category,
         CASE WHEN json_type(value, '$.date_time') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(value, '$.date_time'), '\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2}')
              THEN try_strptime(json_extract_string(value, '$.date_time'), '%Y-%m-%d_%H:%M:%S') END AS event_time
  FROM valid
)
SELECT date_trunc('hour', event_time) AS window_start, category, count(*) AS n
FROM f WHERE event_time IS NOT NULL AND category IS NOT NULL AND epoch_us(log_time - event_time) <= 86400000000
GROUP BY ALL"""

"""Publishing and log-maintenance jobs: uploads, form posts, the log store and the article table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import curation, feeds, ingest, records
from pressroom.plans.sql import RECORDS, VALID, with_ctes
from pressroom.session import fresh_path
from pressroom.sources import log_store
from pressroom.sources import tables as T
from pressroom.sources.uploads import read_upload_folder
from pressroom.streaming.sinks import keyed_merge


def upload_scan(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.upload_scan(T.upload_files(spark, folder))


def explode_batch(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.explode_batch(T.upload_files(spark, folder))


def upload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.upload_rejects(T.upload_files(spark, folder))


def merge_stamp(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.merge_stamp(T.upload_files(spark, folder))


def upload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.upload_outcomes(T.upload_files(spark, folder))


def validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.validate_submissions(T.submissions(spark, folder))


def encode_articles(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.encode_articles(T.submissions(spark, folder))


def duplicate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.duplicate_submissions(T.submissions(spark, folder))


def route_topic(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.route_topic(T.upload_files(spark, folder), T.submissions(spark, folder))


def stamp_articles(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.stamp_articles(T.upload_files(spark, folder), T.submissions(spark, folder))


def publish_upload_table(files: DataFrame, log_path: str, quarantine_path: str) -> DataFrame:
    """Publish upload files: append their records to the log, quarantine rejected files.

    Returns the published records ``path, pos, topic, value``.
    """
    published = log_store.publish(ingest.stamped_uploads(files), log_path, ("path", "pos"))
    ingest.quarantined_uploads(files).write.mode("append").parquet(quarantine_path)
    return published.select("path", "pos", "topic", "value")


def publish_upload_folder(spark: SparkSession, upload_folder: str, log_path: str, quarantine_path: str) -> DataFrame:
    """Publish every file below ``upload_folder`` (account from ``user_id=<id>`` folders)."""
    return publish_upload_table(read_upload_folder(spark, upload_folder), log_path, quarantine_path)


def publish_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the upload table into a fresh log store and return the published records."""
    base = fresh_path(spark, "publish-uploads")
    return publish_upload_table(T.upload_files(spark, folder), f"{base}/log", f"{base}/quarantine")


def publish_submission_table(posts: DataFrame, log_path: str, quarantine_path: str) -> DataFrame:
    """Publish form posts: valid ones to the log, invalid ones to quarantine with missing fields."""
    published = log_store.publish(ingest.publish_submissions(posts), log_path, ("sub_id",))
    ingest.invalid_submissions(posts).write.mode("append").parquet(quarantine_path)
    return published.select("sub_id", "topic", "value")


def publish_submissions(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_path(spark, "publish-submissions")
    return publish_submission_table(T.submissions(spark, folder), f"{base}/log", f"{base}/quarantine")


def publish_and_read(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all waiting uploads and posts onto the log, then read the registered accounts' feed back from it."""
    base = fresh_path(spark, "published-log")
    log_store.start_log(T.article_log(spark, folder), f"{base}/log")
    publish_upload_table(T.upload_files(spark, folder), f"{base}/log", f"{base}/rejected-uploads")
    publish_submission_table(T.submissions(spark, folder), f"{base}/log", f"{base}/rejected-posts")
    return feeds.registered_feed(log_store.read_log(spark, f"{base}/log"), T.publishers(spark, folder))


def page_after(spark: SparkSession, folder: str) -> DataFrame:
    """The first page of the log, read by cursor from a log laid out by ranges of record numbers."""
    path = fresh_path(spark, "ranged-log")
    log_store.write_ranges(T.article_log(spark, folder), path)
    return log_store.read_after(spark, path)


def topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write every log record to an empty store, one folder per topic, and read it back."""
    path = fresh_path(spark, "log-store")
    recs = records.log_records(T.article_log(spark, folder), "seq", "topic", "value")
    log_store.append_records(recs, path, keys=("seq",))
    return log_store.read_store(spark, path)


def log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Store the log without exact repeated rows, partitioned by topic, and read it back."""
    path = fresh_path(spark, "log-dedup")
    log_store.write_deduplicated_log(T.article_log(spark, folder), path)
    return log_store.read_log(spark, path)


def merge_articles(batch: DataFrame, articles_path: str, quarantine_path: str) -> None:
    """Merge one batch of log rows into the stored article table, keyed by ``seq``.

    Decoded records whose ``seq`` is already stored are skipped (an anti join
    against the touched ``seq`` buckets only), so replaying a batch, or batches
    in any order, leaves the table unchanged.  Rejected records go to the
    quarantine table the same way.
    """
    keyed_merge(records.article_table(batch), articles_path)
    keyed_merge(records.rejects(batch), quarantine_path)


def articles_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the article table from the log in three log-time batches, replaying one of them."""
    log = T.article_log(spark, folder)
    micros = F.unix_micros(F.col("log_time").cast("timestamp"))
    cuts = log.select(micros.alias("t")).approxQuantile("t", [1 / 3, 2 / 3], 0.01)
    t = micros
    batches = [log.where(t <= cuts[0]), log.where((t > cuts[0]) & (t <= cuts[1])), log.where(t > cuts[1])] if cuts else [log]
    base = fresh_path(spark, "articles")
    order = [1, 0, 1, 2] if len(batches) == 3 else [0, 0]
    for i in order:
        merge_articles(batches[i], f"{base}/articles", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/articles").select(*records.ARTICLE_COLUMNS)


def curated_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean article table and the rejected records, and read the clean table back."""
    log, base = T.article_log(spark, folder), fresh_path(spark, "curated")
    curation.curated_articles(log, T.category_names(spark, folder)).write.parquet(f"{base}/articles")
    records.rejects(log).select("seq", "topic", "reason").write.parquet(f"{base}/rejects")
    return spark.read.parquet(f"{base}/articles")


# Reference SQL (DuckDB) for the jobs above.

CURATED_ARTICLES_SQL = with_ctes(RECORDS, VALID) + """
, firsts AS (SELECT min(seq) AS seq FROM valid GROUP BY topic, value),
texts AS (SELECT seq, topic, """ + ", ".join(
    f"CASE WHEN json_type(value, '$.{f}') = 'VARCHAR' THEN json_extract_string(value, '$.{f}') END AS {f}"
    for f in ("title", "content", "publisher_name", "category", "date_time")
) + r""" FROM valid SEMI JOIN firsts USING (seq))
SELECT seq, TRY_CAST(regexp_extract(topic, '^(-?\d+)_topic$', 1) AS BIGINT) AS account_id, title, content, publisher_name,
       coalesce((SELECT name FROM category_names WHERE name = t.category),
                (SELECT min(name) FROM category_names WHERE lower(trim(name)) = lower(trim(t.category))), category) AS category,
       CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d[_T]\d\d:\d\d:\d\d')
            THEN try_strptime(replace(date_time, 'T', '_'), '%Y-%m-%d_%H:%M:%S') END AS published_at
FROM texts t"""

PAGE_AFTER_SQL = with_ctes(RECORDS) + "SELECT seq, topic, value FROM records ORDER BY seq LIMIT 25"

_FRAMED = r"""framed AS (
  SELECT path, user_id, received_at, body, '[' || regexp_replace(body, ',\s*$', '') || ']' AS framed FROM upload_files
), scanned AS (
  SELECT *, CASE WHEN json_valid(framed) AND json_type(framed) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(
      json_extract(framed, '$[*]'),
      lambda x: json_type(x) = 'OBJECT' AND len(json_keys(x)) = len(list_distinct(json_keys(x))))), true)
    ELSE false END AS accepted
  FROM framed
)
"""

UPLOAD_SCAN_SQL = "WITH " + _FRAMED + "SELECT path, user_id, received_at, framed, accepted FROM scanned"

UPLOAD_REJECTS_SQL = "WITH " + _FRAMED + "SELECT path, user_id, received_at, body FROM scanned WHERE NOT accepted"

UPLOAD_OUTCOMES_SQL = "WITH " + _FRAMED + """
SELECT user_id, count(*) AS n_files, count(*) FILTER (WHERE accepted) AS n_accepted,
       count(*) FILTER (WHERE NOT accepted) AS n_rejected,
       CAST(coalesce(sum(CASE WHEN accepted THEN json_array_length(framed) ELSE 0 END), 0) AS BIGINT) AS n_objects
FROM scanned GROUP BY user_id"""

VALIDATE_SUBMISSIONS_SQL = """
SELECT sub_id, errors, len(errors) = 0 AS valid FROM (
  SELECT sub_id, list_filter([CASE WHEN title IS NULL THEN 'title' END, CASE WHEN content IS NULL THEN 'content' END,
                              CASE WHEN category IS NULL THEN 'category' END,
                              CASE WHEN publisher_name IS NULL THEN 'publisher_name' END], lambda x: x IS NOT NULL) AS errors
  FROM submissions)"""

ENCODE_ARTICLES_SQL = """
SELECT sub_id, CAST(json_object('title', title, 'content', content, 'publisher_name', publisher_name,
                                'category', category) AS VARCHAR) AS value
FROM submissions
WHERE title IS NOT NULL AND content IS NOT NULL AND category IS NOT NULL AND publisher_name IS NOT NULL"""

ROUTE_TOPIC_SQL = """
SELECT 'file' AS source, path AS source_id, CAST(coalesce(user_id, 0) AS VARCHAR) || '_topic' AS topic FROM upload_files
UNION ALL
SELECT 'form', CAST(sub_id AS VARCHAR), CAST(coalesce(user_id, -1) AS VARCHAR) || '_topic' FROM submissions"""

STAMP_ARTICLES_SQL = """
SELECT 'file' AS source, path AS source_id, strftime(received_at, '%Y-%m-%d_%H:%M:%S') AS date_time,
       CAST(coalesce(user_id, 0) AS VARCHAR) || '_topic_' || strftime(received_at, '%Y-%m-%d_%H:%M:%S') AS news_id,
       coalesce(user_id, 0) AS publisher_id
FROM upload_files
UNION ALL
SELECT 'form', CAST(sub_id AS VARCHAR), strftime(submitted_at, '%Y-%m-%d_%H:%M:%S'),
       CAST(coalesce(user_id, -1) AS VARCHAR) || '_topic_' || strftime(submitted_at, '%Y-%m-%d_%H:%M:%S'),
       coalesce(user_id, -1)
FROM submissions"""

PUBLISH_SUBMISSIONS_SQL = """
SELECT sub_id, CAST(coalesce(user_id, -1) AS VARCHAR) || '_topic' AS topic,
       CAST(json_object('title', title, 'content', content, 'publisher_name', publisher_name, 'category', category,
            'news_id', CAST(coalesce(user_id, -1) AS VARCHAR) || '_topic_' || strftime(submitted_at, '%Y-%m-%d_%H:%M:%S'),
            'date_time', strftime(submitted_at, '%Y-%m-%d_%H:%M:%S'),
            'publisher_id', coalesce(user_id, -1)) AS VARCHAR) AS value
FROM submissions
WHERE title IS NOT NULL AND content IS NOT NULL AND category IS NOT NULL AND publisher_name IS NOT NULL"""

DUPLICATE_SUBMISSIONS_SQL = """
WITH ordered AS (
  SELECT *, CASE WHEN lag(submitted_at) OVER w IS NULL
                   OR submitted_at - lag(submitted_at) OVER w > INTERVAL 60 SECOND THEN 1 ELSE 0 END AS start
  FROM submissions
  WINDOW w AS (PARTITION BY user_id, title, content, category, publisher_name ORDER BY submitted_at, sub_id)
), chained AS (
  SELECT *, sum(start) OVER (PARTITION BY user_id, title, content, category, publisher_name
                             ORDER BY submitted_at, sub_id ROWS UNBOUNDED PRECEDING) AS chain
  FROM ordered
), firsts AS (
  SELECT sub_id, first_value(sub_id) OVER c AS first_sub_id, row_number() OVER c AS n
  FROM chained
  WINDOW c AS (PARTITION BY user_id, title, content, category, publisher_name, chain ORDER BY submitted_at, sub_id)
)
SELECT sub_id, first_sub_id FROM firsts WHERE n > 1"""

TOPIC_SINK_SQL = "WITH records AS (SELECT DISTINCT ON (seq) * FROM article_log) SELECT topic, value FROM records"

LOG_DEDUP_SQL = (
    "WITH records AS (SELECT DISTINCT ON (seq) * FROM article_log) "
    "SELECT seq, topic, log_partition, log_offset, log_time, value FROM records"
)

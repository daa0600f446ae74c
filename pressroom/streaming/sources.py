"""Streaming sources over stored tables.

A table stored as a directory of Parquet files streams as a file source: files
appearing later are picked up by later micro-batches.  A table stored as one
file streams from its parent folder with a file-name filter.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.dates import as_instant
from pressroom.sources.tables import ARTICLE_LOG_SCHEMA

UPLOAD_FILES_SCHEMA = "path STRING, body STRING, user_id BIGINT, received_at TIMESTAMP_NTZ"
SUBMISSIONS_SCHEMA = (
    "sub_id BIGINT, user_id BIGINT, submitted_at TIMESTAMP_NTZ, title STRING, content STRING, category STRING, "
    "publisher_name STRING, client_news_id BIGINT, client_date_time STRING"
)

EVENT_TIME = "_event_time"


def parquet_stream(spark: SparkSession, path: str | DataFrame, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as a stream; a streaming DataFrame from any other source is taken as it is."""
    if isinstance(path, DataFrame):
        return path
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parent, _, name = path.rstrip("/").rpartition("/")
    if parent and _is_one_file(spark, path, schema):
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_one_file(spark: SparkSession, path: str, schema: str) -> bool:
    """Whether ``path`` is a file itself and no folder, in any store that Spark reads."""
    files = spark.read.schema(schema).parquet(path).inputFiles()
    without_store = re.sub(r"^[\w.+-]+:(//[^/]*)?", "", path).strip("/")
    return len(files) == 1 and unquote(files[0]).endswith("/" + without_store)


def log_stream(spark: SparkSession, path: str | DataFrame, max_files_per_trigger: int | None = None,
               copies_within: str | None = "1 day") -> DataFrame:
    """The article log as a stream.

    With ``copies_within`` set, exact copies of a row (same ``seq``) are
    dropped when they arrive within that delay on ``log_time`` of each other;
    the de-duplication state is bounded by the delay, and rows arriving more
    than the delay behind the newest ``log_time`` seen are treated as late and
    dropped.  With ``None`` the stream is stateless and keeps every row; jobs
    whose sink is keyed by ``seq`` use that.
    """
    stream = parquet_stream(spark, path, ARTICLE_LOG_SCHEMA, max_files_per_trigger)
    if copies_within is None:
        return stream
    timed = stream.withColumn(EVENT_TIME, as_instant(F.col("log_time")))
    return timed.withWatermark(EVENT_TIME, copies_within).dropDuplicatesWithinWatermark(["seq"]).drop(EVENT_TIME)

"""Continuous versions of the publishing, decoding and counting jobs.

Every job takes its source (the path of a table, or any streaming DataFrame), its output paths and a checkpoint
folder, and returns the started query (or queries).  Progress lives in the
checkpoint, so a stopped job restarted with the same checkpoint resumes where
it stopped:

* publishing jobs number each micro-batch's records and append them to the log;
  a batch that is repeated after a failure adds only what is missing;
* records of a message broker have no ``seq``; they are merged by topic,
  partition and offset;
* the article table and the feed are stateless streams: each micro-batch is
  de-duplicated on its own and merged keyed by ``seq``, so copies arriving in
  different batches, replays and out-of-order arrivals are all absorbed by
  the merge;
* category, byline and entry counts merge the counted column of each record
  the same way and count the merged table, so late records count too;
* hourly counts, for which late records are left out, drop copied log rows
  with ``dropDuplicatesWithinWatermark`` (state bounded by a one-day delay on
  ``log_time``) and append per-batch delta counts tagged with the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressroom.functions import json as J
from pressroom.functions.dates import hour_start, parse_stamp
from pressroom.operators import feeds, ingest, records
from pressroom.sources import log_store
from pressroom.streaming import sinks
from pressroom.streaming.sources import SUBMISSIONS_SCHEMA, UPLOAD_FILES_SCHEMA, log_stream, parquet_stream

LATE_AFTER_SECONDS = 24 * 3600


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _start_publishing(articles: DataFrame, log_path: str, keys: tuple[str, ...], checkpoint: str,
                      available_now: bool, interval: str) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        log_store.publish(batch, log_path, keys, batch=f"{checkpoint}/{batch_id}")

    writer = articles.writeStream.foreachBatch(publish).option("checkpointLocation", f"{checkpoint}/records")
    return _trigger(writer, available_now, interval).start()


def start_upload_publisher(spark: SparkSession, uploads_path: str | DataFrame, log_path: str, quarantine_path: str,
                           checkpoint: str, available_now: bool = False, interval: str = "10 seconds",
                           max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Publish upload files as they arrive: records to the log (by topic), rejected files to quarantine."""
    files = parquet_stream(spark, uploads_path, UPLOAD_FILES_SCHEMA, max_files_per_trigger)
    published = ingest.stamped_uploads(files)
    rejected = ingest.quarantined_uploads(files)
    q1 = _start_publishing(published, log_path, ("path", "pos"), checkpoint, available_now, interval)
    q2 = _trigger(rejected.writeStream.format("parquet")
                  .option("path", quarantine_path).option("checkpointLocation", f"{checkpoint}/rejects"),
                  available_now, interval).start()
    return [q1, q2]


def start_submission_publisher(spark: SparkSession, submissions_path: str | DataFrame, log_path: str, quarantine_path: str,
                               checkpoint: str, available_now: bool = False, interval: str = "10 seconds",
                               max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Publish form posts as they arrive: valid ones to the log (by topic), invalid ones to quarantine."""
    posts = parquet_stream(spark, submissions_path, SUBMISSIONS_SCHEMA, max_files_per_trigger)
    published = ingest.publish_submissions(posts)
    invalid = ingest.validate_submissions(posts).where(~F.col("valid")).select("sub_id", "errors")
    q1 = _start_publishing(published, log_path, ("sub_id",), checkpoint, available_now, interval)
    q2 = _trigger(invalid.writeStream.format("parquet")
                  .option("path", quarantine_path).option("checkpointLocation", f"{checkpoint}/rejects"),
                  available_now, interval).start()
    return [q1, q2]


def _merge_articles(table_path: str, quarantine_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        once = batch.dropDuplicates(["seq"]).persist()
        try:
            sinks.keyed_merge(records.article_table(once, deduplicate=False), table_path)
            sinks.keyed_merge(records.rejects(once, deduplicate=False), quarantine_path)
        finally:
            once.unpersist()

    return merge


def start_article_decoder(spark: SparkSession, log_path: str | DataFrame, table_path: str, quarantine_path: str,
                          checkpoint: str, available_now: bool = False, interval: str = "10 seconds",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decode new log records into the article table keyed by ``seq``; rejects to quarantine with reason."""
    stream = log_stream(spark, log_path, max_files_per_trigger, copies_within=None)
    writer = stream.writeStream.foreachBatch(_merge_articles(table_path, quarantine_path)).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


BROKER_KEY = ("topic", "partition", "offset")


def _merge_deliveries(table_path: str, quarantine_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        once = batch.dropDuplicates(BROKER_KEY).withColumn("seq", F.lit(None).cast("bigint")).persist()
        try:
            articles = records.decoded_articles(once, keep=BROKER_KEY, deduplicate=False).drop("seq")
            sinks.keyed_merge(articles, table_path, *BROKER_KEY)
            rejects = records.rejects(once, deduplicate=False, keep=BROKER_KEY).drop("seq")
            sinks.keyed_merge(rejects, quarantine_path, *BROKER_KEY)
        finally:
            once.unpersist()

    return merge


def start_broker_decoder(deliveries: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                         available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Decode a message broker's stream (``topic, partition, offset, value`` in bytes, as Spark's Kafka source gives it).

    Articles and rejects are stored with their topic, partition and offset, each once, however often and in
    whatever order records are delivered.
    """
    texts = deliveries.select(*BROKER_KEY, F.col("value").cast("string").alias("value"))
    writer = texts.writeStream.foreachBatch(_merge_deliveries(table_path, quarantine_path)).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_feed(spark: SparkSession, log_path: str | DataFrame, directory: DataFrame, table_path: str, quarantine_path: str,
               checkpoint: str, available_now: bool = False, interval: str = "10 seconds",
               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the registered-accounts feed current: a stream-static semi join with the directory."""
    stream = feeds.registered_records(log_stream(spark, log_path, max_files_per_trigger, copies_within=None), directory)
    writer = stream.writeStream.foreachBatch(_merge_articles(table_path, quarantine_path)).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def _start_counts(rows: DataFrame, counts_path: str, checkpoint: str,
                  available_now: bool, interval: str) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(sinks.merged_records(counts_path)).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_field_counts(spark: SparkSession, log_path: str | DataFrame, field: str, counts_path: str, checkpoint: str,
                       available_now: bool = False, interval: str = "10 seconds",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep valid-record counts per exact value of ``field`` (category or byline) current."""
    stream = log_stream(spark, log_path, max_files_per_trigger, copies_within=None)
    values = records.nullable_fields(stream, (field,), keep=(), deduplicate=False).where(F.col(field).isNotNull())
    return _start_counts(values.select("seq", field), counts_path, checkpoint, available_now, interval)


def start_entry_counts(spark: SparkSession, log_path: str | DataFrame, counts_path: str, checkpoint: str,
                       available_now: bool = False, interval: str = "10 seconds",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep raw message counts per topic current, malformed messages included."""
    stream = log_stream(spark, log_path, max_files_per_trigger, copies_within=None)
    return _start_counts(stream.select("seq", "topic"), counts_path, checkpoint, available_now, interval)


def start_hourly_category_counts(spark: SparkSession, log_path: str | DataFrame, counts_path: str, checkpoint: str,
                                 available_now: bool = False, interval: str = "10 seconds",
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly counts per category by stamped time; records arriving over a day late are left out.

    An hour is final once the log has moved more than a day past its end: no
    on-time record can reach it after that.  No per-window state is kept; each
    micro-batch adds its delta counts.
    """
    stream = log_stream(spark, log_path, max_files_per_trigger)
    fields = records.valid_fields(
        stream,
        {"date_time": lambda d: J.nullable_text(d, "date_time"), "category": lambda d: J.nullable_text(d, "category")},
        keep=("log_time",), deduplicate=False,
    )
    timed = fields.select("log_time", "category", parse_stamp(F.col("date_time")).alias("event_time"))
    on_time = timed.where(
        F.col("event_time").isNotNull() & F.col("category").isNotNull()
        & (F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("log_time")) <= LATE_AFTER_SECONDS * 1_000_000)
    )
    hours = on_time.select(hour_start(F.col("event_time")).alias("window_start"), "category")
    counts = sinks.delta_counts(counts_path, ["window_start", "category"])
    writer = hours.writeStream.foreachBatch(counts).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_counts(spark: SparkSession, counts_path: str, keys: list[str], schema: str) -> DataFrame:
    return sinks.read_counts(spark, counts_path, keys, schema)

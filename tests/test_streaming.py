"""Streaming jobs equal their batch forms, also across several micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from pressroom.operators import records
from pressroom.plans import console, feeds, ingest, quality, streams
from pressroom.sources import tables as T
from pressroom.streaming import jobs
from pressroom.streaming.sources import parquet_stream
from tests.conftest import folder, normalise


def rows(df):
    return normalise(tuple(r) for r in df.collect())


PAIRS = {
    "stream_decode_articles": (streams.stream_decode_articles, console.decode_articles),
    "stream_feed": (streams.stream_feed, feeds.registered_feed),
    "stream_category_counts": (streams.stream_category_counts, console.category_counts),
    "stream_author_counts": (streams.stream_author_counts, console.author_counts),
    "stream_entry_count": (streams.stream_entry_count, console.count_entries),
    "stream_submissions": (streams.stream_submissions, ingest.publish_submissions),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_stream_equals_batch(spark, name):
    stream_job, batch_job = PAIRS[name]
    path = folder("odd")
    assert rows(stream_job(spark, path)) == rows(batch_job(spark, path))


def test_stream_ingest_equals_publish_uploads(spark):
    path = folder("sf0.01")
    got = streams.stream_ingest(spark, path).select("path", "pos", "topic", F.parse_json("value").alias("v"))
    want = ingest.publish_uploads(spark, path).select("path", "pos", "topic", F.parse_json("value").alias("v"))
    as_text = [F.col("path"), F.col("pos"), F.col("topic"), F.to_json("v")]
    assert rows(got.select(*as_text)) == rows(want.select(*as_text))


def test_hourly_counts_equal_batch_rule(spark):
    path = folder("sf0.01")
    got = streams.stream_hourly_category_counts(spark, path)
    fields = records.nullable_fields(T.article_log(spark, path), ("date_time", "category"), keep=("log_time",))
    from pressroom.functions.dates import hour_start, parse_stamp

    timed = fields.select("log_time", "category", parse_stamp(F.col("date_time")).alias("e")).where(
        F.col("e").isNotNull() & F.col("category").isNotNull()
        & (F.timestamp_diff("SECOND", F.col("e"), F.col("log_time")) <= 24 * 3600)
    )
    want = timed.groupBy(hour_start(F.col("e")).alias("window_start"), "category").agg(F.count("*").alias("n"))
    assert rows(got) == rows(want)


def _split_log_into(spark, source_folder: str, target: str, parts: int) -> list:
    """Write the log as ``parts`` files ordered by log_time (made-up arrival batches for the test)."""
    log = T.article_log(spark, source_folder)
    cuts = log.select(F.unix_micros(F.col("log_time").cast("timestamp")).alias("t")).approxQuantile(
        "t", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    batches = []
    t = F.unix_micros(F.col("log_time").cast("timestamp"))
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > lo)
        if hi is not None:
            cond = cond & (t <= hi)
        batches.append(log.where(cond))
    return batches


def test_decoder_restart_loses_and_repeats_nothing(spark):
    base = tempfile.mkdtemp(prefix="stream-restart-")
    source = os.path.join(base, "log")
    batches = _split_log_into(spark, folder("odd"), source, 4)
    for b in batches[:2]:
        b.coalesce(1).write.mode("append").parquet(source)
    q = jobs.start_article_decoder(spark, source, f"{base}/articles", f"{base}/quarantine", f"{base}/ck",
                                   available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    for b in batches[2:]:
        b.coalesce(1).write.mode("append").parquet(source)
    # The first batch is written again: its records arrive twice.
    batches[0].coalesce(1).write.mode("append").parquet(source)
    q = jobs.start_article_decoder(spark, source, f"{base}/articles", f"{base}/quarantine", f"{base}/ck",
                                   available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(f"{base}/articles").select(*records.ARTICLE_COLUMNS)
    assert got.count() == got.select("seq").distinct().count()
    assert rows(got) == rows(console.decode_articles(spark, folder("odd")))
    quarantined = spark.read.parquet(f"{base}/quarantine").select("seq", "topic", "value", "reason")
    assert rows(quarantined) == rows(console.log_rejects(spark, folder("odd")))


def test_quality_jobs_unaffected_by_session_zone(spark):
    path = folder("odd")
    before = rows(quality.late_arrivals(spark, path))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows(quality.late_arrivals(spark, path)) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_decoder_keeps_records_arriving_out_of_order(spark):
    base = tempfile.mkdtemp(prefix="stream-order-")
    source = os.path.join(base, "log")
    batches = _split_log_into(spark, folder("odd"), source, 3)
    # Made-up arrival order for the test: newest records first, oldest last.
    for b in reversed(batches):
        b.coalesce(1).write.mode("append").parquet(source)
    jobs.start_article_decoder(spark, source, f"{base}/articles", f"{base}/quarantine", f"{base}/ck",
                               available_now=True, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(f"{base}/articles").select(*records.ARTICLE_COLUMNS)
    assert rows(got) == rows(console.decode_articles(spark, folder("odd")))


def test_upload_publisher_restart_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-uploads-")
    source = os.path.join(base, "uploads")
    files = T.upload_files(spark, folder("odd")).orderBy("received_at")
    # Made-up arrival batches for the test: the upload table split in three.
    parts = files.randomSplit([1.0, 1.0, 1.0], seed=5)
    parts[0].coalesce(1).write.mode("append").parquet(source)
    parts[1].coalesce(1).write.mode("append").parquet(source)
    for q in jobs.start_upload_publisher(spark, source, f"{base}/log", f"{base}/quarantine", f"{base}/ck",
                                         available_now=True, max_files_per_trigger=1):
        q.awaitTermination()
    parts[2].coalesce(1).write.mode("append").parquet(source)
    for q in jobs.start_upload_publisher(spark, source, f"{base}/log", f"{base}/quarantine", f"{base}/ck",
                                         available_now=True, max_files_per_trigger=1):
        q.awaitTermination()
    got = spark.read.parquet(f"{base}/log").select("path", "pos", "topic", F.to_json(F.parse_json("value")))
    want = ingest.publish_uploads(spark, folder("odd")).select("path", "pos", "topic", F.to_json(F.parse_json("value")))
    assert rows(got) == rows(want)
    rejected = {r.path for r in spark.read.parquet(f"{base}/quarantine").collect()}
    assert rejected == {r.path for r in ingest.upload_rejects(spark, folder("odd")).collect()}


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_tables_stored_as_a_file_or_a_folder_stream_alike(spark, prefix):
    stored = os.path.join(tempfile.mkdtemp(prefix="pressroom-tests-"), "entry log.parquet")
    spark.read.parquet(T.table_path(folder("odd"), T.ARTICLE_LOG)).limit(50).coalesce(1).write.parquet(stored)
    part = next(name for name in os.listdir(stored) if name.endswith(".parquet"))
    for path in (stored, os.path.join(stored, part)):
        stream = parquet_stream(spark, prefix + path, T.ARTICLE_LOG_SCHEMA)
        name = f"seen_{uuid.uuid4().hex}"
        stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
        assert spark.table(name).count() == 50

"""Publishing onto a stored log, paging it by cursor, and decoding a broker's deliveries.  All rows are made up for the tests."""

from __future__ import annotations

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from pressroom.functions.json import ARTICLE_FIELDS
from pressroom.operators import curation, graph, records, trends
from pressroom.plans import console, feeds, ingest
from pressroom.session import fresh_path
from pressroom.sources.tables import read_if_stored
from pressroom.streaming import jobs
from pressroom.streaming.sources import SUBMISSIONS_SCHEMA
from tests.conftest import assert_same_rows, folder, normalise

NOON = datetime.datetime(2024, 5, 1, 12)


def rows(df):
    return normalise(tuple(r) for r in df.collect())


def log_of(spark, values, topic="1_topic"):
    made = [(i, topic, 0, i, NOON, v) for i, v in enumerate(values)]
    return spark.createDataFrame(made, "seq LONG, topic STRING, log_partition INT, log_offset LONG, log_time TIMESTAMP_NTZ, value STRING")


def test_published_articles_appear_in_the_feed(spark):
    path = folder("odd")
    feed = ingest.publish_and_read(spark, path).cache()
    before = feeds.registered_feed(spark, path)
    assert feed.count() == feed.select("seq").distinct().count()
    old = feed.join(before.select("seq"), "seq", "left_semi")
    assert rows(old) == rows(before)
    new = ingest.publish_uploads(spark, path).select("topic", "value").union(
        ingest.publish_submissions(spark, path).select("topic", "value"))
    new = new.select(F.monotonically_increasing_id().alias("seq"), "topic", "value")
    accounts = spark.read.parquet(f"{path}/publishers.parquet").select(F.concat("user_id", F.lit("_topic")).alias("topic"))
    expected = records.article_table(new).join(accounts, "topic", "left_semi").select("topic", *ARTICLE_FIELDS)
    added = feed.join(before.select("seq"), "seq", "left_anti")
    assert added.agg(F.min("seq")).first()[0] > spark.read.parquet(f"{path}/article_log.parquet").agg(F.max("seq")).first()[0]
    assert rows(added.select("topic", *ARTICLE_FIELDS)) == rows(expected)


def topic_folders(spark, path):
    """The folders of the log at ``path`` that hold each topic."""
    stored = spark.read.parquet(path).select("topic", F.regexp_extract(F.input_file_name(), "(.*)/", 1).alias("at"))
    return {r["topic"]: r["at"] for r in stored.groupBy("topic").agg(F.collect_set("at").alias("at")).collect()}


def posts_of(spark, accounts):
    """Made-up form posts, one for each account."""
    made = [(i, i, NOON, "title", "text", "Art", "byline", None, None) for i in range(1, accounts + 1)]
    return spark.createDataFrame(made, SUBMISSIONS_SCHEMA)


def test_page_after_matches_reference_sql(spark):
    assert_same_rows(ingest.page_after(spark, folder("odd")), ingest.PAGE_AFTER_SQL, folder("odd"))


def test_deliveries_in_any_order_give_the_same_articles(spark):
    values = ['{"title":"a"}', '{"title":"a"}', "{bad", "[1]", '{"title":"b","publisher_id":7}', '{"a":1,"a":2}']
    deliveries = [("1_topic", i % 2, i // 2, v.encode()) for i, v in enumerate(values)]
    schema = "topic STRING, partition INT, offset LONG, value BINARY"
    results = []
    for order in (deliveries, [*reversed(deliveries), deliveries[1]]):
        base = fresh_path(spark, "broker-test")
        for part in (order[:3], order[3:]):  # the stream is stopped and started again in between
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{base}/in")
            stream = spark.readStream.schema(schema).parquet(f"{base}/in")
            jobs.start_broker_decoder(stream, f"{base}/out", f"{base}/bad", f"{base}/ck", available_now=True).awaitTermination()
        read = lambda name, *columns: rows(spark.read.parquet(f"{base}/{name}").select("partition", "offset", *columns))
        results.append((read("out", "title", "publisher_id"), read("bad", "reason")))
    assert results[0] == results[1]
    assert results[0][0] == normalise([(0, 0, "a", -1), (1, 0, "a", -1), (0, 2, "b", 7)])
    assert results[0][1] == normalise([(0, 1, "malformed"), (1, 1, "not_object"), (1, 2, "duplicate_key")])


def test_unreadable_tables_are_no_missing_tables(spark):
    path = fresh_path(spark, "unreadable")
    assert read_if_stored(spark, path) is None
    os.makedirs(path)
    assert read_if_stored(spark, path) is None
    with open(f"{path}/part-0.parquet", "w") as file:
        file.write("deliberately not Parquet")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        read_if_stored(spark, path)


@pytest.mark.parametrize("job", [console.decode_articles, feeds.all_news_feed])
def test_rejects_are_stored(spark, job):
    path = fresh_path(spark, "rejects")
    job(spark, folder("odd"), path)
    stored = spark.read.parquet(path)
    every = {tuple(r) for r in console.log_rejects(spark, folder("odd")).collect()}
    found = {tuple(r) for r in stored.select("seq", "topic", "value", "reason").collect()}
    assert found and found <= every
    assert job is feeds.all_news_feed or found == every


def test_tasks_that_count_trends_do_not_grow_with_the_log(spark, monkeypatch):
    values = [json.dumps({"content": f"storm word{'abcd'[i % 4]}", "date_time": f"2024-05-{1 + i % 28:02}_12:00:00"}) for i in range(60)]
    words = spark.createDataFrame([("the",)], "word STRING"), spark.createDataFrame([("storms", "storm")], "form STRING, lemma STRING")
    expected = rows(trends.trending_terms(log_of(spark, values), *words))
    monkeypatch.setattr(trends, "ARTICLES_PER_TASK", 2)
    found = trends.trending_terms(log_of(spark, values), *words)
    assert "hashpartitioning(seq#" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 30)" in plan
    assert expected and rows(found) == expected


def test_long_chains_take_few_rounds(spark):
    links = [(i, f"b{i + j:04}") for i in range(1000) for j in (0, 1)]
    found = graph.components(spark.createDataFrame(links, "account LONG, byline STRING")).collect()
    assert {(r["component"], r["n_accounts"]) for r in found} == {(0, 1000)} and len(found) == 1001


def test_curated_articles(spark):
    given = {" sports": "Sports", "SPORTS": "Sports", "Sports": "Sports", "Weather": "Weather", "": "", "art": "ART", "Art": "Art"}
    log = log_of(spark, [json.dumps({"category": c, "date_time": "2024-05-01T12:00:00"}) for c in [*given, "Sports"]])
    names = spark.createDataFrame([("Sports",), ("Art",), ("ART",)], "name STRING")
    articles = curation.curated_articles(log, names).orderBy("seq").collect()
    assert [r["category"] for r in articles] == list(given.values())
    assert {(r["account_id"], r["published_at"]) for r in articles} == {(1, NOON)}

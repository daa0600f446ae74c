"""Hand-made rows with known answers: console queries, feeds, text, sentiment and bands."""

from __future__ import annotations

import datetime

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from pressroom.operators import feeds, records, text

T0 = datetime.datetime(2024, 1, 2, 3, 4, 5)

# Made-up log messages for the test, including a byline-only record and a truncated one.
MESSAGES = [
    (0, "1_topic", '{"title":"Cup final","content":"A great match","publisher_name":"Ann Lee","category":"Sports","publisher_id":1,"news_id":"1_topic_2024-01-02_03:04:05"}'),
    (1, "1_topic", '{"title":"Article 5 vote","content":"Sports funding is not good","publisher_name":"Ann Lee","category":"Politics","publisher_id":1,"news_id":"1_topic_2024-01-02_03:04:05"}'),
    (2, "2_topic", '{"title":"Rates","content":"Banks cut rates","publisher_name":"Bo","category":"Economy","publisher_id":2}'),
    (3, "2_topic", '{"title":"Derby","content":"A very bad match","publisher_name":"Bo","category":"sports","publisher_id":"2"}'),
    (4, "-1_topic", '{"title":"Relay","content":"Good teams","publisher_name":"Cy","category":"Sports","publisher_id":-1}'),
    (5, "2_topic", '{"title":"Untagged"}'),
    (6, "2_topic", '{bad'),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(seq, topic, 0, seq, T0, value) for seq, topic, value in MESSAGES]
    # Row 0 appears twice, as an exact copy of the export.
    rows.append(rows[0])
    return spark.createDataFrame(rows, "seq BIGINT, topic STRING, log_partition INT, log_offset BIGINT, log_time TIMESTAMP_NTZ, value STRING")


@pytest.fixture(scope="module")
def directory(spark):
    return spark.createDataFrame([(1, "ann"), (2, "bo"), (3, "cy")], "user_id BIGINT, username STRING")


@pytest.fixture(scope="module")
def dictionaries(spark):
    stops = spark.createDataFrame([(w,) for w in StopWordsRemover.loadDefaultStopWords("english")], "word STRING")
    lemmas = spark.createDataFrame(
        [("sports", "sport"), ("banks", "bank"), ("rates", "rate"), ("teams", "team")], "form STRING, lemma STRING")
    lexicon = spark.createDataFrame(
        [("great", 0.8, 1.0, False), ("good", 0.7, 1.0, False), ("bad", -0.7, 1.0, False), ("very", 0.2, 1.3, True)],
        "word STRING, polarity DOUBLE, intensity DOUBLE, is_modifier BOOLEAN")
    return stops, lemmas, lexicon


def seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_decoding_and_feeds(log, directory):
    articles = records.article_table(log)
    assert {r.seq: r.publisher_id for r in articles.collect()} == {0: 1, 1: 1, 2: 2, 3: -1, 4: -1, 5: -1}
    assert [(r.seq, r.reason) for r in records.rejects(log).collect()] == [(6, "malformed")]
    assert seqs(feeds.filter_category(articles, "Sports")) == [0, 4]
    assert seqs(feeds.filter_category(articles, "")) == [0, 1, 2, 3, 4, 5]
    assert seqs(feeds.filter_publisher(articles, 2)) == [2]
    assert seqs(feeds.publisher_feed(log, 2)) == [2, 3, 5]
    assert seqs(feeds.registered_feed(log, directory)) == [0, 1, 2, 3, 5]
    shown = feeds.all_news_feed(log, directory, "Sports").collect()
    assert [(r.seq, r.title, r.category) for r in shown] == [(0, "CUP FINAL", "SPORTS")]


def test_text(log, dictionaries):
    stops, lemmas, _ = dictionaries
    summaries = {r.seq: r.summary for r in text.text_summaries(log, stops, lemmas).collect()}
    assert summaries == {0: "great match", 1: "sport funding good", 2: "bank cut rate", 3: "bad match", 4: "good team", 5: None}
    top = [(r.lemma, r.n) for r in text.top_words(log, stops, lemmas, "content", 3).orderBy("rank").collect()]
    assert top == [("match", 2), ("good", 2), ("great", 1)]


def _scores(spark, values):
    return spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)], "seq BIGINT, score DOUBLE")


def test_distributed_rank_matches_a_sort(spark):
    from pressroom.operators.ranking import rank_all

    # Made-up counts with many ties, spread over several partitions.
    rows = [(f"k{i:04d}", (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "key STRING, n BIGINT").repartition(7)
    got = [(r.rank, r.key) for r in rank_all(df, [F.desc("n"), F.asc("key")]).collect()]
    want = sorted(rows, key=lambda kv: (-kv[1], kv[0]))
    assert sorted(got) == [(i + 1, k) for i, (k, _) in enumerate(want)]


def test_merged_schema_names_every_key(log):
    from pressroom.operators import quality

    schema = quality.merged_schema(log).first().schema
    assert schema.startswith("OBJECT<") and all(k in schema for k in ("title", "content", "publisher_id"))

"""Origins, key sentences and themes of articles: small hand-made logs, odd rows and the reference statements."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from pressroom.operators import key_sentences as summaries
from pressroom.operators.key_sentences import key_sentences
from pressroom.operators.themes import article_themes
from pressroom.session import fresh_path
from pressroom.sources import tables as T

EIGHT = "one two three four five six seven eight"


def _log(spark, *articles):
    """A made-up log of (topic, minute, fields or raw text)."""
    start = datetime.datetime(2024, 1, 1)
    rows = [
        (seq, topic, 0, seq, start + datetime.timedelta(minutes=minute), value if isinstance(value, str) else json.dumps(value))
        for seq, (topic, minute, value) in enumerate(articles)
    ]
    return spark.createDataFrame(rows, T.ARTICLE_LOG_SCHEMA)


@pytest.fixture(scope="module")
def dictionaries(spark):
    stops = spark.createDataFrame([("the",), ("of",)], "word STRING")
    return stops, spark.createDataFrame([("storms", "storm")], "form STRING, lemma STRING")


def test_summaries_keep_sentences_as_they_stand(spark, dictionaries):
    log = _log(
        spark,
        ("1_topic", 0, {"content": " Storms hit the coast.\nThe of!  Storm warnings  for the coast? Unrelated. Storms hit the coast. "}),
        ("1_topic", 0, {"content": ""}),
        ("1_topic", 0, {"content": 7}),
        ("1_topic", 0, {"content": "Only one"}),
        ("1_topic", 0, {"content": "...  \n "}),
    )
    got = {r.seq: r.summary for r in key_sentences(log, *dictionaries).collect()}
    assert got == {
        0: "Storms hit the coast. Storm warnings  for the coast? Unrelated.", 1: "", 2: None, 3: "Only one", 4: "...",
    }


@pytest.mark.parametrize("most", [0, 1000])
def test_words_of_sentences_stay_with_their_article(spark, dictionaries, monkeypatch, most):
    monkeypatch.setattr(summaries, "BROADCAST_LEMMAS", most)
    log = _log(spark, *[("1_topic", 0, {"content": f"Storm {w}. Goal. Rain. {w} goal {w}. The. Rain."}) for w in ("wind", "team", "coach")])
    got = {r.summary for r in summaries.key_sentences(log, *dictionaries).collect()}
    assert got == {f"Storm {w}. Goal. {w} goal {w}." for w in ("wind", "team", "coach")}
    texts = log.select("seq", F.get_json_object("value", "$.content").alias("content")).repartition(3, "seq")
    words = summaries._lemma_counts(texts, *map(F.broadcast, dictionaries))
    assert words._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_themes_ignore_everything_but_text_and_store_their_words(spark, dictionaries):
    def log(category):
        weather, sport = "storm rain wind flood", "goal match team coach"
        return _log(spark, *[
            (f"{i}_topic", i, {"title": "News", "content": weather if i % 2 else sport, "category": category(i)}) for i in range(20)
        ], ("1_topic", 0, {}), ("1_topic", 0, "[]"))

    path = fresh_path(spark, "words")
    first = {r.seq: r.theme for r in article_themes(log(lambda i: "Sports"), *dictionaries, path, k=2).collect()}
    second = {r.seq: r.theme for r in article_themes(log(lambda i: f"C{i % 3}"), *dictionaries, fresh_path(spark, "words"), k=2).collect()}
    assert first == second and set(first) == set(range(21))
    assert len({first[i] for i in range(0, 20, 2)}) == len({first[i] for i in range(1, 20, 2)}) == 1 and first[0] != first[1]
    words = {r.lemma: r.theme for r in spark.read.parquet(path).collect()}
    assert words["storm"] == first[1] and words["goal"] == first[0]

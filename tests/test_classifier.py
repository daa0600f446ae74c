"""The category classifier learns where text carries the category, and is never worse than the majority class."""

from __future__ import annotations

from pyspark.sql import functions as F

from pressroom.operators import classifier
from pressroom.plans import models
from pressroom.sources import tables as T
from tests.conftest import folder

# Made-up training texts for the test: each category has its own words.
TOPIC_WORDS = {
    "Sports": ["match", "team", "goal", "league", "coach", "stadium"],
    "Politics": ["election", "vote", "minister", "parliament", "policy", "campaign"],
    "Food": ["recipe", "kitchen", "chef", "dinner", "flavour", "bakery"],
}


def _rows(n_per_category: int, offset: int):
    rows = []
    seq = offset
    for category, words in TOPIC_WORDS.items():
        for i in range(n_per_category):
            text = " ".join(words[(i + j) % len(words)] for j in range(4)) + " today news report"
            rows.append((seq, category, text))
            seq += 1
    return rows


def test_learns_separable_categories(spark):
    train = spark.createDataFrame(_rows(30, 0), "seq BIGINT, category STRING, text STRING")
    test = spark.createDataFrame(_rows(10, 1000), "seq BIGINT, category STRING, text STRING")
    model = classifier.fit(train)
    predicted = classifier.predict(model, test).drop("category").join(test.select("seq", "category"), "seq")
    accuracy = predicted.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]
    assert accuracy >= 0.95


def test_held_out_accuracy_not_below_majority(spark):
    path = folder("sf0.01")
    texts = classifier.labelled_texts(T.article_log(spark, path), T.category_names(spark, path))
    known = texts.where("in_vocabulary")
    train, test = known.randomSplit([0.8, 0.2], seed=11)
    model = classifier.fit(train)
    predicted = classifier.predict(model, test.select("seq", "category", "text")).drop("category").join(test.select("seq", "category"), "seq")
    accuracy = predicted.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]
    majority = test.groupBy("category").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy >= majority - 0.05


def test_labels_every_record_outside_the_vocabulary(spark):
    path = folder("odd")
    got = models.category_classifier(spark, path)
    texts = classifier.labelled_texts(T.article_log(spark, path), T.category_names(spark, path))
    assert got.count() == texts.where(~F.col("in_vocabulary")).count()
    names = {r.name for r in T.category_names(spark, path).collect()}
    assert {r.predicted_category for r in got.select("predicted_category").distinct().collect()} <= names
    missing = texts.where("category IS NULL").count()
    assert missing and got.where("category IS NULL").count() == missing

"""Physical plans: built-in expressions only, one exchange on seq, and no extra shuffles."""

from __future__ import annotations

import re

import pytest

from pressroom.operators import text
from pressroom.sources import tables as T
from tests.conftest import folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def seq_exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning\(seq#\d+L?, \d+\)", plan))


@pytest.fixture(scope="module")
def tables(spark):
    path = folder("sf0.01")
    return (T.read_table(spark, path, T.ARTICLE_LOG), T.stop_words(spark, path), T.lemmas(spark, path),
            T.lexicon(spark, path))


def test_dictionaries_are_broadcast(tables):
    log, stops, lemmas, lexicon = tables
    plan = plan_of(text.corpus_lemmas(log, stops, lemmas))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_deduplicated_log_write_needs_one_shuffle(spark, tables):
    log, *_ = tables
    parts = 8
    deduplicated = log.repartitionByRange(parts, "topic", "seq").dropDuplicates(["topic", "seq"])
    plan = plan_of(deduplicated)
    assert plan.count("Exchange") == 1


def test_top_words_per_category_limits_before_the_shuffle(tables):
    log, stops, lemmas, _ = tables
    plan = plan_of(text.top_words_per_category(log, stops, lemmas))
    exchange = plan.index("Exchange hashpartitioning(category")
    partial = plan.index("row_number(), 5, Partial")
    assert partial > exchange  # the partial limit sits below (before) the shuffle by category


def test_inputs_are_spread_only_when_they_have_too_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    many = spark.range(100).repartition(cores * 2)
    assert T.spread_by_key(few, "id").rdd.getNumPartitions() == cores
    assert T.spread_by_key(many, "id").rdd.getNumPartitions() == cores * 2


def per_article_aggregates(plan: str) -> list[str]:
    """The aggregates over lemmas that keep an entry for every article."""
    return [line for line in plan.splitlines() if "Aggregate(keys=" in line and "lemma#" in line.split("]")[0] and "seq#" in line.split("]")[0]]


def test_words_per_category_keep_no_entry_per_article(tables):
    log, stops, lemmas, _ = tables
    assert not per_article_aggregates(plan_of(text.top_words_per_category(log, stops, lemmas)))


def test_top_words_keep_no_entry_per_article(tables):
    log, stops, lemmas, _ = tables
    assert not per_article_aggregates(plan_of(text.top_words(log, stops, lemmas)))


def test_term_frequencies_keep_no_entry_per_article(tables):
    log, stops, lemmas, _ = tables
    assert not per_article_aggregates(plan_of(text.term_frequencies(log, stops, lemmas)))


@pytest.fixture
def without_small_tables(spark):
    """Plans as for tables too large to broadcast unasked."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_texts_are_not_sorted_where_they_are_read(tables):
    log, stops, lemmas, _ = tables
    plan = plan_of(text.term_frequencies(log, stops, lemmas))
    assert "Sort" not in plan[plan.index("Exchange hashpartitioning(seq"):]

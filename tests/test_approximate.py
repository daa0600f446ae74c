"""Approximate queries against exact answers on the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from pressroom.operators import records
from pressroom.plans import quality, sentiment, text
from pressroom.sources import tables as T
from tests.conftest import folder


def test_distinct_authors_within_bounds(spark):
    path = folder("sf0.1")
    got = {r.category: r.approx_authors for r in quality.approx_distinct_authors(spark, path).collect()}
    fields = records.nullable_fields(T.article_log(spark, path), ("category", "publisher_name"), keep=())
    exact = {
        r.category: r.n for r in fields.where("category IS NOT NULL").groupBy("category")
        .agg(F.count_distinct("publisher_name").alias("n")).collect()
    }
    assert set(got) == set(exact)
    errors = []
    for category, n in exact.items():
        if n < 100:
            assert got[category] == n, category
        else:
            errors.append(abs(got[category] - n) / n)
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_top_words_close_to_exact(spark):
    path = folder("sf0.01")
    approx = {r.lemma: r.approx_n for r in text.approx_top_content_words(spark, path).collect()}
    exact = {r.lemma: r.n for r in text.term_frequencies(spark, path).collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    for lemma, n in approx.items():
        assert abs(n - exact[lemma]) <= 0.01 * exact[lemma]
        assert exact[lemma] >= 0.98 * tenth
    assert {w for w, n in exact.items() if n > 1.02 * tenth} <= set(approx)


def test_quantiles_within_rank_error(spark):
    path = folder("sf0.01")
    scores = sorted(r.score for r in sentiment.sentiment_scores(spark, path).collect() if r.score is not None)
    n = len(scores)
    rows = sentiment.approx_sentiment_quantiles(spark, path).collect()
    assert sorted(r.q for r in rows) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in rows:
        ranks = [i + 1 for i, s in enumerate(scores) if s == r.score]
        assert ranks and any(abs(rank - r.q * n) <= 0.01 * n + 1 for rank in ranks)


def test_arrival_delay_quantiles_within_rank_error(spark):
    from pressroom.operators import quality as Q

    path = folder("sf0.01")
    log = T.article_log(spark, path)
    delays = {}
    for r in Q.arrival_delays(log).collect():
        delays.setdefault(r.topic, []).append(r.delay_seconds)
    rows = {r.topic: r for r in quality.arrival_delay_quantiles(spark, path).collect()}
    assert set(rows) == set(delays)
    for topic, values in delays.items():
        values.sort()
        n = len(values)
        row = rows[topic]
        assert row.n_records == n and row.max_delay_seconds == values[-1]
        for q, got in ((0.5, row.p50_delay_seconds), (0.95, row.p95_delay_seconds), (0.99, row.p99_delay_seconds)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1

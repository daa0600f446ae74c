"""Text and sentiment jobs against their DuckDB reference statements."""

from __future__ import annotations

import pytest

from pressroom.plans import sentiment, text
from tests.conftest import assert_same_rows, folder

CASES = {
    "corpus_tokens": (text.corpus_tokens, text.CORPUS_TOKENS_SQL),
    "corpus_terms": (text.corpus_terms, text.CORPUS_TERMS_SQL),
    "corpus_lemmas": (text.corpus_lemmas, text.CORPUS_LEMMAS_SQL),
    "text_summaries": (text.text_summaries, text.TEXT_SUMMARIES_SQL),
    "summaries_csv": (text.summaries_csv, text.TEXT_SUMMARIES_SQL),
    "term_frequencies": (text.term_frequencies, text.TERM_FREQUENCIES_SQL),
    "top_content_words": (text.top_content_words, text.TOP_CONTENT_WORDS_SQL),
    "top_publisher_words": (text.top_publisher_words, text.TOP_PUBLISHER_WORDS_SQL),
    "top_title_words": (text.top_title_words, text.TOP_TITLE_WORDS_SQL),
    "top_words_per_category": (text.top_words_per_category, text.TOP_WORDS_PER_CATEGORY_SQL),
    "sentiment_scores": (sentiment.sentiment_scores, sentiment.SENTIMENT_SCORES_ONLY_SQL),
    "sentiment_histogram": (sentiment.sentiment_histogram, sentiment.SENTIMENT_HISTOGRAM_SQL),
    "sentiment_bands": (sentiment.sentiment_bands, sentiment.SENTIMENT_BANDS_SQL),
    "sentiment_by_category": (sentiment.sentiment_by_category, sentiment.SENTIMENT_BY_CATEGORY_SQL),
    "publisher_sentiment": (sentiment.publisher_sentiment, sentiment.PUBLISHER_SENTIMENT_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_text_job_matches_reference_sql(spark, name, tables):
    job, sql = CASES[name]
    path = folder(tables)
    assert_same_rows(job(spark, path), sql, path)

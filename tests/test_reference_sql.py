"""Each job against its DuckDB reference statement, on the sf0.01 tables and on the odd copy."""

from __future__ import annotations

import pytest

from pressroom.plans import console, feeds, ingest
from tests.conftest import assert_same_rows, folder

CASES = {
    "decode_articles": (console.decode_articles, console.DECODE_ARTICLES_SQL),
    "log_rejects": (console.log_rejects, console.LOG_REJECTS_SQL),
    "titles": (console.titles, console.TITLES_SQL),
    "authors": (console.authors, console.AUTHORS_SQL),
    "analysis_columns": (console.analysis_columns, console.ANALYSIS_COLUMNS_SQL),
    "count_entries": (console.count_entries, console.COUNT_ENTRIES_SQL),
    "category_counts": (console.category_counts, console.CATEGORY_COUNTS_SQL),
    "author_counts": (console.author_counts, console.AUTHOR_COUNTS_SQL),
    "ranked_categories": (console.ranked_categories, console.RANKED_CATEGORIES_SQL),
    "ranked_publishers": (console.ranked_publishers, console.RANKED_PUBLISHERS_SQL),
    "top_category_shares": (console.top_category_shares, console.TOP_CATEGORY_SHARES_SQL),
    "author_category_matrix": (console.author_category_matrix, console.AUTHOR_CATEGORY_MATRIX_SQL),
    "avg_title_length": (console.avg_title_length, console.AVG_TITLE_LENGTH_SQL),
    "page_count": (console.page_count, console.PAGE_COUNT_SQL),
    "article_page": (console.article_page, console.ARTICLE_PAGE_SQL),
    "preview": (console.preview, console.PREVIEW_SQL),
    "filter_keyword": (console.filter_keyword, console.FILTER_KEYWORD_SQL),
    "filter_other": (console.filter_other, console.FILTER_OTHER_SQL),
    "filter_category": (feeds.filter_category, feeds.FILTER_CATEGORY_SQL),
    "filter_publisher": (feeds.filter_publisher, feeds.FILTER_PUBLISHER_SQL),
    "feed_columns": (feeds.feed_columns, feeds.FEED_COLUMNS_SQL),
    "publisher_feed": (feeds.publisher_feed, feeds.PUBLISHER_FEED_SQL),
    "registered_feed": (feeds.registered_feed, feeds.REGISTERED_FEED_SQL),
    "all_news_feed": (feeds.all_news_feed, feeds.ALL_NEWS_FEED_SQL),
    "profile_feed": (feeds.profile_feed, feeds.PROFILE_FEED_SQL),
    "union_topics": (feeds.union_topics, feeds.UNION_TOPICS_SQL),
    "topic_scan": (feeds.topic_scan, feeds.TOPIC_SCAN_SQL),
    "directory_scan": (feeds.directory_scan, feeds.DIRECTORY_SCAN_SQL),
    "directory_ids": (feeds.directory_ids, feeds.DIRECTORY_IDS_SQL),
    "directory_lookup": (feeds.directory_lookup, feeds.DIRECTORY_LOOKUP_SQL),
    "unregistered_topics": (feeds.unregistered_topics, feeds.UNREGISTERED_TOPICS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, tables):
    job, sql = CASES[name]
    path = folder(tables)
    assert_same_rows(job(spark, path), sql, path)


INGEST_CASES = {
    "upload_scan": (ingest.upload_scan, ingest.UPLOAD_SCAN_SQL),
    "upload_rejects": (ingest.upload_rejects, ingest.UPLOAD_REJECTS_SQL),
    "upload_outcomes": (ingest.upload_outcomes, ingest.UPLOAD_OUTCOMES_SQL),
    "validate_submissions": (ingest.validate_submissions, ingest.VALIDATE_SUBMISSIONS_SQL),
    "encode_articles": (ingest.encode_articles, ingest.ENCODE_ARTICLES_SQL),
    "route_topic": (ingest.route_topic, ingest.ROUTE_TOPIC_SQL),
    "stamp_articles": (ingest.stamp_articles, ingest.STAMP_ARTICLES_SQL),
    "publish_submissions": (ingest.publish_submissions, ingest.PUBLISH_SUBMISSIONS_SQL),
    "duplicate_submissions": (ingest.duplicate_submissions, ingest.DUPLICATE_SUBMISSIONS_SQL),
    "topic_sink": (ingest.topic_sink, ingest.TOPIC_SINK_SQL),
    "log_dedup": (ingest.log_dedup, ingest.LOG_DEDUP_SQL),
    "articles_upsert": (ingest.articles_upsert, console.DECODE_ARTICLES_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(INGEST_CASES))
def test_ingest_job_matches_reference_sql(spark, name, tables):
    job, sql = INGEST_CASES[name]
    path = folder(tables)
    assert_same_rows(job(spark, path), sql, path)

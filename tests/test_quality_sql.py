"""Data-quality jobs against their DuckDB reference statements."""

from __future__ import annotations

import pytest

from pressroom.plans import quality
from tests.conftest import assert_same_rows, folder

CASES = {
    "redelivered_records": (quality.redelivered_records, quality.REDELIVERED_RECORDS_SQL),
    "exact_duplicate_articles": (quality.exact_duplicate_articles, quality.EXACT_DUPLICATE_ARTICLES_SQL),
    "late_arrivals": (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "byline_account_mismatch": (quality.byline_account_mismatch, quality.BYLINE_ACCOUNT_MISMATCH_SQL),
    "category_variants": (quality.category_variants, quality.CATEGORY_VARIANTS_SQL),
    "schema_drift": (quality.schema_drift, quality.SCHEMA_DRIFT_SQL),
    "json_infer": (quality.json_infer, quality.JSON_INFER_SQL),
    "daily_category_trend": (quality.daily_category_trend, quality.DAILY_CATEGORY_TREND_SQL),
    "publisher_activity": (quality.publisher_activity, quality.PUBLISHER_ACTIVITY_SQL),
    "category_coverage": (quality.category_coverage, quality.CATEGORY_COVERAGE_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_quality_job_matches_reference_sql(spark, name, tables):
    job, sql = CASES[name]
    path = folder(tables)
    assert_same_rows(job(spark, path), sql, path)


def test_hourly_stream_matches_reference_sql(spark):
    from pressroom.plans import streams

    path = folder("sf0.01")
    assert_same_rows(streams.stream_hourly_category_counts(spark, path), streams.STREAM_HOURLY_CATEGORY_COUNTS_SQL, path)

"""Quality checks, audits and response reports against reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlake.plans import audit, checks, ingest
from tests.conftest import assert_same_rows, duckdb_rows, spark_rows

ALL_RAW = ["social_sentiments", "quotes", "recommendations", "news", "profiles", "watchlist"]

CASES = [
    (checks.sentiment_quality_check, checks.SENTIMENT_QUALITY_CHECK_SQL, ["social_sentiments"]),
    (checks.quote_sanity_check, checks.QUOTE_SANITY_CHECK_SQL, ["quotes"]),
    (audit.duplicate_record_report, audit.DUPLICATE_RECORD_REPORT_SQL, ["social_sentiments"]),
    (audit.reload_overlap_report, audit.RELOAD_OVERLAP_REPORT_SQL, ["social_sentiments"]),
    (audit.late_arrivals_report, audit.LATE_ARRIVALS_REPORT_SQL, ["social_sentiments"]),
    (audit.rollup_consistency_check, audit.ROLLUP_CONSISTENCY_CHECK_SQL, ["social_sentiments"]),
    (audit.ticker_coverage_report, audit.TICKER_COVERAGE_REPORT_SQL, ALL_RAW),
    (audit.stale_tickers, audit.STALE_TICKERS_SQL, ["quotes", "watchlist"]),
    (audit.run_audit, audit.RUN_AUDIT_SQL, ALL_RAW),
    (audit.scan_inferred_schema, audit.SCAN_INFERRED_SCHEMA_SQL, ["news", "profiles"]),
    (ingest.explode_responses, ingest.EXPLODE_RESPONSES_SQL, ["feed_responses"]),
    (ingest.load_counts_report, ingest.LOAD_COUNTS_REPORT_SQL, ["feed_responses"]),
    (ingest.latest_response_per_request, ingest.LATEST_RESPONSE_PER_REQUEST_SQL, ["feed_responses"]),
    (ingest.retry_outcomes_report, ingest.RETRY_OUTCOMES_REPORT_SQL, ["feed_responses"]),
    (ingest.feed_fanout, ingest.FEED_FANOUT_SQL, ["watchlist"]),
    (ingest.union_loads, ingest.UNION_LOADS_SQL, ["social_sentiments", "feed_responses"]),
    (ingest.rejected_records, ingest.REJECTED_RECORDS_SQL, ["feed_responses"]),
    (ingest.load_requested_range, ingest.LOAD_REQUESTED_RANGE_SQL, ["feed_responses", "watchlist"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, tables, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(spark_rows(job(spark, root)), duckdb_rows(root, tables, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_identity_covers_loadable_records(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = ingest.record_identity(spark, root)
    want = duckdb_rows(root, ["feed_responses"], ingest.LOADABLE_RECORDS_SQL)
    assert_same_rows(spark_rows(got.select("response_id", "pos")), want)
    assert got.where(~F.col("record_id").rlike("^[0-9a-f]{64}$")).count() == 0


def test_quarantine_splits_clean_and_flagged(spark, sf001):
    from marketlake.sources.sinks import lake_root

    checks.sentiment_quality_check(spark, sf001).count()
    stored = spark.read.parquet(f"{lake_root(spark, sf001)}/checked/social_sentiments")
    total = spark.read.parquet(f"{sf001}/social_sentiments.parquet").count()
    assert stored.count() == total
    flagged = stored.where(F.col("quarantined").cast("boolean")).count()
    assert 0 < flagged < total

"""Loading landed responses: classification, typed records, rejects and reports."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from marketlake.plans import ingest
from marketlake.sources import sinks
from marketlake.sources.sinks import read_back
from tests.conftest import duckdb_rows, normalise, spark_rows

RESPONSE_SCHEMA = (
    "response_id BIGINT, run_id STRING, feed STRING, request_ticker STRING, date_from STRING, "
    "date_to STRING, status INT, fetched_at TIMESTAMP, body STRING"
)

# Made-up sentiment documents and error pages, shaped like the upstream API's.
DOC_A = {"atTime": "2022-05-01 10:00:00", "company": "AAPL", "media": "forum", "mention": 3,
         "positiveMention": 2, "negativeMention": 1, "positiveScore": 0.5,
         "negativeScore": -0.25, "score": 0.25}
DOC_B = {"atTime": "2022-05-02", "company": "AAPL", "media": "microblog", "mention": "7",
         "positiveMention": 1.0, "negativeMention": None, "positiveScore": 1,
         "negativeScore": "x", "score": 0.1, "note": "undeclared"}
HTML = "<!DOCTYPE html><html><body>Internal Server Error</body></html>"

EDGE = [
    (1, "r1", "social-sentiment", "AAPL", "2022-05-01", "2022-05-31", 200, json.dumps([DOC_A, DOC_B])),
    (2, "r1", "social-sentiment", "AAPL", "2022-05-01", "2022-05-31", 200, "[]"),
    (3, "r1", "social-sentiment", "TSLA", "2022-05-01", "2022-05-31", 200,
     json.dumps([DOC_A, "oops", DOC_B])),
    (4, "r1", "social-sentiment", "GOOG", "2022-05-01", "2022-05-31", 200, json.dumps(DOC_A)),
    (5, "r1", "profile", "AAPL", None, None, 200, json.dumps({"ticker": "AAPL", "name": "A"})),
    (6, "r1", "profile", "MSFT", None, None, 200, "{}"),
    (7, "r1", "quotes", "AAPL", "2022-05-01", "2022-05-31", 200, '[{"date": "2022-05-02T00:00'),
    (8, "r1", "quotes", "AAPL", "2022-05-01", "2022-05-31", 500, HTML),
    (9, "r1", "news", "AAPL", "2022-05-01", "2022-05-31", 404, HTML),
    (10, "r1", "news", "AAPL", "2022-05-01", "2022-05-31", 200, ""),
    (11, "r1", "recommendation", "AAPL", "2022-05-01", "2022-05-31", 429, '{"error": "Too many"}'),
    (12, "r1", "profile", "IBM", None, None, 200, "[1, 2]"),
    (13, "r1", "social-sentiment", "AAPL", "2022-05-01", "2022-05-31", 200,
     json.dumps([DOC_A, None, 5, [1]])),
    (14, "r1", "social-sentiment", "AAPL", "2022-05-01", "2022-05-31", 200, json.dumps([DOC_B])),
]


@pytest.fixture()
def landed(spark):
    import datetime as dt

    ts = dt.datetime(2022, 6, 1, 6, 0, 0)
    rows = [(*r[:7], ts + dt.timedelta(minutes=i), r[7]) for i, r in enumerate(EDGE)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_load_writes_and_rerun_replaces(spark, landed, scratch_dir):
    lake = f"{scratch_dir}/lake"
    first = ingest.load_responses(spark, landed, lake)
    again = ingest.load_responses(spark, landed, lake)
    assert first.tables == again.tables
    stored = read_back(spark, f"{lake}/social_sentiments")
    assert stored.count() == first.tables["social_sentiments"] == 6
    assert read_back(spark, f"{lake}/rejects").count() == first.rejected == 11


def test_rejected_records_match_sql(spark, sf001):
    got = spark_rows(ingest.rejected_records(spark, sf001))
    want = duckdb_rows(sf001, ["feed_responses"], ingest.REJECTED_RECORDS_SQL)
    assert normalise(got) == normalise(want)


def test_load_counts_law(spark, sf001):
    report = ingest.load_counts_report(spark, sf001)
    total = report.agg(*[F.sum(c) for c in report.columns[2:]]).collect()[0]
    assert total[0] == spark.read.parquet(f"{sf001}/feed_responses.parquet").count()
    records = ingest.record_identity(spark, sf001).count()
    assert total[1] == records
    rejects = ingest.rejected_records(spark, sf001).groupBy("reason").count().collect()
    by_reason = {r[0]: r[1] for r in rejects}
    assert total[2] == by_reason.get("http_error", 0)
    assert total[5] == by_reason.get("not_an_object", 0)


def test_ingest_sentiment_equals_staged_records(spark, sf001):
    got = ingest.ingest_social_sentiment(spark, sf001)
    assert got.columns[:4] == ["response_id", "pos", "run_id", "request_ticker"]
    assert got.count() == got.select("response_id", "pos").distinct().count()
    n = ingest.record_identity(spark, sf001).join(
        ingest.responses(spark, sf001, "social-sentiment").select("response_id"), "response_id"
    ).count()
    assert got.count() == n


def test_latest_response_per_request(spark, sf001):
    got = ingest.latest_response_per_request(spark, sf001)
    assert got.agg(F.sum("attempts")).collect()[0][0] == spark.read.parquet(
        f"{sf001}/feed_responses.parquet").count()


def test_feed_fanout_skips_unknown_and_repeated_feeds(spark, scratch_dir):
    import datetime as dt

    # Made-up watchlist: a repeated and an unknown feed, and a removed symbol.
    wl = spark.createDataFrame(
        [("AAA", "X", ["quotes", "quotes", "profile", "bogus"], dt.datetime(2020, 1, 1), None),
         ("BBB", None, ["news"], dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1))],
        "symbol STRING, exchange STRING, feeds ARRAY<STRING>, added_at TIMESTAMP, removed_at TIMESTAMP",
    )
    wl.write.parquet(f"{scratch_dir}/watchlist.parquet")
    got = sorted(tuple(r) for r in ingest.feed_fanout(spark, scratch_dir).collect())
    assert got == [("AAA", "profile", None, None), ("AAA", "quotes", "2024-12-01", "2024-12-31")]


def test_a_large_load_deals_its_folders_over_many_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "SMALL_TABLE_ROWS", 100)
    monkeypatch.setattr(sinks, "LOAD_TASK_ROWS", 100)
    # Half of the rows are in one folder, the others in a folder each.
    rows = spark.range(2000).selectExpr("id as response_id", "0 as pos", "if(id % 2 = 0, 'hot', string(id)) as run_id")
    assert sinks.write_table(rows, f"{scratch_dir}/t", ["run_id"], most_rows=2000) == 2000
    files = [(folder, name.split("-")[1]) for folder, _, names in os.walk(f"{scratch_dir}/t") for name in names if name.startswith("part-")]
    by_task = Counter(task for folder, task in files if not folder.endswith("hot"))
    assert len(by_task) >= 5 and max(by_task.values()) <= 300
    assert 5 <= sum(folder.endswith("hot") for folder, _ in files) <= 20
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 2000


def test_responses_of_one_file_are_parsed_by_several_tasks(spark, scratch_dir):
    # Made-up responses: 12 MB of bodies that shrink to one small file.
    body = "concat('[', repeat('{\"ticker\": \"A\"}, ', 600), '{}]')"
    made = spark.range(0, 1000, 1, 1).selectExpr(
        "id as response_id", "'r' as run_id", "'quotes' as feed", "'A' as request_ticker", "string(null) as date_from",
        "string(null) as date_to", "200 as status", "timestamp'2024-01-01' as fetched_at", f"{body} as body",
    )
    made.write.parquet(f"{scratch_dir}/feed_responses.parquet")
    found = ingest.explode_responses(spark, scratch_dir)
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 601_000

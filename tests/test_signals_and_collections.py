"""Signals around news and revisions, the daily panel, and jobs over all collections."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlake.plans import collections, signals
from marketlake.sources.tables import RAW_TABLES, SCHEMAS, read_table
from tests.conftest import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (signals.consensus_change_returns, signals.CONSENSUS_CHANGE_RETURNS_SQL),
    (signals.industry_return_correlation, signals.INDUSTRY_RETURN_CORRELATION_SQL),
    (signals.news_event_returns, signals.NEWS_EVENT_RETURNS_SQL),
    (collections.select_feed_records, collections.SELECT_FEED_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(spark_rows(job(spark, root)), duckdb_rows(root, list(RAW_TABLES), sql), rel=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_copies_in_other_formats_are_faithful(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    found = collections.convert_storage_format(spark, root).collect()
    assert len(found) == 2 * len(RAW_TABLES)
    for r in found:
        assert r["rows"] == read_table(spark, root, r.table_name).count() and r.changed == 0, r


def test_copies_are_compared_by_digests_that_tell_nulls_apart(spark, sf0001):
    bars = [None, (None, None), (1.0, None), (None, 1.0), (0.0, None)]
    rows = spark.createDataFrame([("a", None, text, bar) for text in (None, "", " ") for bar in bars], "_id string, loaded_at timestamp, text string, data struct<open: double, high: double>")
    assert collections.row_digests(rows).select("digest").distinct().count() == 15
    report = collections.convert_storage_format(spark, sf0001, ("orc",), ("news",))
    shuffled = report._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [_id")[1].split("\n")[0]
    assert "doc#" not in shuffled


def test_preview_shows_the_first_rows_of_each_collection(spark, sf0001):
    found = collections.preview_collections(spark, sf0001).collect()
    for name in RAW_TABLES:
        ids = sorted(r._id for r in read_table(spark, sf0001, name).select("_id").collect())[:20]
        assert [r._id for r in sorted((r for r in found if r.table_name == name), key=lambda r: r.position)] == ids


def write_rows(spark, folder: str, table: str, *rows: dict) -> None:
    schema = spark.createDataFrame([], SCHEMAS[table]).schema
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{folder}/{table}.parquet")


def test_cleaning_merges_the_same_hour_and_sets_bad_rows_aside(spark, scratch_dir):
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    one = {"company": " kxra ", "media": "forum", "mention": 1, "loaded_at": at}
    write_rows(
        spark, scratch_dir, "social_sentiments",
        {**one, "_id": "a", "atTime": "2024-04-01T10:00:00Z"},
        {**one, "_id": "b", "atTime": "2024-04-01 05:00:00-05:00", "mention": 2},
        {**one, "_id": "c", "atTime": "2024-04-01"},
        {**one, "_id": "d", "atTime": "2024-02-30"},
        {**one, "_id": "e", "atTime": "2024-04-02", "company": "  "},
        {**one, "_id": "f", "atTime": "2024-04-02", "positiveMention": -1},
    )
    found = collections.clean_social_sentiments(spark, scratch_dir).select("company", F.unix_seconds("observed_at").alias("s"), "_id", "mention", "loads")
    assert sorted(map(tuple, found.collect())) == [("KXRA", 1711929600, "c", 1, 1), ("KXRA", 1711965600, "b", 2, 2)]


def test_panel_uses_only_what_was_loaded_before_the_day(spark, scratch_dir):
    loaded = lambda d, h=0: dt.datetime(2024, 5, d, h, tzinfo=dt.timezone.utc)
    bar = {"ticker": "K", "data": {"close": 2.0, "is_extended_hours": False}, "loaded_at": loaded(30)}
    write_rows(spark, scratch_dir, "quotes", *({**bar, "_id": f"q{d}", "date": f"2024-05-{d:02d}"} for d in (6, 7, 13, 14)))
    write_rows(
        spark, scratch_dir, "social_sentiments",
        {"_id": "s1", "company": "K", "atTime": "2024-05-06", "mention": 3, "score": 0.5, "loaded_at": loaded(6, 9)},
        {"_id": "s2", "company": "K", "atTime": "2024-05-06", "mention": 4, "score": 0.1, "loaded_at": loaded(13)},
    )
    article = '{"id": 1, "datetime": 1714953600, "related": "K, K"}'  # 2024-05-06
    write_rows(spark, scratch_dir, "news", *({"_id": f"n{d}", "doc": article, "loaded_at": loaded(d)} for d in (6, 8)))
    write_rows(
        spark, scratch_dir, "recommendations",
        {"_id": "r1", "symbol": "K", "period": "2024-04-01", "buy": 1, "loaded_at": loaded(2)},
        {"_id": "r2", "symbol": "K", "period": "2024-05-01", "sell": 1, "loaded_at": loaded(7, 1)},
        {"_id": "r3", "symbol": "K", "period": "2024-03-01", "hold": 1, "loaded_at": loaded(8)},
    )
    write_rows(spark, scratch_dir, "profiles", {"_id": "p", "request_ticker": "K", "doc": '{"industry": "Tea"}', "loaded_at": loaded(7)})
    found = signals.ticker_day_panel(spark, scratch_dir).orderBy("day").collect()
    assert [(r.day.day, r.mention_7d, r.score_7d, r.articles_7d, r.consensus, r.industry) for r in found] == [
        (6, None, None, 0, 1.0, None),
        (7, 3, 0.5, 1, 1.0, None),
        (13, 3, 0.5, 1, -1.0, "Tea"),
        (14, None, None, 0, -1.0, "Tea"),
    ]

"""Price-bar, recommendation and profile jobs against reference SQL and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.plans import quotes
from tests.conftest import assert_same_rows, spark_rows


def test_latest_bar_wins_whatever_the_order(spark, scratch_dir):
    schema = (
        "_id STRING, date STRING, ticker STRING, data STRUCT<open: DOUBLE, high: DOUBLE, low: DOUBLE, "
        "close: DOUBLE, volume: BIGINT, is_extended_hours: BOOLEAN>, request_ticker STRING, "
        "run_id STRING, loaded_at TIMESTAMP"
    )
    # Made-up bars: three versions of one day, an extended-hours bar and broken rows.
    t = dt.datetime(2024, 1, 3, 6)
    bar = (1.0, 2.0, 0.5, 1.5, 10, False)
    rows = [
        ("b", "2024-01-02T00:00:00.000Z", "X", bar, "X", "r1", t),
        ("a", "2024-01-02T00:00:00.000Z", "X", (1.0, 2.0, 0.5, 1.7, 11, False), "X", "r2", t),
        ("c", "2024-01-02T00:00:00.000Z", "X", (9.0, 9.0, 9.0, 9.0, 9, False), "X", "r0", t - dt.timedelta(days=1)),
        ("d", "2024-01-02T22:00:00.000Z", "X", (1.0, 1.0, 1.0, 1.0, 1, True), "X", "r1", t),
        ("e", "junk", "X", bar, "X", "r1", t),
        ("f", "2024-01-02T00:00:00.000Z", None, bar, "X", "r1", t),
        ("g", "2024-01-02T00:00:00.000Z", "X", None, "X", "r1", t),
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/quotes.parquet")
    got = {(r.day, r.is_extended_hours): (r._id, r.close, r.versions) for r in
           quotes.dedupe_quotes(spark, scratch_dir).collect()}
    assert got == {
        (dt.date(2024, 1, 2), False): ("b", 1.5, 3),
        (dt.date(2024, 1, 2), True): ("d", 1.0, 1),
    }


def test_correlation_blocks_give_the_same_pairs(spark, sf001):
    one = spark_rows(quotes.pairwise_return_correlation(spark, sf001, block_size=1000))
    many = spark_rows(quotes.pairwise_return_correlation(spark, sf001, block_size=4))
    assert one
    assert_same_rows(one, many)


def test_correlation_of_constant_and_short_series(spark):
    from marketlake.operators.correlation import pairwise_correlation

    # Made-up series: b moves with a, c is constant, d overlaps too little.
    rows = [("a", i, float(i % 5)) for i in range(10)] + [("b", i, 2.0 * (i % 5) + 1) for i in range(10)]
    rows += [("c", i, 3.0) for i in range(10)] + [("d", i, float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "k STRING, t INT, v DOUBLE")
    got = {(r[0], r[1]): (r[2], r[3]) for r in pairwise_correlation(df, "k", "t", "v", 5, 2).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert abs(got[("a", "b")][1] - 1.0) < 1e-12 and got[("a", "c")][1] is None


def test_quote_gaps_leave_out_holidays(spark, sf001):
    gaps = quotes.quote_gaps_report(spark, sf001)
    first = gaps.orderBy("ticker", "day").first()
    holidays = spark.createDataFrame([(first["day"],)], "day DATE")
    fewer = quotes.quote_gaps_report(spark, sf001, holidays)
    assert fewer.where((fewer.day == first["day"])).count() == 0
    assert fewer.count() == gaps.count() - gaps.where(gaps.day == first["day"]).count()

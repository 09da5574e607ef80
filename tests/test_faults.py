"""Ordinary but awkward rows that must not stop a job or change its result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.functions.dates import epoch_timestamp
from marketlake.operators.timeseries import asof_forward
from marketlake.plans.checks import sentiment_rules
from marketlake.sources.sinks import lake_root


def test_a_rerun_replaces_all_that_the_run_had(spark, scratch_dir):
    from marketlake.plans.ingest import load_responses
    from marketlake.sources.tables import SCHEMAS

    def load(body: str) -> tuple[int, int]:
        row = (1, "run 1", "social-sentiment", "K", "2024-01-01", "2024-02-28", 200, dt.datetime(2024, 3, 1), body)
        load_responses(spark, spark.createDataFrame([row], SCHEMAS["feed_responses"]), scratch_dir, ("social-sentiment",))
        return spark.read.parquet(f"{scratch_dir}/social_sentiments").count(), spark.read.parquet(f"{scratch_dir}/rejects").count()

    assert load('[{"atTime":"2024-01-05"},{"atTime":"2024-02-05"},7]') == (2, 1)
    assert load('[{"atTime":"2024-02-05"}]') == (1, 0)
    assert load("[]") == (0, 0)


def test_a_load_of_one_feed_keeps_the_rejects_of_others(spark, scratch_dir):
    from marketlake.plans.ingest import load_responses
    from marketlake.sources.tables import SCHEMAS

    def load(feed: str, body: str) -> list[str]:
        row = (1, "run 1", feed, "K", "2024-01-01", "2024-02-28", 200, dt.datetime(2024, 3, 1), body)
        load_responses(spark, spark.createDataFrame([row], SCHEMAS["feed_responses"]), scratch_dir, (feed,))
        return sorted(r.feed for r in spark.read.parquet(f"{scratch_dir}/rejects").collect())

    assert load("news", "[7]") == ["news"]
    assert load("quotes", "[7]") == ["news", "quotes"]
    assert load("quotes", "[]") == ["news"]


def test_a_requested_range_needs_both_dates_and_replaces_its_own_run(spark, sf0001):
    import pytest

    from marketlake.plans.ingest import load_requested_range

    with pytest.raises(ValueError):
        load_requested_range(spark, sf0001, date_to=None)
    assert load_requested_range(spark, sf0001, None, None, feeds=("profile",), run_id="profiles").where("day is not null").count() == 0
    year = load_requested_range(spark, sf0001, "2023-01-01", "2023-12-31", run_id="one").count()
    month = load_requested_range(spark, sf0001, "2023-05-01", "2023-05-31", run_id="one")
    assert 0 < month.count() < year
    assert [str(d)[:7] for d, in month.where("day is not null").select("day").distinct().collect()].count("2023-05") > 0
    assert month.where("day not between '2023-05-01' and '2023-05-31'").count() == 0


def test_incremental_job_on_an_empty_table_gives_no_rows(spark, scratch_dir):
    from marketlake.sources.tables import SCHEMAS
    from marketlake.streaming.incremental import incremental_daily_sentiment

    spark.createDataFrame([], SCHEMAS["social_sentiments"]).write.parquet(f"{scratch_dir}/social_sentiments.parquet")
    assert incremental_daily_sentiment(spark, scratch_dir).count() == 0


def test_times_beyond_the_calendar_are_null(spark):
    row = spark.sql("select 1700000000000000L as micros, 0L as zero").select(epoch_timestamp(F.col("micros")).alias("m"), F.unix_seconds(epoch_timestamp(F.col("zero"))).alias("z")).first()
    assert (row.m, row.z) == (None, 0)


def test_large_counts_do_not_overflow_a_check(spark):
    rows = spark.createDataFrame([(2_000_000_000, 2_000_000_000, 5)], "positiveMention int, negativeMention int, mention int")
    assert rows.select(sentiment_rules()["mention_split"].alias("bad")).first().bad


def test_next_bar_is_found_looking_ahead(spark):
    day = lambda d: dt.date(2024, 1, d)
    left = spark.createDataFrame([("k", day(1), 1), ("k", day(3), 2), ("k", day(9), 3)], "key string, day date, n int")
    right = spark.createDataFrame([("k", day(3), 0.3), ("k", day(5), 0.5)], "key string, day date, v double")
    assert {r.n: r.v for r in asof_forward(left, right, "key", ["v"]).collect()} == {1: 0.3, 2: 0.5, 3: None}


def test_a_remote_source_has_one_lake_wherever_the_job_starts(spark, tmp_path, monkeypatch):
    first = lake_root(spark, "s3a://bucket/market")
    monkeypatch.chdir(tmp_path)
    assert lake_root(spark, "s3a://bucket/market") == first


def made_up_table(spark, root, name, rows):
    from marketlake.sources.tables import SCHEMAS

    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{root}/{name}.parquet")


def test_proportional_series_of_small_spread_correlate(spark):
    from marketlake.operators.correlation import pairwise_correlation

    steps = [0, 1, 3, 2, 5]
    series = {"a": [1 + s * 2.0**-40 for s in steps], "b": [2 + s * 2.0**-39 for s in steps], "c": [0.1] * 5, "d": [float(s) for s in steps]}
    rows = spark.createDataFrame([(k, t, v) for k, vs in series.items() for t, v in enumerate(vs)], "k string, t int, v double")
    found = {(r.key_a, r.key_b): r.correlation for r in pairwise_correlation(rows, "k", "t", "v", 3).collect()}
    assert all(v is None if "c" in k else abs(v - 1) < 1e-9 for k, v in found.items()) and len(found) == 6

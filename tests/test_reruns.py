"""Loads replace what their own runs stored, and touch no other run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlake.plans import ingest
from marketlake.sources.sinks import LAKE_ROOT_CONF
from marketlake.sources.tables import read_table


@pytest.fixture()
def fresh_lake(spark, scratch_dir):
    previous = spark.conf.get(LAKE_ROOT_CONF)
    spark.conf.set(LAKE_ROOT_CONF, f"{scratch_dir}/lake")
    yield f"{scratch_dir}/lake"
    spark.conf.set(LAKE_ROOT_CONF, previous)


def files(root: str) -> dict[str, float]:
    return {p: os.path.getmtime(p) for d, _, names in os.walk(root) for n in names if n.endswith(".parquet") for p in [os.path.join(d, n)]}


def test_a_load_neither_reads_nor_changes_earlier_runs(spark, sf001, fresh_lake):
    landed = read_table(spark, sf001, "feed_responses").where("feed = 'social-sentiment' and status = 200").orderBy("response_id").limit(30).cache()
    ingest.load_responses(spark, landed.withColumn("run_id", F.concat(F.lit("old: "), F.col("response_id") % 3)), fresh_lake)
    for path in files(fresh_lake):
        with open(path, "r+b") as file:
            file.truncate(8)  # turns unreadable
    stored = files(fresh_lake)
    new = landed.withColumn("run_id", F.lit("new+run"))
    first = ingest.load_responses(spark, new, fresh_lake, runs=["new+run"])
    assert first.tables["social_sentiments"] > 0
    feed = ingest.FEED_SPECS["social-sentiment"]
    own = lambda: spark.read.schema(ingest.record_schema(spark, feed)).parquet(f"{fresh_lake}/social_sentiments/run_id=new+run").count()
    assert own() == first.tables["social_sentiments"]
    ingest.load_responses(spark, new.limit(0), fresh_lake, runs=["new+run"])
    assert own() == 0
    assert {p: t for p, t in files(fresh_lake).items() if "new+run" not in p} == stored


def test_several_runs_loaded_again_with_fewer_months(spark, sf001, fresh_lake):
    landed = read_table(spark, sf001, "feed_responses").where("feed = 'quotes' and status = 200").withColumn("run_id", F.when(F.col("response_id") % 2 == 0, "a:1")).cache()
    ingest.load_responses(spark, landed, fresh_lake, ("quotes",))
    few = landed.orderBy("response_id").limit(4)
    again = ingest.load_responses(spark, few, fresh_lake, ("quotes",), runs=["a:1", None])
    stored = ingest.loaded_records(spark, fresh_lake, ingest.FEED_SPECS["quotes"])
    assert stored.count() == again.tables["quotes"] > 0
    assert stored.select("response_id").distinct().count() <= 4


def test_a_requested_range_without_responses_is_empty(spark, sf001, fresh_lake):
    assert ingest.load_requested_range(spark, sf001, tickers=("KXRA",)).count() > 0
    assert ingest.load_requested_range(spark, sf001, tickers=("NONE",)).count() == 0

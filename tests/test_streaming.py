"""Incremental jobs: several batches, late rows and a restart give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from marketlake.plans import ingest, quotes
from marketlake.sources.sinks import LAKE_ROOT_CONF
from marketlake.sources.tables import read_table
from marketlake.streaming import incremental
from tests.conftest import assert_same_rows, spark_rows


@pytest.fixture()
def fresh_lake(spark, scratch_dir):
    previous = spark.conf.get(LAKE_ROOT_CONF, None)
    spark.conf.set(LAKE_ROOT_CONF, f"{scratch_dir}/lake")
    yield scratch_dir
    if previous is not None:
        spark.conf.set(LAKE_ROOT_CONF, previous)


def land_in_slices(spark, source_root, table, order_col, landing_root, slices, first=None):
    """Copy ``table`` into ``landing_root`` as ``slices`` files in ``order_col`` order.

    Only the first ``first`` slices are written (all when None); returns a
    function writing the rest, to simulate files arriving after a stop.
    """
    df = read_table(spark, source_root, table)
    bucket = F.ntile(slices).over(Window.orderBy(order_col, F.monotonically_increasing_id()))
    tagged = df.withColumn("_slice", bucket)
    rows = tagged.collect()
    cols = df.columns
    target = f"{landing_root}/{table}.parquet"

    def write(lo, hi):
        for k in range(lo, hi + 1):
            part = [tuple(r[c] for c in cols) for r in rows if r["_slice"] == k]
            spark.createDataFrame(part, df.schema).coalesce(1).write.mode("append").parquet(target)

    upto = slices if first is None else first
    write(1, upto)
    return lambda: write(upto + 1, slices)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_upsert_quote_bars_equals_dedupe(spark, scale, fresh_lake):
    sf0001 = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    landing = f"{fresh_lake}/landing"
    rest = land_in_slices(spark, sf0001, "quotes", "_id", landing, 3, first=2)
    incremental.upsert_quote_bars(spark, landing, files_per_batch=1)
    rest()
    got = incremental.upsert_quote_bars(spark, landing, files_per_batch=1)
    want = quotes.dedupe_quotes(spark, sf0001).drop("versions")
    assert_same_rows(spark_rows(got), spark_rows(want))
    staging = os.path.join(incremental.job_dir(spark, landing, "upsert_quote_bars"), "staging")
    assert not os.path.exists(staging) or not os.listdir(staging)


def test_an_upsert_stopped_while_replacing_months_loses_no_bar(spark, sf0001, fresh_lake, monkeypatch):
    landing = f"{fresh_lake}/landing"
    rest = land_in_slices(spark, sf0001, "quotes", "_id", landing, 2, first=1)
    incremental.upsert_quote_bars(spark, landing, files_per_batch=1)
    rest()
    write = incremental.write_table

    def stopped(df, path, partition_by=(), replace="partitions"):
        if not path.endswith("/bars"):
            return write(df, path, partition_by, replace)
        write(df.dropDuplicates(["month_key"]), path, partition_by, replace)  # most of each month is missing
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(incremental, "write_table", stopped)
        incremental.upsert_quote_bars(spark, landing, files_per_batch=1)
    got = incremental.upsert_quote_bars(spark, landing, files_per_batch=1)
    assert_same_rows(spark_rows(got), spark_rows(quotes.dedupe_quotes(spark, sf0001).drop("versions")))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incremental_ingest_equals_batch_load(spark, scale, fresh_lake):
    sf0001 = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    landing = f"{fresh_lake}/landing"
    rest = land_in_slices(spark, sf0001, "feed_responses", "response_id", landing, 3, first=1)
    incremental.incremental_ingest(spark, landing, files_per_batch=1)
    rest()
    got = incremental.incremental_ingest(spark, landing, files_per_batch=1)
    want = ingest.record_identity(spark, sf0001).select("response_id", "pos")
    assert_same_rows(spark_rows(got.select("response_id", "pos")), spark_rows(want))
    assert got.count() == got.select("response_id", "pos").distinct().count()


def test_response_monitor_equals_batch_counts(spark, sf0001, fresh_lake):
    landing = f"{fresh_lake}/landing"
    rest = land_in_slices(spark, sf0001, "feed_responses", "fetched_at", landing, 3, first=2)
    incremental.streaming_response_monitor(spark, landing, files_per_batch=1)
    rest()
    got = incremental.streaming_response_monitor(spark, landing, files_per_batch=1)
    raw = read_table(spark, sf0001, "feed_responses")
    from marketlake.functions.dates import utc_date

    want = raw.groupBy("feed", utc_date("fetched_at").alias("fetch_day"), "status").agg(
        F.count(F.lit(1)), F.sum((F.col("body") == "").cast("long"))
    )
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_scale_root_is_streamable(spark, sf0001, fresh_lake):
    assert os.path.isfile(f"{sf0001}/social_sentiments.parquet")
    got = incremental.incremental_monthly_recommendations(spark, sf0001)
    assert got.count() == read_table(spark, sf0001, "recommendations").count()

"""Typed loads, publications, backfill, export, sketches and the full refresh."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F
from marketlake.plans import ingest, sketches
from marketlake.sources.sinks import LAKE_ROOT_CONF
from marketlake.sources.tables import read_table
from tests.conftest import assert_same_rows, duckdb_rows, spark_rows

LOADS = [
    (ingest.ingest_social_sentiment, ingest.INGEST_SOCIAL_SENTIMENT_SQL),
    (ingest.ingest_quotes, ingest.INGEST_QUOTES_SQL),
    (ingest.ingest_recommendations, ingest.INGEST_RECOMMENDATIONS_SQL),
    (ingest.ingest_news, ingest.INGEST_NEWS_SQL),
    (ingest.ingest_profiles, ingest.INGEST_PROFILES_SQL),
]


@pytest.fixture()
def fresh_lake(spark, scratch_dir):
    previous = spark.conf.get(LAKE_ROOT_CONF, None)
    spark.conf.set(LAKE_ROOT_CONF, f"{scratch_dir}/lake")
    yield f"{scratch_dir}/lake"
    if previous is not None:
        spark.conf.set(LAKE_ROOT_CONF, previous)


@pytest.mark.parametrize("job,sql", LOADS, ids=[c[0].__name__ for c in LOADS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_loads_match_sql(spark, job, sql, scale, fresh_lake):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(spark_rows(job(spark, root)), duckdb_rows(root, ["feed_responses"], sql))


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_observations(spark, sf001).collect()}
    rows = read_table(spark, sf001, "social_sentiments").select(
        "company", "_id", F.substring("atTime", 1, 10).alias("d"), "atTime")
    from marketlake.functions.dates import leading_day, padded_month

    exact = rows.select("company", "_id", padded_month(leading_day(F.col("atTime"))).alias("m")).where(
        F.col("m").isNotNull()).groupBy("company", "m").agg(F.count_distinct("_id")).collect()
    assert set(est) == {(r[0], r[1]) for r in exact}
    for c, m, n in exact:
        assert abs(est[(c, m)] - n) <= 0.05 * n


def test_approx_quantiles_rank_bounds(spark, sf001):
    got = {r[0]: r for r in sketches.approx_mention_quantiles(spark, sf001).collect()}
    rows = read_table(spark, sf001, "social_sentiments").where("company IS NOT NULL AND mention IS NOT NULL")
    values: dict[str, list[int]] = {}
    for r in rows.select("company", "mention").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for c, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[c]["rows"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            tol = max(1, int(0.01 * n))
            v = got[c][name]
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            assert lo - tol <= target <= hi + tol


def test_heavy_hitters(spark, sf001):
    got = {r[0]: r[1] for r in sketches.approx_top_mentioned(spark, sf001).collect()}
    rows = read_table(spark, sf001, "social_sentiments").where("company IS NOT NULL AND mention >= 0")
    sums = {r[0]: r[1] for r in rows.groupBy("company").agg(F.sum("mention")).collect()}
    total = sum(sums.values())
    for c, s in sums.items():
        if s >= 0.01 * total:
            assert c in got and abs(got[c] - s) <= 0.001 * total
        if s < 0.009 * total:
            assert c not in got

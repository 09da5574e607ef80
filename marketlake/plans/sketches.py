"""Approximate answers in bounded memory: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import leading_day, padded_month
from marketlake.sources.tables import read_table


def approx_distinct_observations(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct documents per company and month from mergeable HLL sketches.

    The sketch keeps exact coupons while a group is small and switches to
    2^lg_k registers when it grows (relative standard error 1.04/sqrt(2^lg_k),
    under 1% for lg_k=14), so every group stays well inside 5%. Sketches merge,
    so each task pre-aggregates before the shuffle and memory per group is
    bounded whatever its size.
    """
    rows = read_table(spark, root, "social_sentiments").select(
        "_id", "company", leading_day(F.col("atTime")).alias("day")
    ).where(F.col("day").isNotNull())
    sketch = F.hll_sketch_agg(F.col("_id"), lg_k)
    return rows.groupBy("company", padded_month("day").alias("month")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("observations_est")
    )


def approx_mention_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of per-document mentions per company.

    The Greenwald-Khanna summary with ``accuracy`` 10000 keeps the rank error
    within 1/10000 of the row count, far inside 1%, and returns values that occur.
    """
    rows = read_table(spark, root, "social_sentiments").select("company", "mention").where(
        F.col("company").isNotNull() & F.col("mention").isNotNull()
    )
    q = F.percentile_approx("mention", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("company").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "company",
        "rows",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_mentioned(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Companies holding at least ``min_share`` of all mentions.

    One aggregation pass: each task keeps one running sum per company it sees
    (the map-side partial aggregate), so memory is bounded by the ticker
    universe, not by the rows. The per-company sums are exact, which meets any
    error bound; the grand total is taken over the per-company rows only.
    """
    rows = read_table(spark, root, "social_sentiments").select("company", "mention").where(
        F.col("company").isNotNull() & (F.col("mention") >= 0)
    )
    sums = rows.groupBy("company").agg(F.sum("mention").alias("m"))
    total = sums.agg(F.sum("m")).scalar()
    return sums.where(F.col("m") >= total * min_share).select("company", F.col("m").cast("double").alias("mention_est"))

"""Analyst-recommendation jobs over the latest counts per symbol and month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import leading_day
from marketlake.operators.latest import latest_per_key
from marketlake.operators.timeseries import with_previous
from marketlake.sources.tables import read_table

COUNTS = ("strongBuy", "buy", "hold", "sell", "strongSell")

# Reference SQL for the latest counts per symbol and month (DuckDB dialect).
DEDUPE_RECOMMENDATIONS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN regexp_matches(period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(substr(period, 1, 10) AS DATE) END AS period_start
  FROM recommendations
), k AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, period_start ORDER BY loaded_at DESC, _id DESC) AS rn,
         count(*) OVER (PARTITION BY symbol, period_start) AS versions
  FROM r WHERE symbol IS NOT NULL AND period_start IS NOT NULL
)
SELECT symbol, period_start, strongBuy, buy, hold, sell, strongSell, versions FROM k WHERE rn = 1
"""


# Reference SQL for the consensus score.
RECOMMENDATION_CONSENSUS_SQL = """
WITH d AS (""" + DEDUPE_RECOMMENDATIONS_SQL + """), c AS (
  SELECT symbol, period_start, coalesce(strongBuy, 0) AS sb, coalesce(buy, 0) AS b,
         coalesce(hold, 0) AS h, coalesce(sell, 0) AS s, coalesce(strongSell, 0) AS ss FROM d)
SELECT symbol, period_start, CAST(sb + b + h + s + ss AS INTEGER) AS analysts,
  CASE WHEN sb + b + h + s + ss <> 0 THEN (2 * sb + b - s - 2 * ss) / (sb + b + h + s + ss) END AS consensus
FROM c
"""

# Reference SQL for the month-over-month changes.
RECOMMENDATION_CHANGES_SQL = """
WITH d AS (""" + DEDUPE_RECOMMENDATIONS_SQL + """), c AS (
  SELECT symbol, period_start,
    coalesce(strongBuy, 0) + coalesce(buy, 0) AS bs, coalesce(sell, 0) + coalesce(strongSell, 0) AS ss,
    lag(period_start) OVER (PARTITION BY symbol ORDER BY period_start) AS prev_period,
    lag(coalesce(strongBuy, 0) + coalesce(buy, 0)) OVER (PARTITION BY symbol ORDER BY period_start) AS pb,
    lag(coalesce(sell, 0) + coalesce(strongSell, 0)) OVER (PARTITION BY symbol ORDER BY period_start) AS ps
  FROM d)
SELECT symbol, period_start, prev_period, CAST(bs - pb AS INTEGER) AS buy_side_change,
       CAST(ss - ps AS INTEGER) AS sell_side_change
FROM c WHERE prev_period IS NOT NULL
"""


def latest_counts(recommendations: DataFrame) -> DataFrame:
    """Latest analyst counts per (symbol, period_start), with the number of versions."""
    rows = recommendations.select(
        "symbol",
        leading_day(F.col("period"), separator_required=False).alias("period_start"),
        *COUNTS,
        "loaded_at",
        "_id",
    ).where(F.col("symbol").isNotNull() & F.col("period_start").isNotNull())
    return latest_per_key(rows, ["symbol", "period_start"], list(COUNTS)).select(
        "symbol", "period_start", *COUNTS, "versions"
    )


def dedupe_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Latest counts per symbol and month from reloaded and revised rows."""
    return latest_counts(read_table(spark, root, "recommendations"))


def _analysts(counts: dict[str, Column]) -> Column:
    return reduce(Column.__add__, (F.coalesce(counts[k], F.lit(0)) for k in COUNTS))


def consensus_score(counts: dict[str, Column]) -> Column:
    """From -2 (all strong sell) to 2 (all strong buy); null without analysts."""
    c = {k: F.coalesce(counts[k], F.lit(0)) for k in COUNTS}
    score = 2 * c["strongBuy"] + c["buy"] - c["sell"] - 2 * c["strongSell"]
    return F.when(_analysts(counts) != 0, score.cast("double") / _analysts(counts))


def recommendation_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Consensus from -2 (all strong sell) to 2 (all strong buy) per symbol and month."""
    counts = {k: F.col(k) for k in COUNTS}
    latest = latest_counts(read_table(spark, root, "recommendations"))
    return latest.select(
        "symbol",
        "period_start",
        _analysts(counts).cast("int").alias("analysts"),
        consensus_score(counts).alias("consensus"),
    )


def recommendation_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change of the buy side and sell side against the symbol's previous period."""
    c = {k: F.coalesce(F.col(k), F.lit(0)) for k in COUNTS}
    latest = latest_counts(read_table(spark, root, "recommendations")).select(
        "symbol",
        F.col("period_start").alias("day"),
        (c["strongBuy"] + c["buy"]).alias("buy_side"),
        (c["sell"] + c["strongSell"]).alias("sell_side"),
    )
    prev = with_previous(latest, "symbol", "day", "prev_period")
    prev = with_previous(prev, "symbol", "buy_side", "prev_buy")
    prev = with_previous(prev, "symbol", "sell_side", "prev_sell")
    return prev.where(F.col("prev_period").isNotNull()).select(
        "symbol",
        F.col("day").alias("period_start"),
        "prev_period",
        (F.col("buy_side") - F.col("prev_buy")).cast("int").alias("buy_side_change"),
        (F.col("sell_side") - F.col("prev_sell")).cast("int").alias("sell_side_change"),
    )

"""How prices move around news, analyst revisions and the rest of an industry, and a daily
panel of everything that was known about a ticker before each trading day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import leading_day, month_start, utc_date
from marketlake.functions.numeric import added, rounded_quotient, scaled_sum
from marketlake.operators.timeseries import asof_backward, asof_forward, with_previous
from marketlake.plans.analytics import correlation
from marketlake.plans.news import NEWS_DAILY_COUNTS_SQL, article_rows, news_daily_counts, related_tickers
from marketlake.plans.profiles import LATEST_PROFILE_PER_TICKER_SQL, current_profiles, snapshot_industries
from marketlake.plans.quotes import BARS_CTE, daily_returns
from marketlake.plans.recommendations import (
    COUNTS,
    RECOMMENDATION_CONSENSUS_SQL,
    consensus_score,
    recommendation_consensus,
)
from marketlake.sources.tables import read_table

# Reference SQL for the returns after changes of the analyst consensus (DuckDB dialect).
CONSENSUS_CHANGE_RETURNS_SQL = BARS_CTE + ", cons AS (" + RECOMMENDATION_CONSENSUS_SQL + """),
s AS (
  SELECT *, lag(consensus) OVER (PARTITION BY symbol ORDER BY period_start) AS earlier
  FROM cons WHERE consensus IS NOT NULL
), m AS (
  SELECT ticker, date_trunc('month', day)::DATE AS month, arg_max(close, day) AS close
  FROM bars WHERE close IS NOT NULL GROUP BY 1, 2
), x AS (
  SELECT s.symbol, consensus > earlier AS rise, CASE WHEN a.close <> 0 THEN b.close / a.close - 1 END AS r
  FROM s
  LEFT JOIN m a ON a.ticker = symbol AND a.month = date_trunc('month', period_start)
  LEFT JOIN m b ON b.ticker = symbol AND b.month = date_trunc('month', period_start) + INTERVAL 1 MONTH
  WHERE consensus <> earlier
)
SELECT symbol, count(*) FILTER (WHERE rise) AS rises, count(*) FILTER (WHERE NOT rise) AS falls,
  avg(r) FILTER (WHERE rise) AS return_after_rise, avg(r) FILTER (WHERE NOT rise) AS return_after_fall
FROM x GROUP BY symbol
"""

# Reference SQL for each ticker's correlation with its industry (joins all peers, fine for tests).
INDUSTRY_RETURN_CORRELATION_SQL = BARS_CTE + ", p AS (" + LATEST_PROFILE_PER_TICKER_SQL + """),
r AS (
  SELECT ticker, industry, day, close / prev_close - 1 AS x FROM rets JOIN p USING (ticker)
  WHERE prev_close <> 0 AND close IS NOT NULL AND industry IS NOT NULL
), peers AS (
  SELECT a.ticker, a.industry, a.day, any_value(a.x) AS x, avg(b.x) AS peer
  FROM r a JOIN r b ON a.industry = b.industry AND a.day = b.day AND a.ticker <> b.ticker GROUP BY 1, 2, 3
)
SELECT ticker, industry, count(*) AS days,
  CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(peer) < max(peer) THEN corr(x, peer) END AS correlation
FROM peers GROUP BY 1, 2
"""

# Reference SQL for the returns around news days.
NEWS_EVENT_RETURNS_SQL = BARS_CTE + ", n AS (" + NEWS_DAILY_COUNTS_SQL + """),
b AS (
  SELECT ticker, day, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS r,
    row_number() OVER (PARTITION BY ticker ORDER BY day) AS k FROM rets
), market AS (SELECT day, avg(r) AS m FROM b GROUP BY day),
e AS (
  SELECT DISTINCT ticker, k FROM (
    SELECT n.ticker, n.day, min(b.k) AS k FROM n JOIN b ON b.ticker = n.ticker AND b.day BETWEEN n.day AND n.day + 7
    GROUP BY 1, 2)
)
SELECT CAST(b.k - e.k AS INTEGER) AS "offset", count(*) AS events, avg(r) AS mean_return, avg(m) AS mean_market_return
FROM e JOIN b ON b.ticker = e.ticker AND b.k BETWEEN e.k - 5 AND e.k + 5 JOIN market ON market.day = b.day
WHERE r IS NOT NULL GROUP BY 1
"""


def consensus_change_returns(spark: SparkSession, root: str) -> DataFrame:
    """Rises and falls of each symbol's consensus, and its mean return over the month after."""
    scores = recommendation_consensus(spark, root).where(F.col("consensus").isNotNull())
    scores = with_previous(scores.withColumnRenamed("period_start", "day"), "symbol", "consensus", "earlier")
    changes = scores.where(F.col("consensus") != F.col("earlier")).select(
        F.col("symbol").alias("ticker"), month_start("day").alias("month"), (F.col("consensus") > F.col("earlier")).alias("rise")
    )
    closes = daily_returns(spark, root).where(F.col("close").isNotNull())
    last = closes.groupBy("ticker", month_start("day").alias("month")).agg(F.max(F.struct("day", "close"))["close"].alias("close"))
    months = Window.partitionBy("ticker").orderBy("month")
    adjacent = F.lead("month").over(months) == F.add_months("month", 1)
    after = F.when(adjacent & (F.col("close") != 0), F.lead("close").over(months) / F.col("close") - 1)
    found = changes.join(last.select("ticker", "month", after.alias("r")), ["ticker", "month"], "left")
    return found.groupBy(F.col("ticker").alias("symbol")).agg(
        F.count_if("rise").alias("rises"),
        F.count_if(~F.col("rise")).alias("falls"),
        F.avg(F.when(F.col("rise"), F.col("r"))).alias("return_after_rise"),
        F.avg(F.when(~F.col("rise"), F.col("r"))).alias("return_after_fall"),
    )


def industry_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each ticker's daily return with the mean return of its industry's others.

    The others' mean is the industry's total less the ticker's own return, so the work grows
    with the returns and not with pairs of tickers. Totals are decimals: taking a return out of
    one leaves no rounding error that could make a constant series look alive.
    """
    industries = current_profiles(read_table(spark, root, "profiles")).select("ticker", "industry")
    returns = daily_returns(spark, root).where(F.col("daily_return").isNotNull()).select("ticker", "day", "daily_return")
    returns = returns.join(industries.where(F.col("industry").isNotNull()), "ticker")
    # Returns of 1e12 and more, after a price of nearly 0, are added up as doubles.
    usual = F.abs("daily_return") < 1e12
    returns = returns.withColumn("exact", F.when(usual, F.col("daily_return").cast("decimal(38,20)")).otherwise(F.lit(0)).cast("decimal(38,20)"))
    returns = returns.withColumn("large", F.when(usual, F.lit(0.0)).otherwise(F.col("daily_return")))
    totals = returns.groupBy("industry", "day").agg(F.sum("exact").alias("total"), F.sum("large").alias("larger"), F.count(F.lit(1)).alias("tickers"))
    rest = (F.col("total") - F.col("exact")).cast("double") + (F.col("larger") - F.col("large"))
    others = returns.join(totals.where("tickers > 1"), ["industry", "day"]).select(
        "ticker", "industry", "daily_return", (rest / (F.col("tickers") - 1)).alias("peers")
    )
    days = F.count(F.lit(1))
    return others.groupBy("ticker", "industry").agg(
        days.alias("days"), F.when(days >= 3, correlation("daily_return", "peers")).alias("correlation")
    )


def news_event_returns(spark: SparkSession, root: str, reach: int = 5, wait_days: int = 7) -> DataFrame:
    """Mean return of the ticker and of the market, from ``reach`` bars before news to as many after.

    A news day counts for the first bar on or after it, if that is at most ``wait_days`` later."""
    order = Window.partitionBy("ticker").orderBy("day")
    bars = daily_returns(spark, root).select("ticker", "day", "daily_return", F.row_number().over(order).alias("bar"))
    market = bars.groupBy("day").agg(F.avg("daily_return").alias("market_return"))
    days = news_daily_counts(spark, root).select("ticker", "day")
    reached = asof_forward(days, bars.select("ticker", "day", "bar", F.col("day").alias("bar_day")), "ticker", ["bar", "bar_day"], inclusive=True)
    events = reached.where(F.date_diff("bar_day", "day") <= wait_days).select("ticker", "bar").distinct()
    steps = events.select("ticker", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("offset"), (F.col("bar") + F.col("offset")).alias("bar"))
    found = steps.join(bars.where(F.col("daily_return").isNotNull()), ["ticker", "bar"]).join(market, "day")
    return found.groupBy("offset").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("daily_return").alias("mean_return"),
        F.avg("market_return").alias("mean_market_return"),
    )


def _known_from(loaded_at: Column) -> Column:
    """The first day that starts after a row was loaded."""
    return F.date_add(utc_date(loaded_at), 1)


def _week_before(rows: DataFrame, *totals: Column) -> DataFrame:
    """``totals`` of the seven days before each day, from rows known by then.

    ``rows`` are sums per ``ticker``, ``day`` and day they were ``known`` from: at most seven
    of these matter for any ticker and day, whatever the number of raw rows."""
    first = F.greatest("known", F.date_add("day", 1))
    seen = rows.where(F.col("known") <= F.date_add("day", 7))
    spread = seen.withColumn("day", F.explode(F.sequence(first, F.date_add("day", 7))))
    return spread.groupBy("ticker", "day").agg(*totals)


def _latest_known(rows: DataFrame, name: str) -> DataFrame:
    """The greatest ``best`` of each ticker among the rows known by each day."""
    daily = rows.groupBy("ticker", F.col("known").alias("day")).agg(F.max("best").alias("best"))
    return daily.select("ticker", "day", F.max("best").over(Window.partitionBy("ticker").orderBy("day")).alias(name))


def ticker_day_panel(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's trading days with the sentiment, news, consensus and industry known before.

    Only rows loaded before a day began count for it, so later loads never change its row."""
    panel = daily_returns(spark, root).select("ticker", "day", "daily_return")

    sentiments = read_table(spark, root, "social_sentiments").select(
        F.col("company").alias("ticker"), leading_day(F.col("atTime")).alias("day"), _known_from(F.col("loaded_at")).alias("known"), "mention", "score"
    ).where(F.col("day").isNotNull() & F.col("ticker").isNotNull())
    daily = sentiments.groupBy("ticker", "day", F.greatest("known", F.date_add("day", 1)).alias("known")).agg(
        F.sum("mention").alias("mention"), scaled_sum("score").alias("total"), F.count("score").alias("scores")
    )
    mentions = _week_before(
        daily, F.sum("mention").cast("long").alias("mention_7d"), rounded_quotient(added("total"), F.sum("scores")).alias("score_7d")
    )

    articles = article_rows(read_table(spark, root, "news")).where(F.col("article_id").isNotNull())
    articles = articles.groupBy("article_id").agg(
        F.any_value("epoch").alias("epoch"), F.any_value("related").alias("related"), _known_from(F.min("loaded_at")).alias("known")
    )
    counts = related_tickers(articles, "known").groupBy("ticker", "day", "known").agg(F.count(F.lit(1)).alias("articles"))
    news = _week_before(counts, F.sum("articles").alias("articles_7d"))

    revisions = read_table(spark, root, "recommendations").select(
        F.col("symbol").alias("ticker"),
        _known_from(F.col("loaded_at")).alias("known"),
        F.struct(leading_day(F.col("period"), separator_required=False).alias("period_start"), "loaded_at", "_id", *COUNTS).alias("best"),
    ).where(F.col("ticker").isNotNull() & F.col("best.period_start").isNotNull())
    snapshots = snapshot_industries(read_table(spark, root, "profiles")).select(
        "ticker", _known_from(F.col("loaded_at")).alias("known"), F.struct("loaded_at", "_id", "industry").alias("best")
    )

    panel = panel.join(mentions, ["ticker", "day"], "left").join(news, ["ticker", "day"], "left")
    panel = asof_backward(panel, _latest_known(revisions, "counts"), "ticker", ["counts"])
    panel = asof_backward(panel, _latest_known(snapshots, "profile"), "ticker", ["profile"])
    return panel.select(
        "ticker",
        "day",
        "daily_return",
        "mention_7d",
        "score_7d",
        F.coalesce("articles_7d", F.lit(0)).cast("long").alias("articles_7d"),
        consensus_score({c: F.col(f"counts.{c}") for c in COUNTS}).alias("consensus"),
        F.col("profile.industry").alias("industry"),
    )

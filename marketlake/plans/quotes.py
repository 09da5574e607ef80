"""Price-bar jobs: deduplicated bars, returns, averages, monthly bars, risk measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import leading_day, month_start
from marketlake.operators.correlation import pairwise_correlation
from marketlake.operators.latest import latest_per_key
from marketlake.operators.timeseries import (
    log_return,
    simple_return,
    top_k_per_group,
    with_previous,
)
from marketlake.sources.tables import read_table

BAR_FIELDS = ("open", "high", "low", "close", "volume")

# Reference SQL for the deduplicated bars over a view named quotes (DuckDB dialect).
DEDUPE_QUOTES_SQL = """
WITH q AS (
  SELECT *, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day
  FROM quotes
), k AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, day, data.is_extended_hours
                               ORDER BY loaded_at DESC, _id DESC) AS rn,
         count(*) OVER (PARTITION BY ticker, day, data.is_extended_hours) AS versions
  FROM q WHERE ticker IS NOT NULL AND data IS NOT NULL
    AND data.is_extended_hours IS NOT NULL AND day IS NOT NULL
)
SELECT ticker, day, data.is_extended_hours AS is_extended_hours, data.open AS open,
  data.high AS high, data.low AS low, data.close AS close, data.volume AS volume,
  loaded_at, _id, versions
FROM k WHERE rn = 1
"""


# Current regular-session bars as a DuckDB common table expression named bars.
BARS_CTE = """
WITH q AS (
  SELECT *, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day
  FROM quotes
), v AS (
  SELECT ticker, day, data.open AS open, data.high AS high, data.low AS low, data.close AS close,
         data.volume AS volume,
         row_number() OVER (PARTITION BY ticker, day ORDER BY loaded_at DESC, _id DESC) AS rn
  FROM q WHERE ticker IS NOT NULL AND data IS NOT NULL AND data.is_extended_hours = false
    AND day IS NOT NULL
), bars AS (SELECT * EXCLUDE (rn) FROM v WHERE rn = 1),
rets AS (
  SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY day) AS prev_close FROM bars
)
"""

# Reference SQL for the daily returns.
DAILY_RETURNS_SQL = BARS_CTE + """
SELECT ticker, day, close, prev_close,
       CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS daily_return
FROM rets
"""

# Reference SQL for the twenty-bar moving average.
MOVING_AVERAGE_CLOSE_SQL = BARS_CTE + """
SELECT ticker, day,
  avg(close) OVER (PARTITION BY ticker ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20,
  CAST(count(close) OVER (PARTITION BY ticker ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS INTEGER) AS bars
FROM bars
"""

# Reference SQL for the monthly bars.
MONTHLY_QUOTE_BARS_SQL = BARS_CTE + """
SELECT ticker, date_trunc('month', day)::DATE AS month_start,
  arg_min(open, day) FILTER (WHERE open IS NOT NULL) AS open,
  max(high) AS high, min(low) AS low,
  arg_max(close, day) FILTER (WHERE close IS NOT NULL) AS close,
  CAST(sum(volume) AS BIGINT) AS volume, CAST(count(*) AS INTEGER) AS days
FROM bars GROUP BY 1, 2
"""

# Reference SQL for the monthly volatility of log returns.
MONTHLY_VOLATILITY_SQL = BARS_CTE + """
SELECT ticker, date_trunc('month', day)::DATE AS month_start,
  CAST(count(lr) AS INTEGER) AS returns,
  CASE WHEN count(lr) >= 2 THEN stddev_samp(lr) END AS volatility
FROM (SELECT *, CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS lr FROM rets)
GROUP BY 1, 2
"""

# Reference SQL for the five largest absolute daily moves per day.
TOP_MOVERS_DAILY_SQL = BARS_CTE + """
SELECT day, CAST(rnk AS INTEGER) AS rank, ticker, daily_return FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY abs(daily_return) DESC, ticker) AS rnk
  FROM (SELECT ticker, day, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS daily_return FROM rets)
  WHERE daily_return IS NOT NULL)
WHERE rnk <= 5
"""

# Reference SQL for the maximum drawdown per ticker.
MAX_DRAWDOWN_SQL = BARS_CTE + """
, p AS (
  SELECT ticker, day, close,
         max(close) OVER (PARTITION BY ticker ORDER BY day ROWS UNBOUNDED PRECEDING) AS peak
  FROM bars WHERE close > 0
), d AS (SELECT *, 1 - close / peak AS dd FROM p),
t AS (
  SELECT ticker, max(dd) AS max_drawdown, arg_min(day, day) FILTER (WHERE dd = mx) AS trough_day,
         arg_min(peak, day) FILTER (WHERE dd = mx) AS tp
  FROM (SELECT *, max(dd) OVER (PARTITION BY ticker) AS mx FROM d) GROUP BY ticker
)
SELECT t.ticker, t.max_drawdown,
  (SELECT min(day) FROM d WHERE d.ticker = t.ticker AND d.day <= t.trough_day AND d.close = t.tp) AS peak_day,
  t.trough_day
FROM t
"""


# Reference SQL for the pairwise return correlations (a brute-force self-join, fine for tests).
PAIRWISE_RETURN_CORRELATION_SQL = BARS_CTE + """
, r AS (SELECT ticker, day, close / prev_close - 1 AS x FROM rets WHERE prev_close <> 0 AND close IS NOT NULL)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS days,
  CASE WHEN var_pop(a.x) > 0 AND var_pop(b.x) > 0 THEN corr(a.x, b.x) END AS correlation
FROM r a JOIN r b ON a.day = b.day AND a.ticker < b.ticker
GROUP BY 1, 2 HAVING count(*) >= 60
"""


# Reference SQL for the weekdays missing from each ticker's regular-session history.
QUOTE_GAPS_REPORT_SQL = BARS_CTE + """
, span AS (SELECT ticker, min(day) AS lo, max(day) AS hi FROM bars GROUP BY ticker),
cal AS (SELECT ticker, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT cal.ticker, cal.day FROM cal
WHERE isodow(cal.day) <= 5
  AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = cal.ticker AND b.day = cal.day)
"""


# Reference SQL for the bars of tickers on the active watchlist.
SELECT_TICKERS_SQL = """
SELECT _id, ticker, date FROM quotes q
WHERE ticker IS NOT NULL
  AND EXISTS (SELECT 1 FROM watchlist w WHERE w.symbol = q.ticker AND w.removed_at IS NULL)
"""

# Reference SQL for the merged latest bars (the deduplicated bars without their count).
UPSERT_QUOTE_BARS_SQL = (
    "SELECT ticker, day, is_extended_hours, open, high, low, close, volume, loaded_at, _id FROM ("
    + DEDUPE_QUOTES_SQL
    + ")"
)


def bar_versions(quotes: DataFrame) -> DataFrame:
    """Quote rows that identify a bar: ticker, valid day and session kind present."""
    return quotes.select(
        "ticker",
        leading_day(F.col("date"), separator_required=False).alias("day"),
        F.col("data.is_extended_hours").alias("is_extended_hours"),
        *[F.col(f"data.{f}").alias(f) for f in BAR_FIELDS],
        "loaded_at",
        "_id",
        F.col("data").isNull().alias("_no_data"),
    ).where(
        F.col("ticker").isNotNull()
        & ~F.col("_no_data")
        & F.col("is_extended_hours").isNotNull()
        & F.col("day").isNotNull()
    ).drop("_no_data")


def current_bars(quotes: DataFrame) -> DataFrame:
    """One bar per (ticker, day, session kind): the latest loaded version."""
    return latest_per_key(
        bar_versions(quotes), ["ticker", "day", "is_extended_hours"], list(BAR_FIELDS)
    ).select("ticker", "day", "is_extended_hours", *BAR_FIELDS, "loaded_at", "_id", "versions")


def regular_bars(quotes: DataFrame) -> DataFrame:
    """Current regular-session bars, one per ticker and day."""
    versions = bar_versions(quotes).where(~F.col("is_extended_hours"))
    return latest_per_key(versions, ["ticker", "day"], list(BAR_FIELDS), count_as=None).select(
        "ticker", "day", *BAR_FIELDS
    )


def with_daily_return(bars: DataFrame) -> DataFrame:
    prev = with_previous(bars, "ticker", "close", "prev_close")
    return prev.withColumn("daily_return", simple_return(F.col("close"), F.col("prev_close")))


def select_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Loaded price bars of the tickers currently on the watchlist.

    A left semi join keeps each bar at most once; the active watchlist is one
    row per symbol, small enough for adaptive execution to broadcast.
    """
    active = read_table(spark, root, "watchlist").where(F.col("removed_at").isNull()).select(
        F.col("symbol").alias("ticker")
    )
    bars = read_table(spark, root, "quotes").where(F.col("ticker").isNotNull())
    return bars.join(active, "ticker", "left_semi").select("_id", "ticker", "date")


def dedupe_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every bar per ticker, day and session kind, with its version count."""
    return current_bars(read_table(spark, root, "quotes"))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close return of each regular-session bar against the ticker's previous bar."""
    bars = regular_bars(read_table(spark, root, "quotes"))
    return with_daily_return(bars).select("ticker", "day", "close", "prev_close", "daily_return")


def moving_average_close(spark: SparkSession, root: str, bars_back: int = 20) -> DataFrame:
    """Trailing average of the last ``bars_back`` closes per ticker (fewer at the start)."""
    bars = regular_bars(read_table(spark, root, "quotes"))
    w = Window.partitionBy("ticker").orderBy("day").rowsBetween(-(bars_back - 1), 0)
    return bars.select(
        "ticker",
        "day",
        F.avg("close").over(w).alias("ma20"),
        F.count("close").over(w).cast("int").alias("bars"),
    )


def monthly_quote_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monthly OHLCV per ticker from its current regular-session daily bars."""
    bars = regular_bars(read_table(spark, root, "quotes"))
    first_open = F.min(F.when(F.col("open").isNotNull(), F.struct("day", "open")))
    last_close = F.max(F.when(F.col("close").isNotNull(), F.struct("day", "close")))
    return bars.groupBy("ticker", month_start("day").alias("month_start")).agg(
        first_open["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_close["close"].alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).select("ticker", "month_start", "open", "high", "low", "close", "volume", "days")


def monthly_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of daily log returns per ticker and month."""
    bars = with_previous(regular_bars(read_table(spark, root, "quotes")), "ticker", "close", "prev_close")
    r = bars.withColumn("log_return", log_return(F.col("close"), F.col("prev_close")))
    n = F.count("log_return")
    return r.groupBy("ticker", month_start("day").alias("month_start")).agg(
        n.cast("int").alias("returns"),
        F.when(n >= 2, F.stddev_samp("log_return")).alias("volatility"),
    )


def top_movers_daily(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` tickers with the largest absolute return each day, ties by ticker."""
    returns = with_daily_return(regular_bars(read_table(spark, root, "quotes")))
    moves = returns.where(F.col("daily_return").isNotNull()).select("day", "ticker", "daily_return")
    ranked = top_k_per_group(
        moves, "day", [F.abs("daily_return").desc(), F.col("ticker").asc()], k
    )
    return ranked.select("day", F.col("rank").cast("int"), "ticker", "daily_return")


def pairwise_return_correlation(
    spark: SparkSession, root: str, min_days: int = 60, block_size: int = 256
) -> DataFrame:
    """Correlation of daily returns for every two tickers with ``min_days`` common return days."""
    returns = with_daily_return(regular_bars(read_table(spark, root, "quotes"))).where(
        F.col("daily_return").isNotNull()
    )
    pairs = pairwise_correlation(returns, "ticker", "day", "daily_return", min_days, block_size)
    return pairs.select(
        F.col("key_a").alias("ticker_a"),
        F.col("key_b").alias("ticker_b"),
        F.col("overlap").alias("days"),
        "correlation",
    )


def quote_gaps_report(
    spark: SparkSession, root: str, holidays: DataFrame | None = None
) -> DataFrame:
    """Weekdays between a ticker's first and last regular-session bar that have no bar.

    A gap usually means a failed or skipped load, or an exchange holiday; pass
    ``holidays`` (a ``day`` column of non-trading dates) to leave those out.
    Each ticker's calendar is generated from its own first and last day, so the
    work per ticker is bounded by its listing span.
    """
    bars = regular_bars(read_table(spark, root, "quotes")).select("ticker", "day")
    spans = bars.groupBy("ticker").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = spans.select("ticker", F.explode(F.sequence("lo", "hi")).alias("day")).where(
        F.dayofweek("day").between(2, 6)
    )
    if holidays is not None:
        calendar = calendar.join(holidays.select("day").distinct(), "day", "left_anti")
    return calendar.join(bars, ["ticker", "day"], "left_anti").select("ticker", "day")


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest peak-to-trough fall of each ticker's close, with the peak and trough days.

    The running peak never decreases, so the peak of a trough is first reached on
    the earliest day whose running peak has that value. One pass of windows over
    the ticker's bars (the second keyed by ticker and peak, which reuses the
    ticker partitioning) and one aggregate by ticker give all three answers.
    """
    bars = regular_bars(read_table(spark, root, "quotes")).where(F.col("close") > 0)
    history = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    marked = bars.select("ticker", "day", "close", F.max("close").over(history).alias("peak"))
    marked = marked.withColumn(
        "peak_day", F.min("day").over(Window.partitionBy("ticker", "peak"))
    ).withColumn("drawdown", 1 - F.col("close") / F.col("peak"))
    # Largest drawdown; among equal ones the earliest day (largest negated day number).
    worst = F.max(F.struct("drawdown", F.negative(F.unix_date("day")).alias("neg_day"), "peak_day"))
    return marked.groupBy("ticker").agg(worst.alias("w")).select(
        "ticker",
        F.col("w.drawdown").alias("max_drawdown"),
        F.col("w.peak_day").alias("peak_day"),
        F.date_from_unix_date(-F.col("w.neg_day")).alias("trough_day"),
    )

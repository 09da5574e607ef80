"""Reports about what the lake holds: duplicates, reload overlaps, lateness, coverage,
staleness, per-run volumes, rollup consistency and the shape of open documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import leading_day, padded_month, utc_date
from marketlake.functions.json import json_long
from marketlake.sources.tables import RAW_TABLES, read_table


_DAY = """CASE WHEN regexp_matches(atTime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
              THEN TRY_CAST(substr(atTime, 1, 10) AS DATE) END"""

# Reference SQL for ids stored more than once.
DUPLICATE_RECORD_REPORT_SQL = """
SELECT _id, count(*) AS copies FROM social_sentiments GROUP BY _id HAVING count(*) > 1
"""

# Reference SQL for observations loaded under several ids.
RELOAD_OVERLAP_REPORT_SQL = """
SELECT company, atTime, media, count(DISTINCT _id) AS ids, count(*) AS rows, count(DISTINCT run_id) AS runs
FROM social_sentiments
WHERE company IS NOT NULL AND atTime IS NOT NULL AND media IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT _id) > 1
"""

# Reference SQL for lateness per event month.
LATE_ARRIVALS_REPORT_SQL = """
SELECT strftime(day, '%Y-%m') AS month, count(*) AS rows,
  CAST(count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - day > 7) AS BIGINT) AS late_rows,
  CAST(max(CAST(timezone('UTC', loaded_at) AS DATE) - day) AS INTEGER) AS max_delay_days
FROM (SELECT *, """ + _DAY + """ AS day FROM social_sentiments) WHERE day IS NOT NULL
GROUP BY 1
"""

# Reference SQL for the daily-versus-monthly consistency check.
ROLLUP_CONSISTENCY_CHECK_SQL = """
WITH s AS (
  SELECT *, strftime(day, '%Y-%m') AS month FROM (
    SELECT *, """ + _DAY + """ AS day FROM social_sentiments) WHERE day IS NOT NULL
), d AS (
  SELECT company, media, month, CAST(sum(o) AS BIGINT) AS daily_observations,
         CAST(sum(m) AS BIGINT) AS daily_mention
  FROM (SELECT company, media, month, day, count(DISTINCT _id) AS o, sum(mention) AS m
        FROM s GROUP BY ALL) GROUP BY ALL
), m AS (
  SELECT company, media, month, count(DISTINCT _id) AS monthly_observations,
         CAST(sum(mention) AS BIGINT) AS monthly_mention
  FROM s GROUP BY ALL
)
SELECT d.company, d.media, d.month, daily_observations, monthly_observations, daily_mention,
  monthly_mention,
  daily_observations = monthly_observations AND daily_mention IS NOT DISTINCT FROM monthly_mention AS consistent
FROM d JOIN m ON d.company IS NOT DISTINCT FROM m.company AND d.media IS NOT DISTINCT FROM m.media
  AND d.month = m.month
"""

# Reference SQL for the per-ticker coverage of every feed.
TICKER_COVERAGE_REPORT_SQL = """
WITH b AS (
  SELECT ticker AS symbol, max(CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                    THEN TRY_CAST(substr(date, 1, 10) AS DATE) END) AS last_bar_day
  FROM quotes GROUP BY 1
), s AS (SELECT company AS symbol, max(""" + _DAY + """) AS last_sentiment_day FROM social_sentiments GROUP BY 1),
n AS (
  SELECT request_ticker AS symbol, count(DISTINCT CASE WHEN json_valid(doc)
      AND json_type(doc::JSON, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(doc, '$.id') AS BIGINT) END) AS articles
  FROM news GROUP BY 1
), r AS (SELECT symbol, count(*) AS recommendation_rows FROM recommendations GROUP BY 1),
p AS (SELECT request_ticker AS symbol, count(*) AS profile_snapshots FROM profiles GROUP BY 1)
SELECT w.symbol, b.last_bar_day, s.last_sentiment_day, coalesce(n.articles, 0) AS articles,
  coalesce(r.recommendation_rows, 0) AS recommendation_rows, coalesce(p.profile_snapshots, 0) AS profile_snapshots
FROM watchlist w LEFT JOIN b USING (symbol) LEFT JOIN s USING (symbol) LEFT JOIN n USING (symbol)
  LEFT JOIN r USING (symbol) LEFT JOIN p USING (symbol)
"""

# Reference SQL for stale active tickers.
STALE_TICKERS_SQL = """
WITH q AS (
  SELECT ticker, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day
  FROM quotes
), t AS (SELECT ticker, max(day) AS last_bar_day FROM q GROUP BY ticker),
l AS (SELECT max(day) AS latest FROM q)
SELECT w.symbol, t.last_bar_day, CAST(l.latest - t.last_bar_day AS INTEGER) AS days_behind
FROM watchlist w LEFT JOIN t ON w.symbol = t.ticker, l
WHERE w.removed_at IS NULL AND (t.last_bar_day IS NULL OR l.latest - t.last_bar_day > 7)
"""

# Reference SQL for per-run volumes of the raw tables.
RUN_AUDIT_SQL = """
SELECT table_name, run_id, count(*) AS rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (
  SELECT 'social_sentiments' AS table_name, run_id, loaded_at FROM social_sentiments
  UNION ALL SELECT 'quotes', run_id, loaded_at FROM quotes
  UNION ALL SELECT 'recommendations', run_id, loaded_at FROM recommendations
  UNION ALL SELECT 'news', run_id, loaded_at FROM news
  UNION ALL SELECT 'profiles', run_id, loaded_at FROM profiles)
GROUP BY ALL
"""

# Reference SQL for the inferred shape of the open documents.
SCAN_INFERRED_SCHEMA_SQL = """
WITH d AS (
  SELECT 'news' AS table_name, doc FROM news UNION ALL SELECT 'profiles', doc FROM profiles
)
SELECT table_name, j.key AS field,
  list_sort(list(DISTINCT CASE j.type
    WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'integer'
    WHEN 'UBIGINT' THEN 'integer' WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array'
    WHEN 'OBJECT' THEN 'object' ELSE 'number' END)) AS types,
  count(*) AS present
FROM d, json_each(CASE WHEN json_valid(d.doc) AND json_type(d.doc::JSON) = 'OBJECT' THEN d.doc END) AS j
GROUP BY ALL
"""


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment document ids stored more than once, with their number of copies."""
    rows = read_table(spark, root, "social_sentiments").select("_id")
    return rows.groupBy("_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def reload_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Observations (company, time, media) stored under more than one id."""
    rows = read_table(spark, root, "social_sentiments").where(
        F.col("company").isNotNull() & F.col("atTime").isNotNull() & F.col("media").isNotNull()
    )
    return rows.groupBy("company", "atTime", "media").agg(
        F.count_distinct("_id").alias("ids"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("run_id").alias("runs"),
    ).where(F.col("ids") > 1)


def late_arrivals_report(spark: SparkSession, root: str, late_after_days: int = 7) -> DataFrame:
    """Per event month: rows, rows loaded more than ``late_after_days`` days late, and the worst delay."""
    rows = read_table(spark, root, "social_sentiments").select(
        leading_day(F.col("atTime")).alias("day"), "loaded_at"
    ).where(F.col("day").isNotNull())
    delay = F.datediff(utc_date(F.col("loaded_at")), F.col("day"))
    return rows.groupBy(padded_month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(delay > late_after_days, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def rollup_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether daily distinct counts and mention sums add up to the monthly ones.

    One grouping by document serves both levels: it keeps the days of the month on which an id
    occurs as one bit each. Sums of mentions are exact, so those of the days and of the month
    are the same sum.
    """
    rows = read_table(spark, root, "social_sentiments").select(
        "_id", "company", "media", "mention", leading_day(F.col("atTime")).alias("day")
    ).where(F.col("day").isNotNull()).withColumn("month", padded_month("day"))
    keys = ["company", "media", "month"]
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("day"))
    documents = rows.groupBy(*keys, "_id").agg(
        F.bit_count(F.bit_or(day_bit)).alias("days"), F.sum("mention").alias("mention")
    )
    counted_days = F.when(F.col("_id").isNotNull(), F.col("days")).otherwise(0)
    mention = F.sum("mention").cast("long")
    return documents.groupBy(*keys).agg(
        F.sum(counted_days).cast("long").alias("daily_observations"),
        F.count("_id").alias("monthly_observations"),
        mention.alias("daily_mention"),
        mention.alias("monthly_mention"),
        (F.sum(counted_days) == F.count("_id")).alias("consistent"),
    )


def ticker_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per watchlist symbol: latest bar and sentiment day, and counts in the other feeds.

    Each feed is reduced to one row per ticker before it meets the watchlist,
    so every join is between two per-ticker tables.
    """
    wl = read_table(spark, root, "watchlist").select("symbol")
    bars = read_table(spark, root, "quotes").groupBy(F.col("ticker").alias("symbol")).agg(
        F.max(leading_day(F.col("date"), separator_required=False)).alias("last_bar_day")
    )
    sent = read_table(spark, root, "social_sentiments").groupBy(F.col("company").alias("symbol")).agg(
        F.max(leading_day(F.col("atTime"))).alias("last_sentiment_day")
    )
    news = read_table(spark, root, "news").select(
        F.col("request_ticker").alias("symbol"), json_long(F.try_parse_json("doc"), "id").alias("id")
    ).groupBy("symbol").agg(F.count_distinct("id").alias("articles"))
    recs = read_table(spark, root, "recommendations").groupBy(F.col("symbol")).agg(
        F.count(F.lit(1)).alias("recommendation_rows")
    )
    profs = read_table(spark, root, "profiles").groupBy(F.col("request_ticker").alias("symbol")).agg(
        F.count(F.lit(1)).alias("profile_snapshots")
    )
    out = wl
    for side in (bars, sent, news, recs, profs):
        out = out.join(side, "symbol", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "symbol",
        "last_bar_day",
        "last_sentiment_day",
        F.coalesce("articles", zero).alias("articles"),
        F.coalesce("recommendation_rows", zero).alias("recommendation_rows"),
        F.coalesce("profile_snapshots", zero).alias("profile_snapshots"),
    )


def stale_tickers(spark: SparkSession, root: str, max_days_behind: int = 7) -> DataFrame:
    """Active watchlist symbols whose bars stopped more than ``max_days_behind`` days
    before the newest bar of any ticker, or never started."""
    bars = read_table(spark, root, "quotes").select(
        "ticker", leading_day(F.col("date"), separator_required=False).alias("day")
    )
    per_ticker = bars.groupBy("ticker").agg(F.max("day").alias("last_bar_day"))
    latest = per_ticker.agg(F.max("last_bar_day")).scalar()
    active = read_table(spark, root, "watchlist").where(F.col("removed_at").isNull()).select("symbol")
    joined = active.join(per_ticker, active.symbol == per_ticker.ticker, "left")
    behind = F.datediff(latest, F.col("last_bar_day"))
    return joined.select("symbol", "last_bar_day", behind.cast("int").alias("days_behind")).where(
        F.col("last_bar_day").isNull() | (F.col("days_behind") > max_days_behind)
    )


def run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and first and last load time written by each run into each raw table."""
    parts = [
        read_table(spark, root, t).select(F.lit(t).alias("table_name"), "run_id", "loaded_at")
        for t in RAW_TABLES
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def _json_type_name(value: Column) -> Column:
    t = F.schema_of_variant(value)
    # Integers beyond 64 bits are stored as decimals with no fraction digits.
    wide_integer = F.regexp_extract(t, r"^DECIMAL\((\d+),0\)$", 1).try_cast("int") >= 19
    return (
        F.when(t == "VOID", "null")
        .when(t == "BOOLEAN", "boolean")
        .when((t == "BIGINT") | F.coalesce(wide_integer, F.lit(False)), "integer")
        .when(t == "STRING", "string")
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def scan_inferred_schema(spark: SparkSession, root: str) -> DataFrame:
    """Top-level keys of the open news and profile documents, their JSON types and frequency."""
    parts = []
    for table in ("news", "profiles"):
        docs = read_table(spark, root, table).select(
            F.lit(table).alias("table_name"),
            F.try_parse_json("doc").try_cast("map<string,variant>").alias("m"),
        )
        parts.append(docs.select("table_name", F.explode("m").alias("field", "value")))
    fields = parts[0].unionByName(parts[1])
    return fields.groupBy("table_name", "field").agg(
        F.array_sort(F.collect_set(_json_type_name(F.col("value")))).alias("types"),
        F.count(F.lit(1)).alias("present"),
    )

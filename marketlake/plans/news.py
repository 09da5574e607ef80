"""News jobs: one row per article, counts per ticker and day, sources, words, search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import epoch_timestamp, leading_day, padded_month, utc_date
from marketlake.functions.json import json_long, json_string
from marketlake.functions.text import contains_word, words
from marketlake.operators.timeseries import top_k_per_group
from marketlake.sources.tables import read_table


# News rows with typed document fields, and one row per article, as DuckDB CTEs r and a.
_ARTICLES_CTE = """
WITH r AS (
  SELECT _id, request_ticker, loaded_at,
    CASE WHEN json_valid(doc) AND json_type(doc::JSON, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(doc, '$.id') AS BIGINT) END AS article_id,
    CASE WHEN json_valid(doc) AND json_type(doc::JSON, '$.datetime') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(doc, '$.datetime') AS BIGINT) END AS epoch,
    CASE WHEN json_valid(doc) AND json_type(doc::JSON, '$.headline') = 'VARCHAR' THEN json_extract_string(doc, '$.headline') END AS headline,
    CASE WHEN json_valid(doc) AND json_type(doc::JSON, '$.source') = 'VARCHAR' THEN json_extract_string(doc, '$.source') END AS source,
    CASE WHEN json_valid(doc) AND json_type(doc::JSON, '$.related') = 'VARCHAR' THEN json_extract_string(doc, '$.related') END AS related
  FROM news
), a AS (
  SELECT article_id, any_value(epoch) AS epoch, any_value(headline) AS headline,
         any_value(source) AS source, any_value(related) AS related
  FROM r WHERE article_id IS NOT NULL GROUP BY article_id
)
"""

# Reference SQL for one row per article.
DEDUPE_NEWS_SQL = _ARTICLES_CTE + """
, f AS (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY loaded_at, _id) AS rn,
         count(*) OVER (PARTITION BY article_id) AS fetches,
         min(loaded_at) OVER (PARTITION BY article_id) AS first_loaded_at
  FROM r WHERE article_id IS NOT NULL
), t AS (
  SELECT article_id, list_sort(list(DISTINCT request_ticker)) AS request_tickers
  FROM r WHERE article_id IS NOT NULL GROUP BY article_id
)
SELECT f.article_id, to_timestamp(epoch) AS published_at, headline, source, fetches,
       t.request_tickers, first_loaded_at
FROM f JOIN t USING (article_id) WHERE rn = 1
"""

_TICKER_DAYS = """
, td AS (
  SELECT article_id, CAST(timezone('UTC', to_timestamp(epoch)) AS DATE) AS day,
    unnest(list_distinct(list_filter(list_transform(string_split(coalesce(related, ''), ','),
                                                    lambda x: trim(x, ' ')), lambda x: x <> ''))) AS ticker
  FROM a WHERE epoch IS NOT NULL
), ndc AS (SELECT ticker, day, count(DISTINCT article_id) AS articles FROM td GROUP BY ticker, day)
"""

# Reference SQL for distinct articles per ticker and day.
NEWS_DAILY_COUNTS_SQL = _ARTICLES_CTE + _TICKER_DAYS + "SELECT * FROM ndc"

# Reference SQL for the whole-word headline search for 'earnings'.
NEWS_HEADLINE_SEARCH_SQL = _ARTICLES_CTE + """
SELECT article_id, headline FROM a
WHERE regexp_matches(lower(headline), '(^|[^\\p{L}\\p{Nd}])earnings([^\\p{L}\\p{Nd}]|$)')
"""

# Reference SQL for monthly headline word counts.
NEWS_KEYWORD_COUNTS_SQL = _ARTICLES_CTE + """
, w AS (
  SELECT article_id, strftime(CAST(timezone('UTC', to_timestamp(epoch)) AS DATE), '%Y-%m') AS month,
    unnest(list_filter(regexp_split_to_array(lower(headline), '[^\\p{L}\\p{Nd}]+'), lambda x: x <> '')) AS term
  FROM a WHERE epoch IS NOT NULL AND headline IS NOT NULL
)
SELECT month, term, count(*) AS occurrences, count(DISTINCT article_id) AS articles FROM w GROUP BY month, term
"""

# Reference SQL for the three busiest sources per month.
NEWS_TOP_SOURCES_SQL = _ARTICLES_CTE + """
SELECT month, CAST(rnk AS INTEGER) AS rank, source, articles FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY articles DESC, source) AS rnk FROM (
    SELECT strftime(CAST(timezone('UTC', to_timestamp(epoch)) AS DATE), '%Y-%m') AS month, source, count(*) AS articles
    FROM a WHERE epoch IS NOT NULL AND source IS NOT NULL GROUP BY 1, 2))
WHERE rnk <= 3
"""

# Reference SQL for news volume next to social mentions.
NEWS_SENTIMENT_DAILY_SQL = _ARTICLES_CTE + _TICKER_DAYS + """
, sm AS (
  SELECT company AS ticker, day, CAST(sum(mention) AS BIGINT) AS mention FROM (
    SELECT company, mention,
      CASE WHEN regexp_matches(atTime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
           THEN TRY_CAST(substr(atTime, 1, 10) AS DATE) END AS day
    FROM social_sentiments)
  WHERE company IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(ndc.ticker, sm.ticker) AS ticker, coalesce(ndc.day, sm.day) AS day,
  coalesce(ndc.articles, 0) AS articles, sm.mention
FROM ndc FULL OUTER JOIN sm ON ndc.ticker = sm.ticker AND ndc.day = sm.day
"""


def article_rows(news: DataFrame) -> DataFrame:
    """Every news row with the article's key fields read from its document."""
    doc = F.try_parse_json(F.col("doc"))
    return news.select(
        "_id",
        "request_ticker",
        "loaded_at",
        json_long(doc, "id").alias("article_id"),
        json_long(doc, "datetime").alias("epoch"),
        json_string(doc, "headline").alias("headline"),
        json_string(doc, "source").alias("source"),
        json_string(doc, "related").alias("related"),
    )


def articles(news: DataFrame) -> DataFrame:
    """One row per distinct article id (copies of an article carry the same document)."""
    rows = article_rows(news).where(F.col("article_id").isNotNull())
    return rows.groupBy("article_id").agg(
        F.any_value("epoch").alias("epoch"),
        F.any_value("headline").alias("headline"),
        F.any_value("source").alias("source"),
        F.any_value("related").alias("related"),
    )


def dedupe_news(spark: SparkSession, root: str) -> DataFrame:
    """One row per article: fields of its first load, fetch count and requesting tickers."""
    rows = article_rows(read_table(spark, root, "news")).where(F.col("article_id").isNotNull())
    first = F.min(F.struct("loaded_at", "_id", "epoch", "headline", "source"))
    return rows.groupBy("article_id").agg(
        first.alias("f"),
        F.count(F.lit(1)).alias("fetches"),
        F.array_sort(F.collect_set("request_ticker")).alias("request_tickers"),
    ).select(
        "article_id",
        epoch_timestamp(F.col("f.epoch")).alias("published_at"),
        F.col("f.headline").alias("headline"),
        F.col("f.source").alias("source"),
        "fetches",
        "request_tickers",
        F.col("f.loaded_at").alias("first_loaded_at"),
    )


def _ticker_days(spark: SparkSession, root: str) -> DataFrame:
    return related_tickers(articles(read_table(spark, root, "news")))


def related_tickers(found: DataFrame, *also: str) -> DataFrame:
    """Each dated article once per distinct ticker that it names, with its UTC day."""
    tickers = F.array_distinct(
        F.filter(F.transform(F.split(F.coalesce("related", F.lit("")), ","), lambda t: F.trim(t)), lambda t: t != "")
    )
    return found.where(F.col("epoch").isNotNull()).select(
        "article_id",
        *also,
        utc_date(epoch_timestamp(F.col("epoch"))).alias("day"),
        F.explode(tickers).alias("ticker"),
    )


def news_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct articles per related ticker and UTC day."""
    # Articles are already distinct and their tickers de-duplicated, so a plain count is exact.
    return _ticker_days(spark, root).groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("articles")
    )


def news_headline_search(spark: SparkSession, root: str, term: str = "earnings") -> DataFrame:
    """Articles whose headline holds ``term`` as a whole word, ignoring case."""
    # Copies of an article carry the same document, so rows are filtered before they
    # are reduced to one per article: only matching rows reach the shuffle.
    rows = article_rows(read_table(spark, root, "news")).where(
        F.col("article_id").isNotNull() & contains_word(F.col("headline"), term)
    )
    return rows.groupBy("article_id").agg(F.any_value("headline").alias("headline"))


def news_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences and articles per month over deduplicated headlines."""
    arts = articles(read_table(spark, root, "news")).where(
        F.col("epoch").isNotNull() & F.col("headline").isNotNull()
    )
    terms = arts.select(
        "article_id",
        padded_month(utc_date(epoch_timestamp(F.col("epoch")))).alias("month"),
        F.explode(words(F.col("headline"))).alias("term"),
    )
    return terms.groupBy("month", "term").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("article_id").alias("articles"),
    )


def news_top_sources(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` sources with the most distinct articles each month."""
    arts = articles(read_table(spark, root, "news")).where(
        F.col("epoch").isNotNull() & F.col("source").isNotNull()
    )
    counts = arts.groupBy(
        padded_month(utc_date(epoch_timestamp(F.col("epoch")))).alias("month"), "source"
    ).agg(F.count(F.lit(1)).alias("articles"))
    ranked = top_k_per_group(counts, "month", [F.col("articles").desc(), F.col("source").asc()], k)
    return ranked.select("month", F.col("rank").cast("int"), "source", "articles")


def news_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily news volume next to daily social mentions per ticker."""
    news = news_daily_counts(spark, root)
    sent = read_table(spark, root, "social_sentiments")
    mentions = (
        sent.select(F.col("company").alias("ticker"), leading_day(F.col("atTime")).alias("day"), "mention")
        .where(F.col("ticker").isNotNull() & F.col("day").isNotNull())
        .groupBy("ticker", "day")
        .agg(F.sum("mention").cast("long").alias("mention"))
    )
    return news.join(mentions, ["ticker", "day"], "full_outer").select(
        "ticker", "day", F.coalesce("articles", F.lit(0)).cast("long").alias("articles"), "mention"
    )



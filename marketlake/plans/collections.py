"""Jobs over all raw collections at once: selection, preview, other storage formats, cleaning."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.dates import day_between, epoch_timestamp, leading_day, utc_date
from marketlake.plans.news import article_rows
from marketlake.sources.sinks import lake_root, read_back, write_table
from marketlake.sources.tables import RAW_TABLES, read_table

#: Column with the ticker, column with the day as text, and whether a separator must follow the day.
SELECTORS = {
    "quotes": ("ticker", "date", False),
    "social_sentiments": ("company", "atTime", True),
    "recommendations": ("symbol", "period", False),
}
#: Times keep their microseconds; nulls are written, so that a null struct and one of nulls differ.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"

# Reference SQL for everything loaded for three tickers in one quarter (DuckDB dialect).
SELECT_FEED_RECORDS_SQL = """
WITH r AS (
  SELECT 'quotes' AS table_name, _id, ticker, TRY_CAST(substr(date, 1, 10) AS DATE) AS day FROM quotes
  UNION ALL SELECT 'recommendations', _id, symbol, TRY_CAST(substr(period, 1, 10) AS DATE) FROM recommendations
  UNION ALL SELECT 'social_sentiments', _id, company, TRY_CAST(substr(atTime, 1, 10) AS DATE) FROM social_sentiments
    WHERE regexp_matches(atTime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
  UNION ALL SELECT 'news', _id, request_ticker,
    CASE WHEN json_type(doc, '$.datetime') IN ('BIGINT', 'UBIGINT') THEN CAST(to_timestamp(CAST(doc->'$.datetime' AS BIGINT)) AS DATE) END FROM news
  UNION ALL SELECT 'profiles', _id, request_ticker, NULL FROM profiles
)
SELECT * FROM r WHERE ticker IN ('KXRA', 'BLMQ', 'TOVR')
  AND (table_name = 'profiles' OR day BETWEEN DATE '2024-10-01' AND DATE '2024-12-31')
"""


def select_feed_records(
    spark: SparkSession,
    root: str,
    tickers: tuple[str, ...] = ("KXRA", "BLMQ", "TOVR"),
    date_from: str = "2024-10-01",
    date_to: str = "2024-12-31",
    tables: tuple[str, ...] = RAW_TABLES,
) -> DataFrame:
    """All rows of ``tables`` for some tickers and days, both ends included; profiles have no day."""
    first, last = dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)

    def chosen(name: str) -> DataFrame:
        rows = read_table(spark, root, name)
        if name in SELECTORS:
            ticker, text, separator = SELECTORS[name]
            rows = rows.where(F.col(ticker).isin(*tickers) & day_between(text, first, last, separator))
            day = leading_day(text, separator)
        else:
            ticker, day = "request_ticker", F.lit(None).cast("date")
            rows = rows.where(F.col(ticker).isin(*tickers))
            if name == "news":
                day = utc_date(epoch_timestamp(F.col("epoch")))
                rows = article_rows(rows).where(day.between(F.lit(first), F.lit(last)))
        return rows.select(F.lit(name).alias("table_name"), "_id", F.col(ticker).alias("ticker"), day.alias("day"))

    return reduce(DataFrame.unionByName, map(chosen, tables))


def preview_collections(spark: SparkSession, root: str, tables: tuple[str, ...] = RAW_TABLES, n: int = 20) -> DataFrame:
    """The first ``n`` documents of each of ``tables`` by id, whole rows as JSON objects."""

    def top(name: str) -> DataFrame:
        rows = read_table(spark, root, name).orderBy("_id").limit(n)
        return rows.select(F.lit(name).alias("table_name"), "_id", F.to_json(F.struct("*")).alias("document"))

    order = Window.partitionBy("table_name").orderBy("_id", "document")
    shown = reduce(DataFrame.unionByName, map(top, tables))
    return shown.select("table_name", F.row_number().over(order).alias("position"), "_id", "document")


def store_as(rows: DataFrame, path: str, storage: str) -> DataFrame:
    """Writes ``rows`` in the format named ``storage``, replacing ``path``; the copy as read back."""
    options = JSON_OPTIONS if storage == "json" else {}
    packed = {"compression": "gzip"} if storage == "json" else {}  # text is several times as large as the other formats
    rows.write.format(storage).options(**options, **packed).mode("overwrite").save(path)
    return rows.sparkSession.read.format(storage).options(**options).schema(rows.schema).load(path)


def _null_flags(schema: StructType, path: str = "") -> list[Column]:
    """Whether each column and each field within it is null."""
    flags = []
    for field in schema:
        flags.append(F.col(f"{path}`{field.name}`").isNull())
        if isinstance(field.dataType, StructType):
            flags += _null_flags(field.dataType, f"{path}`{field.name}`.")
    return flags


def row_digests(rows: DataFrame) -> DataFrame:
    """Each row's ``_id``, ``loaded_at`` and 64 bits that stand for all its values.

    Rows are compared with those of their id alone, so 64 bits are enough to tell a changed one.
    Hashes pass over nulls, so the places of nulls are hashed too."""
    return rows.select("_id", "loaded_at", F.xxhash64(*rows.columns, *_null_flags(rows.schema)).alias("digest"))


def convert_storage_format(spark: SparkSession, root: str, formats: tuple[str, ...] = ("json", "orc"), tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Copies each raw table into each format and counts the rows that differ in the copy."""
    reports = []
    for name in tables:
        original = read_table(spark, root, name)
        for storage in formats:
            copy = store_as(original, f"{lake_root(spark, root)}/formats/{storage}/{name}", storage)
            # Equal rows of both sides meet in one group and cancel out.
            sides = [row_digests(rows).withColumn("side", F.lit(side)) for side, rows in enumerate((original, copy))]
            both = sides[0].unionByName(sides[1])
            groups = both.groupBy("_id", "loaded_at", "digest").agg(F.sum("side").alias("copies"), F.count(F.lit(1)).alias("both"))
            copied = F.col("copies") > 0
            reports.append(
                groups.agg(
                    F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
                    F.count_distinct(F.when(copied, F.col("_id"))).alias("ids"),
                    F.min(F.when(copied, F.col("loaded_at"))).alias("first_loaded_at"),
                    F.max(F.when(copied, F.col("loaded_at"))).alias("last_loaded_at"),
                    F.coalesce(F.sum(F.abs(F.col("both") - 2 * F.col("copies"))), F.lit(0)).alias("changed"),
                ).select(F.lit(name).alias("table_name"), F.lit(storage).alias("format"), "*")
            )
    return reduce(DataFrame.unionByName, reports)


def observed_time(text: Column) -> Column:
    """The instant of a date, alone or with a time and an offset; UTC where none is given."""
    whole = F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z"))).otherwise(
        F.when(text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), text).otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(_TIME), whole.try_cast("timestamp"))


def clean_social_sentiments(spark: SparkSession, root: str) -> DataFrame:
    """One row per observation: company text repaired, reloads merged, bad documents set aside.

    Writes the cleaned table and, with a reason each, the documents it leaves out."""
    counts, scores = ("mention", "positiveMention", "negativeMention"), ("positiveScore", "negativeScore", "score")
    rows = read_table(spark, root, "social_sentiments")
    company, seen = F.upper(F.trim("company")), observed_time(F.col("atTime"))
    reason = (
        F.when(F.coalesce(company, F.lit("")) == "", "no_company")
        .when(seen.isNull(), "bad_time")
        .when(F.coalesce(F.least(*counts), F.lit(0)) < 0, "negative_count")
    )
    lake = lake_root(spark, root)
    write_table(rows.withColumn("reason", reason).where(F.col("reason").isNotNull()), f"{lake}/sentiments_set_aside", replace="table")
    good = rows.where(reason.isNull()).select(company.alias("company"), seen.alias("observed_at"), "media", "_id", *counts, *scores, "loaded_at")
    clean = good.groupBy("company", "observed_at", "media").agg(
        F.max(F.struct("loaded_at", "_id", *counts, *scores)).alias("latest"), F.count_distinct("_id").alias("loads")
    )
    clean = clean.select("company", "observed_at", "media", *(f"latest.{c}" for c in ("_id", *counts, *scores)), "loads")
    write_table(clean, f"{lake}/sentiments_clean", replace="table")
    return read_back(spark, f"{lake}/sentiments_clean", clean.schema)

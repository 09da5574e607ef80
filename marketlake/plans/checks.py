"""Data-quality checks on loaded sentiment documents and price bars.

Each check flags rows, one output row per broken rule, and splits the table
into a quarantined part and a clean part with a single partitioned write, so
downstream jobs can read only the clean partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import leading_day
from marketlake.operators.checks import explode_reasons, with_reasons
from marketlake.sources.sinks import lake_root, read_back, write_table
from marketlake.sources.tables import SCHEMAS, read_table


# Reference SQL for the sentiment validity rules.
SENTIMENT_QUALITY_CHECK_SQL = """
WITH s AS (
  SELECT *, CASE WHEN regexp_matches(atTime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
                 THEN TRY_CAST(substr(atTime, 1, 10) AS DATE) END AS day
  FROM social_sentiments
)
SELECT _id, 'bad_time' AS reason FROM s WHERE day IS NULL
UNION ALL SELECT _id, 'no_company' FROM s WHERE company IS NULL
UNION ALL SELECT _id, 'bad_company_text' FROM s WHERE company <> upper(trim(company, ' '))
UNION ALL SELECT _id, 'negative_mention' FROM s
  WHERE mention < 0 OR positiveMention < 0 OR negativeMention < 0
UNION ALL SELECT _id, 'mention_split' FROM s WHERE positiveMention + negativeMention > mention
UNION ALL SELECT _id, 'score_range' FROM s
  WHERE positiveScore < 0 OR positiveScore > 1 OR negativeScore < -1 OR negativeScore > 0
     OR score < -1 OR score > 1
"""

# Reference SQL for the price-bar sanity rules.
QUOTE_SANITY_CHECK_SQL = """
WITH q AS (
  SELECT _id, ticker, date, data, data.open AS o, data.high AS h, data.low AS l, data.close AS c,
         data.volume AS v,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day
  FROM quotes
)
SELECT _id, 'no_ticker' AS reason FROM q WHERE ticker IS NULL
UNION ALL SELECT _id, 'bad_date' FROM q WHERE day IS NULL
UNION ALL SELECT _id, 'no_data' FROM q WHERE data IS NULL
UNION ALL SELECT _id, 'missing_price' FROM q
  WHERE data IS NOT NULL AND (o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL)
UNION ALL SELECT _id, 'bar_range' FROM q
  WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
    AND (h < l OR h < greatest(o, c) OR l > least(o, c))
UNION ALL SELECT _id, 'bad_volume' FROM q WHERE data IS NOT NULL AND (v IS NULL OR v < 0)
UNION ALL SELECT _id, 'non_positive_price' FROM q WHERE o <= 0 OR h <= 0 OR l <= 0 OR c <= 0
"""


def _outside(x: Column, lo: float, hi: float) -> Column:
    return (x < lo) | (x > hi)


def sentiment_rules() -> dict[str, Column]:
    c = F.col
    return {
        "bad_time": c("atTime").isNull() | leading_day(c("atTime")).isNull(),
        "no_company": c("company").isNull(),
        "bad_company_text": c("company") != F.upper(F.trim(c("company"))),
        "negative_mention": (c("mention") < 0) | (c("positiveMention") < 0) | (c("negativeMention") < 0),
        "mention_split": (c("positiveMention").cast("long") + c("negativeMention")) > c("mention"),
        "score_range": _outside(c("positiveScore"), 0, 1)
        | _outside(c("negativeScore"), -1, 0)
        | _outside(c("score"), -1, 1),
    }


def quote_rules() -> dict[str, Column]:
    c = F.col
    prices = [c(f"data.{p}") for p in ("open", "high", "low", "close")]
    op, hi, lo, cl = prices
    present = c("data").isNotNull()
    all_prices = op.isNotNull() & hi.isNotNull() & lo.isNotNull() & cl.isNotNull()
    return {
        "no_ticker": c("ticker").isNull(),
        "bad_date": c("date").isNull() | leading_day(c("date"), separator_required=False).isNull(),
        "no_data": ~present,
        "missing_price": present & ~all_prices,
        "bar_range": all_prices
        & ((hi < lo) | (hi < F.greatest(op, cl)) | (lo > F.least(op, cl))),
        "bad_volume": present & (c("data.volume").isNull() | (c("data.volume") < 0)),
        "non_positive_price": (op <= 0) | (hi <= 0) | (lo <= 0) | (cl <= 0),
    }


def _quarantine(spark: SparkSession, root: str, table: str, rules: dict[str, Column]) -> DataFrame:
    """Split ``table`` into quarantined and clean partitions; return ``(_id, reason)`` rows."""
    checked = with_reasons(read_table(spark, root, table), rules)
    checked = checked.withColumn("quarantined", F.size("reasons") > 0)
    path = f"{lake_root(spark, root)}/checked/{table}"
    write_table(checked, path, ["quarantined"], replace="table")
    schema = f"{SCHEMAS[table]}, reasons ARRAY<STRING>, quarantined BOOLEAN"
    flagged = read_back(spark, path, schema).where(F.col("quarantined"))
    return explode_reasons(flagged, "_id")


def sentiment_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment documents that break validity rules, one row per copy and broken rule."""
    return _quarantine(spark, root, "social_sentiments", sentiment_rules())


def quote_sanity_check(spark: SparkSession, root: str) -> DataFrame:
    """Price bars that cannot be right, one row per broken rule."""
    return _quarantine(spark, root, "quotes", quote_rules())

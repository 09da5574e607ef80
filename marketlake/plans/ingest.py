"""Loading landed feed responses into raw tables, and reports about the responses.

A load reads ``feed_responses`` with a declared schema, classifies each
response once, and writes two tables from that single parse: the typed records
of the feed (with the whole JSON document kept in a VARIANT column) and the
rejects with their reason. Records are partitioned by run (and month, where the
feed has a time field), so re-running a run replaces its own output and nothing
else.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import leading_day, month_key, utc_date
from marketlake.functions.json import json_int, json_string
from marketlake.operators import records as fields
from marketlake.operators.responses import (
    FEEDS,
    OBJECT_FEEDS,
    array_elements,
    classify,
    dealt,
    outcome_counts,
    record_id,
    rejects,
    stage,
)
from marketlake.operators.responses import records as record_rows
from marketlake.sources.sinks import lake_root, of_runs, read_back, write_runs, write_table
from marketlake.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    name: str
    table: str
    fields: Callable[[Column], list[Column]]
    columns: tuple[str, ...]
    time_field: str | None
    separator_required: bool = False


FEED_SPECS: dict[str, Feed] = {
    "social-sentiment": Feed(
        "social-sentiment",
        "social_sentiments",
        fields.sentiment_fields,
        ("atTime", "company", "media", "mention", "positiveMention", "negativeMention",
         "positiveScore", "negativeScore", "score"),
        "atTime",
        True,
    ),
    "quotes": Feed("quotes", "quotes", fields.quote_fields, ("date", "ticker", "data"), "date"),
    "recommendation": Feed(
        "recommendation",
        "recommendations",
        fields.recommendation_fields,
        ("period", "symbol", "strongBuy", "buy", "hold", "sell", "strongSell"),
        "period",
    ),
    "news": Feed(
        "news",
        "news",
        fields.news_fields,
        ("article_id", "published_at", "headline", "source", "url"),
        None,
    ),
    "profile": Feed(
        "profile",
        "profiles",
        fields.profile_fields,
        ("ticker", "name", "exchange", "industry", "market_cap"),
        None,
    ),
}

RESPONSE_KEYS = ("response_id", "pos", "run_id", "request_ticker")

REJECT_COLUMNS = ("response_id", "pos", "feed", "request_ticker", "run_id", "reason")
REJECTS_SCHEMA = "response_id BIGINT, pos INT, feed STRING, request_ticker STRING, run_id STRING, reason STRING"

# Reference SQL for the rejected responses and elements (DuckDB dialect).
REJECTED_RECORDS_SQL = """
WITH r AS (
  SELECT *, json_valid(body) AS ok,
    CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS top
  FROM feed_responses
), resp AS (
  SELECT *, CASE
      WHEN status <> 200 THEN 'http_error'
      WHEN NOT ok THEN 'invalid_json'
      WHEN feed = 'profile' AND top <> 'OBJECT' THEN 'unexpected_shape'
      WHEN feed <> 'profile' AND top <> 'ARRAY' THEN 'unexpected_shape' END AS reason
  FROM r
), elems AS (
  SELECT response_id, feed, request_ticker, run_id,
         unnest(range(json_array_length(body::JSON)::BIGINT)) AS pos
  FROM resp WHERE reason IS NULL AND top = 'ARRAY'
)
SELECT response_id, CAST(NULL AS INTEGER) AS pos, feed, request_ticker, run_id, reason
FROM resp WHERE reason IS NOT NULL
UNION ALL
SELECT e.response_id, CAST(e.pos AS INTEGER), e.feed, e.request_ticker, e.run_id, 'not_an_object'
FROM elems e JOIN resp USING (response_id)
WHERE json_type(json_extract(resp.body, '$[' || e.pos || ']')) <> 'OBJECT'
"""


_CLASSIFIED_CTE = """
WITH r AS (
  SELECT *, json_valid(body) AS ok, CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS top
  FROM feed_responses
), c AS (
  SELECT *, CASE
      WHEN status <> 200 THEN 'http_error'
      WHEN NOT ok THEN 'invalid_json'
      WHEN feed = 'profile' AND top <> 'OBJECT' THEN 'unexpected_shape'
      WHEN feed <> 'profile' AND top <> 'ARRAY' THEN 'unexpected_shape' END AS reason
  FROM r
), e AS (
  SELECT response_id, feed, run_id, request_ticker, date_from, date_to, reason, pos,
         json_type(json_extract(body, '$[' || pos || ']')) = 'OBJECT' AS is_object
  FROM (SELECT *, unnest(range(json_array_length(body::JSON)::BIGINT)) AS pos
        FROM c WHERE status = 200 AND top = 'ARRAY')
)
"""

# Reference SQL for the unnested elements of status-200 array bodies.
EXPLODE_RESPONSES_SQL = _CLASSIFIED_CTE + """
SELECT response_id, CAST(pos AS INTEGER) AS pos, feed, is_object FROM e
"""

# Reference SQL for loadable records (identity values are compared separately).
LOADABLE_RECORDS_SQL = _CLASSIFIED_CTE + """
SELECT response_id, CAST(pos AS INTEGER) AS pos FROM e WHERE reason IS NULL AND is_object
UNION ALL SELECT response_id, 0 FROM c WHERE reason IS NULL AND top = 'OBJECT'
"""

# Reference SQL for the records an incremental load ends with (one batch load of all responses).
INCREMENTAL_INGEST_SQL = _CLASSIFIED_CTE + """
SELECT response_id, CAST(pos AS INTEGER) AS pos, feed, run_id, request_ticker FROM e
WHERE reason IS NULL AND is_object
UNION ALL SELECT response_id, 0, feed, run_id, request_ticker FROM c WHERE reason IS NULL AND top = 'OBJECT'
"""

# Reference SQL for the per-run, per-feed load counts.
LOAD_COUNTS_REPORT_SQL = _CLASSIFIED_CTE + """
, per AS (
  SELECT c.response_id,
    CASE WHEN c.reason IS NULL AND c.top = 'OBJECT' THEN 1
         ELSE coalesce((SELECT count(*) FROM e WHERE e.response_id = c.response_id AND e.reason IS NULL AND e.is_object), 0) END AS recs,
    coalesce((SELECT count(*) FROM e WHERE e.response_id = c.response_id AND e.reason IS NULL AND NOT e.is_object), 0) AS bad
  FROM c
)
SELECT run_id, feed, count(*) AS responses, CAST(sum(recs) AS BIGINT) AS records,
  count(*) FILTER (WHERE reason = 'http_error') AS http_error,
  count(*) FILTER (WHERE reason = 'invalid_json') AS invalid_json,
  count(*) FILTER (WHERE reason = 'unexpected_shape') AS unexpected_shape,
  CAST(sum(bad) AS BIGINT) AS not_an_object
FROM c JOIN per USING (response_id) GROUP BY run_id, feed
"""

# Reference SQL for retry outcomes per run and feed.
RETRY_OUTCOMES_REPORT_SQL = """
WITH r AS (
  SELECT run_id, feed, count(*) AS attempts,
    arg_max(status, (fetched_at, response_id)) AS final_status,
    count(*) FILTER (WHERE status <> 200) AS failures
  FROM feed_responses GROUP BY run_id, feed, request_ticker, date_from, date_to
)
SELECT run_id, feed, count(*) AS requests,
  count(*) FILTER (WHERE attempts > 1) AS retried,
  count(*) FILTER (WHERE final_status <> 200) AS failed,
  count(*) FILTER (WHERE final_status = 200 AND failures > 0) AS recovered
FROM r GROUP BY run_id, feed
"""

# Reference SQL for the last attempt of each request.
LATEST_RESPONSE_PER_REQUEST_SQL = """
SELECT response_id, run_id, feed, request_ticker, status, fetched_at, attempts FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY run_id, feed, request_ticker, date_from, date_to) AS attempts
  FROM feed_responses
  WINDOW w AS (PARTITION BY run_id, feed, request_ticker, date_from, date_to ORDER BY fetched_at DESC, response_id DESC))
WHERE rn = 1
"""

# Reference SQL for the fetch requests of one run (2024-12-01 to 2024-12-31).
FEED_FANOUT_SQL = """
SELECT symbol, feed, CASE WHEN feed <> 'profile' THEN '2024-12-01' END AS date_from,
  CASE WHEN feed <> 'profile' THEN '2024-12-31' END AS date_to
FROM (SELECT DISTINCT symbol, unnest(feeds) AS feed FROM watchlist WHERE removed_at IS NULL)
WHERE feed IN ('quotes', 'news', 'profile', 'recommendation', 'social-sentiment')
"""

_ELEMENTS = """
, el AS (
  SELECT e.response_id, CAST(e.pos AS INTEGER) AS pos, e.run_id, e.request_ticker,
         json_extract(c.body, '$[' || e.pos || ']') AS j
  FROM e JOIN c USING (response_id) WHERE e.reason IS NULL AND e.is_object AND e.feed = '{feed}'
)
"""


def _typed(kind: str, key: str, source: str = "j") -> str:
    """DuckDB expression reading ``key`` of JSON ``source`` only when its JSON type matches."""
    t = f"json_type({source}, '$.{key}')"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({source}, '$.{key}') END"
    if kind == "int":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({source}, '$.{key}') AS INTEGER) END"
    if kind == "bigint":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({source}, '$.{key}') AS BIGINT) END"
    if kind == "double":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract({source}, '$.{key}') AS DOUBLE) END"
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract({source}, '$.{key}') AS BOOLEAN) END"
    raise ValueError(kind)


# Reference SQL for the typed sentiment records.
INGEST_SOCIAL_SENTIMENT_SQL = _CLASSIFIED_CTE + _ELEMENTS.format(feed="social-sentiment") + f"""
SELECT response_id, pos, run_id, request_ticker,
  {_typed("string", "atTime")} AS atTime, {_typed("string", "company")} AS company,
  {_typed("string", "media")} AS media, {_typed("int", "mention")} AS mention,
  {_typed("int", "positiveMention")} AS positiveMention, {_typed("int", "negativeMention")} AS negativeMention,
  {_typed("double", "positiveScore")} AS positiveScore, {_typed("double", "negativeScore")} AS negativeScore,
  {_typed("double", "score")} AS score
FROM el
"""

# Reference SQL for the typed price bars, with the nested bar kept as a struct.
INGEST_QUOTES_SQL = _CLASSIFIED_CTE + _ELEMENTS.format(feed="quotes") + f"""
SELECT response_id, pos, run_id, request_ticker,
  {_typed("string", "date")} AS date, {_typed("string", "ticker")} AS ticker,
  CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN struct_pack(
    open := {_typed("double", "open", "j->'data'")}, high := {_typed("double", "high", "j->'data'")},
    low := {_typed("double", "low", "j->'data'")}, close := {_typed("double", "close", "j->'data'")},
    volume := {_typed("bigint", "volume", "j->'data'")},
    is_extended_hours := {_typed("boolean", "is_extended_hours", "j->'data'")}) END AS data
FROM el
"""

# Reference SQL for the typed analyst counts.
INGEST_RECOMMENDATIONS_SQL = _CLASSIFIED_CTE + _ELEMENTS.format(feed="recommendation") + f"""
SELECT response_id, pos, run_id, request_ticker,
  {_typed("string", "period")} AS period, {_typed("string", "symbol")} AS symbol,
  {_typed("int", "strongBuy")} AS strongBuy, {_typed("int", "buy")} AS buy, {_typed("int", "hold")} AS hold,
  {_typed("int", "sell")} AS sell, {_typed("int", "strongSell")} AS strongSell
FROM el
"""

# Reference SQL for the news article records.
INGEST_NEWS_SQL = _CLASSIFIED_CTE + _ELEMENTS.format(feed="news") + f"""
SELECT response_id, pos, run_id, request_ticker, {_typed("bigint", "id")} AS article_id,
  to_timestamp({_typed("bigint", "datetime")}) AS published_at,
  {_typed("string", "headline")} AS headline, {_typed("string", "source")} AS source,
  {_typed("string", "url")} AS url
FROM el
"""

# Reference SQL for the profile snapshots.
INGEST_PROFILES_SQL = _CLASSIFIED_CTE + f"""
SELECT response_id, run_id, request_ticker,
  {_typed("string", "ticker", "body")} AS ticker, {_typed("string", "name", "body")} AS name,
  {_typed("string", "exchange", "body")} AS exchange, {_typed("string", "industry", "body")} AS industry,
  {_typed("double", "marketCapitalization", "body")} AS market_cap
FROM c WHERE reason IS NULL AND feed = 'profile'
"""

# Reference SQL for the records of 2022 and 2023 of every watchlist symbol and the feeds it lists.
LOAD_REQUESTED_RANGE_SQL = _CLASSIFIED_CTE + f"""
, w AS (SELECT DISTINCT symbol, unnest(feeds) AS feed FROM watchlist),
el AS (
  SELECT e.response_id, CAST(e.pos AS INTEGER) AS pos, e.feed, e.request_ticker, json_extract(c.body, '$[' || e.pos || ']') AS j
  FROM e JOIN c USING (response_id) WHERE e.reason IS NULL AND e.is_object
), t AS (
  SELECT *, CASE feed WHEN 'quotes' THEN {_typed("string", "date")} WHEN 'recommendation' THEN {_typed("string", "period")}
    WHEN 'social-sentiment' THEN {_typed("string", "atTime")} END AS text,
    CASE feed WHEN 'news' THEN {_typed("bigint", "datetime")} END AS seconds
  FROM el
), d AS (
  SELECT response_id, pos, feed, request_ticker, CASE
    WHEN feed = 'news' THEN CAST(to_timestamp(seconds) AS DATE)
    WHEN regexp_matches(text, CASE feed WHEN 'social-sentiment' THEN '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]|$)'
                                        ELSE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' END) THEN TRY_CAST(substr(text, 1, 10) AS DATE) END AS day
  FROM t
)
SELECT d.* FROM d SEMI JOIN w ON d.request_ticker = w.symbol AND d.feed = w.feed
WHERE day BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
UNION ALL
SELECT response_id, 0, c.feed, request_ticker, NULL FROM c SEMI JOIN w ON c.request_ticker = w.symbol AND c.feed = w.feed
WHERE reason IS NULL AND top = 'OBJECT'
"""

# Reference SQL for the bag of loaded and newly landed sentiment documents.
UNION_LOADS_SQL = _CLASSIFIED_CTE + """
SELECT 'table' AS origin, _id AS ref, company, atTime, mention FROM social_sentiments
UNION ALL
SELECT 'response', response_id || ':' || pos,
  CASE WHEN json_type(el, '$.company') = 'VARCHAR' THEN json_extract_string(el, '$.company') END,
  CASE WHEN json_type(el, '$.atTime') = 'VARCHAR' THEN json_extract_string(el, '$.atTime') END,
  CASE WHEN json_type(el, '$.mention') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$.mention') AS INTEGER) END
FROM (SELECT e.*, json_extract(c.body, '$[' || e.pos || ']') AS el FROM e JOIN c USING (response_id)
      WHERE e.reason IS NULL AND e.is_object AND e.feed = 'social-sentiment')
"""


def responses(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    df = read_table(spark, root, "feed_responses")
    if feed is not None:
        df = df.where(F.col("feed") == feed)
    return df


def typed_records(staged: DataFrame, feed: Feed) -> DataFrame:
    """Typed columns of a feed's records, plus the stored document and partition keys."""
    recs = record_rows(staged).where(F.col("feed") == feed.name)
    doc = F.col("doc")
    cols = [
        "response_id",
        "pos",
        "run_id",
        "request_ticker",
        *feed.fields(doc),
        record_id().alias("record_id"),
        "feed",
        "date_from",
        "date_to",
        "fetched_at",
        doc.alias("doc"),
    ]
    if "batch_id" in staged.columns:
        cols.append("batch_id")
    out = recs.select(*cols)
    if feed.time_field:
        day = leading_day(F.col(feed.time_field), feed.separator_required)
        out = out.withColumn("month_key", month_key(day))
    return out


def record_day(feed: Feed) -> Column:
    """The calendar day of a typed record of ``feed``; null for profiles, which have none."""
    if feed.time_field:
        return leading_day(F.col(feed.time_field), feed.separator_required)
    return utc_date(F.col("published_at")) if feed.name == "news" else F.lit(None).cast("date")


def _partitions(feed: Feed) -> list[str]:
    return ["run_id", "month_key"] if feed.time_field else ["run_id"]


def run_ids(landed: DataFrame) -> list[str | None]:
    """The runs that landed the responses; a load has few of them."""
    return [r.run_id for r in landed.select("run_id").distinct().collect()]


@dataclass
class LoadResult:
    tables: dict[str, int]
    rejected: int


def load_responses(
    spark: SparkSession,
    landed: DataFrame,
    lake: str,
    feeds: tuple[str, ...] = FEEDS,
    batch_id: int | None = None,
    days: tuple[dt.date, dt.date] | None = None,
    runs: list[str | None] | None = None,
) -> LoadResult:
    """Load landed responses of ``feeds`` into their raw tables under ``lake``.

    They replace what their runs, or those in ``runs``, loaded of these feeds before. A run that
    is named and has no response is left without records. With ``days``, only records from the first to the last of them are loaded, and all profiles.

    The responses are parsed once; the staged outcomes are kept (memory, then
    disk) while the record tables and the rejects are written from them, and a
    lost block is recomputed from the landed responses. With ``batch_id`` the
    output is also partitioned by batch, so replaying a batch replaces exactly
    what it wrote before.
    """
    staged = stage(classify(dealt(landed.where(F.col("feed").isin(*feeds)))))
    lead: list[str] = []
    if batch_id is not None:
        staged = staged.withColumn("batch_id", F.lit(batch_id).cast("long"))
        lead = ["batch_id"]
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)

    def chosen(feed: Feed) -> DataFrame:
        rows = typed_records(staged, feed)
        return rows if days is None or feed.name in OBJECT_FEEDS else rows.where(record_day(feed).between(*map(F.lit, days)))

    writes = {
        FEED_SPECS[name].table: (
            chosen(FEED_SPECS[name]),
            f"{lake}/{FEED_SPECS[name].table}",
            lead + _partitions(FEED_SPECS[name]),
        )
        for name in feeds
    }
    writes["_rejects"] = (
        rejects(staged).select(*REJECT_COLUMNS, *lead),
        f"{lake}/rejects",
        lead + ["feed", "run_id"],
    )
    if runs is None and batch_id is None:
        runs = run_ids(landed.where(F.col("feed").isin(*feeds)))
    try:
        most_rows = staged.count()  # parse once, before the writes share the persisted result
        # The tables are independent Spark jobs over one persisted parse; submitting
        # them from several threads lets small loads share the executors' slots.
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            futures = {
                key: pool.submit(write_table, *args, most_rows=most_rows)
                if batch_id is not None
                else pool.submit(write_runs, *args, runs, feeds, most_rows)
                for key, args in writes.items()
            }
            counts = {key: f.result() for key, f in futures.items()}
    finally:
        staged.unpersist()
    rejected = counts.pop("_rejects")
    written = counts
    for table, n in written.items():
        log.info("loaded %d records into %s", n, table)
    log.info("set aside %d rejects", rejected)
    return LoadResult(written, rejected)


def record_schema(spark: SparkSession, feed: Feed, batched: bool = False):
    """Schema of a feed's stored records, planned from an empty input (no job runs)."""
    empty = spark.createDataFrame([], SCHEMAS["feed_responses"])
    staged = stage(classify(empty))
    if batched:
        staged = staged.withColumn("batch_id", F.lit(0).cast("long"))
    return typed_records(staged, feed).schema


def loaded_records(spark: SparkSession, lake: str, feed: Feed, batched: bool = False) -> DataFrame:
    """The stored records of ``feed`` under ``lake`` (empty when nothing was loaded yet)."""
    schema = record_schema(spark, feed, batched)
    return read_back(spark, f"{lake}/{feed.table}", schema)


def _ingest(spark: SparkSession, root: str, feed_name: str) -> DataFrame:
    feed = FEED_SPECS[feed_name]
    lake = lake_root(spark, root)
    landed = responses(spark, root, feed_name)
    runs = run_ids(landed)
    load_responses(spark, landed, lake, (feed_name,), runs=runs)
    keys = [k for k in RESPONSE_KEYS if k != "pos" or feed_name not in OBJECT_FEEDS]
    return of_runs(loaded_records(spark, lake, feed), runs).select(*keys, *feed.columns)


def ingest_social_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Load landed social-sentiment responses into typed records; rejects set aside."""
    return _ingest(spark, root, "social-sentiment")


def ingest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Load landed quote responses into daily bars, keeping the nested ``data`` struct."""
    return _ingest(spark, root, "quotes")


def ingest_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Load landed recommendation responses into typed analyst counts."""
    return _ingest(spark, root, "recommendation")


def ingest_news(spark: SparkSession, root: str) -> DataFrame:
    """Load landed news responses, one open document per article element."""
    return _ingest(spark, root, "news")


def ingest_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Append one profile snapshot per successful profile response."""
    return _ingest(spark, root, "profile")


def rejected_records(spark: SparkSession, root: str) -> DataFrame:
    """Every response or array element that cannot be loaded, with its reason; stored as a table."""
    path, landed = f"{lake_root(spark, root)}/rejects", responses(spark, root)
    runs = run_ids(landed)
    write_runs(rejects(stage(classify(dealt(landed)))).select(*REJECT_COLUMNS), path, ["feed", "run_id"], runs, FEEDS)
    return of_runs(read_back(spark, path, REJECTS_SCHEMA), runs).select(*REJECT_COLUMNS)


def explode_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every status-200 array body, any feed, with ``is_object``."""
    elements = array_elements(classify(dealt(responses(spark, root))), accepted_only=False)
    return elements.select("response_id", "pos", "feed", "is_object")


def record_identity(spark: SparkSession, root: str) -> DataFrame:
    """A stable id per loadable record, shared by retries of a request within a run."""
    staged = stage(classify(dealt(responses(spark, root))))
    return record_rows(staged).select("response_id", "pos", record_id().alias("record_id"))


def load_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run and feed: responses, records and rejects by reason."""
    counted = outcome_counts(classify(dealt(responses(spark, root))))

    def n(reason: str) -> Column:
        return F.sum(F.when(F.col("reason") == reason, 1).otherwise(0)).cast("long").alias(reason)

    return counted.groupBy("run_id", "feed").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("n_records").cast("long").alias("records"),
        n("http_error"),
        n("invalid_json"),
        n("unexpected_shape"),
        F.sum("n_not_objects").cast("long").alias("not_an_object"),
    )


def latest_response_per_request(spark: SparkSession, root: str) -> DataFrame:
    """The last attempt of each request within a run, with the number of attempts.

    The latest attempt is the maximum of (fetched_at, response_id) per request,
    found by a partial-then-final aggregate with no sort.
    """
    df = responses(spark, root)
    keys = ["run_id", "feed", "request_ticker", "date_from", "date_to"]
    latest = F.max(F.struct("fetched_at", "response_id", "status")).alias("latest")
    return df.groupBy(*keys).agg(latest, F.count(F.lit(1)).alias("attempts")).select(
        F.col("latest.response_id").alias("response_id"),
        "run_id",
        "feed",
        "request_ticker",
        F.col("latest.status").alias("status"),
        F.col("latest.fetched_at").alias("fetched_at"),
        "attempts",
    )


def retry_outcomes_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run and feed: requests, those retried, those whose last attempt still failed,
    and those that recovered after a failed attempt; a watch on upstream failures."""
    df = responses(spark, root)
    keys = ["run_id", "feed", "request_ticker", "date_from", "date_to"]
    per_request = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "response_id", "status")).alias("last"),
        F.sum(F.when(F.col("status") != 200, 1).otherwise(0)).alias("failures"),
    )
    final_ok = F.col("last.status") == 200

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return per_request.groupBy("run_id", "feed").agg(
        F.count(F.lit(1)).alias("requests"),
        n(F.col("attempts") > 1).alias("retried"),
        n(~final_ok).alias("failed"),
        n(final_ok & (F.col("failures") > 0)).alias("recovered"),
    )


def feed_fanout(
    spark: SparkSession,
    root: str,
    date_from: str = "2024-12-01",
    date_to: str = "2024-12-31",
) -> DataFrame:
    """Fetch requests of one run: one per active watchlist ticker and listed feed."""
    if not date_from or not date_to:
        raise ValueError("dated feeds need both date_from and date_to")
    wl = read_table(spark, root, "watchlist").where(F.col("removed_at").isNull())
    feeds = F.filter(F.array_distinct("feeds"), lambda f: f.isin(*FEEDS))
    requests = wl.select("symbol", F.explode(feeds).alias("feed"))
    dated = F.col("feed") != "profile"
    return requests.select(
        "symbol",
        "feed",
        F.when(dated, F.lit(date_from)).alias("date_from"),
        F.when(dated, F.lit(date_to)).alias("date_to"),
    )


def union_loads(spark: SparkSession, root: str) -> DataFrame:
    """Loaded sentiment documents plus the records of newly landed sentiment responses, as one bag."""
    table = read_table(spark, root, "social_sentiments").select(
        F.lit("table").alias("origin"), F.col("_id").alias("ref"), "company", "atTime", "mention"
    )
    staged = stage(classify(dealt(responses(spark, root, "social-sentiment"))))
    doc = F.col("doc")
    landed = record_rows(staged).select(
        F.lit("response").alias("origin"),
        F.concat(F.col("response_id").cast("string"), F.lit(":"), F.col("pos").cast("string")).alias("ref"),
        json_string(doc, "company").alias("company"),
        json_string(doc, "atTime").alias("atTime"),
        json_int(doc, "mention").alias("mention"),
    )
    return table.unionByName(landed)


def load_requested_range(
    spark: SparkSession,
    root: str,
    date_from: str | None = "2022-01-01",
    date_to: str | None = "2023-12-31",
    tickers: tuple[str, ...] | None = None,
    feeds: tuple[str, ...] = FEEDS,
    run_id: str = "requested",
) -> DataFrame:
    """Load a period again: the records of its days for ``tickers``, every watchlist symbol by default.

    Each symbol is loaded for the ``feeds`` that it lists; profiles have no day and load whole.
    A failed response is set aside with its reason and stops no other. The records go to raw
    tables of their own under ``run_id``, so that part of a load never replaces the whole; the
    same ``run_id`` replaces its earlier output.
    """
    if not (date_from and date_to) and not set(feeds) <= set(OBJECT_FEEDS):
        raise ValueError("dated feeds need both date_from and date_to")
    days = (dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)) if date_from and date_to else None
    watched = read_table(spark, root, "watchlist")
    if tickers is not None:
        watched = watched.where(F.col("symbol").isin(*tickers))
    requests = watched.select(F.col("symbol").alias("request_ticker"), F.explode("feeds").alias("feed"))
    landed = responses(spark, root).join(requests, ["request_ticker", "feed"], "left_semi")
    landed = landed.where(F.col("feed").isin(*feeds)).withColumn("run_id", F.lit(run_id))
    lake = f"{lake_root(spark, root)}/requested"
    load_responses(spark, landed, lake, feeds, days=days, runs=[run_id])

    def loaded(feed: Feed) -> DataFrame:
        rows = loaded_records(spark, lake, feed).where(F.col("run_id") == run_id)
        return rows.select("response_id", "pos", "feed", "request_ticker", record_day(feed).alias("day"))

    return reduce(DataFrame.unionByName, (loaded(FEED_SPECS[name]) for name in feeds))


def fetch_and_load(
    spark: SparkSession,
    root: str,
    run_id: str,
    base_urls: dict[str, str],
    date_from: str,
    date_to: str,
    token: str | None = None,
) -> LoadResult:
    """One scheduled run: fan the watchlist out into requests, fetch and land them once,
    then load the landed responses into the raw tables."""
    from marketlake.sources.market_feed import land_responses

    lake = lake_root(spark, root)
    requests = feed_fanout(spark, root, date_from, date_to)
    landed = land_responses(spark, requests, lake, run_id, base_urls, token)
    return load_responses(spark, landed, lake, runs=[run_id])

"""Fetching the five feeds over HTTP, distributed over the request list.

The request list (one row per ticker and feed, see the fan-out job) is a
DataFrame, so the fetches run on executors in parallel through
``mapInPandas``; nothing passes through the driver. Each feed's URL is a
template under a configurable base, with the ticker and the two dates in the
path. Every request is a single GET with an ``Authorization`` header when a
token is given; the token never reaches a stored column.

Responses are landed unchanged, status and body included, so a later load can
classify them, and fetching happens exactly once per run: the landed table is
written before anything reads it. A base URL may also point at a local mirror
of the API (``file://``) in which each endpoint folder holds its answer as
``index.json``.
"""

from __future__ import annotations

import datetime as dt
import math
import http.client
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from marketlake.sources.sinks import read_back, write_table
from marketlake.sources.tables import SCHEMAS

# Endpoint path of each feed under its base URL (upstream API layout).
FEED_PATHS = {
    "quotes": "intraday/{ticker}/{date_from}/{date_to}/",
    "news": "news/{ticker}/{date_from}/{date_to}/",
    "profile": "profile/{ticker}/",
    "recommendation": "recommendation/{ticker}/{date_from}/{date_to}/",
    "social-sentiment": "social-sentiment/{ticker}/{date_from}/{date_to}/",
}

_FETCHED = (
    "run_id STRING, feed STRING, request_ticker STRING, date_from STRING, date_to STRING, "
    "status INT, fetched_at TIMESTAMP, body STRING"
)


def request_url(base_urls: dict[str, str], feed: str, ticker: str, date_from, date_to) -> str:
    if feed != "profile" and (not date_from or not date_to):
        raise ValueError(f"feed {feed} needs both dates")
    path = FEED_PATHS[feed].format(ticker=ticker, date_from=date_from, date_to=date_to)
    url = base_urls[feed].rstrip("/") + "/" + path
    if url.startswith("file:") and url.endswith("/"):
        url += "index.json"
    return url


def _get(url: str, token: str | None, timeout: float) -> tuple[int, str]:
    """Status and body of one request; status 0 if no whole answer came."""
    req = urllib.request.Request(url)
    if token:
        req.add_header("Authorization", token)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", errors="replace")
    except urllib.error.URLError as err:
        missing = isinstance(err.reason, FileNotFoundError) or "No such file" in str(err.reason)
        return (404 if missing else 0), ""
    except FileNotFoundError:
        return 404, ""
    except (OSError, http.client.HTTPException):  # timed out or cut off while the answer was read
        return 0, ""


def fetch_responses(
    requests: DataFrame,
    base_urls: dict[str, str],
    run_id: str,
    token: str | None = None,
    timeout: float = 30.0,
) -> DataFrame:
    """One response row per request (``symbol, feed, date_from, date_to``), fetched on executors."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                url = request_url(base_urls, r.feed, r.symbol, r.date_from, r.date_to)
                status, body = _get(url, token, timeout)
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out.append((run_id, r.feed, r.symbol, r.date_from, r.date_to, status, now, body))
            yield pd.DataFrame(
                out,
                columns=["run_id", "feed", "request_ticker", "date_from", "date_to", "status", "fetched_at", "body"],
            )

    spread = requests.repartition(requests.sparkSession.sparkContext.defaultParallelism)
    fetched = spread.select("symbol", "feed", "date_from", "date_to").mapInPandas(fetch, _FETCHED)
    response_id = F.xxhash64("run_id", "feed", "request_ticker", "date_from", "date_to", "fetched_at")
    return fetched.select(response_id.alias("response_id"), *[c.split()[0] for c in _FETCHED.split(", ")])


#: Requests that are fetched before their answers are landed; a run that stops loses no more.
WAVE = 10_000


def unanswered(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """The requests without an answer among ``landed``. Server errors, broken answers and refusals
    for too many requests do not count: such a request is made again."""
    final = landed.where(F.col("status").between(1, 499) & (F.col("status") != 429))
    same = [F.col("symbol").eqNullSafe(F.col("request_ticker"))]
    same += [F.col(c).eqNullSafe(F.col(f"landed_{c}")) for c in ("feed", "date_from", "date_to")]
    final = final.select("request_ticker", *(F.col(c).alias(f"landed_{c}") for c in ("feed", "date_from", "date_to")))
    return requests.join(final, same, "left_anti")


def land_responses(
    spark: SparkSession,
    requests: DataFrame,
    lake: str,
    run_id: str,
    base_urls: dict[str, str],
    token: str | None = None,
    wave: int = WAVE,
) -> DataFrame:
    """Fetch a run's requests and land the answers in ``feed_responses``; returns those of the run.

    Answers are landed after every ``wave`` requests or so. Running it again asks only for what
    the run still lacks, and adds that."""
    path = f"{lake}/feed_responses"
    landed = read_back(spark, path, SCHEMAS["feed_responses"]).where(F.col("run_id") == run_id)
    missing = unanswered(requests, landed)
    waves = math.ceil(missing.count() / wave)
    number = F.pmod(F.xxhash64("symbol", "feed", "date_from", "date_to"), F.lit(max(1, waves)))
    for k in range(waves):
        write_table(fetch_responses(missing.where(number == k), base_urls, run_id, token), path, ["run_id"], replace="none")
    return read_back(spark, path, SCHEMAS["feed_responses"]).where(F.col("run_id") == run_id)


class MarketFeedDataSource(DataSource):
    """``spark.read.format("market_feed")``: one feed for a list of tickers, one input
    partition (one request) per ticker, fetched on executors.

    Options: ``feed``; ``tickers`` (comma-separated); ``date_from`` and ``date_to``
    (required except for ``profile``); ``base_url``; ``run_id``; optional ``token``
    and ``timeout`` seconds. The token is used for the request only.
    """

    @classmethod
    def name(cls) -> str:
        return "market_feed"

    def schema(self) -> str:
        return _FETCHED

    def reader(self, schema) -> DataSourceReader:
        return _MarketFeedReader(dict(self.options))


class _MarketFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.feed = options["feed"]
        if self.feed not in FEED_PATHS:
            raise ValueError(f"unknown feed {self.feed}")
        self.tickers = [t.strip() for t in options.get("tickers", "").split(",") if t.strip()]
        self.date_from = options.get("date_from")
        self.date_to = options.get("date_to")
        if self.feed == "profile":
            self.date_from = self.date_to = None
        elif not self.date_from or not self.date_to:
            raise ValueError(f"feed {self.feed} needs both date_from and date_to")
        self.base_url = options["base_url"]
        self.run_id = options.get("run_id", "manual")
        self.token = options.get("token")
        self.timeout = float(options.get("timeout", "30"))

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(t) for t in self.tickers]

    def read(self, partition: InputPartition):
        ticker = partition.value
        url = request_url({self.feed: self.base_url}, self.feed, ticker, self.date_from, self.date_to)
        status, body = _get(url, self.token, self.timeout)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield (self.run_id, self.feed, ticker, self.date_from, self.date_to, status, now, body)


def register(spark: SparkSession) -> None:
    """Make ``market_feed`` available to ``spark.read.format``."""
    spark.dataSource.register(MarketFeedDataSource)

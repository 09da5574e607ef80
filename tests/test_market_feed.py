"""Fetching from a local mirror of the API, landing once, then loading."""

from __future__ import annotations

import json
import os

import pytest
from marketlake.plans import ingest
from marketlake.sources import market_feed
from marketlake.sources.market_feed import land_responses, request_url


def _mirror(root: str, path: str, body: str) -> None:
    folder = os.path.join(root, path)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "index.json"), "w", encoding="utf-8") as f:
        f.write(body)


def test_request_urls():
    bases = {f: "https://api.example/v1" for f in ("quotes", "profile")}
    assert request_url(bases, "quotes", "AAA", "2024-01-01", "2024-01-31") == (
        "https://api.example/v1/intraday/AAA/2024-01-01/2024-01-31/"
    )
    assert request_url(bases, "profile", "AAA", None, None) == "https://api.example/v1/profile/AAA/"


@pytest.mark.parametrize("error", [TimeoutError("read"), ConnectionResetError(), market_feed.http.client.IncompleteRead(b"")])
def test_a_request_without_a_whole_answer_has_status_zero(monkeypatch, error):
    def cut_off(*args, **options):
        raise error

    monkeypatch.setattr(market_feed.urllib.request, "urlopen", cut_off)
    assert market_feed._get("https://api.example/v1/news/AAA/", None, 1.0) == (0, "")


def test_a_run_fetches_and_loads_every_listed_feed(spark, scratch_dir):
    mirror = os.path.join(scratch_dir, "mirror")
    # Made-up API answers for one ticker; another has no endpoints and fails.
    bodies = {
        "intraday": [{"date": "2024-01-02", "ticker": "AAA", "data": {"close": 2}}], "news": [{"id": 1, "datetime": 1704153600}],
        "recommendation": [{"period": "2024-01-01", "symbol": "AAA", "buy": 1}], "social-sentiment": [{"atTime": "2024-01-02", "company": "AAA"}],
    }
    for path, body in bodies.items():
        _mirror(mirror, f"{path}/AAA/2024-01-01/2024-01-31", json.dumps(body))
    _mirror(mirror, "profile/AAA", json.dumps({"ticker": "AAA"}))
    feeds = list(market_feed.FEED_PATHS)
    watched = spark.createDataFrame([("AAA", feeds, None), ("BBB", ["news"], None)], "symbol STRING, feeds ARRAY<STRING>, removed_at TIMESTAMP")
    watched.write.parquet(f"{scratch_dir}/watchlist.parquet")
    result = ingest.fetch_and_load(spark, scratch_dir, "manual__test", dict.fromkeys(feeds, f"file://{mirror}"), "2024-01-01", "2024-01-31")
    assert set(result.tables.values()) == {1} and len(result.tables) == 5 and result.rejected == 1


def test_fetch_land_and_load_from_a_mirror(spark, scratch_dir):
    mirror = os.path.join(scratch_dir, "mirror")
    # Made-up API answers: one bar, one profile; the news endpoint is missing.
    bar = {"date": "2024-01-02T00:00:00.000Z", "ticker": "AAA",
           "data": {"open": 1, "high": 2.5, "low": 0.5, "close": 2, "volume": 10, "is_extended_hours": False}}
    _mirror(mirror, "intraday/AAA/2024-01-01/2024-01-31", json.dumps([bar]))
    _mirror(mirror, "profile/AAA", json.dumps({"ticker": "AAA", "name": "Aaa Corp"}))
    requests = spark.createDataFrame(
        [("AAA", "quotes", "2024-01-01", "2024-01-31"), ("AAA", "profile", None, None),
         ("AAA", "news", "2024-01-01", "2024-01-31")],
        "symbol STRING, feed STRING, date_from STRING, date_to STRING",
    )
    base = "file://" + mirror
    bases = {f: base for f in ("quotes", "profile", "news")}
    lake = os.path.join(scratch_dir, "lake")
    landed = land_responses(spark, requests, lake, "manual__test", bases, token="made-up-token")
    got = {r.feed: (r.status, r.body) for r in landed.collect()}
    assert got["quotes"][0] == 200 and got["profile"][0] == 200 and got["news"][0] == 404
    assert "made-up-token" not in json.dumps([list(r) for r in landed.collect()], default=str)
    result = ingest.load_responses(spark, landed, lake)
    assert result.tables["quotes"] == 1 and result.tables["profiles"] == 1 and result.rejected == 1
    again = land_responses(spark, requests, lake, "manual__test", bases)
    assert again.count() == 3


def test_a_stopped_run_asks_only_for_the_rest(spark, scratch_dir, monkeypatch):
    mirror, lake = os.path.join(scratch_dir, "mirror"), os.path.join(scratch_dir, "lake")
    tickers = [f"T{k}" for k in range(12)]
    rows = [(t, "profile", None, None) for t in tickers]
    requests = spark.createDataFrame(rows, "symbol STRING, feed STRING, date_from STRING, date_to STRING")

    def answer(name: str) -> None:  # made-up profiles
        for t in tickers:
            _mirror(mirror, f"profile/{t}", json.dumps({"ticker": t, "name": name}))

    def land():
        return land_responses(spark, requests, lake, "run 1", {"profile": "file://" + mirror}, wave=4)

    answer("first")
    write, calls = market_feed.write_table, []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return write(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(market_feed, "write_table", stopping)
        land()
    landed = {r.request_ticker for r in spark.read.parquet(f"{lake}/feed_responses").collect()}
    assert 0 < len(landed) < 12
    answer("second")
    found = land().collect()
    assert len(found) == 12
    assert {r.request_ticker: json.loads(r.body)["name"] for r in found} == {t: "first" if t in landed else "second" for t in tickers}


def test_failed_requests_are_made_again(spark):
    requests = spark.createDataFrame([(c, "quotes", "a", "b") for c in "KLMNO"], "symbol string, feed string, date_from string, date_to string")
    landed = spark.createDataFrame([("K", 200), ("L", 404), ("M", 500), ("N", 429), ("O", 0)], "request_ticker string, status int")
    landed = landed.selectExpr("*", "'quotes' feed", "'a' date_from", "'b' date_to")
    assert {r.symbol for r in market_feed.unanswered(requests, landed).collect()} == {"M", "N", "O"}


def test_market_feed_reader_one_partition_per_ticker(spark, scratch_dir):
    from marketlake.sources.market_feed import register

    mirror = os.path.join(scratch_dir, "mirror")
    # Made-up sentiment answers for two tickers; the third has no endpoint.
    for t in ("AAA", "BBB"):
        doc = {"atTime": "2024-01-02 10:00:00", "company": t, "media": "forum", "mention": 1}
        _mirror(mirror, f"social-sentiment/{t}/2024-01-01/2024-01-31", json.dumps([doc]))
    register(spark)
    df = (
        spark.read.format("market_feed")
        .option("feed", "social-sentiment")
        .option("tickers", "AAA,BBB,CCC")
        .option("date_from", "2024-01-01")
        .option("date_to", "2024-01-31")
        .option("base_url", "file://" + mirror)
        .option("run_id", "manual__test")
        .load()
    )
    assert df.rdd.getNumPartitions() == 3
    got = {r.request_ticker: r.status for r in df.collect()}
    assert got == {"AAA": 200, "BBB": 200, "CCC": 404}

"""Declared schemas of the raw tables and a reader that applies them.

Tables live under a root directory as ``<root>/<name>.parquet`` (a file or a
directory of part files), or wherever and however a :class:`Store` says. Reading with a declared schema avoids a schema
inference pass over the data and lets Catalyst prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

Reader = TypeVar("Reader", DataFrameReader, DataStreamReader)

SCHEMAS: dict[str, str] = {
    "watchlist": (
        "symbol STRING, exchange STRING, feeds ARRAY<STRING>, "
        "added_at TIMESTAMP, removed_at TIMESTAMP"
    ),
    "social_sentiments": (
        "_id STRING, atTime STRING, company STRING, media STRING, mention INT, "
        "positiveMention INT, negativeMention INT, positiveScore DOUBLE, "
        "negativeScore DOUBLE, score DOUBLE, request_ticker STRING, run_id STRING, "
        "loaded_at TIMESTAMP"
    ),
    "quotes": (
        "_id STRING, date STRING, ticker STRING, data STRUCT<open: DOUBLE, high: DOUBLE, "
        "low: DOUBLE, close: DOUBLE, volume: BIGINT, is_extended_hours: BOOLEAN>, "
        "request_ticker STRING, run_id STRING, loaded_at TIMESTAMP"
    ),
    "recommendations": (
        "_id STRING, period STRING, symbol STRING, strongBuy INT, buy INT, hold INT, "
        "sell INT, strongSell INT, request_ticker STRING, run_id STRING, "
        "loaded_at TIMESTAMP"
    ),
    "profiles": (
        "_id STRING, request_ticker STRING, run_id STRING, loaded_at TIMESTAMP, doc STRING"
    ),
    "news": "_id STRING, request_ticker STRING, run_id STRING, loaded_at TIMESTAMP, doc STRING",
    "feed_responses": (
        "response_id BIGINT, run_id STRING, feed STRING, request_ticker STRING, "
        "date_from STRING, date_to STRING, status INT, fetched_at TIMESTAMP, body STRING"
    ),
}

RAW_TABLES = ("social_sentiments", "quotes", "recommendations", "news", "profiles")


class Store(str):
    """A root that also says how its tables are stored; every job takes one as its ``root``.

    ``Store("/data/market", "orc")`` has its quotes in ``/data/market/quotes.orc``. A connector
    that has no files takes what it needs from ``options``, where ``{table}`` stands for a table's
    name: ``Store("market", "mongodb", {"database": "market", "collection": "{table}"}, files=False)``.
    ``tables`` names other stores for single tables."""

    format: str
    options: dict[str, str]
    tables: dict[str, Store]
    files: bool

    def __new__(
        cls, root: str, format: str = "parquet", options: dict[str, str] | None = None, *, files: bool = True, tables: dict[str, Store] | None = None
    ) -> Store:
        store = super().__new__(cls, root)
        store.format, store.options, store.files, store.tables = format, options or {}, files, tables or {}
        return store


def store_of(root: str, name: str) -> Store:
    """Where and how table ``name`` of ``root`` is stored."""
    store = root if isinstance(root, Store) else Store(root)
    return store.tables.get(name, store)


def table_path(root: str, name: str) -> str | None:
    """The file or folder of a table; null if its store has none."""
    store = store_of(root, name)
    return f"{store.rstrip('/')}/{name}.{store.format}" if store.files else None


def bound(reader: Reader, root: str, name: str, declared: bool = True) -> Reader:
    """A batch or stream reader set to the format, options and declared schema of a table."""
    store = store_of(root, name)
    reader = reader.format(store.format).options(**{k: v.replace("{table}", name) for k, v in store.options.items()})
    return reader.schema(SCHEMAS[name]) if declared and name in SCHEMAS else reader


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema, or else with an inferred one."""
    return bound(spark.read, root, name, declared).load(table_path(root, name))

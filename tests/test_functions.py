"""Column functions: leading days, month labels, UTC days and typed JSON access."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.functions.dates import leading_day, month_key, month_label, padded_month, utc_date
from marketlake.functions.json import json_bool, json_double, json_int, json_string
from marketlake.functions.text import contains_word, words


def test_leading_day(spark):
    cases = {
        "2022-05-01": dt.date(2022, 5, 1),
        "2022-05-01 10:00:00": dt.date(2022, 5, 1),
        "2022-05-31T23:30:00-05:00": dt.date(2022, 5, 31),
        "2022-05-01Z": None,
        "2022-05-01\n": None,
        "2022-02-30": None,
        "2022-5-01": None,
        " 2022-05-01": None,
        "n/a": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t STRING")
    got = {r[0]: r[1] for r in df.select("t", leading_day(F.col("t"))).collect()}
    assert got == cases
    loose = df.select("t", leading_day(F.col("t"), separator_required=False)).collect()
    assert {r[0]: r[1] for r in loose}["2022-05-01Z"] == dt.date(2022, 5, 1)


def test_month_labels_and_keys(spark):
    df = spark.createDataFrame([(dt.date(2022, 5, 1),), (dt.date(2022, 10, 31),), (None,)], "d DATE")
    got = df.select(month_label("d"), padded_month("d"), month_key("d")).collect()
    assert [tuple(r) for r in got] == [("2022-5", "2022-05", 202205), ("2022-10", "2022-10", 202210),
                                       (None, None, None)]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(1_700_000_000,)], "s BIGINT").select(F.timestamp_seconds("s").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        got = df.select(utc_date("ts")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2023, 11, 14)


def test_json_fields_only_of_their_type(spark):
    # Made-up document with values of every JSON type.
    doc = '{"s": "5", "i": 5, "f": 5.0, "e": 1e3, "b": true, "n": null, "o": {"x": 1}}'
    row = spark.createDataFrame([(doc,)], "d STRING").select(F.try_parse_json("d").alias("v")).select(
        json_string(F.col("v"), "s"), json_string(F.col("v"), "i"),
        json_int(F.col("v"), "i"), json_int(F.col("v"), "s"), json_int(F.col("v"), "f"),
        json_double(F.col("v"), "f"), json_double(F.col("v"), "i"), json_double(F.col("v"), "e"),
        json_double(F.col("v"), "s"), json_bool(F.col("v"), "b"), json_bool(F.col("v"), "n"),
        json_string(F.col("v"), "missing"), json_string(F.col("v"), "o"),
    ).collect()[0]
    assert tuple(row) == ("5", None, 5, None, None, 5.0, 5.0, 1000.0, None, True, None, None, None)


def test_words_and_whole_word_match(spark):
    df = spark.createDataFrame([("Q3 Earnings-beat: Déjà  vu",), ("prearnings day",)], "h STRING")
    got = [r[0] for r in df.select(words(F.col("h"))).collect()]
    assert got == [["q3", "earnings", "beat", "déjà", "vu"], ["prearnings", "day"]]
    hits = [r[0] for r in df.select(contains_word(F.col("h"), "earnings")).collect()]
    assert hits == [True, False]

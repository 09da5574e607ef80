"""marketlake: a Spark-native market-data lake.

Loads landed HTTP responses of five market feeds (price bars, news, company
profiles, analyst recommendations and social sentiment) into typed raw tables,
sets bad input aside with a reason, and publishes sentiment and recommendation
rollups plus a set of market analytics, in batch or incrementally with
Structured Streaming.

Every public job is a function of ``(spark, root)`` returning a DataFrame; the
building blocks underneath take and return DataFrames so they compose with
``DataFrame.transform``.
"""

__version__ = "0.1.0"

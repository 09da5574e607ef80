"""Forecasts of daily returns, learned from what was known about each ticker before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.plans.signals import ticker_day_panel
from marketlake.sources.sinks import lake_root, read_back, write_table

FEATURES = ("last_return", "week_return", "mentions", "score", "articles", "consensus")


def _bounded(value: Column, most: float) -> Column:
    """``value`` within ``most`` of 0, so that one wild price cannot steer the model; null is 0."""
    return F.coalesce(F.greatest(F.least(value, F.lit(most)), F.lit(-most)), F.lit(0.0))


def with_features(panel: DataFrame) -> DataFrame:
    """``ticker``, ``day``, ``actual`` and finite features that use earlier returns only."""
    order = Window.partitionBy("ticker").orderBy("day")
    counts = {name: F.log1p(F.greatest(F.coalesce(name, F.lit(0)), F.lit(0))) for name in ("mention_7d", "articles_7d")}
    return panel.select(
        "ticker",
        "day",
        F.col("daily_return").alias("actual"),
        _bounded(F.lag("daily_return").over(order), 0.2).alias("last_return"),
        _bounded(F.avg("daily_return").over(order.rowsBetween(-5, -1)), 0.2).alias("week_return"),
        counts["mention_7d"].alias("mentions"),
        _bounded(F.col("score_7d"), 1.0).alias("score"),
        counts["articles_7d"].alias("articles"),
        _bounded(F.col("consensus"), 2.0).alias("consensus"),
    )


def next_day_return_forecast(spark: SparkSession, root: str, split: str = "2024-07-01") -> DataFrame:
    """Forecasts for every ticker and day from ``split`` on, by a ridge regression on the days before.

    Stores the inputs, the model, the forecasts, and their mean squared error beside that of
    always forecasting the mean. Without any earlier return the forecast is 0."""
    folder, first = f"{lake_root(spark, root)}/return_forecast", dt.date.fromisoformat(split)
    inputs = with_features(ticker_day_panel(spark, root))
    write_table(inputs, f"{folder}/inputs", replace="table")
    inputs = read_back(spark, f"{folder}/inputs", inputs.schema)
    known = inputs.where((F.col("day") < F.lit(first)) & F.col("actual").isNotNull())
    later = inputs.where(F.col("day") >= F.lit(first))
    mean = known.agg(F.avg("actual")).first()[0]
    if mean is None:
        found = later.withColumn("prediction", F.lit(0.0))
    else:
        steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LinearRegression(labelCol="actual", regParam=0.1)]
        Pipeline(stages=steps).fit(known).write().overwrite().save(f"{folder}/model")
        found = PipelineModel.load(f"{folder}/model").transform(later)
    # Sums over partitions differ in their last digits between runs; forecasts do not need those.
    forecasts = found.select("ticker", "day", "actual", F.round("prediction", 10).alias("forecast"))
    write_table(forecasts, f"{folder}/forecasts", replace="table")
    forecasts = read_back(spark, f"{folder}/forecasts", forecasts.schema)
    errors = forecasts.agg(
        F.avg(F.pow(F.col("actual") - F.col("forecast"), 2)).alias("squared_error"),
        F.avg(F.pow(F.col("actual") - F.lit(mean or 0.0), 2)).alias("squared_error_of_mean"),
    )
    write_table(errors, f"{folder}/errors", replace="table")
    return forecasts

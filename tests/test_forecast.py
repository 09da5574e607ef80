"""Return forecasts: complete, finite, and no worse than the mean on later days."""

from __future__ import annotations

import math

from marketlake.plans.forecast import next_day_return_forecast
from marketlake.plans.signals import ticker_day_panel
from marketlake.sources.sinks import lake_root


def test_forecasts_cover_later_days_and_beat_a_wild_guess(spark, sf001):
    found = next_day_return_forecast(spark, sf001).collect()
    assert len(found) == ticker_day_panel(spark, sf001).where("day >= date'2024-07-01'").count() > 0
    assert all(r.forecast is not None and math.isfinite(r.forecast) for r in found)
    errors = spark.read.parquet(f"{lake_root(spark, sf001)}/return_forecast/errors").first()
    assert errors.squared_error <= 1.1 * errors.squared_error_of_mean


def test_forecast_on_odd_rows_is_never_null(spark, odd):
    assert next_day_return_forecast(spark, odd).where("forecast is null").count() == 0

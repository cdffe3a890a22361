"""Monthly PM2.5 forecasts per location with automatically chosen seasonal ARIMA models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.operators.arima import grouped_backtest, grouped_fit, grouped_forecast
from aerolith.plans.air_quality import monthly_pm25_by_location


def fit_pm25_arima(spark: SparkSession, tables: str) -> DataFrame:
    """Orders, coefficients and fit measures of a seasonal ARIMA per location's monthly mean PM2.5."""
    monthly = monthly_pm25_by_location(spark, tables)
    return grouped_fit(monthly, ["location_name"], "month", "avg_pm25", m=12)


def pm25_forecast(spark: SparkSession, tables: str, horizon: int = 24) -> DataFrame:
    """24 monthly forecasts with 80% and 95% intervals for each location with 24 or more months."""
    monthly = monthly_pm25_by_location(spark, tables)
    return grouped_forecast(monthly, ["location_name"], "month", "avg_pm25", h=horizon, m=12, min_months=24)


def pm25_forecast_backtest(spark: SparkSession, tables: str, hidden: int = 24) -> DataFrame:
    """How far off the forecasts would have been for each location's last ``hidden`` months.

    The same model as in ``pm25_forecast`` sees only the months before; beside it stand the errors of
    a forecast that repeats last year.
    """
    monthly = monthly_pm25_by_location(spark, tables)
    return grouped_backtest(monthly, ["location_name"], "month", "avg_pm25", hidden=hidden, m=12, min_months=24)

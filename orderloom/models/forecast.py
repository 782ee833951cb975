"""Forecast next week's revenue per city as the city's level times global weekday seasonality.

A single city's daily revenue is too noisy to estimate seasonality, so all cities are pooled.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import EPOCH, newest, utc_date
from orderloom.functions.money import coalesce_zero
from orderloom.sources.scratch import reusable

DAYS_AHEAD = 7

# Exponential decay: an observation's weight halves after this many days.
HALF_LIFE_DAYS = 21


def backtest_last_week(mart_df: DataFrame) -> DataFrame:
    """Forecast each known city's last seven days from earlier data, alongside actual revenue."""
    last_day = (newest(mart_df, "created_at") or EPOCH).date()
    test_days = [
        last_day - timedelta(days=offset) for offset in reversed(range(DAYS_AHEAD))
    ]
    daily_df = reusable(
        mart_df.filter(F.col("user_city").isNotNull())
        .groupBy("user_city", utc_date("created_at").alias("day"))
        .agg(F.sum("price").alias("amount"))
    )
    age_days = F.datediff(F.lit(test_days[0]), "day")
    weighted_revenue = F.when(
        age_days > 0,
        F.coalesce("amount", F.lit(0)) * F.pow(0.5, age_days / HALF_LIFE_DAYS),
    )
    multipliers = _compute_weekday_multipliers(
        daily_df.filter(age_days > 0), weighted_revenue, test_days[0]
    )
    daily_forecasts = [
        F.struct(
            F.lit(day).alias("order_date"),
            coalesce_zero(F.sum(F.when(F.col("day") == day, F.col("amount")))).alias(
                "actual_revenue"
            ),
            (F.sum(weighted_revenue) * multipliers[day.weekday()]).alias(
                "forecast_revenue"
            ),
        )
        for day in test_days
    ]
    cities_df = daily_df.groupBy("user_city").agg(
        F.max(age_days).alias("age"), F.array(*daily_forecasts).alias("week")
    )
    return cities_df.filter(F.col("age") > 0).select("user_city", F.inline("week"))


def _compute_weekday_multipliers(
    history_df: DataFrame, weighted_revenue: Column, forecast_start: date
) -> list[float]:
    """Return per-weekday multipliers that convert a city's weighted revenue sum to a forecast."""
    weekday_rows = (
        history_df.groupBy(F.weekday("day"))
        .agg(F.sum(weighted_revenue), F.min("day"))
        .collect()
    )
    amounts, weights = [0.0] * 7, [0.0] * 7
    for weekday, amount, _ in weekday_rows:
        amounts[weekday] = max(amount, 0.0)
    history_days = max(
        ((forecast_start - first_day).days for *_, first_day in weekday_rows), default=0
    )
    for age_days in range(1, history_days + 1):
        weights[(forecast_start.weekday() - age_days) % 7] += 0.5 ** (
            age_days / HALF_LIFE_DAYS
        )
    if not sum(amounts):
        return [1 / sum(weights) if history_days else 0.0] * 7
    # Smooth rare or unseen weekdays with a prior of half a day's average revenue.
    average = sum(amounts) / sum(weights)
    return [
        (amount + average / 2) / (weight + 0.5) / sum(amounts)
        for amount, weight in zip(amounts, weights)
    ]

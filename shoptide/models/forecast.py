"""Forecast hourly active devices as the product of a trend, a weekday level and an hourly profile."""

from dataclasses import dataclass
from datetime import date
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, ln, pmod

# Half-life of the exponential decay applied to each day's weight.
HALF_LIFE_DAYS = 28
WEEKDAYS, HOURS = 7, 24
# A prior that daily growth lies within about 1%; it only matters when device counts are low.
_TREND_REGULARIZATION = 1 / 0.01**2
# The device count at which a weekday's own hourly profile has the same weight as the pooled profile.
_PROFILE_REGULARIZATION = 15_000


@dataclass(frozen=True)
class HourlyForecast:
    """A seasonal forecast. ``week`` holds the device counts for the 168 hours from ``first_day``, before growth."""

    first_day: str
    week: list[float]
    daily_growth: float

    @classmethod
    def fit(cls, hourly_counts: DataFrame, first_day: date) -> Self:
        """Fit to the ``actual`` device counts per ``dt`` and ``hr`` for all days before ``first_day``.

        Spark aggregates a history of any length into weighted sums per weekday and per hour of the week.
        """
        day_offset = datediff("dt", lit(first_day))
        weight = col("actual") * F.pow(2.0, day_offset / HALF_LIFE_DAYS)
        history = hourly_counts.where(day_offset < 0).withColumns(
            {"day": day_offset, "weekday": pmod(day_offset, WEEKDAYS), "weight": weight}
        )
        profile = np.zeros((WEEKDAYS, HOURS))
        for weekday, hour, devices in (
            history.groupBy("weekday", col("hr").cast("int")).sum("weight").collect()
        ):
            profile[weekday, hour] = devices
        if not profile.any():
            return cls(str(first_day), [0.0] * (WEEKDAYS * HOURS), 0.0)
        levels, growth = _fit_trend(history)
        # Floating-point sums depend on row order, so reduce precision to keep reruns reproducible.
        week = (levels[:, None] * _fit_hourly_profile(profile)).astype(np.float32)
        return cls(str(first_day), week.ravel().tolist(), round(growth, 9))

    def predict(self, spark: SparkSession, days: int) -> DataFrame:
        """Return one ``forecast`` per ``dt`` and ``hr`` for the next ``days`` days."""
        week_expr = f"array({', '.join(f'{devices!r}D' for devices in self.week)})"
        return spark.range(days * HOURS, numPartitions=1).selectExpr(
            f"date_add(DATE '{self.first_day}', int(id div {HOURS})) AS dt",
            f"format_string('%02d', id % {HOURS}) AS hr",
            f"{week_expr}[int(id % {len(self.week)})] * exp({self.daily_growth!r}D * (id div {HOURS})) AS forecast",
        )


def evaluate_forecast(forecast: DataFrame, hourly_counts: DataFrame) -> dict:
    """Return the mean absolute error of the forecast and of a seasonal naive baseline (same hour, previous week)."""
    baseline = hourly_counts.selectExpr("dt + 7 AS dt", "hr", "actual AS repeated")
    joined = forecast.join(baseline, ["dt", "hr"], "left").fillna(0)
    metrics = joined.selectExpr(
        "avg(abs(forecast - actual)) AS error",
        "avg(abs(repeated - actual)) AS naive_error",
    )
    return metrics.first().asDict()


def _fit_trend(history: DataFrame) -> tuple[np.ndarray, float]:
    """Return each weekday's level at the end of the history, and the daily growth rate.

    Fits log daily device counts by weighted least squares, with a shared slope and an intercept per
    weekday. Days are weighted by device count and recency, so an app launch with a bad timestamp does
    not distort the trend.
    """
    daily_totals = history.groupBy("weekday", "day").agg(
        F.sum("weight").alias("weight"), ln(F.sum("actual")).alias("log")
    )
    terms = ("1", "day", "log", "day * day", "day * log")
    sums = np.zeros((len(terms), WEEKDAYS))
    for weekday, *values in (
        daily_totals.groupBy("weekday")
        .agg(*(expr(f"sum(weight * {term})") for term in terms))
        .collect()
    ):
        sums[:, weekday] = values
    weights, has_data = sums[0], sums[0] > 0
    mean_day, mean_log, mean_square, mean_product = sums[1:] / np.where(
        has_data, weights, 1
    )
    sum_of_squares = weights @ (mean_square - mean_day**2)
    growth = (
        weights
        @ (mean_product - mean_day * mean_log)
        / (sum_of_squares + _TREND_REGULARIZATION)
    )
    levels = np.exp(mean_log - growth * mean_day)
    return np.where(has_data, levels, levels[has_data].mean()), float(growth)


def _fit_hourly_profile(device_counts: np.ndarray) -> np.ndarray:
    """Return each weekday's smoothed hourly distribution, given device counts by weekday and hour."""
    smoothed = (
        device_counts
        + _PROFILE_REGULARIZATION * device_counts.sum(axis=0) / device_counts.sum()
    )
    return smoothed / smoothed.sum(axis=1, keepdims=True)

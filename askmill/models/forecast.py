"""Forecast daily post counts from their recent level, trend and weekly seasonality."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, datediff, lit

from askmill.operators.cleaning import drop_missing

_HALF_LIFE_WEEKS = 26
# Fraction of the trend retained from one week to the next.
_DAMPING = 0.9
# A day is an isolated spike (e.g. a bulk import) if its count exceeds that of every comparable day by this factor.
_SPIKE_FACTOR = 3


def forecast_posts(posts: DataFrame, start: date, horizon: int) -> DataFrame:
    """Return actual ``posts`` and the ``forecast`` for ``horizon`` days from ``start``, fitted on earlier posts only.

    Posts are aggregated by day in one pass, so the driver collects at most one row per day. Missing days count as 0.
    The forecast applies damped-trend exponential smoothing to weekly levels, then scales by day-of-week seasonality.
    """
    offset = datediff("created_on", lit(start))
    counts = dict(drop_missing(posts, "created_on").groupBy(offset).count().collect())
    history = np.array(
        [counts.get(day, 0) for day in range(min(counts, default=0), 0)], float
    )
    forecast = extrapolate(history, horizon) if len(history) else np.zeros(horizon)
    day = col("id").cast("int")
    return posts.sparkSession.range(horizon, numPartitions=1).select(
        date_add(lit(start), day).alias("day"),
        lit([counts.get(step, 0) for step in range(horizon)])[day]
        .cast("long")
        .alias("posts"),
        lit(forecast.tolist())[day].cast("double").alias("forecast"),
    )


def extrapolate(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast the next ``horizon`` values of a series of daily counts."""
    padding = -len(history) % 7
    weeks = np.pad(
        _suppress_isolated_spikes(history), (padding, 0), "mean", stat_length=7
    ).reshape(-1, 7)
    levels = weeks.mean(axis=1)
    recency_weights = 0.5 ** (np.arange(len(weeks))[::-1] / _HALF_LIFE_WEEKS)
    seasonality = recency_weights @ (weeks / (levels[:, None] + 1)) + 1e-9
    steps = np.arange(horizon)
    level, trend = _fit_exponential_smoothing(levels, recency_weights)
    forecast_levels = level + trend * np.cumsum(
        _DAMPING ** np.arange(1, horizon // 7 + 2)
    )
    return (
        np.maximum(forecast_levels[steps // 7], 0)
        * (seasonality / seasonality.mean())[steps % 7]
    )


def _suppress_isolated_spikes(counts: np.ndarray) -> np.ndarray:
    """Cap counts that far exceed both adjacent days and the same weekday in adjacent weeks.

    Sustained increases are preserved.
    """
    padded = np.pad(counts, 7, constant_values=-1)
    neighbor_max = np.max(
        [padded[7 + shift :][: len(counts)] for shift in (-7, -1, 1, 7)], axis=0
    )
    return np.where(
        (neighbor_max >= 0) & (counts > _SPIKE_FACTOR * (neighbor_max + 1)),
        neighbor_max,
        counts,
    )


def _fit_exponential_smoothing(
    levels: np.ndarray, recency_weights: np.ndarray
) -> tuple[float, float]:
    """Return the final level and trend, grid-searching smoothing parameters to minimize weighted forecast error."""
    alpha, beta = (
        grid.ravel() for grid in np.meshgrid(np.linspace(0.1, 0.9, 9), (0, 0.05, 0.2))
    )
    level = np.full_like(alpha, levels[0])
    trend = np.zeros_like(alpha)
    error = np.zeros_like(alpha)
    for observed, weight in zip(levels, recency_weights):
        residual = observed - level - _DAMPING * trend
        level += _DAMPING * trend + alpha * residual
        trend = _DAMPING * trend + alpha * beta * residual
        error += weight * np.abs(residual)
    return level[error.argmin()], trend[error.argmin()]

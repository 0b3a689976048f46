"""Evaluate models on held-out posts against a naive baseline."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from askmill.models.forecast import extrapolate, forecast_posts
from tests.support import collect_rows


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    monday = date(2010, 11, 1)
    weekdays = [
        monday - timedelta(days)
        for days in range(1, 85)
        if (monday - timedelta(days)).weekday() < 5
    ]
    posts = spark.createDataFrame(
        [(day,) for day in weekdays * 10 + [monday] * 500], "created_on date"
    )
    forecast_rows = collect_rows(forecast_posts(posts, monday, 7))
    assert [post_count for _, post_count, _ in forecast_rows] == [500, 0, 0, 0, 0, 0, 0]
    assert [forecast for *_, forecast in forecast_rows] == pytest.approx(
        [10, 10, 10, 10, 10, 0, 0], abs=0.2
    )


def test_forecast_tracks_level_shift_and_ignores_single_outlier():
    assert extrapolate(np.array([100.0] * 1050 + [1000.0] * 50), 31) == pytest.approx(
        [1000] * 31, rel=0.1
    )
    for days_since_spike in (0, 3, 30):
        history = np.array([100.0] * 500 + [50_000.0] + [100.0] * days_since_spike)
        assert extrapolate(history, 31) == pytest.approx([100] * 31)


def test_forecast_beats_mean_baseline_on_high_volume_trending_series():
    days = np.arange(1131)
    counts = (
        np.random.default_rng(0)
        .poisson((40 + days / 10) * np.where(days % 7 < 5, 1, 0.6))
        .astype(float)
    )
    history, holdout = counts[:-31], counts[-31:]
    assert (
        np.abs(extrapolate(history, 31) - holdout).mean()
        < 0.7 * np.abs(history.mean() - holdout).mean()
    )

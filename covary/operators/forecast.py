"""Daily counts forecast from weather and calendar, one model per area.

An area has one row per day, so its rows are bounded by the calendar and one task can hold them.  Counts are modelled as a product of effects
of weekday, season, temperature and rain (Poisson regression), each drawn towards none, so that an area with few incidents falls back to
its usual count.  The sparse days before a log begins in earnest are not learned from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Incidents that outweigh the pull towards no effect.
SHRINKAGE = 20.0
#: Days whose median count tells whether a log has begun in earnest: it has once that is half the usual count.
RUN_UP = 28
STEPS = 25


def calendar_features(days: pd.Series) -> np.ndarray:
    """Weekday and season of each day: six differences from Monday and the first two waves of the year."""
    days = pd.to_datetime(days)
    year = 2 * np.pi * days.dt.dayofyear.to_numpy(float) / 365.25
    weekday = days.dt.weekday.to_numpy()
    return np.column_stack([*[weekday == k for k in range(1, 7)], *[wave(k * year) for k in (1, 2) for wave in (np.sin, np.cos)]]).astype(float)


def fit_counts(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of a Poisson regression of ``y`` on a constant and the columns of ``x``, by Newton's method, and the fitted means."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    w[0] = np.log(max(y.mean(), 1e-3))
    pull = np.diag([1e-6, *[SHRINKAGE] * (x.shape[1] - 1)])
    for _ in range(STEPS):
        mean = np.exp(np.clip(x @ w, -10, 20))
        step = np.linalg.solve((x * mean[:, None]).T @ x + pull, x.T @ (y - mean) - pull @ w)
        w += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return w, np.exp(np.clip(x @ w, -10, 20))


def forecast_area(days: pd.DataFrame, first_day: object) -> np.ndarray:
    """Forecast of the days from ``first_day`` on; ``days`` (day, event_count, reading, rain) has one row for each day.

    Only counts before ``first_day`` are read.  A missing reading or rain flag counts as the usual one.  Without an earlier day every forecast is NaN.
    """
    later = (days["day"] >= first_day).to_numpy()
    if later.all():
        return np.full(later.sum(), np.nan)
    known = days[~later]
    near = known["event_count"].rolling(RUN_UP, center=True, min_periods=1).median()
    begun = (near >= known["event_count"].median() / 2).cummax().to_numpy()
    y = known["event_count"].to_numpy(float)[begun]
    weather = days[["reading", "rain"]].astype(float)
    usual, spread = weather[~later].mean().fillna(0.0), weather[~later].std().fillna(0.0).clip(lower=1e-6)
    x = np.column_stack([calendar_features(days["day"]), ((weather - usual) / spread).fillna(0.0).clip(-4, 4)])
    w, mean = fit_counts(x[~later][begun], y)
    # the middle of the counts around the means has the least absolute error
    level = np.median(y / mean) if y.mean() >= 5 else 1.0
    return level * np.exp(np.clip(w[0] + x[later] @ w[1:], -10, 20))


def forecast_counts(panel: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Forecast of each area's days of ``panel`` between two days: area_id, day, event_count, forecast (NULL without any earlier day).

    Counts from ``first_day`` on change no forecast.  Days with several rows of weather count once, with the mean.
    """
    days = panel.where(F.col("day") <= F.lit(last_day).cast("date")).groupBy("area_id", "day").agg(
        F.max("event_count").alias("event_count"), F.avg("reading").alias("reading"),
        F.avg(F.when(F.col("flag") == "YES", 1.0).when(F.col("flag") == "NO", 0.0)).alias("rain"),
    )
    first = pd.Timestamp(first_day).date()

    def forecast(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        later = days[days["day"] >= first][["area_id", "day", "event_count"]]
        return later.assign(forecast=forecast_area(days, first))

    found = days.groupBy("area_id").applyInPandas(forecast, "area_id long, day date, event_count long, forecast double")
    return found.withColumn("forecast", F.nanvl("forecast", F.lit(None).cast("double")))

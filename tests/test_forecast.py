"""The weekly forecast against a least-squares fit computed with numpy."""

import datetime as dt

import numpy as np
import pandas as pd

from playlog.plans import models

AS_OF = dt.date(2024, 6, 7)


def test_forecast_matches_numpy_fit(spark, sf001):
    got = models.listening_forecast(spark, sf001, AS_OF).collect()
    assert len(got) == 1
    row = got[0]
    this_week = AS_OF - dt.timedelta(days=AS_OF.weekday())
    assert row.week_start == this_week + dt.timedelta(days=7)
    plays = pd.read_parquet(f"{sf001}/tracks_played.parquet").dropna(subset=["time_played"])
    tracks = pd.read_parquet(f"{sf001}/tracks.parquet")[["track_id", "duration"]]
    joined = plays.merge(tracks, on="track_id")
    day = joined.time_played.dt.normalize()
    joined["week"] = (day - pd.to_timedelta(day.dt.weekday, unit="D")).dt.date
    totals = joined.groupby("week").duration.sum()
    day = plays.time_played.dt.normalize()
    first = (day - pd.to_timedelta(day.dt.weekday, unit="D")).min().date()
    n = (this_week - first).days // 7
    assert row.weeks_used == n
    y = np.array([float(totals.get(this_week - dt.timedelta(days=7 * k), 0)) for k in range(n, 0, -1)])
    x = np.arange(-n, 0.0)
    # numpy weighs residuals before squaring them
    slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(0.9**-x))
    expected = max(0.0, intercept + slope)
    assert abs(row.forecast_ms - expected) <= 1.0 + 1e-6 * expected
    assert abs(row.mean_ms - np.average(y, weights=0.9**-x)) <= 1.0

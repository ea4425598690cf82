"""The closed-form seasonal fit agrees with a least-squares solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from drover.operators import forecast


def _lstsq(t, s, y, periods):
    cols = [np.ones(len(t)), t.astype(float)] + [(s == k).astype(float) for k in range(2, periods + 1)]
    x = np.column_stack(cols)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    resid = y - x @ beta
    std = float(np.sqrt(np.sum(resid**2) / max(len(y) - x.shape[1], 1)))
    levels = [beta[0]] + [beta[0] + beta[1 + k] for k in range(1, periods)]
    return beta[1], levels, std


def _random_series(rng, periods, n_series):
    rows, expected = [], {}
    for sid in range(n_series):
        length = int(rng.integers(6, 40))
        start = int(rng.integers(0, periods))
        idx = np.arange(start, start + length * 2)
        keep = np.sort(rng.choice(idx, size=length, replace=False))
        if sid % 4 == 0 and periods >= 6:  # every season once at most
            keep = np.sort(rng.choice(np.arange(start, start + periods), size=min(periods, 6 + sid % 5), replace=False))
        if sid % 8 == 0:  # no baseline season
            keep = keep[(keep % periods) != 0]
            if len(keep) < 6:
                keep = np.array([p for p in range(1, 200) if p % periods != 0][:6])
        y = 100 + 3 * keep + rng.normal(0, 5, size=len(keep)) + 10 * ((keep % periods) == 2)
        for p, v in zip(keep, y):
            rows.append((sid, int(p), int(p % periods) + 1, float(v)))
        t = keep - keep.min()
        expected[sid] = _lstsq(t, (keep % periods) + 1, y, periods)
    return rows, expected


@pytest.mark.parametrize("periods", [4, 12])
def test_fit_matches_lstsq(spark, periods):
    rng = np.random.default_rng(7 + periods)
    rows, expected = _random_series(rng, periods, 40)
    history = spark.createDataFrame(rows, "sid int, pidx int, season int, y double")
    model = forecast.seasonal_trend_fit(history, ["sid"], periods).collect()
    assert len(model) == len(expected)
    for r in model:
        slope, levels, std = expected[r["sid"]]
        assert r["slope"] == pytest.approx(slope, rel=1e-7, abs=1e-7)
        assert r["season_levels"] == pytest.approx(levels, rel=1e-7, abs=1e-6)
        assert r["residual_std"] == pytest.approx(std, rel=1e-6, abs=1e-6)


def test_quarterly_example(spark):
    ys = [100, 120, 90, 110, 112, 128, 102, 118]
    rows = [(0, i, i % 4 + 1, float(v)) for i, v in enumerate(ys)]
    history = spark.createDataFrame(rows, "sid int, pidx int, season int, y double")
    m = forecast.seasonal_trend_fit(history, ["sid"], 4).collect()[0]
    assert m["slope"] == pytest.approx(2.5)
    assert m["residual_std"] == pytest.approx(1.632993, abs=1e-6)
    nxt = [lv + m["slope"] * (8 + i) for i, lv in enumerate(m["season_levels"])]
    assert nxt == pytest.approx([121, 139, 111, 129])


def test_backtest_linear_months(spark):
    rows = [(0, i, i % 12 + 1, 2000 + i // 12, 100.0 + 10 * i) for i in range(24)]
    history = spark.createDataFrame(rows, "sid int, pidx int, season int, year int, y double")
    model = forecast.seasonal_trend_fit(history.filter("year < 2001"), ["sid"], 12).collect()[0]
    assert model["slope"] == pytest.approx(9.980276, abs=1e-6)
    mape = forecast.backtest_mape(history, ["sid"], 12).collect()[0]["backtest_mape_pct"]
    assert mape == pytest.approx(0.087463, abs=1e-6)


def test_short_series(spark):
    rows = [(0, i, i % 4 + 1, 1.0 * i) for i in range(5)]
    history = spark.createDataFrame(rows, "sid int, pidx int, season int, y double")
    with pytest.raises(Exception, match="fewer than 6"):
        forecast.seasonal_trend_fit(history, ["sid"], 4).collect()
    assert forecast.seasonal_trend_fit(history, ["sid"], 4, on_short="skip").count() == 0


def test_scenarios(spark):
    df = spark.createDataFrame([(100.0, 4.0), (100.0, 25.0), (0.0, 25.0)], "b double, r double")
    out = df.select(F.inline(forecast.scenario_rows(F.col("b"), F.col("r"), 0.10))).collect()
    vals = [round(r["forecast_value"], 6) for r in out]
    assert vals == [90, 100, 110, 75, 100, 125, 0, 0, 25]

"""The choice between forecast methods agrees with numpy and with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from drover.operators import best_method
from drover.plans import jobs
from drover.plans.context import Report

METHODS = ("seasonal_trend", "last_year", "recent_mean")


def predictions(figures, months):
    """What each method says for ``months``; ``figures`` are values by month number, in order."""
    known, values = np.array(list(figures)), np.array(list(figures.values()))
    recent = values[-12:].mean()
    said = {"last_year": [next((figures[k] for k in reversed(list(figures)) if k % 12 == m % 12), recent) for m in months],
            "recent_mean": [recent] * len(months)}
    if len(known) >= 6:
        design = lambda t: np.column_stack([np.ones(len(t)), t - known[0]] + [t % 12 == s for s in range(1, 12)]).astype(float)
        fit = np.linalg.lstsq(design(known), values, rcond=None)[0]
        said["seasonal_trend"] = np.maximum(0, design(np.array(months)) @ fit)
    return said


def test_every_market_agrees_with_numpy(spark, small):
    series = {}
    for r in Report(spark, small).exports_clean.where("product in ('beef', 'lamb', 'mutton') and destination is not null").collect():
        month = r.report_month.year * 12 + r.report_month.month - 1
        of = series.setdefault((r["product"], r.destination), {})
        of[month] = of.get(month, 0.0) + r.tonnes
    year = max(max(s) for s in series.values()) // 12 + 1
    found = {}
    for r in jobs.best_method_forecast(spark, small).collect():
        found.setdefault((r["product"], r.destination), {})[r.period] = r
    assert found.keys() == series.keys()
    methods = set()
    for key, figures in series.items():
        figures = dict(sorted(figures.items()))
        last = max(figures) // 12
        before = {m: v for m, v in figures.items() if m // 12 < last}
        held_out = {m: v for m, v in figures.items() if m // 12 == last}
        actual = np.array(list(held_out.values()))
        errors = {m: np.mean(np.abs(p - actual) / actual * 100) for m, p in predictions(before, list(held_out)).items()} if before else {}
        forecasts = predictions(figures, range(year * 12, year * 12 + 12))
        assert sorted(found[key]) == [f"{year}-{m:02d}" for m in range(1, 13)]
        for r in found[key].values():
            methods.add(r.method)
            assert r.method_error_pct == (pytest.approx(min(errors.values()), abs=0.0051) if errors else None)
            assert r.trend_error_pct == (pytest.approx(errors["seasonal_trend"], abs=0.0051) if "seasonal_trend" in errors else None)
            if errors:
                assert errors[r.method] <= min(errors.values()) + 0.011
            else:
                assert r.method == "recent_mean"
            assert r.forecast_value == pytest.approx(forecasts[r.method][int(r.period[5:]) - 1], rel=1e-6, abs=1e-4)
    assert methods == set(METHODS)


def test_choice_ties_and_short_series(spark):
    month = lambda i: dt.date(2021 + i // 12, i % 12 + 1, 1)
    rows = [("beef", "Steady", month(i), 10.0) for i in range(36)]  # every method is right, so the first one counts
    rows += [("beef", "New", month(i), float(i)) for i in (30, 32)]  # one year only
    rows += [("beef", "Yearly", month(i), v) for i, v in ((3, 5.0), (9, 50.0), (15, 5.0), (21, 50.0))]  # four figures
    rows += [("beef", None, month(1), 1.0), ("other", "Steady", month(1), 1.0)]
    exports = spark.createDataFrame(rows, "product string, destination string, report_month date, tonnes double")
    found = {(r.destination, r.period): r[3:] for r in best_method.best_method_forecast(exports).collect()}
    assert len(found) == 36 and {p[:4] for _, p in found} == {"2024"}
    assert found["Steady", "2024-05"] == ("seasonal_trend", pytest.approx(10.0), 0.0, 0.0)
    assert found["New", "2024-01"] == ("recent_mean", 31.0, None, None)
    assert found["Yearly", "2024-04"] == ("last_year", 5.0, 0.0, None)
    assert found["Yearly", "2024-05"] == ("last_year", 27.5, 0.0, None)


def test_no_exports_give_no_forecast(spark):
    exports = spark.createDataFrame([], "product string, destination string, report_month date, tonnes double")
    assert best_method.best_method_forecast(exports).collect() == []

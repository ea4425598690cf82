"""Forecast cards, summaries and headlines, fitted values and the report document, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from drover.operators import forecast_tables
from drover.plans import steps
from drover.plans.context import Report


@pytest.fixture(scope="module")
def forecast(spark):
    """Made-up annual forecasts of two products, one without a share, beside rows of other periods."""
    rows = [
        ("exports", "beef", "annual", "2027", "conservative", 900.0, "tonnes"), ("exports", "beef", "annual", "2027", "base", 1234.4, "tonnes"),
        ("exports", "beef", "annual", "2027", "high", 1500.0, "tonnes"), ("exports", "beef", "quarterly", "2027Q1", "base", 300.0, "tonnes"),
        ("production", "beef", "annual", "2027", "base", 5000.0, "tonnes"), ("export_share", "beef", "annual", "2027", "base", 24.69, "percent"),
        ("export_share", "beef", "annual", "2027", "high", 30.5, "percent"), ("exports", "lamb", "annual", "2027", "base", 50.0, "tonnes"),
    ]
    return spark.createDataFrame(rows, "target_metric string, product string, period_type string, period string, scenario string, forecast_value double, unit string")


def test_base_cards(forecast):
    assert [tuple(r) for r in forecast_tables.forecast_base_cards(forecast).collect()] == [
        ("beef", "exports", 1234.4, "tonnes", "Beef exports 2027: 1,234 tonnes"), ("beef", "production", 5000.0, "tonnes", "Beef production 2027: 5,000 tonnes"),
        ("beef", "export_share", 24.69, "percent", "Beef export share 2027: 24.7%"), ("lamb", "exports", 50.0, "tonnes", "Lamb exports 2027: 50 tonnes")]


def test_scenario_summary(forecast):
    found = sorted(map(tuple, forecast_tables.forecast_scenario_summary(forecast).collect()))
    assert found == [("beef", 900.0, 1234.4, 1500.0, None, 24.69, 30.5, 5000.0), ("lamb", None, 50.0, None, None, None, None, None)]


def test_headlines_with_and_without_forecasts(forecast):
    cards = forecast_tables.forecast_base_cards(forecast)
    lines = {r.topic: r.text for r in forecast_tables.forecast_headlines(cards).collect()}
    assert lines == {"exports": "Base-case exports: beef 1,234 tonnes; lamb 50 tonnes.", "export_share": "Base-case export share of production: beef 24.7%."}
    lines = [r.text for r in forecast_tables.forecast_headlines(cards.limit(0)).orderBy("line").collect()]
    assert lines == ["No base export forecast is available.", "No base export-share forecast is available."]


def test_fitted_values_against_numpy(spark, small):
    found = {}
    for r in steps.seasonal_trend_predict(spark, small).collect():
        found.setdefault(r["product"], []).append((int(r.period[:4]) * 12 + int(r.period[5:]) - 1, r.actual, r.predicted))
    totals = {(r["product"], r.period): r.tonnes for r in Report(spark, small).monthly_totals.collect()}
    assert set(found) == {"beef", "lamb"}
    for product, rows in found.items():
        t, actual, predicted = map(np.array, zip(*sorted(rows)))
        assert [totals[product, f"{k // 12}-{k % 12 + 1:02d}"] for k in t.tolist()] == pytest.approx(actual.tolist())
        x = np.column_stack([np.ones(len(t)), t - t[0], *[(t % 12 == s).astype(float) for s in range(1, 12)]])
        assert np.allclose(predicted, np.maximum(0, x @ np.linalg.lstsq(x, actual, rcond=None)[0]), rtol=1e-6, atol=1e-4)

"""The published forecast tables agree with a brute-force numpy fit of the same series."""

from __future__ import annotations

import numpy as np
import pytest

from drover.plans import jobs


def _fit(idx, y, periods):
    """Least-squares (minimum-norm) seasonal trend fit; returns a predictor and the residual std."""
    t = idx - idx[0]
    season = idx % periods
    x = np.column_stack([np.ones(len(t)), t.astype(float)] + [(season == k).astype(float) for k in range(1, periods)])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    std = float(np.sqrt(np.sum((y - x @ beta) ** 2) / max(len(y) - (periods + 1), 1)))

    def predict(p):
        s = p % periods
        return max(0.0, beta[0] + (beta[1 + s] if s else 0.0) + beta[1] * (p - idx[0]))

    return predict, std


def _mape(idx, y, periods):
    years = idx // periods
    last = years.max()
    train, test = years < last, years == last
    if train.sum() < 6:
        return None
    predict, _ = _fit(idx[train], y[train], periods)
    errs = [abs(predict(p) - a) / abs(a) * 100 for p, a in zip(idx[test], y[test]) if a != 0]
    return float(np.mean(errs)) if errs else None


def _expected(series, periods, forecast_year, pct=0.10):
    out = {}
    for product, rows in series.items():
        rows.sort()
        idx = np.array([r[0] for r in rows])
        y = np.array([r[1] for r in rows], dtype=float)
        predict, std = _fit(idx, y, periods)
        mape = _mape(idx, y, periods)
        for s in range(periods):
            base = predict(forecast_year * periods + s)
            band = max(abs(base) * pct, std)
            label = f"{forecast_year}-{s + 1:02d}" if periods == 12 else f"{forecast_year}Q{s + 1}"
            out[(product, label, "conservative")] = (max(0.0, base - band), std, mape)
            out[(product, label, "base")] = (base, std, mape)
            out[(product, label, "high")] = (base + band, std, mape)
    return out


def _compare(got, want):
    assert set(got) == set(want)
    for k, (v, std, mape) in want.items():
        g = got[k]
        assert g[0] == pytest.approx(v, rel=1e-6, abs=1e-6)
        assert g[1] == pytest.approx(std, rel=1e-6, abs=1e-6)
        if mape is None:
            assert g[2] is None
        else:
            assert g[2] == pytest.approx(mape, rel=1e-6, abs=1e-6)


def test_monthly_exports_forecast(spark, medium):
    totals = jobs.monthly_product_totals(spark, medium).filter("product in ('beef', 'lamb')").collect()
    series = {}
    for r in totals:
        series.setdefault(r["product"], []).append((r["report_month"].year * 12 + r["report_month"].month - 1,
                                                    r["tonnes"]))
    fy = max(r["report_month"].year for r in totals) + 1
    horizon = jobs.forecast_horizon(spark, medium).collect()
    assert horizon[0]["forecast_year"] >= fy
    fy = horizon[0]["forecast_year"]
    got = {(r["product"], r["period"], r["scenario"]): (r["forecast_value"], r["residual_std"],
                                                        r["backtest_mape_pct"])
           for r in jobs.forecast_monthly_exports(spark, medium).collect()}
    _compare(got, _expected(series, 12, fy))


def test_quarterly_production_forecast(spark, medium):
    summary = jobs.market_summary(spark, medium).filter("production_tonnes is not null").collect()
    series = {}
    for r in summary:
        year, q = int(r["quarter"][:4]), int(r["quarter"][5])
        series.setdefault(r["product"], []).append((year * 4 + q - 1, r["production_tonnes"]))
    fy = jobs.forecast_horizon(spark, medium).collect()[0]["forecast_year"]
    got = {(r["product"], r["period"], r["scenario"]): (r["forecast_value"], r["residual_std"],
                                                        r["backtest_mape_pct"])
           for r in jobs.forecast_quarterly_production(spark, medium).collect()}
    _compare(got, _expected(series, 4, fy))


def test_destination_series_forecast(spark, medium):
    clean = jobs.clean_exports(spark, medium).filter(
        "product in ('beef', 'lamb', 'mutton') and destination is not null").toPandas()
    sums = clean.groupby(["product", "destination", "report_month"], as_index=False)["tonnes"].sum()
    fy = max(d.year for d in sums["report_month"]) + 1
    want = {}
    for (product, destination), g in sums.groupby(["product", "destination"]):
        if len(g) < 6:
            continue
        rows = [(d.year * 12 + d.month - 1, v) for d, v in zip(g["report_month"], g["tonnes"])]
        for (_, period, scenario), (v, std, _) in _expected({product: rows}, 12, fy).items():
            want[(product, destination, period, scenario)] = (v, std)
    got = {(r["product"], r["destination"], r["period"], r["scenario"]): (r["forecast_value"], r["residual_std"])
           for r in jobs.forecast_destination_series(spark, medium).collect()}
    assert set(got) == set(want)
    for k, (v, std) in want.items():
        assert got[k][0] == pytest.approx(v, rel=1e-6, abs=1e-6)
        assert got[k][1] == pytest.approx(std, rel=1e-6, abs=1e-6)


def test_rollup_share_and_published_table(spark, medium):
    monthly = jobs.forecast_monthly_exports(spark, medium).toPandas()
    quarterly = jobs.forecast_quarterly_production(spark, medium).toPandas()
    monthly["quarter"] = monthly["period"].str[:4] + "Q" + ((monthly["period"].str[5:7].astype(int) + 2) // 3).astype(str)
    want = {}
    for (p, q, s), g in monthly.groupby(["product", "quarter", "scenario"]):
        want[("exports", p, "quarterly", q, s)] = g["forecast_value"].sum()
    for (p, s), g in monthly.groupby(["product", "scenario"]):
        want[("exports", p, "annual", g["period"].iloc[0][:4], s)] = g["forecast_value"].sum()
    for (p, s), g in quarterly.groupby(["product", "scenario"]):
        want[("production", p, "annual", g["period"].iloc[0][:4], s)] = g["forecast_value"].sum()
    got = {(r["target_metric"], r["product"], r["period_type"], r["period"], r["scenario"]): r["forecast_value"]
           for r in jobs.forecast_rollup(spark, medium).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)

    production = {**{("quarterly", r.product, r.period, r.scenario): r.forecast_value
                     for r in quarterly.itertuples()},
                  **{(k[2], k[1], k[3], k[4]): v for k, v in want.items() if k[0] == "production"}}
    mirror = {"conservative": "high", "base": "base", "high": "conservative"}
    share_want = {}
    for (metric, p, ptype, period, s), v in want.items():
        if metric != "exports":
            continue
        prod = production.get((ptype, p, period, mirror[s]))
        if prod is not None:
            share_want[(p, ptype, period, s)] = None if prod == 0 else v / prod * 100
    share_got = {(r["product"], r["period_type"], r["period"], r["scenario"]): r["forecast_value"]
                 for r in jobs.forecast_export_share(spark, medium).collect()}
    assert set(share_got) == set(share_want)
    for k, v in share_want.items():
        assert share_got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)

    published = jobs.market_forecast(spark, medium).collect()
    assert len(published) == len(monthly) + len(quarterly) + len(want) + len(share_want)
    metric_order = {"exports": 0, "production": 1, "export_share": 2}
    type_order = {"monthly": 0, "quarterly": 1, "annual": 2}
    scen_order = {"conservative": 0, "base": 1, "high": 2}
    keys = [(metric_order[r["target_metric"]], r["product"], type_order[r["period_type"]], r["period"],
             scen_order[r["scenario"]]) for r in published]
    assert keys == sorted(keys)
    for r in published:
        if r["target_metric"] == "exports" and r["period_type"] == "annual":
            raw = want[("exports", r["product"], "annual", r["period"], r["scenario"])]
            assert r["forecast_value"] == pytest.approx(float(np.round(raw, 2)), abs=1e-9)

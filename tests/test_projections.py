"""Expected final figures, reconciled forecasts and level breaks on made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from drover.operators import development, reconcile, screening


def month(k):
    return dt.date(2020 + k // 12, k % 12 + 1, 1)


def test_growth_with_revision_worked_out_by_hand(spark):
    # Made-up releases: January goes from 100 to 110 to 121, February from 200 to 220, March is new with 50.
    # A second market of January comes a month late, and a late release repeats what is known.
    figures = [
        ("2020-01", 0, "Alpha", 100.0), ("2020-02", 0, "Alpha", 110.0), ("2020-03", 0, "Alpha", 121.0), ("2020-03", 0, "Alpha", 121.0),
        ("2020-02", 1, "Alpha", 200.0), ("2020-03", 1, "Alpha", 220.0), ("2020-02", 0, None, 10.0), ("2020-03", 2, "Alpha", 50.0),
    ]
    rows = [(release, month(k), place, "Total Lamb", "lamb", "f", 1, 1, tonnes) for release, k, place, tonnes in figures]
    rows = spark.createDataFrame(rows, "release_month string, report_month date, destination string, metric_name string, product string, "
                                       "source_file string, col_idx int, row_idx int, tonnes double")
    known = development.known_at_each_age(rows)
    assert known._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1  # the cells are read once
    found = sorted(map(tuple, development.expected_final_exports(known).collect()))
    first, second = (120 + 220) / (100 + 200), 131 / 120
    want = [("lamb", month(0), 2, 131.0, 1.0, 131.0), ("lamb", month(1), 1, 220.0, second, 220 * second), ("lamb", month(2), 0, 50.0, first * second, 50 * first * second)]
    assert [f[:3] for f in found] == [w[:3] for w in want]
    assert np.allclose([f[3:] for f in found], [w[3:] for w in want])


def test_parts_add_up_to_the_product(spark):
    rng = np.random.default_rng(2)
    rows = []
    for name, level, noise in [("Steady", 100, 1), ("Wild", 80, 40), ("Small", 2, 1), ("Gone", 1, 0.5), ("Late", 20, 1)]:
        months = range(32, 36) if name == "Late" else range(36)
        rows += [("lamb", name, month(k), float(max(0.1, level + rng.normal(0, noise)))) for k in months]
    rows += [("lamb", None, month(k), 5.0) for k in range(30, 36)]
    parts = reconcile.export_parts(spark.createDataFrame(rows, "product string, destination string, report_month date, tonnes double"))
    assert {r.destination for r in parts.select("destination").distinct().collect()} == {"Steady", "Wild", "Small", "Gone", None}
    assert {r.tonnes > 20 for r in parts.where("destination is null and report_month >= '2022-09-01'").collect()} == {True}
    wanted = {"conservative": 40.0, "base": 190.0, "high": 400.0}
    targets = [("lamb", f"2023-{k:02d}", scenario, value * (k != 12)) for k in range(1, 13) for scenario, value in wanted.items()]
    targets = spark.createDataFrame(targets, "product string, period string, scenario string, forecast_value double")
    year = spark.createDataFrame([(2023,)], "forecast_year int")
    found = {}
    for r in reconcile.reconciled_export_forecast(parts, targets, year).collect():
        found.setdefault((r.period, r.scenario), {})[r.destination] = (r.base_value, r.forecast_value)
    assert len(found) == 36 and {len(v) for v in found.values()} == {5}
    for (period, scenario), values in found.items():
        assert sum(v for _, v in values.values()) == pytest.approx(0 if period == "2023-12" else wanted[scenario], abs=1e-6)
        assert min(v for _, v in values.values()) >= 0
        # The part with the widest band moves furthest.
        moves = {name: abs(v - base) for name, (base, v) in values.items() if v > 0}
        assert not moves or "Wild" not in moves or max(moves, key=moves.get) == "Wild"
    for k in range(1, 13):
        low, base, high = (found[f"2023-{k:02d}", s] for s in ("conservative", "base", "high"))
        assert all(low[n][1] <= base[n][1] + 1e-9 and base[n][1] <= high[n][1] + 1e-9 for n in low)


def test_breaks_match_trying_every_cut(spark):
    rng = np.random.default_rng(9)
    series = {f"m{i}": rng.normal(50, 5, rng.integers(20, 60)) for i in range(20)}
    series = {name: y + np.where(np.arange(len(y)) >= rng.integers(5, len(y)), rng.normal(0, 30), 0) for name, y in series.items()}
    # Two cuts explain as much in a symmetric series, equal figures have no break, and short series can't be cut.
    series |= {"even": np.array([1.0] * 12 + [9.0] * 12 + [1.0] * 12), "flat": np.full(40, 0.1), "short": np.arange(23.0)}
    rows = [("lamb", name, month(k), "monthly_flow", float(v)) for name, y in series.items() for k, v in enumerate(y)]
    rows += [("lamb", "m0", month(3), "calendar_ytd", 1e6), ("lamb", None, month(3), "monthly_flow", 1.0)]
    exports = spark.createDataFrame(rows, "product string, destination string, report_month date, report_scope string, tonnes double")
    found = {r.destination: r for r in screening.export_level_breaks(exports).collect()}
    for name, y in series.items():
        spread = lambda part: ((part - part.mean()) ** 2).sum()
        cuts = {k: spread(y[:k]) + spread(y[k:]) for k in range(12, len(y) - 11)}
        if not cuts or y.min() == y.max():
            assert name not in found
            continue
        cut = min(k for k, v in cuts.items() if v <= min(cuts.values()) + 1e-9 * spread(y))
        r = found.pop(name)
        assert r.break_month == month(cut), name
        assert (r.level_before, r.level_after, r.explained_share) == pytest.approx((y[:cut].mean(), y[cut:].mean(), 1 - cuts[cut] / spread(y)), abs=1e-9)
    assert not found


def test_many_parts_take_no_time_in_the_square(spark):
    rows = "select 'lamb' product, concat('m', id div 12) destination, add_months(date'2020-01-01', int(id % 12)) report_month, 1d + id % 7 tonnes from range(1200)"
    targets = spark.createDataFrame([("lamb", "2021-01", "base", 300.0)], "product string, period string, scenario string, forecast_value double")
    found = reconcile.reconciled_export_forecast(spark.sql(rows), targets, spark.createDataFrame([(2021,)], "forecast_year int"))
    assert sum(r.forecast_value for r in found.collect()) == pytest.approx(300)
    # A sum from each row to the last starts anew at every row; a running sum does not.
    plan = found._jdf.queryExecution().toString().lower()
    assert "unboundedpreceding$(), currentrow$()" in plan and "currentrow$(), unboundedfollowing$()" not in plan

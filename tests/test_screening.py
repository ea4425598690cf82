"""The cleaning ledger and the checks of export figures on made-up cells with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from drover.operators import clean, ledger, screening
from drover.sources import tables

METRICS = [("Total Lamb", "lamb", "export_volume", "tonnes"), ("Total Beef", "beef", "export_volume", "tonnes")]
KINDS = {"m": "m57dest", "c": "c57dest", "f": "f57dest"}


def cell(release, kind, month, destination, amount, metric="Total Lamb", row=2):
    """A made-up report cell."""
    return (release, f"{month:%y%m}_{KINDS[kind]}.xlsx", f"Exports {month:%B %Y}", row, 1, destination, metric, amount)


@pytest.fixture(scope="module")
def metrics(spark):
    return spark.createDataFrame(METRICS, tables.METRIC_CATALOG)


def test_every_cell_has_one_outcome(spark, metrics):
    jan = dt.date(2024, 1, 1)
    title = ("2024-02", "x_m57dest.xlsx", "No month here", 2, 1, "Total Asia", "Goat", "-")
    cells = [
        cell("2024-02", "m", jan, "Alpha", "10"), cell("2024-02", "m", jan, "Alpha", "10"), cell("2024-02", "m", jan, None, "3"),
        cell("2024-03", "m", jan, "Alpha", "12"), cell("202403", "m", jan, "Alpha", "12"), title,
        cell("2024-03", "m", jan, "Total Asia", "1", "Goat"), cell("2024-03", "m", jan, "Total Asia", "-"),
        cell("2024-03", "m", jan, "Beta", "0"), cell("2024-03", "m", jan, "Beta", None),
    ]
    production = [("2024-03", "known.xlsx", 10, 1, "Meat ; Lamb ; Here ;", "Original", "A", "2024-03-01", "5"),
                  ("2024-06", "known.xlsx", 10, 1, "Meat ; Lamb ; Here ;", "Original", "A", "2024-03-01", "6"),
                  ("2024-06", "known.xlsx", 10, 1, "Meat ; Lamb ; Here ;", "original", "A", "n.a.", "6"),
                  ("2024-06", "known.xlsx", 10, 1, "Meat ; Lamb ;", "Original", "A", "2024-03-01", "6"),
                  ("2024-06", "other.xlsx", 10, 1, "Meat ; Lamb ;", "Trend", "A", "2024-03-01", "6")]
    found = ledger.cleaning_ledger(
        spark.createDataFrame(cells, tables.EXPORT_OBS), metrics, spark.createDataFrame(production, tables.PRODUCTION_OBS),
        spark.createDataFrame([("known", "lamb", "production", "tonnes")], tables.WORKBOOK_CATALOG)).collect()
    assert sorted(map(tuple, found)) == [
        ("exports", "2024-02", "kept", 1), ("exports", "2024-02", "no_report_month", 1), ("exports", "2024-02", "superseded", 2),
        ("exports", "2024-03", "excluded_destination", 1), ("exports", "2024-03", "kept", 1), ("exports", "2024-03", "unknown_metric", 1),
        ("exports", "2024-03", "unusable_value", 2), ("exports", "202403", "malformed_release", 1),
        ("production", "2024-03", "superseded", 1), ("production", "2024-06", "kept", 1), ("production", "2024-06", "other_series", 1),
        ("production", "2024-06", "unknown_workbook", 1), ("production", "2024-06", "unusable_value", 1)]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_ledger_adds_up_to_the_tables(spark, data_dir, folder):
    archive = tables.Archive(spark, f"{data_dir}/{'sf0.001' if folder == 'small' else 'odd'}")
    found = ledger.cleaning_ledger(archive.export_obs, archive.metric_catalog, archive.production_obs, archive.workbook_catalog)
    total = {r["family"]: r["n"] for r in found.groupBy("family").agg(F.sum("row_count").alias("n")).collect()}
    kept = {r["family"]: r["n"] for r in found.where("outcome = 'kept'").groupBy("family").agg(F.sum("row_count").alias("n")).collect()}
    assert total == {"exports": archive.export_obs.count(), "production": archive.production_obs.count()}
    assert kept == {"exports": clean.clean_exports(archive.export_obs, archive.metric_catalog).count(),
                    "production": clean.clean_production(archive.production_obs, archive.workbook_catalog).count()}


def test_year_to_date_reports_against_their_months(spark, metrics):
    months = {k: dt.date(2023 + (k > 12), (k - 1) % 12 + 1, 1) for k in range(1, 19)}
    # Made-up figures: 10 a month from June 2023 on, but none for September; June 2023 is revised from 99.
    cells = [cell("2024-07", "m", months[k], "Alpha", "10") for k in range(6, 19) if k != 9]
    cells += [cell("2023-07", "m", months[6], "Alpha", "99"), cell("2024-07", "m", months[18], "ALPHA", "5")]
    cells += [cell("2024-07", "c", months[12], "Alpha", "60.5"), cell("2024-07", "f", months[18], "Alpha", "110"),
              cell("2024-07", "c", months[18], "Beta", "7"), cell("2024-08", "c", months[18], "Beta", "8"), cell("2024-07", "c", months[18], None, "7")]
    found = screening.ytd_report_check(clean.export_rows(spark.createDataFrame(cells, tables.EXPORT_OBS), metrics)).collect()
    assert sorted(map(tuple, found)) == [
        (months[12], "calendar_ytd", "Alpha", "Total Lamb", 60.5, 60.0, 6, 0.5),
        (months[18], "calendar_ytd", "Beta", "Total Lamb", 8.0, 0.0, 6, 8.0),
        (months[18], "fiscal_ytd", "Alpha", "Total Lamb", 110.0, 110.0, 1, 0.0)]


def test_three_spellings_of_one_name(spark, metrics):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    cells = [
        cell("2024-02", "m", jan, "New Port", "10"), cell("2024-03", "m", jan, "NEW  PORT", "11"), cell("2024-04", "m", jan, "new port", "12"),
        cell("2024-03", "m", feb, "New Port", "20"), cell("2024-03", "m", feb, "new port", "21"),
        cell("2024-03", "m", feb, "Elsewhere", "1"), cell("2024-03", "m", feb, None, "1"),
        cell("2024-02", "m", jan, "New Port", "5", "Total Beef"),
    ]
    exports = clean.clean_exports(spark.createDataFrame(cells, tables.EXPORT_OBS), metrics)
    assert sorted(map(tuple, screening.destination_spellings(exports).collect())) == [
        ("Elsewhere", "Elsewhere", 1, 1.0, 0.0), ("NEW  PORT", "New Port", 1, 11.0, 11.0),
        ("New Port", "New Port", 3, 35.0, 10.0), ("new port", "New Port", 2, 33.0, 0.0)]


def test_outliers_against_a_numpy_fit(spark):
    rng = np.random.default_rng(4)
    rows, want = [], {}
    for name, months in (("Alpha", range(40)), ("Beta", [*range(9), *range(15, 30)]), ("Short", range(5))):
        t = np.array(months)
        y = 100 + t + 10 * (t % 12) + rng.normal(0, 2, len(t))
        if len(t) > 6:
            y[7] += 60
            y[20] -= 60
        rows += [("lamb", name, dt.date(2020 + m // 12, m % 12 + 1, 1), float(v), int(m == 7)) for m, v in zip(months, y)]
        if len(t) < 6:
            continue
        x = np.column_stack([np.ones(len(t)), t, *[(t % 12 == s).astype(float) for s in range(1, 12)]])
        fit = x @ np.linalg.lstsq(x, y, rcond=None)[0]
        std = np.sqrt(((y - fit) ** 2).sum() / max(len(t) - 13, 1))
        for k in (1.5, 3.0):
            far = np.abs(y - fit) > k * std
            want.setdefault(k, []).extend((name, int(m), f, (v - f) / std) for m, v, f in zip(t[far], y[far], fit[far]))
    exports = spark.createDataFrame(rows, "product string, destination string, report_month date, tonnes double, is_cumulative int")
    for k, expected in want.items():
        found = screening.export_outliers(exports, k).collect()
        got = sorted((r.destination, (r.report_month.year - 2020) * 12 + r.report_month.month - 1, r.expected_tonnes, r.deviation) for r in found)
        assert [g[:2] for g in got] == [e[:2] for e in sorted(expected)]
        assert np.allclose([g[2:] for g in got], [e[2:] for e in sorted(expected)])
        assert all(r.is_cumulative == (r.report_month == dt.date(2020, 8, 1)) for r in found)
    assert len(want[1.5]) >= 4

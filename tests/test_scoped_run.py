"""The scoped report run: its options, its tables and their control totals."""

from __future__ import annotations

import pytest

from drover import config
from drover.operators import clean, summary
from drover.plans import jobs
from drover.plans.context import Report


@pytest.mark.parametrize("options, message", [
    ({"month": "2024-03", "start": "2024-01", "end": "2024-06"}, "not both"),
    ({"start": "2024-01"}, "both start and end"),
    ({"end": "2024-01"}, "both start and end"),
    ({"start": "2024-06", "end": "2024-01"}, "after end"),
    ({"month": "2024-13"}, "YYYY-MM"),
    ({"month": ""}, "YYYY-MM"),
    ({"data_start": "2024-01"}, "both start and end"),
    ({"data_start": "2024-02", "data_end": "2024-01"}, "after end"),
    ({"data_start": "2024-1", "data_end": "2024-02"}, "YYYY-MM"),
    ({"month": "2024-03", "all_releases": True}, "not both"),
    ({"data_start": "2024-01", "data_end": "2024-02", "all_dates": True}, "not both"),
])
def test_invalid_options_are_refused_before_data_is_read(spark, options, message):
    with pytest.raises(ValueError, match=message):
        jobs.scoped_report_run(spark, "/no/such/archive", **options)


def expected(spark, root, **options):
    """Control totals of tables that are each built on their own."""
    r = Report(spark, root, share=True, **options)
    tables = {
        "production_archive": (r.production_archive, "value"), "clean_production": (r.production_latest, "value"),
        "clean_exports": (r.exports_clean, "tonnes"), "exports_quarterly": (r.exports_quarterly, "tonnes"),
        "market_summary": (summary.market_summary(r.exports_quarterly, r.production_latest), "exports_tonnes"),
        "market_insights": (r.market_insights, "value"), "market_forecast": (r.market_forecast, "forecast_value"),
    }
    found = {}
    for name, (df, measure) in tables.items():
        values = [row[0] for row in df.select(measure).collect()]
        found[name] = (len(values), pytest.approx(sum(v for v in values if v is not None)))
    return found


def totals(df):
    assert [c for c, _ in df.dtypes] == ["table_name", "row_count", "control_total"]
    return {r.table_name: (r.row_count, r.control_total) for r in df.collect()}


def test_default_period(spark, small):
    start, end = config.REPORT_PERIOD
    assert totals(jobs.scoped_report_run(spark, small)) == expected(spark, small, start=start, end=end, releases=(start, end))


def test_options_are_independent(spark, small):
    found = totals(jobs.scoped_report_run(spark, small, start="2020-01", end="2023-12", all_dates=True, forecast_year=2030))
    assert found == expected(spark, small, releases=("2020-01", "2023-12"), forecast_year=2030)
    found = totals(jobs.scoped_report_run(spark, small, all_releases=True, data_start="2021-01", data_end="2022-12"))
    assert found == expected(spark, small, start="2021-01", end="2022-12")


def test_forecast_year_within_the_history_is_refused(spark, small):
    with pytest.raises(Exception, match="not after the latest history year"):
        jobs.scoped_report_run(spark, small, forecast_year=2024)


def test_window_with_malformed_bounds():
    with pytest.raises(ValueError, match="both"):
        clean.validate_window(None, "2024-01")

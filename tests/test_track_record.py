"""Past forecasts equal those of a report over the releases of that time, whatever came later."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from drover.operators import track_record
from drover.plans import jobs
from drover.plans.context import Report


def past_forecasts(rows):
    return {(r.forecast_year, r.target_metric, r.product, r.period): (r.conservative, r.base, r.high) for r in rows}


@pytest.fixture(scope="module")
def record(spark, small):
    return jobs.forecast_track_record(spark, small).collect()


@pytest.mark.parametrize("year", [2018, 2025])
def test_forecasts_equal_those_of_a_report_of_the_time(spark, small, record, year):
    then = Report(spark, small, as_of=f"{year - 1}-12", start="1900-01", end=f"{year - 1}-12", forecast_year=year, share=True)
    rows = then.monthly_exports_forecast.select("target_metric", "product", "period", "scenario", "forecast_value").unionByName(
        then.quarterly_production_forecast.select("target_metric", "product", "period", "scenario", "forecast_value")).collect()
    want = {}
    for r in rows:
        want.setdefault((year, r.target_metric, r.product, r.period), {})[r.scenario] = r.forecast_value
    got = {key: values for key, values in past_forecasts(record).items() if key[0] == year}
    assert len(got) == len(want) == 32
    for key, values in got.items():
        assert values == pytest.approx([want[key][s] for s in ("conservative", "base", "high")], abs=0.006)


def test_errors_and_bands(record):
    for r in record:
        assert r.error_pct == pytest.approx((r.base - r.actual) / abs(r.actual) * 100, rel=1e-3, abs=0.02)
        if min(abs(r.actual - r.conservative), abs(r.actual - r.high)) > 0.01:
            assert r.in_band == (r.conservative <= r.actual <= r.high)


def test_later_releases_change_only_what_is_published(spark, small, record, tmp_path):
    tables = Report(spark, small)
    later = F.col("release_month") > "2021-12"
    # Made-up revisions: every figure released after 2021 is ten times as high.
    tables.export_obs.withColumn("amount", F.when(later, F.concat("amount", F.lit("0"))).otherwise(F.col("amount"))).write.parquet(f"{tmp_path}/export_obs.parquet")
    tables.production_obs.withColumn("value_text", F.when(later, F.concat(F.trim("value_text"), F.lit("0"))).otherwise(F.col("value_text"))).write.parquet(f"{tmp_path}/production_obs.parquet")
    tables.metric_catalog.write.parquet(f"{tmp_path}/metric_catalog.parquet")
    tables.workbook_catalog.write.parquet(f"{tmp_path}/workbook_catalog.parquet")
    revised = jobs.forecast_track_record(spark, str(tmp_path)).collect()
    until = lambda rows: {k: v for k, v in past_forecasts(rows).items() if k[0] <= 2022}
    assert until(revised) == until(record) and len(until(record)) > 50
    assert past_forecasts(revised) != past_forecasts(record)


def test_a_figure_counts_between_its_revisions(spark):
    rows = [("2019-05", 2019, 1.0), ("2019-08", 2019, 2.0), ("2021-02", 2019, 3.0), ("2021-02", 2021, 9.0)]
    rows = spark.createDataFrame(rows, "release_month string, key int, tonnes double").selectExpr(
        "*", "make_date(key, 3, 1) report_month", "'f' source_file", "1 col_idx", "1 row_idx")
    last = spark.createDataFrame([(2023,)], "last_year int")
    known = track_record.known_by_year(rows, ["key"], "tonnes", "report_month", last).select("forecast_year", "key", "tonnes")
    assert sorted(map(tuple, known.collect())) == [(2020, 2019, 2.0), (2021, 2019, 2.0), (2022, 2019, 3.0), (2022, 2021, 9.0), (2023, 2019, 3.0), (2023, 2021, 9.0)]

"""Backtests, scenario bands and direction tags on made-up rows with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from drover.operators import forecast, forecast_tables


def test_error_and_rank_of_each_destination(spark):
    months = [dt.date(2021 + i // 12, i % 12 + 1, 1) for i in range(36)]
    # Steady and Calm sell 10 a month; Jumpy doubles in its last year, so a forecast of 10 is half of what came.
    rows = [("lamb", name, m, 10.0) for name in ("Steady", "Calm") for m in months]
    rows += [("lamb", "Jumpy", m, 20.0 if m.year == 2023 else 10.0) for m in months]
    # New has one year only and Late five months before its last year, too few to train on. Rows without a destination are no series.
    rows += [("lamb", "New", m, 5.0) for m in months[24:]] + [("lamb", None, months[0], 5.0)]
    rows += [("lamb", "Late", m, 5.0) for m in months[19:26]] + [("beef", "Jumpy", m, 7.0) for m in months[6:25]]
    exports = spark.createDataFrame(rows, "product string, destination string, report_month date, tonnes double")
    found = forecast_tables.destination_forecast_accuracy(exports)
    assert dict(found.dtypes) == {
        "product": "string", "destination": "string", "training_points": "bigint", "test_points": "bigint",
        "backtest_mape_pct": "double", "accuracy_rank": "int"}
    assert sorted(map(tuple, found.collect())) == [
        ("beef", "Jumpy", 18, 1, 0.0, 1), ("lamb", "Calm", 24, 12, 0.0, 1), ("lamb", "Jumpy", 24, 12, 50.0, 3),
        ("lamb", "Late", 5, 2, None, None), ("lamb", "New", 0, 12, None, None), ("lamb", "Steady", 24, 12, 0.0, 2)]


def test_bands_take_the_wider_margin_and_stop_at_zero(spark):
    rows = spark.createDataFrame([(100.0, 4.0), (100.0, 30.0), (5.0, 8.0)], "base double, std double")
    found = rows.select("base", "std", F.inline(forecast.scenario_rows(F.col("base"), F.col("std"), 0.1))).collect()
    assert [r["forecast_value"] for r in found] == [90.0, 100.0, 110.0, 70.0, 100.0, 130.0, 0.0, 5.0, 13.0]

"""Forecasts of every market by whichever of three simple methods did best on its last year.

The seasonal trend needs some history and fits steady markets; a market that is new, or
sells now and then, is often closer to its last year or to its recent mean. Each series is
therefore forecast twice by each method: once from the years before its last one, which is
the test, and once from all its figures. Both runs are rows of one plan, so the trends of
all series and both runs are fitted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drover import config
from drover.operators import forecast as FC
from drover.operators.forecast_tables import DESTINATION_SERIES, destination_months
from drover.operators.insights import attach_scalars

# In the order that decides between equal errors.
METHODS = ("seasonal_trend", "last_year", "recent_mean")
RECENT_FIGURES = 12


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values)


def both_runs(history: DataFrame, forecast_year: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Two rows per series: ``figures`` to learn from and ``periods`` to predict, for the test and for the forecast.

    A series has one figure a month, so its figures fit in one row. The test has no row
    where all figures are from one year.
    """
    series = history.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("pidx", "season", "year", "y"))).alias("all"))
    series = attach_scalars(series, forecast_year)
    last_year = F.element_at("all", -1)["year"]
    of_last_year = F.filter("all", lambda x: x["year"] == last_year)
    year_ahead = F.transform(F.sequence(F.lit(1), F.lit(FC.MONTHLY)), lambda season: F.struct(
        FC.period_index(F.col("forecast_year"), season, FC.MONTHLY).alias("pidx"), season.alias("season"),
        F.col("forecast_year").alias("year"), F.lit(None).cast("double").alias("y")))
    runs = series.select(*keys, F.inline(F.array(
        F.struct(F.lit(True).alias("is_test"), F.filter("all", lambda x: x["year"] < last_year).alias("figures"), of_last_year.alias("periods")),
        F.struct(F.lit(False).alias("is_test"), F.col("all").alias("figures"), year_ahead.alias("periods")),
    )))
    return runs.where(F.size("figures") > 0)


def _predictions(runs: DataFrame) -> Column:
    """Per period to predict the actual figure, if known, and what each method says."""
    recent = _mean(F.transform(F.slice("figures", F.greatest(F.size("figures") - RECENT_FIGURES + 1, F.lit(1)), RECENT_FIGURES), lambda x: x["y"]))

    def of(period: Column) -> Column:
        same_month = F.filter("figures", lambda x: x["season"] == period["season"])
        return F.struct(
            period["pidx"].alias("pidx"), period["y"].alias("actual"),
            FC.predict(runs, period["pidx"], period["season"]).alias("seasonal_trend"),
            F.coalesce(F.try_element_at(same_month, F.lit(-1))["y"], recent).alias("last_year"),
            recent.alias("recent_mean"),
        )

    return F.transform("periods", of)


def best_method_forecast(exports_clean: DataFrame, products: Sequence[str] = config.MIX_PRODUCTS) -> DataFrame:
    """Monthly forecast of each (product, destination) series by the method with the least error in its test.

    ``seasonal_trend`` takes part from six figures on, ``last_year`` repeats the latest figure
    of the same calendar month, and ``recent_mean`` is the mean of the latest twelve figures.
    The test holds out the series' last calendar year; an error is the mean distance in
    percent of what came. A series of one year only can't be tested and gets its recent mean.
    The forecast is for the year after the latest month of all series.
    """
    keys, run = DESTINATION_SERIES, [*DESTINATION_SERIES, "is_test"]
    history = FC.monthly_history(destination_months(exports_clean, products), "report_month", "tonnes", keys)
    forecast_year = history.agg((F.max("year") + 1).alias("forecast_year"))
    runs = both_runs(history, forecast_year, keys)
    trends = FC.seasonal_trend_fit(runs.select(*run, F.inline("figures")), run, FC.MONTHLY, on_short="null")
    runs = runs.join(trends, run)
    predicted = runs.select(*run, _predictions(runs).alias("predicted"))

    def error(method: str) -> Column:
        return F.round(_mean(F.transform("predicted", lambda x: F.abs(x[method] - x["actual"]) / x["actual"] * 100)), 2)

    errors = F.struct(*[error(m).alias(m) for m in METHODS])
    series = predicted.groupBy(*keys).agg(
        F.max(F.when(F.col("is_test"), errors)).alias("errors"), F.max(F.when(~F.col("is_test"), F.col("predicted"))).alias("predicted"))
    least = F.least(*[F.col("errors")[m] for m in METHODS])
    method = F.coalesce(*[F.when(F.col("errors")[m] == least, m) for m in METHODS], F.lit("recent_mean"))
    rows = series.select(*keys, method.alias("method"), least.alias("method_error_pct"),
                         F.col("errors")["seasonal_trend"].alias("trend_error_pct"), F.inline("predicted"))
    value = F.coalesce(*[F.when(F.col("method") == m, F.col(m)) for m in METHODS])
    return rows.select(*keys, FC.period_label(F.col("pidx"), FC.MONTHLY).alias("period"), "method", value.alias("forecast_value"),
                       "method_error_pct", "trend_error_pct")

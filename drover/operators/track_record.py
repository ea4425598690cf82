"""What past forecasts would have said, from nothing but the releases known at the time.

A forecast for a year may use the releases up to the December before. All these states
of knowledge are found in one plan: of each figure the latest row per release year is
known from the next year on, until a later year's row replaces it. So a figure counts in
the forecast years between two of its revisions, and no past state is rebuilt by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drover import config
from drover.operators import forecast as FC
from drover.operators.insights import attach_scalars
from drover.operators.revisions import EXPORT_KEY, PRODUCTION_KEY, latest_by

YEARLY_SERIES = ["forecast_year", "product"]


def known_by_year(rows: DataFrame, keys: Sequence[str], value: str, date: str, last_year: DataFrame) -> DataFrame:
    """``rows`` as known at the start of each ``forecast_year``, without what is dated in that year or later.

    ``rows`` are typed rows of every release with their cell position, and ``last_year`` holds
    one row with the latest year that matters.
    """
    rows = rows.withColumn("known_from", F.substring("release_month", 1, 4).cast("int") + 1)
    rows = latest_by(rows, (*keys, "known_from"), extra_order=[F.col(value).desc()], together=keys)
    replaced = F.lead("known_from").over(Window.partitionBy(*keys).orderBy("known_from"))
    rows = attach_scalars(rows.withColumn("replaced", replaced), last_year)
    first = F.greatest("known_from", F.year(date) + 1)
    last = F.least(F.col("replaced") - 1, F.col("last_year"))
    return rows.where(first <= last).withColumn("forecast_year", F.explode(F.sequence(first, last)))


def _forecasts(history: DataFrame, periods: int, metric: str, pct: float) -> DataFrame:
    model = FC.seasonal_trend_fit(history, YEARLY_SERIES, periods, on_short="skip")
    rows = FC.year_ahead(model, YEARLY_SERIES, periods, pct)
    scenario = lambda name: F.max(F.when(F.col("scenario") == name, F.col("forecast_value"))).alias(name)
    return rows.groupBy(*YEARLY_SERIES, "period").agg(*map(scenario, config.SCENARIOS)).withColumn("target_metric", F.lit(metric))


def forecast_track_record(
    export_rows: DataFrame, production_rows: DataFrame, monthly_totals: DataFrame, summary: DataFrame,
    products: Sequence[str] = config.CORE_PRODUCTS, pct: float = config.DEFAULTS.scenario_pct,
) -> DataFrame:
    """The forecast that each past year would have had, beside the figures published since.

    ``export_rows`` and ``production_rows`` are clean rows of every release with their cell
    position, ``monthly_totals`` and ``summary`` today's figures. A series with too few
    periods before a year has no forecast for it.
    """
    exports = monthly_totals.where(F.col("product").isin(*products)).select(
        F.lit("exports").alias("target_metric"), "product", "period", F.col("tonnes").alias("actual"))
    production = summary.where(F.col("product").isin(*products) & F.col("production_tonnes").isNotNull()).select(
        F.lit("production").alias("target_metric"), "product", F.col("quarter").alias("period"), F.col("production_tonnes").alias("actual"))
    actual = exports.unionByName(production)
    last_year = actual.agg(F.max(F.substring("period", 1, 4).cast("int")).alias("last_year"))

    known = known_by_year(export_rows.where(F.col("product").isin(*products)), EXPORT_KEY, "tonnes", "report_month", last_year)
    months = known.groupBy(*YEARLY_SERIES, "report_month").agg(F.sum("tonnes").alias("tonnes"))
    past_exports = _forecasts(FC.monthly_history(months, "report_month", "tonnes", YEARLY_SERIES), FC.MONTHLY, "exports", pct)

    # A later release may move a series to another product or state, so these are looked at last.
    known = known_by_year(production_rows, PRODUCTION_KEY, "value", "date", last_year)
    national = (F.col("state") == config.NATIONAL_STATE) & (F.col("metric_group") == "production") & (F.col("unit") == "tonnes")
    quarters = known.where(national & F.col("product").isin(*products)).groupBy(*YEARLY_SERIES, "quarter").agg(F.sum("value").alias("value"))
    past_production = _forecasts(FC.quarterly_history(quarters, "quarter", "value", YEARLY_SERIES), FC.QUARTERLY, "production", pct)

    compared = past_exports.unionByName(past_production).join(actual, ["target_metric", "product", "period"])
    error: Column = F.when(F.col("actual") != 0, (F.col("base") - F.col("actual")) / F.abs("actual") * 100)
    return compared.select(
        F.col("forecast_year").cast("int").alias("forecast_year"), "target_metric", "product", "period",
        *[F.round(c, 2).alias(c) for c in config.SCENARIOS],
        # As a decimal, a half is rounded up in whatever order the figures were summed.
        F.round(F.col("actual").cast("decimal(38,6)"), 2).cast("double").alias("actual"), F.round(error, 2).alias("error_pct"),
        F.col("actual").between(F.col("conservative"), F.col("high")).alias("in_band"),
    )

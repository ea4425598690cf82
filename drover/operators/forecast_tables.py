"""The published forecast: exports, production and export share under three scenarios.

Monthly exports and quarterly national production are each fitted per product
with :mod:`drover.operators.forecast`; monthly and quarterly forecasts are
summed to coarser periods, and export share is derived from the two with
mirrored scenarios. The result is rounded only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drover import config
from drover.functions import columns as C
from drover.operators import forecast as FC
from drover.operators.insights import attach_scalars
from drover.operators.summary import MARKET_SUMMARY_CTE

FORECAST_COLUMNS = (
    "forecast_year", "target_metric", "product", "period_type", "period", "scenario", "forecast_value",
    "unit", "model_name", "model_detail", "training_start", "training_end", "training_points",
    "residual_std", "backtest_mape_pct",
)


def history_years(monthly_totals: DataFrame, summary: DataFrame, products: Sequence[str]) -> DataFrame:
    """Years that carry forecast history: export months and quarters with production."""
    exports = monthly_totals.filter(F.col("product").isin(*products)).select(F.year("report_month").alias("year"))
    production = summary.filter(F.col("production_tonnes").isNotNull()).select(
        F.substring("quarter", 1, 4).cast("int").alias("year"))
    return exports.unionByName(production)


def forecast_year_frame(horizon: DataFrame) -> DataFrame:
    """One-row frame holding the forecast year of a horizon."""
    return horizon.agg(F.max("forecast_year").alias("forecast_year"))


def _volume_forecast(
    history: DataFrame,
    periods: int,
    fy: DataFrame,
    pct: float,
    target_metric: str,
    period_type: str,
) -> DataFrame:
    keys = ["product"]
    model = FC.seasonal_trend_fit(history, keys, periods)
    backtest = FC.backtest_mape(history, keys, periods)
    rows = FC.forecast_series(model, keys, fy, periods, pct).join(backtest, keys, "left")
    return rows.select(
        F.col("forecast_year").cast("int").alias("forecast_year"),
        F.lit(target_metric).alias("target_metric"),
        "product",
        F.lit(period_type).alias("period_type"),
        "period",
        "scenario",
        "forecast_value",
        F.lit("tonnes").alias("unit"),
        F.lit(config.MODEL_NAME).alias("model_name"),
        F.lit(config.MODEL_DETAIL).alias("model_detail"),
        FC.period_label(F.col("t0"), periods).alias("training_start"),
        FC.period_label(F.col("t1"), periods).alias("training_end"),
        "training_points",
        "residual_std",
        "backtest_mape_pct",
    )


def monthly_export_history(monthly_totals: DataFrame, products: Sequence[str]) -> DataFrame:
    return FC.monthly_history(monthly_totals.filter(F.col("product").isin(*products)), "report_month", "tonnes",
                              ["product"])


def quarterly_production_history(summary: DataFrame, products: Sequence[str]) -> DataFrame:
    rows = summary.filter(F.col("production_tonnes").isNotNull() & F.col("product").isin(*products))
    return FC.quarterly_history(rows, "quarter", "production_tonnes", ["product"])


def forecast_monthly_exports(
    monthly_totals: DataFrame, fy: DataFrame, pct: float = 0.10, products: Sequence[str] = config.CORE_PRODUCTS,
) -> DataFrame:
    """Monthly export forecast of the forecast year per product and scenario."""
    return _volume_forecast(monthly_export_history(monthly_totals, products), FC.MONTHLY, fy, pct,
                            "exports", "monthly")


def forecast_quarterly_production(
    summary: DataFrame, fy: DataFrame, pct: float = 0.10, products: Sequence[str] = config.CORE_PRODUCTS,
) -> DataFrame:
    """Quarterly national production forecast of the forecast year per product and scenario."""
    return _volume_forecast(quarterly_production_history(summary, products), FC.QUARTERLY, fy, pct,
                            "production", "quarterly")


def backtests(monthly_totals: DataFrame, summary: DataFrame, products: Sequence[str] = config.CORE_PRODUCTS):
    """Backtest error per target metric and product."""
    ex = FC.backtest_mape(monthly_export_history(monthly_totals, products), ["product"], FC.MONTHLY)
    pr = FC.backtest_mape(quarterly_production_history(summary, products), ["product"], FC.QUARTERLY)
    return ex.select(F.lit("exports").alias("target_metric"), "product", "backtest_mape_pct").unionByName(
        pr.select(F.lit("production").alias("target_metric"), "product", "backtest_mape_pct"))


def _coarser(df: DataFrame, period_type: str, period) -> DataFrame:
    return df.groupBy(
        "target_metric", "product", F.lit(period_type).alias("period_type"), period.alias("period"), "scenario",
    ).agg(
        F.sum("forecast_value").alias("forecast_value"),
        F.max("residual_std").alias("residual_std"),
        F.max("training_points").alias("training_points"),
        F.max("backtest_mape_pct").alias("backtest_mape_pct"),
        F.max("forecast_year").alias("forecast_year"),
        F.max("unit").alias("unit"),
        F.max("model_name").alias("model_name"),
        F.max("model_detail").alias("model_detail"),
        F.max("training_start").alias("training_start"),
        F.max("training_end").alias("training_end"),
    )


def forecast_rollup(monthly_exports: DataFrame, quarterly_production: DataFrame) -> DataFrame:
    """Exports to quarters and the year, production to the year; bands are summed as they stand.

    The metadata of a series is constant, so ``max`` returns its first
    non-null value.
    """
    month = F.substring("period", 6, 2).cast("int")
    to_quarter = F.concat(F.substring("period", 1, 4), F.lit("Q"), F.ceil(month / 3).cast("string"))
    year = F.substring("period", 1, 4)
    return (
        _coarser(monthly_exports, "quarterly", to_quarter)
        .unionByName(_coarser(monthly_exports, "annual", year))
        .unionByName(_coarser(quarterly_production, "annual", year))
    )


def forecast_export_share(rollup: DataFrame, quarterly_production: DataFrame) -> DataFrame:
    """Exports as a percent of production per quarter and year with mirrored scenarios.

    Conservative is low exports over high production, base is base over base
    and high is high exports over low production.
    """
    exports = rollup.filter(F.col("target_metric") == "exports")
    production = rollup.filter(F.col("target_metric") == "production").unionByName(
        quarterly_production.select(*rollup.columns))
    mirrored = (
        F.when(F.col("scenario") == "conservative", "high")
        .when(F.col("scenario") == "high", "conservative").otherwise(F.col("scenario"))
    )
    prod = production.select(
        "product", "period_type", "period", mirrored.alias("scenario"),
        F.col("forecast_value").alias("_production"),
    )
    joined = exports.join(prod, ["product", "period_type", "period", "scenario"], "inner")
    return joined.select(
        "forecast_year",
        F.lit("export_share").alias("target_metric"),
        "product",
        "period_type",
        "period",
        "scenario",
        C.safe_ratio_pct("forecast_value", "_production").alias("forecast_value"),
        F.lit("percent").alias("unit"),
        F.lit(config.SHARE_MODEL_NAME).alias("model_name"),
        F.lit("forecast exports divided by forecast production, scenarios mirrored").alias("model_detail"),
        "training_start",
        "training_end",
        "training_points",
        F.lit(None).cast("double").alias("residual_std"),
        F.lit(None).cast("double").alias("backtest_mape_pct"),
    )


def market_forecast(monthly_exports: DataFrame, quarterly_production: DataFrame) -> DataFrame:
    """Stack every forecast kind, round to 2 decimals half to even and order for publication."""
    rollup = forecast_rollup(monthly_exports, quarterly_production)
    share = forecast_export_share(rollup, quarterly_production)
    parts = [monthly_exports, quarterly_production, rollup.select(*FORECAST_COLUMNS), share]
    stacked = parts[0].select(*FORECAST_COLUMNS)
    for p in parts[1:]:
        stacked = stacked.unionByName(p.select(*FORECAST_COLUMNS))
    rounded = stacked.withColumns({
        "forecast_value": C.round2_even("forecast_value"),
        "residual_std": C.round2_even("residual_std"),
        "backtest_mape_pct": C.round2_even("backtest_mape_pct"),
        "forecast_year": F.col("forecast_year").cast("int"),
        "training_points": F.col("training_points").cast("long"),
    })
    return rounded.orderBy(*forecast_order())


def forecast_order():
    """Publication order: metric, product, period type, period, scenario."""
    def position(col, values):
        return F.array_position(F.array(*[F.lit(v) for v in values]), F.col(col))
    return [
        position("target_metric", config.TARGET_METRICS), F.col("product"),
        position("period_type", config.PERIOD_TYPES), F.col("period"),
        position("scenario", config.SCENARIOS),
    ]


DESTINATION_SERIES = ["product", "destination"]


def destination_months(exports_clean: DataFrame, products: Sequence[str]) -> DataFrame:
    """Exported tonnes per month of every (product, destination) series."""
    return (
        exports_clean.filter(F.col("product").isin(*products) & F.col("destination").isNotNull())
        .groupBy(*DESTINATION_SERIES, "report_month").agg(F.sum("tonnes").alias("tonnes"))
    )


def destination_forecast_accuracy(exports_clean: DataFrame, products: Sequence[str] = config.MIX_PRODUCTS) -> DataFrame:
    """How far off the forecast of each (product, destination) series would have been in its last year.

    The last calendar year of a series is held out, the model is fitted on the months
    before, and ``backtest_mape_pct`` is the mean error in percent; null where fewer than
    six months remain to train on. ``accuracy_rank`` puts a product's destinations in order
    of that error; those without one have no rank.
    """
    history = FC.monthly_history(destination_months(exports_clean, products), "report_month", "tonnes", DESTINATION_SERIES)
    per_year = history.groupBy(*DESTINATION_SERIES, "year").agg(F.count("*").alias("months"))
    points = per_year.groupBy(*DESTINATION_SERIES).agg(F.sum("months").alias("months"), F.max_by("months", "year").alias("test_points"))
    scored = points.join(FC.backtest_mape(history, DESTINATION_SERIES, FC.MONTHLY), DESTINATION_SERIES)
    scored = scored.withColumn("backtest_mape_pct", F.round("backtest_mape_pct", 2))
    best_first = Window.partitionBy("product").orderBy(F.col("backtest_mape_pct").asc_nulls_last(), "destination")
    return scored.select(
        *DESTINATION_SERIES, (F.col("months") - F.col("test_points")).alias("training_points"), "test_points", "backtest_mape_pct",
        F.when(F.col("backtest_mape_pct").isNotNull(), F.row_number().over(best_first)).alias("accuracy_rank"),
    )


def forecast_destination_series(
    exports_clean: DataFrame,
    products: Sequence[str] = config.MIX_PRODUCTS,
    pct: float = 0.10,
    min_points: int = config.MIN_TRAINING_POINTS,
) -> tuple[DataFrame, DataFrame]:
    """Forecast every (product, destination) series at once; return (forecasts, skipped short series).

    The forecast year is the year after the latest report month over all
    series, a one-row aggregate attached to every model.
    """
    keys = DESTINATION_SERIES
    series = destination_months(exports_clean, products)
    history = FC.monthly_history(series, "report_month", "tonnes", keys)
    fitted = FC.seasonal_trend_fit(history, keys, FC.MONTHLY, on_short="null", min_points=min_points)
    fy = series.agg((F.max(F.year("report_month")) + 1).alias("forecast_year"))
    model = fitted.filter(F.col("training_points") >= min_points)
    skipped = fitted.filter(F.col("training_points") < min_points).select(*keys, "training_points")
    rows = FC.forecast_series(model, keys, fy, FC.MONTHLY, pct)
    return rows.select(*keys, "period", "scenario", "forecast_value", "residual_std", "training_points"), skipped


# ---------------------------------------------------------------- report cards


def _number_text(value, unit) -> F.Column:
    return (
        F.when(value.isNull(), F.lit("not available"))
        .when(unit == "percent", F.concat(F.format_number(value, 1), F.lit("%")))
        .otherwise(F.concat(F.format_number(value, 0), F.lit(" tonnes")))
    )


def forecast_base_cards(forecast: DataFrame) -> DataFrame:
    """Annual base-scenario cards per product for exports, production and export share."""
    base = forecast.filter((F.col("period_type") == "annual") & (F.col("scenario") == "base"))
    label = F.concat(
        F.initcap(F.regexp_replace("product", "_", " ")), F.lit(" "),
        F.regexp_replace("target_metric", "_", " "), F.lit(" "), F.col("period"), F.lit(": "),
        _number_text(F.col("forecast_value"), F.col("unit")),
    )
    order = F.array_position(F.array(*[F.lit(v) for v in config.TARGET_METRICS]), F.col("target_metric"))
    return base.select("product", "target_metric", "forecast_value", "unit", label.alias("label"),
                       order.alias("_o")).orderBy("product", "_o").drop("_o")


def forecast_scenario_summary(forecast: DataFrame) -> DataFrame:
    """One row per product: annual exports and share under each scenario, and base production."""
    annual = forecast.filter(F.col("period_type") == "annual")

    def pick(metric, scenario):
        cond = (F.col("target_metric") == metric) & (F.col("scenario") == scenario)
        return F.max(F.when(cond, F.col("forecast_value")))

    return annual.groupBy("product").agg(
        pick("exports", "conservative").alias("exports_conservative"),
        pick("exports", "base").alias("exports_base"),
        pick("exports", "high").alias("exports_high"),
        pick("export_share", "conservative").alias("share_conservative"),
        pick("export_share", "base").alias("share_base"),
        pick("export_share", "high").alias("share_high"),
        pick("production", "base").alias("production_base"),
    )


def forecast_headlines(cards: DataFrame, products: Sequence[str] = config.CORE_PRODUCTS) -> DataFrame:
    """Two report lines: base exports and base export share of the core products, with fallbacks."""
    core = cards.filter(F.col("product").isin(*products))

    def phrase(metric):
        return F.array_join(F.array_sort(F.collect_list(F.when(
            F.col("target_metric") == metric,
            F.concat(F.col("product"), F.lit(" "), _number_text(F.col("forecast_value"), F.col("unit")))))), "; ")

    agg = core.agg(phrase("exports").alias("_exports"), phrase("export_share").alias("_share"))
    agg = attach_scalars(cards.sparkSession.createDataFrame([(1,)], "_one int"), agg)
    exports_line = F.when(F.col("_exports") != "", F.concat(F.lit("Base-case exports: "), F.col("_exports"), F.lit(".")))
    share_line = F.when(F.col("_share") != "", F.concat(F.lit("Base-case export share of production: "),
                                                       F.col("_share"), F.lit(".")))
    return agg.select(F.inline(F.array(
        F.struct(F.lit(1).alias("line"), F.lit("exports").alias("topic"),
                 F.coalesce(exports_line, F.lit("No base export forecast is available.")).alias("text")),
        F.struct(F.lit(2).alias("line"), F.lit("export_share").alias("topic"),
                 F.coalesce(share_line, F.lit("No base export-share forecast is available.")).alias("text")),
    )))


# ---------------------------------------------------------------- SQL statements of the results


FORECAST_HORIZON_SQL = "WITH" + MARKET_SUMMARY_CTE + r""",
history_years AS (
    SELECT year(report_month) AS year FROM clean_exports WHERE product IN ('beef', 'lamb')
    UNION ALL
    SELECT CAST(substr(quarter, 1, 4) AS INTEGER) FROM market_summary WHERE production_tonnes IS NOT NULL
),
horizon AS (SELECT CAST(max(year) + 1 AS INTEGER) AS forecast_year FROM history_years)
SELECT forecast_year, 'monthly' AS period_type, CAST(forecast_year AS VARCHAR) || '-' || lpad(CAST(m AS VARCHAR), 2, '0')
           AS period, make_date(forecast_year, m, 1) AS period_start
FROM horizon, range(1, 13) AS t(m)
UNION ALL
SELECT forecast_year, 'quarterly', CAST(forecast_year AS VARCHAR) || 'Q' || CAST(q AS VARCHAR),
       make_date(forecast_year, CAST(q * 3 - 2 AS INTEGER), 1)
FROM horizon, range(1, 5) AS t(q)"""

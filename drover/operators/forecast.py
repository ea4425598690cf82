"""Seasonal trend forecasts fitted for any number of series at once.

Model: ``value = c_season + b * t`` where ``t`` is the calendar distance from
the series' first period, with an intercept, a time index and ``P - 1`` season
dummies (season 1 the baseline). The least-squares fit, and the minimum-norm
one when the design is rank-deficient, has a closed form in per-season
averages and centred sums:

* when some season is seen twice (``n > k`` observed seasons), the slope is the
  within-season estimator ``sum Sxy_s / sum Sxx_s``;
* when each season is seen once and season 1 is among them,
  ``b = (T1 Y1 + sum (T_s - T1)(Y_s - Y1)) / (1 + T1^2 + sum (T_s - T1)^2)``;
* when each is seen once and season 1 is absent,
  ``b = (sum T Y - sum T sum Y / (k + 1)) / (1 + sum T^2 - (sum T)^2 / (k + 1))``.

An observed season's level is ``c_s = Y_s - b T_s``; an unobserved one takes the
intercept, ``c_1`` if season 1 was seen and ``sum c_s / (k + 1)`` otherwise. The
residual sum of squares is ``sum (Syy_s - 2 b Sxy_s + b^2 Sxx_s)``, computed from
centred sums so it never cancels catastrophically.

So a fit is two grouped aggregations (per series and season, then per series)
with at most ``P`` season rows per series in the second step; no solver and no
per-series Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drover import config

MONTHLY = 12
QUARTERLY = 4


def period_index(year, season, periods: int) -> Column:
    """Integer index of a period: consecutive periods differ by one."""
    return year * periods + season - 1


def period_label(index, periods: int) -> Column:
    """``YYYY-MM`` for monthly and ``YYYYQn`` for quarterly indexes."""
    year = F.floor(index / periods).cast("int")
    season = (index - year * periods + 1).cast("int")
    if periods == MONTHLY:
        return F.concat(year.cast("string"), F.lit("-"), F.lpad(season.cast("string"), 2, "0"))
    return F.concat(year.cast("string"), F.lit("Q"), season.cast("string"))


def monthly_history(df: DataFrame, date_col: str, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Series rows ``(keys, pidx, season, year, y)`` from a monthly date column."""
    return df.select(
        *keys,
        period_index(F.year(date_col), F.month(date_col), MONTHLY).alias("pidx"),
        F.month(date_col).alias("season"),
        F.year(date_col).alias("year"),
        F.col(value_col).cast("double").alias("y"),
    )


def quarterly_history(df: DataFrame, quarter_col: str, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Series rows from a ``YYYYQn`` quarter label column."""
    year = F.substring(quarter_col, 1, 4).cast("int")
    q = F.substring(quarter_col, 6, 1).cast("int")
    return df.select(
        *keys,
        period_index(year, q, QUARTERLY).alias("pidx"),
        q.alias("season"),
        year.alias("year"),
        F.col(value_col).cast("double").alias("y"),
    )


def seasonal_trend_fit(
    history: DataFrame,
    keys: Sequence[str],
    periods: int,
    on_short: str = "error",
    min_points: int = config.MIN_TRAINING_POINTS,
) -> DataFrame:
    """Fit every series of ``history`` (columns ``keys, pidx, season, y``).

    Returns one row per series: ``slope``, ``season_levels`` (levels of
    seasons 1..P), ``intercept``, ``residual_std``, ``training_points``, the
    first and last period index ``t0`` and ``t1``. Series with fewer than
    ``min_points`` points fail the job (``on_short="error"``), are dropped
    (``"skip"``) or get null fits (``"null"``).
    """
    per_season = history.groupBy(*keys, "season").agg(
        F.count("*").alias("n"),
        F.avg("pidx").alias("tabs"),
        F.avg("y").alias("ym"),
        F.regr_sxx("y", "pidx").alias("sxx"),
        F.regr_sxy("y", "pidx").alias("sxy"),
        F.regr_syy("y", "pidx").alias("syy"),
        F.min("pidx").alias("p0"),
        F.max("pidx").alias("p1"),
    )
    series = per_season.groupBy(*keys).agg(
        F.collect_list(F.struct("season", "n", "tabs", "ym", "sxx", "sxy", "syy")).alias("st"),
        F.sum("n").alias("training_points"),
        F.min("p0").alias("t0"),
        F.max("p1").alias("t1"),
    )
    n = F.col("training_points")
    k = F.size("st")
    t0 = F.col("t0")

    def total(fn) -> Column:
        return F.aggregate("st", F.lit(0.0).cast("double"), lambda acc, x: acc + fn(x))

    def t_of(x) -> Column:
        return x["tabs"] - t0

    first = F.filter("st", lambda x: x["season"] == 1)
    has1 = F.size(first) > 0
    t1m = F.get(first, 0)["tabs"] - t0
    y1m = F.get(first, 0)["ym"]
    within = total(lambda x: x["sxy"]) / total(lambda x: x["sxx"])
    with_base = (
        (t1m * y1m + total(lambda x: (t_of(x) - t1m) * (x["ym"] - y1m)))
        / (1 + t1m * t1m + total(lambda x: (t_of(x) - t1m) * (t_of(x) - t1m)))
    )
    st_sum = total(t_of)
    sy_sum = total(lambda x: x["ym"])
    without_base = (
        (total(lambda x: t_of(x) * x["ym"]) - st_sum * sy_sum / (k + 1))
        / (1 + total(lambda x: t_of(x) * t_of(x)) - st_sum * st_sum / (k + 1))
    )
    slope = F.when(n > k, within).when(has1, with_base).otherwise(without_base)
    fitted = series.withColumn("slope", slope)
    levels = F.transform("st", lambda x: F.struct(x["season"].alias("season"),
                                                  (x["ym"] - F.col("slope") * t_of(x)).alias("level")))
    fitted = fitted.withColumn("_levels", levels)
    intercept = F.when(
        has1, F.get(F.filter("_levels", lambda x: x["season"] == 1), 0)["level"]
    ).otherwise(F.aggregate("_levels", F.lit(0.0).cast("double"), lambda acc, x: acc + x["level"]) / (k + 1))
    fitted = fitted.withColumn("intercept", intercept)
    level_map = F.map_from_entries("_levels")
    season_levels = F.transform(
        F.sequence(F.lit(1), F.lit(periods)),
        lambda s: F.coalesce(F.element_at(level_map, s), F.col("intercept")),
    )
    sse = total(lambda x: x["syy"] - 2 * F.col("slope") * x["sxy"] + F.col("slope") * F.col("slope") * x["sxx"])
    residual_std = F.sqrt(F.greatest(sse, F.lit(0.0)) / F.greatest(n - (periods + 1), F.lit(1)))
    fitted = fitted.select(
        *keys,
        "slope",
        season_levels.alias("season_levels"),
        "intercept",
        residual_std.alias("residual_std"),
        F.col("training_points").cast("long").alias("training_points"),
        "t0",
        "t1",
    )
    short = F.col("training_points") < min_points
    if on_short == "error":
        # In the column that every use of the model reads, so that no selection drops the check.
        refused = F.raise_error(F.lit(f"a series has fewer than {min_points} points to train on")).cast("double")
        return fitted.withColumn("slope", F.when(~short, F.col("slope")).otherwise(refused))
    if on_short == "skip":
        return fitted.filter(~short)
    nulls = {c: F.when(~short, F.col(c)) for c in ("slope", "season_levels", "intercept", "residual_std")}
    return fitted.withColumns(nulls)


def predict(model: DataFrame, pidx: Column, season: Column) -> Column:
    """Prediction at a period, clipped at zero; training residuals are never clipped."""
    raw = F.element_at(F.col("season_levels"), season) + F.col("slope") * (pidx - F.col("t0"))
    return F.when(raw.isNotNull(), F.greatest(raw, F.lit(0.0)))


def scenario_rows(base: Column, residual_std: Column, pct: float) -> Column:
    """``inline`` argument of the three scenarios: conservative, base and high.

    ``band = max(|base| * pct, residual_std)``; every value is floored at zero.
    """
    band = F.greatest(F.abs(base) * pct, residual_std)
    return F.array(
        F.struct(F.lit("conservative").alias("scenario"), F.greatest(base - band, F.lit(0.0)).alias("forecast_value")),
        F.struct(F.lit("base").alias("scenario"), F.greatest(base, F.lit(0.0)).alias("forecast_value")),
        F.struct(F.lit("high").alias("scenario"), F.greatest(base + band, F.lit(0.0)).alias("forecast_value")),
    )


def backtest_mape(history: DataFrame, keys: Sequence[str], periods: int) -> DataFrame:
    """Hold out each series' last calendar year, refit on the rest and score the held-out points.

    Returns ``keys, backtest_mape_pct``: the mean of ``|prediction - actual| /
    |actual| * 100`` over held-out points with a non-zero actual; null with
    under six training points or no such point.
    """
    w = Window.partitionBy(*keys)
    tagged = history.withColumn("_last_year", F.max("year").over(w))
    train = tagged.filter(F.col("year") < F.col("_last_year")).drop("_last_year")
    test = tagged.filter(F.col("year") == F.col("_last_year")).drop("_last_year")
    model = seasonal_trend_fit(train, keys, periods, on_short="null")
    scored = test.join(model, list(keys), "left").select(
        *keys,
        F.when(F.col("y") != 0,
               F.abs(predict(model, F.col("pidx"), F.col("season")) - F.col("y")) / F.abs(F.col("y")) * 100)
        .alias("_ape"),
    )
    return scored.groupBy(*keys).agg(F.avg("_ape").alias("backtest_mape_pct"))


def horizon(history_years: DataFrame, year: int | None = None) -> DataFrame:
    """Forecast year and its 12 months and 4 quarters.

    ``history_years`` has one column ``year``. The default forecast year is
    the latest history year plus one; a given year must be later than it.
    """
    latest = history_years.agg(F.max("year").alias("_latest"))
    if year is None:
        fy = (F.col("_latest") + 1).cast("int")
    else:
        fy = F.when(F.col("_latest") < year, F.lit(year)).otherwise(
            F.raise_error(F.concat(F.lit(f"forecast year {year} is not after the latest history year "),
                                   F.col("_latest").cast("string")))).cast("int")
    one = latest.select(fy.alias("forecast_year"))
    months = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda m: F.struct(
        F.lit("monthly").alias("period_type"),
        F.concat(F.col("forecast_year").cast("string"), F.lit("-"), F.lpad(m.cast("string"), 2, "0")).alias("period"),
        F.make_date(F.col("forecast_year"), m, F.lit(1)).alias("period_start"),
    ))
    quarters = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda q: F.struct(
        F.lit("quarterly").alias("period_type"),
        F.concat(F.col("forecast_year").cast("string"), F.lit("Q"), q.cast("string")).alias("period"),
        F.make_date(F.col("forecast_year"), q * 3 - 2, F.lit(1)).alias("period_start"),
    ))
    return one.select("forecast_year", F.inline(F.concat(months, quarters)))


def forecast_series(
    model: DataFrame,
    keys: Sequence[str],
    forecast_year: DataFrame,
    periods: int,
    pct: float,
) -> DataFrame:
    """Three scenarios for each period of the forecast year, for every fitted series.

    ``forecast_year`` is a one-row frame with column ``forecast_year``; each
    model row expands to its ``P`` future periods with ``explode``.
    """
    from drover.operators.insights import attach_scalars

    return year_ahead(attach_scalars(model, forecast_year), keys, periods, pct)


def year_ahead(model: DataFrame, keys: Sequence[str], periods: int, pct: float) -> DataFrame:
    """Three scenarios for each period of the ``forecast_year`` that every model row names."""
    m = model.withColumn("season", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    pidx = period_index(F.col("forecast_year"), F.col("season"), periods)
    m = m.withColumn("pidx", pidx).withColumn("_base", predict(m, F.col("pidx"), F.col("season")))
    return m.select(
        *[k for k in keys if k != "forecast_year"],
        "forecast_year",
        period_label(F.col("pidx"), periods).alias("period"),
        "residual_std",
        "training_points",
        "t0",
        "t1",
        F.inline(scenario_rows(F.col("_base"), F.col("residual_std"), pct)),
    )


"""Export forecasts per destination that add up to the forecast of the product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drover import config
from drover.operators import forecast as FC

PART = ["product", "destination"]


def export_parts(exports_clean: DataFrame, min_points: int = config.MIN_TRAINING_POINTS) -> DataFrame:
    """Monthly tonnes of each product's parts: its destinations with enough months, and the rest under a null one."""
    months = exports_clean.groupBy(*PART, "report_month").agg(F.sum("tonnes").alias("tonnes"))
    enough = F.count("*").over(Window.partitionBy(*PART)) >= min_points
    months = months.withColumn("destination", F.when(enough, F.col("destination")))
    return months.groupBy(*PART, "report_month").agg(F.sum("tonnes").alias("tonnes"))


def reconciled_export_forecast(parts: DataFrame, targets: DataFrame, forecast_year: DataFrame, pct: float = config.DEFAULTS.scenario_pct) -> DataFrame:
    """Forecasts of all parts for each month and scenario of ``targets``, which they add up to.

    Every part moves away from its own base forecast by ``s * band ** 2``, with one ``s`` a
    product, month and scenario, and stops at zero; so the surest forecasts move least.
    The right ``s`` is the smallest that any set of parts needs to reach the target by
    itself, and with the parts in the order in which they come to zero only the sets from
    one part to the last can be that. Running sums from the last part on give them all.
    """
    history = FC.monthly_history(parts, "report_month", "tonnes", PART)
    model = FC.seasonal_trend_fit(history, PART, FC.MONTHLY, on_short="skip")
    ahead = FC.forecast_series(model, PART, forecast_year, FC.MONTHLY, pct).where("scenario = 'base'")
    band = F.greatest(F.col("forecast_value") * pct, F.col("residual_std"))
    ahead = ahead.select(*PART, "period", F.col("forecast_value").alias("base_value"), (band * band).alias("weight"))
    onward = Window.partitionBy("product", "period").orderBy(F.try_divide("base_value", "weight").desc(), F.col("destination").desc_nulls_last())
    onward = onward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sets = ahead.select("product", "period", F.sum("base_value").over(onward).alias("base"), F.sum("weight").over(onward).alias("weight"))
    targets = targets.select("product", "period", "scenario", F.col("forecast_value").alias("target"))
    needed = sets.join(F.broadcast(targets), ["product", "period"]).groupBy("product", "period", "scenario").agg(
        F.min(F.try_divide(F.col("target") - F.col("base"), "weight")).alias("needed"))
    moved = F.col("base_value") + F.col("needed") * F.col("weight")
    return ahead.join(F.broadcast(needed), ["product", "period"]).select(
        *PART, "period", "scenario", "base_value", F.coalesce(F.greatest(F.lit(0.0), moved), "base_value").alias("forecast_value"))

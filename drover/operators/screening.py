"""Checks of published export figures against each other: totals that don't add up, odd months, names spelled twice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drover import config
from drover.functions import columns as C
from drover.operators import forecast as FC
from drover.operators.clean import CLEAN_EXPORTS_CTE, EXPORT_ROWS_CTE
from drover.operators.forecast_tables import DESTINATION_SERIES
from drover.operators.revisions import EXPORT_KEY, latest_by

# Months from January to the month in which a year-to-date report starts to count.
YEAR_STARTS = (("calendar_ytd", 0), ("fiscal_ytd", 6))


def ytd_report_check(rows: DataFrame) -> DataFrame:
    """Year-to-date figures beside the sum of the monthly figures of their span, and the months that have none.

    ``rows`` are clean export rows of every release with their cell position. The latest
    release wins within a report scope, so the two kinds of figures don't replace each
    other. Monthly figures and totals of one market, metric and year meet in one running
    sum, which needs no join; a year has at most twelve of each.
    """
    scoped = latest_by(rows.where("destination is not null"), (*EXPORT_KEY, "report_scope"), extra_order=[F.col("tonnes").desc()])
    scopes = [scope for scope, _ in YEAR_STARTS]
    scoped = scoped.where(F.col("report_scope").isin("monthly_flow", *scopes)).select(*EXPORT_KEY, "report_scope", "tonnes")
    monthly = F.col("report_scope") == "monthly_flow"
    both = F.when(monthly, F.array(*map(F.lit, scopes))).otherwise(F.array("report_scope"))
    figures = scoped.select(
        *EXPORT_KEY, F.explode(both).alias("report_scope"),
        F.when(monthly, F.col("tonnes")).alias("monthly"), F.when(~monthly, F.col("tonnes")).alias("ytd_tonnes"),
    )
    start = F.lit(None).cast("date")
    for scope, months in YEAR_STARTS:
        began = F.add_months(F.trunc(F.add_months("report_month", -months), "year"), months)
        start = F.when(F.col("report_scope") == scope, began).otherwise(start)
    so_far = Window.partitionBy("destination", "metric_name", "report_scope", "start").orderBy("report_month").rangeBetween(Window.unboundedPreceding, 0)
    figures = figures.withColumn("start", start)
    figures = figures.withColumns({"monthly_tonnes": F.coalesce(F.sum("monthly").over(so_far), F.lit(0.0)), "months": F.count("monthly").over(so_far)})
    span = (F.month("report_month") - F.month("start") + 12) % 12 + 1
    return figures.where("ytd_tonnes is not null").select(
        "report_month", "report_scope", "destination", "metric_name", "ytd_tonnes", "monthly_tonnes",
        (span - F.col("months")).cast("int").alias("missing_months"),
        F.round(F.col("ytd_tonnes") - F.col("monthly_tonnes"), 3).alias("gap_tonnes"),
    )


def export_outliers(exports_clean: DataFrame, k: float = 3.0, products: Sequence[str] = config.MIX_PRODUCTS) -> DataFrame:
    """Months whose tonnes lie more than ``k`` residual deviations off their series' own seasonal trend.

    A series is a product and destination with six months or more. The fitted value isn't
    clipped at zero, as residuals are measured against the model itself. ``is_cumulative``
    tells whether a year-to-date figure is in the month's tonnes, which often explains it.
    """
    months = (
        exports_clean.where(F.col("product").isin(*products) & F.col("destination").isNotNull())
        .groupBy(*DESTINATION_SERIES, "report_month").agg(F.sum("tonnes").alias("tonnes"), F.max("is_cumulative").alias("is_cumulative"))
    )
    model = FC.seasonal_trend_fit(FC.monthly_history(months, "report_month", "tonnes", DESTINATION_SERIES), DESTINATION_SERIES, FC.MONTHLY, on_short="skip")
    place = FC.period_index(F.year("report_month"), F.month("report_month"), FC.MONTHLY)
    fitted = months.join(model, DESTINATION_SERIES).withColumn(
        "expected_tonnes", F.element_at("season_levels", F.month("report_month")) + F.col("slope") * (place - F.col("t0")))
    off = F.abs(F.col("tonnes") - F.col("expected_tonnes"))
    return fitted.where((off > k * F.col("residual_std")) & (off > 0.001)).select(
        *DESTINATION_SERIES, "report_month", "tonnes", "expected_tonnes",
        F.try_divide(F.col("tonnes") - F.col("expected_tonnes"), F.col("residual_std")).alias("deviation"), "is_cumulative",
    )


def destination_spellings(exports_clean: DataFrame, products: Sequence[str] = config.MIX_PRODUCTS) -> DataFrame:
    """Each spelling of a destination with the preferred one, and the tonnes that a later spelling counts again.

    Spellings are of one name if they are equal in lower case with single spaces. The clean
    exports hold one row per month, metric and spelling, so a figure is counted twice if
    the name has a row of a later release for the same month and metric.
    """
    rows = exports_clean.where(F.col("product").isin(*products) & F.col("destination").isNotNull())
    rows = rows.withColumn("name", F.lower(C.collapse_ws("destination")))
    latest = F.max("release_month").over(Window.partitionBy("name", "report_month", "metric_name"))
    again = F.when(latest > F.col("release_month"), F.col("tonnes")).otherwise(0.0)
    spellings = rows.withColumn("again", again).groupBy("name", "destination").agg(
        F.count("*").alias("row_count"), F.sum("tonnes").alias("tonnes"), F.sum("again").alias("double_counted_tonnes"))
    preferred = F.max(F.struct("row_count", "destination")).over(Window.partitionBy("name"))["destination"]
    return spellings.select("destination", preferred.alias("preferred_name"), "row_count", "tonnes", "double_counted_tonnes")


def export_level_breaks(exports_clean: DataFrame, least_months: int = 12, products: Sequence[str] = config.MIX_PRODUCTS) -> DataFrame:
    """The month in which each market's monthly exports moved to another level, and how much of their spread that explains.

    Of all cuts with ``least_months`` figures on either side, the one that leaves the least
    squared deviation from the two sides' means; the earliest of equal ones. With figures
    taken from the series' mean, what a cut explains follows from their running sum alone.
    """
    monthly = exports_clean.where((F.col("report_scope") == "monthly_flow") & F.col("product").isin(*products) & F.col("destination").isNotNull())
    series = Window.partitionBy(*DESTINATION_SERIES)
    before = series.orderBy("report_month").rowsBetween(Window.unboundedPreceding, -1)
    months = monthly.groupBy(*DESTINATION_SERIES, "report_month").agg(F.sum("tonnes").alias("tonnes"))
    months = months.withColumns({"n": F.count("*").over(series), "mean": F.avg("tonnes").over(series), "varies": F.min("tonnes").over(series) < F.max("tonnes").over(series)})
    months = months.where(F.col("varies") & (F.col("n") >= 2 * least_months)).withColumn("off", F.col("tonnes") - F.col("mean"))
    cuts = months.withColumns({"total": F.sum(F.col("off") * F.col("off")).over(series), "left": F.count("*").over(before), "sum": F.sum("off").over(before)})
    cuts = cuts.where(F.col("left").between(F.lit(least_months), F.col("n") - least_months)).withColumn("right", F.col("n") - F.col("left"))
    cuts = cuts.withColumn("explained", F.col("sum") * F.col("sum") * F.col("n") / (F.col("left") * F.col("right")) / F.col("total"))
    best = cuts.withColumn("most", F.max("explained").over(series)).where("explained >= most - 1e-9").groupBy(*DESTINATION_SERIES)
    first = best.agg(F.min_by(F.struct("report_month", "mean", "sum", "left", "right", "explained"), "report_month").alias("cut")).select(*DESTINATION_SERIES, "cut.*")
    return first.select(
        *DESTINATION_SERIES, F.col("report_month").alias("break_month"), (F.col("mean") + F.col("sum") / F.col("left")).alias("level_before"),
        (F.col("mean") - F.col("sum") / F.col("right")).alias("level_after"), F.col("explained").alias("explained_share"),
    )


# ---------------------------------------------------------------- SQL statements of the results


YTD_REPORT_CHECK_SQL = "WITH" + EXPORT_ROWS_CTE + r""",
scoped AS (
    SELECT * FROM export_rows WHERE destination IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY report_month, destination, metric_name, report_scope
        ORDER BY release_month DESC, source_file DESC, col_idx DESC, row_idx DESC) = 1
),
totals AS (
    SELECT *, CAST(CASE WHEN report_scope = 'calendar_ytd' THEN date_trunc('year', report_month)
                        ELSE date_trunc('year', report_month - INTERVAL 6 MONTH) + INTERVAL 6 MONTH END AS DATE) AS start
    FROM scoped WHERE report_scope IN ('calendar_ytd', 'fiscal_ytd')
)
SELECT t.report_month, t.report_scope, t.destination, t.metric_name, any_value(t.tonnes) AS ytd_tonnes,
       coalesce(sum(m.tonnes), 0) AS monthly_tonnes,
       CAST(date_diff('month', any_value(t.start), t.report_month) + 1 - count(m.tonnes) AS INTEGER) AS missing_months,
       round(any_value(t.tonnes) - coalesce(sum(m.tonnes), 0), 3) AS gap_tonnes
FROM totals t LEFT JOIN scoped m
  ON m.report_scope = 'monthly_flow' AND m.destination = t.destination AND m.metric_name = t.metric_name
 AND m.report_month BETWEEN t.start AND t.report_month
GROUP BY t.report_month, t.report_scope, t.destination, t.metric_name"""

DESTINATION_SPELLINGS_SQL = "WITH" + CLEAN_EXPORTS_CTE + r""",
named AS (
    SELECT *, lower(regexp_replace(destination, '\s+', ' ', 'g')) AS name FROM clean_exports
    WHERE product IN ('beef', 'lamb', 'mutton') AND destination IS NOT NULL
),
spellings AS (
    SELECT a.name, a.destination, count(*) AS row_count, sum(a.tonnes) AS tonnes,
           sum(CASE WHEN EXISTS (
               SELECT 1 FROM named b WHERE b.name = a.name AND b.destination <> a.destination AND b.report_month = a.report_month
                  AND b.metric_name = a.metric_name AND b.release_month > a.release_month) THEN a.tonnes ELSE 0 END) AS double_counted_tonnes
    FROM named a GROUP BY a.name, a.destination
)
SELECT destination, first_value(destination) OVER (PARTITION BY name ORDER BY row_count DESC, destination DESC) AS preferred_name,
       row_count, tonnes, double_counted_tonnes
FROM spellings"""

"""Aggregations: monthly flows to quarters, product totals and national totals.

All of these are hash aggregations that Spark splits into a partial
(map-side) and a final step, so a dominant market or product is combined
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drover import config
from drover.functions import columns as C
from drover.operators.clean import CLEAN_EXPORTS_CTE, CLEAN_PRODUCTION_CTE

QUARTERLY_GRAIN = ("quarter", "destination", "product", "metric_group", "unit")


def exports_quarterly(exports_clean: DataFrame) -> DataFrame:
    """Roll monthly-flow export rows up to quarters per destination and product.

    Year-to-date rows are excluded, as are rows without a destination. A
    quarter is complete when three distinct report months contribute. The
    distinct months and files per group are tiny sets, so ``collect_set``
    avoids the row expansion of several ``count(DISTINCT ...)``.
    """
    monthly = exports_clean.filter(
        (F.col("report_scope") == "monthly_flow") & (F.col("is_cumulative") == 0) & F.col("destination").isNotNull()
    )
    agg = monthly.groupBy(*QUARTERLY_GRAIN).agg(
        F.sum("tonnes").alias("tonnes"),
        F.min("report_month").alias("min_report_month"),
        F.max("report_month").alias("max_report_month"),
        F.size(F.collect_set("report_month")).cast("long").alias("months_included"),
        F.size(F.collect_set("source_file")).cast("long").alias("source_file_count"),
    )
    start = C.quarter_label_start("quarter")
    return agg.select(
        F.substring("quarter", 1, 4).cast("int").alias("year"),
        "quarter",
        start.alias("quarter_start_date"),
        C.quarter_end(start).alias("quarter_end_date"),
        "destination",
        "product",
        "metric_group",
        "unit",
        F.lit("quarterly").alias("period_type"),
        F.lit("quarterly_sum_from_monthly_flow").alias("report_scope"),
        F.lit(0).alias("is_cumulative"),
        "months_included",
        F.when(F.col("months_included") == 3, 1).otherwise(0).alias("is_complete_quarter"),
        "min_report_month",
        "max_report_month",
        "source_file_count",
        "tonnes",
    )


def monthly_product_totals(exports_clean: DataFrame, products: Sequence[str] = config.MIX_PRODUCTS) -> DataFrame:
    """Exported tonnes per report month and product, all report scopes and null destinations included."""
    return (
        exports_clean.filter(F.col("product").isin(*products))
        .groupBy("report_month", "product")
        .agg(F.sum("tonnes").alias("tonnes"))
        .select("report_month", F.date_format("report_month", "yyyy-MM").alias("period"), "product", "tonnes")
    )


def quarterly_product_totals(quarterly: DataFrame, products: Sequence[str] = config.CORE_PRODUCTS) -> DataFrame:
    """Tonnes per quarter and product from the quarterly rollup, incomplete quarters included."""
    return (
        quarterly.filter(F.col("product").isin(*products))
        .groupBy("quarter", "product")
        .agg(F.sum("tonnes").alias("tonnes"))
    )


def national_quarterly_totals(
    production_latest: DataFrame,
    products: Sequence[str] = config.CORE_PRODUCTS,
    production_unit: str | None = "tonnes",
) -> DataFrame:
    """National production and slaughter per quarter; production rows need ``production_unit``."""
    national = production_latest.filter(
        (F.col("state") == config.NATIONAL_STATE) & F.col("product").isin(*products)
    )
    unit_ok = F.lit(True) if production_unit is None else (F.col("unit") == production_unit)
    national = national.filter(
        ((F.col("metric_group") == "production") & unit_ok) | (F.col("metric_group") == "slaughter")
    )
    return national.groupBy("quarter", "product", "metric_group").agg(F.sum("value").alias("value"))


def destination_year_totals(exports_clean: DataFrame, products: Sequence[str] = config.CORE_PRODUCTS) -> DataFrame:
    """Exported tonnes per year, product and destination (all scopes, destination not null)."""
    return (
        exports_clean.filter(F.col("product").isin(*products) & F.col("destination").isNotNull())
        .groupBy("year", "product", "destination")
        .agg(F.sum("tonnes").alias("tonnes"))
    )


def annual_market_totals(summary: DataFrame) -> DataFrame:
    """Yearly sums of the summary measures with export share of production.

    An all-null sum counts as 0; the share is null when production is 0.
    """
    annual = summary.groupBy(F.substring("quarter", 1, 4).cast("int").alias("year"), "product").agg(
        F.coalesce(F.sum("exports_tonnes"), F.lit(0.0)).alias("exports_tonnes"),
        F.coalesce(F.sum("production_tonnes"), F.lit(0.0)).alias("production_tonnes"),
        F.coalesce(F.sum("slaughter_value"), F.lit(0.0)).alias("slaughter_value"),
    )
    return annual.withColumn("export_share_pct", C.safe_ratio_pct("exports_tonnes", "production_tonnes"))


# ---------------------------------------------------------------- SQL statements of the results
#
# DuckDB statements that state what the rollups return, built on the cleaning
# fragments of :mod:`drover.operators.clean`.


EXPORTS_QUARTERLY_CTE = CLEAN_EXPORTS_CTE + r""",
exports_quarterly AS (
    SELECT
        CAST(substr(quarter, 1, 4) AS INTEGER) AS year, quarter,
        make_date(CAST(substr(quarter, 1, 4) AS INTEGER), CAST(substr(quarter, 6, 1) AS INTEGER) * 3 - 2, 1)
            AS quarter_start_date,
        last_day(make_date(CAST(substr(quarter, 1, 4) AS INTEGER), CAST(substr(quarter, 6, 1) AS INTEGER) * 3, 1))
            AS quarter_end_date,
        destination, product, metric_group, unit,
        'quarterly' AS period_type, 'quarterly_sum_from_monthly_flow' AS report_scope, 0 AS is_cumulative,
        count(DISTINCT report_month) AS months_included,
        CASE WHEN count(DISTINCT report_month) = 3 THEN 1 ELSE 0 END AS is_complete_quarter,
        min(report_month) AS min_report_month, max(report_month) AS max_report_month,
        count(DISTINCT source_file) AS source_file_count,
        sum(tonnes) AS tonnes
    FROM clean_exports
    WHERE report_scope = 'monthly_flow' AND is_cumulative = 0 AND destination IS NOT NULL
    GROUP BY quarter, destination, product, metric_group, unit
)"""

EXPORTS_QUARTERLY_SQL = "WITH" + EXPORTS_QUARTERLY_CTE + "\nSELECT * FROM exports_quarterly"

MONTHLY_PRODUCT_TOTALS_SQL = "WITH" + CLEAN_EXPORTS_CTE + r"""
SELECT report_month, strftime(report_month, '%Y-%m') AS period, product, sum(tonnes) AS tonnes
FROM clean_exports
WHERE product IN ('beef', 'lamb', 'mutton')
GROUP BY report_month, product"""

QUARTERLY_PRODUCT_TOTALS_SQL = "WITH" + EXPORTS_QUARTERLY_CTE + r"""
SELECT quarter, product, sum(tonnes) AS tonnes
FROM exports_quarterly
WHERE product IN ('beef', 'lamb')
GROUP BY quarter, product"""

NATIONAL_QUARTERLY_TOTALS_SQL = "WITH" + CLEAN_PRODUCTION_CTE + r"""
SELECT quarter, product, metric_group, sum(value) AS value
FROM clean_production
WHERE state = 'Australia' AND product IN ('beef', 'lamb')
  AND ((metric_group = 'production' AND unit = 'tonnes') OR metric_group = 'slaughter')
GROUP BY quarter, product, metric_group"""

DESTINATION_YEAR_TOTALS_SQL = "WITH" + CLEAN_EXPORTS_CTE + r"""
SELECT year, product, destination, sum(tonnes) AS tonnes
FROM clean_exports
WHERE product IN ('beef', 'lamb') AND destination IS NOT NULL
GROUP BY year, product, destination"""
